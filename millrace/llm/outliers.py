"""Exact filters that prune candidate matches for the outliers in a large cluster of similar documents.

A cluster's *core* is already connected, and its other members are *outliers*. A matching document can be
missing at most ``spare`` of an outlier's shingles. If shingles are ordered from rarest to most frequent in the
cluster, with core shingles last, the first shingle shared by a matching pair is therefore among the first
``spare + 1`` of both (the prefix filter of Chaudhuri, Ganti and Kaushik, 2006). Outliers whose prefixes connect
them to each other but not to the core form a *family*, and have no matches outside it.

This splits up clusters in which shared boilerplate has merged many unrelated groups of duplicates.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.sql import columns
from millrace.llm.arrays import list_rows
from millrace.llm.components import connected_components
from millrace.llm.frames import broadcast_if_small, per_text, settle
from millrace.llm.sketches import MinHashScheme, shingle_sets

# The smallest possible node id represents all cores, so it becomes the parent of every node connected to a core.
_CORE_SENTINEL = f"{np.iinfo(np.int64).min}L"


def _shingle_lists(scheme: MinHashScheme, texts: pa.Array) -> list:
    shingles, offsets = shingle_sets(texts, scheme.shingle_words)
    return [list_rows(shingles.view(np.int64), offsets)]


def _explode_shingles(
    members: DataFrame, scheme: MinHashScheme, extra_column: str
) -> DataFrame:
    shingles = per_text(partial(_shingle_lists, scheme), "shingles array<bigint>")(
        F.col("text")
    )["shingles"]
    exploded = members.select(
        "cluster", "member", extra_column, F.explode_outer(shingles).alias("shingle")
    )
    return exploded.selectExpr(
        "member", extra_column, "xxhash64(cluster, shingle) AS shingle"
    )


def _outlier_only_shingles(members: DataFrame, scheme: MinHashScheme) -> DataFrame:
    """Return shingles found only in outliers, with their document frequency and a representative ``holder``."""
    by_shingle = _explode_shingles(members, scheme, "in_core").groupBy("shingle")
    shingle_stats = by_shingle.agg(
        *columns(n_holders="count(*)", holder="min(member)", in_core="max(in_core)")
    )
    return shingle_stats.filter("NOT in_core").drop("in_core")


def _filter_linkable_outliers(
    members: DataFrame, outlier_shingles: DataFrame, scheme: MinHashScheme
) -> DataFrame:
    """Keep the outliers that have at most ``spare`` shingles not shared with any other member."""
    numerator, denominator = scheme.exact_threshold.as_integer_ratio()
    min_overlap_any = (
        f"({numerator} * n_shingles + {denominator - 1}) DIV {denominator}"
    )
    min_overlap_smallest = f"({numerator} * (n_shingles + smallest) + {numerator + denominator - 1}) DIV {numerator + denominator}"
    min_sizes = settle(
        members.groupBy("cluster").agg(*columns(smallest="min(n_shingles)")),
        "smallest-members",
    )
    unshared_counts = (
        outlier_shingles.filter("n_holders = 1")
        .groupBy("holder")
        .count()
        .toDF("member", "n_unshared")
    )
    return (
        members.filter("NOT in_core")
        .join(broadcast_if_small(min_sizes), "cluster")
        .selectExpr(
            "member",
            f"n_shingles - greatest({min_overlap_any}, {min_overlap_smallest}) AS spare",
        )
        .join(unshared_counts, "member", "left")
        .filter("coalesce(n_unshared, 0) <= spare")
        .select("member", "spare")
    )


def _prefix_filter_edges(
    outliers: DataFrame, outlier_shingles: DataFrame, scheme: MinHashScheme
) -> DataFrame:
    """Build edges from each outlier to the ``holder`` of each shingle in its prefix.

    An outlier needs only one edge per shingle, regardless of how many members contain that shingle.
    """
    rarity_rank = (
        "row_number() OVER (PARTITION BY member ORDER BY n_holders NULLS LAST, shingle)"
    )
    return (
        _explode_shingles(outliers, scheme, "spare")
        .join(outlier_shingles, "shingle", "left")
        .selectExpr("*", f"{rarity_rank} AS place")
        .filter("place <= spare + 1")
        .groupBy("member", *columns(holder=f"coalesce(holder, {_CORE_SENTINEL})"))
        .agg(*columns(n_holders="sum(n_holders)"))
    )


def group_outliers(members: DataFrame, scheme: MinHashScheme) -> DataFrame | None:
    """Return one row per outlier that could have a match, or None if there are no such outliers.

    ``members`` must have ``cluster``, a unique ``member``, ``in_core``, ``n_shingles`` and ``text``. The result
    has ``member``, ``family`` (null if it could be linked to the core) and ``central`` (its centrality score).
    """
    outlier_shingles = settle(_outlier_only_shingles(members, scheme), "outer-shingles")
    linkable = settle(
        _filter_linkable_outliers(members, outlier_shingles, scheme),
        "linkable-outliers",
    )
    if linkable.isEmpty():
        return None
    outliers = members.join(broadcast_if_small(linkable), "member")
    edges = settle(
        _prefix_filter_edges(outliers, outlier_shingles, scheme), "prefix-ties"
    )
    parents = connected_components(edges.select("member", "holder")).toDF(
        "member", "parent"
    )
    return (
        edges.groupBy("member")
        .agg(*columns(central="sum(n_holders)"))
        .join(parents, "member", "left")
        .selectExpr(
            "member",
            f"nullif(coalesce(parent, member), {_CORE_SENTINEL}) AS family",
            "central",
        )
    )
