"""Near-duplicate detection using MinHash LSH, odd sketches and exact verification on full shingle sets.

1. Documents with identical shingle sets are deduplicated.
2. Sets that share an LSH band are candidates. Their odd sketches are compared within the band's bucket, and
   each task emits only a spanning forest of the pairs that pass. Oversized buckets skip this screening and
   are treated as fully connected, which costs one edge per member.
3. The connected components of those edges are *clusters*; every true match lies within one. Each text is
   shuffled once to its cluster, where pairs that are not already connected are filtered by sketch and
   verified on their full sets.
4. A cluster too large for one task is split into slices, and its most central document is replicated to all
   of them. The documents connected to it form the *core*, so a large group of duplicates takes linear work.
5. The remaining members, the *outliers*, are prefix-filtered on their rarest shingles (see ``outliers``).
   Those that cannot have a match are pruned, and groups that cannot match the core (*families*) repeat steps
   3 and 4 as separate clusters.
6. A cluster that still has many outliers is treated as *chained*, like successive revisions of a page. Its
   members are compared within their buckets, a few bands at a time, and only in buckets that still have
   unconnected members. The first bands connect most of a chain, so each text is shuffled only a few times
   regardless of chain length.
7. In all other clusters, the few outliers are compared against every slice, one pair of slices (a *tile*) at
   a time. The same applies to oversized buckets left unconnected by step 6. No candidate is dropped.

Words are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than a shingle counts as one
shingle. Texts with no words and rows with a null doc_id match nothing and are kept. Rows with the same doc_id
are treated as one document, which has the matches of all of them.
"""

from functools import partial, reduce
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.sql import columns
from millrace.llm.arrays import (
    lengths_to_offsets,
    list_rows,
    mix,
    pack_rows,
    row_sums,
    run_offsets,
    unpack_rows,
)
from millrace.llm.components import connected_components, merge_labels, star_edges
from millrace.llm.frames import (
    to_record_batch,
    broadcast_if_small,
    select_id_and_text,
    per_text,
    settle,
    text_slices,
    rebatch_by_key,
)
from millrace.llm.outliers import group_outliers
from millrace.llm.sketches import MinHashScheme, shingle_sets
from millrace.runtime import arrow_schema, repartition_small_scan

MAX_SCREENED_BUCKET = 256
SLICE_SHINGLES = 400_000

_SIGNATURE_SCHEMA = (
    "n_shingles bigint, node bigint, digest bigint, bands array<bigint>, sketch binary"
)
_EDGE_SCHEMA = "node bigint, parent bigint"
_LABELLED_SCHEMA = "cluster bigint, doc_id bigint, label bigint, in_core boolean, n_shingles bigint, text string"
_MAX_SLICE_DOCS = 256
# A cluster is treated as chained if its outliers would fill more slices than this.
_MAX_OUTLIER_SLICES = 3
# Index of the first band in each pass over a chained cluster.
_FIRST_BANDS = (0, 3, 12)
_DENSE_TILE_THRESHOLD = 32
_ANY_SIDE = -1


def _slice_weight(slice_shingles: int) -> str:
    """Return the SQL for a document's weight. The minimum weight bounds the number of documents per slice."""
    return f"greatest(n_shingles, {max(slice_shingles // _MAX_SLICE_DOCS, 200)})"


def _compute_signatures(scheme: MinHashScheme, texts: pa.Array) -> list:
    """Compute the signature columns. ``node`` and ``digest`` are independent hashes of the full shingle set."""
    shingles, offsets = shingle_sets(texts, scheme.shingle_words)
    samples = scheme.samples(shingles, offsets)
    row_indices = np.arange(len(texts) + 1)
    bands = scheme.bands(samples)
    sketches = scheme.sketches(samples)
    return [
        np.diff(offsets),
        *(
            row_sums(hashes, offsets).view(np.int64)
            for hashes in (shingles, mix(shingles))
        ),
        list_rows(bands.ravel(), row_indices * bands.shape[1]),
        pack_rows(sketches.ravel(), row_indices * sketches.shape[1]),
    ]


def _screen_buckets(scheme: MinHashScheme, batches):
    """Yield edges connecting bucket members with similar sketches.

    Each member is compared with the one 1, 2, ... rows after it, vectorized across all buckets in a batch.
    """
    for members in rebatch_by_key(batches, "band"):
        nodes = members["node"].to_numpy()
        offsets = run_offsets(members["band"].to_numpy())
        sketches = unpack_rows(members["sketch"], np.uint64)[0].reshape(
            len(members), -1
        )
        bucket_ends = np.repeat(offsets[1:], np.diff(offsets))
        labels = np.arange(len(nodes))
        left = np.arange(len(nodes))
        for gap in count(1):
            if not len(left := left[left + gap < bucket_ends[left]]):
                break
            unlinked = left[labels[left] != labels[left + gap]]
            similar = unlinked[
                scheme.estimate(sketches[unlinked], sketches[unlinked + gap])
                >= scheme.min_estimate
            ]
            labels = merge_labels(labels, similar, similar + gap)
        yield star_edges(nodes, nodes[labels])


def _cluster_candidates(
    shingle_sets_df: DataFrame, scheme: MinHashScheme, max_screened: int
) -> DataFrame:
    """Return the sets that have a likely match, with their ``cluster`` and centrality score (``central``)."""
    node_bands = shingle_sets_df.selectExpr("node", "explode(bands) AS band")
    buckets = (
        node_bands.groupBy("band")
        .agg(*columns(size="count(*)", parent="min(node)"))
        .filter("size > 1")
    )
    members = settle(
        node_bands.join(broadcast_if_small(settle(buckets, "shared-bands")), "band"),
        "band-members",
    )
    screened_edges = (
        members.filter(f"size <= {max_screened}")
        .join(shingle_sets_df.select("node", "sketch"), "node")
        .select("band", "node", "sketch")
        .repartition("band")
        .sortWithinPartitions("band")
        .mapInArrow(partial(_screen_buckets, scheme), _EDGE_SCHEMA)
    )
    unscreened_edges = (
        members.filter(f"size > {max_screened}").select("node", "parent").distinct()
    )
    components = connected_components(screened_edges.union(unscreened_edges))
    clusters = components.union(
        components.selectExpr("parent AS node", "parent").distinct()
    ).toDF("node", "cluster")
    centrality = members.groupBy("node").agg(*columns(central="sum(size)"))
    return (
        shingle_sets_df.select("node", "doc_id", "text_hash", "n_shingles")
        .join(clusters, "node")
        .join(centrality, "node")
    )


class _OverlapBound:
    """An upper bound on intersection sizes within a tile, used to skip full comparison of most non-matches.

    Frequent shingles are intersected exactly using bitsets. For rare shingles, the overlap is bounded by
    the number that each set shares with at least one other set.
    """

    def __init__(self, sets: list[np.ndarray]) -> None:
        sizes = list(map(len, sets))
        _, shingle_ids, counts = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        is_frequent = counts > len(sets) // 64 + 1
        set_ids = np.repeat(np.arange(len(sets)), sizes)
        frequent_mask = is_frequent[shingle_ids]
        membership = np.zeros((len(sets), 64 * (is_frequent.sum() // 64 + 1)), bool)
        membership[
            set_ids[frequent_mask], np.cumsum(is_frequent)[shingle_ids[frequent_mask]]
        ] = True
        self._bits = np.packbits(membership, axis=1).view(np.uint64)
        self._rare = row_sums(
            (counts[shingle_ids] > 1) & ~frequent_mask, lengths_to_offsets(sizes)
        )

    def __call__(self, index: int, candidates: np.ndarray) -> np.ndarray:
        frequent_overlap = np.bitwise_count(
            self._bits[candidates] & self._bits[index]
        ).sum(axis=1, dtype=np.int64)
        return frequent_overlap + np.minimum(self._rare[candidates], self._rare[index])


def _link_tile(
    scheme: MinHashScheme,
    sets: list[np.ndarray],
    sketches: np.ndarray,
    sides: np.ndarray,
    labels: np.ndarray,
) -> None:
    """Merge ``labels`` in place so that similar documents from different sides share the smaller label."""
    threshold = scheme.exact_threshold
    min_estimate = scheme.min_estimate
    sizes = np.array(list(map(len, sets)))
    bound = _OverlapBound(sets) if len(sets) >= _DENSE_TILE_THRESHOLD else None

    def meets_threshold(overlap, total_size):
        return (
            overlap * threshold.denominator
            >= (total_size - overlap) * threshold.numerator
        )

    for i in range(1, len(sets)):
        is_comparable = (sides[:i] != sides[i]) | (sides[i] == _ANY_SIDE)
        candidates = np.flatnonzero(is_comparable & (labels[:i] != labels[i]))
        estimates = scheme.estimate(sketches[candidates], sketches[i])
        passing = np.flatnonzero(estimates >= min_estimate)
        if bound:
            passing = passing[
                meets_threshold(
                    bound(i, candidates[passing]), sizes[i] + sizes[candidates[passing]]
                )
            ]
        candidates = candidates[passing[np.argsort(-estimates[passing])]]
        while len(candidates):
            j, candidates = candidates[0], candidates[1:]
            if meets_threshold(
                len(np.intersect1d(sets[i], sets[j], assume_unique=True)),
                sizes[i] + sizes[j],
            ):
                min_label, max_label = sorted((labels[i], labels[j]))
                labels[labels == max_label] = min_label
                candidates = candidates[labels[candidates] != min_label]


def _link_tiles(scheme: MinHashScheme, layout: pa.Schema, batches):
    """Verify the matches within each tile. The output retains ``text`` only for rows marked ``sliced``."""
    for rows in rebatch_by_key(batches, "tile"):
        sets, sketch_chunks = [], []
        for chunk in text_slices(rows["text"]):
            shingles, offsets = shingle_sets(rows["text"][chunk], scheme.shingle_words)
            sets += np.split(shingles, offsets[1:-1])
            sketch_chunks.append(scheme.sketches(scheme.samples(shingles, offsets)))
        sides, labels, is_centre = (
            np.array(rows[name]) for name in ("side", "label", "is_centre")
        )
        sketches = np.concatenate(sketch_chunks)
        in_core = np.zeros(len(rows), bool)
        for tile in (
            slice(*bounds) for bounds in pairwise(run_offsets(rows["tile"].to_numpy()))
        ):
            _link_tile(scheme, sets[tile], sketches[tile], sides[tile], labels[tile])
            in_core[tile] = np.isin(labels[tile], labels[tile][is_centre[tile]])
        texts = pc.if_else(rows["sliced"], rows["text"], None)
        yield to_record_batch(
            [
                rows["cluster"],
                rows["doc_id"],
                labels,
                in_core,
                rows["n_shingles"],
                texts,
            ],
            layout,
        )


def _linked(seated: DataFrame, scheme: MinHashScheme, **seat: str) -> DataFrame:
    rows = seated.select("cluster", "doc_id", "n_shingles", "text", *columns(**seat))
    link_fn = partial(_link_tiles, scheme, arrow_schema(_LABELLED_SCHEMA))
    return (
        rows.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(link_fn, _LABELLED_SCHEMA)
    )


def _link_within_slices(
    texts: DataFrame, clustered: DataFrame, scheme: MinHashScheme, slice_shingles: int
) -> DataFrame:
    n_slices = f"ceil(sum({_slice_weight(slice_shingles)}) / {slice_shingles})"
    stats = clustered.groupBy("cluster").agg(
        *columns(n_slices=n_slices, centre="max_by(node, struct(central, node))")
    )
    large_clusters = broadcast_if_small(
        settle(stats.filter("n_slices > 1"), "large-clusters")
    )
    assignments = clustered.join(large_clusters, "cluster", "left").selectExpr(
        "doc_id",
        "text_hash",
        "cluster",
        "n_shingles",
        "nvl(n_slices, 1) AS n_slices",
        "node <=> centre AS is_centre",
    )
    hashed = texts.selectExpr("*", "xxhash64(text) AS text_hash")
    assigned = hashed.join(
        broadcast_if_small(settle(assignments, "cluster-seats"), "64"),
        ["doc_id", "text_hash"],
    ).distinct()
    slice_ids = (
        "if(is_centre, sequence(0L, n_slices - 1), array(pmod(text_hash, n_slices)))"
    )
    linked = _linked(
        assigned.selectExpr("*", f"explode({slice_ids}) AS slice"),
        scheme,
        tile="xxhash64(cluster, slice)",
        side=f"{_ANY_SIDE}L",
        label="doc_id",
        is_centre="is_centre",
        sliced="n_slices > 1 AND (slice = 0 OR NOT is_centre)",
    )
    return settle(linked, "linked-slices")


def _select_sliced_members(linked: DataFrame) -> DataFrame:
    return linked.filter("text IS NOT NULL").selectExpr("*", "xxhash64(text) AS member")


def _slice_counts(sliced: DataFrame, slice_shingles: int) -> DataFrame:
    """Count the outlier slices and core slices needed for each cluster that has outliers."""
    weight = _slice_weight(slice_shingles)
    counts = sliced.groupBy("cluster").agg(
        *columns(
            n_outer=f"ceil(sum(if(in_core, 0, {weight})) / {slice_shingles})",
            n_core=f"ceil(sum(if(in_core, {weight}, 0)) / {slice_shingles})",
        )
    )
    return settle(counts.filter("n_outer > 0"), "slice-counts")


def _link_across_slices(
    sliced: DataFrame, shapes: DataFrame, scheme: MinHashScheme
) -> DataFrame:
    """Reassign members to slices, numbering outlier slices first, and compare each outlier slice with every slice."""
    slice_id = "if(in_core, n_outer + pmod(member, n_core), pmod(member, n_outer))"
    assigned = (
        sliced.join(broadcast_if_small(shapes), "cluster")
        .selectExpr("*", f"{slice_id} AS slice")
        .selectExpr(
            "*",
            "explode(sequence(0L, n_outer - 1 + if(in_core, 0, n_core))) AS partner",
        )
    )
    return _linked(
        assigned,
        scheme,
        tile="xxhash64(cluster, least(slice, partner), greatest(slice, partner))",
        side=f"if(slice = partner, {_ANY_SIDE}, slice)",
        label="label",
        is_centre="FALSE",
        sliced="FALSE",
    )


def _find_unresolved_buckets(bucket_rows: DataFrame, slice_shingles: int) -> DataFrame:
    """Return the rows of buckets whose members are not all connected, with each bucket's ``n_slices``.

    Buckets that have identical members and fit in one slice are deduplicated.
    """
    stats = bucket_rows.groupBy("band").agg(
        *columns(
            is_open="min(label) != max(label)",
            n_slices=f"ceil(sum({_slice_weight(slice_shingles)}) / {slice_shingles})",
            roster="bit_xor(xxhash64(doc_id, member))",
        )
    )
    grouped = stats.filter("is_open").groupBy(
        "n_slices", *columns(same="if(n_slices = 1, roster, band)")
    )
    return settle(
        bucket_rows.join(grouped.agg(*columns(band="min(band)")).drop("same"), "band"),
        "open-buckets",
    )


def _link_within_buckets(
    members: DataFrame, scheme: MinHashScheme, slice_shingles: int
) -> tuple[DataFrame, DataFrame]:
    """Link members within their LSH buckets. Return the links and new clusters of members that may have more.

    A bucket that fits in one slice is fully resolved. A larger bucket is compared slice by slice, which is
    enough to connect a dense one. If it is still unresolved after the last pass, its members are returned.
    """
    bands = per_text(partial(_compute_signatures, scheme), _SIGNATURE_SCHEMA)(
        F.col("text")
    )["bands"].alias("bands")
    keys = ["doc_id", "member"]
    with_bands = settle(members.select(*keys, "n_shingles", bands), "drifting")
    texts = members.select(*keys, "text")
    labels = connected_components(members.select("doc_id", "label")).toDF(
        "doc_id", "label"
    )

    def get_unresolved_rows(bands_expr: str) -> DataFrame:
        bucket_rows = with_bands.join(labels, "doc_id", "left").selectExpr(
            *keys,
            "n_shingles",
            "coalesce(label, doc_id) AS label",
            f"explode({bands_expr}) AS band",
        )
        return _find_unresolved_buckets(bucket_rows, slice_shingles)

    for start, stop in pairwise([*_FIRST_BANDS, _FIRST_BANDS[-1] + scheme.n_samples]):
        bucket_rows = get_unresolved_rows(f"slice(bands, {start + 1}, {stop - start})")
        bucket_rows = (
            bucket_rows.filter("n_slices = 1")
            if start == _FIRST_BANDS[-1]
            else bucket_rows
        )
        new_links = _linked(
            bucket_rows.join(texts, keys).selectExpr("*", "band AS cluster"),
            scheme,
            tile="xxhash64(band, pmod(xxhash64(band, member), n_slices))",
            side=f"{_ANY_SIDE}L",
            label="label",
            is_centre="FALSE",
            sliced="FALSE",
        )
        labels = connected_components(
            labels.union(new_links.select(labels.columns))
        ).toDF(*labels.columns)
    oversized = get_unresolved_rows("bands").filter("n_slices > 1")
    components = connected_components(oversized.select("member", "band")).toDF(
        "member", "parent"
    )
    pending = (
        oversized.select(*keys, "n_shingles", "label")
        .distinct()
        .join(components, "member", "left")
    )
    pending = settle(
        pending.selectExpr("* EXCEPT (parent)", "coalesce(parent, member) AS cluster"),
        "open-members",
    )
    cores = (
        pending.groupBy("cluster", "label")
        .count()
        .groupBy("cluster")
        .agg(*columns(core="max(struct(count, label))"))
    )
    reclustered = pending.join(
        broadcast_if_small(settle(cores, "cores")), "cluster"
    ).join(texts, keys)
    return labels, reclustered.selectExpr("*", "label = core.label AS in_core").select(
        members.columns
    )


def _link_outliers(
    members: DataFrame, scheme: MinHashScheme, slice_shingles: int
) -> list[DataFrame]:
    """Return DataFrames of ``doc_id`` and ``label`` with the links missed by slicing large clusters."""
    if (
        members.filter("NOT in_core").isEmpty()
        or (families := group_outliers(members, scheme)) is None
    ):
        return []
    outliers = members.join(broadcast_if_small(settle(families, "families")), "member")
    unresolved = members.filter("in_core").union(
        outliers.filter("family IS NULL").select(members.columns)
    )
    family_members = outliers.filter("family IS NOT NULL")
    links = []
    if not family_members.isEmpty():
        reclustered = family_members.selectExpr(
            "member AS node",
            "doc_id",
            "member AS text_hash",
            "n_shingles",
            "family AS cluster",
            "central",
        )
        links.append(
            _link_within_slices(
                members.select("doc_id", "text"), reclustered, scheme, slice_shingles
            )
        )
        unresolved = unresolved.union(_select_sliced_members(links[0]))
    slice_counts = _slice_counts(unresolved, slice_shingles)
    if not (
        chained_clusters := slice_counts.filter(f"n_outer > {_MAX_OUTLIER_SLICES}")
    ).isEmpty():
        chained_clusters = broadcast_if_small(chained_clusters)
        chained, unchained = (
            unresolved.join(chained_clusters, "cluster", how)
            for how in ("left_semi", "left_anti")
        )
        bucket_links, remaining = _link_within_buckets(chained, scheme, slice_shingles)
        links, unresolved = [*links, bucket_links], unchained.unionByName(remaining)
        slice_counts = _slice_counts(unresolved, slice_shingles)
    return [
        *links,
        _link_across_slices(unresolved, slice_counts, scheme)
        .select("doc_id", "label")
        .distinct(),
    ]


def near_duplicate_components(
    docs: DataFrame,
    scheme: MinHashScheme = MinHashScheme(),
    max_screened: int = MAX_SCREENED_BUCKET,
    slice_shingles: int = SLICE_SHINGLES,
) -> DataFrame:
    """Assign each document to a connected component of near-duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest doc_id in the component) and ``kept``
    (whether that is the document's own id).

    Two documents are linked if the Jaccard similarity of their shingle sets is at least the scheme's threshold.
    ``max_screened`` and ``slice_shingles`` limit the work per task and do not affect the result.
    """
    texts = select_id_and_text(docs)
    signature = per_text(partial(_compute_signatures, scheme), _SIGNATURE_SCHEMA)(
        F.col("text")
    ).alias("signature")
    signatures = repartition_small_scan(texts).select(
        "doc_id", F.xxhash64("text").alias("text_hash"), signature
    )
    signatures = settle(
        signatures.select("doc_id", "text_hash", "signature.*"), "signatures"
    )
    linkable = signatures.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    first_doc = "min(struct(doc_id, text_hash, n_shingles, bands, sketch))"
    representatives = linkable.groupBy("node", "digest").agg(*columns(first=first_doc))
    distinct_sets = settle(
        representatives.select("node", "digest", "first.*"), "distinct-sets"
    )
    clustered = settle(
        _cluster_candidates(distinct_sets, scheme, max_screened), "clustered-sets"
    )
    slice_links = _link_within_slices(texts, clustered, scheme, slice_shingles)
    exact_links = linkable.join(
        distinct_sets.selectExpr("node", "digest", "doc_id AS label"),
        ["node", "digest"],
    )
    links = [
        exact_links,
        slice_links,
        *_link_outliers(_select_sliced_members(slice_links), scheme, slice_shingles),
    ]
    edges = reduce(DataFrame.union, (df.select("doc_id", "label") for df in links))
    components = connected_components(edges.filter("doc_id != label")).toDF(
        "doc_id", "parent"
    )
    return signatures.join(broadcast_if_small(components), "doc_id", "left").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(parent, doc_id) AS component_id",
        "parent IS NULL AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, scheme: MinHashScheme = MinHashScheme()
) -> DataFrame:
    """Keep the document with the smallest doc_id in each component, deduplicating its rows by text."""
    id_counts = (
        near_duplicate_components(docs, scheme)
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id", "kept")
        .count()
    )
    affected_ids = settle(
        id_counts.filter("NOT kept OR count > 1").drop("count"), "near-duplicates"
    )

    def filter_by_ids(ids: DataFrame, how: str) -> DataFrame:
        ids = broadcast_if_small(ids, "16")
        return docs.join(ids, docs["doc_id"] == ids["doc_id"], how)

    unaffected_docs = filter_by_ids(affected_ids, "left_anti")
    repeated_ids = affected_ids.filter("kept")
    if repeated_ids.isEmpty():
        return unaffected_docs
    return unaffected_docs.union(
        filter_by_ids(repeated_ids, "left_semi").dropDuplicates(["doc_id", "text"])
    )
