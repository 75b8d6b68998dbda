"""Global row numbering without an unpartitioned window.

``row_number()`` over a whole table moves all rows to one task. Instead, rows are range-partitioned
into buckets, the buckets are counted, and a row's position is its bucket's offset plus its rank in
the bucket. Bucket assignment depends only on the key, so lost partitions are recomputed identically.

The key column is scanned several times; materialize the input first if it is expensive to compute.
"""

import math
from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame

from millrace.functions.keyed_random import Seed, random_bits, uniform
from millrace.functions.sql import all_of, any_of, array, columns, literal, quoted

_ROWS_PER_BUCKET = 2_000_000
# These two limit the data collected to the driver: one count and a few sampled keys per bucket.
_MAX_BUCKETS = 65_536
_SAMPLES_PER_BUCKET = 32


def _with_bucket(df: DataFrame, key_expr: str, bounds: Sequence) -> DataFrame:
    """Add ``_bucket``, the number of ``bounds`` at or below ``key_expr``, using binary search."""
    if not bounds:
        return df.selectExpr("*", "0 AS _bucket")
    strides = array(str(1 << bit) for bit in reversed(range(len(bounds).bit_length())))
    search_step = f"_passed + if({key_expr} >= get({literal(bounds)}, _passed + _stride - 1), _stride, 0)"
    return df.selectExpr(
        "*", f"aggregate({strides}, 0, (_passed, _stride) -> {search_step}) AS _bucket"
    )


@dataclass(frozen=True)
class Ordering:
    """A total ordering of a DataFrame's rows, created by ``order_by_key`` or ``order_randomly``.

    ``bounds`` holds the lower bound of the first sort key for every bucket except the first.
    ``starts`` holds each bucket's starting offset, followed by the total row count.
    """

    rows: DataFrame
    sort_keys: Sequence[str]
    bounds: Sequence
    starts: Sequence[int]

    @property
    def n_rows(self) -> int:
        """The number of rows."""
        return self.starts[-1]

    def _dealt(self, df: DataFrame) -> DataFrame:
        return _with_bucket(df, self.sort_keys[0], self.bounds).repartitionById(
            len(self.bounds) + 1, "_bucket"
        )

    def _number(
        self, bucketed_df: DataFrame, output_col: str, start: int = 0
    ) -> DataFrame:
        rank = f"row_number() OVER (PARTITION BY _bucket ORDER BY {', '.join(self.sort_keys)})"
        position = f"{literal(self.starts)}[_bucket] + {rank} + {literal(start - 1)}"
        return bucketed_df.selectExpr(
            "* EXCEPT (_bucket)", f"{position} AS {quoted(output_col)}"
        )

    def numbered(self, output_col: str = "row_no", start: int = 0) -> DataFrame:
        """Return the rows with consecutive row numbers beginning at ``start``.

        Requires one shuffle, after which each partition holds a contiguous range of row numbers.
        """
        return self._number(self._dealt(self.rows), output_col, start)

    def numbered_with(
        self, payload_df: DataFrame, join_key: str, output_col: str = "row_no"
    ) -> DataFrame:
        """Number the rows and left-join ``payload_df`` in a single shuffle. ``join_key`` must be unique in both."""
        union_df = self.rows.selectExpr("*", "TRUE AS _is_ordered").unionByName(
            payload_df, allowMissingColumns=True
        )
        agg_exprs = {
            column: f"first({quoted(column)}) IGNORE NULLS"
            for column in union_df.columns
            if column != join_key
        }
        joined_df = (
            self._dealt(union_df)
            .groupBy("_bucket", quoted(join_key))
            .agg(*columns(**agg_exprs))
        )
        return self._number(
            joined_df.filter("_is_ordered").drop("_is_ordered"), output_col
        )

    def _bucket_holding(self, position: int) -> str:
        bucket = bisect_right(self.starts, position) - 1
        conditions = []
        if bucket > 0:
            conditions.append(
                f"{self.sort_keys[0]} >= {literal(self.bounds[bucket - 1])}"
            )
        if bucket < len(self.bounds):
            conditions.append(f"{self.sort_keys[0]} < {literal(self.bounds[bucket])}")
        return all_of(conditions)

    def _sorts_before(self, values: Sequence) -> str:
        condition = "FALSE"
        for key, value in reversed(
            list(zip(self.sort_keys, map(literal, values), strict=True))
        ):
            condition = f"({key} < {value} OR {key} = {value} AND {condition})"
        return condition

    def cuts(self, positions: Sequence[int]) -> list[str]:
        """Return, for each position, a SQL predicate matching exactly the rows before it.

        Only the keys in the buckets containing those positions are sorted, so a table can be split
        into exact sizes without a full shuffle.
        """
        valid_positions = [position for position in positions if position < self.n_rows]
        candidates_df = self.rows.filter(
            any_of(map(self._bucket_holding, valid_positions))
        )
        numbered_df = self._number(self._dealt(candidates_df), "_position")
        boundary_df = numbered_df.filter(
            any_of(f"_position = {position}" for position in valid_positions)
        )
        boundary_keys = {
            position: values
            for position, *values in boundary_df.selectExpr(
                "_position", *self.sort_keys
            ).collect()
        }
        return [
            (
                self._sorts_before(boundary_keys[position])
                if position in valid_positions
                else "TRUE"
            )
            for position in positions
        ]


def _choose_bucket_count(
    df: DataFrame, n_rows: int, rows_per_bucket: int = _ROWS_PER_BUCKET
) -> int:
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return min(max(parallelism, math.ceil(n_rows / rows_per_bucket)), _MAX_BUCKETS)


def _build_ordering(
    df: DataFrame, sort_keys: Sequence[str], bounds: Sequence
) -> Ordering:
    bucket_sizes = dict(
        _with_bucket(df, sort_keys[0], bounds).groupBy("_bucket").count().collect()
    )
    offsets = accumulate(
        (bucket_sizes.get(bucket, 0) for bucket in range(len(bounds) + 1)), initial=0
    )
    return Ordering(df, sort_keys, bounds, list(offsets))


def order_by_key(
    df: DataFrame,
    key: str,
    n_rows: int | None = None,
    rows_per_bucket: int = _ROWS_PER_BUCKET,
) -> Ordering:
    """Order by a unique, non-null integer or string column. Strings are compared as UTF-8 bytes.

    Bucket bounds are sample quantiles, so unevenly distributed keys do not cause skew.
    ``n_rows`` is only used to size the buckets; passing even an estimate avoids a count.
    """
    n_rows = df.count() if n_rows is None else n_rows
    sample_fraction = (
        _SAMPLES_PER_BUCKET
        * _choose_bucket_count(df, n_rows, rows_per_bucket)
        / max(n_rows, 1)
    )
    sample_df = df.selectExpr(quoted(key)).filter(
        f"{uniform('bounds', quoted(key))} < {literal(sample_fraction)}"
    )
    sampled_keys = sorted(value for (value,) in sample_df.collect())
    return _build_ordering(
        df, [quoted(key)], sampled_keys[_SAMPLES_PER_BUCKET::_SAMPLES_PER_BUCKET]
    )


def order_randomly(
    df: DataFrame, key: str, seed: Seed, n_rows: int | None = None
) -> Ordering:
    """Order pseudo-randomly by a hash of ``seed`` and a unique, non-null integer or string column."""
    n_buckets = _choose_bucket_count(df, df.count() if n_rows is None else n_rows)
    bounds = [bucket * 2**64 // n_buckets - 2**63 for bucket in range(1, n_buckets)]
    return _build_ordering(df, [random_bits(seed, quoted(key)), quoted(key)], bounds)


def rank_by_fraction(
    df: DataFrame, fraction_col: str, output_col: str = "rank_no", n_buckets: int = 1024
) -> DataFrame:
    """Add a descending rank by ``fraction_col``: 1 plus the number of rows with a higher value.

    Values must be non-null and between 0 and 1. Ties are aggregated before the window is applied,
    so even a very frequent value contributes only one row.
    """
    value = quoted(fraction_col)
    value_counts_df = (
        df.groupBy(value)
        .count()
        .selectExpr("*", f"int((1 - {value}) * {n_buckets}) AS _band")
    )
    bucket_sizes = dict(value_counts_df.groupBy("_band").sum("count").collect())
    offsets = accumulate(
        (bucket_sizes.get(bucket, 0) for bucket in range(n_buckets)), initial=1
    )
    n_higher_in_bucket = (
        f"sum(count) OVER (PARTITION BY _band ORDER BY {value} DESC) - count"
    )
    ranks_df = value_counts_df.selectExpr(
        value,
        f"{literal(offsets)}[_band] + {n_higher_in_bucket} AS {quoted(output_col)}",
    )
    return df.join(ranks_df, fraction_col).selectExpr(
        *map(quoted, [*df.columns, output_col])
    )


def get_latest_records(
    df: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Return the row with the highest ``version_col`` for each key.

    Rows with the same key and version must be exact duplicates. Uses an aggregate rather than a
    window, so hot keys are partially aggregated before the shuffle.
    """
    agg_exprs = {
        name: f"max_by({quoted(name)}, {quoted(version_col)})"
        for name in df.columns
        if name not in keys
    }
    return df.groupBy(*map(quoted, keys)).agg(*columns(**agg_exprs))
