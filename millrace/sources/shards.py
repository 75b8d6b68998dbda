"""Store numbered samples in zstd-compressed Parquet shards, with an index of each shard's sample range."""

import math
from collections.abc import Iterable, Iterator
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.keyed_random import random_bits
from millrace.functions.sql import columns, literal, quoted
from millrace.runtime import materialize, create_small_dataframe
from millrace.sources.store import get_current_version_path, publish, write_rows

SHARD_BYTES = 128 << 20
_MIN_SHARDS = 8
# Each broadcast shard number takes four bytes; this many shards hold half a petabyte.
_MAX_BROADCAST_SHARDS = 4_000_000
_INDEX_SCHEMA = (
    "shard_no int, first_sample_no bigint, last_sample_no bigint, n_samples bigint"
)


def compute_shard_size(n_samples: int, n_bytes: int) -> int:
    """Return the samples per shard for shards of about ``SHARD_BYTES``. Small datasets still get several shards."""
    return max(1, math.ceil(n_samples / max(_MIN_SHARDS, n_bytes / SHARD_BYTES)))


class ShardedDataset:
    """The current version of a sharded dataset, stored as ``shards/shard_no=N/`` and ``index/``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        root = get_current_version_path(spark, folder)
        self.shard_folder = f"{root}/shards"
        self.schema = spark.read.parquet(f"{root}/schema").schema
        self.index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{root}/index")

    @classmethod
    def write(
        cls, samples_df: DataFrame, folder: str, samples_per_shard: int
    ) -> "ShardedDataset":
        """Write samples as shards, replacing any previous version. ``sample_no`` must be contiguous from 0.

        Rows are written without a shuffle. The input should be range-partitioned by ``sample_no``, as it is
        after an ``Ordering``, or every shard ends up in many small files.
        """
        spark = samples_df.sparkSession
        sharded_df = samples_df.selectExpr(
            "*", f"int(sample_no div {samples_per_shard}) AS shard_no"
        )

        def write_version(path: str) -> None:
            sorted_df = sharded_df.sortWithinPartitions("shard_no", "sample_no")
            sorted_df.write.partitionBy("shard_no").parquet(
                f"{path}/shards", compression="zstd"
            )
            write_rows(spark, [], sharded_df.schema, f"{path}/schema")
            written_df = spark.read.schema(sharded_df.schema).parquet(f"{path}/shards")
            index_aggs = columns(
                first_sample_no="min(sample_no)",
                last_sample_no="max(sample_no)",
                n_samples="count(*)",
            )
            written_df.groupBy("shard_no").agg(*index_aggs).write.parquet(
                f"{path}/index"
            )

        return cls(spark, publish(spark, folder, write_version))

    def __len__(self) -> int:
        return self.index.selectExpr("coalesce(sum(n_samples), 0)").first()[0]

    def read(self, shard_numbers: Iterable[int] | None = None) -> DataFrame:
        """Read the given shards, or all shards by default. No other shard is listed or opened."""
        reader = self.spark.read.schema(self.schema).option(
            "basePath", self.shard_folder
        )
        if shard_numbers is None:
            return reader.parquet(self.shard_folder)
        paths = [
            f"{self.shard_folder}/shard_no={shard_no}" for shard_no in shard_numbers
        ]
        return (
            reader.parquet(*paths)
            if paths
            else create_small_dataframe(self.spark, [], self.schema)
        )

    def lookup(self, sample_numbers: Iterable[int]) -> DataFrame:
        """Like ``fetch`` for a few sample numbers, which are deduplicated. Only the matching shards are listed."""
        numbers = sorted(set(sample_numbers))
        numbers_expr = f"cast({literal(numbers)} AS array<bigint>)"
        shards_df = self.index.filter(
            f"exists({numbers_expr}, number -> number BETWEEN first_sample_no AND last_sample_no)"
        )
        matched_df = (
            self.read(row.shard_no for row in shards_df.collect())
            .filter(F.col("sample_no").isin(numbers))
            .selectExpr("TRUE AS is_found", "*")
        )
        requests_df = create_small_dataframe(
            self.spark, [(number,) for number in numbers], "sample_no bigint"
        )
        return requests_df.join(matched_df, "sample_no", "left").fillna(
            {"is_found": False}
        )

    def fetch(self, requests_df: DataFrame) -> DataFrame:
        """Left join a DataFrame of any size to the samples on ``sample_no``, adding an ``is_found`` flag.

        A semi join selects the shards that contain a requested sample, which enables dynamic partition pruning.
        To avoid skew from hot keys, the join key is salted with the request's partition ID, so a sample is
        shuffled once for each partition that requests it.
        """
        sample_columns = [name for name in self.schema.names if name != "sample_no"]
        if conflicting_cols := {"is_found", *sample_columns} & set(requests_df.columns):
            raise ValueError(
                f"The requests have columns that the samples have too: {', '.join(sorted(conflicting_cols))}"
            )
        stats_exprs = (
            "count(*)",
            "coalesce(max(n_samples), 1)",
            "coalesce(sum(n_samples), 0)",
        )
        n_shards, samples_per_shard, n_samples = self.index.selectExpr(
            *stats_exprs
        ).first()
        salted_df = materialize(
            requests_df.selectExpr("*", "spark_partition_id() AS _asker"), "requests"
        )
        keys_df = (
            salted_df.filter(f"sample_no BETWEEN 0 AND {n_samples - 1}")
            .select("sample_no", "_asker")
            .distinct()
        )
        shards_df = keys_df.selectExpr(
            f"int(sample_no DIV {samples_per_shard}) AS shard_no"
        ).distinct()
        shard_filter_df = (
            F.broadcast(shards_df) if n_shards <= _MAX_BROADCAST_SHARDS else shards_df
        )
        matched_df = (
            self.read()
            .join(shard_filter_df, "shard_no", "left_semi")
            .join(keys_df, "sample_no")
        )
        return salted_df.join(matched_df, ["sample_no", "_asker"], "left").selectExpr(
            *map(quoted, requests_df.columns),
            "shard_no IS NOT NULL AS is_found",
            *map(quoted, sample_columns),
        )

    def shuffled_groups(
        self, seed: int, shards_per_group: int
    ) -> Iterator[tuple[list[int], range]]:
        """Shuffle the shards into groups, yielding each group's shard numbers and its sample positions in the epoch."""
        shuffled_df = self.index.orderBy(
            F.expr(random_bits(seed, "shard_no")), "shard_no"
        )
        positions = range(0)
        for group in batched(shuffled_df.toLocalIterator(), shards_per_group):
            positions = range(
                positions.stop, positions.stop + sum(shard.n_samples for shard in group)
            )
            yield [shard.shard_no for shard in group], positions
