"""Copy-on-write upserts into a Parquet table that is partitioned by a hash bucket of its key.

An upsert is an anti join and a union, written as a new version like any other output. Only the affected
buckets are read and rewritten; for the rest, the version's manifest points to the existing folder.
Readers scan those folders directly, with no merge on read.

The bucket count increases as the table grows, so updating one key costs about the same at any table size.
Rebucketing rewrites the whole table, but happens at most once each time the table doubles in size.
"""

import json
import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.functions.sql import all_of, quoted
from millrace.runtime import materialize, to_struct_type
from millrace.sources.filesystem import (
    find_paths,
    get_folder_size,
    read_bytes,
    write_bytes,
)
from millrace.sources.store import get_current_version_path, publish, read_paths

BUCKET_BYTES = 256 << 20
# The driver holds one short version name per bucket. Beyond this limit, buckets grow instead and span several files.
MAX_BUCKETS = 1 << 19

_BUCKET_MANIFEST = "_BUCKETS"
# Hashing distributes rows evenly, so a small sample is enough to estimate the bucket size.
_N_SAMPLED_BUCKETS = 4


class Snapshot:
    """A table in ``folder`` that stores the row with the highest ``version_col`` for each value of ``key_cols``.

    A new table gets two buckets per core. Once buckets exceed ``bucket_bytes``, the next upsert that changes any
    rows doubles the bucket count as many times as needed. ``n_buckets`` sets a fixed count instead; changing it
    later also takes effect on the next such upsert.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        key_cols: Sequence[str],
        version_col: str,
        n_buckets: int | None = None,
        bucket_bytes: int = BUCKET_BYTES,
    ) -> None:
        self._spark = spark
        self._folder = folder.rstrip("/")
        self._schema = to_struct_type(schema)
        self._keys = list(map(quoted, key_cols))
        self._version = quoted(version_col)
        self._n_buckets = n_buckets
        self._bucket_bytes = bucket_bytes

    def name(self) -> str | None:
        """Return the current version name, which changes only when the rows do, or ``None`` before the first upsert."""
        path = get_current_version_path(self._spark, self._folder)
        return None if path == self._folder else path.rpartition("/")[2]

    def _homes(self) -> list[str | None]:
        """Read the bucket manifest: the version that stores each bucket's rows, or ``None`` for an empty bucket."""
        name = self.name()
        return (
            json.loads(
                read_bytes(self._spark, f"{self._folder}/{name}/{_BUCKET_MANIFEST}")
            )
            if name
            else []
        )

    def _paths(
        self, manifest: Sequence[str | None], buckets: Iterable[int]
    ) -> list[str]:
        return [
            f"{self._folder}/{manifest[bucket]}/_bucket={bucket}"
            for bucket in buckets
            if manifest[bucket]
        ]

    def _rows(
        self, manifest: Sequence[str | None], buckets: Iterable[int]
    ) -> DataFrame:
        return read_paths(self._spark, self._paths(manifest, buckets), self._schema)

    def read(self) -> DataFrame:
        """Read the current rows with a plain scan."""
        manifest = self._homes()
        return self._rows(manifest, range(len(manifest)))

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows whose keys are in ``keys_df``, which can be any size. Only their buckets are read."""
        manifest = self._homes()
        distinct_keys_df = materialize(
            self._typed(keys_df, self._keys).distinct(), "keys"
        )
        existing_df = self._rows(
            manifest,
            self._buckets_of(distinct_keys_df, len(manifest)) if manifest else (),
        )
        return self._matched(existing_df, distinct_keys_df, "left_semi")

    def folders_in_use(self) -> list[str]:
        """Return the folders of the current version and the versions it references. Only others may be expired."""
        return [
            f"{self._folder}/{name}"
            for name in sorted({self.name(), *self._homes()} - {None})
        ]

    def _typed(self, df: DataFrame, col_names: Iterable[str]) -> DataFrame:
        """Select columns cast to the table's types. Hashes depend on type, so an int key would not match a bigint."""
        types = {
            quoted(field.name): field.dataType for field in self._schema.toNullable()
        }
        return df.select(*(F.col(name).cast(types[name]) for name in col_names))

    def _buckets_needed(self, manifest: Sequence[str | None]) -> int:
        sampled_paths = self._paths(manifest, range(len(manifest)))[:_N_SAMPLED_BUCKETS]
        min_bytes = min(
            (get_folder_size(self._spark, path) for path in sampled_paths), default=0
        )
        # Include empty buckets in the estimate, since adding buckets cannot split a single oversized row.
        estimated_bytes = min_bytes * sum(map(bool, manifest)) / len(manifest)
        n_doublings = math.ceil(math.log2(max(estimated_bytes / self._bucket_bytes, 1)))
        return max(min(len(manifest) << n_doublings, MAX_BUCKETS), len(manifest))

    def _bucket(self, n_buckets: int) -> Column:
        return F.expr(
            f"int(pmod(xxhash64({', '.join(self._keys)}), {n_buckets})) AS _bucket"
        )

    def _buckets_of(self, df: DataFrame, n_buckets: int) -> list[int]:
        return [
            bucket
            for (bucket,) in df.select(self._bucket(n_buckets)).distinct().collect()
        ]

    def _matched(
        self, left_df: DataFrame, right_df: DataFrame, how: str, *conditions: str
    ) -> DataFrame:
        join_condition = all_of(
            [*(f"own.{key} <=> other.{key}" for key in self._keys), *conditions]
        )
        return left_df.alias("own").join(
            right_df.alias("other"), F.expr(join_condition), how
        )

    def _publish(self, df: DataFrame, base_manifest: Sequence[str | None]) -> None:
        def write_version(path: str) -> None:
            bucketed_df = df.select("*", self._bucket(len(base_manifest))).hint(
                "rebalance", "_bucket"
            )
            bucketed_df.write.partitionBy("_bucket").parquet(path)
            written_buckets = {
                int(bucket_path.rpartition("=")[2])
                for bucket_path in find_paths(self._spark, f"{path}/_bucket=*")
            }
            manifest = [
                path.rpartition("/")[2] if bucket in written_buckets else version
                for bucket, version in enumerate(base_manifest)
            ]
            write_bytes(
                self._spark, f"{path}/{_BUCKET_MANIFEST}", json.dumps(manifest).encode()
            )

        publish(self._spark, self._folder, write_version)

    def upsert(self, changes_df: DataFrame) -> None:
        """Insert or replace rows by key, creating the table if needed. Keys must be unique in ``changes_df``.

        Rows that are not newer than the stored row are ignored, so replaying a batch writes nothing.
        """
        manifest = self._homes()
        changes_df = self._typed(changes_df, map(quoted, self._schema.names))
        if not manifest:
            self._publish(
                changes_df,
                [None]
                * (self._n_buckets or 2 * self._spark.sparkContext.defaultParallelism),
            )
            return
        changes_df = materialize(changes_df, "changes")
        existing_df = self._rows(manifest, self._buckets_of(changes_df, len(manifest)))
        upserts_df = self._matched(
            changes_df,
            existing_df,
            "left_anti",
            f"own.{self._version} <= other.{self._version}",
        )
        if affected_buckets := self._buckets_of(upserts_df, len(manifest)):
            n_buckets = self._n_buckets or self._buckets_needed(manifest)
            is_resized = n_buckets != len(manifest)
            base_df = self._rows(
                manifest, range(len(manifest)) if is_resized else affected_buckets
            )
            base_manifest = [None] * n_buckets if is_resized else manifest
            self._publish(
                self._matched(base_df, upserts_df, "left_anti").unionByName(upserts_df),
                base_manifest,
            )
