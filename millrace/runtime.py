"""Spark session utilities for shared scratch storage, parallelism and small in-memory DataFrames."""

import atexit
import shutil
import tempfile
import threading
import uuid
import weakref
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_scratch_lock = threading.Lock()
_source_lock = threading.Lock()
_registered_sources: weakref.WeakKeyDictionary[SparkSession, set[str]] = (
    weakref.WeakKeyDictionary()
)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in a single JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """A new path below ``spark.checkpoint.dir``, which all executors share.

    A local session without that setting gets a temporary folder that lasts as long as the
    process. A cluster without it is refused, since no other machine could read such a folder.
    """
    sc = spark.sparkContext
    with _scratch_lock:
        root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        if root is None:
            if not is_local(spark):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share"
                )
            root = tempfile.mkdtemp(prefix="millrace-")
            atexit.register(shutil.rmtree, root, ignore_errors=True)
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` to scratch storage and read it back, so it is computed once and survives executor loss."""
    path = new_scratch_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan with fewer partitions than cores, to parallelize expensive per-row work.

    Large inputs already have enough partitions and are returned unchanged, so only small inputs are shuffled.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() >= n_cores:
        return df
    return df.repartition(n_cores)


def repartition_across_cores(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition evenly across all cores, for rows that are expensive to process relative to their size.

    The partition count is explicit because adaptive query execution would otherwise coalesce partitions by size.
    """
    n_files = 0 if df.isStreaming else len(df.inputFiles())
    return df.repartition(
        max(df.sparkSession.sparkContext.defaultParallelism, n_files), *keys
    )


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]], at_most: int = 8
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(at_most) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def broadcast_model[T](spark: SparkSession, model: T) -> Callable[[], T]:
    """Broadcast a model of known size to the executors and return a function that tasks call to load it."""
    model_broadcast = spark.sparkContext.broadcast(cloudpickle.dumps(model))
    return lambda: cloudpickle.loads(model_broadcast.value)


def ensure_source_registered(spark: SparkSession, source: type[DataSource]) -> str:
    """Register a Python data source if needed, make it available on this thread and return its format name."""
    with _source_lock:
        if source.name() not in (
            registered_names := _registered_sources.setdefault(spark, set())
        ):
            spark.dataSource.register(source)
            registered_names.add(source.name())
    # Spark resolves the format name through the thread's active session, which is unset on new threads.
    spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
    return source.name()


def to_struct_type(schema: StructType | str) -> StructType:
    """Parse a DDL string into a ``StructType``, or return an existing ``StructType`` unchanged."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def arrow_schema(schema: StructType | str) -> pa.Schema:
    """Convert a Spark schema to the Arrow schema that Spark uses for data exchange."""
    return to_arrow_schema(to_struct_type(schema))


def to_arrow_table(rows: Iterable[Sequence], schema: StructType | str) -> pa.Table:
    """Convert a small collection of in-memory rows to an Arrow table with the given schema."""
    pa_schema = arrow_schema(schema)
    return pa.Table.from_pylist(
        [dict(zip(pa_schema.names, row, strict=True)) for row in rows], pa_schema
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a small collection of in-memory rows, such as settings or fitted parameters."""
    spark_schema = to_struct_type(schema)
    return spark.createDataFrame(to_arrow_table(rows, spark_schema), spark_schema)
