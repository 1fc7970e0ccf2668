"""Spark session setup for the CLI, and session utilities used by the operators."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

RECOMMENDED_CONFIG = {
    # Without this, streaming queries accumulate checkpoint files from every micro-batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A job generates more classes than the default cache size of 100, and every batch reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Stages chain several sorts and aggregations, each reserving a memory page (up to 64 MB by default).
    "spark.buffer.pageSize": "4m",
    # Capturing the Python call site of every column slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Streaming state retains every ID seen, so it eventually outgrows the default in-memory state store.
ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_STREAM_START_LOCK = threading.Lock()


def build_session(
    app_name: str = "flockplan", config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended config. The library also works with any other session."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**RECOMMENDED_CONFIG, **(config or {})})
        .getOrCreate()
    )


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks a stage needs to fully utilize the cluster.

    This is the configured shuffle partition count, with a minimum of one task per core. Spark's default of 200
    is ignored in local mode but used on a cluster, which may still scale up.
    """
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    num_partitions = initial_partitions or spark.conf.get(
        _SHUFFLE_PARTITIONS_KEY, "1" if _is_local(spark) else "200"
    )
    return max(int(num_partitions), spark.sparkContext.defaultParallelism)


@contextmanager
def stream_defaults(
    spark: SparkSession, further: Mapping[str, str] | None = None
) -> Iterator[None]:
    """Default streams started in this context to the RocksDB state store and :func:`task_count` partitions.

    Both are fixed for the lifetime of a stream, and Spark never coalesces state partitions, even empty ones.
    ``further`` supplies additional defaults. Settings already configured on the session are never overridden.
    """
    with _STREAM_START_LOCK:
        defaults = {
            _SHUFFLE_PARTITIONS_KEY: str(task_count(spark)),
            _STATE_STORE_PROVIDER_KEY: ROCKSDB_STATE_STORE_PROVIDER,
            **(further or {}),
        }
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session without that setting falls back on a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not shared_dir:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="flockplan-")
    if checkpoint_dir is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def get_run_dir(spark: SparkSession) -> str:
    """Return the directory for this application's intermediate tables. It can be deleted after the run ends."""
    return f"{get_shared_dir(spark)}/flockplan/{spark.sparkContext.applicationId}"


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under :func:`get_run_dir`."""
    return f"{get_run_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so the result survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame via Arrow. Unlike one built from a Python list, it is read without Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently to use cores that would otherwise be idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
