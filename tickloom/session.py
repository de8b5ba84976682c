"""Spark session helpers and shared storage for intermediate results."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from threading import Lock

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickloom.sources.files import Folder

# These settings tune Spark for the library's workloads; they do not affect results.
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Spark retains past query plans in memory even when the UI is disabled.
    "spark.sql.ui.retainedExecutions": "20",
    "spark.sql.session.timeZone": "UTC",
    # Window frames cost far more CPU per byte than the default partition size assumes.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # One feature plan generates more classes than the default codegen cache holds, so without this
    # every micro-batch would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Keep the state of long-running streams on executor disks rather than on the JVM heap.
STREAMING_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_ADAPTIVE_CACHE_KEY = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Streaming queries cache their micro-batches from multiple threads.
_CACHE_LOCK = Lock()
# Cleanup callbacks for this thread's innermost `scratch_space`.
_CLEANUP_STACK: ContextVar[ExitStack | None] = ContextVar("removals", default=None)


def build_session(
    app_name: str = "tickloom",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. `master` defaults to the one passed to `spark-submit`."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach: the session's `spark.checkpoint.dir`.

    Only a local session without that setting falls back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickloom-"))
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """Return a new, unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/tickloom/{purpose}-{uuid.uuid4().hex}"


def new_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Like `new_work_dir`, but the path is deleted when the enclosing `scratch_space`, if any, exits."""
    root_dir = Folder(spark, f"{get_shared_dir(spark)}/tickloom")
    name = root_dir.reserve("scratch", prefix=f"{purpose}-")
    if cleanup_stack := _CLEANUP_STACK.get():
        cleanup_stack.callback(root_dir.discard, name)
    return root_dir / name


@contextmanager
def scratch_space() -> Iterator[None]:
    """On exit, delete the intermediate results that this thread wrote inside the block.

    DataFrames are lazy, so write or collect any that were built in the block before it exits.
    """
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_CLEANUP_STACK.reset, _CLEANUP_STACK.set(cleanup_stack))
        yield


def store(rows: DataFrame, path: str) -> None:
    """Write `rows` to a new Parquet directory and clean up the query's shuffle files."""
    with overridden(rows.sparkSession, _SHUFFLE_CLEANUP_KEY, "true"):
        rows.write.parquet(path)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write `rows` to the shared directory and read them back, so they survive executor loss."""
    path = new_scratch_dir(rows.sparkSession, purpose)
    store(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def ensure_min_partitions(rows: DataFrame, key: str) -> DataFrame:
    """Repartition a scan by `key` if it has fewer partitions than cores. Use before costly decoding."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism, key)
        if rows.rdd.getNumPartitions() < parallelism
        else rows
    )


def create_small_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: StructType
) -> DataFrame:
    """Create a small DataFrame through Arrow, so that reading it needs no Python worker."""
    columns = {name: [row[name] for row in rows] for name in schema.names}
    return spark.createDataFrame(pa.table(columns), schema)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


@contextmanager
def overridden(
    spark: SparkSession, setting: str, value: str | int | None
) -> Iterator[None]:
    """Override a session setting for the duration of the block, unless `value` is None."""
    original_value = spark.conf.get(setting, None)
    if value is not None:
        spark.conf.set(setting, value)
    try:
        yield
    finally:
        if original_value is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, original_value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` until the block exits. Lineage is preserved, so lost partitions are recomputed."""
    # Without AQE coalescing, even a tiny cached result keeps all shuffle partitions, one file each.
    with _CACHE_LOCK, overridden(rows.sparkSession, _ADAPTIVE_CACHE_KEY, "true"):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
