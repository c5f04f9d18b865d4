"""Working folders in the shared storage that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from hazeline.sources.files import HadoopFileSystem

_CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

# Without this setting, a cached aggregate keeps all of its shuffle partitions regardless of its size.
_CACHED_PARTITIONING_SETTING = (
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
)

# Shuffle files are not reused once a result is materialized. Without this setting, they remain until garbage collection.
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_cleanup: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    root = (
        spark.conf.get(_CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if not is_local(spark):
        raise ValueError(
            f"set {_CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="hazeline-"))
    return spark.sparkContext.getCheckpointDir()


def create_workspace(spark: SparkSession, job_name: str) -> str:
    """Create a directory for the tables and checkpoints of a single job run."""
    root = get_shared_root(spark)
    return HadoopFileSystem(spark, root).new_folder(f"{root}/hazeline", job_name)


def materialize(rows: DataFrame) -> DataFrame:
    """Truncate the lineage of ``rows`` by writing them to shared storage, where they survive executor loss.

    Reading the Parquet back also gives the optimizer accurate size statistics and lets each consumer prune columns.
    """
    spark = rows.sparkSession
    root = get_shared_root(spark)
    fs = HadoopFileSystem(spark, root)
    path = fs.new_temporary_folder(f"{root}/hazeline")
    if cleanup_stack := _cleanup.get():
        cleanup_stack.callback(fs.release, path)
    with _temporarily_enable(spark, _SHUFFLE_CLEANUP_SETTING):
        rows.write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def short_lived_stages() -> Iterator[None]:
    """Clean up files written by :func:`materialize` in this block when it exits, rather than at application exit."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_cleanup.reset, _cleanup.set(cleanup_stack))
        yield


def materialize_and_clean_up(
    func: Callable[..., DataFrame],
) -> Callable[..., DataFrame]:
    """Decorate ``func`` to materialize its output and then clean up its materialized intermediate results."""

    @wraps(func)
    def wrapper(*args: object, **kwargs: object) -> DataFrame:
        with ExitStack() as cleanup_stack:
            token = _cleanup.set(cleanup_stack)
            try:
                result_df = func(*args, **kwargs)
            finally:
                _cleanup.reset(token)
            return materialize(result_df)

    return wrapper


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` until the context exits. Lineage is preserved, so lost blocks are recomputed."""
    with _temporarily_enable(rows.sparkSession, _CACHED_PARTITIONING_SETTING):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def _temporarily_enable(spark: SparkSession, setting: str) -> Iterator[None]:
    previous_value = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, previous_value)
