"""Scratch space in the cluster's shared checkpoint directory.

Results stored here survive executor loss, so their inputs never need to be recomputed. They are
deleted when the application exits, or earlier when created inside ``short_lived_scratch``.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from farehouse.files.storage import ManagedDirectory, Storage
from farehouse.session import is_local, overridden_settings

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar(
    "scratch_clean_up", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    if (
        configured_dir := spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or sc.getCheckpointDir()
    ):
        return configured_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="farehouse-"))
    return sc.getCheckpointDir()


def enable_checkpointing(spark: SparkSession) -> None:
    """Ensure a checkpoint directory is set so MLlib can truncate lineage during long fits."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(get_checkpoint_dir(spark))


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory that is deleted when the scratch scope or application exits."""
    directory = ManagedDirectory(
        Storage(spark), get_checkpoint_dir(spark), f"farehouse-{purpose}"
    )
    if stack := _cleanup_stack.get():
        stack.callback(directory.remove)
    else:
        directory.remove_at_exit()
    return directory.path


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """On exit, delete the scratch directories this thread created inside the block.

    Intended for work that repeats indefinitely, such as streaming micro-batches.
    """
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch storage and read it back, so it is computed only once.

    This truncates lineage like a checkpoint, and also gives downstream steps column pruning and
    accurate size statistics for join planning.
    """
    return _write_and_reload(df, create_scratch_dir(df.sparkSession, "step"))


@contextmanager
def working_space(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Limit the disk usage of a multi-step job to one step at a time.

    Inside the block, Spark deletes shuffle files after each action, and scratch directories are
    deleted on exit. Yields a function that materializes a result which outlives the block.
    """
    result_dir = create_scratch_dir(spark, "result")
    with short_lived_scratch(), overridden_settings(spark, _SHUFFLE_CLEANUP_CONF):
        yield lambda df: _write_and_reload(df, result_dir)


def _write_and_reload(df: DataFrame, directory: str) -> DataFrame:
    path = f"{directory}/rows-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
