"""Shared storage for intermediate results, so that they survive executor loss."""

import atexit
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from barwarden.storage.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Parquet compression codec for bar data.
COMPRESSION_CODEC = "zstd"

# Spark local properties are thread-local, so concurrent jobs each get their own scratch directory.
_SCRATCH_PROPERTY = "barwarden.scratch"


def get_shared_root(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``.

    Only a local session may leave that unset. It gets a temporary folder that lasts as long as the process.
    """
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="barwarden-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


def get_work_folder(spark: SparkSession) -> Folder:
    """Return the innermost ``scratch`` block's directory for intermediate results, defaulting to the shared root."""
    return Folder(
        spark,
        spark.sparkContext.getLocalProperty(_SCRATCH_PROPERTY)
        or get_shared_root(spark),
    )


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """Run the block with its own work directory, which is removed on success or failure.

    DataFrames created in the block may read from that directory, so write out any results to keep before exiting.
    """
    sc = spark.sparkContext
    previous_path = sc.getLocalProperty(_SCRATCH_PROPERTY)
    with get_work_folder(spark).temporary("scratch") as folder:
        sc.setLocalProperty(_SCRATCH_PROPERTY, folder.path)
        try:
            yield
        finally:
            sc.setLocalProperty(_SCRATCH_PROPERTY, previous_path)


def new_temp_folder(spark: SparkSession, label: str) -> Folder:
    """Return a unique path in the work directory."""
    return get_work_folder(spark).unused(label)


def materialise(
    frame: DataFrame, label: str, within: Folder | None = None, codec: str | None = None
) -> DataFrame:
    """Write ``frame`` to Parquet under ``within`` (the work directory by default) and read it back.

    This truncates the lineage, freezes non-deterministic results, and gives the optimizer accurate size statistics.
    """
    path = (within or get_work_folder(frame.sparkSession)).unused(label).path
    frame.write.parquet(path, compression=codec)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
