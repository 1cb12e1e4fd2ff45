"""Helpers for reading a directory as a stream and processing all available data."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barwarden.storage.folders import Folder
from barwarden.storage.workspace import COMPRESSION_CODEC, new_temp_folder, scratch


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files under ``path`` recursively as a stream with an explicit schema."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.load(
        path, "parquet", schema, recursiveFileLookup=True, **options
    )


def process_available_batches(
    stream_df: DataFrame,
    checkpoint: Folder,
    batch_fn: Callable[[DataFrame], None],
    mode: str = "append",
) -> None:
    """Call ``batch_fn`` on each micro-batch available since the checkpoint, then stop.

    Intermediate results are deleted after each batch, so scratch storage is bounded by the largest batch.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with scratch(batch_df.sparkSession):
            batch_fn(batch_df)

    query = (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(mode)
        .option("checkpointLocation", checkpoint.path)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def replay(
    archive_df: DataFrame,
    batch_key: str,
    run_job: Callable[[DataFrame], object],
    n_batches: int = 3,
) -> None:
    """Backfill a streaming job from an archived table.

    Rows are hash-partitioned by ``batch_key`` into unordered batches, which are moved into a new landing directory
    one at a time. ``run_job`` is called after each, so the job stops between batches and resumes from its checkpoint.
    """
    staging = _write_in_batches(archive_df, batch_key, n_batches)
    landing = new_temp_folder(archive_df.sparkSession, "landing")
    landing.create()
    stream_df = read_parquet_stream(
        archive_df.sparkSession, landing.path, archive_df.schema
    )
    for (name,) in staging.glob("instalment=*"):
        (staging / name).move_to(landing / name.replace("=", "-"))
        run_job(stream_df)


def stream_archive(
    archive_df: DataFrame, batch_key: str, n_batches: int = 3
) -> DataFrame:
    """Return an archived table as a stream that a single run consumes in roughly ``n_batches`` micro-batches."""
    folder = _write_in_batches(archive_df, batch_key, n_batches)
    files_per_batch = math.ceil(len(folder.glob("instalment=*/*.parquet")) / n_batches)
    return read_parquet_stream(
        archive_df.sparkSession, folder.path, archive_df.schema, files_per_batch
    )


def _write_in_batches(archive_df: DataFrame, batch_key: str, n_batches: int) -> Folder:
    """Write each non-empty batch separately, since a partitioned write would sort entire file splits."""
    folder = new_temp_folder(archive_df.sparkSession, "instalments")
    folder.create()
    batch_id_col = F.expr(f"pmod(xxhash64({batch_key}), {n_batches:d})")
    for (batch_id,) in sorted(archive_df.select(batch_id_col).distinct().collect()):
        archive_df.where(batch_id_col == batch_id).write.parquet(
            (folder / f"instalment={batch_id}").path, compression=COMPRESSION_CODEC
        )
    return folder
