"""Distinguish corrupt or incompatible bulk files from I/O failures by decoding each file in a task.

Spark's ``ignoreCorruptFiles`` would silently keep the first part of a corrupt file and also skip a valid file that
could not be fetched. This module separates fetching from decoding: an I/O error fails the task, which is retried, and
a file is considered corrupt only if its bytes were fetched but cannot be decoded.

Files too large for a task's memory are decoded by Spark's own reader, split by split. In that case only decoder errors
count as corruption, and any other failure propagates to the caller.
"""

import hashlib
import re
from collections.abc import Collection, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barwarden.functions.text import normal_name
from barwarden.operators.selection import union_by_name
from barwarden.session import literal_frame, register_pickle_by_value
from barwarden.sources.lines import HAS_DUPLICATE_NAMES, to_utc_ntz, decode_uri_path
from barwarden.storage.folders import Folder
from barwarden.storage.workspace import materialise

# A task keeps the whole file in memory while decoding it in chunks. Larger files use Spark's reader instead.
MAX_IN_MEMORY_BYTES = 64 << 20

_MAX_CONCURRENT_SCANS = 16
_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")
_DECODE_ERROR_PATTERN = re.compile(
    "(is not a Parquet file|corrupted file: the footer|ParquetDecodingException|TProtocolException"
    "|FAILED_TO_UNCOMPRESS|ZstdIOException|ZstdException|ZipException|not a gzip file|gzip stream (CRC|size) failure"
    "|incorrect (header|data|length) check|invalid (block type|stored block|code|distance|literal|bit length)"
    "|Unexpected end of input stream|not BZip2 formatted|bad block header|crc error).*"
)
_CHUNK_BYTES = 1 << 20
_CODECS = {"gz": "gzip", "bz2": "bz2", "zst": "zstd", "zstd": "zstd"}
_INSPECTION_SCHEMA = pa.schema(
    {"damage": pa.string(), "names": pa.list_(pa.string()), "shape": pa.string()}
)
_VERIFICATION_SCHEMA = "uri string, landed_at timestamp_ntz, damage string, names array<string>, shape string"


@dataclass(frozen=True)
class FileVerificationResults:
    """One row per file with its ``uri``, rejection ``reason`` (if any) and schema fingerprint (``shape``)."""

    rows: DataFrame

    def unusable(self) -> list[str]:
        """Return the URIs of rejected files. As with the file listing itself, these are collected on the driver."""
        return [
            uri
            for (uri,) in self.rows.where("reason IS NOT NULL").select("uri").collect()
        ]

    def by_shape(self) -> list[list[str]]:
        """Return the URIs of valid Parquet files, grouped by matching column names and types."""
        schema_groups_df = (
            self.rows.where("reason IS NULL")
            .groupBy("shape")
            .agg(F.sort_array(F.collect_list("uri")))
        )
        return sorted(uris for _, uris in schema_groups_df.collect())

    def rejects(self) -> DataFrame:
        """Return rejected files as quarantine rows. ``record`` holds the decoder error or the column names."""
        return self.rows.where("reason IS NOT NULL").select(
            "landed_at",
            decode_uri_path("uri").alias("file_path"),
            F.lit("").alias("record_digest"),
            F.lit(True).alias("whole_file"),
            "reason",
            F.expr("coalesce(damage, concat_ws(',', names)) AS record"),
            F.expr("bigint(NULL) AS n_lines"),
        )


def verify_files(
    spark: SparkSession,
    path: str,
    as_parquet: bool,
    max_bytes: int = MAX_IN_MEMORY_BYTES,
) -> FileVerificationResults:
    """Decode all files under ``path`` as Parquet if ``as_parquet``, otherwise decode compressed files by extension.

    Each file larger than ``max_bytes`` gets its own job, so no task holds it in memory. Empty files are skipped.
    """
    files_df = spark.read.format("binaryFile").load(path)
    extension = F.lower(F.substring_index("path", ".", -1))
    candidates_df = files_df.where(F.lit(as_parquet) | extension.isin(*_CODECS)).select(
        F.expr("_metadata.file_path AS uri"),
        to_utc_ntz("modificationTime").alias("landed_at"),
        extension.alias("extension"),
        "length",
        "content",
    )

    def inspect_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codecs = (
                None if as_parquet else _CODECS[ext]
                for ext in batch["extension"].to_pylist()
            )
            results = pa.RecordBatch.from_pylist(
                list(map(_inspect_content, batch["content"], codecs)),
                _INSPECTION_SCHEMA,
            )
            yield results.add_column(0, "landed_at", batch["landed_at"]).add_column(
                0, "uri", batch["uri"]
            )

    has_date_expr = (
        "true"
        if "date" in map(str.lower, files_df.columns)
        else "array_contains(names, 'date')"
    )
    reason_expr = f"""CASE WHEN damage IS NOT NULL THEN 'undecodable' WHEN {HAS_DUPLICATE_NAMES} THEN 'name_collision'
                      WHEN NOT {has_date_expr} THEN 'no_date_column' END AS reason"""
    register_pickle_by_value()
    small_files_df = candidates_df.where(F.col("length") <= max_bytes).mapInArrow(
        inspect_batches, _VERIFICATION_SCHEMA
    )
    results_df = union_by_name(
        [
            small_files_df,
            _inspect_large_files(
                candidates_df.where(F.col("length") > max_bytes), as_parquet
            ),
        ]
    )
    normalised_df = results_df.withColumn("names", F.transform("names", normal_name))
    return FileVerificationResults(
        materialise(normalised_df.selectExpr("*", reason_expr), "file-verdicts")
    )


def is_from_files(uris: Collection[str]) -> Column:
    """Return a predicate matching rows from the given files. As a scan filter, it lets Spark skip all other files."""
    literals = ", ".join("'" + uri.replace("'", "\\'") + "'" for uri in uris)
    return F.expr(f"_metadata.file_path IN ({literals})" if uris else "false")


def escape_glob_path(uri: str) -> str:
    """Decode the URI and escape glob characters so that Spark's readers match only this file."""
    return _GLOB_CHARACTER.sub(r"\\\g<0>", unquote(uri))


def _inspect_large_files(files_df: DataFrame, as_parquet: bool) -> DataFrame:
    """Inspect large files in concurrent Spark jobs. Only file metadata is collected on the driver."""
    spark = files_df.sparkSession

    def inspect_file(row: Row) -> dict[str, object]:
        return row.asDict() | _inspect_with_spark(spark, row.uri, as_parquet)

    with ThreadPoolExecutor(_MAX_CONCURRENT_SCANS) as pool:
        file_rows = files_df.select("uri", "landed_at").collect()
        futures = [
            pool.submit(inheritable_thread_target(spark)(inspect_file), row)
            for row in file_rows
        ]
    return literal_frame(
        spark,
        [future.result() for future in futures],
        StructType.fromDDL(_VERIFICATION_SCHEMA),
    )


def _inspect_with_spark(
    spark: SparkSession, uri: str, as_parquet: bool
) -> dict[str, object]:
    if as_parquet and Folder(spark, unquote(uri)).last_bytes(4) not in (
        b"PAR1",
        b"PARE",
    ):
        return {"damage": "Parquet magic bytes not found in footer"}
    try:
        reader = spark.read.option("parquet.page.verify-checksum.enabled", True)
        df = reader.load(escape_glob_path(uri), "parquet" if as_parquet else "text")
        df.write.save(format="noop", mode="append")
    except AnalysisException as error:
        if error.getCondition() != "COLUMN_ALREADY_EXISTS":
            raise
        return {"names": [error.getMessageParameters()["columnName"].strip("`")] * 2}
    except (Py4JJavaError, PySparkException) as error:
        if not (error_match := _DECODE_ERROR_PATTERN.search(str(error))):
            raise
        return {"damage": error_match.group().strip()}
    return {"names": df.columns, "shape": repr(sorted(df.dtypes))} if as_parquet else {}


def _inspect_content(content: pa.BinaryScalar, codec: str | None) -> dict[str, object]:
    try:
        with pa.input_stream(content.as_buffer(), compression=codec) as stream:
            if codec is None:
                return _inspect_parquet(
                    pq.ParquetFile(stream, page_checksum_verification=True)
                )
            while stream.read(_CHUNK_BYTES):
                pass
    except (OSError, ValueError) as error:
        return {"damage": str(error).strip()}
    return {}


def _inspect_parquet(file: pq.ParquetFile) -> dict[str, object]:
    n_rows = sum(batch.num_rows for batch in file.iter_batches(use_threads=False))
    if n_rows != file.metadata.num_rows:
        return {"damage": f"{n_rows} rows of {file.metadata.num_rows}"}
    columns = sorted(
        (column.path, column.physical_type, str(column.logical_type))
        for column in file.schema
    )
    return {
        "names": file.schema_arrow.names,
        "shape": hashlib.sha256(repr(columns).encode()).hexdigest(),
    }
