"""Read bars from bulk Parquet, CSV or JSON-lines files, quarantining malformed records and unrelated files.

For a landing folder of small files, in which later files replace earlier ones, see ``sources.drops``.
"""

import re
from dataclasses import dataclass, replace

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwarden.clock import DateRange
from barwarden.functions.dates import leading_date
from barwarden.functions.numbers import parse_decimal
from barwarden.functions.text import ticker_from_file_name
from barwarden.operators.deduplication import split_scan_by_key
from barwarden.operators.selection import filter_to_date_range, union_by_name
from barwarden.profiles import RetryPolicy
from barwarden.schemas import DAILY, KEY, RAW_BARS, RAW_VALUES, REJECTED_RECORDS
from barwarden.session import literal_frame
from barwarden.sources.base import Extract
from barwarden.sources.lines import decode_uri_path
from barwarden.sources.records import LINEAGE_COLUMNS, parse_records, aggregate_rejects
from barwarden.sources.verification import is_from_files, escape_glob_path, verify_files
from barwarden.storage.folders import Folder
from barwarden.storage.tallies import WriteMetrics
from barwarden.storage.workspace import materialise

FILE_FORMATS = ("parquet", "csv", "json", "mixed")

_PARQUET_BYTES_PER_BAR = 20
_EXTENSION = r"(?i)(\.(csv|txt|jsonl?|ndjson|parquet|gz|bz2|zstd?|snappy))+$"
_INFINITY = r"(?i)\A[+-]?inf(inity)?\z"
# The common numeric format, with digit counts limited so that the value cannot overflow a double.
_PLAIN_NUMBER = r"\A-?[0-9]{1,30}+(?:\.[0-9]++)?+(?:E-?[0-9]{1,2}+)?+\z"
_NAME_CHARACTERS = str.maketrans({" ": "_", ".": None})
# Spark error classes raised for unreadable files and incompatible schemas.
_FILE_ERROR_PATTERN = re.compile(
    "FAILED_READ_FILE|CANNOT_READ_FILE_FOOTER|CANNOT_MERGE_SCHEMAS|COLUMN_ALREADY_EXISTS"
)


class NameCollisionError(ValueError):
    """Raised when multiple columns normalize to the same name."""


@dataclass(frozen=True)
class FileSource:
    """A bar source backed by a bulk file, folder or glob. The ``mixed`` format picks CSV or JSON lines by extension.

    For ``verify`` see ``extract_bar_files``.
    """

    path: str
    file_format: str = "parquet"
    interval: str = DAILY
    verify: bool = False

    def extract(
        self, universe: DataFrame, dates: DateRange, retry: RetryPolicy | None = None
    ) -> Extract:
        """Extract the bars of all tickers within ``dates``. Rejects are not filtered by ticker or date."""
        result = extract_bar_files(
            universe.sparkSession, self.path, self.file_format, self.verify
        )
        return replace(
            result, bars=split_scan_by_key(filter_to_date_range(result.bars, dates))
        )


def extract_bar_files(
    spark: SparkSession, path: str, file_format: str = "parquet", verify: bool = False
) -> Extract:
    """Extract raw bars from the files, along with any rejected records and files.

    Column names are normalized and values are cast to their declared types. Without a ticker column, the ticker is
    derived from the file name, e.g. ``AAPL.csv`` or ``AAPL_2.csv``. Without an ``ingest_seq`` column, arrival order
    is determined by file path and then by position within the file.

    A rejected record is excluded entirely, even if it is partly readable. An unparseable number just becomes null.

    If a compressed file or a Parquet footer cannot be decoded, or Parquet schemas conflict, all files are verified
    once: corrupt and unrelated files are rejected, and the rest are read with their own schemas. Valid input skips
    this extra pass. ``verify`` forces it, which also detects unrelated Parquet files with a compatible schema and
    corrupt data in files with a valid footer. Without it, the former yield no bars and the latter fails the job.
    """
    if file_format not in FILE_FORMATS:
        raise ValueError(
            f"file format must be one of {', '.join(FILE_FORMATS)}, not {file_format}"
        )
    result = None if verify else _extract_unverified(spark, path, file_format)
    result = result or _extract_verified(spark, path, file_format)
    if file_format == "parquet" and Folder(spark, path).exists():
        result = replace(
            result, n_bars=Folder(spark, path).size() // _PARQUET_BYTES_PER_BAR
        )
    if hidden_rejects := _get_hidden_file_rejects(Folder(spark, path)):
        return _append_rejects(
            result, literal_frame(spark, hidden_rejects, REJECTED_RECORDS)
        )
    return result


def read_bar_files(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read bars like ``extract_bar_files``, but raise ``ValueError`` on any reject. For callers with no quarantine."""
    result = extract_bar_files(spark, path, file_format)
    if result.rejects is not None:
        reject = result.rejects.orderBy("file_path", "record").first()
        raise ValueError(
            f"{reject.file_path} cannot be read ({reject.reason}): {reject.record}"
        )
    return result.bars


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Normalize column names like ``functions.text.normal_name``, raising ``NameCollisionError`` on duplicates."""
    names = [header.translate(_NAME_CHARACTERS).lower() for header in df.columns]
    if duplicates := sorted({name for name in names if names.count(name) > 1}):
        raise NameCollisionError(
            f"several columns would be named {', '.join(duplicates)}"
        )
    return df.toDF(*names)


def _extract_unverified(
    spark: SparkSession, path: str, file_format: str
) -> Extract | None:
    """Extract bars without verifying the files. Return None on an unreadable file or a schema conflict."""
    try:
        if file_format == "parquet":
            return Extract(
                _parquet_to_bars([spark.read.parquet(path, mergeSchema=True)])
            )
        return _extract_text_bars(spark.read.text(path), file_format)
    except NameCollisionError:
        return None
    except (Py4JJavaError, PySparkException) as error:
        if _FILE_ERROR_PATTERN.search(str(error)):
            return None
        raise


def _extract_verified(spark: SparkSession, path: str, file_format: str) -> Extract:
    verification = verify_files(spark, path, as_parquet=file_format == "parquet")
    invalid_files = verification.unusable()
    if file_format == "parquet":
        result = Extract(
            _parquet_to_bars(_scan_by_schema(spark, path, verification.by_shape()))
        )
    else:
        result = _extract_text_bars(
            spark.read.text(path).where(~is_from_files(invalid_files)), file_format
        )
    return _append_rejects(result, verification.rejects()) if invalid_files else result


def _append_rejects(result: Extract, rejects: DataFrame) -> Extract:
    return replace(
        result,
        rejects=(
            rejects if result.rejects is None else result.rejects.unionByName(rejects)
        ),
    )


def _scan_by_schema(
    spark: SparkSession, path: str, file_groups: list[list[str]]
) -> list[DataFrame]:
    """Scan each group of files with its own schema. Reading from ``path`` preserves the partition columns."""

    def scan_group(uris: list[str]) -> DataFrame:
        paths = [escape_glob_path(uri) for uri in uris]
        schema = (
            spark.read.parquet(*paths, mergeSchema=True).schema if paths else RAW_BARS
        )
        return spark.read.schema(schema).parquet(path).where(is_from_files(uris))

    return [scan_group(uris) for uris in file_groups or [[]]]


def _parquet_to_bars(scans: list[DataFrame]) -> DataFrame:
    normalized_scans = [
        normalize_column_names(scan.select("*", "_metadata")) for scan in scans
    ]
    has_ingest_seq = any("ingest_seq" in df.columns for df in normalized_scans)
    return union_by_name(_cast_to_bars(df, has_ingest_seq) for df in normalized_scans)


def _cast_to_bars(df: DataFrame, has_ingest_seq: bool) -> DataFrame:
    dtypes = dict(df.dtypes)
    position = (
        "struct(_metadata.file_path, _metadata.file_block_start, _metadata.row_index)"
    )
    ingest_seq = "ingest_seq" if "ingest_seq" in dtypes else "NULL"
    sort_key = (
        f"coalesce(bigint({ingest_seq}), _metadata.row_index)"
        if has_ingest_seq
        else position
    )
    ticker = (
        F.col("ticker").cast("string")
        if "ticker" in dtypes
        else _ticker_from_file_name(decode_uri_path("_metadata.file_name"))
    )
    return df.select(
        F.expr(sort_key).alias("ingest_seq"),
        ticker.alias("ticker"),
        _cast_date(dtypes.get("date")).alias("date"),
        *(_cast_number(name, dtypes.get(name)).alias(name) for name in RAW_VALUES),
    )


def _extract_text_bars(text: DataFrame, file_format: str) -> Extract:
    """Parse bars and rejects in a single pass, materialised in the shared folder. Only rejects keep their raw text."""
    cells = parse_records(text, file_format, ("ingest_seq", *KEY, *RAW_VALUES))
    # Parse all numbers in one transform; an expression per column would generate a method too large for the JVM to compile.
    parsed_columns = {
        "day": leading_date("date"),
        "numbers": F.transform(F.array(*RAW_VALUES), _parse_number),
    }
    reason = F.coalesce(
        "reason", F.when((F.col("date") != "") & F.isnull("day"), "bad_date")
    )
    file_name_ticker = _ticker_from_file_name(
        decode_uri_path("substring_index(file_uri, '/', -1)")
    )
    validated = cells.withColumns(parsed_columns).withColumn("reason", reason)
    typed = validated.select(
        *LINEAGE_COLUMNS,
        "reason",
        F.expr("IF(reason IS NULL, NULL, record) AS record"),
        F.expr("try_cast(ingest_seq AS BIGINT) AS ingest_seq"),
        F.when(F.col("has_ticker"), F.col("ticker"))
        .otherwise(file_name_ticker)
        .alias("ticker"),
        F.col("day").alias("date"),
        *(F.get("numbers", index).alias(name) for index, name in enumerate(RAW_VALUES)),
    )
    metrics = WriteMetrics(
        n_bars="count_if(reason IS NULL)",
        n_rejected="count(reason)",
        n_unnumbered="count_if(reason IS NULL AND ingest_seq IS NULL)",
    )
    records = materialise(metrics.watching(typed), "records")
    counts = metrics.figures()
    file_path = decode_uri_path("file_uri").alias("file_path")
    position = F.struct(
        F.isnull("ingest_seq"), "ingest_seq", file_path, "split_start", "place"
    ).alias("ingest_seq")
    sort_key = position if counts["n_unnumbered"] else "ingest_seq"
    bars = records.where("reason IS NULL").select(sort_key, *KEY, *RAW_VALUES)
    return Extract(
        bars,
        rejects=aggregate_rejects(records) if counts["n_rejected"] else None,
        n_bars=counts["n_bars"],
    )


def _get_hidden_file_rejects(folder: Folder) -> list[dict[str, object]]:
    """Return rejects for the data files that Spark skips because their names start with ``.`` or ``_``."""
    files = [
        folder / name for (name,) in folder.glob("[._]*") if re.search(_EXTENSION, name)
    ]
    reject_fields = {
        "record_digest": "",
        "whole_file": True,
        "reason": "hidden_name",
        "record": "",
    }
    return [
        {"landed_at": file.modified_at(), "file_path": file.uri(), **reject_fields}
        for file in files
    ]


def _ticker_from_file_name(file_name: Column) -> Column:
    return ticker_from_file_name(F.regexp_replace(file_name, _EXTENSION, ""))


def _cast_date(data_type: str | None) -> Column:
    if data_type == "string":
        return leading_date("date")
    return F.expr(
        "date(convert_timezone('UTC', date))"
        if data_type == "timestamp"
        else "date(date)"
    )


def _cast_number(name: str, data_type: str | None) -> Column:
    """Cast a column to double. Strings yield the same values as numeric Parquet columns, including infinities."""
    if data_type != "string":
        return F.expr(f"double({name if data_type else 'NULL'})")
    return _parse_number(F.col(name))


def _parse_number(text: Column) -> Column:
    number = text.try_cast("double")
    return F.when(text.rlike(_PLAIN_NUMBER) | text.rlike(_INFINITY), number).otherwise(
        parse_decimal(text)
    )
