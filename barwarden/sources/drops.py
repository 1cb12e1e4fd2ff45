"""Parse a landing folder of per-ticker CSV and JSON-lines files, each with its own headers.

Spark's CSV and JSON readers assume one schema for all files and do not expose line numbers, so the files are parsed
with built-in functions. The input is either the lines that ``sources.landing`` reads from a folder, or a table with one
row per file (``file_name``, ``landed_at``, ``body``). Every non-empty data line is either parsed as a bar or
quarantined with the first reject reason that applies.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwarden.clock import DateRange
from barwarden.functions.dates import leading_date
from barwarden.functions.text import normal_name, ticker_from_file_name
from barwarden.operators.deduplication import keep_last_packed
from barwarden.operators.selection import filter_to_date_range
from barwarden.operators.updates import parse_numbers
from barwarden.profiles import RetryPolicy
from barwarden.schemas import DAILY, KEY, RAW_VALUES
from barwarden.sources.base import Extract
from barwarden.sources.landing import number_lines
from barwarden.sources.lines import (
    HAS_DUPLICATE_NAMES,
    column_index_sql,
    evaluate_once,
    with_json_fields,
)

KNOWN_COLUMNS = ("date", *RAW_VALUES)

_IS_CSV = "endswith(file_name, '.csv')"
_IS_JSON = "endswith(file_name, '.jsonl')"
_BYTE_ORDER_MARK = "\ufeff"
_LINE_END = "\r?\n"
_CHUNK_LINES = 2048
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


@dataclass(frozen=True)
class DropSource:
    """A bar source backed by landed files. For each key, keeps the first line of the latest file containing it."""

    files: DataFrame
    interval: str = DAILY

    def extract(
        self, universe: DataFrame, dates: DateRange, retry: RetryPolicy | None = None
    ) -> Extract:
        """Extract the accepted bars of all tickers within ``dates``, deduplicated by key."""
        bars = filter_to_date_range(get_accepted_bars(parse_lines(self.files)), dates)
        latest_bars = keep_last_packed(
            bars, KEY, "struct(landed_at, file_name, -line_no)"
        )
        return Extract(
            latest_bars.selectExpr("line_no AS ingest_seq", *KEY, *RAW_VALUES)
        )


def filter_csv_files(files: DataFrame) -> DataFrame:
    """Return the files named ``*.csv``."""
    return files.where(_IS_CSV)


def filter_json_files(files: DataFrame) -> DataFrame:
    """Return the files named ``*.jsonl``."""
    return files.where(_IS_JSON)


def parse_lines(files: DataFrame) -> DataFrame:
    """Return one row per data line, with its date, its values as strings, and a ``reason`` if it is rejected.

    A file-level reject produces a single row with ``line_no`` 0.
    """
    unsupported_files = files.where(f"NOT {_IS_CSV} AND NOT {_IS_JSON}").selectExpr(
        "file_name", "landed_at", "0L AS line_no", "'unknown_format' AS reason"
    )
    return (
        parse_csv_lines(files)
        .unionByName(parse_json_lines(files))
        .unionByName(unsupported_files, allowMissingColumns=True)
    )


def parse_csv_lines(files: DataFrame) -> DataFrame:
    """Parse the CSV files for ``parse_lines``. Expects a header line and splits on every comma, ignoring quotes."""
    lines = _split_numbered_lines(filter_csv_files(files), _parse_csv_header).where(
        "line_no != 1"
    )
    return _validate_lines(
        lines.withColumn("cells", evaluate_once(F.split("line_text", ","))),
        "IF(array_size(cells) != n_cells, 'cell_count', NULL)",
        {name: f"{name}_index" for name in KNOWN_COLUMNS},
    )


def parse_json_lines(files: DataFrame) -> DataFrame:
    """Parse the JSON-lines files for ``parse_lines``. Expects one object per line, with numeric or string values."""
    lines = (
        with_json_fields(
            _split_numbered_lines(filter_json_files(files), _flag_empty_files),
            _STRICT_JSON,
        )
        .withColumn(
            "names", evaluate_once(F.transform(F.map_keys("fields"), normal_name))
        )
        .withColumn("cells", F.map_values("fields"))
    )
    return _validate_lines(
        lines,
        f"CASE WHEN fields IS NULL THEN 'bad_json' WHEN {HAS_DUPLICATE_NAMES} THEN 'name_collision' END",
        {name: column_index_sql(name) for name in KNOWN_COLUMNS},
    )


def get_accepted_bars(lines: DataFrame) -> DataFrame:
    """Convert the accepted lines to typed bars, deriving the ticker from the file name."""
    ticker = ticker_from_file_name("file_name").alias("ticker")
    accepted = lines.where("reason IS NULL").select(
        "file_name", "landed_at", "line_no", ticker, *KNOWN_COLUMNS
    )
    return parse_numbers(accepted, RAW_VALUES)


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the rejected files and lines with their reject reasons."""
    return lines.where("reason IS NOT NULL").select(
        "file_name", "line_no", "reason", "line_text"
    )


def header_inventory(files: DataFrame) -> DataFrame:
    """List each distinct CSV header with its normalized name and the number of files where it occurs and collides."""
    if "body" in files.columns:
        header_lines = _with_first_line(filter_csv_files(files))
    else:
        header_lines = number_lines(filter_csv_files(files), _flag_empty_files).where(
            "line_no = 1"
        )
    headers_per_file = (
        header_lines.select(
            "file_name", evaluate_once(F.split("first_line", ",")).alias("headers")
        )
        .where("headers != array('')")
        .selectExpr("file_name", "explode(headers) AS raw_name")
        .groupBy("file_name", "raw_name", normal_name("raw_name").alias("column_name"))
        .agg(F.expr("count(*) AS n_cells"))
        .selectExpr(
            "*",
            "sum(n_cells) OVER (PARTITION BY file_name, column_name) > 1 AS collides",
        )
    )
    return headers_per_file.groupBy("raw_name", "column_name").agg(
        F.col("column_name").isin(*KNOWN_COLUMNS).alias("known"),
        F.expr("count(*) AS n_files"),
        F.expr("count_if(collides) AS colliding_files"),
    )


def _flag_empty_files(files: DataFrame) -> DataFrame:
    return files.selectExpr(
        "*", "IF(first_line IS NULL, 'empty_file', NULL) AS file_reason"
    )


def _parse_csv_header(files: DataFrame) -> DataFrame:
    return files.withColumn(
        "names", evaluate_once(F.transform(F.split("first_line", ","), normal_name))
    ).selectExpr(
        "*",
        "array_size(names) AS n_cells",
        *(f"{column_index_sql(name)} AS {name}_index" for name in KNOWN_COLUMNS),
        f"""CASE WHEN first_line IS NULL THEN 'empty_file'
                 WHEN {HAS_DUPLICATE_NAMES} THEN 'name_collision'
                 WHEN NOT array_contains(names, 'date') THEN 'no_date_column' END AS file_reason""",
    )


def _body_without_bom() -> Column:
    return F.expr(
        f"IF(startswith(body, '{_BYTE_ORDER_MARK}'), substring(body, 2), body)"
    )


def _with_first_line(files: DataFrame) -> DataFrame:
    first_line = F.split(F.substring_index(_body_without_bom(), "\n", 2), _LINE_END)[0]
    return files.withColumn(
        "first_line", evaluate_once(F.when(F.col("body") != "", first_line))
    )


def _split_numbered_lines(
    files: DataFrame, annotate_files: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return each file's numbered non-empty lines, or one null line if ``annotate_files`` sets a ``file_reason``.

    Parsing a line costs far more than shuffling it, so the lines of a ``body`` are repartitioned in chunks to spread
    large files across tasks.
    """
    if "body" not in files.columns:
        return (
            number_lines(files, annotate_files)
            .where("IF(file_reason IS NULL, line_text != '', line_no = 1)")
            .withColumn("line_no", F.expr("IF(file_reason IS NULL, line_no, 0)"))
            .withColumn("line_text", F.expr("IF(file_reason IS NULL, line_text, NULL)"))
        )
    lines = F.when(F.isnull("file_reason"), F.split(_body_without_bom(), _LINE_END))
    return (
        annotate_files(_with_first_line(files))
        .select("*", F.posexplode_outer(lines).alias("position", "line_text"))
        .where("NOT line_text <=> ''")
        .selectExpr("*", "coalesce(position + 1L, 0) AS line_no")
        .repartition("file_name", F.expr(f"line_no DIV {_CHUNK_LINES}"))
    )


def _validate_lines(
    lines: DataFrame, line_reason_sql: str, index_exprs: dict[str, str]
) -> DataFrame:
    """Extract the known columns from ``cells`` by index and assign each line's reject reason, if any."""
    return lines.withColumn(
        "date",
        evaluate_once(leading_date(F.expr(f"get(cells, {index_exprs['date']})"))),
    ).selectExpr(
        "file_name",
        "landed_at",
        "line_no",
        "line_text",
        f"coalesce(file_reason, {line_reason_sql}, IF(date IS NULL, 'bad_date', NULL)) AS reason",
        "date",
        *(f"get(cells, {index_exprs[name]}) AS {name}" for name in RAW_VALUES),
    )
