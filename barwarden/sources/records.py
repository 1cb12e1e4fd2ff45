"""Parse bulk CSV and JSON-lines exports into string cells, without letting a malformed record or file fail the read.

Files are read as text with one record per line, so large files can be split across tasks. Spark's CSV reader would
apply one header to all files. Instead, each line is joined to its own file's header and then parsed permissively.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwarden.functions.text import normal_name
from barwarden.operators.selection import union_by_name
from barwarden.sources.lines import (
    HAS_DUPLICATE_NAMES,
    to_utc_ntz,
    decode_uri_path,
    column_index_sql,
    evaluate_once,
    with_json_fields,
)
from barwarden.storage.tallies import WriteMetrics
from barwarden.storage.workspace import materialise

# Identify a record's source. ``place`` increases monotonically within a split. The file URI and modification time are
# kept as Spark reports them, and are converted only for the few records that are rejected.
LINEAGE_COLUMNS = ("file_uri", "landed_millis", "split_start", "place")

_COMPRESSION_SUFFIX = r"(\.(gz|bz2|zstd?|snappy))?$"
_FORMAT_BY_NAME = {
    "csv": rf"(?i)\.(csv|txt){_COMPRESSION_SUFFIX}",
    "json": rf"(?i)\.(jsonl?|ndjson){_COMPRESSION_SUFFIX}",
}
_HAS_DATED_CELL = r'(^|,)"?[0-9]{4}-'
_HEADER_CELL = r'((?:"[^"]*+")++|[^,]*+),'
_CORRUPT_RECORD_COLUMN = "corrupt_record"
_PLAIN_CHARACTER = r'[^",\x00-\x1F\uFEFF\uFFFF]'
# Matches lines in which every comma is a delimiter and quotes only enclose entire non-empty cells.
_PLAIN_LINE = rf'\A(?! )(?:"{_PLAIN_CHARACTER}++"|{_PLAIN_CHARACTER}*+)(?:,(?:"{_PLAIN_CHARACTER}++"|{_PLAIN_CHARACTER}*+))*+\z'
# RFC 4180 quoting. With a nullValue that never occurs in the data, an empty cell is null but "" is an empty string.
_CSV_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    "escape": '"',
    "nullValue": "\0",
}
_FILE_REJECT_REASONS = ("unknown_format", "name_collision", "no_date_column")


def parse_records(
    text: DataFrame, file_format: str, columns: Sequence[str]
) -> DataFrame:
    """Parse text lines into one row per record, with ``LINEAGE_COLUMNS``, ``columns`` as strings, and ``record``.

    ``reason`` holds the reject reason, if any. The ``mixed`` format selects a parser by file extension.
    Partition directories such as ``ticker=AAPL`` supply columns that are missing from their files.
    """
    partition_columns = {
        name.lower(): name for name in text.columns if name.lower() in columns
    }
    lines = text.selectExpr(
        *partition_columns.values(),
        "_metadata.file_path AS file_uri",
        "unix_millis(_metadata.file_modification_time) AS landed_millis",
        "_metadata.file_block_start AS split_start",
        "make_valid_utf8(value) AS line_text",
    ).where("line_text != ''")
    file_name = F.substring_index("file_uri", "/", -1)
    extension_filters = {
        name: file_name.rlike(pattern) for name, pattern in _FORMAT_BY_NAME.items()
    }
    format_filters = (
        extension_filters
        | {"other": ~(extension_filters["csv"] | extension_filters["json"])}
        if file_format == "mixed"
        else {file_format: True}
    )
    parsers = {
        "csv": _parse_csv_cells,
        "json": _parse_json_cells,
        "other": _flag_unknown_format,
    }

    def build_cell_sql(name: str) -> str:
        return f"coalesce(get(cells, {name}_index), string({partition_columns.get(name, 'NULL')})) AS {name}"

    is_date_missing = "false" if "date" in partition_columns else "date_index < 0"
    reason = f"CASE WHEN collides THEN 'name_collision' WHEN {is_date_missing} THEN 'no_date_column' ELSE damage END"
    return union_by_name(
        parsers[fmt](
            lines.where(F.lit(predicate)).withColumn(
                "place", F.monotonically_increasing_id()
            ),
            columns,
        )
        .selectExpr(
            "*",
            f"{reason} AS reason",
            f"ticker_index >= 0 OR {'ticker' in partition_columns} AS has_ticker",
        )
        .selectExpr(
            *LINEAGE_COLUMNS,
            "record",
            "reason",
            "has_ticker",
            *map(build_cell_sql, columns),
        )
        for fmt, predicate in format_filters.items()
    )


def aggregate_rejects(records: DataFrame) -> DataFrame:
    """Return one row per distinct rejected ``record`` in each file, with its ``reason`` and ``n_lines``.

    An unrelated file, which has no valid records and lacks the bar columns, produces a single ``whole_file``
    row. Its ``record`` is the header or a sample record.
    """
    rejected_files = (
        records.select("file_uri", "reason")
        .distinct()
        .groupBy("file_uri")
        .agg(
            F.expr("bool_and(reason IS NOT NULL) AS is_unused"),
            F.max(
                F.when(F.col("reason").isin(*_FILE_REJECT_REASONS), F.col("reason"))
            ).alias("file_reason"),
        )
        .where("is_unused")
    )
    return (
        records.where("reason IS NOT NULL")
        .join(rejected_files, "file_uri", "left")
        .groupBy(
            to_utc_ntz("timestamp_millis(landed_millis)").alias("landed_at"),
            decode_uri_path("file_uri").alias("file_path"),
            F.expr("IF(file_reason IS NULL, sha2(record, 256), '') AS record_digest"),
            F.expr("file_reason IS NOT NULL AS whole_file"),
            F.expr("coalesce(file_reason, reason) AS reason"),
        )
        .agg(F.expr("min(record) AS record"), F.expr("count(*) AS n_lines"))
    )


def _parse_csv_cells(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse CSV lines, padding each to the widest header so that one parser can detect missing or extra cells.

    As a fast path, lines that match ``_PLAIN_LINE`` and have as many cells as their header are just split on commas.
    """
    metrics = WriteMetrics(width="coalesce(max(IF(is_foreign, NULL, n_cells)), 1)")
    headers = materialise(
        metrics.watching(_find_csv_headers(lines, columns)), "headers"
    )
    cell_names = [f"cell_{index}" for index in range(metrics.figures()["width"])]
    split_cells = F.when(
        F.col("line_text").rlike(_PLAIN_LINE),
        F.expr("""split(replace(line_text, '"', ''), ',')"""),
    )
    padded = F.expr(f"concat(line_text, repeat(',', {len(cell_names)} - n_cells))")
    parsed = F.from_csv(
        padded,
        ", ".join(f"{name} string" for name in (*cell_names, _CORRUPT_RECORD_COLUMN)),
        _CSV_OPTIONS,
    )
    parsed_cells = f"array({', '.join(f'parsed.{name}' for name in cell_names)})"
    return (
        lines.join(headers, "file_uri", "left")
        .where("is_foreign OR NOT line_text <=> header")
        .withColumn("pieces", split_cells)
        .withColumn(
            "is_plain",
            F.expr("(NOT is_foreign AND array_size(pieces) = n_cells) IS TRUE"),
        )
        .withColumn("parsed", F.when(~F.col("is_foreign") & ~F.col("is_plain"), parsed))
        .selectExpr(
            "*",
            f"IF(is_plain, transform(pieces, piece -> IF(piece = '', NULL, piece)), {parsed_cells}) AS cells",
            "IF(NOT is_foreign, line_text, concat_ws(',', names)) AS record",
            f"""CASE WHEN is_foreign IS NOT FALSE THEN 'no_date_column'
                     WHEN parsed.{_CORRUPT_RECORD_COLUMN} IS NOT NULL THEN 'cell_count' END AS damage""",
        )
    )


def _find_csv_headers(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Take each file's first line without a date as its header. Filtering out data rows first avoids sorting them."""
    cells = F.regexp_extract_all(F.concat("header", F.lit(",")), F.lit(_HEADER_CELL))
    return (
        lines.where(
            (F.col("split_start") == 0) & ~F.col("line_text").rlike(_HAS_DATED_CELL)
        )
        .groupBy("file_uri")
        .agg(F.expr("min_by(line_text, place) AS header"))
        .withColumn(
            "names",
            evaluate_once(
                F.transform(cells, lambda cell: normal_name(F.btrim(cell, F.lit('"'))))
            ),
        )
        .transform(_with_column_indexes, columns)
        .selectExpr("*", "array_size(names) AS n_cells")
        .withColumn(
            "is_foreign",
            F.col("collides") | ~F.arrays_overlap("names", F.lit(list(columns))),
        )
    )


def _parse_json_cells(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    keys = F.map_keys("fields")
    names = F.when(F.concat_ws("", keys).rlike(r"\A[a-z0-9_]*+\z"), keys).otherwise(
        F.transform(keys, normal_name)
    )
    return (
        with_json_fields(lines, {"mode": "PERMISSIVE"})
        .withColumn("names", evaluate_once(names))
        .transform(_with_column_indexes, columns)
        .selectExpr("*", "map_values(fields) AS cells", "line_text AS record")
        .selectExpr("*", "IF(fields IS NULL, 'bad_json', NULL) AS damage")
    )


def _flag_unknown_format(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    null_array = "CAST(NULL AS ARRAY<STRING>)"
    unparsed = lines.selectExpr(
        "*", f"{null_array} AS names", f"{null_array} AS cells", "'' AS record"
    )
    return _with_column_indexes(unparsed, columns).withColumn(
        "damage", F.lit("unknown_format")
    )


def _with_column_indexes(named: DataFrame, columns: Sequence[str]) -> DataFrame:
    index_exprs = (f"{column_index_sql(name)} AS {name}_index" for name in columns)
    return named.selectExpr("*", f"{HAS_DUPLICATE_NAMES} AS collides", *index_exprs)
