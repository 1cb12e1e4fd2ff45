"""Shared helpers for the text file readers: adding file metadata to lines and parsing JSON objects into fields."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HAS_DUPLICATE_NAMES = "array_size(array_distinct(names)) < array_size(names)"


def with_file_metadata(text: DataFrame) -> DataFrame:
    """Return the rows of Spark's text reader as ``line_text``, with file metadata and the split's byte offset."""
    return text.select(
        "*",
        decode_uri_path("_metadata.file_path").alias("file_path"),
        decode_uri_path("_metadata.file_name").alias("file_name"),
        to_utc_ntz("_metadata.file_modification_time").alias("landed_at"),
        F.expr("_metadata.file_block_start AS split_start"),
        F.expr("make_valid_utf8(value) AS line_text"),
    ).drop("value")


def decode_uri_path(path_sql: str) -> Column:
    """Decode a file name or path, which Spark reports URI-encoded, to its on-disk form."""
    return F.expr(f"url_decode(replace({path_sql}, '+', '%2B'))")


def to_utc_ntz(timestamp_sql: str) -> Column:
    """Convert a timestamp to a UTC ``timestamp_ntz``, truncated to milliseconds."""
    return F.expr(
        f"TIMESTAMP_NTZ '1970-01-01' + unix_millis({timestamp_sql}) * INTERVAL '0.001' SECOND"
    )


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a generator, so the optimizer does not inline it into every filter that uses it."""
    return F.explode_outer(F.array(value))


def column_index_sql(name: str) -> str:
    """Return SQL for a column's zero-based index in ``names``, or -1 if it is absent."""
    return f"CAST(array_position(names, '{name}') AS INT) - 1"


def with_json_fields(lines: DataFrame, options: Mapping[str, str]) -> DataFrame:
    """Parse each line into the string map ``fields``, keeping duplicate keys. Null unless it is one JSON object."""
    # The parser stops after the first value. To detect trailing content, parse the line as the first element of an
    # array, followed by an end marker. The marker is the line's own hash, so the line cannot contain it.
    end_marker = "CAST(xxhash64(line_text) AS STRING)"
    json_array = F.expr(
        f"""concat('[', line_text, ',{{"end":"', {end_marker}, '"}}]')"""
    )
    parsed = lines.withColumn(
        "parsed",
        evaluate_once(F.from_json(json_array, "array<map<string,string>>", options)),
    )
    return parsed.selectExpr(
        "*", f"IF(get(parsed, 1)['end'] = {end_marker}, parsed[0], NULL) AS fields"
    )
