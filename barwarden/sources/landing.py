"""Read the files in a landing folder as lines of text.

Each row is one line (``file_name``, ``landed_at``, ``split_start``, ``line_text``), so large files can be split across
tasks. Files that are empty or match neither ``*.csv`` nor ``*.jsonl`` are not opened and yield a single null line.
"""

import re
from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from barwarden.schemas import STRING, TIMESTAMP, build_schema
from barwarden.session import literal_frame
from barwarden.sources.lines import to_utc_ntz, with_file_metadata
from barwarden.storage.folders import Folder
from barwarden.storage.workspace import materialise, new_temp_folder

type Reader = DataFrameReader | DataStreamReader

_FILE_SCHEMA = build_schema(file_name=STRING, landed_at=TIMESTAMP)
_SPLIT_KEY = [*_FILE_SCHEMA.names, "split_start"]
_EXTENSIONS = (".csv", ".jsonl")
_EPOCH = datetime(1970, 1, 1)
_WRITER_MARKER = re.compile(r"_SUCCESS|_(started|committed)_\d+|\..*\.crc")


def read_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read all files in a folder, except commit markers and checksum files."""
    skipped_files = read_skipped_files(spark, path)
    return _read_visible_files(lambda: spark.read, path).unionByName(skipped_files)


def read_folder_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream files as they arrive. Like ``read_folder``, but excludes the files covered by ``read_skipped_files``."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return _read_visible_files(lambda: spark.readStream.options(**options), path)


def read_skipped_files(
    spark: SparkSession, path: str, known: DataFrame | None = None
) -> DataFrame:
    """Read the files that Spark's readers skip: zero-byte files and those whose names start with ``.`` or ``_``.

    Files whose ``file_name`` is in ``known`` are excluded. Only hidden files with a supported extension are opened:
    each is copied to the shared folder, with its landing time as a file name prefix.
    """
    folder = Folder(spark, path)
    staging_folder = new_temp_folder(spark, "overlooked")
    hidden_names = {
        name for (name,) in folder.glob("[._]*") if not _WRITER_MARKER.fullmatch(name)
    }
    # Take the full listing first, so that a file landing between the two listings is not mistaken for an empty one.
    empty_files = _list_file_names(spark, path).join(
        _list_files(spark.read, path), "file_name", "left_anti"
    )
    names = empty_files.union(
        literal_frame(
            spark, [{"file_name": name} for name in hidden_names], empty_files.schema
        )
    )
    staging_folder.create()
    files = []
    for (name,) in (
        names if known is None else names.join(known, "file_name", "left_anti")
    ).toLocalIterator():
        if (file := folder / name).is_file():
            landed_at = file.modified_at()
            files.append({"file_name": name, "landed_at": landed_at})
            if name in hidden_names and name.endswith(_EXTENSIONS):
                file.copy_to(
                    staging_folder
                    / f"{(landed_at - _EPOCH) // timedelta(milliseconds=1)}@{name}"
                )
    lines = _read_lines(spark.read, staging_folder.path).withColumns(
        {
            "landed_at": to_utc_ntz(
                "timestamp_millis(bigint(substring_index(file_name, '@', 1)))"
            ),
            "file_name": F.expr("substring(file_name, instr(file_name, '@') + 1)"),
        }
    )
    unread_files = literal_frame(spark, files, _FILE_SCHEMA).join(
        lines.select("file_name").distinct(), "file_name", "left_anti"
    )
    return lines.unionByName(_with_null_line(unread_files))


def number_lines(
    lines: DataFrame, annotate_files: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Add ``line_no`` and file-level columns to ``lines``, which must still be in read order.

    ``annotate_files`` adds the file-level columns to rows holding a file's ``first_line``. These are joined back to
    the lines per input split, so a large file does not become a hot key.
    """
    indexed_lines = materialise(
        lines.withColumn("place", F.monotonically_increasing_id()), "landed-lines"
    )
    running_window = "OVER (PARTITION BY file_name, landed_at ORDER BY split_start)"
    splits = (
        indexed_lines.groupBy(*_SPLIT_KEY)
        .agg(
            F.expr("min(struct(place, line_text)) AS head"),
            F.expr("count(*) AS n_lines"),
        )
        .selectExpr(
            *_SPLIT_KEY,
            f"sum(n_lines) {running_window} - n_lines + 1 - head.place AS shift",
            f"first(head.line_text) {running_window} AS first_line",
        )
    )
    annotated_splits = materialise(annotate_files(splits), "landed-splits")
    return indexed_lines.join(annotated_splits, _SPLIT_KEY).selectExpr(
        "*", "place + shift AS line_no"
    )


def _read_visible_files(make_reader: Callable[[], Reader], path: str) -> DataFrame:
    is_supported = F.exists(
        F.lit(list(_EXTENSIONS)), lambda extension: F.endswith("file_name", extension)
    )
    return _read_lines(make_reader(), path).unionByName(
        _with_null_line(_list_files(make_reader(), path).where(~is_supported))
    )


def _read_lines(reader: Reader, path: str) -> DataFrame:
    """Read the supported files as lines. Only LF and CRLF are treated as line endings."""
    text = reader.text(
        path, lineSep="\n", pathGlobFilter=f"*{{{','.join(_EXTENSIONS)}}}"
    )
    strip_cr_sql = r"IF(endswith(line_text, '\r'), left(line_text, length(line_text) - 1), line_text) AS line_text"
    return with_file_metadata(text).selectExpr(*_SPLIT_KEY, strip_cr_sql)


def _list_files(reader: Reader, path: str) -> DataFrame:
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    file_name = F.expr("substring_index(path, '/', -1) AS file_name")
    return reader.load(path, "binaryFile", schema).select(
        file_name, to_utc_ntz("modificationTime").alias("landed_at")
    )


def _with_null_line(files: DataFrame) -> DataFrame:
    return files.selectExpr(
        *_FILE_SCHEMA.names, "0L AS split_start", "string(NULL) AS line_text"
    )


def _list_file_names(spark: SparkSession, path: str) -> DataFrame:
    """Eagerly list the ``file_name`` of every file. Unlike the DataFrame readers, this includes zero-byte files."""
    paths = spark._jsc.binaryFiles(path).keys().rdd()
    paths.partitions()
    java_dataset = spark._jsparkSession.createDataset(
        paths, getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    )
    return DataFrame(java_dataset.toDF(), spark).selectExpr(
        "substring_index(value, '/', -1) AS file_name"
    )
