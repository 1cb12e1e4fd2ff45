"""Helpers for joining to a smaller DataFrame: size-based join strategies and salting for skewed keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwarden.storage.tallies import WriteMetrics
from barwarden.storage.workspace import materialise

# This many narrow rows produce a hash table of about 50 MB.
MAX_BROADCAST_ROWS = 500_000

_MAX_HOT_KEYS = 100_000
_MIN_ROWS_PER_SALT = 64
# Each bitmap block covers 4,096 rows in at most 700 bytes.
_MAX_BROADCAST_BLOCKS = 70_000


def with_join_hint(df: DataFrame, n_rows: int) -> DataFrame:
    """Hint a narrow DataFrame as the build side of a hash join: broadcast if ``n_rows`` is small, otherwise shuffled.

    Both strategies avoid sorting the other side, which may contain long strings.
    """
    return df.hint("broadcast" if n_rows <= MAX_BROADCAST_ROWS else "shuffle_hash")


def anti_join_scan(scan: DataFrame, keys: DataFrame) -> DataFrame | None:
    """Anti-join a Parquet scan against a large set of ``keys`` without shuffling its non-key columns.

    Only keys and row indexes are joined, and the result is broadcast back to the scan as a bitmap with one bit per row.
    Returns None if the bitmap is too large to broadcast, in which case the caller must join the full rows.
    """
    indexed = scan.selectExpr(
        "*", "xxhash64(_metadata.file_path) AS _file", "_metadata.row_index AS _row"
    )
    block = F.expr("_row div 4096").alias("_block")
    word = F.expr("tinyint(_row div 64 % 64)").alias("_word")
    bitmaps = (
        indexed.join(keys.hint("merge"), keys.columns, "left_anti")
        .groupBy("_file", block, word)
        .agg(F.expr("bit_or(shiftleft(1L, int(_row % 64))) AS bits"))
        .groupBy("_file", "_block")
        .agg(F.expr("map_from_entries(collect_list((_word, bits))) AS _words"))
    )
    metrics = WriteMetrics(n_blocks="count(*)")
    bitmaps = materialise(metrics.watching(bitmaps), "unmatched-rows")
    if metrics.figures()["n_blocks"] > _MAX_BROADCAST_BLOCKS:
        return None
    with_bitmaps = indexed.select("*", block, word).join(
        F.broadcast(bitmaps), ["_file", "_block"]
    )
    return with_bitmaps.where(
        "getbit(try_element_at(_words, _word), int(_row % 64)) = 1"
    ).select(*scan.columns)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: str,
    how: str = "inner",
    salts: int = 8,
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` with few rows per ``key``, salting the join key with a hash of ``spread_by``.

    The salt also forces a separate shuffle on both sides. Adaptive query execution can then split a partition that is
    still skewed, which it does not do when one side reuses the partitioning of an upstream aggregation.
    """
    return (
        rows.selectExpr("*", f"pmod(hash({spread_by}), {salts:d}) AS salt")
        .join(
            lookup.selectExpr("*", f"explode(sequence(0, {salts - 1:d})) AS salt"),
            [key, "salt"],
            how,
        )
        .drop("salt")
    )


def proportional_salted_join(
    rows: DataFrame, lookup: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Inner-join like ``salted_join``, with each key's number of salts proportional to its row count.

    ``lookup`` must have one row per ``key``, with that key's row count in ``count``. The many rare keys are not
    replicated, while the hottest keys are split the most. Only keys with multiple salts are broadcast; each accounts for
    over 1/100,000 of the rows, which bounds their number. ``lookup`` is unbounded, and Spark's size estimate would ignore
    the salt replication, so it is always shuffled.
    """
    metrics = WriteMetrics(total="coalesce(sum(count), 0)")
    lookup = materialise(metrics.watching(lookup), "counted-keys")
    rows_per_salt = max(metrics.figures()["total"] // _MAX_HOT_KEYS, _MIN_ROWS_PER_SALT)
    n_salts = f"greatest(ceil(count / {rows_per_salt:d}), 1)"
    hot_keys = lookup.where(F.col("count") > rows_per_salt).selectExpr(
        key, f"{n_salts} AS n_salts"
    )
    salted_lookup = lookup.selectExpr(
        "*", f"explode(sequence(0, {n_salts} - 1)) AS salt"
    )
    return (
        rows.join(F.broadcast(hot_keys), key, "left")
        .selectExpr("*", f"pmod(hash({spread_by}), coalesce(n_salts, 1)) AS salt")
        .join(salted_lookup.hint("merge"), [key, "salt"])
        .drop("salt", "n_salts")
    )
