"""Spark helpers shared by the operators for working with documents, labels and tokenizer files."""

import os
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwarden.operators.joins import with_join_hint
from barwarden.storage.tallies import WriteMetrics
from barwarden.storage.workspace import materialise

type TextFunction = Callable[[Column], Column]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid collisions with operator columns. Null text becomes empty."""
    return docs.selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id", "coalesce(text, '') AS text"
    )


def pack_keyed_rows(docs: DataFrame, digest: TextFunction) -> DataFrame:
    """Pack each row into a ``row`` struct, keyed by a ``name`` struct of ``doc_id`` and ``text_digest``.

    The digest distinguishes different texts that share an id.
    """
    text = F.coalesce("text", F.lit(""))
    row_key = F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        digest(text).alias("text_digest"),
    )
    return docs.select(row_key.alias("name"), F.struct("*").alias("row"))


def apply_row_counts(keyed_rows: DataFrame, target_counts: DataFrame) -> DataFrame:
    """Unpack the output of ``pack_keyed_rows`` to its original columns, emitting ``count`` rows per key.

    ``target_counts`` has ``doc_id``, ``text_digest``, the key's current ``n_rows`` and its target ``count``. Keys
    missing from it pass through unchanged. Only changed keys are joined, so no text is shuffled when there are few.
    """
    changes = target_counts.where("count != n_rows").selectExpr(
        "struct(doc_id, text_digest) AS name", "n_rows", "count"
    )
    is_merged = "n_rows > 1 AND count > 0"
    metrics = WriteMetrics(n_changed="count(*)", n_merged=f"count_if({is_merged})")
    changes = materialise(metrics.watching(changes), "decisions")
    n_changed, n_merged = metrics.figures().values()
    replicate_expr = (
        "explode(array_repeat(true, int(IF(n_rows > 1, 0, coalesce(count, 1)))))"
    )
    rows = (
        keyed_rows.join(with_join_hint(changes, n_changed), "name", "left")
        .selectExpr("row", replicate_expr)
        .select("row")
    )
    if n_merged:
        merged = keyed_rows.join(
            with_join_hint(changes.where(is_merged), n_merged), "name"
        ).dropDuplicates(["name"])
        rows = rows.union(replicate_rows(merged, spread_by=["name"]).select("row"))
    return rows.select("row.*")


def replicate_rows(
    df: DataFrame, piece_rows: int = 1 << 16, spread_by: Sequence[str] = ()
) -> DataFrame:
    """Replicate each row ``count`` times with a zero-based ``repeat_no``, partitioned in chunks of ``piece_rows``."""
    chunks = df.selectExpr(
        "*", f"explode(sequence(0, count - 1, {piece_rows:d}L)) AS piece_start"
    )
    repeat_no = f"explode(sequence(piece_start, least(piece_start + {piece_rows:d}, count) - 1)) AS repeat_no"
    repartitioned = chunks.repartition(*(spread_by or df.columns), "piece_start")
    return repartitioned.selectExpr("*", repeat_no).drop("count", "piece_start")


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` labelled ids by hash, returning ``draw`` (the id's hash), ``text`` and ``label``.

    ``labels`` has ``doc_id`` and ``label``. Labels other than 0 and 1 are ignored, and conflicts resolve to 1. If an
    id has several different texts, only the first in sort order is used.
    """
    texts = select_id_and_text(docs)
    valid_labels = (
        labels.where("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.expr("CAST(max(label) AS INT) AS label"))
    )
    candidates = valid_labels.join(texts, "doc_id", "left_semi").withColumn(
        "draw", F.xxhash64("doc_id")
    )
    labelled = texts.join(
        F.broadcast(candidates.orderBy("draw").limit(max_rows)), "doc_id"
    )
    return labelled.groupBy("draw", "label").agg(F.expr("min(text) AS text"))


def tokenizer_file(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory``, defaulting to the TOKENIZER_DIR environment variable."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)
