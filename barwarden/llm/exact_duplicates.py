"""Exact deduplication using content-defined chunking.

Each text is split at content-defined boundaries and represented by a manifest of chunk ids (the ``recipe`` column).
Chunks are shuffled once and deduplicated byte for byte to verify that there are no id collisions. After that, equal
manifests imply equal texts, so only manifests are shuffled.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwarden.llm.corpus import (
    TextFunction,
    select_id_and_text,
    pack_keyed_rows,
    replicate_rows,
    apply_row_counts,
)
from barwarden.operators.joins import salted_join
from barwarden.storage.workspace import materialise

_SENTENCE = r"[^.!?\n]*+[.!?\n]*+"


def lower_ascii(text: Column) -> Column:
    """Lowercase the ASCII letters A to Z, leaving all other characters unchanged."""

    def is_ascii(value: Column) -> Column:
        return F.octet_length(value) == F.length(value)

    runs = F.regexp_extract_all(text, F.lit(r"\p{ASCII}++|\P{ASCII}++"), 0)
    lowered = F.transform(
        runs, lambda run: F.when(F.ascii(run) < 128, F.lower(run)).otherwise(run)
    )
    return F.when(is_ascii(text), F.lower(text)).otherwise(F.array_join(lowered, ""))


def find_exact_duplicates(
    docs: DataFrame,
    normalise: TextFunction = lower_ascii,
    describe: Mapping[str, TextFunction] | None = None,
    chunk_bytes: int = 2048,
    identifier_bits: int = 128,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size`` and ``kept`` for every row, keeping the largest id per text.

    Texts of any length are compared in full after ``normalise``; null text is treated as empty. ``describe`` adds
    columns computed from the normalised text in the same pass. Chunks average ``chunk_bytes``. On a chunk id
    collision, the manifests are rebuilt with twice the ``identifier_bits``.

    Duplicate rows each count towards their group and get the same result. A row with a null ``doc_id`` is kept only if
    no row with the same text has an id. Other columns are ignored, and empty input returns no rows.
    """
    extra_cols = [
        function(F.col("text")).alias(name)
        for name, function in (describe or {}).items()
    ]
    texts = select_id_and_text(docs).withColumn("text", normalise(F.col("text")))
    chunked = with_chunks(
        texts.select(F.struct("doc_id", *extra_cols).alias("document"), "text"),
        chunk_bytes,
    )
    while (manifests := _build_chunk_manifests(chunked, identifier_bits)) is None:
        identifier_bits *= 2
    groups = manifests.groupBy("recipe").agg(
        F.expr("max(document.doc_id) AS largest"), F.expr("sum(count) AS size")
    )
    joined = salted_join(
        manifests,
        groups.where("size > 1"),
        "recipe",
        spread_by="document.doc_id",
        how="left",
    )
    rows = replicate_rows(joined.drop("recipe")).selectExpr(
        "*", "coalesce(largest, document.doc_id) AS keep_id"
    )
    result_cols = [
        "keep_id",
        "coalesce(size, 1) AS group_size",
        "document.doc_id <=> keep_id AS kept",
    ]
    return rows.selectExpr(
        "document.doc_id",
        *result_cols,
        *(f"document.`{name}`" for name in describe or ()),
    )


def drop_exact_duplicates(
    docs: DataFrame, normalise: TextFunction = lower_ascii
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all columns and one copy of any duplicate row.

    Different texts that share a ``doc_id`` are evaluated independently. Rows with a null id are deduplicated by text.
    """

    def digest(text: Column) -> Column:
        return F.unhex(F.sha2(text, 256))

    target_counts = (
        find_exact_duplicates(docs, normalise, {"text_digest": digest})
        .where("group_size > 1")
        .groupBy("doc_id", "text_digest")
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("IF(any(doc_id != keep_id), 0L, 1L) AS count"),
        )
    )
    return apply_row_counts(
        pack_keyed_rows(docs, lambda text: digest(normalise(text))), target_counts
    )


def with_chunks(texts: DataFrame, chunk_bytes: int) -> DataFrame:
    """Replace ``text`` with a non-empty array of content-defined ``chunks``.

    A chunk ends after a sentence whose hash modulo ``chunk_bytes`` is less than its byte length. Boundaries therefore
    occur every ``chunk_bytes`` on average, and an edit only affects the boundaries of the edited sentence.
    """
    is_boundary = f"pmod(xxhash64(sentences[n - 1]), {chunk_bytes:d}) < octet_length(sentences[n - 1])"
    boundaries_expr = f"filter(sequence(1, size(sentences)), n -> n = size(sentences) OR {is_boundary})"
    chunk_expr = "array_join(transform(sequence(IF(k = 0, 0, cuts[k - 1]), cut - 1), n -> sentences[n]), '')"
    return (
        texts.withColumn("sentences", F.regexp_extract_all("text", F.lit(_SENTENCE), 0))
        .withColumn("cuts", F.expr(boundaries_expr))
        .withColumn("chunks", F.expr(f"transform(cuts, (cut, k) -> {chunk_expr})"))
        .drop("text", "sentences", "cuts")
    )


def _build_chunk_manifests(
    chunked: DataFrame, identifier_bits: int
) -> DataFrame | None:
    """Return each distinct ``document`` with its manifest (``recipe``) and ``count``, or None if chunk ids collide."""
    hash_exprs = [
        f"shiftrightunsigned(xxhash64({bit_offset}, chunk), {max(bit_offset + 64 - identifier_bits, 0)})"
        for bit_offset in range(0, identifier_bits, 64)
    ]
    chunk_id_expr = f"array({', '.join(hash_exprs)})"
    # Emit each document as an extra row with a null chunk, so one pass yields both the chunks and the manifests.
    entries = (
        chunked.selectExpr(
            "*", f"flatten(transform(chunks, chunk -> {chunk_id_expr})) AS recipe"
        )
        .selectExpr(
            "document", "recipe", "explode(concat(chunks, array(NULL))) AS chunk"
        )
        .selectExpr(
            "chunk", "IF(chunk IS NULL, struct(document, recipe), NULL) AS owner"
        )
        .groupBy("chunk", "owner")
        .count()
        .selectExpr(
            f"IF(chunk IS NULL, NULL, {chunk_id_expr}) AS identifier",
            "owner.*",
            "count",
        )
    )
    entries = materialise(entries, "chunk-recipes")
    collisions = (
        entries.where("identifier IS NOT NULL")
        .groupBy("identifier")
        .count()
        .where("count > 1")
    )
    return (
        entries.where("recipe IS NOT NULL").drop("identifier")
        if collisions.isEmpty()
        else None
    )
