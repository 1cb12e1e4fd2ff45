"""Document quality scoring with a small, interpretable rule ensemble over text statistics."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwarden.llm.corpus import select_id_and_text, sample_labelled_docs
from barwarden.llm.ragged import (
    WHITE_SPACE,
    Ragged,
    hash_runs,
    hash_shingles,
    row_blocks,
)
from barwarden.llm.rule_ensemble import RuleEnsemble, RuleSettings
from barwarden.session import register_pickle_by_value

STATISTICS = (
    "n_words",
    "mean_word_length",
    "words_per_line",
    "stops_per_word",
    "capital_share",
    "digit_share",
    "symbol_share",
    "stutter_share",
    "repeated_word_share",
    "repeated_trigram_share",
    "repeated_line_share",
)

_BLOCK_BYTES = 512 << 10
_BYTE_CLASSES = {
    "space": WHITE_SPACE,
    "continuation": bytes(range(0x80, 0xC0)),
    "capital": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "stop": b".!?",
    "symbol": b"#$%&*+/<=>@[\\]^_`{|}~",
}


@dataclass(frozen=True)
class QualityModel:
    """Rule-based quality classifier over ``STATISTICS``. Print ``rules`` to inspect the learned rules."""

    rules: RuleEnsemble

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_rows: int = 20_000,
        settings: RuleSettings = RuleSettings(),
    ) -> Self:
        """Train on the statistics of at most ``max_rows`` of the documents in ``labels`` (``doc_id``, ``label``).

        Training is deterministic and ignores null labels. Unless both classes are present, every text with words
        scores the smoothed positive rate, which is 0.5 when there are no labels.
        """
        sample = sample_labelled_docs(docs, labels, max_rows).select(
            "draw", "label", text_statistics(F.col("text"))
        )
        table = sample.select("draw", "label", "statistics.*").toArrow().sort_by("draw")
        features = {name: table[name].to_numpy() for name in STATISTICS}
        return cls(RuleEnsemble.fit(features, table["label"].to_numpy(), settings))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and a ``score`` between 0 and 1 for every row.

        Texts are never truncated. Null texts and texts without words score 0. Duplicate rows and rows with a null
        ``doc_id`` each produce an output row. Other columns are ignored, and empty input produces empty output.
        """
        with_stats = select_id_and_text(docs).select(
            "doc_id", text_statistics(F.col("text"))
        )
        return with_stats.select("doc_id", self._score().alias("score"))

    def accepted(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score at least ``threshold``, with all columns. Requires no shuffle."""
        with_stats = docs.select(
            F.struct("*").alias("row"), text_statistics(F.col("text"))
        )
        return with_stats.where(self._score() >= threshold).select("row.*")

    def _score(self) -> Column:
        statistics = F.col("statistics")
        return F.when(
            statistics["n_words"] > 0, self.rules.probability(statistics.getField)
        ).otherwise(0.0)


def text_statistics(text: Column) -> Column:
    """Compute ``STATISTICS`` as a struct column named ``statistics``. All fields are 0 for null or empty text."""

    @F.arrow_udf(", ".join(f"{name} double" for name in STATISTICS))
    def compute_batch_statistics(texts: pa.Array) -> pa.Array:
        blocks = row_blocks(Ragged.of_texts(texts).offsets, _BLOCK_BYTES)
        block_stats = [
            _compute_statistics(Ragged.of_texts(texts[rows])) for rows in blocks
        ]
        columns = [
            np.concatenate([stats[name] for stats in block_stats], dtype=float)
            for name in STATISTICS
        ]
        return pa.StructArray.from_arrays(columns, STATISTICS)

    register_pickle_by_value()
    return compute_batch_statistics(F.coalesce(text, F.lit(""))).alias("statistics")


def _compute_statistics(texts: Ragged) -> dict[str, np.ndarray]:
    byte_counts = _count_byte_classes(texts)
    n_visible = texts.lengths - byte_counts["continuation"] - byte_counts["space"]
    words = hash_runs(texts)
    lines = hash_runs(texts, b"\r\n")
    repeats_previous = np.zeros(len(words.values) + 1, bool)
    repeats_previous[1:-1] = words.values[1:] == words.values[:-1]
    repeats_previous[words.offsets] = False

    def safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return numerator / np.maximum(denominator, 1)

    def duplicate_ratio(items: Ragged) -> np.ndarray:
        return safe_divide(items.lengths - items.distinct().lengths, items.lengths)

    return {
        "n_words": words.lengths,
        "mean_word_length": safe_divide(n_visible, words.lengths),
        "words_per_line": safe_divide(words.lengths, lines.lengths),
        "stops_per_word": safe_divide(byte_counts["stop"], words.lengths),
        "capital_share": safe_divide(byte_counts["capital"], n_visible),
        "digit_share": safe_divide(byte_counts["digit"], n_visible),
        "symbol_share": safe_divide(byte_counts["symbol"], n_visible),
        "stutter_share": safe_divide(
            words.where(repeats_previous[:-1]).lengths, words.lengths
        ),
        "repeated_word_share": duplicate_ratio(words),
        "repeated_trigram_share": duplicate_ratio(hash_shingles(words, 3)),
        "repeated_line_share": duplicate_ratio(lines),
    }


def _count_byte_classes(texts: Ragged) -> dict[str, np.ndarray]:
    n_classes = len(_BYTE_CLASSES) + 1
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, class_bytes in enumerate(_BYTE_CLASSES.values(), 1):
        byte_to_class[list(class_bytes)] = class_id
    bin_indices = texts.row_numbers() * n_classes + byte_to_class.take(texts.values)
    counts = np.bincount(bin_indices, minlength=len(texts) * n_classes).reshape(
        -1, n_classes
    )
    return dict(zip(_BYTE_CLASSES, counts.T[1:], strict=True))
