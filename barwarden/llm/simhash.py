"""Near-duplicate detection with SimHash (Charikar, 2002): texts that share most shingles get similar fingerprints.

Texts are read once and never shuffled. Fingerprints are deduplicated before they are compared.
"""

from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from barwarden.llm.corpus import select_id_and_text
from barwarden.llm.covering_lsh import CoveringLsh
from barwarden.llm.ragged import Ragged, concat_ranges, text_blocks
from barwarden.operators.joins import salted_join
from barwarden.session import register_pickle_by_value
from barwarden.storage.workspace import materialise

_BLOCK_BYTES = 256 << 10


def find_simhash_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    covering: CoveringLsh = CoveringLsh(),
    seed: int = 42,
) -> DataFrame:
    """Group near duplicates, returning ``doc_id``, ``fingerprint``, ``component_id`` and ``kept`` for every row.

    Fingerprints within the Hamming radius of ``covering`` are linked, with no false negatives. Each connected component
    is identified by its minimum ``doc_id``, and that document is kept. Texts without words are linked like any other;
    see ``compute_fingerprints``. A row with a null ``doc_id`` still links other rows, and its ``component_id`` is null
    only if every ID in the component is null. Duplicate rows get the same result, and different texts that share an ID
    each get their own. Other columns are ignored, and empty input produces empty output.
    """
    fingerprints = materialise(
        compute_fingerprints(docs, shingle_words, seed).withColumnRenamed(
            "fingerprint", "code"
        ),
        "fingerprints",
    )
    distinct_codes = fingerprints.groupBy("code").agg(
        F.expr("min(doc_id) AS doc_id"), F.expr("count(*) AS copies")
    )
    distinct_codes = materialise(distinct_codes, "distinct-fingerprints")
    linked_codes = (
        distinct_codes.join(covering.components(distinct_codes), "code", "left")
        .where("copies > 1 OR component IS NOT NULL")
        .selectExpr("code", "doc_id", "coalesce(component, code) AS component")
    )
    linked_codes = materialise(linked_codes, "linked-fingerprints")
    min_id_by_component = linked_codes.groupBy("component").agg(
        F.expr("min(doc_id) AS smallest")
    )
    min_id_by_code = salted_join(
        linked_codes, min_id_by_component, "component", spread_by="code", salts=32
    ).select("code", "smallest")
    return (
        salted_join(
            fingerprints, min_id_by_code, "code", spread_by="doc_id", how="left"
        )
        .selectExpr(
            "doc_id",
            "code AS fingerprint",
            "coalesce(smallest, doc_id) AS component_id",
        )
        .selectExpr("*", "doc_id <=> component_id AS kept")
    )


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = 5, seed: int = 42
) -> DataFrame:
    """Return each row's ``doc_id`` and 64-bit ``fingerprint``, the bitwise majority of its shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and A to Z are lowercased. A shingle is ``shingle_words`` words joined by spaces
    and is weighted by its frequency; tied bits are 0. Texts are never truncated. A text with fewer words forms a single
    shingle, and a null text or one without words has fingerprint 0.
    """

    def fingerprint_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block, texts in text_blocks(batches, _BLOCK_BYTES):
            fingerprints = _majority_bits(_shingle_hashes(texts, shingle_words, seed))
            yield pa.record_batch(
                {"doc_id": block["doc_id"], "fingerprint": fingerprints.view(np.int64)}
            )

    register_pickle_by_value()
    return select_id_and_text(docs).mapInArrow(
        fingerprint_batches, "doc_id long, fingerprint long"
    )


def _shingle_hashes(texts: Ragged, shingle_words: int, seed: int) -> Ragged:
    """Hash each text's shingles. Whitespace is collapsed to single spaces so every shingle is a slice of one buffer."""
    normalised = [
        b" ".join(texts[row].tobytes().lower().split()) for row in range(len(texts))
    ]
    n_words = np.array([text.count(b" ") + bool(text) for text in normalised], np.int64)
    data = b" ".join([b"", *filter(None, normalised), b""])
    spaces = np.flatnonzero(np.frombuffer(data, np.uint8) == ord(" "))
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    first_word_indices = concat_ranges(n_words.cumsum() - n_words, n_shingles)
    starts = spaces[first_word_indices] + 1
    stops = spaces[
        first_word_indices + np.minimum(n_words, shingle_words).repeat(n_shingles)
    ]
    shingles = map(data.__getitem__, map(slice, starts.data, stops.data))
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(seed)), np.uint64, len(first_word_indices)
    )
    return Ragged.of_lengths(hashes, n_shingles)


def _majority_bits(hashes: Ragged) -> np.ndarray:
    fingerprints = np.zeros(len(hashes), np.uint64)
    lengths = hashes.lengths.astype(np.uint64)
    for bit in range(64):
        set_bit_counts = hashes.reduce(np.add, hashes.values >> bit & 1)
        fingerprints |= (2 * set_bit_counts > lengths).astype(np.uint64) << bit
    return fingerprints
