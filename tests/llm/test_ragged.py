"""Tests for vectorised batch splitting and hashing against per-text reference loops."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from barwarden.llm.ragged import Ragged, hash_runs, hash_shingles, row_blocks

TEXTS = st.lists(
    st.lists(st.sampled_from(["a", "b", "é", "\0", "abcdefgh", " ", " ", "\n"])).map(
        "".join
    )
)


@settings(deadline=None)
@given(TEXTS, st.integers(1, 5))
def test_hashes_match_iff_shingles_are_equal(texts, width):
    hashes = hash_shingles(
        hash_runs(Ragged.of_texts(pa.array(["skipped", *texts])[1:])), width
    )
    pairs = set()
    for i, text in enumerate(texts):
        words = text.encode().split()
        shingles = [
            tuple(words[n : n + width])
            for n in range(max(len(words) - width + 1, bool(words)))
        ]
        pairs |= set(zip(shingles, hashes[i].tolist(), strict=True))
        assert hashes.distinct()[i].tolist() == sorted(set(hashes[i].tolist()))
    assert (
        len(pairs)
        == len(dict(pairs))
        == len({shingle_hash for _, shingle_hash in pairs})
    )


@settings(deadline=None)
@given(TEXTS, st.integers(1, 30))
def test_row_blocks_cover_all_rows_within_size_budget(texts, budget):
    ragged = Ragged.of_texts(pa.array(texts, pa.string()))
    blocks = list(row_blocks(ragged.offsets, budget))
    assert [text for block in blocks for text in texts[block]] == texts
    assert all(ragged.lengths[block][:-1].sum() <= budget for block in blocks)
