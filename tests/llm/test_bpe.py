"""Test the merge automaton against a reference BPE implementation, and the codec against the tokenizers library."""

import json
import random
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from barwarden.llm.bpe import BytePairCodec
from barwarden.llm.corpus import tokenizer_file
from barwarden.llm.merge_automaton import MergeAutomaton
from barwarden.llm.ragged import Ragged
from tests.llm.documents import EDGE_CASE_ROWS, make_documents_df, sorted_rows

TEXT_FRAGMENTS = [
    *"aeisAÉéß×İΣ日😀019.,;!?'\"=<|>_ \t\n ̸́ ",
    " ",
    "'s",
    "'LL",
    "the",
    "<|endoftext|>",
]


def reference_bpe_merge(symbols, merges):
    tokens = list(symbols)
    while candidates := [
        (merges.index(pair), pos)
        for pos, pair in enumerate(pairwise(tokens))
        if pair in merges
    ]:
        rank, pos = min(candidates)
        tokens[pos : pos + 2] = [2 + rank]
    return tokens


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 40), st.integers(0, 40)), max_size=14))
def test_automaton_matches_reference_on_all_short_words(index_pairs):
    vocab, merges = ["a", "b"], []
    for index_pair in index_pairs:
        left, right = (index % len(vocab) for index in index_pair)
        if (
            vocab[left] + vocab[right] not in vocab
            and len(vocab[left] + vocab[right]) < 9
        ):
            vocab.append(vocab[left] + vocab[right])
            merges.append((left, right))
    words = [word for length in range(9) for word in product((0, 1), repeat=length)]
    symbols = Ragged.of_lengths(
        np.array([symbol for word in words for symbol in word]), list(map(len, words))
    )
    automaton = MergeAutomaton.compile(2, merges)
    expected = [reference_bpe_merge(word, merges) for word in words]
    tokens = automaton.encode(symbols)
    assert [tokens[row].tolist() for row in range(len(words))] == expected
    assert [
        automaton.walk(symbols[row]).tolist() for row in range(len(words))
    ] == expected


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encode_matches_tokenizers_on_mixed_long_and_short_words(spark, name):
    rng = random.Random(2)
    tokenizer = Tokenizer.from_file(str(tokenizer_file(name)))
    words = [
        "a" * 200_001,
        "-" * 5003,
        "ab" * 3000,
        "日本" * 900,
        "x" * 1024,
        "x" * 1025,
    ]
    words += [
        "".join(rng.choices(alphabet, k=50_000))
        for alphabet in ("etaoinshrdlu", "acgt", "=-_.*")
    ]
    texts = [*words, " and then ".join(words)]
    expected = [
        (doc_id, tokenizer.encode(text, add_special_tokens=False).ids)
        for doc_id, text in enumerate(texts)
    ]
    encoded_df = BytePairCodec(tokenizer_file(name)).encode(
        make_documents_df(spark, list(enumerate(texts)))
    )
    assert sorted_rows(encoded_df) == sorted_rows(expected)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_and_decoded_texts_match_tokenizers(spark, name):
    rng = random.Random(1)
    tokenizer = Tokenizer.from_file(str(tokenizer_file(name)))
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 30))) for _ in range(3000)
    ]
    texts += [
        " ".join(
            tokenizer.decode([n]).removesuffix("</w>")
            for n in range(tokenizer.get_vocab_size())
        )
    ]
    texts += [
        " a".join(
            chr(code) for code in range(0, 0x20000, 7) if not 0xD800 <= code < 0xE000
        )
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts)]
    encoded = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    ]
    expected = [
        (doc_id, ids, tokenizer.decode(ids, skip_special_tokens=False))
        for doc_id, ids in encoded
    ]
    codec = BytePairCodec(tokenizer_file(name))
    assert sorted_rows(
        codec.encode(make_documents_df(spark, rows), round_trip=True)
    ) == sorted_rows(expected)
    assert codec.encode(make_documents_df(spark, [])).collect() == []
    assert sorted_rows(
        codec.encode(make_documents_df(spark, [(1, None)]), round_trip=True)
    ) == [(1, [], "")]


def test_decode_restores_text_and_skips_invalid_ids(spark):
    codec = BytePairCodec(tokenizer_file("byte_bpe_50k.json"))
    decoded_df = codec.decode(codec.encode(make_documents_df(spark, EDGE_CASE_ROWS)))
    assert sorted_rows(decoded_df) == sorted_rows(
        (doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS
    )
    invalid_df = spark.createDataFrame(
        [(1, None), (2, [0, None, -1, 10**6, 0])], "doc_id long, ids array<int>"
    )
    assert sorted_rows(codec.decode(invalid_df)) == [(1, ""), (2, "!!")]


def test_rejects_unsupported_tokenizer(tmp_path):
    config = json.loads(tokenizer_file("byte_bpe_50k.json").read_bytes())
    (tmp_path / "other.json").write_text(
        json.dumps({**config, "pre_tokenizer": {"type": "Whitespace"}})
    )
    with pytest.raises(ValueError, match="not a supported"):
        BytePairCodec(tmp_path / "other.json")
