"""Tests for cached token counts against encoding full texts with the tokenizer libraries."""

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from barwarden.llm.corpus import tokenizer_file
from barwarden.llm.token_counts import count_tokens
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sorted_rows,
    generate_text,
)

BYTE_BPE = tokenizer_file("byte_bpe_50k.json")


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_counts_match_reference_tokenizer(spark, tmp_path, name):
    path = str(tokenizer_file(name))
    tokenizer = (
        SentencePieceProcessor(model_file=path)
        if name.endswith(".model")
        else Tokenizer.from_file(path)
    )
    rows = [*EDGE_CASE_ROWS, *((n, generate_text(n % 5, 50)) for n in range(20))]
    expected = [
        (doc_id, len((text or "").encode()), len(tokenizer.encode(text or "")))
        for doc_id, text in rows
    ]
    assert sorted_rows(
        count_tokens(make_documents_df(spark, rows), path, str(tmp_path))
    ) == sorted_rows(expected)


def test_only_distinct_cache_misses_are_encoded_and_appended(spark, tmp_path):
    def run_with_cache(rows, tokenizer_path=BYTE_BPE):
        counts = sorted_rows(
            count_tokens(
                make_documents_df(spark, rows),
                tokenizer_path,
                str(tmp_path),
                normalise=F.trim,
            )
        )
        return counts, spark.read.parquet(str(tmp_path)).count()

    assert run_with_cache([(1, "one two"), (2, " one two "), (3, "three")]) == (
        [(1, 7, 2), (2, 7, 2), (3, 5, 1)],
        2,
    )
    assert run_with_cache([(4, "three"), (5, "four")]) == ([(4, 5, 1), (5, 4, 1)], 3)
    assert run_with_cache([(6, "four")]) == ([(6, 4, 1)], 3)
    assert run_with_cache([(6, "four")], tokenizer_file("word_bpe_49k.json")) == (
        [(6, 4, 1)],
        4,
    )


def test_caches_one_row_per_text_with_duplicate_rows_and_null_ids(spark, tmp_path):
    counts_df = count_tokens(
        make_documents_df(spark, [(7, "one two"), (None, "three")] * 1000),
        BYTE_BPE,
        str(tmp_path),
    )
    assert sorted_rows(counts_df) == sorted_rows([(7, 7, 2), (None, 5, 1)] * 1000)
    assert spark.read.parquet(str(tmp_path)).count() == 2


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        count_tokens(make_documents_df(spark, []), BYTE_BPE, str(tmp_path)).collect()
        == []
    )
