"""Tests for the corpus pipeline, where each stage consumes the previous stage's output."""

from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from barwarden.llm.corpus import read_table, tokenizer_file
from barwarden.llm.queries import ENCODING_TOKENIZER
from barwarden.storage.workspace import materialise, scratch, get_work_folder
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sorted_rows,
    make_labels_df,
    generate_text,
)

CLEAN_DOCS = [(n, generate_text(n, 150 + n), "ab"[n % 2]) for n in range(60)]
# Synthetic documents, deliberately corrupted.
LOW_QUALITY_DOCS = [
    (n, generate_text(n, 150).replace(" ", "### "), "a") for n in range(60, 90)
]
DUPLICATE_DOCS = [
    (100, generate_text(0, 150).lower(), "a"),
    (101, generate_text(1, 151) + " more", "b"),
]


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    make_documents_df(
        spark, [*CLEAN_DOCS, *LOW_QUALITY_DOCS, *DUPLICATE_DOCS, (102, None, None)]
    ).write.parquet(f"{data_dir}/documents.parquet")
    labels_df = make_labels_df(
        spark, ((n, int(n < 60)) for n in range(90))
    ).withColumnRenamed("label", "quality")
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_pipeline_applies_every_stage(spark, corpus_dir, monkeypatch):
    stage_outputs = {}

    def materialise_spy(df, name, within):
        return stage_outputs.setdefault(name, materialise(df, name, within))

    monkeypatch.setattr(corpus_pipeline, "materialise", materialise_spy)
    encoded_df = corpus_pipeline.run(spark, corpus_dir)
    ids_by_stage = {
        name: sorted(row.doc_id for row in df.collect())
        for name, df in stage_outputs.items()
    }
    assert ids_by_stage["quality"] == [*range(60), 100, 101]
    assert ids_by_stage["exact_dedup"] == [*range(1, 60), 100, 101]
    assert ids_by_stage["near_dedup"] == [*range(1, 60), 100]
    assert (
        stage_outputs["mix"].columns
        == read_table(spark, corpus_dir, "documents").columns
    )

    mix_rows = stage_outputs["mix"].collect()
    word_counts = Counter(row.source for row in mix_rows for _ in row.text.split())
    assert word_counts["b"] / word_counts["a"] == pytest.approx(2, rel=0.05)
    tokenizer = Tokenizer.from_file(str(tokenizer_file(ENCODING_TOKENIZER)))
    expected = [(row.doc_id, tokenizer.encode(row.text).ids) for row in mix_rows]
    assert sorted_rows(encoded_df.select("doc_id", "ids")) == sorted_rows(expected)


def test_workspace_retains_only_stage_outputs(spark, corpus_dir, monkeypatch):
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("exact_dedup", corpus_pipeline.drop_copies)]
    )
    with scratch(spark):
        assert corpus_pipeline.run(spark, corpus_dir).count() == len(
            CLEAN_DOCS + LOW_QUALITY_DOCS + DUPLICATE_DOCS
        )
        assert [
            name.partition("-")[0] for (name,) in get_work_folder(spark).glob("*")
        ] == ["exact_dedup"]


@pytest.mark.parametrize(
    ("name", "dropped"),
    [("exact_dedup", [-2, -5]), ("near_dedup", []), ("mix", []), ("bpe", [])],
)
def test_downstream_stages_handle_edge_case_rows(spark, corpus_dir, name, dropped):
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, make_documents_df(spark, EDGE_CASE_ROWS), corpus_dir
    )
    assert Counter(row.doc_id for row in result_df.collect()) == Counter(
        row[0] for row in EDGE_CASE_ROWS
    ) - Counter(dropped)


def test_quality_stage_without_labels_drops_only_blank_texts(spark, corpus_dir):
    result_df = corpus_pipeline.keep_good_documents(
        spark, make_documents_df(spark, EDGE_CASE_ROWS), corpus_dir
    )
    assert sorted_rows(result_df.select("doc_id", "text")) == sorted_rows(
        EDGE_CASE_ROWS[3:]
    )


def test_empty_input_returns_no_rows(spark, corpus_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, make_documents_df(spark, []), corpus_dir).collect() == []
