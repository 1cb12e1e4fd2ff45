"""Test chunk-based exact deduplication against full-text comparison."""

from collections import defaultdict

import pytest

from barwarden.llm.exact_duplicates import (
    drop_exact_duplicates,
    find_exact_duplicates,
    with_chunks,
)
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sorted_rows,
    generate_text,
)

ROWS = [
    *EDGE_CASE_ROWS,
    *((n, generate_text(n % 7, 300)) for n in range(40)),
    (40, generate_text(0, 300).encode().upper().decode()),
    (41, generate_text(0, 300).upper()),
    (42, generate_text(-6, 60_000)),
    (43, generate_text(-6, 60_000) + " "),
    (44, "One. Two."),
    (45, " Two.One."),
    (None, "word"),
]


def reference_exact_duplicates(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").encode().lower()].append(doc_id)
    for ids in groups.values():
        keep_id = max(set(ids) - {None}, default=None)
        yield from ((doc_id, keep_id, len(ids), doc_id == keep_id) for doc_id in ids)


@pytest.mark.parametrize(("chunk_bytes", "identifier_bits"), [(2048, 128), (4, 8)])
def test_groups_are_exact_despite_hash_collisions(spark, chunk_bytes, identifier_bits):
    rows = [*ROWS, *((100 + n, f"short {n}") for n in range(300))]
    duplicates_df = find_exact_duplicates(
        make_documents_df(spark, rows),
        chunk_bytes=chunk_bytes,
        identifier_bits=identifier_bits,
    )
    assert sorted_rows(duplicates_df) == sorted_rows(reference_exact_duplicates(rows))


def test_chunks_reconstruct_text_and_are_stable_after_insertion(spark):
    texts = [generate_text(1, 5000), "Something new. " + generate_text(1, 5000), ""]
    chunked_df = with_chunks(
        make_documents_df(spark, list(enumerate(texts))).select("doc_id", "text"), 512
    )
    original, shifted, empty = (chunks for _, chunks in sorted_rows(chunked_df))
    assert ["".join(original), "".join(shifted), *empty] == texts
    assert len(original) > 30 and set(original[1:]) <= set(shifted)


def test_removes_duplicate_rows_and_preserves_columns(spark):
    docs = make_documents_df(
        spark, [(1, "a"), (2, "A"), (2, "A"), (3, None), (4, ""), (None, "a")]
    )
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sorted_rows(deduped_df.select("doc_id", "text")) == [
        (2, "A"),
        (4, ""),
        (None, "a"),
    ]


def test_texts_with_same_id_are_deduplicated_independently(spark):
    deduped_df = drop_exact_duplicates(
        make_documents_df(spark, [(9, "a"), (5, "a"), (5, "b"), (2, "b"), (5, None)])
    )
    assert sorted_rows(deduped_df.select("doc_id", "text")) == [
        (5, "b"),
        (5, None),
        (9, "a"),
    ]


def test_skewed_duplicates_are_all_reported_and_kept_once(spark):
    docs = spark.range(150_000).selectExpr(
        "least(id, 3) AS doc_id", "IF(id = 0, 'other', 'same') AS text"
    )
    counts_df = (
        find_exact_duplicates(docs).groupBy("doc_id", "keep_id", "group_size").count()
    )
    assert sorted_rows(counts_df) == [
        (0, 0, 1, 1),
        (1, 3, 149_999, 1),
        (2, 3, 149_999, 1),
        (3, 3, 149_999, 149_997),
    ]
    assert sorted_rows(drop_exact_duplicates(docs)) == [(0, "other"), (3, "same")]


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(make_documents_df(spark, [])).collect() == []
