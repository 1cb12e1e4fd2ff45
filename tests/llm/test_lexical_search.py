"""Tests for BM25 search against exhaustive scoring, and for pruning with term-pair upper bounds."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from barwarden.llm.lexical_search import Bm25, LexicalIndex
from barwarden.llm.maxscore import PairBoundIndex
from barwarden.llm.ragged import Ragged
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sorted_rows,
    generate_text,
)

DOCS = [
    *EDGE_CASE_ROWS,
    *((doc_id, generate_text(doc_id, 1 + doc_id % 90)) for doc_id in range(400)),
    *((doc_id, "A row, tied_with many.") for doc_id in (None, *range(1030, 1000, -1))),
]
QUERIES = [
    *EDGE_CASE_ROWS,
    (1, "MANY many"),
    (2, "οδοσ unknown"),
    *((10 + n, generate_text(1000 + n, 1 + n)) for n in range(30)),
]


def count_terms(text):
    return Counter(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def reference_bm25_search(docs, queries, k, k1_tenths, b_percent):
    docs = [(doc_id, terms) for doc_id, text in docs if (terms := count_terms(text))]
    doc_freqs = Counter(term for _, terms in docs for term in terms)
    n_terms = sum(terms.total() for _, terms in docs)

    def bm25_score(query_terms, doc_terms):
        length_norm = (
            100 - b_percent + b_percent * doc_terms.total() * len(docs) // n_terms
        )
        return sum(
            math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * doc_freqs[term] + 1)))
            * (
                10**9
                * doc_terms[term]
                // (1000 * doc_terms[term] + k1_tenths * length_norm)
            )
            for term in doc_terms.keys() & query_terms.keys()
        )

    hits = []
    for query_id, text in queries:
        query_terms = count_terms(text)
        scored = [
            (doc_id, score)
            for doc_id, terms in docs
            if (score := bm25_score(query_terms, terms))
        ]
        scored.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0))
        hits += [(query_id, rank, *hit) for rank, hit in enumerate(scored[:k], 1)]
    return hits


def make_queries_df(spark, rows):
    return make_documents_df(spark, rows).withColumnRenamed("doc_id", "query_id")


def make_index(impacts, k):
    """Build a PairBoundIndex from a term-by-document matrix of impact scores."""
    terms, docs = np.nonzero(impacts)
    return PairBoundIndex(
        Ragged.of_lengths(docs, np.count_nonzero(impacts, axis=1)),
        impacts[terms, docs],
        len(impacts.T),
        k,
    )


@pytest.mark.parametrize(
    ("shard_bytes", "k", "block_terms"), [(8 << 20, 10, 1 << 16), (9000, 3, 5000)]
)
def test_search_matches_exhaustive_scoring(
    spark, tmp_path, shard_bytes, k, block_terms
):
    LexicalIndex.build(
        make_documents_df(spark, DOCS), str(tmp_path / "index"), shard_bytes
    )
    index = LexicalIndex.open(spark, str(tmp_path / "index"))
    hits_df = index.search(make_queries_df(spark, QUERIES), k, Bm25(8, 90), block_terms)
    assert sorted_rows(hits_df) == sorted_rows(
        reference_bm25_search(DOCS, QUERIES, k, 8, 90)
    )


@pytest.mark.parametrize(
    ("docs", "queries"),
    [
        ([], [(1, "a")]),
        ([(1, None), (2, "?")], [(1, "a")]),
        ([(1, "a")], []),
        ([(1, "a")] * 600, [(1, "a b")]),
    ],
    ids=["no-documents", "no-terms", "no-queries", "term-without-weight"],
)
def test_search_without_matches_returns_no_rows(spark, tmp_path, docs, queries):
    index = LexicalIndex.build(make_documents_df(spark, docs), str(tmp_path / "index"))
    assert index.search(make_queries_df(spark, queries)).collect() == []


@pytest.mark.parametrize("seed", range(20))
def test_upper_bounds_hold_and_pruning_preserves_top_k_with_ties(seed):
    rng = np.random.default_rng(seed)
    impacts = rng.integers(1, 4, (9, 300)) * (
        rng.random((9, 300)) < rng.random((9, 1)) ** 3
    )
    index = make_index(impacts, k=1 + seed % 6)
    terms = rng.permutation(9)[: 1 + seed % 9].tolist()
    index.add_pairs([terms])
    assert all(
        bound >= impacts[terms[i:]].sum(axis=0).max()
        for i, bound in enumerate(index.bounds(terms))
    )
    scores = impacts[terms].sum(axis=0)
    ranking = index.search(terms)
    top_docs = [
        doc for doc in np.argsort(-scores, kind="stable")[: 1 + seed % 6] if scores[doc]
    ]
    assert (ranking.docs.tolist(), ranking.scores.tolist()) == (
        top_docs,
        scores[top_docs].tolist(),
    )


@pytest.mark.parametrize("floor", [1, 6, 9, 12, 99])
def test_score_threshold_drops_only_lower_scoring_hits(floor):
    rng = np.random.default_rng(floor)
    terms = list(range(6))
    impacts = rng.integers(1, 4, (6, 300)) * (rng.random((6, 300)) < 0.4)
    index = make_index(impacts, k=20)
    scores = impacts.sum(axis=0)
    index.add_pairs([terms])
    ranking = index.search(terms, floor)
    assert ranking.docs.tolist() == [
        doc for doc in np.argsort(-scores, kind="stable")[:20] if scores[doc] >= floor
    ]
    assert (ranking.n_touched == 0) == (floor == 99)


def test_later_shards_win_ties_at_threshold_and_complete_partial_top_k(spark, tmp_path):
    docs = [
        (900 - n, "tied text" if n % 2 else f"other{n % 200} words") for n in range(800)
    ]
    queries = [(1, "tied"), (2, "other4 other6")]
    index = LexicalIndex.build(
        make_documents_df(spark, docs).coalesce(1),
        str(tmp_path / "index"),
        shard_bytes=500,
    )
    assert sorted_rows(
        index.search(make_queries_df(spark, queries), k=5)
    ) == sorted_rows(reference_bm25_search(docs, queries, 5, 12, 75))


def test_pair_bounds_skip_long_posting_lists_that_per_term_bounds_scan():
    impacts = np.zeros((3, 2000), np.int64)
    impacts[0, :2], impacts[1, 2:1001], impacts[2, 1000:], impacts[1:, 1000] = (
        10,
        6,
        7,
        4,
    )
    baseline_index = make_index(impacts, k=2)
    pair_index = make_index(impacts, k=2)
    pair_index.add_pairs([[0, 1, 2]])
    assert (baseline_index.bounds([0, 1, 2]), pair_index.bounds([0, 1, 2])) == (
        [23, 13, 7],
        [17, 8, 7],
    )
    baseline = baseline_index.search([0, 1, 2])
    pruned = pair_index.search([0, 1, 2])
    assert baseline.docs.tolist() == pruned.docs.tolist() == [0, 1]
    assert pruned.n_touched < 20 < 1000 < baseline.n_touched
