"""Tests for LSH forest near-duplicate detection against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from barwarden.llm import near_duplicates as steps
from barwarden.llm.lsh_forest import LshForest
from barwarden.llm.near_duplicates import (
    Similarity,
    drop_near_duplicates,
    near_duplicates,
)
from barwarden.llm.prefix_filter import find_candidate_shingles
from barwarden.operators.components import connected_components
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sorted_rows,
    generate_text,
    random_words,
)

BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def reference_near_duplicates(rows, width):
    def extract_shingles(text):
        words = (text or "").encode().lower().split()
        return {
            tuple(words[n : n + width])
            for n in range(max(len(words) - width + 1, bool(words)))
        }

    shingle_sets = {doc_id: extract_shingles(text) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for left, right in combinations(shingle_sets.keys() - {None}, 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 100 * overlap >= 80 * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            merged = groups[left] | groups[right]
            groups |= dict.fromkeys(merged, merged)
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            min(groups[doc_id]),
            doc_id == min(groups[doc_id]),
        )
        for doc_id, _ in rows
    ]


def build_corpus():
    """Build a test corpus for near-duplicate detection.

    It contains a dense cluster of variants above and below the similarity threshold, a chain of overlapping
    texts, exact duplicates, texts with a shared passage, and edge cases.
    """
    rng = random.Random(1)
    original = random_words(rng, 120)
    chain_words = random_words(rng, 250)
    passage = random_words(rng, 30)
    texts = [
        original,
        *[random_words(rng, 40)] * 30,
        *(chain_words[start : start + 100] for start in range(0, 150, 10)),
    ]
    for _ in range(250):
        edit_positions = set(rng.sample(range(120), rng.randint(1, 9)))
        texts.append(
            [
                f"{word}{rng.randrange(3)}" if n in edit_positions else word
                for n, word in enumerate(original)
            ]
        )
    texts += [passage + random_words(rng, rng.randint(2, 20)) for _ in range(60)]
    texts = [" ".join(text) for text in texts]
    texts += [
        "a b c d e",
        "A  b\tc\nd e f",
        "g h i j",
        "g h i j k",
        "WORD",
        "É",
        "é",
        generate_text(-6, 60_000) + " end",
    ]
    return [
        *EDGE_CASE_ROWS,
        *zip(rng.sample(range(10_000), len(texts)), texts, strict=True),
    ]


@pytest.fixture
def small_batches(spark):
    spark.conf.set(BATCH_SETTING, "50")
    yield
    spark.conf.unset(BATCH_SETTING)


def test_matches_reference_when_dense_cluster_spans_batches_and_tiles(
    spark, small_batches
):
    result_df = near_duplicates(
        make_documents_df(spark, build_corpus()),
        Similarity(shingle_words=2),
        tile_bytes=64 << 10,
    )
    assert sorted_rows(result_df) == sorted_rows(
        reference_near_duplicates(build_corpus(), 2)
    )


def test_similar_sets_share_a_shingle_in_the_prefix_of_the_smaller_set(spark):
    rng = random.Random(3)
    sets = [set(rng.sample(range(16), rng.randint(1, 16))) for _ in range(300)]
    rows = [(node, node // 2, list(shingles)) for node, shingles in enumerate(sets)]
    candidates_df = find_candidate_shingles(
        spark.createDataFrame(rows, "node long, component long, shingles array<long>"),
        80,
    )
    prefix_flags = {
        (row.node, row.shingle): row.leads for row in candidates_df.collect()
    }
    nodes_by_size = sorted(range(300), key=lambda node: len(sets[node]))
    similar_pairs = [
        (a, b)
        for a, b in combinations(nodes_by_size, 2)
        if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])
    ]
    assert len(similar_pairs) > 100
    assert all(
        a // 2 == b // 2
        or any(prefix_flags.get((a, n)) and (b, n) in prefix_flags for n in sets[a])
        for a, b in similar_pairs
    )


def test_texts_sharing_only_a_template_are_pruned_before_tiling(spark, monkeypatch):
    rng = random.Random(4)
    tile_dfs = []
    original_tiles = steps._tiles
    template = random_words(rng, 240)
    rows = [
        (doc_id, " ".join(template + random_words(rng, 60))) for doc_id in range(2000)
    ]
    rows.append((2000, rows[0][1] + " end"))
    monkeypatch.setattr(
        steps,
        "_tiles",
        lambda *args: tile_dfs.append(original_tiles(*args)) or tile_dfs[0],
    )
    result_df = near_duplicates(
        make_documents_df(spark, rows), Similarity(shingle_words=2)
    )
    assert result_df.where("NOT kept").select("doc_id", "component_id").collect() == [
        (2000, 0)
    ]
    assert tile_dfs[0].count() < len(rows) / 2


def test_defaults_to_five_word_shingles(spark):
    assert sorted_rows(
        near_duplicates(make_documents_df(spark, build_corpus()))
    ) == sorted_rows(reference_near_duplicates(build_corpus(), 5))


def test_shared_doc_id_does_not_link_dissimilar_texts(spark):
    text_a = generate_text(1, 100)
    text_b = generate_text(2, 100)
    docs_df = make_documents_df(
        spark, [(1, text_a), (5, text_a + " end"), (5, text_b), (7, text_b + " end")]
    )
    assert sorted_rows(near_duplicates(docs_df).select("doc_id", "component_id")) == [
        (1, 1),
        (5, 1),
        (5, 5),
        (7, 5),
    ]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted_rows(deduplicated_df.select("doc_id", "text")) == [
        (1, text_a),
        (5, text_b),
    ]


def test_duplicate_rows_are_compared_once(spark, monkeypatch):
    edge_counts = []

    def connected_components_spy(edges_df):
        edge_counts.append(edges_df.count())
        return connected_components(edges_df)

    monkeypatch.setattr(
        "barwarden.llm.near_duplicates.connected_components", connected_components_spy
    )
    rows = [(1, generate_text(1, 100)), (2, generate_text(1, 100) + " end")] * 200
    assert sorted_rows(near_duplicates(make_documents_df(spark, rows))) == sorted_rows(
        reference_near_duplicates(rows, 5)
    )
    assert sum(edge_counts) == 1


def test_lsh_forest_depth_adapts_to_region_density():
    regions = np.array([1, 1, 1, 1, 1, 2, 2])
    paths = np.array(
        [0b0000, 0b1000, 0b1001, 0b1010, 0b1111, 0b0000, 0b1111], np.uint64
    ) << np.uint64(60)
    neighbours, is_candidate = LshForest(neighbours=2).candidates(regions, paths)
    candidates = [
        sorted(indices[mask])
        for indices, mask in zip(neighbours, is_candidate, strict=True)
    ]
    assert candidates == [[1, 2], [2, 3], [1, 3], [1, 2], [2, 3], [6], [5]]


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates(make_documents_df(spark, [])).collect() == []
