"""Tests for the cube method's invariants, and for source mixing against hand-computed targets."""

import random
from collections import Counter

import numpy as np
import pytest

from barwarden.llm.corpus import replicate_rows
from barwarden.llm.cube import run_flight_phase, run_landing_phase
from barwarden.llm.mixing import assign_cyclic_weights, mix_sources, apply_mix
from barwarden.storage.workspace import materialise
from tests.llm.documents import EDGE_CASE_ROWS, make_documents_df, sorted_rows


@pytest.mark.parametrize(
    "sizes", [[900, 40, 31, 30, 12, 9, 5, 0], [7] * 8, [0] * 8, [50, *[7] * 7]]
)
def test_flight_phase_preserves_totals_and_expected_inclusion_probabilities(sizes):
    rng = np.random.default_rng(1)
    inclusion_probs = np.linspace(0.1, 1, 8)
    balance = np.column_stack([sizes, np.ones(8)])
    samples = np.array(
        [run_flight_phase(inclusion_probs, balance, rng) for _ in range(600)]
    )
    assert np.allclose(samples @ balance, inclusion_probs @ balance)
    assert ((samples > 0) & (samples < 1)).sum(axis=1).max() <= 2
    assert np.allclose(samples.mean(axis=0), inclusion_probs, atol=0.07)


def test_landing_phase_rounds_to_nearest_total():
    balance = np.array([[100, 1], [10, 1], [30, 1]])
    assert run_landing_phase(np.array([1, 0.6, 0.6]), balance).tolist() == [1, 0, 1]


def test_landing_phase_excludes_earlier_unit_on_tie():
    assert run_landing_phase(
        np.array([0.5, 0.5]), np.array([[10, 1], [10, 1]])
    ).tolist() == [0, 1]


def test_sources_meet_targets_regardless_of_partitioning(spark):
    rng = random.Random(1)
    sources = ["B"] * 500 + ["a"] * 3 + ["é"] * 200 + [None] * 100
    rows = [
        (n, "word " * rng.randint(1, 80), source) for n, source in enumerate(sources)
    ]
    sizes = {
        source: sum(
            len(text.split()) for _, text, row_source in rows if row_source == source
        )
        for source in set(sources)
    }
    words_per_weight = (sum(sizes.values()) - 3 * sizes["a"]) / 5
    targets = {
        "B": words_per_weight,
        "a": 3 * sizes["a"],
        "é": 3 * words_per_weight,
        None: words_per_weight,
    }

    def collect_mix(docs_df):
        return mix_sources(
            docs_df, assign_cyclic_weights(docs_df, (1, 2, 3)), block_rows=16
        ).collect()

    mix_rows = collect_mix(make_documents_df(spark, rows))
    assert sorted_rows(mix_rows) == sorted_rows(
        collect_mix(make_documents_df(spark, rows[::-1], partitions=5))
    )
    for source, target in targets.items():
        source_rows, sampling_rate = [
            row for row in mix_rows if sources[row.doc_id] == source
        ], target / sizes[source]
        assert len(source_rows) == sources.count(source)
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert all(abs(row.copies - sampling_rate) < 1 for row in source_rows)
        assert abs(sum(row.copies * row.size for row in source_rows) - target) <= 40
        assert (
            abs(
                sum(row.copies for row in source_rows)
                - sampling_rate * len(source_rows)
            )
            < 2
        )


@pytest.mark.parametrize("doc_id", [7, None])
def test_identical_rows_do_not_skew_block_sizes(spark, monkeypatch, doc_id):
    block_sizes = []

    def materialise_spy(df, label):
        materialised_df = materialise(df, label)
        if label == "flight":
            block_sizes.extend(
                row["count"]
                for row in materialised_df.groupBy("block").count().collect()
            )
        return materialised_df

    monkeypatch.setattr("barwarden.llm.mixing.materialise", materialise_spy)
    docs_df = make_documents_df(spark, [(doc_id, "two words", "only")] * 1000)
    mix_rows = mix_sources(
        docs_df, assign_cyclic_weights(docs_df, (1,)), budget=0.25, block_rows=50
    ).collect()
    assert (len(mix_rows), sum(row.copies for row in mix_rows)) == (1000, 250)
    assert max(block_sizes) < 100


def test_replicated_rows_are_numbered_consecutively_across_chunks(spark):
    counts_df = spark.createDataFrame(
        [("a", 1), ("b", 4), (None, 9)], "name string, count long"
    )
    expected = [(name, n) for name, count in counts_df.collect() for n in range(count)]
    assert sorted_rows(replicate_rows(counts_df, piece_rows=4)) == sorted_rows(expected)


def test_cyclic_weights_continue_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    sources = [
        *sorted(f"{letter}{n}" for letter in "Zaé\uffee😀" for n in range(41)),
        None,
    ]
    docs_df = make_documents_df(
        session, [(n, "word", source) for n, source in enumerate(sources[::-1] * 2)]
    )
    assert dict(assign_cyclic_weights(docs_df, (1, 2, 3)).collect()) == {
        source: 1 + n % 3 for n, source in enumerate(sources)
    }


def test_handles_edge_case_rows_and_unweighted_or_empty_sources(spark):
    docs_df = make_documents_df(
        spark, [*EDGE_CASE_ROWS, (1, "two words", "unlisted"), (2, None, "blank")]
    )
    weights_df = spark.createDataFrame(
        [(None, 1.0), ("blank", 1.0), ("absent", 9.0)], "source string, weight double"
    )
    mix_df = mix_sources(docs_df, weights_df, budget=5, max_repeats=2)
    expected_edge_rows = [
        (doc_id, len((text or "").encode().split()), 2)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert sorted_rows(mix_df.select("doc_id", "size", "copies")) == sorted_rows(
        [*expected_edge_rows, (1, 2, 0), (2, 0, 0)]
    )
    sampled_df = apply_mix(docs_df, mix_df)
    assert sampled_df.columns == docs_df.columns
    assert sorted_rows(sampled_df.select("doc_id", "text")) == sorted_rows(
        EDGE_CASE_ROWS * 2
    )


@pytest.mark.parametrize("most_broadcast", [1000, 0])
def test_apply_mix_emits_exact_copy_counts_for_duplicate_rows_and_shared_or_null_ids(
    spark, monkeypatch, most_broadcast
):
    monkeypatch.setattr("barwarden.operators.joins.MAX_BROADCAST_ROWS", most_broadcast)
    rows = [(1, "a a", "a")] * 300 + [(2, "b " * (1 + n), "b") for n in range(20)]
    rows += [(None, "c " * (1 + n % 10), "c") for n in range(40)] + [
        (3 + n, "d d d", "d") for n in range(90)
    ]
    docs_df = make_documents_df(spark, rows).selectExpr(
        "*", "map('kind', 'any') AS tags"
    )
    mix_df = mix_sources(docs_df, assign_cyclic_weights(docs_df, (1, 2, 3)))
    sampled_rows = apply_mix(docs_df, mix_df).collect()
    expected = [
        (row.doc_id, row.size) for row in mix_df.collect() for _ in range(row.copies)
    ]
    assert sorted_rows(
        (row.doc_id, len(row.text.split())) for row in sampled_rows
    ) == sorted_rows(expected)
    word_counts = Counter(word for row in sampled_rows for word in row.text.split())
    assert [word_counts[source] for source in "abcd"] == pytest.approx(
        [1300 / 7 * n for n in (1, 2, 3, 1)], abs=10
    )


def test_empty_input_returns_no_rows(spark):
    docs_df = make_documents_df(spark, [])
    assert (
        mix_sources(docs_df, assign_cyclic_weights(docs_df, (1, 2, 3))).collect() == []
    )
