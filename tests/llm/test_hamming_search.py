"""Test multi-index hashing against brute-force Hamming search."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from barwarden.llm.hamming_search import MultiIndex, find_nearest_codes, sign_code
from tests.llm.documents import sorted_rows


def make_codes_df(spark, rows):
    return spark.createDataFrame(
        [(*row, "extra") for row in rows], "id long, code array<long>, distance string"
    )


def reference_hamming_search(queries, codes, k):
    def pack_codes(rows):
        valid_rows = (
            (row_id, code)
            for row_id, code in rows
            if row_id is not None and code is not None
        )
        return {
            row_id: sum((word or 0) % 2**64 << 64 * n for n, word in enumerate(code))
            for row_id, code in valid_rows
        }

    for query_id, query in pack_codes(queries).items():
        nearest = sorted(
            ((query ^ code).bit_count(), code_id)
            for code_id, code in pack_codes(codes).items()
        )[:k]
        yield from (
            (query_id, rank, code_id, distance)
            for rank, (distance, code_id) in enumerate(nearest, 1)
        )


@pytest.mark.parametrize(("n_codes", "n_words"), [(1, 1), (9, 2), (3000, 1), (500, 4)])
def test_index_finds_nearest_neighbours(n_codes, n_words):
    rng = np.random.default_rng(1)
    codes = rng.integers(0, 2**64, (n_codes, n_words), np.uint64)
    queries = np.concatenate(
        [rng.integers(0, 2**64, (20, n_words), np.uint64), codes[:1], ~codes[:1]]
    )
    pairwise_distances = np.bitwise_count(queries[:, None] ^ codes).sum(axis=2)
    indices, distances = MultiIndex(codes).search(queries, 10)
    assert np.array_equal(
        indices, np.argsort(pairwise_distances, kind="stable")[:, :10]
    )
    assert np.array_equal(distances, np.sort(pairwise_distances)[:, :10])


def test_search_terminates_early_once_nearest_neighbours_are_confirmed():
    codes = np.random.default_rng(1).integers(0, 2**64, (60_000, 1), np.uint64)
    index = MultiIndex(codes)
    indices, distances = index.search(codes[:1] ^ np.uint64(0b111), 1)
    assert (indices.item(), distances.item()) == (0, 3) and index.n_verified < 100


def test_sharded_blocked_search_matches_brute_force(spark):
    rng = random.Random(1)
    codes = [
        (n, [7, 7] if n % 3 == 0 else [rng.getrandbits(64) - 2**63 for _ in range(2)])
        for n in range(600)
    ]
    codes += [
        (600, None),
        (None, [7, 7]),
        (601, []),
        (602, [7]),
        (602, [7]),
        (2**62 + 1, [None, 7]),
    ]
    queries = [*codes[:600:20], *codes[600:]]
    neighbours_df = find_nearest_codes(
        make_codes_df(spark, queries),
        make_codes_df(spark, codes),
        k=5,
        shard_rows=100,
        block_rows=8,
    )
    assert sorted_rows(neighbours_df) == sorted_rows(
        reference_hamming_search(queries, codes, 5)
    )


def test_handles_fewer_than_k_codes_and_empty_input(spark):
    single_df = make_codes_df(spark, [(1, [1])])
    empty_df = make_codes_df(spark, [])
    assert sorted_rows(find_nearest_codes(single_df, single_df)) == [(1, 1, 1, 0)]
    assert (
        find_nearest_codes(single_df, empty_df).collect()
        == find_nearest_codes(empty_df, empty_df).collect()
        == []
    )


def test_sign_codes(spark):
    vectors = [None, [], [0.0, 2.0, -1.0, None, float("nan")], [1.0] * 65]
    codes_df = spark.createDataFrame(zip(vectors), "vector array<float>").select(
        sign_code(F.col("vector"))
    )
    assert [code for (code,) in codes_df.collect()] == [
        None,
        None,
        [2**62],
        [-1, -(2**63)],
    ]
