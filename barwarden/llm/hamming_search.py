"""Exact nearest-neighbour search over binary codes using multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Each code is split into m segments, each of which keys a hash table. Two codes that differ in at most m * r + j bits
differ in at most r bits in one of the first j + 1 segments, or in fewer in one of the rest. The search therefore
expands one table's radius at a time, verifies the candidates, and stops once the search radius reaches the k-th best
distance.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwarden.llm.ragged import Ragged, concat_ranges
from barwarden.session import register_pickle_by_value

_NEIGHBOURS_SCHEMA = "query_id long, neighbour_id long, distance long"
_CANDIDATE_BATCH_SIZE = 1 << 22
# Each hit is bit-packed into one integer so that hits sort by query, then distance, then row.
_ROW_BITS = 28
_HIT_BITS = 44


def sign_code(vector: Column) -> Column:
    """Pack a vector into 64-bit words with one bit per element, set if the element is positive.

    Null and NaN elements map to 0. An empty vector returns null.
    """

    def pack_word(word_index: Column) -> Column:
        def append_bit(acc: Column, bit_index: Column) -> Column:
            is_positive = (
                F.nanvl(F.get(vector, 64 * word_index + bit_index), F.lit(0)) > 0
            )
            return F.shiftleft(acc, 1).bitwiseOR(F.when(is_positive, 1).otherwise(0))

        return F.aggregate(
            F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), append_bit
        )

    return F.when(
        F.size(vector) > 0,
        F.transform(
            F.sequence(F.lit(0), F.shiftright(F.size(vector) - 1, 6)), pack_word
        ),
    )


def find_nearest_codes(
    queries: DataFrame,
    codes: DataFrame,
    k: int = 10,
    shard_rows: int = 1 << 19,
    block_rows: int = 1 << 17,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``neighbour_id`` and Hamming ``distance`` for each query's ``k`` nearest codes.

    Both DataFrames have an ``id`` and a ``code``, an array of 64-bit words; missing and null words count as zero. Each
    task indexes up to roughly ``shard_rows`` codes and runs up to roughly ``block_rows`` queries against them.

    Ties go to the lower id, and a query that is also in ``codes`` matches itself. If there are fewer than ``k`` codes,
    all are returned. Rows with a null id or code are dropped, duplicate rows count once, and other columns are
    ignored. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be positive")
    min_splits = math.ceil(
        math.sqrt(codes.sparkSession.sparkContext.defaultParallelism)
    )
    queries, codes = (
        df.selectExpr("CAST(id AS BIGINT) AS id", "code").dropna()
        for df in (queries, codes)
    )
    combined = queries.selectExpr("*", "true AS is_query").union(
        codes.selectExpr("*", "false AS is_query")
    )
    sizes = combined.selectExpr(
        "count_if(is_query)", "count_if(NOT is_query)", "greatest(max(size(code)), 1)"
    )
    n_queries, n_codes, n_words = sizes.first()
    n_blocks = max(math.ceil(n_queries / block_rows), min_splits)
    n_shards = max(math.ceil(n_codes / shard_rows), min_splits)
    padded_code = (
        f"transform(sequence(0, {n_words - 1}), n -> coalesce(bigint(get(code, n)), 0))"
    )
    replicated = (
        combined.selectExpr("id", "is_query", f"{padded_code} AS code")
        .distinct()
        .selectExpr(
            "*",
            f"explode(sequence(0, IF(is_query, {n_shards}, {n_blocks}) - 1)) AS each",
        )
        .selectExpr(
            f"IF(is_query, pmod(hash(id), {n_blocks}), each) AS block",
            f"IF(is_query, each, pmod(hash(id), {n_shards})) AS shard",
            "id",
            "code",
            "is_query",
        )
    )
    register_pickle_by_value()
    tiles = replicated.repartition(n_blocks * n_shards, "block", "shard").groupBy(
        "block", "shard"
    )
    candidates = tiles.applyInArrow(
        lambda tile: _search_tile(tile, k, n_words), _NEIGHBOURS_SCHEMA
    )
    rank_expr = "bigint(row_number() OVER (PARTITION BY query_id ORDER BY distance, neighbour_id)) AS rank"
    return candidates.selectExpr(
        "query_id", rank_expr, "neighbour_id", "distance"
    ).where(F.col("rank") <= k)


class MultiIndex:
    """Per-segment hash tables over codes stored as rows of 64-bit words. Each bucket holds about one code."""

    def __init__(self, codes: np.ndarray) -> None:
        self._codes = codes
        self._n_bits = 64 * codes.shape[1]
        n_segments = math.ceil(self._n_bits / max(math.log2(len(codes)), 4))
        self._segments = np.array_split(np.arange(self._n_bits), n_segments)
        self._tables = [
            Ragged.of_lengths(
                np.argsort(keys), np.bincount(keys, minlength=1 << len(segment))
            )
            for segment, keys in zip(self._segments, self._keys(codes), strict=True)
        ]
        self.n_verified = 0

    def search(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and distances of each query's nearest codes, ordered by distance, then row index."""
        k = min(k, len(self._codes))
        keys = self._keys(queries)
        top_k = np.tile(
            ((self._n_bits + 1) << _ROW_BITS) + np.arange(k), (len(queries), 1)
        )
        batch_size = min(
            max(_CANDIDATE_BATCH_SIZE // len(self._codes), 1), 1 << (62 - _HIT_BITS)
        )
        pending = np.arange(len(queries))
        search_radius = 0
        while pending.size:
            segment_radius, segment = divmod(search_radius, len(self._tables))
            table = self._tables[segment]
            flip_masks = np.flatnonzero(
                np.bitwise_count(np.arange(len(table))) == segment_radius
            )
            for batch in np.split(pending, range(batch_size, len(pending), batch_size)):
                top_k[batch] = self._improve(
                    top_k[batch],
                    queries[batch],
                    table,
                    keys[segment][batch, None] ^ flip_masks,
                )
            pending = pending[top_k[pending, -1] >> _ROW_BITS > search_radius]
            search_radius += 1
        return top_k % (1 << _ROW_BITS), top_k >> _ROW_BITS

    def _keys(self, codes: np.ndarray) -> list[np.ndarray]:
        bits = np.unpackbits(np.ascontiguousarray(codes).view(np.uint8), axis=1)
        return [
            bits[:, segment] @ (1 << np.arange(len(segment)))
            for segment in self._segments
        ]

    def _improve(
        self, top_k: np.ndarray, queries: np.ndarray, table: Ragged, buckets: np.ndarray
    ) -> np.ndarray:
        """Verify the candidates in each query's row of ``buckets`` and return the updated top-k hits."""
        starts = table.offsets[buckets]
        sizes = table.offsets[buckets + 1] - starts
        rows = table.values[concat_ranges(starts.ravel(), sizes.ravel())]
        query_indices = np.repeat(np.arange(len(queries)), sizes.sum(axis=1))
        self.n_verified += len(rows)
        hits = (
            np.bitwise_count(self._codes[rows] ^ queries[query_indices]).sum(
                axis=1, dtype=np.int64
            )
            << _ROW_BITS
            | rows
        )
        is_better = hits < top_k[query_indices, -1]
        query_prefixes = np.arange(len(queries))[:, None] << _HIT_BITS
        merged = np.union1d(
            query_prefixes | top_k,
            query_indices[is_better] << _HIT_BITS | hits[is_better],
        )
        return (
            merged[np.searchsorted(merged, query_prefixes) + np.arange(top_k.shape[1])]
            - query_prefixes
        )


def _search_tile(tile: pa.Table, k: int, n_words: int) -> pa.Table:
    tile = tile.sort_by("id")
    ids = tile["id"].to_numpy()
    is_query = tile["is_query"].to_numpy()
    if is_query.all() or not is_query.any():
        return pa.table(
            {"query_id": ids[:0], "neighbour_id": ids[:0], "distance": ids[:0]}
        )
    codes = (
        pc.list_flatten(tile["code"]).to_numpy().view(np.uint64).reshape(-1, n_words)
    )
    # Deduplicate the queries, and keep only the k lowest ids per distinct code, since the rest cannot reach the top k.
    unique_queries, inverse_indices = np.unique(
        codes[is_query], axis=0, return_inverse=True
    )
    rows = np.flatnonzero(~is_query)
    rows = rows[np.lexsort(codes[rows].T)]
    rows = np.sort(
        np.concatenate(
            [rows[:k], rows[k:][(codes[rows[k:]] != codes[rows[:-k]]).any(axis=1)]]
        )
    )
    neighbours, distances = MultiIndex(codes[rows]).search(unique_queries, k)
    return pa.table(
        {
            "query_id": np.repeat(ids[is_query], neighbours.shape[1]),
            "neighbour_id": ids[rows][neighbours[inverse_indices]].ravel(),
            "distance": distances[inverse_indices].ravel(),
        }
    )
