"""Ranked full-text search using a sharded inverted index, integer BM25 and pair-bound MaxScore per shard.

Each task indexes its own input into shards of a few megabytes, which avoids shuffling text and keeps posting lists
short even for frequent terms. Document frequencies and lengths are aggregated across all shards before scoring. The
posting lists of the query terms are then grouped by shard and searched, and the per-shard top hits are merged.

The search runs in two phases. A query's k-th best score in a few pilot shards is a lower bound for its final hits,
and a much higher pruning threshold than any remaining shard could find alone. This pruning never drops a top-k hit.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwarden.llm.corpus import select_id_and_text
from barwarden.llm.maxscore import PairBoundIndex
from barwarden.llm.ragged import Ragged, find_runs, text_blocks
from barwarden.operators.joins import salted_join
from barwarden.session import register_pickle_by_value
from barwarden.storage.tallies import WriteMetrics
from barwarden.storage.workspace import materialise

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
# The empty-term row holds shard metadata: its ``counts`` are the lengths of the documents in ``ids``.
_INDEX_SCHEMA = "shard long, term string, df long, places array<int>, counts array<int>, ids array<long>"
_HITS_SCHEMA = "query_no long, doc_id long, score long"
_QUERY_BLOCK_BYTES = 1 << 20
_SHARDS_PER_PILOT = 8


@dataclass(frozen=True)
class Bm25:
    """BM25 with k1 in tenths and b in hundredths. Scores are integers, so they do not depend on summation order.

    A term's weight is ``floor(1000 ln((2 N + 2) / (2 df + 1)))``, where N is the number of documents with terms. Its
    impact is the weight times ``tf / (tf + k1 m)`` in millionths, where m is ``1 - b + b * length / mean length``
    rounded down to hundredths.
    """

    k1_tenths: int = 12
    b_percent: int = 75

    def impacts(
        self,
        weights: np.ndarray,
        tfs: np.ndarray,
        doc_indices: np.ndarray,
        lengths: list[int],
        totals: tuple[int, int],
    ) -> np.ndarray:
        """Compute each posting's impact from the shard's document ``lengths`` and corpus document and term totals."""
        n_docs, n_terms = totals
        norms = np.array(
            [
                100 - self.b_percent + self.b_percent * length * n_docs // n_terms
                for length in lengths
            ]
        )
        return weights * (
            10**9 * tfs // (1000 * tfs + self.k1_tenths * norms[doc_indices])
        )


@dataclass(frozen=True)
class LexicalIndex:
    """An inverted index stored as a Parquet table, with one row per shard and term.

    A term is a run of ASCII alphanumeric or non-ASCII characters. Only A to Z are lowercased.
    """

    rows: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, path: str, shard_bytes: int = 8 << 20) -> Self:
        """Index ``docs`` into the new directory ``path``, with up to roughly ``shard_bytes`` of text per shard.

        Texts are never truncated. Null texts and texts without terms do not count as documents. Duplicate rows and
        rows with a null ``doc_id`` each count as a separate document. Other columns are ignored.
        """

        def index_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block_index, (block, _) in enumerate(text_blocks(batches, shard_bytes)):
                yield from _index_shard(
                    block, TaskContext.get().partitionId() << 32 | block_index
                )

        register_pickle_by_value()
        select_id_and_text(docs).mapInArrow(index_batches, _INDEX_SCHEMA).write.parquet(
            path
        )
        return cls.open(docs.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        """Open an existing index at ``path``."""
        return cls(spark.read.schema(_INDEX_SCHEMA).parquet(path))

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        scoring: Bm25 = Bm25(),
        block_terms: int = 1 << 16,
    ) -> DataFrame:
        """Return ``query_id``, ``rank``, ``doc_id`` and ``score`` for the top ``k`` documents of each query.

        ``queries`` must have ``query_id`` and ``text`` columns. Terms are deduplicated within each query. A task
        searches one shard at a time for a block of queries with about ``block_terms`` terms in total.

        Only positive scores are returned. Ties are broken by ascending ``doc_id``, nulls last. Queries are never
        truncated, and null queries or queries without indexed terms have no hits. Duplicate queries and queries with a
        null id each get their own results. Other columns are ignored. An empty index or query set returns no rows.
        """
        if k < 1:
            raise ValueError("k must be positive")
        register_pickle_by_value()
        metrics = WriteMetrics(n_terms="coalesce(sum(size(terms)), 0)")
        parsed_queries = materialise(metrics.watching(_with_terms(queries)), "queries")
        n_blocks = max(math.ceil(metrics.figures()["n_terms"] / block_terms), 1)
        parsed_queries = parsed_queries.withColumn(
            "block", F.pmod(F.xxhash64("query_no"), n_blocks)
        )
        query_terms = self._wanted_terms(parsed_queries)
        totals = (
            query_terms.where("term = ''")
            .selectExpr("coalesce(max(df), 0)", "max(n_terms)")
            .first()[:]
        )
        weight = f"floor(1000 * ln({2 * totals[0] + 2}D / (2 * df + 1))) AS weight"
        weighted_terms = query_terms.selectExpr(
            "term", "block", "query_nos", weight
        ).where("weight > 0 OR term = ''")

        def search_shards(shard_filter: Column, terms_df: DataFrame) -> DataFrame:
            postings = salted_join(
                self.rows.where(shard_filter), terms_df, "term", spread_by="shard"
            )
            return postings.groupBy("shard", "block").applyInArrow(
                lambda rows: _search_shard(rows, *search_args), _HITS_SCHEMA
            )

        search_args = (k, scoring, totals)
        is_pilot = F.col("shard") <= self._last_pilot()
        pilot_hits = materialise(
            _top_k_hits(search_shards(is_pilot, weighted_terms), k), "pilot-hits"
        )
        min_scores = (
            pilot_hits.where(F.col("rank") == k)
            .join(parsed_queries, "query_no")
            .groupBy("block", F.lit("").alias("term"))
            .agg(F.expr("map_from_entries(collect_list((query_no, score))) AS floors"))
        )
        other_hits = search_shards(
            ~is_pilot,
            materialise(
                weighted_terms.join(min_scores, ["block", "term"], "left"),
                "query-floors",
            ),
        )
        top_hits = _top_k_hits(pilot_hits.drop("rank").unionByName(other_hits), k)
        return top_hits.join(parsed_queries, "query_no").select(
            "query_id", "rank", "doc_id", "score"
        )

    def _last_pilot(self) -> int:
        """Return the id of the last pilot shard. Filtering by shard range lets each phase skip the other's files."""
        shards = self.rows.where("term = ''")
        return (
            shards.select(F.percentile_approx("shard", 1 / _SHARDS_PER_PILOT)).first()[
                0
            ]
            or 0
        )

    def _wanted_terms(self, queries: DataFrame) -> DataFrame:
        """Return each block's indexed terms with their queries and global ``df``. The empty term holds the totals."""
        query_terms = queries.selectExpr(
            "block", "query_no", "explode(array_append(terms, '')) AS term"
        )
        per_block = query_terms.groupBy("term", "block").agg(
            F.expr("collect_list(query_no) AS query_nos")
        )
        doc_freqs = (
            self.rows.join(query_terms, "term", "left_semi")
            .groupBy("term")
            .agg(F.expr("sum(df) AS df"))
        )
        doc_lengths = self.rows.where("term = ''").selectExpr(
            "term", "explode(counts) AS length"
        )
        n_terms = doc_lengths.groupBy("term").agg(F.expr("sum(length) AS n_terms"))
        return materialise(
            per_block.join(doc_freqs, "term").join(n_terms, "term", "left"),
            "query-terms",
        )


def _top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    rank = "row_number() OVER (PARTITION BY query_no ORDER BY score DESC, doc_id NULLS LAST) AS rank"
    return hits.selectExpr("*", rank).where(F.col("rank") <= k)


def _split_terms(texts: Ragged) -> tuple[Ragged, pa.Array]:
    """Tokenise the texts and return the term ids of each, along with the vocabulary indexed by term id."""
    starts, lengths = find_runs(texts, _SEPARATORS)
    packed = np.frombuffer(
        texts.values.tobytes().lower().translate(None, _SEPARATORS), np.uint8
    )
    encoded = Ragged.of_lengths(packed, lengths).to_binary().dictionary_encode()
    return Ragged(encoded.indices.to_numpy(), starts.offsets), encoded.dictionary.cast(
        pa.string()
    )


def _with_terms(queries: DataFrame) -> DataFrame:
    def tokenise_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, texts in text_blocks(batches, _QUERY_BLOCK_BYTES):
            term_ids, vocab = _split_terms(texts)
            term_ids = term_ids.distinct()
            yield block.select(["query_id"]).append_column(
                "terms", _to_list_array(term_ids.offsets, vocab.take(term_ids.values))
            )

    texts = queries.selectExpr(
        "CAST(query_id AS BIGINT) AS query_id", "coalesce(text, '') AS text"
    )
    tokenised = texts.mapInArrow(tokenise_batches, "query_id long, terms array<string>")
    return tokenised.withColumn("query_no", F.monotonically_increasing_id())


def _index_shard(block: pa.RecordBatch, shard_id: int) -> Iterator[pa.RecordBatch]:
    """Build one shard's index rows. Documents are sorted by id so that ties can be broken by shard-local index."""
    block = block.sort_by("doc_id")
    term_ids, vocab = _split_terms(Ragged.of_texts(block["text"]))
    if not len(vocab):
        return
    keys, counts = np.unique(
        term_ids.values.astype(np.int64) << 32 | term_ids.row_numbers(),
        return_counts=True,
    )
    offsets = np.searchsorted(keys, np.arange(len(vocab) + 1) << 32)
    shard_offsets = np.array([0, block.num_rows])
    yield pa.record_batch(
        {
            "shard": [shard_id],
            "term": [""],
            "df": [int(np.count_nonzero(term_ids.lengths))],
            "places": pa.nulls(1, pa.list_(pa.int32())),
            "counts": _to_list_array(shard_offsets, term_ids.lengths.astype(np.int32)),
            "ids": _to_list_array(shard_offsets, block["doc_id"]),
        }
    )
    yield pa.record_batch(
        {
            "shard": np.full(len(vocab), shard_id),
            "term": vocab,
            "df": np.diff(offsets),
            "places": _to_list_array(offsets, keys.astype(np.int32)),
            "counts": _to_list_array(offsets, counts.astype(np.int32)),
            "ids": pa.nulls(len(vocab), pa.list_(pa.int64())),
        }
    )


def _search_shard(
    rows: pa.Table, k: int, scoring: Bm25, totals: tuple[int, int]
) -> pa.Table:
    """Search one shard for a block of queries. Terms are numbered and evaluated in descending order of weight."""
    is_metadata = pc.equal(rows["term"], "")
    (metadata,), postings = rows.filter(is_metadata).to_batches(), rows.filter(
        pc.invert(is_metadata)
    )
    postings = postings.sort_by([("weight", "descending"), ("term", "ascending")])
    doc_indices, tfs, query_nos = (
        _to_ragged(postings[name]) for name in ("places", "counts", "query_nos")
    )
    weights = postings["weight"].to_numpy().repeat(doc_indices.lengths)
    impacts = scoring.impacts(
        weights, tfs.values, doc_indices.values, metadata["counts"][0].as_py(), totals
    )
    doc_ids = metadata["ids"].flatten()
    index = PairBoundIndex(doc_indices, impacts, len(doc_ids), k)

    queries = {}
    for query_no, term in zip(
        query_nos.values.tolist(), query_nos.row_numbers().tolist(), strict=True
    ):
        queries.setdefault(query_no, []).append(term)
    index.add_pairs(queries.values())
    min_scores = (
        dict(metadata["floors"][0].as_py() or ())
        if "floors" in rows.column_names
        else {}
    )
    rankings = [
        index.search(terms, min_scores.get(query_no, 0))
        for query_no, terms in queries.items()
    ]
    empty = np.empty(0, np.int64)
    return pa.table(
        {
            "query_no": np.array(list(queries), np.int64).repeat(
                [len(ranking.docs) for ranking in rankings]
            ),
            "doc_id": doc_ids.take(
                np.concatenate([empty, *(ranking.docs for ranking in rankings)])
            ),
            "score": np.concatenate([empty, *(ranking.scores for ranking in rankings)]),
        }
    )


def _to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def _to_ragged(lists: pa.ChunkedArray) -> Ragged:
    return Ragged.of_lengths(
        pc.list_flatten(lists).to_numpy().astype(np.int64),
        pc.list_value_length(lists).to_numpy(),
    )
