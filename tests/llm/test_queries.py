"""Tests for the predefined corpus queries on the sample tables."""

import zlib
from collections import Counter
from hashlib import sha256

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from barwarden.llm import queries, queries_sql
from barwarden.llm.corpus import tokenizer_file
from tests.comparison import assert_same_table
from tests.llm import test_personal_data, test_simhash
from tests.llm.documents import sorted_rows

SQL_BY_QUERY = {
    queries.near_duplicate_groups: queries_sql.NEAR_DUPLICATE_GROUPS,
    queries.nearest_embeddings: queries_sql.NEAREST_EMBEDDINGS,
    queries.exact_duplicate_groups: queries_sql.EXACT_DUPLICATE_GROUPS,
    queries.embedding_clusters: queries_sql.EMBEDDING_CLUSTERS,
    queries.benchmark_search: queries_sql.BENCHMARK_SEARCH,
}


@pytest.fixture(scope="module")
def corpus_dir(data_root):
    return str(data_root / "sf0.01")


def read_column_by_doc_id(data_dir, table, column):
    return {
        row["doc_id"]: row[column]
        for row in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    }


def digest(text):
    return sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, corpus_dir, query):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{corpus_dir}/{name}.parquet')"
            )
        assert_same_table(
            query(spark, corpus_dir), pa.table(connection.sql(SQL_BY_QUERY[query]))
        )


def test_simhash_groups(spark, corpus_dir):
    expected = test_simhash.reference_simhash_groups(
        list(read_column_by_doc_id(corpus_dir, "documents", "text").items()), width=4
    )
    expected = [
        (doc_id, f"{fingerprint % 2**64:016x}", *group)
        for doc_id, fingerprint, *group in expected
    ]
    assert sorted_rows(queries.simhash_groups(spark, corpus_dir)) == sorted_rows(
        expected
    )


@pytest.mark.parametrize(
    "query",
    [queries.embedding_clusters, queries.simhash_groups, queries.benchmark_search],
)
def test_empty_tables_return_no_rows(spark, sample_dir, tmp_path, query):
    for name in ("documents", "embeddings", "benchmark"):
        pq.write_table(
            pq.read_schema(f"{sample_dir}/{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )
    assert query(spark, str(tmp_path)).collect() == []


def test_source_mix(spark, corpus_dir):
    sizes = {
        doc_id: len(text.encode().split())
        for doc_id, text in read_column_by_doc_id(
            corpus_dir, "documents", "text"
        ).items()
    }
    sources = read_column_by_doc_id(corpus_dir, "documents", "source")
    totals = Counter()
    sampled_totals = Counter()
    for doc_id, size in sizes.items():
        totals[sources[doc_id]] += size
    weights, targets = {
        source: 1 + i % 3 for i, source in enumerate(sorted(totals))
    }, {}
    while weights:
        words_per_weight = (totals.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped_targets = {
            source: 3 * totals[source]
            for source in weights
            if words_per_weight * weights[source] > 3 * totals[source]
        }
        targets |= capped_targets or {
            source: words_per_weight * weight for source, weight in weights.items()
        }
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
    mix_rows = queries.source_mix(spark, corpus_dir).collect()
    assert sorted((row.doc_id, row.size) for row in mix_rows) == sorted(sizes.items())
    for row in mix_rows:
        source = sources[row.doc_id]
        assert (row.source_size, row.target) == (
            totals[source],
            pytest.approx(targets[source]),
        )
        assert row.taken <= 3 * row.size
        sampled_totals[source] += row.taken
    assert sampled_totals == pytest.approx(targets, rel=0.05)


def test_token_counts(spark, sample_dir):
    tokenizer = Tokenizer.from_file(str(tokenizer_file(queries.COUNTING_TOKENIZER)))
    texts = read_column_by_doc_id(sample_dir, "documents", "text")
    counts = {doc_id: len(tokenizer.encode(text)) for doc_id, text in texts.items()}
    expected = [
        (doc_id, len(texts[doc_id].encode()), count, count > 512)
        for doc_id, count in counts.items()
    ]
    assert sorted_rows(queries.token_counts(spark, sample_dir)) == sorted_rows(expected)


def test_bpe_round_trip(spark, sample_dir):
    tokenizer = Tokenizer.from_file(str(tokenizer_file(queries.ENCODING_TOKENIZER)))
    encoded = {
        doc_id: tokenizer.encode(text).ids
        for doc_id, text in read_column_by_doc_id(
            sample_dir, "documents", "text"
        ).items()
    }
    expected = [
        (
            doc_id,
            len(ids),
            digest(" ".join(map(str, ids))),
            digest(tokenizer.decode(ids)),
        )
        for doc_id, ids in encoded.items()
    ]
    assert sorted_rows(queries.bpe_round_trip(spark, sample_dir)) == sorted_rows(
        expected
    )


@pytest.mark.parametrize(
    ("query", "plain", "by_kind"),
    [(queries.personal_data_spans, test_personal_data, True)],
)
def test_span_reports_contain_base_spans_without_false_positives(
    spark, corpus_dir, query, plain, by_kind
):
    kinds, expected = list(plain.BASE), []
    for doc_id, text in read_column_by_doc_id(corpus_dir, "documents", "text").items():
        spans = sorted(plain.base_spans(text), key=lambda span: kinds.index(span[2]))
        spans = spans if by_kind else sorted(spans, key=lambda span: span[0])
        serialised = ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)
        expected.append(
            (
                doc_id,
                *(serialised.count(kind) for kind in kinds),
                digest(serialised),
                serialised,
            )
        )
    report_df = query(spark, corpus_dir)
    assert report_df.columns == [
        "doc_id",
        *(f"n_{kind}" for kind in kinds),
        "base_sha256",
        "spans",
    ]
    assert sorted_rows(report_df) == sorted_rows(expected)


@pytest.mark.parametrize(
    ("query", "label", "folds", "fold", "accuracy"),
    [
        (queries.toxicity_scores, "toxic", 4, 2, 0.97),
        (queries.quality_scores, "quality", 3, 1, 0.99),
    ],
)
def test_classifiers_meet_accuracy_threshold_on_held_out_labels(
    spark, data_root, query, label, folds, fold, accuracy
):
    data_dir = str(data_root / "sf0.1")
    rows = query(spark, data_dir).collect()
    labels = read_column_by_doc_id(data_dir, "labels", label)
    assert sorted(row.doc_id for row in rows) == sorted(
        read_column_by_doc_id(data_dir, "documents", "doc_id")
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds == fold)
        for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert (
        np.mean([row.predicted == labels[row.doc_id] for row in held_out_rows])
        >= accuracy
    )


@pytest.mark.parametrize(
    ("query", "label", "folds", "fold"),
    [
        (queries.toxicity_scores, "toxic", 4, 2),
        (queries.quality_scores, "quality", 3, 1),
    ],
)
def test_held_out_labels_do_not_leak_into_scores(
    spark, sample_dir, tmp_path, query, label, folds, fold
):
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    for row in labels:
        row[label] ^= zlib.crc32(str(row["doc_id"]).encode()) % folds == fold
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    pq.write_table(
        pq.read_table(f"{sample_dir}/documents.parquet"), tmp_path / "documents.parquet"
    )
    assert sorted_rows(query(spark, str(tmp_path))) == sorted_rows(
        query(spark, sample_dir)
    )
