"""Queries that run each operator on a full ``documents`` or ``embeddings`` table with production settings."""

from collections.abc import Sequence
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwarden.llm import credentials, personal_data
from barwarden.llm.bpe import BytePairCodec
from barwarden.llm.clustering import cluster_vectors, quantise
from barwarden.llm.corpus import read_table, tokenizer_file
from barwarden.llm.covering_lsh import CoveringLsh
from barwarden.llm.exact_duplicates import find_exact_duplicates
from barwarden.llm.hamming_search import find_nearest_codes, sign_code
from barwarden.llm.lexical_search import Bm25, LexicalIndex
from barwarden.llm.mixing import assign_cyclic_weights, mix_sources
from barwarden.llm.near_duplicates import Similarity, near_duplicates
from barwarden.llm.quality import QualityModel
from barwarden.llm.simhash import find_simhash_duplicates
from barwarden.llm.spans import spans_as_text
from barwarden.llm.token_counts import count_tokens
from barwarden.llm.toxicity import ToxicityModel
from barwarden.storage.workspace import new_temp_folder

COUNTING_TOKENIZER = "byte_bpe_50k.json"
ENCODING_TOKENIZER = "word_bpe_49k.json"
TOKEN_LIMIT = 512
SOURCE_WEIGHTS = (1, 2, 3)

# The number of folds and the index of the fold held out from training.
_TOXICITY_FOLD = (4, 2)
_QUALITY_FOLD = (3, 1)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document with a fresh cache, flagging documents too long for one training sequence."""
    docs = read_table(spark, data_dir, "documents")
    cache = new_temp_folder(spark, "token-cache")
    counts = count_tokens(docs, tokenizer_file(COUNTING_TOKENIZER), cache.path)
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near duplicates using two-word shingles and flag the document to keep in each group."""
    return near_duplicates(
        read_table(spark, data_dir, "documents"), Similarity(shingle_words=2)
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report personal data per document: base span counts and digest, and all spans ordered by kind."""
    detections = personal_data.find_personal_data(
        read_table(spark, data_dir, "documents")
    )
    return _span_report(
        detections, personal_data.BASE_KINDS, personal_data.KINDS, by_kind=True
    )


def credential_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report credentials per document: base span counts and digest, and all spans ordered by position."""
    detections = credentials.find_credentials(read_table(spark, data_dir, "documents"))
    return _span_report(
        detections, credentials.BASE_KINDS, credentials.KINDS, by_kind=False
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained with one of four folds held out."""
    docs = read_table(spark, data_dir, "documents")
    model = ToxicityModel.fit(
        docs, _training_labels(spark, data_dir, "toxic", _TOXICITY_FOLD)
    )
    return _score_report(model.score(docs), _TOXICITY_FOLD, threshold=0.3)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality using a model trained with one of three folds held out."""
    docs = read_table(spark, data_dir, "documents")
    model = QualityModel.fit(docs, quality_labels(spark, data_dir))
    return _score_report(model.score(docs), _QUALITY_FOLD, threshold=0.5)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of every 20th embedding by Hamming distance between sign bits."""
    vectors = read_table(spark, data_dir, "embeddings")
    codes = vectors.select(
        F.col("vec_id").alias("id"), sign_code(F.col("embedding")).alias("code")
    )
    return find_nearest_codes(codes.where("id % 20 = 0"), codes, k=10)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    codec = BytePairCodec(tokenizer_file(ENCODING_TOKENIZER))
    return codec.encode(
        read_table(spark, data_dir, "documents"), round_trip=True
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(' ', CAST(ids AS ARRAY<STRING>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and identify the document to keep in each group."""
    digest = {"text_sha256": lambda text: F.sha2(text, 256)}
    return find_exact_duplicates(
        read_table(spark, data_dir, "documents"), describe=digest
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a weighted source mix the same size as the corpus."""
    docs = read_table(spark, data_dir, "documents")
    mix = mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return mix.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each complete embedding to one of 40 clusters in five iterations, with inertias and a centroid digest."""
    vector = quantise(F.col("embedding"), dimensions=64, scale=256)
    vectors = read_table(spark, data_dir, "embeddings").select(
        F.col("vec_id").alias("id"), vector.alias("vector")
    )
    clustering = cluster_vectors(vectors, k=40, rounds=5, seed=2)
    inertias = clustering.inertias()
    digests = [
        sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in clustering.centroids.tolist()
    ]
    return clustering.members.select(
        F.col("id").alias("vec_id"),
        "cluster",
        "distance",
        _lookup_by_cluster(inertias).try_cast("long").alias("cluster_inertia"),
        F.lit(None if None in inertias else str(sum(inertias)))
        .try_cast("long")
        .alias("inertia"),
        _lookup_by_cluster(digests).alias("centroid_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute SimHash fingerprints from four-word shingles and group documents within a Hamming distance of 4."""
    groups = find_simhash_duplicates(
        read_table(spark, data_dir, "documents"),
        shingle_words=4,
        covering=CoveringLsh(radius=4),
    )
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 documents by BM25 score for each benchmark item."""
    index = LexicalIndex.build(
        read_table(spark, data_dir, "documents"),
        new_temp_folder(spark, "lexical-index").path,
    )
    items = read_table(spark, data_dir, "benchmark").selectExpr(
        "item_id AS query_id", "text"
    )
    return index.search(
        items, k=10, scoring=Bm25(k1_tenths=8, b_percent=90)
    ).withColumnRenamed("query_id", "item_id")


def quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the quality training labels, excluding the held-out fold."""
    return _training_labels(spark, data_dir, "quality", _QUALITY_FOLD)


def _training_labels(
    spark: SparkSession, data_dir: str, label_col: str, fold: tuple[int, int]
) -> DataFrame:
    return (
        read_table(spark, data_dir, "labels")
        .where(~_is_held_out(fold))
        .select("doc_id", F.col(label_col).alias("label"))
    )


def _is_held_out(fold: tuple[int, int]) -> Column:
    n_folds, held_out = fold
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(held_out)


def _lookup_by_cluster(values: Sequence[object]) -> Column:
    string_values = [None if value is None else str(value) for value in values]
    return F.get(F.lit(string_values).cast("array<string>"), "cluster")


def _score_report(
    scores: DataFrame, fold: tuple[int, int], threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scores.select(
        "doc_id",
        _is_held_out(fold).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def _span_report(
    detections: DataFrame,
    base_kinds: Sequence[str],
    kinds: Sequence[str],
    by_kind: bool,
) -> DataFrame:
    counts = [
        F.expr(f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}")
        for kind in base_kinds
    ]
    base_spans = spans_as_text(
        F.expr("filter(spans, span -> span.is_base)"), kinds, by_kind
    )
    all_spans = spans_as_text(F.col("spans"), kinds, by_kind)
    return detections.select(
        "doc_id",
        *counts,
        F.sha2(base_spans, 256).alias("base_sha256"),
        all_spans.alias("spans"),
    )
