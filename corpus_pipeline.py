"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes the Spark session, the previous stage's output and the input data directory. Every stage but the last
preserves its input columns, whatever their names. Texts are never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from barwarden.llm.bpe import BytePairCodec
from barwarden.llm.corpus import read_table, tokenizer_file
from barwarden.llm.exact_duplicates import drop_exact_duplicates
from barwarden.llm.mixing import assign_cyclic_weights, mix_sources, apply_mix
from barwarden.llm.near_duplicates import drop_near_duplicates
from barwarden.llm.quality import QualityModel
from barwarden.llm.queries import ENCODING_TOKENIZER, SOURCE_WEIGHTS, quality_labels
from barwarden.storage.workspace import materialise, scratch, get_work_folder


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and empty texts.

    Duplicate rows are kept or dropped together.
    """
    return QualityModel.fit(docs, quality_labels(spark, data_dir)).accepted(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case, and keep a single row with the largest id.

    Null and empty texts are equal. Rows with a null id are kept, once per text. Different texts with the same id are
    deduplicated independently.
    """
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop near-duplicates (texts sharing 80% of their five-word shingles), keeping the smallest id in each group.

    Rows with no words or a null id are kept. Duplicate rows are kept or dropped together; different texts with the
    same id are evaluated independently.
    """
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample or upsample documents (up to three times) so each source reaches its target share of words.

    Null is treated as a separate source, and a source with no words gets no share. Duplicate rows and rows with a
    shared or null id are sampled independently.
    """
    return apply_mix(
        docs, mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return ``doc_id``, token ``ids`` and ``n_tokens`` per row, including duplicates. Null texts have no tokens."""
    encoded_df = BytePairCodec(tokenizer_file(ENCODING_TOKENIZER)).encode(docs)
    return encoded_df.selectExpr("*", "bigint(size(ids)) AS n_tokens")


STAGES = [
    ("quality", keep_good_documents),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mix", mix_to_weights),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in ``data_dir``, materialising each result as Parquet in the shared folder.

    A stage's intermediate files, including any copies of the texts, are deleted before the next stage starts.
    """
    docs = read_table(spark, data_dir, "documents")
    output_folder = get_work_folder(spark)
    for name, stage in STAGES:
        with scratch(spark):
            docs = materialise(stage(spark, docs, data_dir), name, output_folder)
    return docs
