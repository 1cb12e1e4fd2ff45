"""Token counting with a cache keyed by text digest and tokenizer digest."""

import hashlib
import json
import os
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from importlib.metadata import version
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from barwarden.llm.corpus import select_id_and_text
from barwarden.llm.ragged import Ragged, row_blocks, text_blocks
from barwarden.llm.segments import decode_utf8, can_segment, distinct_segments
from barwarden.operators.joins import salted_join
from barwarden.session import register_pickle_by_value
from barwarden.storage.folders import Folder
from barwarden.storage.workspace import materialise

_CACHE_SCHEMA = "digest binary, n_tokens long"
_BLOCK_BYTES = 18 << 20
_CALL_BYTES = 64 << 10


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str | Path,
    cache_dir: str,
    normalise: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per row, without added special tokens, truncation or padding.

    The tokenizer is a tokenizers ``.json`` file or a sentencepiece ``.model`` file. ``cache_dir`` holds one append-only
    Parquet directory per tokenizer version. Each distinct uncached text is encoded once and its count is appended.
    Interrupted or concurrent runs can at worst write duplicate cache entries.

    Both counts are computed on the normalised text: nulls become empty strings (zero bytes and tokens), and then
    ``normalise`` is applied if provided. Texts of any length are counted in full. Duplicate rows and rows with a null
    ``doc_id`` are preserved, other columns are ignored, and empty input produces empty output.
    """
    spark = docs.sparkSession
    counter = _TokenCounter.from_file(Path(tokenizer_path))
    cache = Folder(spark, cache_dir) / f"tokenizer={counter.version_digest()}"
    cache.create()

    def read_cache() -> DataFrame:
        return spark.read.schema(_CACHE_SCHEMA).parquet(cache.path)

    texts = select_id_and_text(docs)
    texts = texts.withColumn("text", normalise(F.col("text"))) if normalise else texts
    hashed_texts = texts.selectExpr("*", "unhex(sha2(text, 256)) AS digest")
    doc_digests = materialise(
        hashed_texts.withColumn("n_bytes", F.expr("bigint(octet_length(text))")).drop(
            "text"
        ),
        "text-digests",
    )
    cache_misses = materialise(
        doc_digests.select("digest")
        .distinct()
        .join(read_cache(), "digest", "left_anti"),
        "cache-misses",
    )
    if not cache_misses.isEmpty():
        register_pickle_by_value()
        # Frequent texts are deduplicated map-side, and the join reuses the same shuffle.
        uncached_texts = (
            hashed_texts.select("digest", "text")
            .dropDuplicates(["digest"])
            .join(cache_misses, "digest", "left_semi")
        )
        uncached_texts.mapInArrow(counter.count_batches, _CACHE_SCHEMA).write.parquet(
            cache.path, "append"
        )
    doc_counts = salted_join(
        doc_digests, read_cache().distinct(), "digest", spread_by="doc_id", salts=4
    )
    return doc_counts.select("doc_id", "n_bytes", "n_tokens")


@dataclass(frozen=True)
class _TokenCounter:
    """A token counter that serialises the tokenizer file's contents with each task, so executors need no local copy."""

    library: str
    content: bytes
    by_segments: bool

    @classmethod
    def from_file(cls, path: Path) -> Self:
        content = path.read_bytes()
        if path.suffix == ".model":
            return cls("sentencepiece", content, False)
        return cls("tokenizers", content, can_segment(json.loads(content)))

    def version_digest(self) -> str:
        return hashlib.sha256(
            f"{self.library} {version(self.library)}\n".encode() + self.content
        ).hexdigest()

    def count_batches(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        encode = self._encoder()

        def encode_and_count(inputs: pa.Array) -> np.ndarray:
            batch_slices = row_blocks(Ragged.of_texts(inputs).offsets, _CALL_BYTES)
            return np.array(
                [
                    len(tokens)
                    for rows in batch_slices
                    for tokens in encode(decode_utf8(inputs[rows]))
                ],
                np.int64,
            )

        for block, texts in text_blocks(batches, _BLOCK_BYTES):
            if self.by_segments:
                segments, segment_ids = distinct_segments(texts)
                n_tokens = segment_ids.reduce(
                    np.add, encode_and_count(segments)[segment_ids.values]
                )
            else:
                n_tokens = encode_and_count(texts.to_binary())
            yield pa.record_batch({"digest": block["digest"], "n_tokens": n_tokens})

    def _encoder(self) -> Callable[[list[str]], list]:
        if self.library == "sentencepiece":
            processor = SentencePieceProcessor(model_proto=self.content)
            return lambda texts: processor.encode(texts, num_threads=1)
        # Disable tokenizer parallelism by default, since Spark gives each task one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda texts: tokenizer.encode_batch_fast(
            texts, add_special_tokens=False
        )
