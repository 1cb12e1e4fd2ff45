"""Byte-pair encoding (BPE) and decoding of corpora using a compiled automaton.

Output matches the ``tokenizers`` library, which is used only to normalise and pre-tokenize segments that miss the
fast path.
"""

import json
import re
from collections.abc import Iterable, Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from barwarden.llm.corpus import select_id_and_text
from barwarden.llm.merge_automaton import MergeAutomaton
from barwarden.llm.ragged import Ragged, row_blocks, text_blocks
from barwarden.llm.segments import decode_utf8, can_segment, distinct_segments
from barwarden.session import register_pickle_by_value

_BLOCK_BYTES = 8 << 20
_STEP_BYTES = 128 << 10
_OUTPUT_SEGMENTS = 1 << 18
_LATIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")


class BytePairCodec:
    """A byte-level BPE tokenizer loaded from a ``.json`` file, with an optional end-of-word suffix.

    Rejects files with unsupported pre-tokenization rules or with merges that are not in training order.
    """

    def __init__(self, path: str | Path) -> None:
        config = json.loads(Path(path).read_bytes())
        model = config["model"]
        decoder = (config["decoder"] or {}).get("type")
        is_unsupported = any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        if (
            model["type"] != "BPE"
            or is_unsupported
            or decoder not in (None, "ByteLevel")
            or not can_segment(config)
        ):
            raise ValueError(f"{path} is not a supported byte-level BPE tokenizer")
        alphabet = _byte_alphabet()
        suffix = model["end_of_word_suffix"]
        symbols = (
            alphabet + [char + suffix for char in alphabet] if suffix else alphabet
        )
        tokens, merges = _index_merges(symbols, model["merges"])
        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._automaton = MergeAutomaton.compile(len(symbols), merges)
        self._id_of_token = np.array(
            [model["vocab"][token] for token in tokens], np.int32
        )
        self._marks_word_ends = bool(suffix)
        self._special_ids = list(special_ids.values())
        self._splitter = _PreTokenizer(config, list(special_ids))
        self._restores_bytes = decoder == "ByteLevel"
        self._arc_labels = _arc_labels(
            model["vocab"], special_ids, self._restores_bytes
        )

    def encode(self, docs: DataFrame, round_trip: bool = False) -> DataFrame:
        """Return ``doc_id`` and token ``ids`` for each row. ``round_trip`` adds ``decoded`` in the same pass.

        Special tokens are not added, but any that appear in the text are mapped to their ids. Text is never
        truncated, and null or empty text yields no tokens. Duplicate rows and rows with a null ``doc_id`` are
        preserved, other columns are ignored, and empty input returns an empty DataFrame.
        """

        def encode_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block, texts in text_blocks(batches, _BLOCK_BYTES):
                for rows, ids in self._encode_texts(texts):
                    decoded = {"decoded": self._emit_labels(ids)} if round_trip else {}
                    yield pa.record_batch(
                        {"doc_id": block["doc_id"][rows], "ids": ids, **decoded}
                    )

        register_pickle_by_value()
        schema = "doc_id long, ids array<int>" + (
            ", decoded string" if round_trip else ""
        )
        return select_id_and_text(docs).mapInArrow(encode_batches, schema)

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Decode each row's ``ids``, including special tokens, and return ``doc_id`` and ``decoded``.

        A byte-level decoder restores the original text; without one, tokens are joined with spaces. Null and
        unknown ids are skipped, and a null or empty array decodes to an empty string.
        """

        def decode_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "decoded": self._emit_labels(batch["ids"]),
                    }
                )

        register_pickle_by_value()
        valid_ids_sql = f"filter(coalesce(ids, array()), id -> id >= 0 AND id < {len(self._arc_labels)})"
        df = encoded.selectExpr(
            "CAST(doc_id AS BIGINT) AS doc_id",
            f"CAST({valid_ids_sql} AS ARRAY<INT>) AS ids",
        )
        return df.mapInArrow(decode_batches, "doc_id long, decoded string")

    def _encode_texts(self, texts: Ragged) -> Iterator[tuple[slice, pa.ListArray]]:
        segments, indices = distinct_segments(texts)
        # After sorting, adjacent words share automaton transitions, which makes lookups several times faster.
        order = pc.sort_indices(segments)
        segments = segments.take(order)
        row_slices = row_blocks(Ragged.of_texts(segments).offsets, _STEP_BYTES)
        chunks = [
            self._encode_segments(decode_utf8(segments[rows])) for rows in row_slices
        ]
        segment_ids = (
            pa.chunked_array(chunks, pa.list_(pa.int32()))
            .combine_chunks()
            .take(pc.sort_indices(order))
        )
        for rows in row_blocks(indices.offsets, _OUTPUT_SEGMENTS):
            offsets = indices.offsets[rows.start : rows.stop + 1]
            yield rows, _concat_lists(
                segment_ids,
                Ragged(indices.values[offsets[0] : offsets[-1]], offsets - offsets[0]),
            )

    def _encode_segments(self, segments: list[str]) -> pa.ListArray:
        words, indices = self._splitter.split(segments)
        word_bytes = Ragged.of_texts(pa.array(words, pa.string()))
        symbols = word_bytes.values.astype(np.int16)
        if self._marks_word_ends:
            symbols[word_bytes.offsets[1:] - 1] += 256
        tokens = self._automaton.encode(Ragged(symbols, word_bytes.offsets))
        word_ids = pa.ListArray.from_arrays(
            tokens.offsets, self._id_of_token[tokens.values]
        )
        special_ids = pa.array(
            [[special_id] for special_id in self._special_ids], word_ids.type
        )
        return _concat_lists(pa.concat_arrays([special_ids, word_ids]), indices)

    def _emit_labels(self, ids: pa.ListArray) -> pa.Array:
        token_bytes = pa.ListArray.from_arrays(
            ids.offsets, self._arc_labels.take(ids.values)
        )
        if self._restores_bytes:
            return pa.array(decode_utf8(pc.binary_join(token_bytes, b"")), pa.string())
        return pc.binary_join(token_bytes, b" ").view(pa.string())


class _PreTokenizer:
    """Splits segments into special tokens and normalised words."""

    def __init__(self, config: Mapping, special_tokens: list[str]) -> None:
        empty_vocab_config = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        tokenizer = Tokenizer.from_str(json.dumps({**config, **empty_vocab_config}))
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._specials = special_tokens
        pattern = "|".join(
            map(re.escape, sorted(special_tokens, key=len, reverse=True))
        )
        self._special_pattern = re.compile(f"({pattern or '(?!)'})")

    def split(self, segments: list[str]) -> tuple[list[str], Ragged]:
        """Return all words in order, and each segment's indices into the special tokens followed by those words."""
        words, indices, offsets = [], [], [0]
        for segment in segments:
            if _LATIN_WORD.fullmatch(segment):
                indices.append(len(self._specials) + len(words))
                words.append(
                    segment if self._normalizer is None else segment.lstrip().lower()
                )
            else:
                for i, part in enumerate(self._special_pattern.split(segment)):
                    if i % 2:
                        indices.append(self._specials.index(part))
                        continue
                    for word in self._words(part):
                        indices.append(len(self._specials) + len(words))
                        words.append(word)
            offsets.append(len(indices))
        return words, Ragged(np.array(indices, np.int32), np.array(offsets))

    def _words(self, text: str) -> list[str]:
        text = (
            text if self._normalizer is None else self._normalizer.normalize_str(text)
        )
        return [
            text[start:stop]
            for _, (start, stop) in self._pre_tokenizer.pre_tokenize_str(text)
        ]


def _concat_lists(lists: pa.ListArray, indices: Ragged) -> pa.ListArray:
    """Concatenate the lists selected by each row of ``indices``."""
    selected = lists.take(indices.values)
    return pa.ListArray.from_arrays(
        selected.offsets.take(indices.offsets), selected.values
    )


def _byte_alphabet() -> list[str]:
    """Return the byte-to-Unicode table. Visible bytes map to themselves, the rest to code points from U+0100 up."""
    remapped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return [
        chr(256 + remapped_bytes.index(byte) if byte in remapped_bytes else byte)
        for byte in range(256)
    ]


def _index_merges(
    symbols: list[str], merges: list[str | list[str]]
) -> tuple[list[str], list[tuple[int, int]]]:
    """Return all tokens in creation order, and the merges as pairs of indices into that list."""
    token_to_index = {symbol: index for index, symbol in enumerate(symbols)}
    pairs = []
    for merge in merges:
        left, right = merge.split(" ") if isinstance(merge, str) else merge
        if (
            left not in token_to_index
            or right not in token_to_index
            or left + right in token_to_index
        ):
            raise ValueError(
                f"the merge {merge!r} does not make a new token out of earlier ones"
            )
        pairs.append((token_to_index[left], token_to_index[right]))
        token_to_index[left + right] = len(token_to_index)
    return list(token_to_index), pairs


def _arc_labels(
    vocabulary: Mapping[str, int], special_ids: Mapping[str, int], is_byte_level: bool
) -> pa.Array:
    """Build the lookup table from token id to decoded bytes."""
    char_to_byte = {char: byte for byte, char in enumerate(_byte_alphabet())}
    token_bytes = [b""] * (max([*vocabulary.values(), *special_ids.values()]) + 1)
    for token, token_id in vocabulary.items():
        token_bytes[token_id] = (
            bytes(map(char_to_byte.get, token)) if is_byte_level else token.encode()
        )
    for token, token_id in special_ids.items():
        token_bytes[token_id] = token.encode()
    return pa.array(token_bytes, pa.binary())
