"""Split texts at a byte-level tokenizer's guaranteed token boundaries, so repeated segments are tokenized once.

Segments are roughly one word long. In a block of several megabytes, deduplication leaves about one in seven.
"""

from collections.abc import Container, Mapping
from string import ascii_letters

import numpy as np
import pyarrow as pa

from barwarden.llm.ragged import Ragged

# Normalizer and pre-tokenizer configs, in tokenizer file format, for which the split points below are known to be safe.
_BYTE_LEVEL = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
    "use_regex": True,
}
_LOWER_CASE = {
    "type": "Sequence",
    "normalizers": [
        {"type": "NFC"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        {"type": "Lowercase"},
    ],
}
_WORDS_ONLY = {
    "type": "Sequence",
    "pretokenizers": [
        {
            "type": "Split",
            "pattern": {
                "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
            },
            "behavior": "Removed",
            "invert": True,
        },
        {**_BYTE_LEVEL, "use_regex": False},
    ],
}

# Excludes brackets, pipes and underscores, which appear in special tokens.
_PUNCTUATION = b'!"#$%&()*+,-./:;=?@'
_ACCENTED_SECOND_BYTES = bytes(
    chr(code).encode()[1] for code in range(0xC0, 0x100) if chr(code).isalpha()
)


def can_segment(config: Mapping) -> bool:
    """Check a parsed tokenizer file for whether tokenizing by segment is known to match tokenizing the whole text."""
    if (config["normalizer"], config["pre_tokenizer"]) not in (
        (None, _BYTE_LEVEL),
        (_LOWER_CASE, _WORDS_ONLY),
    ):
        return False
    added_tokens = config["added_tokens"]
    if any(
        token[option]
        for token in added_tokens
        for option in ("single_word", "lstrip", "rstrip", "normalized")
    ):
        return False
    _, segment_ids = distinct_segments(
        Ragged.of_texts(
            pa.array([token["content"] for token in added_tokens], pa.string())
        )
    )
    return len(segment_ids.values) == len(added_tokens)


def distinct_segments(texts: Ragged) -> tuple[pa.Array, Ragged]:
    """Dictionary-encode the texts' segments, returning the distinct segments as bytes and each text's segment IDs.

    A segment starts at a space adjacent to a printable ASCII character, or at punctuation after a Latin letter.
    """
    data = texts.values
    is_boundary = np.zeros(len(data) + 1, bool)
    is_printable = _byte_mask(data, range(ord("!"), ord("~") + 1))
    is_boundary[1:-2] = (data[1:-1] == ord(" ")) & (
        is_printable[:-2] | is_printable[2:]
    )
    punct_offsets = np.flatnonzero(_byte_mask(data[2:], _PUNCTUATION)) + 2
    follows_accented = (data[punct_offsets - 2] == 0xC3) & _byte_mask(
        data[punct_offsets - 1], _ACCENTED_SECOND_BYTES
    )
    is_boundary[punct_offsets] = (
        _byte_mask(data[punct_offsets - 1], ascii_letters.encode()) | follows_accented
    )
    is_boundary[texts.offsets] = True
    offsets = np.flatnonzero(is_boundary)
    encoded = Ragged(data, offsets).to_binary().dictionary_encode()
    return encoded.dictionary, Ragged(
        encoded.indices.to_numpy(), np.searchsorted(offsets, texts.offsets)
    )


def decode_utf8(texts: pa.Array) -> list[str]:
    """Decode bytes as UTF-8, substituting the replacement character for invalid sequences."""
    return [
        text.decode(errors="replace") for text in texts.to_numpy(zero_copy_only=False)
    ]


def _byte_mask(data: np.ndarray, byte_values: Container[int]) -> np.ndarray:
    return np.frombuffer(
        data.tobytes().translate(bytes(byte in byte_values for byte in range(256))),
        bool,
    )
