"""Ragged arrays that store text batches in flat NumPy buffers for vectorised word splitting and hashing."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa

WHITE_SPACE = b" \t\n\x0b\x0c\r"

_LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


@dataclass(frozen=True)
class Ragged:
    """Variable-length rows stored contiguously: row n is ``values[offsets[n]:offsets[n + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: Iterable[int]) -> Self:
        """Split ``values`` into consecutive rows of the given lengths."""
        return cls(
            values,
            np.cumulative_sum(np.asarray(lengths, np.int64), include_initial=True),
        )

    @classmethod
    def of_texts(cls, texts: pa.Array | pa.ChunkedArray) -> Self:
        """Build one row of UTF-8 bytes per text. ``texts`` must not contain nulls."""
        if not len(texts):
            return cls.of_lengths(np.empty(0, np.uint8), [])
        texts = texts.cast(pa.large_binary())
        texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    def row_numbers(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def reduce(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Reduce ``values``, which must align with ``self.values``, per row with ``ufunc``. Empty rows yield 0."""
        is_nonempty = self.lengths > 0
        result = np.zeros((len(self), *values.shape[1:]), values.dtype)
        result[is_nonempty] = ufunc.reduceat(values, self.offsets[:-1][is_nonempty])
        return result

    def where(self, mask: np.ndarray) -> Self:
        """Filter the values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return type(self)(self.values[indices], np.searchsorted(indices, self.offsets))

    def distinct(self) -> Self:
        """Sort and deduplicate the values within each row."""
        values = self.values.copy()
        for start, stop in pairwise(self.offsets.tolist()):
            values[start:stop].sort()
        is_first = np.ones(len(values) + 1, bool)
        is_first[1:-1] = values[1:] != values[:-1]
        is_first[self.offsets] = True
        return type(self)(values, self.offsets).where(is_first[:-1])

    def to_binary(self) -> pa.Array:
        """Return the byte rows as a zero-copy Arrow binary array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    ends = np.cumsum(lengths)
    return np.arange(lengths.sum()) + np.repeat(starts - (ends - lengths), lengths)


def row_blocks(offsets: np.ndarray, max_values: int) -> Iterator[slice]:
    """Yield slices of consecutive rows, each holding at most ``max_values`` values plus one extra row."""
    block_starts = np.unique(offsets[:-1] // max_values, return_index=True)[1].tolist()
    return (
        slice(start, stop)
        for start, stop in pairwise([*block_starts, len(offsets) - 1])
    )


def text_blocks(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[tuple[pa.RecordBatch, Ragged]]:
    """Yield (block, text bytes) pairs with about ``max_bytes`` of ``text`` each, to bound task memory."""
    for batch in batches:
        for row_slice in row_blocks(Ragged.of_texts(batch["text"]).offsets, max_bytes):
            yield batch[row_slice], Ragged.of_texts(batch["text"][row_slice])


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to well-mixed 64-bit values with the SplitMix64 finaliser."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> 31)


def find_runs(texts: Ragged, separators: bytes) -> tuple[Ragged, np.ndarray]:
    """Return the start offsets in ``texts.values`` and the lengths of each text's runs of non-separator bytes."""
    lookup_table = bytes(byte not in separators for byte in range(256))
    in_run = np.frombuffer(
        b"\0" + texts.values.tobytes().translate(lookup_table) + b"\0", bool
    )
    is_boundary = in_run[1:] != in_run[:-1]
    is_boundary[texts.offsets] = True
    starts = np.flatnonzero(is_boundary & in_run[1:])
    stops = np.flatnonzero(is_boundary & in_run[:-1])
    return Ragged(starts, np.searchsorted(starts, texts.offsets)), stops - starts


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, reading it in 8-byte chunks."""
    chunks = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )

    def hash_chunks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return splitmix64(
            chunks[offsets] & _LOW_BYTES[np.minimum(remaining, 8)]
            ^ splitmix64(remaining)
        )

    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    n_tail_chunks = (lengths[long_spans] - 1) // 8
    tail_offsets = 8 * concat_ranges(1, n_tail_chunks)
    tail_hashes = hash_chunks(
        np.repeat(starts[long_spans], n_tail_chunks) + tail_offsets,
        np.repeat(lengths[long_spans], n_tail_chunks) - tail_offsets,
    )
    hashes[long_spans] += np.add.reduceat(
        tail_hashes, np.cumsum(n_tail_chunks) - n_tail_chunks
    )
    return hashes


def hash_runs(texts: Ragged, separators: bytes = WHITE_SPACE) -> Ragged:
    """Split each text on ``separators`` (whitespace by default) and hash the resulting tokens."""
    starts, lengths = find_runs(texts, separators)
    return Ragged(hash_spans(texts.values, starts.values, lengths), starts.offsets)


def hash_shingles(words: Ragged, shingle_size: int) -> Ragged:
    """Hash each row's shingles of ``shingle_size`` words. A shorter row yields one shingle, or none if empty."""
    positions = concat_ranges(0, words.lengths)
    remaining = np.repeat(words.lengths, words.lengths) - positions
    hashes = splitmix64(words.values)
    for shift in range(1, shingle_size):
        hashes = np.where(
            remaining > shift,
            splitmix64(hashes + np.roll(words.values, -shift)),
            hashes,
        )
    return Ragged(hashes, words.offsets).where(
        (remaining >= shingle_size) | (positions == 0)
    )
