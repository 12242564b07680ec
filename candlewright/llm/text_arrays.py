"""Vectorized word splitting, shingling and hashing over Arrow batches of text."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


class Ragged(NamedTuple):
    """A ragged array in which row i is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, lists: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Build a ragged array from an Arrow list column without nulls."""
        lengths = pc.list_value_length(lists).to_numpy()
        return cls(pc.list_flatten(lists).to_numpy(), lengths_to_offsets(lengths))

    @property
    def lengths(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def rows(self) -> Iterator[np.ndarray]:
        """Iterate over the rows as views of ``values``."""
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    def keeping(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))


class WordSpans(NamedTuple):
    """The byte spans of words in ``data``; ``offsets`` delimits each text's words."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> Ragged:
        """Return the word hashes of each text."""
        return Ragged(span_hashes(self.data, self.starts, self.lengths), self.offsets)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to cumulative offsets starting at 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = values + _GOLDEN
    values ^= values >> 30
    values *= _FIRST
    values ^= values >> 27
    values *= _SECOND
    values ^= values >> 31
    return values


def iter_text_chunks(texts: pa.Array, size: int = 2**19) -> Iterator[pa.Array]:
    """Yield consecutive chunks of about ``size`` bytes to keep intermediate arrays small.

    Texts are never split, and nulls become empty strings. There is always at least one chunk.
    """
    texts = texts.fill_null("")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    boundaries = np.flatnonzero(np.diff(ends // size)) + 1
    return (
        texts[start:end]
        for start, end in pairwise([0, *boundaries.tolist(), len(texts)])
    )


def raw_bytes(strings: pa.Array) -> Ragged:
    """Return the bytes of a string or binary array, which must not contain nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[strings.offset :][: len(strings) + 1]
    return Ragged(
        np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]
    )


def leading_bytes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Pack up to the first eight bytes of each span into a little-endian integer."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    strided_view = np.ndarray(len(data) + 1, "<u8", padded, strides=1)
    return strided_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]


def span_hashes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each full span, reading it in eight-byte blocks."""
    hashes = mix64(
        leading_bytes(data, starts, lengths) + lengths.astype(np.uint64) * _GOLDEN
    )
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        block_counts = (lengths[long_spans] - 1) // 8
        span_ids = np.repeat(long_spans, block_counts)
        block_offsets = 8 * ranges(np.ones_like(block_counts), block_counts)
        tail_blocks = leading_bytes(
            data, starts[span_ids] + block_offsets, lengths[span_ids] - block_offsets
        )
        tail_blocks = mix64(tail_blocks ^ mix64(block_offsets.astype(np.uint64)))
        hashes[long_spans] = mix64(
            hashes[long_spans]
            + np.add.reduceat(tail_blocks, lengths_to_offsets(block_counts)[:-1])
        )
    return hashes


def is_not_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def split_words(
    texts: pa.Array, is_word_byte: Callable[[np.ndarray], np.ndarray]
) -> WordSpans:
    """Split non-null texts into words, defined as runs of bytes that satisfy ``is_word_byte``."""
    empty = pa.scalar("", texts.type)
    space = pa.scalar(" ", texts.type)
    data, offsets = raw_bytes(pc.binary_join_element_wise(texts, empty, space))
    boundaries = np.flatnonzero(np.diff(is_word_byte(data), prepend=False))
    starts = boundaries[::2].copy()
    return WordSpans(
        data, starts, boundaries[1::2] - starts, np.searchsorted(starts, offsets)
    )


def build_shingle_sets(words: Ragged, width: int) -> Ragged:
    """Return each text's distinct ``width``-word shingles as sorted hashes.

    A non-empty text with fewer than ``width`` words produces a single shingle.
    """
    lengths = words.lengths
    # Zero-pad between texts so that a short text's only shingle does not overlap the next text.
    starts = words.offsets[:-1] + width * np.arange(len(lengths))
    padded = np.zeros(len(words.values) + width * (len(lengths) + 1), np.uint64)
    padded[ranges(starts, lengths)] = words.values
    hashes = np.zeros(len(padded) - width, np.uint64)
    for offset, multiplier in enumerate(mix64(np.arange(width, dtype=np.uint64)) | 1):
        hashes += padded[offset : offset + len(hashes)] * multiplier
    counts = np.maximum(lengths - width + 1, np.minimum(lengths, 1))
    return deduplicate_within_rows(
        Ragged(hashes[ranges(starts, counts)], lengths_to_offsets(counts))
    )


def deduplicate_within_rows(rows: Ragged) -> Ragged:
    """Return each row's sorted distinct values. The input rows are sorted in place."""
    for row in rows.rows():
        row.sort()
    is_first_occurrence = np.ones(len(rows.values) + 1, bool)
    is_first_occurrence[1:-1] = rows.values[1:] != rows.values[:-1]
    is_first_occurrence[rows.offsets] = True
    return rows.keeping(is_first_occurrence[:-1])
