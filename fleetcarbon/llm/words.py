"""Vectorised tokenisation and word hashing, without allocating a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Translation tables that map word bytes to 1 and delimiter bytes to 0.
NOT_WHITE_SPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
NOT_ASCII_PUNCTUATION = bytes(byte >= 128 or chr(byte).isalnum() for byte in range(256))

# The increment and multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

LOW_BYTES = np.array([2 ** (8 * size) - 1 for size in range(9)], dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit values."""
    values = values ^ (values >> 30)
    values *= MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def eight_bytes_at(data: bytes) -> np.ndarray:
    """Return the little-endian uint64 at every byte offset, zero-padded past the end of `data`."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


def spread_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Expand (start, size) ranges into one concatenated array of indices."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(
        ends[-1] if len(ends) else 0
    )


def hash_spans(data: bytes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte span. Spans must be non-empty."""
    chunks = eight_bytes_at(data)
    hashes = (
        mix(chunks[starts] & LOW_BYTES[np.minimum(sizes, 8)])
        + sizes.astype(np.uint64) * GOLDEN_GAMMA
    )
    long_spans = np.flatnonzero(sizes > 8)
    if len(long_spans):
        counts = (sizes[long_spans] - 1) >> 3
        span_indices = np.repeat(long_spans, counts)
        offsets = 8 * spread_ranges(np.ones_like(counts), counts)
        tails = (
            chunks[starts[span_indices] + offsets]
            & LOW_BYTES[np.minimum(sizes[span_indices] - offsets, 8)]
        )
        hashes[long_spans] += np.add.reduceat(
            mix(mix(tails) + offsets.astype(np.uint64)), np.cumsum(counts) - counts
        )
    return hashes


@dataclass(frozen=True)
class Words:
    """Tokenised texts, with words stored as byte spans of `data`. Text `i` has words `bounds[i]:bounds[i + 1]`."""

    data: bytes
    starts: np.ndarray
    sizes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: bytes = NOT_WHITE_SPACE) -> "Words":
        """Tokenise non-null texts into maximal runs of word bytes."""
        terminated = pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        offsets = np.frombuffer(terminated.buffers()[1], np.int32, len(terminated) + 1)
        data = terminated.buffers()[2][: offsets[-1]].to_pybytes()
        is_word_byte = np.frombuffer(b"\0" + data.translate(word_bytes), np.bool_)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        starts = boundaries[::2].copy()
        return cls(
            data, starts, boundaries[1::2] - starts, np.searchsorted(starts, offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.sizes)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. For hashes this is several times faster than `np.unique`."""
    values = np.sort(values)
    is_first = np.ones(len(values), dtype=bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of `shingle_size` words, ASCII-lowercased, as sorted 64-bit hashes.

    A shorter text has a single shingle of all its words, and a text with no words has none.
    """
    words = Words.of(pc.ascii_lower(texts))
    padding = shingle_size - 1
    padded = np.zeros(len(words.starts) + padding * (len(texts) + 1), dtype=np.uint64)
    padded[np.arange(len(words.starts)) + padding * words.owners()] = words.hashes()
    shingles = np.zeros(len(padded) - padding, dtype=np.uint64)
    for offset in range(shingle_size):
        shingles = mix(shingles) + padded[offset : offset + len(shingles)]
    starts = words.bounds[:-1] + padding * np.arange(len(texts))
    sizes = np.maximum(words.counts - padding, words.counts > 0)
    return [
        sorted_distinct(shingles[start : start + size])
        for start, size in zip(starts.tolist(), sizes.tolist())
    ]
