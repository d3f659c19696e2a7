"""Vectorized word tokenization and hashing for batches of texts."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa

_SPACE = 0x20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIER_INVERSE = np.uint64(pow(int(_HASH_MULTIPLIER), -1, 2**64))
_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)

# Byte translation tables that map word delimiters to spaces.
# Split on ASCII whitespace and leave words unchanged.
VERBATIM = bytes(_SPACE if bytes([byte]).isspace() else byte for byte in range(256))
# Treat ASCII alphanumerics and all non-ASCII characters as word characters, and lowercase A-Z.
NORMALISED = bytes(
    byte if byte > 0x7F or bytes([byte]).isalnum() else _SPACE for byte in range(256)
).lower()


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def combine_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return an order-sensitive hash of each (hash, integer) pair."""
    return mix64(hashes * _HASH_MULTIPLIER + values.astype(np.uint64, copy=False))


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand the group sizes in `counts` into each element's group index and offset within its group."""
    groups = np.repeat(np.arange(len(counts)), counts)
    return groups, np.arange(len(groups)) - (np.cumsum(counts) - counts)[groups]


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def hash_slices(
    hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Return a polynomial hash of each slice of `hashes` that depends only on its content, not its position."""
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(
        hashes * np.full(len(hashes), _HASH_MULTIPLIER).cumprod(), out=prefix_sums[1:]
    )
    return mix64(
        (prefix_sums[starts + lengths] - prefix_sums[starts])
        * np.full(len(prefix_sums), _HASH_MULTIPLIER_INVERSE).cumprod()[starts]
    )


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


class TokenizedTexts:
    """A batch of tokenized texts, with words indexed consecutively across the batch.

    Text `i` covers word indices `bounds[i]` to `bounds[i + 1]` (exclusive). Null texts have no words.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes):
        self.texts: list[bytes | None] = texts.cast(pa.large_binary()).to_pylist()
        parts = [text or b"" for text in self.texts]
        self._data = b" ".join([b"", *parts, b" " * 8]).translate(translation_table)
        self._text_starts = np.cumsum([1, *(len(part) + 1 for part in parts)])
        is_word_byte = np.frombuffer(self._data, np.uint8) != _SPACE
        edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        self._starts = edges[::2] + 1
        self._ends = edges[1::2] + 1
        self.bounds = np.searchsorted(self._starts, self._text_starts)
        self.counts = np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all its bytes."""
        blocks = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=1)
        lengths = self._ends - self._starts
        hashes = combine_hashes(
            mix64(blocks[self._starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]),
            lengths,
        )
        long_words = np.flatnonzero(lengths > 8)
        word_idx, block_idx = expand_counts((lengths[long_words] - 1) // 8)
        word_idx = long_words[word_idx]
        offset = 8 * (block_idx + 1)
        tail_blocks = (
            blocks[self._starts[word_idx] + offset]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offset, 8)]
        )
        np.add.at(hashes, word_idx, combine_hashes(mix64(tail_blocks), -offset))
        return hashes

    def between(self, start: int, end: int) -> list[bytes]:
        """Return the translated words from index `start` to `end` (exclusive)."""
        return (
            self._data[self._starts[start] : self._ends[end - 1]].split()
            if end > start
            else []
        )

    def without(self, row: int, spans: list[tuple[int, int]]) -> bytes | None:
        """Return the original text at `row` with the merged word `spans` and their trailing whitespace removed."""
        text = self.texts[row]
        if not spans:
            return text
        first_word = self.bounds[row]
        text_offset = self._text_starts[row]
        byte_starts = [
            self._starts[first_word + start] - text_offset for start, _ in spans
        ]
        byte_ends = [self._ends[first_word + end - 1] - text_offset for _, end in spans]
        segments = (
            text[end:next_start].lstrip()
            for end, next_start in zip(byte_ends, [*byte_starts[1:], None])
        )
        return b"".join([text[: byte_starts[0]], *segments])
