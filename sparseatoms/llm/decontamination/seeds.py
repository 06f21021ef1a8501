"""Executor-side hashing of spaced seeds and window keys, and Bloom filters to prefilter them."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, expr, shiftrightunsigned

from sparseatoms.llm.decontamination.rule import Positions
from sparseatoms.llm.words import (
    HASH_MULTIPLIER,
    Words,
    is_alphanumeric,
    run_starts,
    mix64,
    text_bytes,
)

# Matches one character and its combining marks in scripts written without spaces between words.
UNSPACED_SCRIPT_PATTERN = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]\pM*)"
)

# A Bloom filter allocates a 64-bit word per hash, capped at this power of two (32 MB). A larger
# benchmark sends more false positives to the join, which does not affect the result.
MAX_FILTER_POWER = 22

# Maps each window width in the benchmark to its masks.
MasksByWidth = Mapping[int, list[Positions]]


class WordRow:
    """A flat array of word hashes for a batch of texts, with `padding` zeros around each text."""

    def __init__(self, texts: pa.Array, padding: int):
        words = Words.of(_pad_unspaced_chars(pc.utf8_lower(texts)), is_alphanumeric)
        shifts = padding * np.arange(1, len(texts) + 1)
        self.counts = words.counts
        self.firsts = run_starts(words.counts) + shifts
        self._gap = padding
        self._row = np.zeros(len(words.starts) + shifts[-1] + padding, np.uint64)
        self._row[np.arange(len(words.starts)) + np.repeat(shifts, words.counts)] = (
            words.hashes() | 1
        )

    def seeds(self, mask: Positions) -> np.ndarray:
        """Compute the seed for `mask` at every start position."""
        length = len(self._row) - self._gap
        return _combine_hashes([self._row[offset : offset + length] for offset in mask])

    def windows(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Return a row of word hashes per start. Windows crossing a text boundary contain zeros."""
        return self._row[starts[:, None] + np.arange(width)]

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.firsts, positions, "right") - 1


def window_seeds(windows: np.ndarray, placements: list[Positions]) -> np.ndarray:
    """Compute a seed matrix with one row per window and one column per mask placement."""
    words = np.ascontiguousarray(windows.T)
    return np.column_stack(
        [_combine_hashes([words[pos] for pos in mask]) for mask in placements]
    )


def window_keys(windows: np.ndarray, placements: list[Positions]) -> np.ndarray:
    """Compute join keys by hashing each seed with the window width and its placement index."""
    tags = mix64(windows.shape[1] << 32 | np.arange(len(placements)))
    return mix64(window_seeds(windows, placements) ^ tags)


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter. High hash bits select a word; low bits select three bits in it."""

    words: np.ndarray

    @classmethod
    def of(cls, hashes: DataFrame, n_hashes: int) -> BloomFilter:
        log2_size = min(max(n_hashes.bit_length(), 16), MAX_FILTER_POWER)
        bitmask = " | ".join(
            f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))"
            for shift in (8, 14, 20)
        )
        nonzero_words = (
            hashes.toDF("hash")
            .groupBy(shiftrightunsigned("hash", 64 - log2_size).alias("place"))
            .agg(bit_or(expr(bitmask)).alias("bits"))
            .toArrow()
        )
        words = np.zeros(1 << log2_size, np.int64)
        words[nonzero_words["place"].to_numpy()] = nonzero_words["bits"].to_numpy()
        return cls(words.view(np.uint64))

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that the filter might contain."""
        words = self.words[(hashes >> 65 - len(self.words).bit_length()).view(np.int64)]
        indices = np.flatnonzero(words)
        for shift in (8, 14, 20):
            indices = indices[
                (words[indices] >> (hashes[indices] >> shift & 63) & 1).astype(bool)
            ]
        return indices


def _pad_unspaced_chars(texts: pa.Array) -> pa.Array:
    """Pad `UNSPACED_SCRIPT_PATTERN` matches with spaces. All take at least three UTF-8 bytes."""
    if np.frombuffer(text_bytes(texts)[0], np.uint8).max(initial=0) < 0xE0:
        return texts
    return pc.replace_substring_regex(texts, UNSPACED_SCRIPT_PATTERN, r" \1 ")


def _combine_hashes(hashes: list[np.ndarray]) -> np.ndarray:
    seeds = np.zeros_like(hashes[0])
    for word_hashes in hashes:
        seeds += word_hashes
        seeds *= HASH_MULTIPLIER
    return seeds
