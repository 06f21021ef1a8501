"""Shingle sets: hashes for candidate generation, and word tuples for exact verification."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sparseatoms.llm.words import (
    HASH_MULTIPLIER,
    Words,
    is_visible,
    run_starts,
    mix64,
    expand_runs,
)


@dataclass(frozen=True)
class Similarity:
    """Shingle size and Jaccard threshold for matching texts.

    Two texts match if their shingle sets have a Jaccard similarity of at least `percent`.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    `shingle_words` words has one shingle. A text with no words has none and never matches.
    """

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the percentage must be from 1 to 100"
            )

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        width = min(self.shingle_words, len(words))
        return set(zip(*(words[offset:] for offset in range(width)), strict=False))

    def of_link(self, left: set, right: set) -> float | None:
        """Return the Jaccard similarity, or None if it is below the threshold or a set is empty."""
        n_shared = len(left & right)
        n_union = len(left) + len(right) - n_shared
        return (
            n_shared / n_union
            if n_shared > 0 and 100 * n_shared >= self.percent * n_union
            else None
        )

    def max_distance(self, total_size: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference size for matching sets of this combined size."""
        return total_size * (100 - self.percent) // (100 + self.percent)

    def hashed(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes in ascending order, and the count per text."""
        words = Words.of(pc.ascii_lower(texts), is_visible)

        # Zero-pad each text so that a short text still produces one full-width shingle.
        padding = self.shingle_words - 1
        padding_offsets = padding * np.arange(len(texts))
        word_hashes = np.zeros(len(words.starts) + padding * len(texts), np.uint64)
        word_hashes[
            np.arange(len(words.starts)) + np.repeat(padding_offsets, words.counts)
        ] = words.hashes()
        window_hashes = np.zeros(len(word_hashes) - padding, np.uint64)
        for offset in range(self.shingle_words):
            window_hashes *= HASH_MULTIPLIER
            window_hashes += word_hashes[offset : offset + len(window_hashes)]

        counts = np.maximum(words.counts - padding, np.minimum(words.counts, 1))
        text_indices, positions = expand_runs(counts)
        hashes = mix64(
            window_hashes[
                np.repeat(run_starts(words.counts) + padding_offsets, counts)
                + positions
            ]
        )
        for start, count in zip(
            run_starts(counts).tolist(), counts.tolist(), strict=True
        ):
            hashes[start : start + count].sort()
        is_first = (positions == 0) | (hashes != np.roll(hashes, 1))
        return hashes[is_first], np.bincount(
            text_indices[is_first], minlength=len(texts)
        )
