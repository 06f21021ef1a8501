"""Vectorized word tokenization and hashing over UTF-8 bytes."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Odd multiplier (2^64 / golden ratio) used to combine the hashes of a word sequence.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Bit masks that select the first 0 to 8 bytes of a little-endian 64-bit integer.
PREFIX_BYTE_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64
)


def is_visible(character: str) -> bool:
    """Return True for any character except ASCII whitespace."""
    return character not in " \t\n\v\f\r"


def is_alphabetic(character: str) -> bool:
    """Return True for Unicode letters and combining marks."""
    return unicodedata.category(character)[0] in "LM"


def is_alphanumeric(character: str) -> bool:
    return unicodedata.category(character)[0] in "LMN"


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def run_starts(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each run: the exclusive prefix sum of `lengths`."""
    return np.cumsum(lengths) - lengths


def expand_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and offset within that run."""
    run_idx = np.repeat(np.arange(len(lengths)), lengths)
    return run_idx, np.arange(len(run_idx)) - np.repeat(run_starts(lengths), lengths)


@dataclass(frozen=True)
class Words:
    """Tokenized texts as ordered byte ranges of `data`. `counts` holds each text's word count."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, is_word_char: Callable[[str], bool]) -> Words:
        """Tokenize texts into maximal runs matching `is_word_char`, which must reject spaces."""
        empty = pa.scalar("", texts.type)
        space = pa.scalar(" ", texts.type)
        data, offsets = text_bytes(pc.binary_join_element_wise(texts, empty, space))
        data += b" " * 8
        boundaries = np.flatnonzero(
            np.diff(byte_mask(data, is_word_char), prepend=False)
        )
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2]
        return cls(
            data, starts, ends - starts, np.diff(np.searchsorted(starts, offsets))
        )

    def take(self, indices: np.ndarray) -> Words:
        """Return the words at `indices` as a single text."""
        return Words(
            self.data,
            self.starts[indices],
            self.lengths[indices],
            np.array([len(indices)]),
        )

    def read(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Read up to eight bytes of `data` at each start offset as a little-endian uint64."""
        windows = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return windows[starts] & PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]

    def spellings(self) -> pa.Array:
        """Return the bytes of each word as an Arrow binary array."""
        offsets = np.append(
            0, np.column_stack([self.starts, self.starts + self.lengths])
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        with_separators = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        )
        return with_separators.take(np.arange(1, len(with_separators), 2))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        hashes = mix64(self.read(self.starts, self.lengths))
        long_word_idx = np.flatnonzero(self.lengths > 8)
        n_chunks = (self.lengths[long_word_idx] - 1) // 8
        word_idx, chunk_idx = expand_runs(n_chunks)
        word_idx = long_word_idx[word_idx]
        offsets = 8 * chunk_idx + 8
        chunks = self.read(
            self.starts[word_idx] + offsets, self.lengths[word_idx] - offsets
        )
        hashes[long_word_idx] += np.add.reduceat(
            mix64(chunks ^ mix64(offsets)), run_starts(n_chunks)
        )
        return mix64(hashes + self.lengths.astype(np.uint64))


def text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes and boundary offsets of `texts`, which must have no nulls."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def byte_mask(data: bytes, predicate: Callable[[str], bool]) -> np.ndarray:
    """Return a boolean mask of the UTF-8 bytes whose character satisfies `predicate`."""
    table = bytes(byte >= 0x80 or predicate(chr(byte)) for byte in range(256))
    mask = np.frombuffer(bytearray(data.translate(table)), bool)
    if not data.isascii():
        octets = np.frombuffer(data, np.uint8)
        non_ascii_idx = np.flatnonzero(octets >= 0x80)
        codes = np.frombuffer(
            octets[non_ascii_idx].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        matches = np.zeros(codes.max() + 1, bool)
        for code in np.flatnonzero(np.bincount(codes)):
            matches[code] = predicate(chr(code))
        mask[non_ascii_idx] = np.repeat(
            matches[codes], 2 + (codes >= 0x800) + (codes >= 0x10000)
        )
    return mask
