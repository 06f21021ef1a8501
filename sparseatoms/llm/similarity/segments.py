"""Set similarity signatures based on the pigeonhole principle.

Follows Deng, Li, Wen and Feng, "An efficient partition based method for exact set similarity
joins" (VLDB 2015). Each band of set sizes partitions the shingle hash space into its own number of
segments. A set is assigned to its own band and to any lower band that could contain a match.
Within a band, it differs from any matching set by fewer than `need` shingles.

Probing a segment for equal subsets counts as one unit, and also probing for subsets that differ by
one shingle counts as two. Any allocation of `need` units across segments finds every match.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sparseatoms.llm.batches import Columns, flat_map_texts
from sparseatoms.llm.similarity.shingles import Similarity
from sparseatoms.llm.words import run_starts, mix64, expand_runs
from sparseatoms.plans.arrow import matrix_to_lists

# The largest set size of each band.
BAND_UPPER_BOUNDS = (4 * 1.5 ** np.arange(50)).astype(np.int64)

# Extra segments let a set skip those that are empty or contain only common shingles.
SEGMENTS_PER_UNIT = 1.25

# A set's anchors in a band are its first N_ANCHORS subsets, preferring those with at least
# ANCHOR_SHINGLES shingles.
N_ANCHORS = 8
ANCHOR_SHINGLES = 3

# Sketch size in 64-bit words. Each bit is the parity of the shingle count in one hash bucket.
SKETCH_WORDS = 16

SignatureFunction = Callable[[pa.Array], tuple[np.ndarray, Columns]]


class Segments:
    """Segment subsets for a batch of texts. `visit` maps each segment to its (text, band) pair."""

    def __init__(self, texts: pa.Array, similarity: Similarity):
        hashes, sizes = similarity.hashed(texts)
        min_band = np.searchsorted(
            BAND_UPPER_BOUNDS, -(-sizes * similarity.percent // 100)
        )
        self.text, band_offset = expand_runs(
            (np.searchsorted(BAND_UPPER_BOUNDS, sizes) - min_band + 1) * (sizes > 0)
        )
        self.n_shingles, self.band = sizes, min_band[self.text] + band_offset

        size = sizes[self.text]
        band_max = BAND_UPPER_BOUNDS[self.band]
        max_match_size = np.where(
            size <= band_max, 100 * size // similarity.percent, band_max
        )
        self.need = similarity.max_distance(size + max_match_size) + 1
        band_units = (
            similarity.max_distance(band_max + 100 * band_max // similarity.percent) + 1
        )
        n_segments = np.ceil(SEGMENTS_PER_UNIT * band_units).astype(np.int64)

        # The high bits of a hash determine its segment, so sorted hashes are grouped by segment.
        text_band_indices, positions = expand_runs(size)
        member_hashes = hashes[
            run_starts(sizes)[self.text][text_band_indices] + positions
        ]
        local_segment = (member_hashes >> 32) * n_segments.astype(np.uint64)[
            text_band_indices
        ] >> 32
        self.member_segment = run_starts(n_segments)[
            text_band_indices
        ] + local_segment.view(np.int64)
        self.member_terms = mix64(member_hashes).view(np.int64)

        # A subset's key is a sum over its shingles, so deleting one is a subtraction.
        self.visit, self.number = expand_runs(n_segments)
        self.size = np.bincount(self.member_segment, minlength=len(self.visit))
        prefix_sums = np.concatenate([[0], np.cumsum(self.member_terms)])[
            np.cumsum(self.size)
        ]
        seed = mix64(self.band[self.visit] << 40 | self.number).view(np.int64)
        self.key = seed + np.diff(prefix_sums, prepend=0)

    def rows(self, segment_indices: np.ndarray) -> tuple[np.ndarray, Columns]:
        """Return the text indices and the `key`, `band` and `need` columns of these segments."""
        text_band_indices = self.visit[segment_indices]
        columns = {
            "key": self.key[segment_indices],
            "band": self.band[text_band_indices],
            "need": self.need[text_band_indices],
        }
        return self.text[text_band_indices], columns


def compute_profiles(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Compute `n_shingles` and `bands` for each text.

    A band's `spare` is the number of non-empty subsets minus the set's `need` in that band.
    """

    def compute_signatures(batch: pa.Array) -> tuple[np.ndarray, Columns]:
        segments = Segments(batch, similarity)
        n_subsets = np.bincount(
            segments.visit[segments.size > 0], minlength=len(segments.text)
        )
        n_spare = n_subsets - segments.need
        band_structs = pa.StructArray.from_arrays(
            [segments.band, n_spare], ["band", "spare"]
        )
        offsets = np.searchsorted(segments.text, np.arange(len(batch) + 1)).astype(
            np.int32
        )
        bands = pa.ListArray.from_arrays(offsets, band_structs)
        return np.arange(len(batch)), {
            "n_shingles": segments.n_shingles,
            "bands": bands,
        }

    return _map_signatures(
        texts,
        compute_signatures,
        "n_shingles bigint, bands array<struct<band bigint, spare bigint>>",
    )


def compute_sketches(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Compute the `size` and parity `sketch` of each shingle set.

    The Hamming distance of two sketches is a lower bound on the sets' symmetric difference size.
    """

    def compute_signatures(batch: pa.Array) -> tuple[np.ndarray, Columns]:
        hashes, sizes = similarity.hashed(batch)
        n_bits = 64 * SKETCH_WORDS
        bit_indices = n_bits * expand_runs(sizes)[0] + (hashes % n_bits).view(np.int64)
        parities = np.packbits(
            np.bincount(bit_indices, minlength=n_bits * len(batch)) & 1
        )
        sketch = matrix_to_lists(
            parities.view(np.int64).reshape(len(batch), SKETCH_WORDS)
        )
        return np.arange(len(batch)), {"size": sizes, "sketch": sketch}

    return _map_signatures(
        texts, compute_signatures, "size bigint, sketch array<bigint>"
    )


def shingles(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return one row per distinct shingle of each text, with the shingle hash as `key`."""

    def compute_signatures(batch: pa.Array) -> tuple[np.ndarray, Columns]:
        hashes, sizes = similarity.hashed(batch)
        return expand_runs(sizes)[0], {"key": hashes.view(np.int64)}

    return _map_signatures(texts, compute_signatures, "key bigint")


def compute_subset_keys(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the `key` and `band` of each non-empty subset, with the set's `need` in that band."""

    def compute_signatures(batch: pa.Array) -> tuple[np.ndarray, Columns]:
        segments = Segments(batch, similarity)
        return segments.rows(np.flatnonzero(segments.size))

    return _map_signatures(texts, compute_signatures, "key bigint, band int, need int")


def compute_anchor_keys(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the `key` of each anchor subset. Near-duplicates are likely to share an anchor."""

    def compute_signatures(batch: pa.Array) -> tuple[np.ndarray, Columns]:
        segments = Segments(batch, similarity)
        priority_order = np.lexsort(
            (-np.minimum(segments.size, ANCHOR_SHINGLES), segments.visit)
        )
        anchors = priority_order[segments.number < N_ANCHORS]
        return segments.rows(anchors[segments.size[anchors] > 0])

    return _map_signatures(texts, compute_signatures, "key bigint")


def compute_deletion_neighbourhoods(
    texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return a `key` for each `segment`'s subset and for each single-shingle deletion from it."""

    def compute_signatures(batch: pa.Array) -> tuple[np.ndarray, Columns]:
        segments = Segments(batch, similarity)
        n_subsets = len(segments.key)
        segment_indices = np.concatenate(
            [np.arange(n_subsets), segments.member_segment]
        )
        text_indices, columns = segments.rows(segment_indices)
        columns["key"][n_subsets:] -= segments.member_terms
        is_deletion = np.arange(len(segment_indices)) >= n_subsets
        return text_indices, columns | {
            "segment": segments.number[segment_indices],
            "is_deletion": is_deletion,
        }

    return _map_signatures(
        texts,
        compute_signatures,
        "key bigint, band int, need int, segment int, is_deletion boolean",
    )


def _map_signatures(
    texts: DataFrame, signature_fn: SignatureFunction, schema: str
) -> DataFrame:
    """Flat-map `signature_fn` over `text`, passing all other columns through."""
    passthrough_schema = texts.drop("text").schema

    def expand_batch(batch: pa.RecordBatch) -> Columns:
        row_indices, columns = signature_fn(batch["text"])
        return {
            name: batch[name].take(row_indices) for name in passthrough_schema.names
        } | columns

    fields = (
        f"{field.name} {field.dataType.simpleString()}" for field in passthrough_schema
    )
    return flat_map_texts(texts, expand_batch, ", ".join([*fields, schema]))
