"""Index the distinct benchmark windows by hash key, and join training texts against the index.

Benchmark items often share a prompt. Identical windows are deduplicated, but windows that span the
prompt and item-specific words are distinct and still share a key. These *hot* keys are dropped,
and their windows are indexed under all their full masks instead, where equal keys imply a match.
This limits each text window to a few non-matching join candidates.

The training texts are scanned once and never shuffled. One Bloom filter rejects nearly all of
their seeds map-side, and a second filters the keys of the windows around the remaining seeds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, isnull, struct

from sparseatoms.llm.batches import (
    BATCH_BYTES,
    slice_by_bytes,
    slice_batches,
    map_texts,
)
from sparseatoms.llm.columns import sanitize_text
from sparseatoms.llm.decontamination.rule import OverlapRule, Positions
from sparseatoms.llm.decontamination.seeds import (
    BloomFilter,
    MasksByWidth,
    WordRow,
    window_keys,
    window_seeds,
)
from sparseatoms.llm.words import expand_runs
from sparseatoms.plans.arrow import Batches, lists_to_matrix, matrix_to_lists
from sparseatoms.plans.joins import lookup_join, many_to_many_join
from sparseatoms.plans.lineage import (
    SizedFrame,
    checkpoint_with_size,
    checkpoint_with_metrics,
)
from sparseatoms.plans.parallel import run_concurrently

# A key shared by more than this many distinct windows is treated as a hot key.
WINDOWS_PER_KEY = 4

WINDOWS_PER_BATCH = 8_192


@dataclass(frozen=True)
class BenchmarkIndex:
    """An inverted index of benchmark windows, each identified by its `words` array of hashes.

    `places` holds the `item_id` and `item_word` of every window occurrence. `entries` has one row
    per distinct window and lookup `key`, with the `first_item` that contains it. `classes` keeps
    one representative per full-mask key, since any window with that key matches the whole group.
    """

    rule: OverlapRule
    widths: list[int]
    places: DataFrame
    entries: DataFrame
    classes: SizedFrame
    seeds: BloomFilter
    keys: BloomFilter

    @classmethod
    def of(cls, benchmark: DataFrame, rule: OverlapRule) -> BenchmarkIndex:
        items = benchmark.select("item_id", sanitize_text("text").alias("text"))
        schema = f"{_ddl(items, 'item_id')}, item_word bigint, words array<bigint>"
        all_windows = map_texts(items, partial(_item_windows, rule=rule), schema)
        occurrences, metrics = checkpoint_with_metrics(
            all_windows, widths="collect_set(size(words))", n="count(*)"
        )
        widths = sorted(metrics["widths"])
        placements = {width: rule.placements(width) for width in widths}
        distinct = occurrences.groupBy("words").agg(
            F.min("item_id").alias("first_item")
        )
        windows = checkpoint_with_size(distinct).frame

        keyed = _add_hash_keys(windows, window_keys, placements)
        entries, classes = _split_hot_keys(
            keyed, {w: rule.full_masks(w) for w in widths}
        )
        seeds = _add_hash_keys(windows, window_seeds, placements).select("key")
        bloom_filters = run_concurrently(
            benchmark.sparkSession,
            partial(BloomFilter.of, seeds, 2 * len(rule.masks) * metrics["n"]),
            partial(BloomFilter.of, classes.frame.select("key"), classes.n_rows),
        )
        return cls(rule, widths, occurrences, entries, classes, *bloom_filters)

    def hits(self, texts: DataFrame, entries: DataFrame | SizedFrame) -> DataFrame:
        """Join candidate text windows to `entries` on key, flagging true matches with `is_match`.

        `texts` has columns `doc` and `text`. Each window starts at word offset `doc_word` in `doc`.
        """
        find_candidates = partial(
            _candidate_windows, self.rule, self.widths, self.seeds, self.keys
        )
        schema = f"{_ddl(texts, 'doc')}, doc_word bigint, own array<bigint>, keys array<bigint>"
        windows = map_texts(
            texts.select("doc", sanitize_text("text").alias("text")),
            find_candidates,
            schema,
        )
        keyed = windows.select("doc", "doc_word", "own", explode("keys").alias("key"))
        positions = range(self.rule.window)
        n_mismatches = " + ".join(
            f"int(NOT get(own, {i}) <=> get(words, {i}))" for i in positions
        )
        max_mismatches = (
            f"{self.rule.max_substitutions} * size(words) div {self.rule.window}"
        )
        is_match = expr(
            f"size(own) = size(words) AND {n_mismatches} <= {max_mismatches}"
        )
        return many_to_many_join(keyed, entries, ["key"]).withColumn(
            "is_match", is_match
        )


def _split_hot_keys(
    keyed: DataFrame, full_masks: MasksByWidth
) -> tuple[DataFrame, SizedFrame]:
    """Replace hot keys with full-mask keys, and return the index's `entries` and `classes`."""
    counts = keyed.groupBy("key").agg(count("*").alias("n"))
    hot_keys = checkpoint_with_size(
        counts.where(col("n") > WINDOWS_PER_KEY).select("key")
    )
    if hot_keys.n_rows == 0:
        entries = checkpoint_with_size(keyed)
        return entries.frame, entries
    cold_entries = lookup_join(keyed, hot_keys, ["key"], "left_anti")
    hot_windows = (
        lookup_join(keyed, hot_keys, ["key"], "left_semi").drop("key").distinct()
    )
    rekeyed = _add_hash_keys(hot_windows, window_keys, full_masks)
    first = F.min(struct(isnull("first_item"), "first_item", "words")).alias("first")
    deduped = (
        rekeyed.groupBy("key")
        .agg(first)
        .select("key", "first.words", "first.first_item")
    )
    return cold_entries.unionByName(rekeyed), checkpoint_with_size(
        cold_entries.unionByName(deduped)
    )


def _ddl(df: DataFrame, col_name: str) -> str:
    return df.select(col_name).schema.toNullable().toDDL()


def _iter_word_rows(
    batches: Batches, padding: int
) -> Iterator[tuple[pa.RecordBatch, WordRow]]:
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], BATCH_BYTES):
            yield batch[row_slice], WordRow(batch["text"][row_slice], padding)


def _chunks(positions: np.ndarray) -> Iterator[np.ndarray]:
    starts = range(0, len(positions), WINDOWS_PER_BATCH)
    return (positions[start : start + WINDOWS_PER_BATCH] for start in starts)


def _item_windows(batches: Batches, rule: OverlapRule) -> Batches:
    for items, row in _iter_word_rows(batches, rule.window):
        widths = np.minimum(row.counts, rule.window) * (
            row.counts >= rule.min_item_words
        )
        for width in np.unique(widths[widths > 0]):
            text_idx, word_idx = expand_runs(
                np.where(widths == width, row.counts - width + 1, 0)
            )
            for chunk in _chunks(np.arange(len(text_idx))):
                windows = row.windows(
                    row.firsts[text_idx[chunk]] + word_idx[chunk], width
                ).view(np.int64)
                columns = [
                    items["item_id"].take(text_idx[chunk]),
                    word_idx[chunk],
                    matrix_to_lists(windows),
                ]
                yield pa.record_batch(columns, ["item_id", "item_word", "words"])


def _add_hash_keys(
    windows: DataFrame,
    hash_func: Callable[[np.ndarray, list[Positions]], np.ndarray],
    masks: MasksByWidth,
) -> DataFrame:
    """Explode each window into one row per mask for its width, with the masked hash as `key`."""

    def hash_partition(batches: Batches) -> Batches:
        for batch in slice_batches(batches, WINDOWS_PER_BATCH):
            widths = batch["words"].value_lengths().to_numpy()
            for width in np.unique(widths).tolist():
                rows = batch.filter(widths == width)
                keys = hash_func(
                    lists_to_matrix(rows["words"], width).view(np.uint64), masks[width]
                )
                yield rows.append_column("keys", matrix_to_lists(keys.view(np.int64)))

    with_keys = map_texts(
        windows, hash_partition, f"{windows.schema.toDDL()}, keys array<bigint>"
    )
    return with_keys.select(explode("keys").alias("key"), *windows.columns)


def _candidate_windows(
    rule: OverlapRule,
    widths: list[int],
    seeds: BloomFilter,
    keys: BloomFilter,
    batches: Batches,
) -> Batches:
    """Yield windows that pass both the seed and key Bloom filters. May include false positives."""
    masks = {width: rule.masks_for(width) for width in widths}
    key_masks = {
        width: (rule.placements(width), rule.full_masks(width)) for width in widths
    }
    for texts, row in _iter_word_rows(batches, rule.window):
        hits = {
            mask: seeds.passing(row.seeds(mask))
            for mask in set().union(*masks.values())
        }
        for width in widths:
            candidates = [
                hits[mask][:, None] - np.arange(width - mask[-1])
                for mask in masks[width]
            ]
            for starts in _chunks(np.unique(np.concatenate(candidates, axis=None))):
                starts = starts[row.windows(starts, width).all(axis=1)]
                windows, text_idx = row.windows(starts, width), row.text_at(starts)
                hashes = np.hstack(
                    [window_keys(windows, mask_set) for mask_set in key_masks[width]]
                )
                key_hits = keys.passing(hashes.ravel())
                selected, first_hits = np.unique(
                    key_hits // hashes.shape[1], return_index=True
                )
                offsets = np.append(first_hits, len(key_hits)).astype(np.int32)
                columns = [
                    texts["doc"].take(text_idx[selected]),
                    (starts - row.firsts[text_idx])[selected],
                    matrix_to_lists(windows[selected].view(np.int64)),
                    pa.ListArray.from_arrays(
                        offsets, hashes.flat[key_hits].view(np.int64)
                    ),
                ]
                yield pa.record_batch(columns, ["doc", "doc_word", "own", "keys"])
