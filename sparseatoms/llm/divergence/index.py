"""Compute exact term frequencies by language and source with single-pass in-memory indexing.

Follows Heinz and Zobel, "Efficient single-pass index construction for text databases"
(JASIST 2003). Each task accumulates postings in a block until it reaches the memory limit, then
spills one run per hash shard, sorted by term. Spark shuffles the runs by shard, and a heap-based
k-way merge combines them. Texts are never shuffled, and a block emits one posting per term and
source regardless of how frequent either is.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from sparseatoms.llm.batches import (
    BATCH_BYTES,
    Rows,
    iter_rows,
    map_batches_to_rows,
    slice_by_bytes,
    map_texts,
)
from sparseatoms.llm.columns import sanitize_text
from sparseatoms.llm.divergence.runs import (
    PostingsBlock,
    merge_runs,
    serialize_page,
    paginate_run,
    deserialize_page,
)
from sparseatoms.plans.arrow import Batches
from sparseatoms.plans.limits import shuffle_partitions
from sparseatoms.plans.lineage import checkpoint_with_metrics

PAGE_SCHEMA = "shard int, run bigint, is_first boolean, first_key binary, page binary"
FREQUENCY_SCHEMA = (
    "lang string, term string, source string, count bigint, n_docs bigint, total bigint,"
    " n_sources int"
)

# How many pages' worth of postings a merge aggregates at a time.
PAGES_PER_BATCH = 32


@dataclass(frozen=True)
class IndexLimits:
    """Limits on per-task memory use. They do not affect the result.

    Attributes:
        block_bytes: Spill threshold for the combined size of a block's dictionary and postings.
        page_postings: Postings per page, the unit in which runs are shuffled and read.
        fan_in: Approximate number of runs merged at once. More runs require multiple passes.
        tile_sources: Approximate bucket size for the pairwise comparison of a term's sources.
    """

    block_bytes: int = 48 << 20
    page_postings: int = 8_192
    fan_in: int = 128
    tile_sources: int = 256

    def __post_init__(self) -> None:
        if (
            min(self.block_bytes, self.page_postings, self.tile_sources) < 1
            or self.fan_in < 2
        ):
            raise ValueError(
                "sizes must be positive, and a merge needs at least two runs"
            )


def term_frequencies(
    docs: DataFrame, min_docs: int = 1, limits: IndexLimits = IndexLimits()
) -> DataFrame:
    """Count terms per `source`, keeping those in at least `min_docs` documents of their `lang`.

    `count` and `n_docs` are the term frequency and document frequency within the language and
    source. `total` and `n_sources` are the term's frequency and source count across the language.
    Terms are maximal sequences of ASCII letters and non-ASCII characters, with A to Z lowercased.
    Each language and source in the input also gets an empty-term row holding its document count.

    A null `text`, `lang` or `source` is treated as an empty string. Texts are never truncated,
    duplicate rows count as separate documents, and other columns are ignored.
    """
    n_shards = shuffle_partitions(docs.sparkSession)
    sanitized = docs.select(
        *(sanitize_text(name).alias(name) for name in ("lang", "source", "text"))
    )
    spilled = map_batches_to_rows(
        sanitized,
        partial(_build_inverted_runs, limits=limits, n_shards=n_shards),
        PAGE_SCHEMA,
    )
    pages, metrics = checkpoint_with_metrics(spilled, n_runs="count_if(is_first)")

    n_runs = metrics["n_runs"] // n_shards
    while n_runs > limits.fan_in:
        n_runs = -(-n_runs // limits.fan_in)
        pages = map_batches_to_rows(
            _partition_for_merge(pages, n_runs),
            partial(_merge_to_pages, limits=limits),
            PAGE_SCHEMA,
        )
    final_merge = partial(_merge_to_frequencies, limits=limits, min_docs=min_docs)
    return map_texts(_partition_for_merge(pages, 1), final_merge, FREQUENCY_SCHEMA)


def _partition_for_merge(pages: DataFrame, n_runs: int) -> DataFrame:
    """Partition pages by shard and output run, and sort each partition into merge order."""
    n_partitions = shuffle_partitions(pages.sparkSession)
    reassigned = pages.withColumn("run", pmod(xxhash64("run"), lit(n_runs)))
    partition_id = ((col("shard") + col("run")) % n_partitions).cast("int")
    repartitioned = reassigned.repartitionById(n_partitions, partition_id)
    return repartitioned.sortWithinPartitions("shard", "run", "first_key")


def _build_inverted_runs(batches: Batches, limits: IndexLimits, n_shards: int) -> Rows:
    first_run_id = TaskContext.get().partitionId() << 32
    for run_id, run in enumerate(
        _sorted_runs(batches, limits.block_bytes), first_run_id
    ):
        hashes = map(crc32, run["key"].to_numpy(zero_copy_only=False))
        shard_ids = np.fromiter(hashes, np.int64, len(run)) % n_shards
        order = np.argsort(shard_ids, kind="stable")
        shards, shard_starts = np.unique(shard_ids[order], return_index=True)
        for shard, entry_indices in zip(
            shards.tolist(), np.split(order, shard_starts[1:]), strict=True
        ):
            yield from _page_rows(shard, run_id, [run.take(entry_indices)], limits)


def _sorted_runs(batches: Batches, block_bytes: int) -> Iterator[pa.RecordBatch]:
    block = PostingsBlock()
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], min(BATCH_BYTES, block_bytes)):
            block.add(batch[row_slice])
            if block.n_bytes >= block_bytes:
                run, block = block.sorted_run(), PostingsBlock()
                yield run
    if block.n_bytes:
        yield block.sorted_run()


def _page_rows(
    shard: int, run_id: int, run: Iterable[pa.RecordBatch], limits: IndexLimits
) -> Rows:
    pages = (
        page for entries in run for page in paginate_run(entries, limits.page_postings)
    )
    for page_index, page in enumerate(pages):
        metadata = {"shard": shard, "run": run_id, "is_first": page_index == 0}
        yield metadata | {
            "first_key": page["key"][0].as_py(),
            "page": serialize_page(page),
        }


def _merged(
    batches: Batches, limits: IndexLimits
) -> Iterator[tuple[int, int, Batches]]:
    for (shard, run_id), rows in groupby(
        iter_rows(batches), itemgetter("shard", "run")
    ):
        pages = (deserialize_page(row["page"]) for row in rows)
        yield shard, run_id, merge_runs(pages, PAGES_PER_BATCH * limits.page_postings)


def _merge_to_pages(batches: Batches, limits: IndexLimits) -> Rows:
    for shard, run_id, run in _merged(batches, limits):
        yield from _page_rows(shard, run_id, run, limits)


def _merge_to_frequencies(
    batches: Batches, limits: IndexLimits, min_docs: int
) -> Batches:
    for entries in (entries for *_, run in _merged(batches, limits) for entries in run):
        entry_indices = entries["postings"].value_parent_indices().to_numpy()
        entry_starts = entries["postings"].offsets.to_numpy()[:-1]
        sources, counts, n_docs = entries["postings"].flatten().flatten()
        key_parts = pc.split_pattern(
            entries["key"].cast(pa.string()), "\0", max_splits=1
        )
        terms = pc.list_element(key_parts, 0)
        langs = pc.list_element(key_parts, 1)
        meets_min_docs = np.add.reduceat(n_docs.to_numpy(), entry_starts) >= min_docs
        selected = np.flatnonzero(
            (meets_min_docs | (pc.binary_length(terms).to_numpy() == 0))[entry_indices]
        )
        yield pa.record_batch(
            {
                "lang": langs.take(entry_indices[selected]),
                "term": terms.take(entry_indices[selected]),
                "source": sources.take(selected),
                "count": counts.take(selected),
                "n_docs": n_docs.take(selected),
                "total": np.add.reduceat(counts.to_numpy(), entry_starts)[
                    entry_indices[selected]
                ],
                "n_sources": entries["postings"]
                .value_lengths()
                .take(entry_indices[selected]),
            }
        )
