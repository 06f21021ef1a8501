"""Count the subsets that each text shares with at least one other text.

This is the only shuffle with a key for every few words of the corpus, so keys are packed into
arrays, one per bucket and input chunk, instead of rows. A key duplicated within a chunk is already
known to be shared. Its first occurrence goes to the key's bucket and the rest are spread across
buckets, so hot keys do not cause skew.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from sparseatoms.llm.batches import BATCH_BYTES, slice_by_bytes, map_texts
from sparseatoms.llm.similarity.segments import Segments
from sparseatoms.llm.similarity.shingles import Similarity
from sparseatoms.plans.arrow import Batches
from sparseatoms.plans.limits import shuffle_partitions

# Keys that a task buffers before emitting a chunk, and corpus shingles per bucket.
KEYS_PER_CHUNK = 1 << 20
SHINGLES_PER_BUCKET = 1 << 22


def count_shared_subsets(
    texts: DataFrame, n_shingles: int, similarity: Similarity
) -> DataFrame:
    """Count shared subsets (`n_shared`) per `doc_id` and `band`, omitting zero counts.

    `n_shingles` is the total shingle count of `texts`.
    """
    n_partitions = shuffle_partitions(texts.sparkSession)
    n_buckets = n_partitions * (1 + n_shingles // (n_partitions * SHINGLES_PER_BUCKET))
    id_type = texts.schema["doc_id"].dataType.simpleString()

    def pack_keys(batches: Batches) -> Batches:
        return map(
            partial(_pack_by_bucket, n_buckets=n_buckets),
            _iter_key_chunks(batches, similarity),
        )

    array_fields = f"doc_id array<{id_type}>, band array<tinyint>, key array<bigint>, twin array<boolean>"
    # Sort the input so that a retried task assigns its keys to the same buckets.
    sorted_texts = texts.select("doc_id", "text").sortWithinPartitions("doc_id")
    packed_keys = map_texts(sorted_texts, pack_keys, f"bucket bigint, {array_fields}")
    partition_id = (col("bucket") % n_partitions).cast("int")
    shuffled = packed_keys.repartitionById(
        n_partitions, partition_id
    ).sortWithinPartitions("bucket")
    shared = map_texts(shuffled, _find_shared_keys, f"doc_id {id_type}, band tinyint")
    return shared.groupBy("doc_id", "band").agg(count("*").alias("n_shared"))


def _iter_key_chunks(
    batches: Batches, similarity: Similarity
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], BATCH_BYTES):
            segments = Segments(batch["text"][row_slice], similarity)
            text_indices, columns = segments.rows(np.flatnonzero(segments.size))
            ids = batch["doc_id"][row_slice].take(text_indices)
            bands = columns["band"].astype(np.int8)
            buffer.append(
                pa.record_batch({"doc_id": ids, "band": bands, "key": columns["key"]})
            )
            if sum(map(len, buffer)) >= KEYS_PER_CHUNK:
                yield pa.concat_batches(buffer)
                buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def _pack_by_bucket(chunk: pa.RecordBatch, n_buckets: int) -> pa.RecordBatch:
    keys = chunk["key"].to_numpy()
    has_duplicate, is_repeat = _flag_duplicate_keys(keys)
    bucket_ids = (keys + is_repeat * np.arange(len(keys))) % n_buckets
    chunk = chunk.append_column("twin", pa.array(has_duplicate)).take(
        np.argsort(bucket_ids, kind="stable")
    )
    buckets, sizes = np.unique(bucket_ids, return_counts=True)
    offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
    arrays = {
        name: pa.ListArray.from_arrays(offsets, chunk[name])
        for name in chunk.schema.names
    }
    return pa.record_batch({"bucket": buckets} | arrays)


def _find_shared_keys(batches: Batches) -> Batches:
    """Yield `doc_id` and `band` for each occurrence of a shared key, one bucket at a time."""
    for _, bucket_batches in groupby(
        _split_by_bucket(batches), key=lambda batch: batch["bucket"][0].as_py()
    ):
        arrays = pa.Table.from_batches(bucket_batches).drop_columns("bucket")
        bucket = pa.table(
            {name: pc.list_flatten(arrays[name]) for name in arrays.column_names}
        )
        is_shared = (
            _flag_duplicate_keys(bucket["key"].to_numpy())[0]
            | bucket["twin"].to_numpy()
        )
        yield from bucket.select(["doc_id", "band"]).filter(is_shared).to_batches()


def _split_by_bucket(batches: Batches) -> Batches:
    for batch in batches:
        bucket_starts = np.flatnonzero(np.diff(batch["bucket"].to_numpy(), prepend=-1))
        yield from (
            batch[start:end] for start, end in pairwise([*bucket_starts, len(batch)])
        )


def _flag_duplicate_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks of duplicate keys: all occurrences, and all but the first."""
    order = np.argsort(keys)
    pair_starts = np.flatnonzero(np.diff(keys[order]) == 0)
    has_duplicate = np.zeros(len(keys), bool)
    has_duplicate[order[pair_starts]] = has_duplicate[order[pair_starts + 1]] = True
    duplicate_indices = np.flatnonzero(has_duplicate)
    is_repeat = has_duplicate.copy()
    is_repeat[
        duplicate_indices[np.unique(keys[duplicate_indices], return_index=True)[1]]
    ] = False
    return has_duplicate, is_repeat
