"""Task-level indexing: invert texts into sorted runs and merge those runs.

An entry represents a term in a language. Its `key` is the term and language joined by a null byte.
Its `postings` have one element per `source`, holding the term frequency `count` and the document
frequency `n_docs`. A run is a sequence of entries sorted by key and split into pages.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush, heapreplace
from itertools import chain, count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sparseatoms.llm.words import Words

# Memory overhead per key in a block's dictionary, excluding the key's own bytes.
KEY_BYTES = 120


def is_term_part(character: str) -> bool:
    """Return whether the character is an ASCII letter or any non-ASCII character."""
    return character.isalpha() or not character.isascii()


class PostingsBlock:
    """In-memory postings for the documents added since the last spill, with a local dictionary.

    The empty term is indexed once per document so that documents without terms are still counted.
    """

    def __init__(self) -> None:
        self.n_bytes = 0
        self._slots: dict[bytes, int] = defaultdict(count().__next__)
        self._sources: dict[str, int] = defaultdict(count().__next__)
        self._postings: list[np.ndarray] = []

    def add(self, docs: pa.RecordBatch) -> None:
        """Index a batch of documents. `lang`, `source` and `text` must be non-null."""
        words = Words.of(pc.ascii_lower(docs["text"]), is_term_part)
        doc_ids = np.arange(len(docs))
        empty_terms = pa.repeat(pa.scalar(b"", pa.large_binary()), len(docs))
        terms = pa.concat_arrays([words.spellings(), empty_terms]).dictionary_encode()
        token_doc_ids = np.append(np.repeat(doc_ids, words.counts), doc_ids)
        term_doc_pairs, counts = np.unique(
            _dictionary_indices(terms) * len(docs) + token_doc_ids, return_counts=True
        )
        term_indices, doc_indices = np.divmod(term_doc_pairs, len(docs))

        langs = docs["lang"].cast(pa.large_binary()).dictionary_encode()
        entries, entry_indices = np.unique(
            term_indices * len(docs) + _dictionary_indices(langs)[doc_indices],
            return_inverse=True,
        )
        keys = pc.binary_join_element_wise(
            terms.dictionary.take(entries // len(docs)),
            langs.dictionary.take(entries % len(docs)),
            pa.scalar(b"\0", pa.large_binary()),
        )
        n_existing_keys = len(self._slots)
        key_ids = _numbers(self._slots, keys)
        source_ids = _numbers(self._sources, docs["source"])
        postings = _aggregate_postings(
            np.stack(
                [
                    key_ids[entry_indices],
                    source_ids[doc_indices],
                    counts,
                    np.ones_like(counts),
                ]
            )
        )
        self._postings.append(postings)
        new_key_sizes = pc.binary_length(keys).to_numpy()[key_ids >= n_existing_keys]
        self.n_bytes += postings.nbytes + int((new_key_sizes + KEY_BYTES).sum())

    def sorted_run(self) -> pa.RecordBatch:
        keys = pa.array(self._slots, pa.large_binary())
        order = pc.sort_indices(keys).to_numpy()
        postings = np.hstack(self._postings)
        postings[0] = np.argsort(order)[postings[0]]
        return _entries(
            keys.take(order), pa.array(self._sources, pa.string()), postings
        )


def merge_runs(
    pages: Iterable[pa.RecordBatch], batch_postings: int
) -> Iterator[pa.RecordBatch]:
    """Merge several sorted runs into one. `pages` must be sorted by first key.

    A page is pushed onto the heap only when the merge reaches it, so at most one page per run is
    open. Each output batch is built from about `batch_postings` input postings.
    """
    heap: list[list] = []
    cursors: list[_Cursor] = []
    keys, last_key, n_postings = [], None, 0
    for page_index, page in enumerate(chain(pages, [None])):
        first_key = None if page is None else page["key"][0].as_py()
        while heap and (first_key is None or heap[0][0] < first_key):
            key, _, size, cursor = head = heap[0]
            if key != last_key:
                if n_postings >= batch_postings:
                    yield _collect_entries(keys, cursors)
                    keys = []
                    n_postings = 0
                    cursors = [item[-1] for item in heap]
                keys.append(last_key := key)
            cursor.slots.append(len(keys) - 1)
            n_postings += size
            head[0], head[2] = next(cursor.ahead, (None, None))
            if head[0] is None:
                heappop(heap)
            else:
                heapreplace(heap, head)
        if page is not None:
            cursors.append(cursor := _Cursor(page))
            key, size = next(cursor.ahead)
            heappush(heap, [key, page_index, size, cursor])
    if keys:
        yield _collect_entries(keys, cursors)


def paginate_run(run: pa.RecordBatch, page_postings: int) -> Iterator[pa.RecordBatch]:
    """Split a run at entry boundaries into pages of about `page_postings` postings each."""
    page_ids = np.cumsum(run["postings"].value_lengths().to_numpy()) // page_postings
    boundaries = [*np.flatnonzero(np.diff(page_ids, prepend=-1)).tolist(), len(run)]
    return (run[start:end] for start, end in pairwise(boundaries))


def serialize_page(page: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    options.use_threads = False
    with pa.ipc.new_stream(sink, page.schema, options=options) as writer:
        writer.write_batch(page)
    return sink.getvalue().to_pybytes()


def deserialize_page(page: bytes) -> pa.RecordBatch:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(page, options=options).read_next_batch()


class _Cursor:
    """A cursor over an open page. `slots` holds the output key index of each consumed entry."""

    def __init__(self, page: pa.RecordBatch):
        self._postings = page["postings"]
        sizes = self._postings.value_lengths().to_numpy().tolist()
        self.ahead = zip(page["key"].to_numpy(zero_copy_only=False), sizes, strict=True)
        self.slots: list[int] = []

    def take_passed(self) -> tuple[np.ndarray, pa.StructArray]:
        """Return the output key indices and postings of entries consumed since the last call."""
        key_ids, self.slots = np.array(self.slots, np.int64), []
        consumed, self._postings = (
            self._postings[: len(key_ids)],
            self._postings[len(key_ids) :],
        )
        return (
            np.repeat(key_ids, consumed.value_lengths().to_numpy()),
            consumed.flatten(),
        )


def _collect_entries(keys: list[bytes], cursors: list[_Cursor]) -> pa.RecordBatch:
    key_ids, consumed = zip(
        *(cursor.take_passed() for cursor in cursors if cursor.slots), strict=True
    )
    source_names, counts, n_docs = pa.concat_arrays(consumed).flatten()
    sources = source_names.dictionary_encode()
    postings = np.stack(
        [np.concatenate(key_ids), _dictionary_indices(sources), counts, n_docs]
    )
    return _entries(pa.array(keys, pa.large_binary()), sources.dictionary, postings)


def _entries(keys: pa.Array, sources: pa.Array, postings: np.ndarray) -> pa.RecordBatch:
    key_ids, source_ids, counts, n_docs = _aggregate_postings(postings)
    structs = pa.StructArray.from_arrays(
        [sources.take(source_ids), counts, n_docs], ["source", "count", "n_docs"]
    )
    offsets = np.searchsorted(key_ids, np.arange(len(keys) + 1)).astype(np.int32)
    return pa.record_batch(
        {"key": keys, "postings": pa.ListArray.from_arrays(offsets, structs)}
    )


def _aggregate_postings(postings: np.ndarray) -> np.ndarray:
    """Sort and group (key ID, source ID, count, n_docs) columns by both IDs, summing the counts."""
    composite_keys = postings[0] << 32 | postings[1]
    order = np.argsort(composite_keys)
    group_starts = np.flatnonzero(np.diff(composite_keys[order], prepend=-1))
    sums = [np.add.reduceat(counts[order], group_starts) for counts in postings[2:]]
    return np.stack([*(ids[order[group_starts]] for ids in postings[:2]), *sums])


def _numbers(dictionary: dict, values: pa.Array) -> np.ndarray:
    ids = map(dictionary.__getitem__, values.to_numpy(zero_copy_only=False))
    return np.fromiter(ids, np.int64, len(values))


def _dictionary_indices(encoded: pa.DictionaryArray) -> np.ndarray:
    return encoded.indices.to_numpy().astype(np.int64)
