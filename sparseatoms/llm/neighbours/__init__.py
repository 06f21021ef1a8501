"""Approximate nearest neighbour search by inner product, using balanced posting lists."""

from sparseatoms.llm.neighbours.index import (
    IndexSettings,
    VectorIndex,
    add_vectors,
    build_index,
)
from sparseatoms.llm.neighbours.search import nearest_neighbours, search_index
from sparseatoms.llm.neighbours.storage import load_index, save_index
from sparseatoms.llm.neighbours.tuning import Tuning, tune_ratio

__all__ = [
    "IndexSettings",
    "Tuning",
    "VectorIndex",
    "add_vectors",
    "build_index",
    "load_index",
    "nearest_neighbours",
    "save_index",
    "search_index",
    "tune_ratio",
]
