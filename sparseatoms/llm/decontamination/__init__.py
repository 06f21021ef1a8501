"""Detect benchmark passages in training text using spaced seeds, tolerating word substitutions."""

from sparseatoms.llm.decontamination.overlaps import (
    find_overlaps,
    flag_contaminated,
    remove_contaminated,
)
from sparseatoms.llm.decontamination.rule import OverlapRule

__all__ = ["OverlapRule", "find_overlaps", "flag_contaminated", "remove_contaminated"]
