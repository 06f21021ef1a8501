"""Overlap criteria, and the spaced-seed masks that guarantee no false negatives.

A seed is the hash of the words at a mask's `#` positions. A set of masks is lossless if, for every
allowed combination of substitutions in a window, some placement of a mask avoids all of them.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

# The word positions in a window or text that a hash covers, in ascending order.
Positions = tuple[int, ...]


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as `window` aligned words with at most `max_substitutions` mismatches.

    A benchmark item shorter than the window must match over its full length, with proportionally
    fewer substitutions: by default, one for 7 or more words and none otherwise. Increase
    `min_item_words` to avoid false positives from very short items that occur by chance.
    """

    window: int = 13
    max_substitutions: int = 2
    min_item_words: int = 1
    masks: tuple[str, ...] = ("#######", "###.#..###", "##..###.#.#")

    def __post_init__(self) -> None:
        if not 0 <= self.max_substitutions < self.window or self.min_item_words < 1:
            raise ValueError(
                "need 0 <= max_substitutions < window, and min_item_words >= 1"
            )
        if not all(mask.startswith("#") and mask.endswith("#") for mask in self.masks):
            raise ValueError("a mask must begin and end with #")
        if (mismatches := self._missed(_places(self.masks), self.window)) is not None:
            raise ValueError(
                f"the masks miss a window whose words {mismatches} are replaced"
            )

    def allowed(self, width: int) -> int:
        """Return the maximum number of substitutions for a window of `width` words."""
        return self.max_substitutions * width // self.window

    def masks_for(self, width: int) -> list[Positions]:
        """Return lossless masks for `width`: the configured set or the highest-weight fallback."""
        fallbacks = [("#" * n,) for n in range(1, width + 1)]
        fallbacks += [(f"{'#' * n}.{'#' * n}",) for n in range(1, (width + 1) // 2)]
        candidates = [
            self.masks,
            *sorted(fallbacks, key=lambda masks: -masks[0].count("#")),
        ]
        selected = next(
            c for c in map(_places, candidates) if self._missed(c, width) is None
        )
        return [mask for mask in selected if mask[-1] < width]

    def placements(self, width: int) -> list[Positions]:
        """Return the lossless masks shifted to every offset that fits in the window."""
        return _shifted_masks(self.masks_for(width), width)

    def full_masks(self, width: int) -> list[Positions]:
        """Return all masks that skip `allowed(width)` positions, so equal seeds imply a match."""
        return list(combinations(range(width), width - self.allowed(width)))

    def _missed(self, masks: list[Positions], width: int) -> Positions | None:
        placements = list(map(set, _shifted_masks(masks, width)))
        for mismatches in combinations(range(width), self.allowed(width)):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                return mismatches
        return None


def _places(masks: tuple[str, ...]) -> list[Positions]:
    return [
        tuple(pos for pos, char in enumerate(mask) if char == "#") for mask in masks
    ]


def _shifted_masks(masks: list[Positions], width: int) -> list[Positions]:
    mask_shifts = ((mask, shift) for mask in masks for shift in range(width - mask[-1]))
    return [tuple(shift + pos for pos in mask) for mask, shift in mask_shifts]
