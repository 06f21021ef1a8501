"""Single-pass selection of the top r entries of a long vector, and the sum of their payloads.

Based on Munro and Paterson (1980). If every partition is a random sample of the vector, the cutoff
lies within a few standard errors of the same quantile in each one. A partition therefore keeps only
a band of O(sqrt(n)) candidates around that quantile, aggregating the entries above it and
discarding those below. Bands are narrowed again as they merge, and the final bounds verify that the
cutoff is among the candidates. This fails only for an unrepresentative sample or many ties.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np

from sparseatoms.plans.selection import Cutoff, SelectionRequest, compute_local_cutoff

# A band's half-width is this many standard errors plus a fixed margin of entries.
STANDARD_ERRORS = 6
MARGIN_ENTRIES = 4


class Band(NamedTuple):
    """The `ids`, `values` and `loads` of entries between `floor` and `ceiling`, out of `length`.

    `loads` holds each entry's payload: the row it adds to the sum if selected. `n_above` entries
    are at or above `ceiling`, and their payloads sum to `total`. The rest are at or below `floor`.
    """

    length: np.ndarray
    n_above: np.ndarray
    floor: np.ndarray
    ceiling: np.ndarray
    total: np.ndarray
    ids: np.ndarray
    values: np.ndarray
    loads: np.ndarray

    @classmethod
    def empty(cls, payload_size: int) -> Band:
        entries = np.zeros(0, np.int64), np.zeros(0), np.zeros((0, payload_size))
        return cls(
            *map(np.array, (0, 0, -math.inf, math.inf)),
            np.zeros(payload_size),
            *entries,
        )

    @classmethod
    def of(
        cls,
        ids: np.ndarray,
        values: np.ndarray,
        share: float,
        sum_payloads: Callable[[np.ndarray], np.ndarray],
        get_payloads: Callable[[np.ndarray], np.ndarray],
    ) -> Band:
        """Build a partition's band for selecting about `share` of it. Callbacks take indices."""
        above, within, below = _partition_by_band(values, len(values), 0, share)
        bounds = values[below].max(initial=-math.inf), values[above].min(
            initial=math.inf
        )
        scalars = map(np.array, (len(values), len(above), *bounds))
        return cls(
            *scalars,
            sum_payloads(above),
            ids[within],
            values[within],
            get_payloads(within),
        )

    def merged(self, other: Band, share: float) -> Band:
        ids, values, payloads = map(
            np.concatenate, zip(self[-3:], other[-3:], strict=True)
        )
        length = self.length + other.length
        n_above = self.n_above + other.n_above
        above, within, below = _partition_by_band(values, length, n_above, share)
        return Band(
            length,
            n_above + len(above),
            values[below].max(initial=max(self.floor, other.floor)),
            values[above].min(initial=min(self.ceiling, other.ceiling)),
            self.total + other.total + payloads[above].sum(axis=0),
            *(array[within] for array in (ids, values, payloads)),
        )

    def narrowed(self, request: SelectionRequest) -> Band:
        """Narrow a full vector's band to the ties at its cutoff, preserving the selection."""
        if (selection := self.selected(request)) is None:
            return self._replace(
                ids=self.ids[:0], values=self.values[:0], loads=self.loads[:0]
            )
        above = self.values > selection[0].high
        tied = (self.values >= selection[0].low) & ~above
        total = self.total + self.loads[above].sum(axis=0)
        scalars = self.length, self.n_above + above.sum(), self.floor, self.ceiling
        return Band(*scalars, total, *(array[tied] for array in self[-3:]))

    def selected(self, request: SelectionRequest) -> tuple[Cutoff, np.ndarray] | None:
        """Return the global cutoff and selected payload sum, or None if they cannot be verified."""
        remaining = request._replace(r=request.r - int(self.n_above))
        if not 1 <= remaining.r <= len(self.ids):
            return None
        cutoff = compute_local_cutoff(self.values, self.ids, remaining)
        if cutoff.low <= self.floor or cutoff.high >= self.ceiling:
            return None
        return cutoff, self.total + self.loads[cutoff.keeps(self.values, self.ids)].sum(
            axis=0
        )


def unpack_bands(arrays: Sequence[np.ndarray]) -> list[Band]:
    """Rebuild bands from a flat sequence of their fields."""
    return [Band(*fields) for fields in batched(arrays, len(Band._fields))]


def max_band_size(length: int, share: float) -> int:
    """Return the maximum number of entries in the band for a vector of the given length."""
    half_width = (
        STANDARD_ERRORS * math.sqrt(length * share * (1 - share)) + MARGIN_ENTRIES
    )
    return 2 * math.ceil(half_width)


def _partition_by_band(
    values: np.ndarray, length: int, n_above: int, share: float
) -> list[np.ndarray]:
    """Return the indices of the values above, within and below the band."""
    center = round(share * length) - n_above
    half_width = max_band_size(length, share) // 2
    splits = np.maximum([center - half_width, center + half_width], 0)
    return np.split(np.argpartition(-values, splits[splits < len(values)]), splits)
