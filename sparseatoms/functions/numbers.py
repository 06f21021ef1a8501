"""SQL expressions for numeric scalars."""

from __future__ import annotations

import sys


def double_literal(value: float) -> str:
    """Build an exact double literal. Supports infinity and NaN."""
    return f"double('{float(value)!r}')"


def is_finite(value: str) -> str:
    """Build a predicate that is false for null, NaN and infinity. Supports Parquet pushdown."""
    max_double = f"{sys.float_info.max}D"
    return f"({value} IS NOT NULL AND {value} >= -{max_double} AND {value} <= {max_double})"


def top_k_count(length: str, fraction: float) -> str:
    """Compute k for a top-k sparse code: `length * fraction`, rounded half to even, at least 1."""
    return f"greatest(bigint(rint({length} * {double_literal(fraction)})), 1)"


def quantized_sort_key(value: str, scale: str) -> str:
    """Round `value` to a multiple of `scale * 2**-40` for use as a sort key.

    `scale` is the typical magnitude of the vector's entries. Floating-point sums differ in their
    last bits depending on summation order; quantizing makes them sort as ties.
    """
    step = f"({scale} / {2**40}D)"
    return f"coalesce(rint(try_divide({value}, {step})) * {step}, 0D)"
