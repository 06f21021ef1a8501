"""SQL expressions for arrays of doubles."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence


def array_literal(values: Sequence, element_type: str) -> str:
    """Build a numeric or boolean array literal that is a single plan node regardless of length."""
    return f"from_json('{json.dumps(list(values))}', 'array<{element_type}>')"


def double_array(elements: Iterable[str] = ()) -> str:
    """Build an array that is typed as `ARRAY<DOUBLE>` even when empty."""
    return f"CAST(array({', '.join(elements)}) AS ARRAY<DOUBLE>)"


def dot(left: str, right: str) -> str:
    return f"aggregate(zip_with({left}, {right}, (x, y) -> x * y), 0D, (total, x) -> total + x)"


def squared_norm(values: str) -> str:
    return f"aggregate({values}, 0D, (total, x) -> total + x * x)"


def standardize(values: str) -> str:
    """Normalize an array to zero mean and unit norm. A constant array becomes all nulls.

    Subtracting the first element avoids precision loss from a large common offset and ensures
    that a constant array centers to exactly 0.
    """
    return _with_bindings(
        "transform(_centered, x -> try_divide(x, _norm))",
        _vals=values,
        _first="get(_vals, 0)",
        _mean="try_divide(aggregate(_vals, 0D, (total, x) -> total + (x - _first)), size(_vals))",
        _centered="transform(_vals, x -> x - _first - _mean)",
        _norm=f"sqrt({squared_norm('_centered')})",
    )


def _with_bindings(expr: str, **bindings: str) -> str:
    """Bind named subexpressions in order, so each is evaluated once rather than per element."""
    for name, value in reversed(bindings.items()):
        expr = f"transform(array({value}), {name} -> {expr})[0]"
    return expr
