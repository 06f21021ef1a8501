"""Randomly initialized atoms as DataFrames, for inspection or comparison with other programs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from sparseatoms.functions.arrays import array_literal
from sparseatoms.operators.generate import random_vector, with_java_draws
from sparseatoms.operators.vectors import normalize_centered, normalize_raw
from sparseatoms.plans.ordering import key_positions

NORMALIZERS = {"centered": normalize_centered, "raw": normalize_raw}


def init_atom(
    index: DataFrame,
    seed: int,
    atoms: Sequence[int] = (0,),
    rng: str = "md5",
    norm: str = "centered",
) -> DataFrame:
    """Generate a uniform `draw` and its normalized `value` for each `atom` and `idx` of `index`.

    With `rng="java"`, atoms consume consecutive blocks of one `java.util.Random` sequence,
    each in `idx` order.
    """
    atom_ids = array_literal(atoms, "int")
    if rng == "md5":
        draws = random_vector(
            index.selectExpr(f"explode({atom_ids}) AS atom", "idx"), seed, "atom"
        )
    elif rng == "java":
        positions, length, _ = key_positions(index, "idx", "place")
        draws = (
            with_java_draws(
                positions, seed, "place", length, [atom * length for atom in atoms]
            )
            .selectExpr("idx", "posexplode(draws) AS (turn, value)")
            .selectExpr(f"{atom_ids}[turn] AS atom", "idx", "value")
        )
    else:
        raise ValueError(f"rng must be 'md5' or 'java', not {rng!r}")
    return NORMALIZERS[norm](
        draws.selectExpr("atom", "idx", "value AS draw", "value"), ["atom"]
    )
