"""Deterministic uniform random numbers in [0, 1), computed from an index.

Values do not depend on partitioning or on other rows, so task retries produce the same results.
"""

from __future__ import annotations

from functools import cache
from typing import NamedTuple

from sparseatoms.functions.arrays import array_literal

HASH_DIGITS = 13

# Linear congruential generator (LCG) parameters from the java.util.Random documentation.
JAVA_MULTIPLIER = 0x5DEECE66D
JAVA_INCREMENT = 11
JAVA_STATE_BITS = 48

MODULUS = 1 << JAVA_STATE_BITS
HALF_BITS = JAVA_STATE_BITS // 2
HALF_MASK = (1 << HALF_BITS) - 1


def hash_uniform(seed: int | str, atom: int | str, idx: str) -> str:
    """Scale the leading 52 bits of the MD5 hash of `seed:atom:idx` to [0, 1)."""
    hex_digits = f"left(md5(concat_ws(':', {seed}, {atom}, {idx})), {HASH_DIGITS})"
    return f"(bigint(conv({hex_digits}, 16, 10)) / {16**HASH_DIGITS}D)"


class LcgJump(NamedTuple):
    """Jump-ahead coefficients that advance Java's LCG any number of steps in a single update."""

    multiplier: int
    increment: int

    @classmethod
    def of(cls, n_steps: int) -> LcgJump:
        power = pow(JAVA_MULTIPLIER, n_steps, (JAVA_MULTIPLIER - 1) * MODULUS)
        geometric_sum = (power - 1) // (JAVA_MULTIPLIER - 1)
        return cls(power % MODULUS, JAVA_INCREMENT * geometric_sum % MODULUS)


def java_seed_state(seed: int) -> str:
    return f"{(seed ^ JAVA_MULTIPLIER) % MODULUS}L"


def java_advance(state: str, n_steps: int) -> str:
    """Advance the LCG state by a fixed number of steps."""
    multiplier, increment = LcgJump.of(n_steps)
    return _lcg_step(state, f"{multiplier}L", f"{increment}L")


def java_advance_by_byte(state: str, n_steps: str, byte: int) -> str:
    """Advance the state by the steps encoded in one byte of `n_steps` (0 is least significant)."""
    byte_value = f"int(shiftright({n_steps}, {8 * byte}) & 255)"
    multipliers, increments = _jump_tables(byte)
    return _lcg_step(
        state, f"{multipliers}[{byte_value}]", f"{increments}[{byte_value}]"
    )


def java_double(first_state: str, second_state: str) -> str:
    """Combine two consecutive LCG states into a double, matching Java's `nextDouble`."""
    bits = (
        f"shiftleft(shiftright({first_state}, 22), 27) + shiftright({second_state}, 21)"
    )
    return f"(({bits}) / {2**53}D)"


def _lcg_step(state: str, multiplier: str, increment: str) -> str:
    """Compute `(multiplier * state + increment) % 2**48` in halves to avoid BIGINT overflow."""
    (state_high, state_low), (factor_high, factor_low) = (
        (f"shiftright({operand}, {HALF_BITS})", f"({operand} & {HALF_MASK})")
        for operand in (state, multiplier)
    )
    cross_terms = (
        f"({state_high} * {factor_low} + {state_low} * {factor_high}) & {HALF_MASK}"
    )
    total = f"shiftleft({cross_terms}, {HALF_BITS}) + {state_low} * {factor_low} + {increment}"
    return f"(({total}) & {MODULUS - 1})"


@cache
def _jump_tables(byte: int) -> list[str]:
    jumps = [LcgJump.of(byte_value << 8 * byte) for byte_value in range(256)]
    return [array_literal(table, "bigint") for table in zip(*jumps, strict=True)]
