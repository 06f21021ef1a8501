"""SQL expressions for parsing and formatting numbers.

A *finite number* consists of an optional sign, ASCII digits with at most one decimal point, and an
optional exponent, and must round to a finite double.
"""

from __future__ import annotations

from sparseatoms.functions.numbers import is_finite

# Regex character classes. Java matches explicitly listed characters several times faster than
# ranges.
WHITE_SPACE = " \t\n\v\f\r"
NUMBER_CHARACTERS = "-+.0123456789eE"


def parse_doubles(line: str) -> str:
    """Parse each token in a line to the nearest double, or null if it is not a decimal number.

    Spark's cast also accepts `nan`, `2d` and `0x1p3`, so non-numeric characters are masked first.
    """
    masked = f"regexp_replace(coalesce({line}, ''), '[^{NUMBER_CHARACTERS}{WHITE_SPACE}]', '?')"
    return f"try_cast(array_remove(split({masked}, '[{WHITE_SPACE}]+'), '') AS ARRAY<DOUBLE>)"


def all_finite(values: str) -> str:
    """Check that an array from `parse_doubles` contains no null or infinite values."""
    # arrays_overlap returns null instead of false if an element is null, so compare null-safely.
    return f"(arrays_overlap({values}, array(double('inf'), double('-inf'))) <=> false)"


def first_invalid_position(values: str) -> str:
    """Return the 0-based index of the first non-finite value from `parse_doubles`, or -1."""
    return f"int(array_position(transform({values}, x -> {is_finite('x')}), false) - 1)"


def format_six_decimals(value: str) -> str:
    """Format a number like C's `%.6f`: rounded half to even, with no thousands separators."""
    return f"format_number({value}, '0.000000')"
