"""Column expressions shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    inline,
    lit,
    make_valid_utf8,
    regexp_count,
    regexp_extract_all,
    struct,
    transform,
)

# In Java regular expressions, whitespace is the ASCII space, tab, LF, VT, FF and CR.
WORD_PATTERN = r"\S+"


def sanitize_text(text: Column | str) -> Column:
    """Coerce text to valid UTF-8 and replace null with an empty string."""
    return coalesce(make_valid_utf8(text), lit(""))


def extract_matches(text: Column, pattern: Column | str) -> Column:
    """Return all matches of `pattern`, in order."""
    return regexp_extract_all(text, lit(pattern), 0)


def count_matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern)).cast("bigint")


def total(values: Column) -> Column:
    """Sum an array of integers."""
    return aggregate(values, lit(0).cast("bigint"), lambda acc, x: acc + x)


def record(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once per row.

    Spark would otherwise re-evaluate it at every reference, even for each element of an array.
    """
    return transform(array(value), lambda x: body(x))[0]


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Flatten a struct into top-level columns, replacing existing columns with the same names.

    The struct is expanded by a generator, so a downstream filter on a field does not recompute it.
    """
    expanded = inline(array(struct_col))
    return df.drop(*df.select(expanded).columns).select("*", expanded)
