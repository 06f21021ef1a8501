"""The license scan: built-in expressions on one row at a time, without a shuffle.

One pass over a text's words finds its keywords, and only the rules of those keywords run. They
run on the words with their numbers, as in `7:mit 8:license`, so that a match tells its own place.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_min,
    arrays_overlap,
    concat,
    concat_ws,
    flatten,
    from_json,
    get,
    greatest,
    least,
    lit,
    log2,
    lower,
    sequence,
    size,
    sort_array,
    split,
    substring_index,
    transform,
    when,
)

from sparseatoms.llm.columns import (
    let,
    extract_matches,
    sanitize_text,
    record,
    expand_struct,
)
from sparseatoms.llm.licenses.rules import BASE_PHRASES, RULES, Rule

# Runs of ASCII digits, ASCII letters and anything beyond ASCII.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# The score of a text that has a base phrase, if no rule gives it a higher one.
BASE_CONFIDENCE = 0.6

RULE_SCHEMA = (
    "label string, keywords array<string>, regex string, confidence double, rank int"
)


def scan_licenses(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    base_phrases: Mapping[str, str] = BASE_PHRASES,
) -> DataFrame:
    """Add to every row the licenses that its `text` names or quotes, whatever the case of A to Z.

    - `n_words`: the text's words, which are numbered from 0.
    - `n_base`, `first_word`, `last_word`, `base_labels`: how often `base_phrases` occur, where the
      first and the last of them start (null without any), and their labels. No rule overrides them.
    - `detections`: `first_word`, `last_word`, `label` and `confidence` of the matches of `rules`.
      A match inside a longer one is suppressed. Of neighbours that then still share words, the
      rule that comes first in `rules` wins.
    - `labels`: those of the base phrases and the detections, sorted and joined by commas.
    - `score`: the highest confidence, or 0 if nothing was found.

    A null text counts as empty. Texts of any length are scanned whole. Every row gives one row,
    repeated or not, and columns with the names above are replaced.
    """
    base = [
        Rule(label, (phrase.split()[0],), phrase, BASE_CONFIDENCE)
        for phrase, label in base_phrases.items()
    ]
    keywords = sorted(
        {keyword for rule in (*base, *rules) for keyword in rule.keywords}
    )

    def find(words: Column) -> Column:
        def gated(present: Column) -> Column:
            numbered = transform(words, lambda word, at: concat_ws(":", at, word))
            return let(
                when(size(present) > 0, array_join(numbered, " ")),
                lambda text: record(
                    n_words=size(words),
                    base=_find_rule_matches(text, present, base),
                    detections=_resolve_overlaps(
                        _find_rule_matches(text, present, rules)
                    ),
                ),
            )

        # Lowering more than A to Z can only let more rules try; they match the words as written.
        lowered = split(lower(array_join(words, " ")), " ")
        return let(
            array_intersect(lowered, _foldable_literal(keywords, "array<string>")),
            gated,
        )

    return expand_struct(
        docs,
        let(
            let(extract_matches(sanitize_text("text"), WORD_PATTERN), find),
            _summarize_matches,
        ),
    )


def _foldable_literal(value: list, schema: str) -> Column:
    """A literal of any size as a single expression, which the optimizer folds."""
    return from_json(lit(json.dumps(value)), schema)


def _find_rule_matches(
    numbered_text: Column, keywords: Column, rules: Sequence[Rule]
) -> Column:
    """The matches of the rules that have one of `keywords`, by start, length and priority."""
    table = [
        {
            "label": rule.label,
            "keywords": rule.keywords,
            "regex": r"(?i)(?<![^ ])\d++:(?:"
            + rule.pattern.replace(" ", r" \d++:")
            + ")(?![^ ])",
            "confidence": rule.confidence,
            "rank": rank,
        }
        for rank, rule in enumerate(rules)
    ]

    def number_of(word: Column) -> Column:
        return substring_index(word, ":", 1).cast("bigint")

    def apply(rule: Column) -> Column:
        def place(match: Column) -> Column:
            last_word = number_of(substring_index(match, " ", -1))
            return record(
                first_word=number_of(match),
                longest_first=-last_word,
                rank=rule["rank"],
                last_word=last_word,
                label=rule["label"],
                confidence=rule["confidence"],
            )

        return transform(extract_matches(numbered_text, rule["regex"]), place)

    candidates = when(
        size(keywords) > 0, _foldable_literal(table, f"array<struct<{RULE_SCHEMA}>>")
    )
    opened = F.filter(
        candidates.otherwise(array()),
        lambda rule: arrays_overlap(rule["keywords"], keywords),
    )
    return sort_array(flatten(transform(opened, apply)))


def _resolve_overlaps(found: Column) -> Column:
    """Suppress matches that lie within an earlier one, then those that a neighbour outranks."""

    def uncontained(ordered: Column) -> Column:
        def beyond(reach: Column) -> Column:
            return F.filter(
                ordered,
                lambda match, at: (at == 0) | (match["last_word"] > get(reach, at - 1)),
            )

        return let(_running_max(ordered["last_word"]), beyond)

    def unbeaten(ordered: Column) -> Column:
        def stands(match: Column, at: Column) -> Column:
            def loses_to(other: Column) -> Column:
                start = greatest(match["first_word"], other["first_word"])
                end = least(match["last_word"], other["last_word"])
                return (
                    other.isNotNull() & (start <= end) & (other["rank"] < match["rank"])
                )

            return ~loses_to(get(ordered, at - 1)) & ~loses_to(get(ordered, at + 1))

        return F.filter(ordered, stands)

    resolved = let(let(found, uncontained), unbeaten)
    return transform(resolved, lambda match: match.dropFields("longest_first", "rank"))


def _running_max(values: Column) -> Column:
    """The maximum up to each element, in n·log(n) steps by doubling the distance looked back."""

    def widen(maxima: Column, power: Column) -> Column:
        distance = F.pow(2, power).cast("int")
        return transform(
            maxima, lambda own, at: greatest(own, get(maxima, at - distance))
        )

    return aggregate(
        sequence(lit(0), log2(size(values) + 1).cast("int")), values, widen
    )


def _summarize_matches(found: Column) -> Column:
    base = found["base"]
    detections = found["detections"]

    def joined(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    confidences = concat(array(lit(0.0)), base["confidence"], detections["confidence"])
    return record(
        n_words=found["n_words"].cast("bigint"),
        n_base=size(base).cast("bigint"),
        first_word=array_min(base["first_word"]),
        last_word=array_max(base["first_word"]),
        base_labels=joined(base["label"]),
        labels=joined(concat(base["label"], detections["label"])),
        score=array_max(confidences),
        detections=detections,
    )
