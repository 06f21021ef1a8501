"""Line-level quality filtering: remove non-prose lines, then check how much text was lost.

All logic uses built-in row-level expressions, so there is no shuffle and no skew.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    array_repeat,
    col,
    flatten,
    get,
    greatest,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
    zip_with,
)

from sparseatoms.llm.columns import (
    WORD_PATTERN,
    count_matches,
    let,
    extract_matches,
    sanitize_text,
    record,
    total,
    expand_struct,
)

SYMBOL_PATTERN = r"[#*$%&|<>]"

# Latin punctuation ends a sentence only before whitespace or the end of the line; terminators in
# other scripts match anywhere. Thai and Lao have none, so a clause-length run of letters counts.
SENTENCE_END_PATTERN = r"""[.!?…]["'”’»)\]]*+(?!\S)|[。！？؟۔।።։។။།]"""
UNPUNCTUATED_SENTENCE_PATTERN = r"[\u0E01-\u0EDF]{25}"
REPEATED_PUNCTUATION_PATTERN = r"[!?]{2,}"
MENU_SEPARATOR_PATTERN = r"[|•·›→]|\s[>/]\s"

# Lines that contain only a link or button label.
MENU_LABEL_PATTERN = (
    r"(?i)^\W*+(?:home|menu|search|next|previous|back to top|skip to (?:main )?content|read more"
    r"|learn more|click here|(?:log|sign) ?(?:in|out|up)|contact us|about us|share|print)\W*$"
)

# Common website boilerplate, such as cookie banners and legal notices.
BOILERPLATE_PATTERN = (
    r"(?i)\b(?:uses? cookies|accept (?:all )?cookies|(?:cookie|privacy) policy|lorem ipsum"
    r"|terms of (?:use|service)|enable javascript|javascript is (?:disabled|required)"
    r"|our newsletter|follow us on|share this (?:page|post|article)|copyright (?:\(c\) )?\d{4})\b"
    r"|©"
)

# Placeholder rule for a line with no sentence terminator, resolved using the lines that follow.
UNFINISHED = "unfinished"


@dataclass(frozen=True)
class QualityRules:
    """Line-level and document-level quality thresholds.

    A line needs no sentence terminator if it is part of a hard-wrapped paragraph: consecutive lines
    with lengths within `wrapped_chars`, followed by a line that has a terminator and does not
    exceed the upper bound.
    """

    max_symbols_per_word: float = 0.5
    max_piled_marks_per_word: float = 0.25
    min_words_per_menu_item: int = 5
    max_notice_chars: int = 200
    wrapped_chars: tuple[int, int] = (35, 132)

    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20
    max_lost_share: float = 0.4


def clean_lines(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add the cleaned `text`, quality metrics for the original, and filter flags to every row.

    - `n_words`, `word_chars`: counts of tokens split on ASCII whitespace, and of their code points.
    - `n_symbols`: number of characters matching `SYMBOL_PATTERN`.
    - `n_dup_lines`: number of non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: number of words covered by a repeated n-gram of `repeat_window` words.
    - `base_failed`: whether the text has too few words or too many repeated words.
    - `clean_text`: the lines that pass every rule, unchanged. Blank lines are preserved.
    - `removed_lines`: the zero-based `line_number` and the `rule` of each removed line.
    - `lost_share`: the fraction of characters in non-blank lines that was removed.
    - `kept`: whether the text passes the base checks and has lost at most `max_lost_share`.

    Null text is treated as empty, so it is not kept. Texts are never truncated. Every input row
    produces one output row, including duplicates. Existing columns with these names are replaced.
    """
    text = sanitize_text("text")
    lines = transform(
        split(text, "\n"), lambda line, idx: _classify_line(line, idx, rules)
    )
    parsed = record(
        text=text,
        words=extract_matches(text, WORD_PATTERN),
        lines=let(lines, lambda classified: _accept_wrapped_lines(classified, rules)),
    )
    metrics_df = expand_struct(
        docs, let(parsed, lambda doc: _compute_quality_metrics(doc, rules))
    )
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    is_kept = ~base_failed & (col("lost_share") <= rules.max_lost_share)
    return metrics_df.withColumns({"base_failed": base_failed, "kept": is_kept})


def _classify_line(line: Column, line_number: Column, rules: QualityRules) -> Column:
    def exceeds_ratio(pattern: str, max_per_word: float) -> Column:
        # Few lines match more than once, so most can skip the word count.
        return let(
            count_matches(line, pattern),
            lambda count: (count > 1)
            & (count > max_per_word * count_matches(line, WORD_PATTERN)),
        )

    is_menu = line.rlike(MENU_LABEL_PATTERN) | exceeds_ratio(
        MENU_SEPARATOR_PATTERN, 1 / rules.min_words_per_menu_item
    )
    is_boilerplate = (F.length(line) <= rules.max_notice_chars) & line.rlike(
        BOILERPLATE_PATTERN
    )
    has_excess_punctuation = exceeds_ratio(
        REPEATED_PUNCTUATION_PATTERN, rules.max_piled_marks_per_word
    )
    rule = (
        when(~line.rlike(WORD_PATTERN), None)
        .when(is_menu, "navigation")
        .when(is_boilerplate, "boilerplate")
        .when(
            has_excess_punctuation
            | exceeds_ratio(SYMBOL_PATTERN, rules.max_symbols_per_word),
            "punctuation",
        )
        .when(
            ~line.rlike(SENTENCE_END_PATTERN)
            & ~line.rlike(UNPUNCTUATED_SENTENCE_PATTERN),
            UNFINISHED,
        )
    )
    return record(line_number=line_number, rule=rule, text=line)


def _accept_wrapped_lines(lines: Column, rules: QualityRules) -> Column:
    """Accept the `UNFINISHED` lines that belong to a hard-wrapped paragraph and reject the rest.

    Each line is encoded as one character, so a single regex can find all paragraphs.
    """
    min_chars, max_chars = rules.wrapped_chars

    def encode_line(line: Column) -> Column:
        length = F.length(line["text"])
        rule = line["rule"]
        can_wrap = (rule == UNFINISHED) & length.between(min_chars, max_chars)
        ends_paragraph = (
            rule.isNull() & (length <= max_chars) & line["text"].rlike(WORD_PATTERN)
        )
        return when(can_wrap, "w").when(ends_paragraph, "e").otherwise("-")

    def resolve_rule(line: Column, is_wrapped: Column) -> Column:
        resolved_rule = when(
            line["rule"] == UNFINISHED, when(~is_wrapped, "punctuation")
        )
        return line.withField("rule", resolved_rule.otherwise(line["rule"]))

    runs = extract_matches(array_join(transform(lines, encode_line), ""), "w*+[e-]|w++")
    wrapped_flags = transform(
        runs, lambda run: array_repeat(run.endswith("e"), F.length(run))
    )
    has_unfinished = array_contains(lines["rule"], UNFINISHED)
    return when(
        has_unfinished, zip_with(lines, flatten(wrapped_flags), resolve_rule)
    ).otherwise(lines)


def _compute_quality_metrics(doc: Column, rules: QualityRules) -> Column:
    text = doc["text"]
    words = doc["words"]
    lines = doc["lines"]
    non_blank = F.filter(lines["text"], lambda line: line.rlike(WORD_PATTERN))
    passed = F.filter(lines, lambda line: line["rule"].isNull())
    removed = F.filter(lines, lambda line: line["rule"].isNotNull())
    return record(
        n_words=size(words).cast("bigint"),
        word_chars=F.length(array_join(words, "")).cast("bigint"),
        n_symbols=count_matches(text, SYMBOL_PATTERN),
        n_dup_lines=let(non_blank, _count_duplicates).cast("bigint"),
        n_repeat_words=_count_repeated_ngram_words(words, rules.repeat_window).cast(
            "bigint"
        ),
        clean_text=array_join(passed["text"], "\n"),
        removed_lines=transform(removed, lambda line: line.dropFields("text")),
        lost_share=_count_chars(removed["text"])
        / greatest(_count_chars(non_blank), lit(1)),
    )


def _count_chars(texts: Column) -> Column:
    return total(transform(texts, F.length))


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _count_repeated_ngram_words(words: Column, ngram_size: int) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    Sorting makes duplicate n-grams adjacent. Most texts have no duplicates and skip the sort.
    """

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, idx: Column) -> Column:
            return entry["window"].isin(
                *(get(sorted_ngrams, idx + offset)["window"] for offset in (-1, 1))
            )

        starts = F.filter(sorted_ngrams, is_duplicate)["start"]
        positions = transform(
            starts, lambda start: sequence(start, start + ngram_size - 1)
        )
        return size(array_distinct(flatten(positions)))

    def count_repeated_words(ngrams: Column) -> Column:
        indexed = transform(
            ngrams, lambda ngram, start: record(window=ngram, start=start)
        )
        return when(
            _count_duplicates(ngrams) > 0, let(sort_array(indexed), count_covered_words)
        ).otherwise(0)

    ngram_pattern = rf"(?=(\S++(?: \S++){{{ngram_size - 1}}}))\S++"
    return let(
        regexp_extract_all(array_join(words, " "), lit(rf"\G{ngram_pattern} ?")),
        count_repeated_words,
    )
