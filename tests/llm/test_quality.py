import random
import re
import textwrap

from sparseatoms.llm.quality import clean_lines
from tests.llm.plain import expected_line_violations, measures
from tests.llm.support import (
    documents,
    collect_sorted,
    make_prose,
    with_conflicting_columns,
)
from tests.support import frames


def test_quality_metrics_match_reference(spark):
    rng = random.Random(0)
    fragments = [
        "a ",
        "a ",
        "b ",
        "b\n",
        "\r\n",
        "\v\f",
        "é\xa0",
        "#<",
        *"\n\t😀\x00\x85",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(200)]
    texts += [
        None,
        "",
        " \n ",
        "a a a a a",
        "a a a a a a",
        make_prose(0, 60_000),
        "to be " * 30_000,
    ]
    for text, row in zip(
        texts, collect_sorted(clean_lines(documents(spark, texts))), strict=True
    ):
        assert measures(text or "").items() <= row.items()
        assert not (row["base_failed"] and row["kept"])


def test_each_rule_removes_only_matching_lines(spark):
    # Synthetic web page lines mapped to the rule expected to remove them, if any.
    lines = {
        "Home | News | Sport | Contact.": "navigation",
        make_prose(1, 150): None,
        "Back to top": "navigation",
        "": None,
        "This site uses cookies.": "boilerplate",
        "© 2020 Example Ltd.": "boilerplate",
        "a caption without an end": "punctuation",
        "BUY!! NOW!! CHEAP!!": "punctuation",
        "win$$$ big### today***.": "punctuation",
        "She said: “It costs $5!” 12": None,
        "これは文です。": None,
    }
    (row,) = collect_sorted(clean_lines(documents(spark, ["\n".join(lines)])))
    expected = [(line_no, rule) for line_no, rule in enumerate(lines.values()) if rule]
    assert [tuple(line.values()) for line in row["removed_lines"]] == expected
    assert row["clean_text"] == "\n".join(
        line for line, rule in lines.items() if not rule
    )
    assert row["kept"]


def test_keeps_wrapped_prose_and_scripts_without_terminal_punctuation(spark):
    wrapped = (
        "\n\n".join(textwrap.fill(make_prose(k, 70), width) for k in range(3))
        for width in (50, 72)
    )
    # Synthetic Thai sentences.
    thai = " ".join(
        f"วันที่{day}อากาศดีมากและเราไปเดินเล่นที่สวนสาธารณะ" for day in range(12)
    )
    texts = [*wrapped, thai]
    rows = collect_sorted(clean_lines(documents(spark, texts)))
    assert [(row["kept"], row["clean_text"]) for row in rows] == [
        (True, text) for text in texts
    ]


def test_filtering_matches_line_by_line_reference(spark):
    rng = random.Random(0)
    boilerplate = [
        "",
        " ",
        "Home | News | Art",
        "Read more",
        "We use cookies.",
        "A!! B!!",
        "$$ a.",
    ]

    def make_line(seed: float) -> str:
        unterminated = make_prose(seed, rng.choice([2, 9, 9, 9, 30]))[:-1]
        return rng.choice(
            [rng.choice(boilerplate), unterminated, unterminated, f"{unterminated}."]
        )

    docs = [
        [make_line(rng.random()) for _ in range(rng.randint(1, 9))] for _ in range(300)
    ]
    rows = collect_sorted(clean_lines(documents(spark, map("\n".join, docs))))
    for lines, row in zip(docs, rows, strict=True):
        violations = {
            line_no: rule
            for line_no, rule in enumerate(expected_line_violations(lines))
            if rule
        }
        assert (
            dict(tuple(removed.values()) for removed in row["removed_lines"])
            == violations
        )
        removed_chars = sum(len(lines[k]) for k in violations)
        total_chars = sum(map(len, filter(str.split, lines)))
        assert row["kept"] == (
            not row["base_failed"] and removed_chars <= 0.4 * total_chars
        )
    assert 50 < sum(row["kept"] for row in rows) < 250


def test_rejects_document_exceeding_removed_text_threshold(spark):
    menu = make_prose(2, 30).replace(" ", " | ")
    rows = collect_sorted(
        clean_lines(
            documents(spark, [f"{make_prose(1, n)}\n{menu}" for n in (20, 200)])
        )
    )
    assert [(row["base_failed"], row["kept"]) for row in rows] == [
        (False, False),
        (False, True),
    ]


def test_handles_edge_case_inputs(spark):
    docs = with_conflicting_columns(
        documents(spark, [make_prose(1, 20)]), "KEPT", "n_words", "line", "words"
    )
    rows = collect_sorted(clean_lines(docs.union(docs)))
    actual = [(row["kept"], row["n_words"], row["odd.name"]) for row in rows]
    assert actual == [(True, 20, "other")] * 2
    assert clean_lines(documents(spark, [])).isEmpty()


def test_filter_plan_has_no_python_udf_shuffle_or_recomputation(spark, sample_tables):
    filtered = clean_lines(
        spark.read.parquet(f"{sample_tables}/documents.parquet")
    ).where("kept")
    plan = frames.get_executed_plan(filtered)
    assert (
        not re.search("Python|Arrow|Exchange", plan)
        and plan.count("array_join(filter(") == 1
    )
