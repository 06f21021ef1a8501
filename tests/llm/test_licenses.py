import random
import re

import pytest

from sparseatoms.llm.licenses import BASE_PHRASES, RULES, Rule, scan_licenses
from tests.llm.plain import expected_base_findings
from tests.llm.support import (
    documents,
    collect_sorted,
    make_prose,
    with_conflicting_columns,
)
from tests.support import frames

# Synthetic license notices mapped to their expected labels.
NOTICES = {
    "Released under the MIT License.": "mit",
    "License: MIT": "mit",
    "SPDX-License-Identifier: BSD-3-Clause": "bsd-3-clause",
    "Licensed under CC BY-NC-SA 4.0.": "cc-by,cc-by-nc-sa-4.0",
    "See https://creativecommons.org/licenses/by-nd/3.0/": "cc-by-nd-3.0",
    "under the GNU Lesser General Public License": "lgpl",
    "GNU Affero General Public License v3": "agpl-3.0",
    "It is GPLv2 or later; the fonts are OFL 1.1.": "gpl-2.0-or-later,ofl-1.1",
    "the GNU General Public License as published by\n * the Free Software Foundation; either"
    " version 2 of the License, or\n * (at your option) any later version": "gpl,gpl-2.0-or-later",
    "Alle Rechte vorbehalten.": "all-rights-reserved",
    "The Apache tribe took artistic license; sie kam mit Freude; a permit licenses cc bypass.": "",
}


def generate_matching_text(pattern: list, rng: random.Random) -> str:
    """Generate a random string that matches a parsed regular expression."""
    fragments = []
    for opcode, value in pattern:
        match opcode.name:
            case "LITERAL":
                fragments.append(chr(value))
            case "IN":
                fragments.append(generate_matching_text([rng.choice(value)], rng))
            case "BRANCH":
                fragments.append(generate_matching_text(rng.choice(value[1]), rng))
            case "MAX_REPEAT":
                fragments.append(
                    generate_matching_text(value[2], rng) * rng.randint(*value[:2])
                )
    return "".join(fragments)


def test_base_phrase_detection_matches_reference(spark):
    rng = random.Random(0)
    fragments = [
        *BASE_PHRASES,
        "CC",
        "By",
        "MIT",
        "License",
        "mİt",
        "7:",
        *" \n_-.  é\xa0😀",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(300)]
    texts += [None, "", "...", f"{make_prose(0, 60_000)} MIT license", "cc by " * 5_000]
    for text, row in zip(
        texts, collect_sorted(scan_licenses(documents(spark, texts))), strict=True
    ):
        assert expected_base_findings(text or "").items() <= row.items()
        assert set(row["base_labels"].split(",")) - {""} <= set(
            row["labels"].split(",")
        )
        assert 0 < row["score"] <= 1 if row["labels"] else row["score"] == 0


def test_assigns_most_specific_labels_to_notices(spark):
    rows = collect_sorted(scan_licenses(documents(spark, NOTICES)))
    assert {row["text"]: row["labels"] for row in rows} == NOTICES


def test_every_rule_matches_and_passes_its_keyword_prefilter(spark):
    assert len(RULES) > 300
    rng, examples = random.Random(0), []
    for rule in RULES:
        for _ in range(40):
            example = generate_matching_text(re._parser.parse(rule.pattern), rng)
            assert set(example.split()) & set(rule.keywords), (rule, example)
        examples.append(example)
    for example, row in zip(
        examples, collect_sorted(scan_licenses(documents(spark, examples)))
    ):
        (detection,) = row["detections"]
        assert (detection["first_word"], detection["last_word"]) == (
            0,
            example.count(" "),
        ), example


@pytest.mark.parametrize(
    ("patterns", "expected"),
    [
        pytest.param(
            ["b", "a b c", "c"], ["a b c"], id="the longer beats what it contains"
        ),
        pytest.param(
            ["b c", "a b", "d"], ["b c", "d"], id="priority decides an overlap"
        ),
        pytest.param(
            ["(?:a b)", "a b"], ["(?:a b)"], id="priority decides equal spans"
        ),
        pytest.param(
            ["b", "c", "d", "e", "a b c d e f"], ["a b c d e f"], id="far containment"
        ),
    ],
)
def test_overlapping_detections(spark, patterns, expected):
    rules = [Rule(pattern, ("a",), pattern, 0.5) for pattern in patterns]
    (row,) = collect_sorted(scan_licenses(documents(spark, ["a b c d e f"]), rules))
    assert [detection["label"] for detection in row["detections"]] == expected


def brute_force_detections(words: list[str], patterns: list[str]) -> list[tuple]:
    """Drop contained matches by pairwise comparison, then resolve adjacent overlaps by priority."""
    spans = sorted(
        (match.start(), -match.end(), rank)
        for rank, pattern in enumerate(patterns)
        for match in re.finditer(pattern.replace(" ", ""), "".join(words))
    )
    maximal_spans = [
        span
        for i, span in enumerate(spans)
        if not any(other[1] <= span[1] for other in spans[:i])
    ]
    return [
        (start, -neg_end - 1, patterns[rank])
        for i, (start, neg_end, rank) in enumerate(maximal_spans)
        if not any(
            other[2] < rank and max(start, other[0]) < -max(neg_end, other[1])
            for other in maximal_spans[max(i - 1, 0) : i + 2]
        )
    ]


def test_overlap_suppression_matches_brute_force(spark):
    rng = random.Random(0)
    patterns = [" ".join(rng.choices("abc", k=rng.randint(1, 4))) for _ in range(12)]
    rules = [Rule(pattern, (pattern[0],), pattern, 0.5) for pattern in patterns]
    texts = [rng.choices("abcd", k=rng.randrange(60)) for _ in range(200)]
    rows = collect_sorted(scan_licenses(documents(spark, map(" ".join, texts)), rules))
    for words, row in zip(texts, rows, strict=True):
        actual = [tuple(detection.values())[:3] for detection in row["detections"]]
        assert actual == brute_force_detections(words, patterns)


def test_handles_edge_case_inputs(spark):
    docs = with_conflicting_columns(
        documents(spark, ["mit license"]), "labels", "Score", "label"
    )
    rows = collect_sorted(scan_licenses(docs.union(docs)))
    assert [(row["labels"], row["label"]) for row in rows] == [("mit", "other")] * 2
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_scan_plan_has_no_python_udf_or_shuffle(spark, sample_tables):
    scanned = scan_licenses(spark.read.parquet(f"{sample_tables}/documents.parquet"))
    assert not re.search("EvalPython|Arrow|Exchange", frames.get_executed_plan(scanned))
