import random
import re
from collections import defaultdict
from itertools import combinations

import pytest

from sparseatoms.llm.decontamination import (
    OverlapRule,
    find_overlaps,
    flag_contaminated,
    remove_contaminated,
)
from sparseatoms.llm.decontamination.index import BenchmarkIndex
from sparseatoms.plans.arrow import report_table
from tests.llm.support import (
    documents,
    collect_sorted,
    make_prose,
    with_conflicting_columns,
    words,
)
from tests.support.compare import assert_same_rows
from tests.support.plans import MANY_PARTITIONS, NO_BROADCASTS

# These questions are synthetic test data.
CHINESE = "下列哪一座城市位于长江的入海口附近？"
THAI = "แม่น้ำสายใดยาวที่สุดในประเทศไทย"
PROMPT = make_prose("prompt", 22)


def make_benchmark(spark, texts):
    return documents(spark, texts).withColumnRenamed("doc_id", "item_id")


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[一-鿿]|[^\W_一-鿿]+", (text or "").lower())


def matching_windows(text: list[str], item: list[str], rule: OverlapRule):
    """Compare all text and item windows, yielding each match's offset and text positions."""
    width = min(len(item), rule.window)
    for text_start in range(len(text) - width + 1) if item else ():
        for item_start in range(len(item) - width + 1):
            n_substitutions = sum(
                text[text_start + k] != item[item_start + k] for k in range(width)
            )
            if n_substitutions / width <= rule.max_substitutions / rule.window:
                yield text_start - item_start, range(text_start, text_start + width)


def brute_force_contamination(
    texts: list, items: list, rule: OverlapRule = OverlapRule()
):
    overlaps, flags = [], []
    for doc_id, text in enumerate(map(words_of, texts)):
        matched_positions = defaultdict(set)
        for item_id, item in enumerate(map(words_of, items)):
            for offset, positions in matching_windows(text, item, rule):
                matched_positions[item_id, offset].update(positions)
        for (item_id, offset), positions in matched_positions.items():
            overlaps.append(
                (
                    doc_id,
                    item_id,
                    min(positions),
                    max(positions),
                    min(positions) - offset,
                )
            )
        n_words = len(set().union(*matched_positions.values()))
        flags.append(
            (
                doc_id,
                bool(matched_positions),
                min(matched_positions, default=[None])[0],
                n_words,
            )
        )
    return overlaps, flags


def make_edited_copies(items: list, n_copies: int) -> list[str]:
    rng, texts = random.Random(0), []
    for copy_index in range(n_copies):
        item_words = words_of(rng.choice(items))[rng.choice([0, 0, 2]) :]
        substitution_rate = rng.choice([0, 0.1, 0.2])
        edited = [
            "changed" if rng.random() < substitution_rate else word.upper()
            for word in item_words
        ]
        padding = words(f"around {copy_index}", rng.choice([0, 5]))
        texts.append(rng.choice([" ", ",\n", " “"]).join([*padding, *edited, *padding]))
    return texts


@pytest.mark.parametrize(
    ("settings", "rule"),
    [
        ({}, OverlapRule()),
        (MANY_PARTITIONS | NO_BROADCASTS, OverlapRule()),
        ({}, OverlapRule(window=9, max_substitutions=3, masks=("##",))),
    ],
    ids=["small", "large", "other rule"],
)
def test_overlaps_and_flags_match_brute_force(spark, configure, settings, rule):
    configure(settings)
    items = [make_prose(n, n) for n in (*range(1, 15), 30, 30)] + [
        "la " * 15,
        CHINESE,
        "?",
        "",
        None,
    ]
    items += [
        f"{make_prose('start', 11)} {make_prose(k + 50, k % 5)} {make_prose('end', 9)}"
        for k in range(9)
    ]
    items += [f"{make_prose('stem', 6)} {make_prose(k + 70, 2)}" for k in range(7)]
    texts = [None, "", "la " * 20, *items, *make_edited_copies(items, 150)]
    expected_overlaps, expected_flags = brute_force_contamination(texts, items, rule)
    docs = documents(spark, texts)
    benchmark = make_benchmark(spark, items)
    assert_same_rows(find_overlaps(docs, benchmark, rule), expected_overlaps)
    assert_same_rows(flag_contaminated(docs, benchmark, rule), expected_flags)


def test_matches_only_within_substitution_limit_at_any_position(spark):
    max_substitutions = {13: 2, 12: 1, 10: 1, 7: 1, 6: 0, 1: 0}
    items = {size: words(size, size) for size in max_substitutions}
    texts = []
    expected = []
    for size, item in items.items():
        for n_substitutions in (max_substitutions[size], max_substitutions[size] + 1):
            for positions in combinations(range(size), n_substitutions):
                texts.append(
                    " ".join(
                        "x" if i in positions else word for i, word in enumerate(item)
                    )
                )
                expected.append(n_substitutions == max_substitutions[size])
    benchmark = make_benchmark(spark, map(" ".join, items.values()))
    flags = flag_contaminated(documents(spark, texts), benchmark)
    assert [row["contaminated"] for row in collect_sorted(flags)] == expected


def test_scripts_without_spaces_are_compared_by_character(spark):
    texts = [
        f"问题{CHINESE[:-1]}答案",
        CHINESE.replace("长", "珠"),
        f"คำถาม{THAI}คำตอบ",
    ]
    texts += ["长江是中国最长的河流。", "แม่น้ำโขงไหลผ่านหลายประเทศ"]
    flags = flag_contaminated(
        documents(spark, texts), make_benchmark(spark, [CHINESE, THAI])
    )
    assert [row["first_item"] for row in collect_sorted(flags)] == [0, 0, 1, None, None]


def test_ignores_items_below_min_item_words(spark):
    docs = documents(spark, ["yes", "a b c"])
    benchmark = make_benchmark(spark, ["Yes", "a b c"])
    clean_docs = remove_contaminated(docs, benchmark, OverlapRule(min_item_words=3))
    assert_same_rows(clean_docs, [(0, "yes")])


def test_join_size_scales_linearly_with_shared_prompt(spark):
    def count_joined_rows(n: int) -> int:
        docs = documents(
            spark, [f"{PROMPT} {make_prose(('doc', k), 12)}" for k in range(n)]
        )
        items = make_benchmark(
            spark, [f"{PROMPT} {make_prose(('item', k), 12, 'bb')}" for k in range(n)]
        )
        index = BenchmarkIndex.of(items, OverlapRule())
        return index.hits(
            docs.withColumnRenamed("doc_id", "doc"), index.classes
        ).count()

    small_count = count_joined_rows(500)
    large_count = count_joined_rows(2_000)
    n_matching_windows = 12
    n_keys = len(OverlapRule().placements(13))
    assert (
        large_count <= 4.1 * small_count
        and small_count <= 500 * n_matching_windows * n_keys
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss a window"):
        OverlapRule(masks=("#######",))


def test_detects_overlap_at_end_of_long_document(spark):
    docs = documents(spark, [f"{make_prose(0, 300_000)} {make_prose(1, 20)}"])
    flags = flag_contaminated(
        docs, make_benchmark(spark, [make_prose(2, 20_000, "bb"), make_prose(1, 20)])
    )
    assert_same_rows(flags, [(0, True, 1, 20)])


def test_rows_with_null_ids_are_checked_independently(spark):
    leaked_text = make_prose(1, 20)
    clean_text = make_prose(2, 20)
    rows = [(None, leaked_text), (None, clean_text), (None, None)]
    docs = report_table(spark, rows, "doc_id int, text string")
    benchmark = report_table(
        spark, [(None, leaked_text)], "item_id string, text string"
    )
    expected = [(None, True, None, 20), *[(None, False, None, 0)] * 2]
    assert_same_rows(flag_contaminated(docs, benchmark), expected)
    assert_same_rows(
        remove_contaminated(docs, benchmark), [(None, clean_text), (None, None)]
    )


def test_handles_duplicates_conflicting_columns_and_empty_input(spark):
    docs = with_conflicting_columns(
        documents(spark, [make_prose(1, 20), None]), "item_id", "key", "doc", "row"
    )
    benchmark = with_conflicting_columns(
        make_benchmark(spark, [make_prose(1, 20)]), "doc_id"
    )
    clean_docs = remove_contaminated(docs.union(docs), benchmark.union(benchmark))
    assert clean_docs.columns == docs.columns and [
        row["doc_id"] for row in collect_sorted(clean_docs)
    ] == [1, 1]
    assert remove_contaminated(docs, make_benchmark(spark, [])).count() == 2
    assert flag_contaminated(documents(spark, []), benchmark).isEmpty()
