import random
from bisect import bisect_right
from collections import Counter
from itertools import accumulate, batched, count

import pytest

from sparseatoms.llm.mixing import (
    mix_sources,
    extract_mixed_texts,
    assign_cyclic_weights,
    compute_word_counts,
)
from sparseatoms.plans.arrow import report_table
from tests.llm.support import collect_sorted, with_conflicting_columns
from tests.support.compare import assert_same_rows
from tests.support.losses import losing_executors
from tests.support.plans import MANY_PARTITIONS, NO_BROADCASTS

SIZES_SCHEMA = "doc_id bigint, source string, size bigint"
BLOCK_TOKENS = 16


def make_weights(spark, weights):
    return report_table(spark, weights, "source string, weight double")


@pytest.fixture(scope="module")
def sizes(spark):
    rng = random.Random(0)
    sources = ["big"] * 400 + ["mid"] * 150 + [None] * 100 + ["tiny"] * 3
    rows = [(k, source, rng.randrange(60)) for k, source in enumerate(sources)]
    return report_table(spark, [*rows, (-1, "big", 3_000)], SIZES_SCHEMA)


def run_mix(sizes, **options):
    weights = make_weights(
        sizes.sparkSession, [("big", 1), ("mid", 2), (None, 1), ("tiny", 5)]
    )
    return mix_sources(sizes, weights, block_tokens=BLOCK_TOKENS, **options)


@pytest.fixture(scope="module")
def mix(sizes):
    return run_mix(sizes)


def test_source_token_counts_match_capped_targets(sizes, mix):
    docs = mix.documents.toPandas().merge(sizes.fillna("null").toPandas())
    totals = docs.groupby("source").agg(
        {"size": "sum", "target": "first", "taken": "sum"}
    )
    cap = 3 * totals["size"]["tiny"]
    remaining = totals["size"].sum() - cap
    expected = {
        "big": remaining / 4,
        "mid": remaining / 2,
        "null": remaining / 4,
        "tiny": cap,
    }
    assert totals["target"].to_dict() == pytest.approx(expected)
    assert totals["taken"].to_dict() == pytest.approx(expected, abs=0.5)
    epochs = (docs["taken"] / docs["size"]).groupby(docs["source"])
    assert epochs.max().max() == 3 and all(epochs.max() - epochs.min() <= 1)


def test_mix_matches_sequential_interleaving_under_executor_loss(spark, sizes):
    doc_epochs = sizes.selectExpr("*", "explode(sequence(0, 2)) AS epoch")
    shuffled = doc_epochs.selectExpr(
        "epoch", "xxhash64(0, epoch, doc_id)", "doc_id", "source", "size"
    )
    streams = {source: [] for source in ("big", "mid", "tiny", None)}
    for epoch, _, doc_id, source, size in sorted(shuffled.collect()):
        streams[source] += [(doc_id, epoch, token) for token in range(size)]
    remaining = sum(map(len, streams.values())) / 3 - len(streams["tiny"])
    targets = {
        "big": remaining / 4,
        "mid": remaining / 2,
        "tiny": len(streams["tiny"]),
        None: remaining / 4,
    }
    blocks = [
        list(batched(streams[s][: int(targets[s] + 0.5)], BLOCK_TOKENS))
        for s in streams
    ]

    boundaries = list(accumulate(map(len, blocks)))
    slots = count()
    expected = []
    while any(blocks):
        slot = next(slots)
        if pending := blocks[
            bisect_right(boundaries, slot * (5**0.5 - 1) / 2 % 1 * boundaries[-1])
        ]:
            block = pending.pop(0)
            doc_keys = [token[:2] for token in block]
            for doc_key, n_tokens in Counter(doc_keys).items():
                expected.append(
                    (
                        slot,
                        doc_keys.index(doc_key),
                        *block[doc_keys.index(doc_key)],
                        n_tokens,
                    )
                )
    with losing_executors(spark):
        assert_same_rows(run_mix(sizes).pieces, expected)


def test_blocks_have_fixed_size_and_sources_interleave_proportionally(sizes, mix):
    pieces = mix.pieces.toPandas().merge(sizes.fillna("null").toPandas())
    pieces = pieces.sort_values(["slot", "position"])
    end_offsets = pieces.groupby("slot")["n_tokens"].cumsum()
    assert all(end_offsets - pieces["n_tokens"] == pieces["position"])
    assert all(pieces["first_token"] + pieces["n_tokens"] <= pieces["size"])
    blocks = pieces.groupby(["slot", "source"], as_index=False)["n_tokens"].sum()
    assert blocks["slot"].is_unique and sum(blocks["n_tokens"] != BLOCK_TOKENS) <= 4
    for source in blocks["source"].unique():
        source_mask = blocks["source"] == source
        assert (source_mask - source_mask.mean()).cumsum().abs().max() < 4


def test_mix_depends_on_seed_but_not_physical_plan(configure, sizes, mix):
    configure(MANY_PARTITIONS | NO_BROADCASTS)
    assert_same_rows(run_mix(sizes.repartition(5)).pieces, mix.pieces.toArrow())
    assert collect_sorted(run_mix(sizes, seed=1).documents) != collect_sorted(
        mix.documents
    )


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    docs = report_table(
        spark, [[name] for name in ("é", None, "a", "Z", "", "a")], "source string"
    )
    expected = [("", 5), ("Z", 2), ("a", 1), ("é", 5), (None, 2)]
    assert_same_rows(assign_cyclic_weights(docs, (5, 2, 1)), expected)


def test_redistributes_excess_and_handles_edge_case_rows(spark):
    rows = [(0, "a", 1), (0, "a", 1), (1, "b", 12), (1, "b", 2), (2, "c", 77)]
    rows += [(3, "unweighted", 10), (4, "c", None), (5, "empty", -3), (None, "c", 50)]
    sizes = with_conflicting_columns(
        report_table(spark, rows, SIZES_SCHEMA), "key", "target", "weight"
    )
    weights = make_weights(
        spark, [("a", 5), ("b", 1), ("b", 1), ("c", 1), ("empty", 9), ("c", None)]
    )
    actual = mix_sources(sizes, weights).documents.select("doc_id", "taken")
    assert_same_rows(actual, [(0, 3), (1, 36), (2, 61), (3, 0), (4, 0), (5, 0)])


def test_empty_input_returns_empty_mix(spark):
    sizes = report_table(spark, [], SIZES_SCHEMA)
    mix = mix_sources(sizes, assign_cyclic_weights(sizes, [1]))
    assert mix.documents.isEmpty() and mix.pieces.isEmpty()


def test_concatenated_pieces_reconstruct_document_text(spark):
    texts = {0: " one two\n\nthree\tfour five ", 1: "six", 2: None, 3: " "}
    docs = report_table(spark, texts.items(), "doc_id bigint, text string")
    docs = with_conflicting_columns(docs, "source", "slot", "pieces")
    mix = mix_sources(
        compute_word_counts(docs), assign_cyclic_weights(docs, [1]), block_tokens=2
    )
    pieces = extract_mixed_texts(docs, mix).toPandas().sort_values("first_token")
    assert pieces.groupby("doc_id")["text"].sum().to_dict() == {
        0: texts[0],
        1: texts[1],
    }
