import textwrap

import pytest

import corpus_pipeline
from sparseatoms.plans.arrow import report_table
from tests.llm.support import (
    SYLLABLES,
    collect_sorted,
    make_prose,
    with_conflicting_columns,
)
from tests.support.losses import losing_executors

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LEAKED_TEXT = make_prose("leak", 20)

# Synthetic documents. Each one with doc_id >= 100 should be dropped by one of the stages.
CLEAN_ROWS = [
    (k, make_prose(k, 80, lang), lang, [None, "web"][k % 2], 0)
    for k, lang in enumerate([*SYLLABLES] * 6)
]
EDGE_CASE_TEXTS = {
    50: f"Home | News | Contact\n{make_prose('cleaned', 80)}",
    51: textwrap.fill(make_prose("wrapped", 80), 72),
    100: None,
    101: "buy now " * 50,
    110: " ".join(map(str, range(40))) + ".",
    111: "Αυτό το κείμενο είναι γραμμένο σε μια γλώσσα που καμία ετικέτα δεν διδάσκει εδώ.",
    120: CLEAN_ROWS[0][1],
    121: f"{CLEAN_ROWS[1][1]} Two more.",
    130: f"{make_prose('before', 40)}\n{LEAKED_TEXT}",
}
ROWS = CLEAN_ROWS + [
    (doc_id, text, None, None, None) for doc_id, text in EDGE_CASE_TEXTS.items()
]
DROPPED_IDS = [{100, 101}, {110, 111}, {120, 121}, {130}]


@pytest.fixture
def tables_dir(spark, tmp_path) -> str:
    benchmark = report_table(spark, [(0, LEAKED_TEXT)], "item_id bigint, text string")
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_drops_only_expected_documents(spark, tables_dir):
    docs = report_table(spark, [*ROWS, CLEAN_ROWS[5]], DOCUMENTS_SCHEMA)
    remaining_ids = {row[0] for row in ROWS}
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, DROPPED_IDS, strict=False
    ):
        result = stage(
            spark, with_conflicting_columns(docs, "kept", "score", "size"), tables_dir
        )
        docs, remaining_ids = (
            spark.createDataFrame(result.toArrow()),
            remaining_ids - dropped_ids,
        )
        assert docs.columns == corpus_pipeline.DOCUMENT_COLUMNS
        assert [row["doc_id"] for row in collect_sorted(docs)] == sorted(
            [*remaining_ids, 5]
        )
    cleaned = docs.where("doc_id = 50").first()
    assert (cleaned.text, cleaned.n_chars) == (
        make_prose("cleaned", 80),
        len(make_prose("cleaned", 80)),
    )

    mix = corpus_pipeline.mix_to_weights(
        spark, with_conflicting_columns(docs, "slot"), tables_dir
    )
    pieces = mix.toPandas()
    assert all(pieces["text"].str.split().str.len() == pieces["n_tokens"])
    shares = pieces.fillna("none").groupby("source")["n_tokens"].sum() / (
        80 * len(remaining_ids)
    )
    assert shares.to_dict() == pytest.approx({"web": 5 / 7, "none": 2 / 7}, abs=0.001)


def test_pipeline_processes_long_texts_in_full_under_executor_loss(spark, tables_dir):
    long_text = make_prose("long", 60_000)
    contaminated_text = f"{make_prose('leaking', 60_000)} {LEAKED_TEXT}"
    extra_texts = {
        52: long_text,
        122: f"{long_text} And more.",
        131: contaminated_text,
        None: make_prose("no id", 80),
    }
    rows = [
        *ROWS,
        CLEAN_ROWS[5],
        *((doc_id, text, None, "web", 0) for doc_id, text in extra_texts.items()),
    ]
    single_source_docs = report_table(spark, rows, DOCUMENTS_SCHEMA).fillna(
        {"source": "web"}
    )
    with_conflicting_columns(single_source_docs, "kept", "slot").write.parquet(
        f"{tables_dir}/documents.parquet"
    )
    with losing_executors(spark):
        pieces = corpus_pipeline.run(spark, tables_dir).toPandas()
    texts = (
        pieces.sort_values(["slot", "position"]).groupby("doc_id")["text"].agg("".join)
    )
    expected = {doc_id: text for doc_id, text, *_ in rows if doc_id in range(100)}
    assert texts.to_dict() == expected | {50: make_prose("cleaned", 80)}


def test_empty_corpus_returns_empty_mix(spark, tables_dir):
    report_table(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        f"{tables_dir}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, tables_dir).isEmpty()
