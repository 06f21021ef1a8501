import random

import pyarrow as pa
import pytest

from sparseatoms.llm import token_counts
from sparseatoms.llm.token_counts import (
    TokenCounter,
    PieceCounter,
    count_tokens,
    split_at_token_boundaries,
)
from tests.llm.plain import get_tokenizer_path, count_tokens_unchunked
from tests.llm.support import (
    documents,
    collect_sorted,
    make_prose,
    with_conflicting_columns,
)


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_counts_match_unchunked_tokenization(spark, name):
    rng = random.Random(0)
    pieces = [
        *"    \n\n\t\r\xa0\u3000\x85\x1c\x00\u200b▁\u0301.,'é日😀",
        "'s",
        "the",
        "12",
        "<s>",
    ]
    pieces += ["<|endoftext|>", "<|endof", "Word"]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(30))) for _ in range(4_000)]
    texts += [None, "", " ", make_prose(0, 40_000), "x" * 20_000, " " * 5_000, ""]
    path = get_tokenizer_path(name)
    non_null_texts = [text or "" for text in texts]
    rows = collect_sorted(
        count_tokens(documents(spark, texts), path, limit=9, batch_bytes=20_000)
    )
    assert [row["n_tokens"] for row in rows] == count_tokens_unchunked(
        path, non_null_texts
    )
    assert [row["n_bytes"] for row in rows] == [
        len(text.encode()) for text in non_null_texts
    ]
    assert all(row["over_limit"] == (row["n_tokens"] > 9) for row in rows)


def test_splits_only_at_start_of_whitespace_run():
    pieces, offsets = split_at_token_boundaries(
        pa.array(["a b  c ", "", "d\xa0 e\nf"]), " \n"
    )
    assert pieces.to_pylist() == ["a", " b", "  c ", "d\xa0 e", "\nf"]
    assert offsets.tolist() == [0, 3, 3, 5]


def test_splitting_is_disabled_when_tokens_span_spaces():
    fixed_width_counter = TokenCounter(
        lambda texts: [-(-len(text) // 7) for text in texts], separators=" \n"
    )
    counter = PieceCounter(lambda _: fixed_width_counter, b"")
    assert counter.separators == "" and counter(
        pa.array(["a b c d e"])
    ).to_pylist() == [2]


def test_cache_eviction_does_not_change_counts(monkeypatch):
    monkeypatch.setattr(token_counts, "MEMO_BYTES", 0)
    counter = PieceCounter(
        lambda _: TokenCounter(lambda texts: list(map(len, texts)), " "), b""
    )
    assert [counter(pa.array([text]))[0].as_py() for text in ("a b", "", "a b c")] == [
        3,
        0,
        5,
    ]


def test_handles_edge_case_inputs(spark):
    path = get_tokenizer_path("byte_bpe_50k.json")
    docs = with_conflicting_columns(
        documents(spark, ["Hello world"]), "n_tokens", "over_limit"
    )
    assert [
        row["n_tokens"] for row in collect_sorted(count_tokens(docs.union(docs), path))
    ] == [2, 2]
    assert count_tokens(documents(spark, []), path).isEmpty()
    with pytest.raises(ValueError, match="neither"):
        count_tokens(docs, "vocabulary.txt")
