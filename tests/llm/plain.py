"""Naive reference implementations that compute expected test results."""

import os
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sparseatoms.llm import quality
from sparseatoms.llm.licenses import BASE_PHRASES


def measures(text: str) -> dict:
    words = re.findall(r"\S+", text, re.ASCII)
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)
    }
    lines = [line for line in text.split("\n") if re.search(r"\S", line, re.ASCII)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map(text.count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(words) < 10 or 100 * len(repeated) > 20 * len(words),
    }


def expected_base_findings(text: str) -> dict:
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
    )
    matches = [
        (i, label)
        for phrase, label in BASE_PHRASES.items()
        for i in range(len(words))
        if words[i : i + len(phrase.split())] == phrase.split()
    ]
    return {
        "n_words": len(words),
        "n_base": len(matches),
        "first_word": min(matches)[0] if matches else None,
        "last_word": max(matches)[0] if matches else None,
        "base_labels": ",".join(sorted({label for _, label in matches})),
    }


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def count_tokens_unchunked(path: str, texts: list[str]) -> list[int]:
    if path.endswith(".model"):
        return list(map(len, SentencePieceProcessor(model_file=path).encode(texts)))
    tokenizer = Tokenizer.from_file(path)
    return [len(tokenizer.encode(text, add_special_tokens=False)) for text in texts]


def expected_line_violations(lines: list[str]) -> list[str | None]:
    """Return the rule each line violates, or None, evaluating the lines in reverse order."""
    rules, next_is_prose = [], False
    for line in reversed(lines):
        n_words, ends_sentence = len(line.split()), re.search(
            quality.SENTENCE_END_PATTERN, line
        )
        limits = {
            quality.MENU_SEPARATOR_PATTERN: 0.2,
            quality.REPEATED_PUNCTUATION_PATTERN: 0.25,
            quality.SYMBOL_PATTERN: 0.5,
        }
        is_menu, *punct_flags = (
            len(re.findall(p, line)) > max(1, n_words * ratio)
            for p, ratio in limits.items()
        )
        if not n_words:
            rule = None
        elif is_menu or re.search(quality.MENU_LABEL_PATTERN, line):
            rule = "navigation"
        elif len(line) <= 200 and re.search(quality.BOILERPLATE_PATTERN, line):
            rule = "boilerplate"
        else:
            is_prose = ends_sentence or (next_is_prose and 35 <= len(line) <= 132)
            rule = None if is_prose and not any(punct_flags) else "punctuation"
        rules.append(rule)
        next_is_prose = n_words and not rule and len(line) <= 132
    return rules[::-1]


def brute_force_neighbours(
    vectors: np.ndarray, query_ids: Iterable[int], k: int
) -> Iterator[tuple]:
    """Yield the top `k` (query, rank, neighbour, score) by inner product. IDs are row indices."""
    matrix = vectors.astype(float)
    for query_id in query_ids:
        scores = sum(
            matrix[:, dim] * matrix[query_id, dim] for dim in range(matrix.shape[1])
        )
        ranked_ids = np.argsort(-scores, kind="stable")
        for rank, neighbour_id in enumerate(
            ranked_ids[ranked_ids != query_id][:k].tolist(), 1
        ):
            yield query_id, rank, neighbour_id, scores[neighbour_id]
