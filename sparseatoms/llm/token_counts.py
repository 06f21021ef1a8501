"""Exact token counts from a pretrained tokenizer. Python workers return only the counts."""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length

from sparseatoms.llm.batches import apply_to_texts
from sparseatoms.llm.columns import sanitize_text
from sparseatoms.llm.words import byte_mask, text_bytes

# Limit the pieces per tokenizer call, since its output takes a few hundred bytes per token.
PIECES_PER_CALL = 4_096

# A task clears its cache of per-piece token counts once the estimated size exceeds MEMO_BYTES.
MEMO_BYTES = 96 << 20
MEMO_BYTES_PER_PIECE = 100

# A separator is used only if splitting this text on it leaves the token count unchanged.
PROBE = (
    " It's 1,024 km.\nAt the  end;\n\n (of the\tday) naïve 日本語。\n語 - of \n a b "
)


@dataclass(frozen=True)
class TokenCounter:
    """Tokenizer adapter that counts tokens. Each input text must be prefixed with `lead`."""

    lengths: Callable[[list[str]], list[int]]
    separators: str
    lead: str = ""


def count_tokens(
    docs: DataFrame, tokenizer_file: str, limit: int = 512, batch_bytes: int = 4 << 20
) -> DataFrame:
    """Add `n_bytes`, `n_tokens` and `over_limit` (more than `limit` tokens) for each `text`.

    `tokenizer_file` is a `tokenizers` `.json` file or a `sentencepiece` `.model` file. It is read
    on the driver and sent to the tasks. Special tokens, truncation and padding are disabled.

    Texts are processed in batches of about `batch_bytes` and split at token boundaries, so a long
    text needs no more memory than many short ones. Each task caches the counts of these pieces to
    avoid re-encoding them. A span with no safe split point is encoded whole.

    A null text is treated as empty. Every input row produces one output row, including duplicates.
    Existing columns with the output names are overwritten.
    """
    path = Path(tokenizer_file)
    loaders = {".json": _load_tokenizers, ".model": _load_sentencepiece}
    if path.suffix not in loaders:
        raise ValueError(f"{tokenizer_file} is neither a .json nor a .model file")
    counter_factory = partial(PieceCounter, loaders[path.suffix], path.read_bytes())
    counts = {
        "n_bytes": octet_length(sanitize_text("text")).cast("bigint"),
        "n_tokens": apply_to_texts(
            docs.sparkSession, "text", counter_factory, "bigint", batch_bytes
        ),
    }
    return docs.withColumns(counts).withColumn("over_limit", col("n_tokens") > limit)


class PieceCounter:
    """Counts tokens by splitting each text into pieces and summing their cached counts."""

    def __init__(self, loader: Callable[[bytes], TokenCounter], vocabulary: bytes):
        self._encoder = loader(vocabulary)
        self._known: dict[str, int] = {}
        self._known_bytes = 0
        [expected_count] = self._encoder.lengths([self._encoder.lead + PROBE])
        self.separators = "".join(
            separator
            for separator in self._encoder.separators
            if self._count(pa.array([PROBE]), separator)[0] == expected_count
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        return pa.array(self._count(texts, self.separators))

    def _count(self, texts: pa.Array, separators: str) -> np.ndarray:
        prefixed = pc.binary_replace_slice(texts, 0, 0, self._encoder.lead)
        pieces, text_offsets = split_at_token_boundaries(prefixed, separators)
        encoded = pieces.dictionary_encode()
        lengths = self._lengths(
            encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        prefix_sums = np.concatenate(
            [[0], np.cumsum(lengths[encoded.indices.to_numpy()])]
        )
        return np.diff(prefix_sums[text_offsets])

    def _lengths(self, pieces: list[str]) -> np.ndarray:
        if self._known_bytes > MEMO_BYTES:
            self._known, self._known_bytes = {}, 0
        cache = self._known
        for uncached in batched(
            [piece for piece in pieces if piece not in cache], PIECES_PER_CALL
        ):
            cache.update(
                zip(uncached, self._encoder.lengths(list(uncached)), strict=True)
            )
            self._known_bytes += sum(map(len, uncached)) + MEMO_BYTES_PER_PIECE * len(
                uncached
            )
        return np.fromiter(map(cache.__getitem__, pieces), np.int64, len(pieces))


def split_at_token_boundaries(
    texts: pa.Array, separators: str
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat array of pieces, and return it with each text's offsets into it.

    Splits occur before a separator that starts a whitespace run, unless it is the last character.
    """
    data, offsets = text_bytes(texts)
    is_separator = np.isin(
        np.frombuffer(data, np.uint8), list(separators.encode()), kind="sort"
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_separator[1:] & byte_mask(data, _is_content_char)[:-1]
    is_boundary[offsets - 1] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    pieces = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return pieces, np.searchsorted(boundaries, offsets)


def _is_content_char(character: str) -> bool:
    """Return True if no tokenizer drops the character or treats it as whitespace."""
    return character.isprintable() and character not in " \N{LOWER ONE EIGHTH BLOCK}"


def _load_tokenizers(vocabulary: bytes) -> TokenCounter:
    # Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def get_token_counts(texts: list[str]) -> list[int]:
        return list(
            map(len, tokenizer.encode_batch_fast(texts, add_special_tokens=False))
        )

    return TokenCounter(get_token_counts, separators=" \n")


def _load_sentencepiece(vocabulary: bytes) -> TokenCounter:
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=vocabulary)

    def get_token_counts(texts: list[str]) -> list[int]:
        # Strip the leading space, since the model prepends its own.
        return list(
            map(len, processor.encode([text[1:] for text in texts], num_threads=1))
        )

    return TokenCounter(get_token_counts, separators=" ", lead=" ")
