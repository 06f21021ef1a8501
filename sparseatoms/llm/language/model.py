"""Word-level language tagger: feature extraction, training on spliced texts, and inference."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sparseatoms.llm.language.crf import Posterior
from sparseatoms.llm.sequences import Adam, FeatureBags
from sparseatoms.llm.words import (
    HASH_MULTIPLIER,
    Words,
    is_alphabetic,
    run_starts,
    expand_runs,
)

# Feature hash width in bits, reduced if the model would otherwise exceed MAX_WEIGHTS.
FEATURE_BITS = 17
MAX_WEIGHTS = 1 << 23

# Prefix/suffix and n-gram lengths, in UTF-8 bytes.
AFFIX_BYTES = (1, 2, 3, 4)
NGRAM_BYTES = (2, 4)

# Minimum count and share of a word's occurrences in a language to enter that language's lexicon.
LEXICON_MIN_COUNT = 5
LEXICON_MIN_SHARE = 0.8

# A byte pair counts as learned if it occurs in at least this share of any one language's texts.
BYTE_PAIR_MIN_SHARE = 0.01

# Each training sequence is two runs of words, drawn from separate texts at LANGUAGE_SWITCH_RATE.
N_STEPS = 200
SEQUENCES_PER_STEP = 96
MAX_RUN_WORDS = 16
LANGUAGE_SWITCH_RATE = 0.3

# Share of words replaced at random, so that a single outlier is not treated as a language switch.
NOISE_WORD_RATE = 0.08

FEATURE_RATE, TRANSITION_RATE = 0.05, 0.05


def tokenize_words(texts: pa.Array) -> Words:
    return Words.of(pc.utf8_lower(texts), is_alphabetic)


@dataclass(frozen=True)
class Lexicon:
    """Word hashes in ascending order, with their language labels."""

    hashes: np.ndarray
    labels: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, labels: np.ndarray) -> Lexicon:
        unique_hashes, word_ids, totals = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        pairs, counts = np.unique(word_ids << 32 | labels, return_counts=True)
        pairs = pairs[
            (counts >= LEXICON_MIN_COUNT)
            & (counts >= LEXICON_MIN_SHARE * totals[pairs >> 32])
        ]
        return cls(unique_hashes[pairs >> 32], pairs & 0xFFFFFFFF)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return each word's label plus one, or 0 if the word is not in the lexicon."""
        indices = np.searchsorted(self.hashes, hashes)
        is_known = np.append(self.hashes, np.uint64(0))[indices] == hashes
        return np.append(self.labels + 1, 0)[indices] * is_known


@dataclass(frozen=True)
class LanguageModel:
    """Conditional random field (CRF) that tags each word with a language.

    `weights` holds a score per hashed feature and language, and `transitions` a score per language
    pair. `is_learned` flags the byte pairs learned for at least one language.
    """

    languages: list[str]
    lexicon: Lexicon
    weights: np.ndarray
    transitions: np.ndarray
    is_learned: np.ndarray

    @classmethod
    def fit(
        cls, texts: Sequence[str], langs: Sequence[str], seed: int = 0
    ) -> LanguageModel:
        """Train on monolingual texts, splicing them to generate examples of language switches."""
        words = tokenize_words(pa.array(texts, pa.string()))
        has_words = words.counts > 0
        languages, labels = np.unique(
            np.array(langs, object)[has_words], return_inverse=True
        )
        word_counts = words.counts[has_words]
        n_languages = len(languages)
        word_labels = np.repeat(labels, word_counts)
        hash_bits = min(
            FEATURE_BITS, (MAX_WEIGHTS // max(n_languages, 1)).bit_length() - 1
        )
        model = cls(
            languages.tolist(),
            Lexicon.of(words.hashes(), word_labels),
            np.zeros((1 << hash_bits, n_languages), np.float32, order="F"),
            np.zeros((n_languages, n_languages), np.float32),
            _learn_byte_pairs(words, word_labels, np.bincount(labels)),
        )
        rng = np.random.default_rng(seed)
        weight_optimizer = Adam(model.weights)
        transition_optimizer = Adam(model.transitions)
        for step in range(N_STEPS if n_languages > 1 else 0):
            sampled_idx, lengths = _sample_training_sequences(word_counts, rng)
            noise_idx = rng.integers(len(word_labels), size=len(sampled_idx))
            input_idx = np.where(
                rng.random(len(sampled_idx)) < NOISE_WORD_RATE, noise_idx, sampled_idx
            )
            features = model.features(words.take(input_idx))
            posterior = Posterior(
                features.times(model.weights), model.transitions, lengths
            )
            score_grad, transition_grad = posterior.gradients(word_labels[sampled_idx])
            decay = 1 - step / N_STEPS
            weight_optimizer.step(FEATURE_RATE * decay, *features.gradient(score_grad))
            transition_optimizer.step(TRANSITION_RATE * decay, transition_grad)
        return model

    def features(self, words: Words) -> FeatureBags:
        """Extract hashed identity, lexicon, prefix, suffix and n-gram features for each word."""
        starts = words.starts
        lengths = words.lengths
        hashes = words.hashes()
        per_word = [hashes, self.lexicon.find(hashes).astype(np.uint64)]
        for n_bytes in AFFIX_BYTES:
            affix_len = np.minimum(lengths, n_bytes)
            per_word += [
                words.read(starts, affix_len),
                words.read(starts + lengths - affix_len, affix_len),
            ]
        word_idx, offsets = expand_runs(lengths)
        ngram_starts = starts[word_idx] + offsets
        remaining = lengths[word_idx] - offsets
        per_byte = [
            words.read(ngram_starts, np.minimum(remaining, n_bytes))
            for n_bytes in NGRAM_BYTES
        ]

        buckets = [
            (values + np.uint64(feature_type << 40)) * HASH_MULTIPLIER
            >> 65 - len(self.weights).bit_length()
            for feature_type, values in enumerate(per_word + per_byte)
        ]
        rows = [np.arange(len(starts))] * len(per_word) + [word_idx] * len(per_byte)
        length_norm = (lengths**-0.5).astype(np.float32)[word_idx]
        values = [np.ones(len(starts), np.float32)] * len(per_word) + [
            length_norm
        ] * len(per_byte)
        rows, buckets, values = map(np.concatenate, (rows, buckets, values))
        return FeatureBags(len(starts), rows, buckets.view(np.int64), values)

    def label(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's language probabilities given its full text, and its byte-pair coverage.

        The CRF normalizes over the known languages, even for a word that resembles none of them.
        Coverage is the fraction of the word's byte pairs that were learned in training.
        """
        encoded = pa.array(words.hashes()).dictionary_encode()
        vocab_ids = encoded.indices.to_numpy()
        representative_idx = np.empty(len(encoded.dictionary), np.int64)
        representative_idx[vocab_ids] = np.arange(len(vocab_ids))
        unique_words = words.take(representative_idx)
        scores = self.features(unique_words).times(self.weights)
        word_idx, pairs = _extract_byte_pairs(unique_words)
        coverage = np.bincount(word_idx, self.is_learned[pairs]) / unique_words.lengths
        posterior = Posterior(scores[vocab_ids], self.transitions, words.counts)
        return posterior.marginals, coverage[vocab_ids]


def _extract_byte_pairs(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and byte pair at each byte position, zero-padding a word's last pair."""
    word_idx, offsets = expand_runs(words.lengths)
    pairs = words.read(
        words.starts[word_idx] + offsets,
        np.minimum(words.lengths[word_idx] - offsets, 2),
    )
    return word_idx, pairs.view(np.int64)


def _learn_byte_pairs(
    words: Words, word_labels: np.ndarray, n_texts: np.ndarray
) -> np.ndarray:
    """Return a mask of the byte pairs that reach the minimum document frequency in any language.

    The threshold prevents a script from being learned from a few mislabelled texts.
    """
    word_idx, pairs = _extract_byte_pairs(words)
    dedup_idx = np.unique(
        expand_runs(words.counts)[0][word_idx] << 16 | pairs, return_index=True
    )[1]
    label_pairs, counts = np.unique(
        (word_labels[word_idx] << 16 | pairs)[dedup_idx], return_counts=True
    )
    learned_pairs = (
        label_pairs[counts >= BYTE_PAIR_MIN_SHARE * n_texts[label_pairs >> 16]] & 0xFFFF
    )
    return np.bincount(learned_pairs, minlength=1 << 16) > 0


def _sample_training_sequences(
    word_counts: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Sample random sequences and return their concatenated word indices and their lengths."""
    text_idx = rng.integers(len(word_counts), size=(SEQUENCES_PER_STEP, 2))
    is_same_text = rng.random(SEQUENCES_PER_STEP) >= LANGUAGE_SWITCH_RATE
    text_idx[is_same_text, 1] = text_idx[is_same_text, 0]
    lengths = np.minimum(
        rng.integers(1, MAX_RUN_WORDS + 1, text_idx.shape), word_counts[text_idx]
    )
    starts = run_starts(word_counts)[text_idx] + rng.integers(
        word_counts[text_idx] - lengths + 1
    )
    run_idx, offsets = expand_runs(lengths.ravel())
    return starts.ravel()[run_idx] + offsets, lengths.sum(axis=1)
