"""The block labeller: its network, and the training of that."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sparseatoms.llm.extraction.lstm import BiLstmPass
from sparseatoms.llm.extraction.page import N_NUMERIC_FEATURES, Page
from sparseatoms.llm.sequences import Adam, FeatureBags, FeatureSpans
from sparseatoms.llm.words import Words, is_alphabetic, run_starts

PATH_WIDTH = 12
WORD_BITS, WORD_WIDTH = 16, 4
STATE_WIDTH = 16

# A step of a path gets a vector if the examples have it on this many pages. Others have no effect.
MIN_STEP_PAGES = 3

# A path has dozens of steps, so each of them learns more slowly than the network.
PAGES_PER_STEP = 32
LEARNING_RATE, PATH_RATE = 0.02, 0.008

# Vectors shrink by these factors at every step, so only words and names that keep mattering stay.
WORD_DECAY, PATH_DECAY = 0.99, 0.999

BLOCK_SEPARATOR = "\n\n"


@dataclass(frozen=True)
class BlockLabeller:
    """Vectors for tag paths and words, a bidirectional LSTM over them, and a linear read-out."""

    known_steps: np.ndarray
    path_vectors: np.ndarray
    word_vectors: np.ndarray
    from_input: np.ndarray
    from_state: np.ndarray
    read_out: np.ndarray

    @classmethod
    def fit(
        cls, examples: Iterable[tuple[str, str]], n_steps: int = 1_000, seed: int = 0
    ) -> BlockLabeller:
        """Learn from a sample of pairs of a page and its main text, which is held in memory."""
        pages, labels = [], []
        for html, main_text in examples:
            page, wanted = Page(html), set(main_text.split(BLOCK_SEPARATOR))
            if page.texts:
                pages.append(page)
                labels.append(
                    np.array([text in wanted for text in page.texts], np.float32)
                )
        if not pages:
            raise ValueError("no example has any text")

        random = np.random.default_rng(seed)
        on_pages = np.concatenate([np.unique(page.steps[0]) for page in pages])
        steps, n_pages = np.unique(on_pages, return_counts=True)
        model = cls._untrained(
            steps[n_pages >= min(MIN_STEP_PAGES, len(pages))], random
        )
        optimizers = {name: Adam(weights) for name, weights in vars(model).items()}
        for step, chosen in enumerate(
            islice(_length_bucketed_batches(pages, random), n_steps)
        ):
            wanted = np.concatenate([labels[at] for at in chosen])
            for name, gradient in model.gradients(
                [pages[at] for at in chosen], wanted
            ).items():
                rate = PATH_RATE if name == "path_vectors" else LEARNING_RATE
                optimizers[name].step(rate * min(1, 2 - 2 * step / n_steps), *gradient)
            model.word_vectors[:] *= WORD_DECAY
            model.path_vectors[:] *= PATH_DECAY
        return model

    def scores(self, pages: Sequence[Page]) -> np.ndarray:
        """The log-odds that each block, of one page after the other, is main text."""
        return self._run(pages)[0].states @ self.read_out

    def gradients(self, pages: Sequence[Page], labels: np.ndarray) -> dict[str, tuple]:
        """Those of the mean logistic loss, by field. For the vectors, with the rows they are of."""
        run, paths, words = self._run(pages)
        errors = (0.5 + 0.5 * np.tanh(run.states @ self.read_out / 2) - labels) / len(
            labels
        )
        from_input, from_state, of_inputs = run.gradients(
            np.outer(errors, self.read_out)
        )
        of_paths, of_words, _ = np.hsplit(
            of_inputs, [PATH_WIDTH, PATH_WIDTH + WORD_WIDTH]
        )
        return {
            "path_vectors": paths.gradient(of_paths),
            "word_vectors": words.gradient(of_words),
            "from_input": (from_input,),
            "from_state": (from_state,),
            "read_out": (errors @ run.states,),
        }

    @classmethod
    def _untrained(
        cls, known_steps: np.ndarray, random: np.random.Generator
    ) -> BlockLabeller:
        def noise(*shape: int) -> np.ndarray:
            return random.normal(0, 0.2, shape).astype(np.float32)

        # The vectors start at zero, so words that training never saw have no effect.
        return cls(
            known_steps,
            np.zeros((len(known_steps), PATH_WIDTH), np.float32, order="F"),
            np.zeros((1 << WORD_BITS, WORD_WIDTH), np.float32, order="F"),
            noise(2, PATH_WIDTH + WORD_WIDTH + N_NUMERIC_FEATURES, 4 * STATE_WIDTH),
            noise(2, STATE_WIDTH, 4 * STATE_WIDTH),
            noise(2 * STATE_WIDTH),
        )

    def _run(
        self, pages: Sequence[Page]
    ) -> tuple[BiLstmPass, FeatureSpans, FeatureBags]:
        lengths = np.array([len(page.texts) for page in pages])
        hashes, *runs = np.hstack([page.steps for page in pages])
        runs = runs + np.repeat(
            run_starts(lengths), [page.steps.shape[1] for page in pages]
        )
        rows = np.searchsorted(self.known_steps, hashes) % len(self.known_steps)
        is_known = self.known_steps[rows] == hashes
        paths = FeatureSpans(lengths.sum(), rows[is_known], *runs[:, is_known])

        texts = pa.array([text for page in pages for text in page.texts], pa.string())
        found = Words.of(pc.ascii_lower(texts), is_alphabetic)
        block = np.repeat(np.arange(len(texts)), found.counts)
        placed = np.sort(
            block << WORD_BITS | (found.hashes() >> 64 - WORD_BITS).view(np.int64)
        )
        block, buckets = np.divmod(
            placed[np.diff(placed, prepend=-1) > 0], 1 << WORD_BITS
        )
        words = FeatureBags(len(texts), block, buckets, (4 / (found.counts + 8))[block])

        vectors = [paths.times(self.path_vectors), words.times(self.word_vectors)]
        inputs = np.hstack([*vectors, np.vstack([page.measures for page in pages])])
        return (
            BiLstmPass(self.from_input, self.from_state, inputs, lengths),
            paths,
            words,
        )


def _length_bucketed_batches(
    pages: Sequence[Page], random: np.random.Generator
) -> Iterator[np.ndarray]:
    """Random pages of a similar length, since the longest decides how long a step takes."""
    lengths = np.array([len(page.texts) for page in pages])
    while True:
        drawn = random.integers(len(pages), size=4 * PAGES_PER_STEP)
        by_length = drawn[np.argsort(lengths[drawn], kind="stable")]
        yield from random.permutation(by_length.reshape(-1, PAGES_PER_STEP))
