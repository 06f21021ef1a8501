"""Feature extraction for the block classifier: hashed tag paths and numeric features.

A class name or id is ambiguous on its own: "sidebar" marks a sidebar when the element is next to
the article, but only a column layout when it contains the article. Each path feature is therefore
hashed with its element's position relative to the article (`side`), and features of the nearest
elements also with their distance from the block. The network learns what each feature means.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import cache
from itertools import pairwise
from math import log1p
from zlib import crc32

import numpy as np

from sparseatoms.llm.extraction.blocks import Block, Element, extract_leaf_blocks

# Element positions: contains the page's title and lead, contains another article, or neither.
FRAME = "frame"
AROUND = "around"
BESIDE = "beside"

# Positions within the article: has its own heading, contains the first paragraphs, or neither.
SECTION = "section"
BODY = "body"
INSIDE = "inside"

LANDMARKS = ("article", "main")
SUBHEADINGS = ("h2", "h3", "h4", "h5", "h6")

# Tags that separate their content from the surrounding prose, as does any element with a class.
CONTAINER_TAGS = frozenset("article aside dialog div footer form header nav".split())

# The lead is the first block after the title with at least this many non-link characters.
LEAD_CHARS = 80

# The title is the heading followed by the most prose. Headings in a landmark get this multiplier.
LANDMARK_WEIGHT = 4

# Number of path elements nearest to a block whose features also encode their distance.
NEAR_STEPS = 3

# Character 5-grams of class names and ids, to match concatenated or inflected names.
SHINGLE_PATTERN = re.compile(r"(?=(\w{5}))")

N_NUMERIC_FEATURES = 13


class Page:
    """The text (`texts`), numeric features (`measures`) and path features of a page's blocks.

    `steps` has three rows: a path feature's hash, and the start and exclusive end of the block range
    it applies to. Storing ranges makes the cost scale with element count rather than nesting depth.
    """

    def __init__(self, html: str):
        blocks = extract_leaf_blocks(html)
        outline = _Outline(blocks)
        self.texts = [block.text for block in blocks]
        self.measures = np.array(list(outline.measures()), np.float32).reshape(
            -1, N_NUMERIC_FEATURES
        )
        hashes, starts, ends = zip(
            *outline.paths(), *outline.near_steps(), ((), 0, 0), strict=True
        )
        spans = np.repeat([starts, ends], list(map(len, hashes)), axis=1)
        self.steps = np.vstack([[h for group in hashes for h in group], spans]).astype(
            np.uint32
        )


class _Extent:
    """An element's block range and a summary of its content."""

    __slots__ = ("first", "end", "has_landmark", "unboxed_prose", "side", "is_within")

    def __init__(self, start: int, is_landmark: bool):
        self.first = start
        self.end = start + 1
        self.has_landmark = is_landmark
        self.unboxed_prose = 0.0
        self.side = FRAME
        self.is_within = False


class _Outline:
    """The elements that contain text, in pre-order, with their positions in the page."""

    def __init__(self, blocks: list[Block]):
        self._blocks = blocks
        self._tags = [block.element.block.tag for block in blocks]
        self._prose = [len(block.text) * (1 - block.link_share) for block in blocks]
        self._parents = [
            block.element.block.parent or block.element.block for block in blocks
        ]
        self._direct_prose: Counter[Element] = Counter()
        for parent, prose_chars in zip(self._parents, self._prose, strict=True):
            self._direct_prose[parent] += prose_chars
        self._extents = _extents(blocks, self._prose)
        self._in_landmark = np.zeros(len(blocks), bool)
        for element, extent in self._extents.items():
            if element.tag in LANDMARKS and not self._in_landmark[extent.first]:
                self._in_landmark[extent.first : extent.end] = True
        self._title, self._lead = self._opening()
        self._find_sides()

    def paths(self) -> Iterator[tuple[list[int], int, int]]:
        """Yield each element's feature hashes and block range, omitting its ancestors' hashes."""
        end_by_hash, get_hashes = {}, cache(_steps)
        for element, extent in self._extents.items():
            hashes = get_hashes(element.tag, element.names, extent.side)
            new_hashes = [h for h in hashes if end_by_hash.get(h, 0) <= extent.first]
            end_by_hash.update(dict.fromkeys(new_hashes, extent.end))
            yield new_hashes, extent.first, extent.end

    def near_steps(self) -> Iterator[tuple[tuple[int, ...], int, int]]:
        get_hashes = cache(_neighbor_features)
        for i, block in enumerate(self._blocks):
            element = block.element.block
            for distance in range(min(NEAR_STEPS, element.depth)):
                side = self._extents[element].side
                yield get_hashes(element.tag, element.names, side, distance), i, i + 1
                element = element.parent

    def measures(self) -> Iterator[tuple[float, ...]]:
        """Yield numeric features per block: length, link density, end punctuation and context."""
        parents = self._parents
        prose_chars = self._direct_prose
        h1_parents = {
            parent
            for parent, tag in zip(parents, self._tags, strict=True)
            if tag == "h1"
        }
        normalizer = max(prose_chars.values(), default=0) + 1
        is_outside_landmark = (~self._in_landmark & self._in_landmark.any()).tolist()
        for i, (block, parent) in enumerate(zip(self._blocks, parents, strict=True)):
            yield (
                1.0,
                min(log1p(len(block.text)), 7) / 2 - 2,
                block.link_share,
                block.text[-1] in '.!?…。"”',
                prose_chars[parent] / normalizer,
                min(log1p(prose_chars[parent]), 8) / 4 - 1,
                parent in h1_parents,
                parent.parent in h1_parents,
                is_outside_landmark[i],
                i > 0 and parents[i - 1] is parent,
                i + 1 < len(parents) and parents[i + 1] is parent,
                i == self._title,
                i < self._title,
            )

    def _opening(self) -> tuple[int, int]:
        """Return the indices of the title (`h1` or an article's opening `h2`) and lead, or -1."""
        tags, extents = self._tags, self._extents.items()
        article_starts = (
            extent.first for element, extent in extents if element.tag == "article"
        )
        opening_h2s = {i for i in article_starts if tags[i] == "h2"}
        candidates = [
            i for i, tag in enumerate(tags) if tag == "h1" or i in opening_h2s
        ]

        def score_span(span: tuple[int, int]) -> float:
            return sum(self._prose[slice(*span)]) * LANDMARK_WEIGHT ** int(
                self._in_landmark[span[0]]
            )

        title, end = max(
            pairwise([*candidates, len(tags)]), key=score_span, default=(-1, 0)
        )
        lead_candidates = (
            i for i in range(title + 1, end) if self._prose[i] >= LEAD_CHARS
        )
        return title, next(lead_candidates, min(title + 1, end - 1))

    def _find_sides(self) -> None:
        char_offsets = np.cumsum(
            [0, *(len(block.text) for block in self._blocks)]
        ).tolist()
        frames = [
            element
            for element, extent in self._extents.items()
            if extent.first <= self._title < extent.end
            and (self._lead < extent.end or extent.has_landmark)
        ]
        innermost, frames = frames[-1:], set(frames)
        for element, extent in self._extents.items():
            in_article = (
                element.parent is not None and self._extents[element.parent].is_within
            )
            extent.is_within = (
                in_article or element.tag == "article" or element in innermost
            )
            n_chars = char_offsets[extent.end] - char_offsets[extent.first]
            if element in frames or n_chars == char_offsets[-1]:
                extent.side = FRAME
            elif not in_article:
                extent.side = AROUND if extent.has_landmark else BESIDE
            elif self._tags[extent.first] in SUBHEADINGS and (
                extent.end == extent.first + 1 or 2 * extent.unboxed_prose > n_chars
            ):
                extent.side = SECTION
            elif extent.first <= self._lead < extent.end - 1:
                extent.side = BODY
            else:
                extent.side = INSIDE


def _extents(blocks: list[Block], prose_chars: list[float]) -> dict[Element, _Extent]:
    extents: dict[Element, _Extent] = {}
    for i, block in enumerate(blocks):
        element, unvisited = block.element, []
        while element is not None and element not in extents:
            unvisited.append(element)
            element = element.parent
        extents.update(
            (node, _Extent(i, node.tag in LANDMARKS)) for node in reversed(unvisited)
        )
        extents[block.element].end = i + 1
        extents[block.element].unboxed_prose += prose_chars[i]
    for element, extent in reversed(extents.items()):
        if parent_extent := extents.get(element.parent):
            parent_extent.end = max(parent_extent.end, extent.end)
            parent_extent.has_landmark |= extent.has_landmark
            is_container = element.tag in CONTAINER_TAGS or "." in "".join(
                element.names
            )
            if extent.end == extent.first + 1 or not is_container:
                parent_extent.unboxed_prose += extent.unboxed_prose
    return extents


def _steps(tag: str, names: tuple[str, ...], side: str) -> tuple[int, ...]:
    """Hash path features, adding position-independent ones for components such as ads."""
    full_name, names = "".join(name[1:] for name in names), _informative_names(
        names, side
    )
    words = [name[1:] for name in names]
    shingles = SHINGLE_PATTERN.findall(" ".join(words)) if side != FRAME else []
    category = side if side in (FRAME, SECTION, BODY) else "part"
    shared = [
        f"<{tag}",
        f"={full_name}",
        *words,
        *(f"~{shingle}" for shingle in shingles),
    ]
    return _hash_features(side, [f"<{tag}", f"={full_name}", *names]) + _hash_features(
        f"any {category}", shared
    )


def _neighbor_features(
    tag: str, names: tuple[str, ...], side: str, distance: int
) -> tuple[int, ...]:
    return _hash_features(
        f"{side} {distance}",
        [f"<{tag}", *(name[1:] for name in _informative_names(names, side))],
    )


def _informative_names(names: tuple[str, ...], side: str) -> list[str]:
    """Drop a section's id tokens, which usually repeat its heading rather than indicate its role."""
    return [name for name in names if side != SECTION or name.startswith(".")]


def _hash_features(namespace: str, features: list[str]) -> tuple[int, ...]:
    return tuple({crc32(f"{namespace} {feature}".encode()) for feature in features})
