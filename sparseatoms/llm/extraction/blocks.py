"""Parse HTML, including malformed markup, into leaf blocks of visible text."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html import unescape

MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:-->|\Z))|<[!?][^>]*+>?"
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.DOTALL,
)
ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
NAME_PART = re.compile(r"[A-Z]?[a-z]++|[A-Z]++")

HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
OVERLONG_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

# Elements that begin and end a block of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote button caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr label legend li main menu"
    " nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)

# Void elements, plus the document-level wrappers.
VOID_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)

# Elements whose content is never rendered as text. Raw text content is not parsed as markup either.
RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*+>?", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}
NON_TEXT_TAGS = frozenset(
    "audio canvas datalist object select svg template video".split()
)

# Open elements that each start tag implicitly closes. Any block tag also closes a paragraph.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

NAMING_ATTRIBUTES = frozenset(["class", "id", "role", "itemprop", "aria-label"])


@dataclass(eq=False)
class Element:
    """An element in the parsed HTML tree.

    `names` holds tokens from its id (prefixed with "#") and from its other naming attributes, such
    as class and role (prefixed with "."). `block` is the element itself if it is block-level,
    otherwise its nearest block-level ancestor.
    """

    tag: str
    names: tuple[str, ...] = ()
    parent: Element | None = None
    depth: int = 0
    in_link: bool = False
    is_hidden: bool = False
    is_open: bool = True

    def __post_init__(self) -> None:
        is_inline = self.parent is not None and self.tag not in BLOCK_TAGS
        self._outer_block = self.parent.block if is_inline else None

    @property
    def block(self) -> Element:
        return self._outer_block or self


@dataclass
class Block:
    """A block of visible text. `element` is the innermost element that contains all of it."""

    text: str
    element: Element
    link_share: float


def extract_leaf_blocks(html: str) -> list[Block]:
    """Return text blocks in document order, with HTML entities decoded and whitespace collapsed."""
    parser = _PageParser()
    position = 0
    while markup := MARKUP.search(html, position):
        parser.add_text(html[position : markup.start()])
        position = markup.end()
        closing_slash, tag, attributes = markup.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if closing_slash:
            parser.close(tag)
        elif tag not in RAW_TEXT_END_PATTERNS:
            parser.open(tag, attributes)
        elif not attributes.endswith("/"):
            end_tag = RAW_TEXT_END_PATTERNS[tag].search(html, position)
            position = end_tag.end() if end_tag else len(html)
    parser.add_text(html[position:])
    parser.end_block()
    return parser.blocks


class _PageParser:
    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self._current = Element("page")
        self._open: dict[str, list[Element]] = defaultdict(list)
        self._leaves: list[tuple[str, Element]] = []
        self._around: Element | None = None

    def add_text(self, text: str) -> None:
        if text and not self._current.is_hidden:
            if "&" in text:
                text = unescape(OVERLONG_REFERENCE.sub(r"&#\1", text))
            self._leaves.append((text, self._current))
            if text and not text.isspace():
                self._around = self._around or self._current
                while not self._around.is_open:
                    self._around = self._around.parent

    def open(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self.add_text(" ")
        elif tag in BLOCK_TAGS:
            self.end_block()
            tags_to_close = IMPLIED_END_TAGS.get(tag, ())
            while (
                block := self._current.block
            ).tag == "p" or block.tag in tags_to_close:
                self._leave(block)
        if tag in VOID_TAGS or (tag != "a" and attributes.endswith("/")):
            return
        parent = self._current
        names, is_hidden = _read_attributes(attributes) if attributes else ((), False)
        is_hidden = is_hidden or parent.is_hidden or tag in NON_TEXT_TAGS
        in_link = parent.in_link or (tag == "a" and "href" in attributes.lower())
        self._current = Element(
            tag, names, parent, parent.depth + 1, in_link, is_hidden
        )
        self._open[tag].append(self._current)

    def close(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        if self._open[tag]:
            element = self._open[tag][-1]
            if (
                tag in BLOCK_TAGS
                or tag in NON_TEXT_TAGS
                or element.block is self._current.block
            ):
                self._leave(element)

    def end_block(self) -> None:
        text_nodes, container, self._leaves, self._around = (
            self._leaves,
            self._around,
            [],
            None,
        )
        if container:
            n_chars = sum([len(text) for text, _ in text_nodes if not text.isspace()])
            n_link_chars = sum(
                [
                    len(text)
                    for text, parent in text_nodes
                    if parent.in_link and not text.isspace()
                ]
            )
            text = " ".join("".join([text for text, _ in text_nodes]).split())
            self.blocks.append(Block(text, container, n_link_chars / n_chars))

    def _leave(self, element: Element) -> None:
        while self._current is not element.parent:
            self._open[self._current.tag].pop().is_open = False
            self._current = self._current.parent


def _read_attributes(attributes: str) -> tuple[tuple[str, ...], bool]:
    """Return the tokens from an element's naming attributes and whether it is hidden."""
    values = {name.lower(): value for name, value in ATTRIBUTE.findall(attributes)}
    names = [
        ("#" if name == "id" else ".") + token.lower()
        for name, value in values.items()
        if name in NAMING_ATTRIBUTES
        for token in NAME_PART.findall(value)
    ]
    is_hidden = (
        "hidden" in values or HIDING_STYLE.search(values.get("style", "")) is not None
    )
    return tuple(names), is_hidden
