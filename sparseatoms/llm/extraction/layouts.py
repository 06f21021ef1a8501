"""Generate labelled synthetic HTML pages for training from common website components.

Crawled pages are unlabelled, whereas synthetic pages have labels by construction. Each page uses
one markup style: semantic tags, descriptive names, opaque names, or a table layout. Components are
randomly omitted, reordered and filled with random text so the model cannot rely on a single feature.
As on real sites, wrappers and article sections often have names that suggest a different component.
"""

from __future__ import annotations

import random
import string
from collections.abc import Callable, Iterator

# Page component -> (semantic tags, common class names and ids).
PARTS = {
    "wrapper": (
        "div",
        "wrapper container page site row inner layout grid col wrap box block",
    ),
    "main": (
        "main",
        "main content primary main-content site-content page-content content-area",
    ),
    "article": (
        "article",
        "article post entry story hentry news-item blog-post content text main",
    ),
    "body": (
        "div section",
        "entry-content article-body post-content story-body text prose body",
    ),
    "title": (
        "header hgroup",
        "entry-header post-header article-header page-header title hero",
    ),
    "header": (
        "header",
        "header masthead site-header top topbar branding banner logo head hdr",
    ),
    "menu": (
        "nav",
        "nav menu navbar navigation topnav breadcrumb breadcrumbs pagination links",
    ),
    "footer": (
        "footer",
        "footer site-footer bottom colophon copyright legal contentinfo foot ftr",
    ),
    "sidebar": (
        "aside",
        "sidebar side widget secondary rail complementary aside popular trending",
    ),
    "related": (
        "aside",
        "related related-posts recommended more-stories read-next teasers tags",
    ),
    "share": (
        "aside",
        "share social sharing share-buttons social-links toolbar tools follow",
    ),
    "meta": (
        "footer",
        "byline meta post-meta author date dateline entry-meta author-bio",
    ),
    "notice": (
        "dialog",
        "cookie cookies consent gdpr notice alert popup modal paywall disclaimer",
    ),
    "advert": (
        "aside",
        "ad ad ads advert advertisement ad-slot sponsor sponsored promo banner-ad",
    ),
    "form": (
        "form",
        "newsletter subscribe signup search login contact-form subscription cta",
    ),
    "comments": (
        "section section ol ul",
        "comments comment-list discussion responses replies thread feedback",
    ),
    "comment": (
        "article li div",
        "comment comment-body comment-content reply user-comment",
    ),
}

# Component names used on non-English sites.
FOREIGN_NAMES = {
    "article": "artikel beitrag inhalt contenu articulo contenido articolo",
    "header": "kopf kopfzeile entete cabecera testata",
    "footer": "fuss fusszeile pied pie rodape",
    "sidebar": "seitenleiste randspalte lateral colonne",
    "advert": "werbung anzeige publicite pub publicidad anuncio pubblicita reclame",
    "comments": "kommentare leserkommentare commentaires comentarios commenti reacties komentarze",
    "comment": "kommentar commentaire comentario commento reactie",
}

# Templates for wrapper classes describing another component's layout or state, e.g. "has-sidebar".
MODIFIERS = "has-{} with-{} no-{} tag-{} category-{} {}-left {}-right {}-open {}-enabled {}-fixed"

# Article section names, and class names for paragraphs and boxes within articles.
TOPICS = "introduction background methods results discussion conclusion summary history usage"
PROSE_NAMES = (
    "lead intro standfirst paragraph section chapter text block note highlight title"
)

# Components with no dedicated tag, which usually get a class or id even on semantic pages.
NAMED_PARTS = frozenset("advert comment comments meta notice related share".split())

# Components identifiable from their content alone, which any page may leave unmarked.
EVIDENT_PARTS = frozenset("article body main menu share title wrapper".split())

OTHER_PARTS = (
    "header menu footer sidebar related share meta notice advert form comments".split()
)

# Typical boilerplate phrases for each component.
PHRASES = {
    "menu": "Home|About us|Contact|News|Blog|Products|Help|Log in|Sign up|Search|Next|Previous"
    "|Skip to content|Menu|Archive|Categories|Startseite|Kontakt|Accueil|Inicio|Back to top",
    "footer": "Copyright 2021. All rights reserved.|Privacy policy|Terms of use|Imprint|Sitemap"
    "|Powered by our publishing system|Alle Rechte vorbehalten.|Tous droits réservés."
    "|Todos los derechos reservados.",
    "sidebar": "Popular posts|Most read|Recent posts|Trending now|Archives|About the author|Tags",
    "related": "Related articles|You may also like|Read more|Read next|More stories|See also",
    "share": "Share this article|Share|Tweet|Email|Print|Follow us|Like",
    "meta": "Posted by admin|Published on 3 May|Updated 2 hours ago|5 min read|Filed under news",
    "notice": "We use cookies to improve your experience. By using this site you accept them."
    "|Please enable JavaScript to use this site.|Accept all|Manage your privacy settings"
    "|Your browser is out of date.|Diese Website verwendet Cookies.|Ce site utilise des cookies.",
    "advert": "Advertisement|Sponsored content|Buy now and save 50% with free shipping!|Anzeige"
    "|Limited offer, click here for the best deals.|Publicité|Try it free today.",
    "form": "Subscribe to our newsletter|Your email address|Submit|Name|Password|Search this site"
    "|Sign up to get updates in your inbox.|Required fields are marked",
    "comments": "Comments|12 comments|Leave a reply|Join the discussion|Reader comments|Kommentare",
    "comment": "Reply|said:|wrote:|says:|3 days ago|Report|Great article, thanks!|I agree.",
}

# Multilingual stop words. Generated prose mixes these with words from PHRASES and random strings.
COMMON_WORDS = (
    "the of and to a in is that it for was on with as by at this be are from or an not but have"
    " der die das und zu den von mit ist nicht de la le et les des un une que en el los y del se"
).split()


def generate_synthetic_pages(n_pages: int, seed: int = 0) -> Iterator[tuple[str, str]]:
    """Yield `(html, main_text)` pairs."""
    rng = random.Random(seed)
    random_words = [_random_word(rng) for _ in range(6_000)]
    phrase_words = " ".join(PHRASES.values()).replace("|", " ").lower().split()
    vocabulary = [*random_words, *filter(str.isalpha, phrase_words), *COMMON_WORDS * 60]
    corpus = rng.choices(vocabulary, k=50_000)
    for _ in range(n_pages):
        generator = _PageGenerator(rng, corpus)
        yield generator.page(), "\n\n".join(generator.main_blocks)


def _random_word(rng: random.Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 10)))


class _PageGenerator:
    def __init__(self, rng: random.Random, corpus: list[str]):
        self.main_blocks: list[str] = []
        self._chance, self._prose = rng, corpus
        [self._style] = rng.choices(
            ["semantic", "named", "opaque", "table"], [8, 7, 4, 1]
        )
        self._fullness = rng.choice([0.1, 0.3, 0.7, 1.0])
        self._nesting = rng.choice([0, 0, 0.4])
        self._misleading = rng.choice([0, 0.6])

    def page(self) -> str:
        if self._maybe(0.04):
            return self._note()
        article = self._article() if self._maybe(0.96) else ""
        before = self._some(0.4, self._advert) + self._some(
            0.2, self._menu, self._notice
        )
        after = self._some(
            0.45, self._related, self._comments, self._advert, self._form
        )
        column = before + article + after
        if self._style == "table" or self._maybe(0.5):
            column = self._part("main", column)
        middle = (
            self._some(0.25, self._sidebar) + column + self._some(0.5, self._sidebar)
        )
        top = self._some(0.8, self._header, self._menu) + self._some(
            0.3, self._notice, self._form
        )
        if self._maybe(0.3):
            middle = self._part("wrapper", middle)
        if self._style == "semantic" and "<article" in article[:9]:
            middle = (
                self._some(0.2, self._stray) + middle + self._some(0.3, self._stray)
            )
        page = (
            top + middle + self._some(1.5, self._footer) + self._some(0.2, self._notice)
        )
        if self._maybe(0.06):
            name = self._chance.choice(
                ["", "form1", "mainForm", f"{_random_word(self._chance)}Form"]
            )
            return f'<form id="{name}">{page}</form>'
        return self._part("wrapper", page) if self._maybe(0.4) else page

    def _note(self) -> str:
        """Generate a page with minimal content."""
        text = self._times(1, 2, lambda: self._main("p", self._line(12)))
        text = self._part("article", text) if self._maybe(0.8) else text
        return self._some(0.5, self._menu) + text + self._some(0.5, self._footer)

    def _article(self) -> str:
        title_tag = self._chance.choice(["h1", "h1", "h1", "h2"])
        head = (
            self._main(title_tag, self._line(12), self._maybe(0.15))
            if self._maybe(0.85)
            else ""
        )
        head += self._some(0.1, lambda: self._main("p", self._line(25)))
        if self._style in ("semantic", "named"):
            head += self._some(0.3, self._meta)
        if self._style != "table" and self._maybe(0.3):
            head = self._part("title", head)
        paragraph_tag = "div" if self._maybe(0.12) else "p"
        wrapper = self._chance.choice(
            ["{}"] * 12 + ["<div>{}</div>", "<section>{}</section>"]
        )
        body = wrapper.format(self._main(paragraph_tag, self._paragraph()))
        section_probability = self._chance.choice([0.05, 0.05, 0.5])
        for _ in range(min(int(self._chance.lognormvariate(1.2, 1.2)), 30)):
            body += self._some(0.04, self._advert, self._related) + self._some(
                0.01, self._form
            )
            body += self._some(0.02, self._box)
            build_passage = (
                self._section if self._maybe(section_probability) else self._passage
            )
            body += wrapper.format(build_passage(paragraph_tag))
        if self._maybe(0.3):
            body = self._part("body", body)
        tail = self._some(0.2, self._share, self._related) + self._some(
            0.12, self._comments
        )
        tail += self._some(0.35, self._box)
        content = head + body + tail + self._some(0.08, self._form, self._footer)
        return self._part("article", content) if self._maybe(0.92) else content

    def _section(self, paragraph_tag: str) -> str:
        """Generate a section with a heading. Its topic-based id may resemble a boilerplate name."""
        topic = self._pick(TOPICS)
        attribute = self._pick("id id id class")
        if attribute == "id" and self._maybe(0.6):
            topic = "-".join(
                self._chance.sample([self._any_name(), self._words(1, 1)], 2)
            )
        title = (
            topic.replace("-", " ").capitalize() if self._maybe(0.5) else self._line(7)
        )
        heading = self._main(self._pick("h2 h2 h3 h4"), title, self._maybe(0.05))
        text = (
            self._section(paragraph_tag)
            if self._maybe(0.15)
            else self._passage(paragraph_tag)
        )
        text += self._some(0.4, lambda: self._passage(paragraph_tag))
        attrs = f' {attribute}="{topic}"' * self._maybe(0.7)
        tag = self._pick("section section div")
        if self._maybe(0.4):
            return heading.replace(">", f"{attrs}>", 1) + text
        return f"<{tag}{attrs}>{heading}{text}</{tag}>"

    def _passage(self, paragraph_tag: str) -> str:
        draw = self._chance.random()
        if draw < 0.07:
            list_tag, item_tag = self._chance.choice(
                [("ul", "li"), ("ol", "li"), ("dl", "dd")]
            )
            items = self._times(2, 5, lambda: self._main(item_tag, self._line(14)))
            return f"<{list_tag}>{items}</{list_tag}>"
        if draw < 0.1:
            cells = self._times(0, 2, lambda: self._main("th", self._words(1, 2)))
            cells += self._times(2, 6, lambda: self._main("td", self._words(1, 4)))
            return f"<table><tr>{cells}</tr></table>"
        if draw < 0.14:
            return f"<blockquote>{self._main('p', self._paragraph())}</blockquote>"
        if draw < 0.17:
            return f"<figure>{self._main('figcaption', self._line(12))}</figure>"
        return self._main("pre" if draw < 0.2 else paragraph_tag, self._paragraph())

    def _main(self, tag: str, text: str, is_link: bool = False) -> str:
        self.main_blocks.append(text)
        words = text.split()
        if is_link:
            text = f"<a href=/>{text}</a>"
        elif len(words) > 5 and self._maybe(0.2):
            start = self._chance.randrange(len(words) - 3)
            words[start : start + 3] = ["<a href=/>", *words[start : start + 3], "</a>"]
            text = " ".join(words)
        if self._maybe(0.15):
            inline_tag = self._chance.choice(
                ["b", "i", "em", "strong", "span", "font", "code"]
            )
            text = f"<{inline_tag}>{text}</{inline_tag}>"
        attrs = f' class="{self._pick(PROSE_NAMES)}"' if self._maybe(0.1) else ""
        return f"<{tag}{attrs}>{text}</{tag}>"

    def _box(self) -> str:
        """Generate boilerplate that differs from an article section only by its class or id."""
        if self._style not in ("semantic", "named"):
            return ""
        part = self._pick("comments comments comments form form related sidebar")
        name = self._name(part)
        tag = self._pick("div section")
        text = self._times(1, 2, lambda: self._block(self._paragraph(), "p"))
        attribute = (
            self._pick("class id") if name in PARTS[part][1].split() else "class"
        )
        html = f'<{tag} {attribute}="{name}">{self._heading(part)}{text}</{tag}>'
        return "" if name in TOPICS.split() else html

    def _stray(self) -> str:
        """Generate prose that is boilerplate only because it is outside the `<article>` element."""
        return f"<div>{self._times(1, 3, lambda: self._block(self._paragraph(), 'p div'))}</div>"

    def _header(self) -> str:
        title = self._link("menu") if self._maybe(0.5) else self._words(1, 4)
        title = self._block(title, "h1 h2 div p") + self._some(
            0.4, lambda: self._remark("menu")
        )
        return self._part("header", title + self._some(0.5, self._menu))

    def _menu(self) -> str:
        return self._part("menu", self._links("menu", 2))

    def _footer(self) -> str:
        links = self._some(0.4, lambda: self._links("footer", 3))
        return self._part("footer", links + self._remarks("footer"))

    def _sidebar(self) -> str:
        def build_widget() -> str:
            content = (
                self._links("sidebar", 8)
                if self._maybe(0.6)
                else self._remarks("sidebar")
            )
            return self._heading("sidebar") + content

        return self._part(
            "sidebar", self._times(1, 2, build_widget) + self._some(0.3, self._advert)
        )

    def _related(self) -> str:
        def build_teaser() -> str:
            title = self._block(self._link("related", 9), "h3 h4 div")
            return self._block(
                title + self._block(self._line(25), "p"), "div li article"
            )

        content = (
            self._links("related", 10)
            if self._maybe(0.6)
            else self._times(2, 3, build_teaser)
        )
        return self._part("related", self._heading("related") + content)

    def _share(self) -> str:
        return self._part("share", self._links("share", 2))

    def _meta(self) -> str:
        return self._part("meta", f"{self._phrase('meta')} {self._words(0, 3)}")

    def _notice(self) -> str:
        button = self._some(0.5, lambda: self._block(self._words(1, 2), "button"))
        return self._part("notice", self._remarks("notice") + button)

    def _advert(self) -> str:
        is_link = self._maybe(0.2 if self._style in ("semantic", "named") else 0.6)
        content = self._link("advert", 12) if is_link else self._remarks("advert")
        return self._part("advert", content)

    def _form(self) -> str:
        fields = self._times(
            0, 2, lambda: self._block(self._phrase("form"), "label button p")
        )
        return self._part("form", f"<form>{self._remark('form')}<input>{fields}</form>")

    def _comments(self) -> str:
        has_markup_hints = self._style in ("semantic", "named")
        has_byline = self._maybe(0.5 if has_markup_hints else 0.85)

        def build_comment() -> str:
            author = self._link("comment") if self._maybe(0.4) else self._words(1, 2)
            byline = self._block(
                f"{author} {self._phrase('comment')}", "div p h4 footer"
            )
            text = self._times(
                1, 2, lambda: self._block(self._paragraph(), "p p div blockquote")
            )
            text = byline * has_byline + text
            return self._part("comment", text) if self._maybe(0.7) else text

        wrapper = self._chance.choice(["{}", "{}", "{}", "<ol>{}</ol>"])
        thread = wrapper.format(self._times(1, 4, build_comment))
        return self._part("comments", self._heading("comments") + thread)

    def _part(self, part: str, content: str) -> str:
        if self._style == "table":
            return f"<table><tr><td>{content}</td></tr></table>"
        while self._maybe(self._nesting):
            wrapper_class = self._name("wrapper") if self._maybe(0.5) else ""
            content = f'<div class="{wrapper_class}">{content}</div>'
        tag = self._pick("div div div section")
        name = self._name(part)
        if self._style == "opaque" or (part in EVIDENT_PARTS and self._maybe(0.15)):
            tag, name = "div", _random_word(self._chance)[:1]
        elif self._style == "semantic" and self._maybe(
            0.3 if part in NAMED_PARTS else 0.9
        ):
            tag = self._pick(PARTS[part][0])
            name = name if part in ("comments", "comment") or self._maybe(0.4) else ""
        if part in ("wrapper", "main", "article", "body") and self._maybe(
            self._misleading
        ):
            name += " " + self._pick(MODIFIERS).format(self._any_name())
        attribute = "id" if self._maybe(0.2) and " " not in name else "class"
        return f'<{tag} {attribute}="{name}">{content}</{tag}>'

    def _name(self, part: str) -> str:
        is_foreign = part in FOREIGN_NAMES and self._maybe(0.2)
        names = FOREIGN_NAMES[part] if is_foreign else PARTS[part][1]
        name = names.split()[0] if self._maybe(0.15) else self._pick(names)
        if self._maybe(0.2):
            suffixes = "content text body item post article main section area list"
            name += "-" + self._pick(f"{PARTS['wrapper'][1]} {suffixes}")
        return name.replace("-", "") if self._maybe(0.15) else name

    def _any_name(self) -> str:
        """Sample a token from a boilerplate component's names, favouring its most common name."""
        names = PARTS[self._chance.choice(OTHER_PARTS)][1].replace("-", " ")
        return names.split()[0] if self._maybe(0.3) else self._pick(names)

    def _heading(self, part: str) -> str:
        text = self._phrase(part) if self._maybe(0.7) else self._words(1, 4)
        return self._block(text, "h2 h3 h4 div") if self._maybe(0.6) else ""

    def _links(self, part: str, max_words: int) -> str:
        links = [self._link(part, max_words) for _ in range(self._chance.randint(1, 7))]
        if self._maybe(0.3):
            return self._block(self._chance.choice([" ", " | "]).join(links), "div p")
        return f"<ul><li>{'<li>'.join(links)}</ul>"

    def _link(self, part: str, max_words: int = 2) -> str:
        anchor_text = (
            self._phrase(part) if self._maybe(0.3) else self._words(1, max_words)
        )
        return f"<a href=/>{anchor_text}</a>"

    def _remarks(self, part: str) -> str:
        if self._maybe(0.45):
            return self._remark(part, "span b small" if self._maybe(0.2) else "")
        return self._times(1, 2, lambda: self._remark(part))

    def _remark(self, part: str, tags: str = "p p div") -> str:
        """Generate a component's text, more often generic when markup identifies the component."""
        has_markup_hints = self._style in ("semantic", "named")
        if self._maybe(0.6 if has_markup_hints else 0.2):
            text = (
                self._paragraph()
                if has_markup_hints and self._maybe(0.4)
                else self._line(18)
            )
        else:
            text = f"{self._words(0, 3)} {self._phrase(part)}"
        return self._block(text, tags) if tags else text

    def _block(self, content: str, tags: str) -> str:
        tag = self._pick(tags)
        return f"<{tag}>{content}</{tag}>"

    def _phrase(self, part: str) -> str:
        return self._chance.choice(PHRASES[part].split("|"))

    def _paragraph(self) -> str:
        n_words = 1 + min(int(self._chance.lognormvariate(3.2, 1.3)), 200)
        return self._words(n_words, n_words) + "." * self._maybe(0.92)

    def _line(self, max_words: int) -> str:
        return self._words(1, max_words) + "." * self._maybe(0.4)

    def _words(self, min_words: int, max_words: int) -> str:
        start = self._chance.randrange(len(self._prose) - max_words)
        return " ".join(
            self._prose[start : start + self._chance.randint(min_words, max_words)]
        )

    def _some(self, probability: float, *builders: Callable[[], str]) -> str:
        """Call a random subset of `builders` in random order and concatenate their output."""
        selected = [
            build for build in builders if self._maybe(probability * self._fullness)
        ]
        self._chance.shuffle(selected)
        return "".join(build() for build in selected)

    def _times(self, min_count: int, max_count: int, build: Callable[[], str]) -> str:
        return "".join(
            build() for _ in range(self._chance.randint(min_count, max_count))
        )

    def _pick(self, choices: str) -> str:
        return self._chance.choice(choices.split())

    def _maybe(self, probability: float) -> bool:
        return self._chance.random() < probability
