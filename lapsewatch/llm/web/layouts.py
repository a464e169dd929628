"""Synthetic page layouts with known main text, used to help the extractor generalise beyond one crawl's sites.

The features use the length and punctuation of a text, never its letters. All generated text is therefore filler,
made of one letter for the article and another for boilerplate.
"""

from random import Random

from lapsewatch.llm.web.node_features import NAME_KEYWORDS

MAIN_LETTER, CLUTTER_LETTER = "m", "c"

_SEMANTIC_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}
_PARAGRAPH_FORMS = (
    *["<p>{}</p>"] * 3,
    "<div>{}</div>",
    "<div><p>{}</p></div>",
    "<section><p>{}</section>",
    "{}<br>",
)


class PageLayout:
    """Generates one page in a random style, with or without semantic tags and descriptive class names."""

    def __init__(self, seed: int):
        self.random = Random(seed)
        self.is_semantic, self.is_named, self.is_alone = (
            self.maybe(0.4),
            self.maybe(0.65),
            self.maybe(0.1),
        )

    def html(self) -> str:
        main_column = self.some(0.15, "menu", "advert", "notice") + self.article()
        main_column += self.some(0.2, "form", "sidebar", "advert")
        main_column = self.wrapped(
            main_column + self.some(0.4, "comments"),
            "main" if self.is_semantic else "div",
        )
        middle = self.wrapped(
            self.some(0.25, "sidebar") + main_column + self.some(0.4, "sidebar"), "div"
        )
        top = (
            self.some(0.3, "notice")
            + self.some(0.7, "header", "menu")
            + self.some(0.3, "advert")
        )
        bottom = (
            self.some(0.15, "comments", "form", "advert")
            + self.some(0.85, "footer")
            + self.some(0.15, "notice")
        )
        if self.maybe(0.08):
            middle = _wrap_in_tag(
                "table",
                "".join(
                    _wrap_in_tag("tr", _wrap_in_tag("td", part))
                    for part in (top, middle, bottom)
                ),
            )
            top = bottom = ""
        body = self.article() if self.is_alone else top + middle + bottom
        body = self.wrapped(body, "form" if self.maybe(0.05) else "div")
        is_fragment = self.maybe(0.5 if self.is_alone else 0.1)
        return (
            body
            if is_fragment
            else f"<html><head></head><body{self.wrapper_name()}>{body}</body></html>"
        )

    def article(self) -> str:
        title = _wrap_in_tag(
            self.random.choice(["h1"] * 5 + ["h2"]), self.words(MAIN_LETTER, 1, 12)
        ) * self.maybe(0.85)
        if title and self.maybe(0.2):
            title += _wrap_in_tag("p", self.words(MAIN_LETTER, 3, 25)) * self.maybe(0.4)
            title = (
                _wrap_in_tag("header", title)
                if self.is_semantic
                else f'<div class="entry-header">{title}</div>'
            )
        blocks = self.like_blocks() if self.maybe(0.45) else self.mixed_blocks()
        for kind in ("advert", "advert", "form", "sidebar", "notice", "menu"):
            if self.is_marked(kind):
                blocks.insert(
                    self.random.randint(0, len(blocks)), self.some(0.12, kind)
                )
        body = self.wrapped("".join(blocks), self.random.choice(["div", "section"]))
        content = (
            title
            + body
            + self.some(0.15, *filter(self.is_marked, ["footer", "comments"]))
        )
        if self.maybe(0.5 if self.is_alone else 0.1):
            return content
        tag = self.random.choice(
            ["article"] * 2 + ["main"]
            if self.is_semantic
            else ["div"] * 4 + ["section", "td"]
        )
        return f"<{tag}{self.name('content')}>{content}</{tag}>"

    def like_blocks(self) -> list[str]:
        """Generate paragraphs of widely varying length that share one randomly chosen markup template."""
        template = self.random.choice(_PARAGRAPH_FORMS)
        return [
            template.format(self.prose(MAIN_LETTER, self.random.choice([4, 30, 150])))
            for _ in self.times(1, 18)
        ]

    def mixed_blocks(self) -> list[str]:
        return [self.paragraph(MAIN_LETTER)] + [
            self.block() for _ in range(int(self.random.expovariate(0.2)))
        ]

    def block(self) -> str:
        def short_text() -> str:
            return self.words(MAIN_LETTER, 1, 10)

        if self.maybe(0.65):
            return self.paragraph(MAIN_LETTER)
        return self.random.choice(
            [
                _wrap_in_tag("h2", short_text()),
                _wrap_in_tag(
                    "ul",
                    "".join(
                        _wrap_in_tag("li", self.prose(MAIN_LETTER, 15))
                        for _ in self.times(2, 5)
                    ),
                ),
                _wrap_in_tag(
                    "table",
                    "".join(
                        _wrap_in_tag(
                            "tr",
                            _wrap_in_tag("td", short_text())
                            + _wrap_in_tag("td", short_text()),
                        )
                        for _ in self.times(1, 3)
                    ),
                ),
                _wrap_in_tag("blockquote", self.paragraph(MAIN_LETTER)),
                _wrap_in_tag("figure", _wrap_in_tag("figcaption", short_text())),
                _wrap_in_tag(
                    "section",
                    _wrap_in_tag("h2", short_text()) + self.paragraph(MAIN_LETTER),
                ),
                _wrap_in_tag("pre", short_text()),
                _wrap_in_tag("div", self.prose(MAIN_LETTER, 120)),
                self.prose(MAIN_LETTER, 120) + "<br>",
            ]
        )

    def clutter(self, kind: str) -> str:
        def boilerplate_text(max_words: int) -> str:
            return (
                self.paragraph(CLUTTER_LETTER, max_words)
                if self.maybe(0.6)
                else self.prose(CLUTTER_LETTER, max_words)
            )

        heading = _wrap_in_tag("h3", self.words(CLUTTER_LETTER, 1, 3)) * self.maybe(0.5)
        if kind == "menu":
            content = (
                self.links()
                if self.maybe(0.9) or not self.is_marked(kind)
                else boilerplate_text(8)
            )
        elif kind == "header":
            tags = ["h1", "div", "a", "p"] if self.is_marked(kind) else ["div", "a"]
            content = _wrap_in_tag(
                self.random.choice(tags), self.words(CLUTTER_LETTER, 1, 4)
            )
            content += boilerplate_text(20) * self.maybe(0.3) + self.some(0.5, "menu")
        elif kind == "comments":
            tag = self.random.choice(
                ["div", "li", "article" if self.is_semantic else "div"]
            )
            class_attr = self.name(kind) * self.maybe(0.7)
            author = _wrap_in_tag(
                self.random.choice(["a", "b", "div", "h4"]),
                self.words(CLUTTER_LETTER, 1, 3),
            )
            # Without a class name or an author, a comment would differ from an article paragraph only by its label.
            author *= not self.is_named or self.maybe(0.7)
            content = heading + "".join(
                f"<{tag}{class_attr}>{author}{boilerplate_text(150)}</{tag}>"
                for _ in self.times(1, 6)
            )
        elif kind in ("sidebar", "footer"):
            max_words = 100 if self.is_marked(kind) else 25
            content = heading + "".join(
                self.links() if self.maybe(0.5) else boilerplate_text(max_words)
                for _ in self.times(1, 3)
            )
        else:
            content = boilerplate_text(
                60 if self.is_marked(kind) else 25
            ) + _wrap_in_tag("a", CLUTTER_LETTER * 6) * self.maybe(0.5)
        tag = _SEMANTIC_TAGS.get(kind) if self.is_semantic else None
        class_attr = self.name(kind) if tag is None or self.maybe(0.4) else ""
        tag = tag or self.random.choice(["div", "div", "section"])
        return f"<{tag}{class_attr}>{content}</{tag}>"

    def links(self) -> str:
        max_words = self.random.choice([2, 2, 9])
        links = [
            _wrap_in_tag("a", self.words(CLUTTER_LETTER, 1, max_words))
            for _ in self.times(2, 7)
        ]
        return (
            _wrap_in_tag("ul", "".join(_wrap_in_tag("li", link) for link in links))
            if self.maybe(0.6)
            else " | ".join(links)
        )

    def paragraph(self, letter: str, max_words: int = 250) -> str:
        if letter == MAIN_LETTER and self.is_named and self.maybe(0.04):
            tag = self.random.choice(["p", "span"])
            kind = self.random.choice(["advert", "notice", "form"])
            return f"<p>{self.prose(letter, max_words)}<{tag}{self.name(kind)}>{self.prose(CLUTTER_LETTER, 25)}</{tag}></p>"
        return _wrap_in_tag("p", self.prose(letter, max_words))

    def prose(self, letter: str, max_words: int) -> str:
        text = self.words(letter, 1, max_words, stops=0.15)
        if self.maybe(0.25):
            tag = self.random.choice(["a", "span"])
            class_attr = ' class="x"' * self.maybe(0.4)
            text += f" <{tag}{class_attr}>{self.words(letter, 1, 6)}</{tag}> {self.words(letter, 1, max_words // 2, stops=0.15)}"
        return text + "." * self.maybe(0.85)

    def words(
        self, letter: str, min_words: int, max_words: int, stops: float = 0.03
    ) -> str:
        num_words = round(
            min_words * (max_words / min_words) ** self.random.random() ** 0.6
        )
        return " ".join(
            letter * self.random.randint(2, 8) + "," * self.maybe(stops)
            for _ in range(num_words)
        )

    def wrapped(self, content: str, tag: str) -> str:
        return (
            f"<{tag}{self.wrapper_name()}>{content}</{tag}>"
            if self.maybe(0.45)
            else content
        )

    def wrapper_name(self) -> str:
        """Return an optional class attribute. Real wrappers are often named after a child, as in `has-sidebar`."""
        return self.name(
            self.random.choice(["content"] * 6 + ["sidebar", "header"])
        ) * self.maybe(0.35)

    def name(self, kind: str) -> str:
        return (
            f' class="{self.random.choice(NAME_KEYWORDS[kind])}"'
            if self.is_named
            else ""
        )

    def is_marked(self, kind: str) -> bool:
        return self.is_named or (self.is_semantic and kind in _SEMANTIC_TAGS)

    def some(self, probability: float, *kinds: str) -> str:
        return "".join(self.clutter(kind) for kind in kinds if self.maybe(probability))

    def maybe(self, probability: float) -> bool:
        return self.random.random() < probability

    def times(self, min_count: int, max_count: int) -> range:
        return range(self.random.randint(min_count, max_count))


def _wrap_in_tag(tag: str, content: str) -> str:
    return f"<{tag}>{content}</{tag}>"
