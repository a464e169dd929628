"""Node features for main-content extraction, derived from the markup and text of each node and its DOM context."""

import re
from functools import cached_property, lru_cache

import numpy as np

from lapsewatch.llm.vectors import lengths_to_offsets
from lapsewatch.llm.web.dom import HEADING_TAGS, INLINE_TAGS, PAGE, TEXT, Forest

# Keywords that commonly identify page sections in class, id and role attributes.
NAME_KEYWORDS = {
    "content": "article blog body content entry main post story text".split(),
    "menu": "breadcrumb breadcrumbs crumbs menu menubar nav navbar navigation pager pagination skip toolbar".split(),
    "header": "hdr head header logo masthead top topbar".split(),
    "footer": "bottom colophon contentinfo copyright foot footer ftr legal".split(),
    "sidebar": "aside complementary popular rail recommended related side sidebar tags trending widget".split(),
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice notification overlay popup".split(),
    "advert": "ad ads adsense advert advertisement advertising banner promo promotion sponsor sponsored".split(),
    "form": "form login newsletter search share sharing signup social subscribe".split(),
    "comments": "comment comments discussion disqus feedback replies reply respond responses reviews".split(),
}
TAG_GROUPS = {
    "text": {TEXT},
    "frame": {PAGE, "html", "body"},
    "paragraph": {"p", "blockquote", "pre", "figure", "figcaption"},
    "heading": HEADING_TAGS,
    "list": {"ul", "ol", "dl", "li", "dt", "dd"},
    "table": {"table", "thead", "tbody", "tfoot", "tr", "td", "th", "caption"},
    "inline": INLINE_TAGS,
    **{f"<{tag}>": {tag} for tag in ("h1", "article", "main", "header", "form")},
    "<aside>": {"aside", "dialog", "footer", "menu", "nav"},
}
FLAGS = (*TAG_GROUPS, *NAME_KEYWORDS)

_BOILERPLATE_FLAGS = (
    "<aside>",
    "<form>",
    "menu",
    "footer",
    "sidebar",
    "notice",
    "advert",
    "form",
    "comments",
)
_CONTENT_FLAGS = ("<h1>", "<article>", "<main>", "content")
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class NodeArrays:
    """Array representation of a DOM forest.

    Nodes are in document order, so each subtree is a contiguous range and can be aggregated with prefix sums.
    """

    def __init__(self, forest: Forest):
        self.forest = forest
        self.index = np.arange(len(forest.tags))
        self.is_root = np.array(forest.parents) < 0
        self.parents = np.where(self.is_root, self.index, forest.parents)
        self.roots = np.maximum.accumulate(self.index * self.is_root)
        ends = (self.index + 1).tolist()
        for node, parent in zip(
            reversed(range(len(ends))), reversed(self.parents.tolist())
        ):
            ends[parent] = max(ends[parent], ends[node])
        self.ends = np.array(ends)
        bitmasks = np.fromiter(
            map(_encode_flags, forest.tags, forest.names), np.int64, len(ends)
        )
        self.flags = {name: bitmasks >> bit & 1 for bit, name in enumerate(FLAGS)}

    def within(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node's subtree."""
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[self.ends] - prefix_sums[:-1]

    def around(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node and its ancestors."""
        return np.cumsum(values - np.bincount(self.ends, values, len(values) + 1)[:-1])

    def of_texts(self, values: list[int]) -> np.ndarray:
        """Scatter one value per text node into an array over all nodes, with 0 for element nodes."""
        node_values = np.zeros(len(self.index), np.int64)
        node_values[list(self.forest.texts)] = values
        return node_values

    @cached_property
    def own_chars(self) -> np.ndarray:
        return self.of_texts(
            [len(text.strip()) + 1 for text in self.forest.texts.values()]
        )

    @cached_property
    def is_clutter(self) -> np.ndarray:
        """Mask of nodes marked up as boilerplate, excluding wrappers that contain an <h1> or <main>."""
        has_boilerplate_flag = sum(self.flags[name] for name in _BOILERPLATE_FLAGS) > 0
        return has_boilerplate_flag & (
            self.within(self.flags["<h1>"] + self.flags["<main>"]) == 0
        )

    def features(self) -> np.ndarray:
        """Return the feature matrix, with one row per feature and one column per node."""
        flags = self.flags
        parents = self.parents
        roots = self.roots
        chars = self.within(self.own_chars)
        subtree_size = self.ends - self.index
        link_density = _safe_divide(
            self.within(np.array(self.forest.link_chars)), chars
        )
        punctuation = self.of_texts(
            [sum(map(text.count, ".,。")) for text in self.forest.texts.values()]
        )
        boilerplate_depth = self.around(self.is_clutter)
        content_chars = self.within(
            np.maximum(self.own_chars - self.forest.link_chars, 0)
            * (boilerplate_depth == 0)
        )
        content_share = _safe_divide(content_chars, content_chars[roots])
        n_children = np.bincount(parents, ~self.is_root, len(parents))
        n_paragraphs = np.bincount(parents, flags["paragraph"], len(parents))
        chars_before = lengths_to_offsets(self.own_chars)[:-1]
        titles_before = lengths_to_offsets(flags["<h1>"])[:-1]
        # A text node uses the same enclosing block as its parent element.
        blocks = np.where(flags["text"], parents[parents], parents)
        n_titles = np.bincount(parents, flags["<h1>"], len(parents))
        # User comments start with a short author name, whereas an article starts with its title.
        next_text = np.minimum.accumulate(
            np.where(flags["text"], self.index, self.index[-1])[::-1]
        )[::-1]
        first_text_chars = self.own_chars[next_text]
        title_start_depth = self.around(flags["<h1>"][parents[next_text]])
        content_flag_counts = [
            self.within(flags[name] * (boilerplate_depth == 0))
            for name in _CONTENT_FLAGS
        ]
        return np.array(
            [
                *flags.values(),
                # Ancestor, descendant and page-level features.
                *(
                    self.around(flags[name])
                    for name in (
                        *_CONTENT_FLAGS,
                        "paragraph",
                        "heading",
                        "list",
                        "table",
                    )
                ),
                self.around(flags["<header>"] + flags["header"]),
                *content_flag_counts,
                *(counts[parents] - counts for counts in content_flag_counts),
                *(counts[roots] for counts in content_flag_counts),
                self.is_clutter,
                boilerplate_depth,
                *(
                    self.around(self.is_clutter * flags[name])
                    for name in ("sidebar", "<form>")
                ),
                self.around(
                    self.is_clutter
                    * (self.within(flags["<article>"] + flags["content"]) == 0)
                ),
                _safe_divide(content_chars[roots], chars[roots]),
                self.around(np.ones(len(subtree_size))),
                # Subtree text length and density features.
                chars,
                _safe_divide(chars, subtree_size),
                _safe_divide(chars, chars[roots]),
                _safe_divide(self.within(punctuation), chars),
                link_density,
                content_share,
                n_children,
                n_paragraphs,
                # Sibling and position features.
                *(
                    feature[blocks]
                    for feature in (n_titles, n_paragraphs, content_share, link_density)
                ),
                *(
                    first_text_chars[nodes]
                    for nodes in (self.index, blocks, parents[blocks])
                ),
                title_start_depth,
                n_children[parents],
                n_paragraphs[parents],
                link_density[parents],
                content_share[parents],
                _safe_divide(chars, chars[parents]),
                _safe_divide(chars_before - chars_before[parents], chars[parents]),
                _safe_divide(chars_before - chars_before[roots], chars[roots]),
                titles_before - titles_before[roots],
            ],
            np.float32,
        )

    def marked_main_text(self) -> np.ndarray:
        """Return a mask of the non-boilerplate text nodes inside each page's <article>.

        The mask is all false for a page that does not have exactly one <article> outside boilerplate.
        """
        outside_boilerplate = self.around(self.is_clutter) == 0
        articles = self.flags["<article>"] * outside_boilerplate
        has_single_article = self.within(articles)[self.roots] == 1
        return (
            (self.own_chars > 0)
            & outside_boilerplate
            & has_single_article
            & (self.around(articles) > 0)
        )


@lru_cache(maxsize=2**14)
def _encode_flags(tag: str, names: str) -> int:
    tokens = {token.lower() for token in _NAME_TOKEN_PATTERN.findall(names)}
    flags = [tag in tags for tags in TAG_GROUPS.values()] + [
        not tokens.isdisjoint(kw) for kw in NAME_KEYWORDS.values()
    ]
    return sum(flag << bit for bit, flag in enumerate(flags))


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
