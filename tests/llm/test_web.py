"""All pages in these tests are synthetic."""

import html
import re
from itertools import product

import numpy as np
import pytest

from lapsewatch.llm import queries
from lapsewatch.llm.web.boosted_trees import fit_boosted_trees
from lapsewatch.llm.web.dom import Forest
from lapsewatch.llm.web.extraction import decode, fit_extractor
from lapsewatch.llm.web.layouts import CLUTTER_LETTER, MAIN_LETTER, PageLayout
from tests.compare import to_sorted_tuples
from tests.llm.corpus import table, with_conflicting_columns

FIRST_PARAGRAPH = "The river rose overnight, and by morning the lower meadows were under water. Farmers moved their herds uphill."
SECOND_PARAGRAPH = "Officials expect the level to fall by Friday, although more rain is forecast for the hills to the north."
ARTICLE_HTML = f"<h1>River floods</h1><p>{FIRST_PARAGRAPH}</p><p>Not yet.</p><p>{SECOND_PARAGRAPH}</p>"
MAIN_TEXT = f"River floods {FIRST_PARAGRAPH} Not yet. {SECOND_PARAGRAPH}"
NAV_LINKS_HTML = "<ul><li><a href=/>Home</a><li><a href=/n>News</a><li><a href=/s>Sport and leisure</a></ul>"
COMMENT_HTML = "<p>I have lived here for forty years, and in all that time nobody has repaired the dyke. Shameful.</p>"

PAGE_LAYOUTS = {
    "semantic": f"""<body><header><h1>Daily Example</h1><nav>{NAV_LINKS_HTML}</nav></header><main><article>{ARTICLE_HTML}</article>
        <section id="comments"><h2>Comments</h2><article>{COMMENT_HTML * 3}</article></section></main>
        <aside>{COMMENT_HTML}{NAV_LINKS_HTML}</aside><footer><p>All rights reserved.</p></footer>""",
    "named": f"""<div class="cookie-banner">We use cookies to improve your visit. <button>Fine</button></div>
        <div id="top">{NAV_LINKS_HTML}</div><div class="wrap has-sidebar"><div class="postBody">{ARTICLE_HTML}</div>
        <div class="sidebar">{COMMENT_HTML}</div></div><div class="comment-list">{COMMENT_HTML * 4}</div>
        <div id=footer>Imprint</div>""",
    "bare": f"<body><div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div>{NAV_LINKS_HTML}</div><div>Copyright Daily Example</div></body>",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<tr><td><a href=/i>Imprint</a> | <a href=/p>Privacy</a></table>",
    "interrupted": f"""<article><header><h1>River floods</h1></header><p>{FIRST_PARAGRAPH}
        <div class="ad">Boots, now half price.</div>
        <p>Not yet.<aside>{COMMENT_HTML}</aside><p>{SECOND_PARAGRAPH}<form><label>Your address</label><input></form>
        <footer>Filed under weather</footer><div class="comments">{COMMENT_HTML}</div></article>""",
    "fragment": ARTICLE_HTML,
}


def visible(page):
    return " ".join("".join(Forest.parse([page]).texts.values()).split())


@pytest.fixture(scope="module")
def extractor(spark, small_tables):
    return fit_extractor(queries.table(spark, small_tables, "pages"))


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p>un<b>bro</b><span class=x>ken</span><p>next<br>line</P>end",
            "unbroken next line end",
        ),
        (
            "&lt;p&gt; &amp;amp; &eacute;&#233;&#xE9; a < b &#" + "9" * 5000 + ";",
            "<p> &amp; ééé a < b \ufffd",
        ),
        (
            '<script>x="</p><p>no"</script ><style>p{}</style><title>no</title><!-- <p>no -->yes',
            "yes",
        ),
        (
            '<a title="a > b" href=x>link</a><p hidden>no</p><div style="display: none"><p>no</div>',
            "link",
        ),
        (
            "<svg/>a<svg><text>no</text></svg><select><option>no</select>b<script>unclosed",
            "a b",
        ),
        ("<b><p>a</b>b</p></div></b>c<div class=", "ab c"),
    ],
)
def test_parsed_text_matches_browser_rendering(page, text):
    assert visible(page) == text


def test_decode_returns_highest_scoring_consistent_labelling():
    rng = np.random.default_rng(0)
    for _ in range(50):
        parents, logits = [
            -1,
            *(int(rng.integers(node)) for node in range(1, 8)),
        ], rng.normal(size=8)
        candidates = product([False, True], repeat=8)
        candidates = (
            mask
            for mask in candidates
            if all(mask[parents[node]] >= mask[node] for node in range(1, 8))
        )
        assert tuple(decode(parents, logits)) == max(
            candidates, key=lambda mask: logits @ mask
        )


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).normal(size=(4, 4000)).astype(np.float32)
    labels = (features[0] > 0.5) != (features[1] > 0)
    model = fit_boosted_trees(
        features[:, :3000], labels[:3000], trees=30, depth=3, feature_share=1
    )
    assert np.mean((model.logits(features[:, 3000:]) > 0) == labels[3000:]) > 0.95


@pytest.mark.parametrize("site", PAGE_LAYOUTS)
def test_extracts_article_from_unseen_sites(extractor, site):
    assert extractor.texts([PAGE_LAYOUTS[site]]) == [MAIN_TEXT]


def test_accuracy_on_held_out_layouts(extractor):
    pages = [PageLayout(seed).html() for seed in range(10**6, 10**6 + 300)]
    extracted_text = "".join(extractor.texts(pages))
    visible_text = "".join(map(visible, pages))
    assert extracted_text.count(MAIN_LETTER) > 0.98 * visible_text.count(MAIN_LETTER)
    assert extracted_text.count(CLUTTER_LETTER) < 0.03 * visible_text.count(
        CLUTTER_LETTER
    )


def test_handles_edge_case_long_and_deeply_nested_pages(spark, extractor):
    long_page = f"<nav>{NAV_LINKS_HTML}</nav><article>{ARTICLE_HTML}{f'<p>{FIRST_PARAGRAPH}' * 20_000}</article>"
    nested_page = "<div>" * 20_000 + f"<article>{ARTICLE_HTML}</article>"
    cases = [
        (page, "") for page in (None, "", "<html>", f"<nav>{NAV_LINKS_HTML}</nav>")
    ]
    cases += [(long_page, MAIN_TEXT + f" {FIRST_PARAGRAPH}" * 20_000)]
    cases += [
        (nested_page, MAIN_TEXT),
        (ARTICLE_HTML, MAIN_TEXT),
        (ARTICLE_HTML, MAIN_TEXT),
    ]
    pages_df = with_conflicting_columns(
        table(spark, [(None, page) for page, _ in cases], "page_id bigint, html string")
    )
    assert to_sorted_tuples(extractor.extract(pages_df), "text") == sorted(
        (text,) for _, text in cases
    )
    assert (
        fit_extractor(pages_df.limit(0), layouts=20)
        .extract(pages_df.limit(0))
        .isEmpty()
    )


def test_query_returns_article_text_for_every_page(spark, medium_tables):
    def extract_article(page):
        article_html = re.search("(?s)<article>(.*)</article>", page)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())

    pages = to_sorted_tuples(queries.table(spark, medium_tables, "pages"))
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert to_sorted_tuples(queries.main_texts(spark, medium_tables)) == expected
