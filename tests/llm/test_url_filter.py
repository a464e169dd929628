import numpy as np
import pyarrow as pa
import pytest
import xxhash

from lapsewatch.llm.url_filter import (
    MAX_INDEX_BYTES,
    DigestArray,
    apply_url_rules,
    build_host_blocklist,
)
from tests.compare import get_query_plan, to_sorted_tuples
from tests.llm.corpus import table, with_conflicting_columns

# All hosts and URLs in these tests are synthetic.
RULES = [
    ("net", "/", "block"),
    ("Example.NET", "/en/", "allow"),
    ("example.com", "/dé/", "block"),
    ("org", "/a-long-path/", "allow"),
    ("x.org", None, "block"),
    ("a.test", "/", "allow"),
    ("test", "/ab", "block"),
    ("both.test", "/", "allow"),
    ("both.test", "/", "block"),
    (None, "/", "block"),
    ("com", "/", "perhaps"),
    ("example.co", "m/", "block"),
]
CASES = [
    ("http://a.b.NET/x", "a.b.net", "/x", "net/", "block"),
    (
        "https://www.example.net/en/1?x=/de/",
        "www.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    ("https://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("https://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
    ("https://example.net?q=/en/", "example.net", "", None, "allow"),
    (
        "https://example.com/dé/x#y?z",
        "example.com",
        "/dé/x",
        "example.com/dé/",
        "block",
    ),
    ("https://example.com/", "example.com", "/", None, "allow"),
    (
        "https://x.org/a-long-path/1",
        "x.org",
        "/a-long-path/1",
        "org/a-long-path/",
        "allow",
    ),
    ("https://x.org", "x.org", "", "x.org", "block"),
    ("https://a.test/ab", "a.test", "/ab", "a.test/", "allow"),
    ("https://both.test/", "both.test", "/", "both.test/", "block"),
    ("x://ÄB.internet/\n/a://b.net/", "Äb.internet", "/\n/a://b.net/", None, "allow"),
    (
        "https://" + "a." * 30_000 + "net/" + "p" * 30_000,
        "a." * 30_000 + "net",
        "/" + "p" * 30_000,
        "net/",
        "block",
    ),
    (
        "https://me@m.listed.example.:8080/",
        "me@m.listed.example.:8080",
        "/",
        None,
        "block",
    ),
    (
        "https://listed.example.net/en/",
        "listed.example.net",
        "/en/",
        "example.net/en/",
        "allow",
    ),
    ("example.net/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


@pytest.fixture
def rules(spark):
    return table(spark, RULES, "host string, path string, verdict string")


@pytest.fixture
def pages(spark):
    return table(
        spark,
        [(i, case[0]) for i, case in enumerate(CASES)],
        "page_id bigint, url string",
    )


@pytest.mark.parametrize("max_index_bytes", [MAX_INDEX_BYTES, 0])
def test_applies_longest_matching_rule_then_falls_back_to_blocklist(
    spark, pages, rules, max_index_bytes
):
    blocklist_df = table(
        spark,
        [("listed.example", None), ("listed.example.net", "/")],
        "host string, path string",
    )
    result_df = apply_url_rules(
        with_conflicting_columns(pages), rules, blocklist_df, max_index_bytes
    )
    actual = to_sorted_tuples(
        result_df, "page_id", "url", "host", "path", "rule", "verdict", "found"
    )
    assert actual == [(i, *case, "mine") for i, case in enumerate(CASES)]
    assert ("Join" in get_query_plan(result_df)) == (max_index_bytes == 0)


def test_resolves_hash_collisions_by_comparing_stored_keys():
    digests = np.array([xxhash.xxh64_intdigest(b"wanted", 42)] * 3, np.uint64).view(
        np.int64
    )
    index = DigestArray(
        pa.record_batch({"digest": digests, "key": ["other", "wanted", "third"]})
    )
    assert index.find(["absent", "wanted"]).tolist() == [-1, 1]
    assert DigestArray(index.entries[:1]).find(["wanted"]).tolist() == [-1]


def test_large_blocklist_blocks_exactly_the_listed_hosts(spark, rules):
    blocklist_df = spark.range(0, 100_000, 2).selectExpr(
        "concat('site', id, '.example') AS host", "'/' AS path"
    )
    pages_df = spark.range(0, 100_000, 7).selectExpr(
        "id", "concat('http://www.site', id, '.example/x') AS url"
    )
    assert (
        apply_url_rules(pages_df, rules, blocklist_df)
        .filter("(verdict = 'block') != (id % 2 = 0)")
        .isEmpty()
    )


def test_handles_empty_tables(pages, rules):
    assert set(
        to_sorted_tuples(apply_url_rules(pages, rules.limit(0)), "rule", "verdict")
    ) == {(None, "allow")}
    assert apply_url_rules(
        pages.limit(0), rules, build_host_blocklist(pages.limit(0))
    ).isEmpty()


def test_host_blocklist_matches_whole_keywords_only(spark):
    urls = [
        "http://m.Casino-24.example/a",
        "http://u@ads.news.example:80",
        "http://essex.example",
        "http://a.bet",
    ]
    urls += [None, ""]
    blocklist_df = build_host_blocklist(table(spark, zip(urls), "url string"))
    assert to_sorted_tuples(blocklist_df) == [
        ("ads.news.example", ""),
        ("casino-24.example", ""),
    ]
