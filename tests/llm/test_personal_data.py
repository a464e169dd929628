"""All names, addresses and numbers in these tests are synthetic."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lapsewatch.llm import queries
from lapsewatch.llm.personal_data import (
    DisclosureSettings,
    entities,
    find_revealing_terms,
    sanitise,
)
from tests.compare import index_by_key, get_query_plan, to_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    table,
    with_conflicting_columns,
)


def extract_digits(value):
    return [int(digit) for digit in re.sub("[^0-9]", "", value)]


def is_card(value):
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(value)))
    )
    return 13 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def expected_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_spans_match_reference_regexes_on_fuzzed_text(spark):
    fragments = [
        "a@b.c",
        "_d@e.f",
        "1.2.3.4",
        "256",
        "0000000000007",
        "4111 1111-1111 1111",
        "+1 (555) 010-0199",
    ]
    fragments += ["é\U0001f600", *"@.-+ (_x19\n"]
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(1500)
    ] + EDGE_CASE_TEXTS[:-1]
    rows = (
        documents(spark, texts)
        .select("text", entities(F.col("text")).alias("spans"))
        .collect()
    )
    assert {span.kind for row in rows for span in row.spans} == REFERENCE_RULES.keys()
    for row in rows:
        assert [
            (span.kind, span.start, span.end) for span in row.spans
        ] == expected_spans(row.text), row.text


def test_redacts_entities_in_edge_case_overlapping_and_long_texts(spark):
    cases = {
        "\ufeff\U0001f600 a@b.example\ufeff 192.0.2.1.": "\ufeff\U0001f600 [EMAIL]\ufeff [IP].",
        "4111111111111111@b.example": "[EMAIL]",
        "+1 555 010 0199@b.example!": "[PHONE][EMAIL]!",
        "4111 1111 1111 1112 and 1.2.3.999": "4111 1111 1111 1112 and 1.2.3.999",
        "é 192.0.2.1 and" * 5000: "é [IP] and" * 5000,
        "a@b" + ".c" * 50_000: "[EMAIL]",
        **{
            text: text
            for text in (
                *EDGE_CASE_TEXTS,
                "1 " * 100_000,
                "7" * 200_000 + ".",
                "x" * 200_000 + " @",
            )
        },
    }
    input_df = with_conflicting_columns(documents(spark, cases))
    redacted_df = sanitise(input_df)
    assert redacted_df.columns == input_df.columns
    assert to_sorted_tuples(redacted_df, "doc_id", "text", "found") == [
        (i, text, "mine") for i, text in enumerate(cases.values())
    ]
    assert not re.search("Python|Arrow|Pandas", get_query_plan(redacted_df))


def test_handles_null_ids_duplicate_rows_and_empty_input(spark):
    df = table(
        spark,
        [(None, "a@b.example")] * 2 + [(1, "clean")] * 2,
        "doc_id bigint, text string",
    )
    assert (
        to_sorted_tuples(sanitise(df)) == [(None, "[EMAIL]")] * 2 + [(1, "clean")] * 2
    )
    assert sanitise(df.limit(0), spans="spans").isEmpty()


@pytest.fixture(scope="module")
def letters(spark):
    """Return a corpus where two names always accompany one email address and a third appears with another only in duplicates."""
    signed_texts = [
        f"{prose(seed, 30)} Quorla Kazimar, k@b.example {prose(-seed, 30)}"
        for seed in range(1, 10)
    ]
    duplicates = ["Xanthe x@b.example"] * 5
    return documents(
        spark,
        [
            *signed_texts,
            "Kazimar was here",
            *duplicates,
            *(prose(seed, 200) for seed in range(20, 80)),
        ],
    )


def test_disclosure_is_mutual_information_over_information_content(letters):
    p_entity, p_term = 9 / 76, 10 / 76
    disclosure = math.log(p_entity / (p_entity * p_term)) / -math.log(p_entity)
    # Many words start with "k", so that prefix is safe to keep. No other word starts with "q", so it is fully redacted.
    assert to_sorted_tuples(find_revealing_terms(letters)) == [
        ("kazimar", pytest.approx(disclosure), "k***"),
        ("quorla", 1, "[REDACTED]"),
    ]


def test_masks_revealing_terms_and_leaves_clean_documents_unchanged(letters):
    before = dict(to_sorted_tuples(letters))
    after = index_by_key(sanitise(letters, spans="spans"), "doc_id")
    assert after[0].text == before[0].replace(
        "Quorla Kazimar, k@b.example", "[REDACTED] k***, [EMAIL]"
    )
    assert [before[0][span.start : span.end] for span in after[0].spans] == [
        "k@b.example",
        "Quorla",
        "Kazimar",
    ]
    assert after[9].text == "k*** was here"
    assert [(span.kind, span.start, span.end) for span in after[9].spans] == [
        ("term", 0, 7)
    ]
    assert after[10].text == "Xanthe [EMAIL]"
    assert all(
        after[doc_id].text == before[doc_id] and not after[doc_id].spans
        for doc_id in range(15, 75)
    )


def test_redacts_revealing_term_adjacent_to_entity(spark, letters):
    adjacent_df = table(spark, [(-1, "Quorla192.0.2.1")], "doc_id bigint, text string")
    assert to_sorted_tuples(
        sanitise(letters.union(adjacent_df)).where("doc_id = -1"), "text"
    ) == [("[REDACTED][IP]",)]


def test_detects_names_far_from_email_and_in_repeated_signature(spark):
    signature = f"{prose(0, 40)} Xanthe x@b.example"
    texts = [f"Quorla {prose(seed, 200)} q@b.example" for seed in range(1, 4)]
    texts += [f"{prose(seed, 30)} {signature}" for seed in range(4, 7)]
    texts += [prose(seed, 2000) for seed in range(20, 80)]
    terms_df = find_revealing_terms(documents(spark, texts))
    assert to_sorted_tuples(terms_df) == [
        ("quorla", 1, "[REDACTED]"),
        ("xanthe", 1, "[REDACTED]"),
    ]


@pytest.mark.parametrize(
    "rule",
    [
        DisclosureSettings(),
        DisclosureSettings(threshold=0.6, min_contexts=2, general_chars=4),
    ],
)
def test_revealing_terms_match_brute_force_cooccurrence_counts(spark, rule):
    rng = random.Random(2)
    addresses = [f"a{i}@b.example" for i in range(12)]
    corpus = [
        (
            prose(seed, 60),
            set(
                rng.choices(addresses, [2**-i for i in range(12)], k=rng.randint(0, 3))
            ),
        )
        for seed in range(150)
    ]
    corpus += corpus[:20] * 2
    doc_freq = Counter(term for text, _ in corpus for term in set(text.split()))
    max_disclosure, redacted_terms = {}, set()
    for address in addresses:
        texts = [text for text, mentions in corpus if address in mentions]
        joint_freq = Counter(term for text in texts for term in set(text.split()))
        for term, num_contexts in Counter(
            term for text in set(texts) for term in set(text.split())
        ).items():
            info_content = -math.log(len(texts) / (len(corpus) + 1))
            disclosure = 1 + math.log(joint_freq[term] / doc_freq[term]) / info_content
            if num_contexts >= rule.min_contexts and disclosure >= rule.threshold:
                max_disclosure[term] = max(disclosure, max_disclosure.get(term, 0))
                same_prefix = [
                    other
                    for other in doc_freq
                    if other[: rule.general_chars] == term[: rule.general_chars]
                ]
                p_given_prefix = sum(joint_freq[other] for other in same_prefix) / sum(
                    doc_freq[other] for other in same_prefix
                )
                if (
                    len(term) <= rule.general_chars
                    or 1 + math.log(p_given_prefix) / info_content >= rule.threshold
                ):
                    redacted_terms.add(term)

    terms_df = find_revealing_terms(
        documents(spark, [" ".join([text, *mentions]) for text, mentions in corpus]),
        rule,
    )
    assert max_disclosure and to_sorted_tuples(terms_df) == [
        (
            term,
            pytest.approx(disclosure),
            (
                "[REDACTED]"
                if term in redacted_terms
                else f"{term[: rule.general_chars]}***"
            ),
        )
        for term, disclosure in sorted(max_disclosure.items())
    ]


def test_query_reports_spans_for_every_document(spark, small_tables):
    actual = index_by_key(queries.personal_data_spans(spark, small_tables), "doc_id")
    assert any(row.spans for row in actual.values())
    for doc_id, text in to_sorted_tuples(
        queries.table(spark, small_tables, "documents"), "doc_id", "text"
    ):
        spans = expected_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES)
        assert actual[doc_id][:-1] == (
            doc_id,
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        )
        assert actual[doc_id].spans.startswith(serialized_spans)
