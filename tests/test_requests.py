"""Tests for decoding and scoring requests. The malformed payloads are synthetic test data."""

import json

import pytest

from lapsewatch.plans.scoring import score_requests, validate_requests
from lapsewatch.sources.files import join
from lapsewatch.sources.requests import REQUEST_FIELDS, decode_requests
from tests import brute_force
from tests.builders import DEFAULT_FEATURES, network_model, table
from tests.compare import to_sorted_dicts, to_sorted_tuples

VALID_PAYLOAD = json.dumps(DEFAULT_FEATURES)


def ending_with(members: str) -> str:
    """Return the valid payload with JSON `members` appended. Duplicate keys override earlier values."""
    return f"{VALID_PAYLOAD[:-1]}, {members}}}"


def requests(spark, payloads):
    return table(
        spark, "score_requests", *({"payload": payload} for payload in payloads)
    )


def decode_payloads(spark, payloads):
    return to_sorted_dicts(decode_requests(requests(spark, payloads)), "request_id")


def test_payload_must_be_single_valid_json_object(spark):
    payloads = [
        None,
        "",
        " ",
        "null",
        "5",
        '"text"',
        "[]",
        f"[{VALID_PAYLOAD}]",
        VALID_PAYLOAD[:-1],
        VALID_PAYLOAD.replace('"', "'"),
    ]
    payloads += [
        VALID_PAYLOAD + suffix
        for suffix in (
            " x",
            VALID_PAYLOAD,
            f",{VALID_PAYLOAD}",
            "]",
            "}",
            ",",
            ', "body": {}',
            "]}",
            "}]",
        )
    ]
    payloads += [
        ending_with(f'"extra": {text}')
        for text in ("NaN", "01", "+1", "1.", '"a\nb"', r'"\x"', "[1,]", "1,")
    ]
    faults = [
        (row["payload"], row["faults"]) for row in decode_payloads(spark, payloads)
    ]
    assert faults == [(text, ["payload"]) for text in payloads]


def test_accepts_any_formatting_extra_fields_and_unseen_categories(spark):
    payloads = [
        f" \n{json.dumps(dict(reversed(DEFAULT_FEATURES.items())), indent=2)}\r\n\t",
        ending_with('"extra": {"a": 1, "a": [null, {}]}, "GENDER": 5, "body": 1'),
        ending_with(f'"memo": "{"x" * 200_000}"'),
        ending_with(f'"extra": {"7" * 1500}'),
        ending_with(f'"extra": {"[" * 50_000}{"]" * 50_000}'),
        ending_with('"gender": ""'),
        ending_with('"gender": 5, "gender": "Other"'),
    ]
    assert [row["faults"] for row in decode_payloads(spark, payloads)] == [[]] * len(
        payloads
    )


@pytest.mark.parametrize(
    ("field", "accepted", "refused"),
    [
        (
            "tenure_qtr",
            {
                "1": 1,
                "12.0": 12,
                "1.2e1": 12,
                "1E2": 100,
                '"7"': 7,
                '"7.00"': 7,
                "9223372036854775807": 2**63 - 1,
            },
            [
                "0",
                "-1",
                "1.5",
                "9223372036854775808",
                "1e30",
                '" 7"',
                '"7\\n"',
                '"07"',
                '"+7"',
                "true",
                "null",
                "[1]",
            ],
        ),
        (
            "tenure_qtr",
            {
                "9.223372036854775807e18": 2**63 - 1,
                "9007199254740993e0": 2**53 + 1,
                f"1{'0' * 5000}e-5000": 1,
            },
            [
                "1.00000000000000000001e0",
                "9.223372036854775808e18",
                "1e-999999999",
                f"1e{'9' * 30}",
            ],
        ),
        (
            "annual_premium",
            {
                "-2": -2,
                "0.30000000000000004": 0.1 + 0.2,
                '"1e-3"': 0.001,
                "1e308": 1e308,
            },
            ["1e999", '"NaN"', '"Infinity"', '""', '".5"', "false", "{}"],
        ),
        (
            "gender",
            {'"1"': "1", '" male "': " male ", '"\\u00e9"': "é", '"null"': "null"},
            ["1", "true", "null", '["Male"]', '{"a": 1}', '{"a": 1, "a": 2}'],
        ),
    ],
)
def test_field_value_validation(spark, field, accepted, refused):
    rows = decode_payloads(
        spark, [ending_with(f'"{field}": {text}') for text in [*accepted, *refused]]
    )
    accepted_results = [(row[field], row["faults"]) for row in rows[: len(accepted)]]
    assert accepted_results == [(value, []) for value in accepted.values()]
    assert [row["faults"] for row in rows[len(accepted) :]] == [[field]] * len(refused)


def test_extra_field_does_not_change_decoded_values(spark):
    members = [
        '"annual_premium": 0.00001',
        '"annual_premium": -123456789012345678',
        '"gender": "{a}, é: [1"',
    ]
    members += [
        '"annual_premium": 0.12345678901234567891',
        '"tenure_qtr" :\n999999999999999999',
    ]
    base_payloads = [*map(ending_with, members), '{"gender":"Male"}']
    extended_payloads = [f'{payload[:-1]}, "extra": 1}}' for payload in base_payloads]
    values = [
        {**row, "request_id": None, "payload": None}
        for row in decode_payloads(spark, base_payloads + extended_payloads)
    ]
    assert values[: len(base_payloads)] == values[len(base_payloads) :]


def test_faults_are_listed_in_field_order(spark):
    assert decode_payloads(spark, ["{}"])[0]["faults"] == list(REQUEST_FIELDS)


def test_every_request_is_scored_or_quarantined(spark, out):
    model = network_model()
    unseen_features = {**DEFAULT_FEATURES, "gender": "male"}
    requests_df = requests(spark, [VALID_PAYLOAD, "oops", json.dumps(unseen_features)])
    scores = dict(
        to_sorted_tuples(
            score_requests(requests_df, model, out), "request_id", "lapse_prob"
        )
    )
    model_record = model.to_record()
    expected = {
        1: brute_force.score(model_record, DEFAULT_FEATURES),
        3: brute_force.score(model_record, unseen_features),
    }
    assert scores == pytest.approx(expected, abs=1e-12)
    rejected = spark.read.parquet(join(out, "rejected.parquet"))
    assert to_sorted_tuples(rejected, "request_id", "payload", "faults") == [
        (2, "oops", ["payload"])
    ]


def test_valid_requests_are_written_as_typed_table(spark, out):
    validate_requests(requests(spark, [VALID_PAYLOAD, "{}"]), out)
    assert to_sorted_dicts(spark.read.parquet(join(out, "valid.parquet"))) == [
        {"request_id": 1, **DEFAULT_FEATURES}
    ]
