"""Parse and validate scoring requests, whose `payload` is a JSON object with the eight features."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.domain import CATEGORICAL_FEATURES
from lapsewatch.functions.arrays import matching_condition_names
from lapsewatch.functions.numbers import finite, holds
from lapsewatch.sources import exact_json

# Required fields, in the order they are reported in `faults`.
REQUEST_FIELDS = ("tenure_qtr", *CATEGORICAL_FEATURES, "annual_premium")

_STRING_FIELDS_DDL = ", ".join(f"{name} string" for name in REQUEST_FIELDS)

# Fast-path payloads: only known fields, in any order, each with its expected type (short number or unescaped string).
_WHITESPACE = r"[ \t\r\n]*+"
_SIMPLE_VALUE_PATTERNS = {
    "|".join(CATEGORICAL_FEATURES): r'"[^"\\\x00-\x1f]*+"',
    "tenure_qtr": r"[1-9]\d{0,17}+",
    "annual_premium": r"-?(?:0|[1-9]\d{0,17}+)(?:\.\d{1,20}+)?",
}
_SIMPLE_MEMBER_PATTERN = "|".join(
    f'"(?:{names})"{_WHITESPACE}:{_WHITESPACE}{value}{_WHITESPACE}'
    for names, value in _SIMPLE_VALUE_PATTERNS.items()
)
_SIMPLE_OBJECT_PATTERN = rf"\A\{{{_WHITESPACE}(?:{_SIMPLE_MEMBER_PATTERN})(?:,{_WHITESPACE}(?:{_SIMPLE_MEMBER_PATTERN}))*+\}}\z"


def decode_requests(requests_df: DataFrame) -> DataFrame:
    """Add the typed features, a `faults` array and `is_valid` to a batch or streaming DataFrame of requests.

    If the payload is not exactly one well-formed JSON object, `faults` contains only 'payload'. Otherwise it
    lists each field that is missing, null or of the wrong type. Categories must be strings, but need not have
    been seen in training. The premium must be a finite number and the tenure an integer of at least 1; both
    may also be numeric strings. Extra fields are ignored.

    Nearly all payloads are simple enough to parse in the JVM. Spark's parser rounds some numbers and rejects
    very long numbers and deep nesting, so the remaining payloads fall back to an exact Python parser.
    """
    is_simple = F.col("_is_plain")
    payload = F.col("payload")
    parsed_df = requests_df.withColumn(
        "_is_plain", holds(payload.rlike(_SIMPLE_OBJECT_PATTERN))
    ).withColumns(
        {
            "_plain": F.from_json(F.when(is_simple, payload), _STRING_FIELDS_DDL),
            "_exact": _parse_payload_strict(F.when(~is_simple, payload)),
        }
    )
    string_cols = {
        name: F.coalesce(f"_plain.{name}", f"_exact.{name}") for name in REQUEST_FIELDS
    }
    typed_df = parsed_df.withColumns(
        string_cols
        | {
            "tenure_qtr": string_cols["tenure_qtr"].try_cast("bigint"),
            "annual_premium": finite(string_cols["annual_premium"]),
        }
    )
    fault_conditions = {name: F.isnull(name) for name in REQUEST_FIELDS} | {
        "tenure_qtr": ~holds(F.col("tenure_qtr") >= 1)
    }
    faults = F.when(
        is_simple | F.col("_exact.is_object"),
        matching_condition_names(fault_conditions),
    ).otherwise(F.array(F.lit("payload")))
    validated_df = typed_df.withColumn("faults", faults).withColumn(
        "is_valid", F.size("faults") == 0
    )
    return validated_df.drop("_is_plain", "_plain", "_exact")


def get_valid_requests(decoded_df: DataFrame) -> DataFrame:
    return decoded_df.filter("is_valid").select("request_id", *REQUEST_FIELDS)


def get_rejected_requests(decoded_df: DataFrame) -> DataFrame:
    return decoded_df.filter("NOT is_valid").select(
        "request_id", "received_at", "caller", "payload", "faults"
    )


def _parse_payload_strict(payload: Column) -> Column:
    """Parse a payload into a struct with an `is_object` flag and each correctly typed field as a string."""
    parsers = dict.fromkeys(CATEGORICAL_FEATURES, exact_json.string_in)
    parsers |= {
        "tenure_qtr": exact_json.whole_number_in,
        "annual_premium": exact_json.number_in,
    }
    arrow_type = pa.struct(
        {"is_object": pa.bool_(), **dict.fromkeys(REQUEST_FIELDS, pa.string())}
    )

    def parse_payload(text: str | None) -> dict:
        tokens = exact_json.members(text) if text else None
        if tokens is None:
            return {"is_object": False}
        return {"is_object": True} | {
            name: parser(tokens.get(name, "")) for name, parser in parsers.items()
        }

    @F.arrow_udf(f"is_object boolean, {_STRING_FIELDS_DDL}")
    def parse_payloads_udf(payloads: pa.Array) -> pa.Array:
        return pa.array(list(map(parse_payload, payloads.to_pylist())), arrow_type)

    return parse_payloads_udf(payload)
