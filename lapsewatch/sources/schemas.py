"""Input table schemas and schema validation."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from lapsewatch.domain import CATEGORICAL_FEATURES
from lapsewatch.errors import InputError

Schema = Mapping[str, str]

# The policy fields included in raw exports, in file order.
POLICY_FIELDS = {
    "policy_id": "bigint",
    "issue_date": "date",
    "duration": "double",
    "acc_death_rider": "string",
    "gender": "string",
    "premium_frequency": "string",
    "risk_state": "string",
    "underwriting_age": "string",
    "living_place": "string",
    "annual_premium": "double",
    "djia": "double",
    "termination_cause": "string",
    "surrender": "int",
    "death": "int",
    "other": "int",
    "allcause": "int",
}

TABLE_SCHEMAS: Mapping[str, Schema] = {
    "policies": {
        **POLICY_FIELDS,
        "product_code": "string",
        "agent_id": "bigint",
        "channel": "string",
    },
    "policy_csv_lines": {
        "line_id": "bigint",
        "file_name": "string",
        "line_text": "string",
    },
    "policy_snapshots": {
        "policy_id": "bigint",
        "as_of_date": "date",
        "snapshot_id": "bigint",
        "extracted_at": "timestamp_ntz",
        "admin_system": "string",
        "policy_status": "string",
        "product_code": "string",
        "issue_date": "date",
        "tenure_qtr": "bigint",
        **dict.fromkeys(CATEGORICAL_FEATURES, "string"),
        "annual_premium": "double",
        "premium_usd": "double",
        "paid_to_date": "date",
    },
    "payments": {
        "payment_id": "bigint",
        "policy_id": "bigint",
        "entry_type": "string",
        "due_date": "date",
        "entry_date": "date",
        "recorded_at": "timestamp_ntz",
        "amount_cents": "bigint",
    },
    "service_events": {
        "event_id": "bigint",
        "policy_id": "bigint",
        "event_type": "string",
        "occurred_at": "timestamp_ntz",
        "recorded_at": "timestamp_ntz",
    },
    "terminations": {
        "policy_id": "bigint",
        "notice_id": "bigint",
        "cause": "string",
        "effective_date": "date",
        "reported_at": "timestamp_ntz",
    },
    "score_log": {
        "policy_id": "bigint",
        "as_of_date": "date",
        "model_name": "string",
        "lapse_risk": "double",
        "model_version": "string",
        "feature_version": "string",
        "scored_at": "timestamp_ntz",
        "run_id": "bigint",
    },
    "score_requests": {
        "request_id": "bigint",
        "received_at": "timestamp_ntz",
        "caller": "string",
        "payload": "string",
    },
    "holdout_predictions": {
        "model_name": "string",
        "split": "string",
        "case_id": "bigint",
        "y_true": "int",
        "y_prob": "double",
    },
    "products": {
        "product_code": "string",
        "product_type": "string",
        "term_years": "int",
        "level_years": "int",
        "conversion_years": "int",
        "reprice_months": "int",
        "rate_increase_percent": "double",
        "margin_saved": "double",
        "save_rate": "double",
        "contact_cost": "double",
    },
    "macro_releases": {
        "quarter_end": "date",
        "published_on": "date",
        "unemployment_rate": "double",
        "interest_rate": "double",
        "inflation_rate": "double",
        "market_return": "double",
    },
}

# Narrower types that can be losslessly upcast to each declared type.
_UPCASTABLE_FROM = {
    "bigint": ("tinyint", "smallint", "int"),
    "int": ("tinyint", "smallint"),
    "double": ("tinyint", "smallint", "int", "float"),
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def require_columns(df: DataFrame, columns: Iterable[str], source_name: str) -> None:
    present = set(df.columns)
    missing = [name for name in columns if name not in present]
    if missing:
        raise InputError(
            f"Required columns are missing from {source_name}: {', '.join(missing)}"
        )


def enforce_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Select and upcast an input table's declared columns, raising if any is missing or has an incompatible type."""
    schema = TABLE_SCHEMAS[table_name]
    require_columns(df, schema, table_name)
    actual_types = dict(df.dtypes)
    if list(actual_types.items()) == list(schema.items()):
        return df
    type_mismatches = [
        f"{name} is {actual_types[name]}, not {dtype}"
        for name, dtype in schema.items()
        if actual_types[name] not in (dtype, *_UPCASTABLE_FROM.get(dtype, ()))
    ]
    if type_mismatches:
        raise InputError(
            f"Columns of {table_name} have the wrong type: {'; '.join(type_mismatches)}"
        )
    return df.selectExpr(
        *(f"CAST({name} AS {dtype}) AS {name}" for name, dtype in schema.items())
    )
