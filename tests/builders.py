"""Builders for small test input tables. Rows specify only the relevant columns; the rest get default values."""

import itertools
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from lapsewatch.domain import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from lapsewatch.models.risk_model import RiskModel
from lapsewatch.operators.bounded import create_local_df
from lapsewatch.sources.schemas import TABLE_SCHEMAS, to_ddl

CATEGORY_VALUES = {
    "gender": ["Female", "Male", "__NA__"],
    "premium_frequency": ["Annual", "InfraAnnual", "Other"],
    "risk_state": ["NonSmoker", "Smoker"],
    "underwriting_age": ["Middle", "Old", "Young"],
    "living_place": ["Coast", "Hills", "__NA__"],
    "acc_death_rider": ["NoRider", "Rider"],
}
DEFAULT_CATEGORIES = {name: values[0] for name, values in CATEGORY_VALUES.items()}
DEFAULT_FEATURES = {"tenure_qtr": 12, **DEFAULT_CATEGORIES, "annual_premium": 0.5}

RUN_DATE = date(2007, 6, 30)
NEXT_MORNING = datetime(2007, 7, 1, 6)

_DEFAULTS = {
    "policies": {
        **DEFAULT_CATEGORIES,
        **dict.fromkeys(("surrender", "death", "other", "allcause"), 0),
        "issue_date": date(2000, 1, 1),
        "annual_premium": 0.5,
        "djia": 0.0,
    },
    "policy_snapshots": {
        **DEFAULT_FEATURES,
        "policy_id": 1,
        "as_of_date": RUN_DATE,
        "extracted_at": NEXT_MORNING,
        "admin_system": "main",
        "policy_status": "in_force",
        "issue_date": date(2004, 7, 1),
        "premium_usd": 900.0,
    },
    "payments": {
        "policy_id": 1,
        "entry_type": "paid",
        "recorded_at": datetime(2005, 1, 1),
        "amount_cents": 100,
    },
    "terminations": {
        "policy_id": 1,
        "cause": "lapse",
        "effective_date": RUN_DATE,
        "reported_at": NEXT_MORNING,
    },
    "score_log": {
        "policy_id": 1,
        "as_of_date": RUN_DATE,
        "model_name": "model",
        "model_version": "1",
        "feature_version": "1",
        "scored_at": NEXT_MORNING,
        "run_id": 1,
    },
    "score_requests": {"received_at": NEXT_MORNING, "caller": "portal"},
}
_ID_COLUMNS = {
    "policies": "policy_id",
    "policy_csv_lines": "line_id",
    "policy_snapshots": "snapshot_id",
    "payments": "payment_id",
    "service_events": "event_id",
    "terminations": "notice_id",
    "score_requests": "request_id",
    "holdout_predictions": "case_id",
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def table(spark: SparkSession, table_name: str, *rows: Mapping) -> DataFrame:
    """Create a DataFrame for an input table. The ID column defaults to a sequence starting at 1."""
    return create_local_df(
        spark, _fill_defaults(table_name, rows), to_ddl(TABLE_SCHEMAS[table_name])
    )


def frame(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema."""
    columns = create_local_df(spark, [], schema).columns
    return create_local_df(
        spark, (dict(zip(columns, row, strict=True)) for row in rows), schema
    )


def write_parquet_file(path: Path, table_name: str, rows: Iterable[Mapping]) -> str:
    """Write rows of an input table to a single Parquet file and return its path."""
    schema = pa.schema(
        {
            column: _ARROW_TYPES[dtype]
            for column, dtype in TABLE_SCHEMAS[table_name].items()
        }
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(_fill_defaults(table_name, rows), schema), path)
    return str(path)


def model_record(
    name: str,
    hidden: tuple[int, ...] = (12, 6),
    numbers: tuple[str, ...] = NUMERIC_FEATURES,
) -> dict:
    """Build a `saved_models` record with random weights. Without hidden layers, the model is a logistic regression."""
    rng = np.random.default_rng(len(name))
    embeddings = (
        [rng.normal(size=(len(values) + 1, 2)) for values in CATEGORY_VALUES.values()]
        if hidden
        else []
    )
    input_dim = (2 * len(embeddings) or sum(map(len, CATEGORY_VALUES.values()))) + len(
        numbers
    )
    layer_dims = list(itertools.pairwise([input_dim, *hidden, 1]))
    return {
        "model_name": name,
        "model_version": "1.0",
        "feature_version": "features-1",
        "cat_cols": list(CATEGORICAL_FEATURES),
        "cat_values": list(CATEGORY_VALUES.values()),
        "num_cols": list(numbers),
        "num_mean": [14.0, 0.1, 40.0][: len(numbers)],
        "num_std": [11.0, 0.9, 50.0][: len(numbers)],
        "embedding_tables": [embedding.tolist() for embedding in embeddings],
        "layer_weights": [
            rng.normal(0, 0.5, (n_out, n_in)).tolist() for n_in, n_out in layer_dims
        ],
        "layer_biases": [
            rng.normal(0.2, 0.2, n_out).tolist() for _, n_out in layer_dims
        ],
    }


def network_model(name: str = "network") -> RiskModel:
    return RiskModel.from_record(model_record(name))


def linear_model(name: str = "linear") -> RiskModel:
    return RiskModel.from_record(model_record(name, hidden=()))


def _fill_defaults(table_name: str, rows: Iterable[Mapping]) -> list[dict]:
    id_column = _ID_COLUMNS.get(table_name)
    return [
        {**_DEFAULTS.get(table_name, {}), id_column: row_id, **row}
        for row_id, row in enumerate(rows, 1)
    ]
