"""Export and ingest policies, and build the panel from them."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.domain import MARKET_CHANGE_COL, TARGETS
from lapsewatch.features.panel import PanelSettings, build_panel, repartition_policies
from lapsewatch.features.profiles import split_summary
from lapsewatch.operators.bounded import collect_bounded
from lapsewatch.operators.execution import (
    run_concurrently,
    materialize,
    repartition_for_parallelism,
)
from lapsewatch.sources import files, policy_csv
from lapsewatch.sources.policy_files import read_policies, to_raw, write_raw
from lapsewatch.sources.schemas import POLICY_FIELDS, to_ddl, require_columns
from lapsewatch.sources.tables import is_parquet, read_table, write_table

MANIFEST_FILE = "manifest.json"

_MANIFEST_SETTING_TYPES = {
    "horizon_qtrs": "int",
    "include_djia": "boolean",
    "censor_date": "date",
    "train_end": "date",
    "val_end": "date",
    "duration_scale": "int",
    "raw_path": "string",
    "out_path": "string",
}

# Data types of the panel's non-string columns.
_PANEL_TYPES = {
    **dict.fromkeys(
        ("policy_id", "tenure_qtr", "as_of_year", "as_of_quarter"), "bigint"
    ),
    **dict.fromkeys(("issue_date", "as_of_date"), "date"),
    **dict.fromkeys(("annual_premium", MARKET_CHANGE_COL), "double"),
    **dict.fromkeys(TARGETS, "int"),
}


def export_policies(policies: DataFrame, out_path: str, *extra_paths: str) -> DataFrame:
    """Write the policies with raw column names and new IDs to each path, as Parquet or CSV by file extension.

    Returns the last export, read back with the standard column names.
    """
    raw_df = to_raw(policies)
    for path in (out_path, *extra_paths):
        written_df = write_raw(raw_df, path)
        # Parquet is lossless, so later exports reuse it instead of recomputing the row IDs.
        raw_df = written_df if is_parquet(path) else raw_df
    return written_df.toDF(*POLICY_FIELDS)


def ingest_policy_csv(spark: SparkSession, raw_path: str, out_dir: str) -> DataFrame:
    """Parse raw CSV files and write the valid policies, rejected lines and duplicate IDs."""
    parsed = _parse_policy_csv(spark, raw_path)

    def write_policies() -> DataFrame:
        accepted = policy_csv.get_accepted_policies(parsed).withColumnRenamed(
            "duration", "duration_raw"
        )
        written_df = write_table(accepted, files.join(out_dir, "policies.parquet"))
        write_table(
            policy_csv.repeated_ids(written_df),
            files.join(out_dir, "repeated_ids.parquet"),
        )
        return written_df

    return run_concurrently(
        spark, write_policies, lambda: _write_rejected_lines(parsed, out_dir)
    )[0]


def build_policy_panel(
    spark: SparkSession,
    raw_path: str,
    out_path: str,
    settings: PanelSettings = PanelSettings(),
    multi_line: bool = False,
) -> DataFrame:
    """Build the panel from a Parquet or CSV policy table, write it with a manifest, and return the written panel."""
    return _write_panel(
        read_policies(spark, raw_path, multi_line), raw_path, out_path, settings
    )


def build_panel_from_csv(
    spark: SparkSession,
    raw_path: str,
    out_path: str,
    settings: PanelSettings = PanelSettings(),
) -> DataFrame:
    """Like `build_policy_panel`, but quarantine invalid CSV lines in the panel's parent directory."""
    parsed = _parse_policy_csv(spark, raw_path)
    return run_concurrently(
        spark,
        lambda: _write_panel(
            materialize(policy_csv.get_accepted_policies(parsed)),
            raw_path,
            out_path,
            settings,
        ),
        lambda: _write_rejected_lines(parsed, files.parent(out_path)),
    )[0]


def read_panel(spark: SparkSession, path: str, *required_cols: str) -> DataFrame:
    """Read a saved panel and drop rows with a null split. Raises if any of `required_cols` is missing."""
    panel = read_table(spark, path)
    if not is_parquet(path):
        panel = read_table(
            spark,
            path,
            to_ddl({name: _PANEL_TYPES.get(name, "string") for name in panel.columns}),
        )
    require_columns(
        panel,
        ["policy_id", "tenure_qtr", "split", *required_cols],
        f"the panel at {path}",
    )
    return repartition_for_parallelism(panel.filter("split IS NOT NULL"), "policy_id")


def read_manifest(spark: SparkSession, panel_path: str) -> DataFrame:
    """Read a panel's manifest as one row per split, with the build settings repeated on each row."""
    schema = {
        "split_counts": "array<struct<split: string, n: bigint, surrender_rate: double>>",
        **_MANIFEST_SETTING_TYPES,
    }
    manifest = spark.read.json(
        files.join(files.parent(panel_path), MANIFEST_FILE),
        to_ddl(schema),
        multiLine=True,
    )
    return manifest.select(F.inline("split_counts"), *_MANIFEST_SETTING_TYPES)


def _parse_policy_csv(spark: SparkSession, raw_path: str) -> DataFrame:
    return materialize(
        policy_csv.parse_lines(
            repartition_for_parallelism(
                policy_csv.read_lines(spark, raw_path), "line_id"
            )
        )
    )


def _write_rejected_lines(parsed: DataFrame, out_dir: str) -> None:
    write_table(
        policy_csv.rejected_lines(parsed), files.join(out_dir, "rejected_lines.parquet")
    )


def _write_panel(
    policies: DataFrame, raw_path: str, out_path: str, settings: PanelSettings
) -> DataFrame:
    settings = settings.with_scale_of(policies)
    # Most readers need only one split, so partition by it to enable partition pruning.
    partition_by = ["split"] if is_parquet(out_path) else []
    panel = write_table(
        build_panel(repartition_policies(policies), settings), out_path, partition_by
    )
    split_counts = collect_bounded(split_summary(panel).orderBy("split"), "splits")
    manifest = {
        "raw_path": raw_path,
        "out_path": out_path,
        **asdict(settings),
        "split_counts": split_counts,
    }
    files.write_json(
        panel.sparkSession, files.join(files.parent(out_path), MANIFEST_FILE), manifest
    )
    return panel
