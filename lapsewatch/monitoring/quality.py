"""Data quality checks on policy extracts before scoring."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.domain import CATEGORICAL_FEATURES, SNAPSHOT_KEY
from lapsewatch.features.encoding import Encoder, encoded_name
from lapsewatch.features.records import (
    SNAPSHOT_VERSION_COLS,
    get_latest_snapshots,
    snapshot_rule_violations,
)
from lapsewatch.functions.text import category
from lapsewatch.operators.bounded import broadcast_if_small
from lapsewatch.operators.execution import materialize

# An extract passes if its failing rows plus rows with a null `policy_id` are at most this percentage of its current rows.
FAULT_TOLERANCE_PERCENT = 1


def quality_gates(
    snapshots_df: DataFrame,
    encoder: Encoder,
    max_error_percent: float = FAULT_TOLERANCE_PERCENT,
) -> DataFrame:
    """Count duplicates and range, date and domain violations per run date and source system, with a `passed` flag.

    Categories unknown to `encoder` are counted as a warning and never fail an extract.
    """
    extract_key = ["as_of_date", "admin_system"]
    violations = snapshot_rule_violations()
    has_unknown = F.array_contains(
        F.array(*(encoded_name(col_name) for col_name in CATEGORICAL_FEATURES)), 0
    )
    flags = {
        **violations,
        "failing": F.greatest(*violations.values()),
        "unknown_category": has_unknown,
    }

    raw_counts_df = (
        snapshots_df.groupBy(
            *extract_key, "snapshot_id", F.isnull("policy_id").alias("unidentified")
        )
        .count()
        .groupBy(extract_key)
        .agg(
            F.sum("count").alias("n_rows"),
            F.count("*").alias("versions"),
            F.count_if("unidentified").alias("missing_id"),
        )
    )
    latest_counts_df = (
        get_latest_snapshots(encoder.encode(snapshots_df).withColumns(flags))
        .groupBy(extract_key)
        .agg(
            F.count("*").alias("n_current"),
            *(F.count_if(flag_name).alias(flag_name) for flag_name in flags),
        )
    )
    return (
        raw_counts_df.join(latest_counts_df, extract_key, "left")
        .fillna(0)
        .select(
            *extract_key,
            "n_rows",
            F.expr("n_rows - versions AS repeated_rows"),
            "missing_id",
            F.expr("versions - missing_id - n_current AS superseded"),
            "n_current",
            *flags,
            (
                F.expr("100 * (failing + missing_id)")
                <= max_error_percent * F.col("n_current")
            ).alias("passed"),
        )
    )


def find_snapshot_exceptions(snapshots_df: DataFrame) -> DataFrame:
    """Return one row per policy, run date and rule violated by any version, `resolved` if the latest version passes."""
    violations = snapshot_rule_violations()
    flagged_df = snapshots_df.filter("policy_id IS NOT NULL").withColumns(violations)
    versions_df = flagged_df.select(*SNAPSHOT_KEY, *SNAPSHOT_VERSION_COLS, *violations)
    rule_aggs = [
        F.struct(
            F.lit(rule).alias("rule_name"),
            F.count_if(rule).alias("n_versions"),
            F.min(F.when(F.col(rule), F.col("extracted_at"))).alias("first_seen_at"),
            (~F.max_by(rule, F.struct(*SNAPSHOT_VERSION_COLS))).alias("resolved"),
        )
        for rule in violations
    ]
    rule_results_df = (
        versions_df.distinct()
        .groupBy(*SNAPSHOT_KEY)
        .agg(F.array(*rule_aggs).alias("rules"))
    )
    return rule_results_df.select(*SNAPSHOT_KEY, F.inline("rules")).filter(
        "n_versions > 0"
    )


def exception_counts(exceptions_df: DataFrame) -> DataFrame:
    return exceptions_df.groupBy("as_of_date", "rule_name").agg(
        F.count_if(~F.col("resolved")).alias("n_open"),
        F.count_if("resolved").alias("n_resolved"),
    )


def check_join_cardinality(
    left_df: DataFrame, sources: Mapping[str, DataFrame]
) -> DataFrame:
    """Count the rows of `left_df` that would be unmatched or fan out in a join to each source.

    Each source must contain only its join key, named like the matching column of `left_df`. Both sides are
    only counted per key, so the check stays cheap even when the join itself would explode.
    """
    report_dfs = []
    for join_key in dict.fromkeys(
        source_df.columns[0] for source_df in sources.values()
    ):
        source_names = [
            name
            for name, source_df in sources.items()
            if source_df.columns == [join_key]
        ]
        key_dfs = [
            left_df.select(join_key),
            *(sources[name].dropna() for name in source_names),
        ]
        union_df = reduce(
            DataFrame.union,
            (df.withColumn("side", F.lit(i)) for i, df in enumerate(key_dfs)),
        )
        key_counts_df = union_df.groupBy(join_key).agg(
            *(F.expr(f"count_if(side = {i}) AS n{i}") for i in range(len(key_dfs)))
        )
        source_aggs = [
            F.struct(
                F.lit(name).alias("source_table"),
                F.expr("sum(n0) AS left_rows"),
                F.expr(f"sum(IF(n{i} = 0, n0, 0)) AS unmatched_rows"),
                F.expr(f"sum(IF(n{i} > 1, n0, 0)) AS multiplied_rows"),
                F.expr(f"max(n{i}) AS max_matches"),
                F.expr(f"sum(n0 * greatest(n{i}, 1)) AS joined_rows"),
            )
            for i, name in enumerate(source_names, 1)
        ]
        report_dfs.append(
            key_counts_df.filter("n0 > 0")
            .agg(F.array(*source_aggs).alias("sources"))
            .select(F.inline("sources"))
        )
    return (
        reduce(DataFrame.union, report_dfs)
        .fillna(0)
        .withColumn("explodes", F.expr("joined_rows > left_rows"))
    )


def find_unknown_categories(scorable_df: DataFrame, encoder: Encoder) -> DataFrame:
    """Return the out-of-vocabulary category values per run date, with their share of rows and first-seen date."""
    unknown_exprs = [
        F.when(
            F.col(encoded_name(col_name)) == 0,
            F.struct(
                F.lit(col_name).alias("feature"), category(col_name).alias("category")
            ),
        )
        for col_name in encoder.cat_cols
    ]
    # Known values are grouped under a null feature, so the same counts also give each date's total.
    values_df = encoder.encode(scorable_df).select(
        "as_of_date", F.inline(F.array(*unknown_exprs))
    )
    counts_df = materialize(
        values_df.groupBy(values_df.columns).agg(F.count("*").alias("n"))
    )
    totals_df = counts_df.groupBy("as_of_date").agg(
        (F.sum("n") / len(unknown_exprs)).alias("snapshots")
    )
    return (
        counts_df.filter("feature IS NOT NULL")
        .join(broadcast_if_small(totals_df), "as_of_date")
        .withColumn("share", F.expr("n / snapshots"))
        .withColumn(
            "first_date",
            F.min("as_of_date").over(Window.partitionBy("feature", "category")),
        )
        .drop("snapshots")
    )
