"""Summary statistics for a modelling table: split sizes, class balance and hazard rates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.domain import TERMINATION_CAUSES, DEFAULT_TARGET, TARGETS
from lapsewatch.functions.text import category


def split_summary(panel_df: DataFrame) -> DataFrame:
    """Return the row count and surrender rate of each non-empty split."""
    return panel_df.groupBy("split").agg(
        F.count("*").alias("n"), F.avg(DEFAULT_TARGET).alias("surrender_rate")
    )


def split_profile(panel_df: DataFrame, targets: Sequence[str] = TARGETS) -> DataFrame:
    """Return row, policy and event counts per target and split, with the overall totals as split 'all'."""
    event_counts = [F.sum(target).alias(target) for target in targets]
    per_policy_df = panel_df.groupBy("policy_id", "split").agg(
        F.count("*").alias("n"), *event_counts
    )
    per_split_df = per_policy_df.rollup("split").agg(
        F.grouping("split").alias("is_total"),
        F.sum("n").alias("n"),
        F.count_distinct("policy_id").alias("n_policies"),
        *event_counts,
    )
    per_target_df = per_split_df.unpivot(
        ["split", "is_total", "n", "n_policies"], targets, "target", "positives"
    )
    return per_target_df.selectExpr(
        "target",
        "IF(is_total = 1, 'all', split) AS split",
        "n",
        "n_policies",
        "positives",
        "positives / n AS event_rate",
    )


def class_weights(train_df: DataFrame, targets: Sequence[str] = TARGETS) -> DataFrame:
    """Return each target's balanced class weights (logistic regression) and `pos_weight` (neural network)."""
    counts_df = train_df.agg(
        *(
            F.expr(
                f"struct(count_if({name} = 1) AS positives, count_if({name} = 0) AS negatives) AS {name}"
            )
            for name in targets
        )
    )
    per_target_df = counts_df.unpivot([], targets, "target", "classes").select(
        "target", "classes.*"
    )
    return per_target_df.withColumn("n", F.expr("positives + negatives")).selectExpr(
        "target",
        "n",
        "positives",
        "negatives",
        "try_divide(n, 2 * positives) AS balanced_positive",
        "try_divide(n, 2 * negatives) AS balanced_negative",
        "negatives / greatest(positives, 1) AS pos_weight",
    )


def hazard_table(
    panel_df: DataFrame, segment_col: str = "premium_frequency"
) -> DataFrame:
    """Build a life table per segment: cause-specific hazards, persistency and cumulative surrender by tenure."""
    hazards_df = panel_df.groupBy(
        category(segment_col).alias(segment_col), "tenure_qtr"
    ).agg(
        F.count("*").alias("at_risk"),
        *(
            F.avg(f"y_{cause}_next").alias(f"{cause}_hazard")
            for cause in (*TERMINATION_CAUSES, "any")
        ),
    )
    # Window partitions stay small: after aggregation a segment has one row per tenure quarter.
    tenure_window = Window.partitionBy(segment_col).orderBy("tenure_qtr")
    previous_persistency = F.lag("persistency", default=1.0).over(tenure_window)
    return (
        hazards_df.withColumn(
            "persistency", F.product(1 - F.col("any_hazard")).over(tenure_window)
        )
        .withColumn("surrendering", previous_persistency * F.col("surrender_hazard"))
        .withColumn("cumulative_surrender", F.sum("surrendering").over(tenure_window))
        .drop("surrendering")
    )
