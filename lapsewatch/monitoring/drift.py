"""Feature, category mix and score drift between consecutive run dates, and feature drift from the training data."""

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.domain import CATEGORICAL_FEATURES, HIGH_RISK_THRESHOLD, RUN_KEY
from lapsewatch.evaluation.curves import assign_score_deciles
from lapsewatch.evaluation.metrics import TOP_PERCENT
from lapsewatch.features.behaviour import days_past_due
from lapsewatch.features.encoding import Encoder, encoded_name
from lapsewatch.functions.arrays import constant_array
from lapsewatch.functions.numbers import finite, indicator, top_count
from lapsewatch.functions.text import category
from lapsewatch.operators.bounded import (
    broadcast_if_small,
    collect_bounded,
    collect_distinct_values,
    create_local_df,
    to_local_relation,
)
from lapsewatch.operators.execution import materialize
from lapsewatch.operators.selection import (
    quantile_positions,
    aggregate_rank_ranges,
    value_at,
)

PSI_BINS = 10
PSI_SHARE_FLOOR = 0.0001

MIX_FEATURES = (*CATEGORICAL_FEATURES, "product_code", "channel")

SCORE_PERCENTILES = (1, 5, 10, 25, 50, 75, 90, 95, 99)
SKETCH_ACCURACY = 10_000


def compute_feature_psi(scorable_df: DataFrame) -> DataFrame:
    """Compute the population stability index (PSI) of tenure, premium and delinquency against the prior run date."""
    feature_exprs = {
        "tenure_qtr": finite("tenure_qtr"),
        "annual_premium": finite("annual_premium"),
        "days_past_due": finite(days_past_due()),
    }
    values_df = scorable_df.withColumns(feature_exprs).unpivot(
        "as_of_date", list(feature_exprs), "feature", "value"
    )
    # These features have many repeated values, so pre-aggregate them and let later scans read only the counts.
    histogram_df = materialize(
        values_df.groupBy(values_df.columns).agg(F.count("*").alias("n"))
    )
    psi_df = _psi_against_prior_date(
        histogram_df,
        _summarize_distributions(histogram_df, ["feature", "as_of_date"]),
        "feature",
    )
    return psi_df.select("as_of_date", "feature", "prior_date", "n", "prior_n", "psi")


def compute_training_drift(
    train_df: DataFrame, scorable_df: DataFrame, encoder: Encoder
) -> DataFrame:
    """Compute the PSI against the training data for each run date and `encoder` feature.

    A portfolio can look stable from run to run and still drift far from the training distribution.
    Categorical features are binned by encoded id and numeric features by training decile, with a separate null bin.
    """
    numeric_exprs = {col_name: finite(col_name) for col_name in encoder.num_cols}
    values_df = train_df.withColumns(numeric_exprs).unpivot(
        [], list(numeric_exprs), "feature", "value"
    )
    histogram_df = materialize(
        values_df.groupBy(values_df.columns).agg(F.count("*").alias("n"))
    )
    bin_exprs = {
        col_name: F.col(encoded_name(col_name)) for col_name in encoder.cat_cols
    } | {
        row["feature"]: _bin_index(
            F.col(row["feature"]), constant_array(row["edges"], "double")
        )
        for row in collect_bounded(
            _summarize_distributions(histogram_df, ["feature"]), "features"
        )
    }

    def compute_bin_shares(
        df: DataFrame, group_cols: Sequence[str], output_col: str
    ) -> DataFrame:
        encoded_df = encoder.encode(df.withColumns(numeric_exprs))
        binned_df = encoded_df.withColumns(bin_exprs).unpivot(
            list(group_cols), list(bin_exprs), "feature", "bin"
        )
        total = F.sum("count").over(Window.partitionBy(*group_cols, "feature"))
        return (
            binned_df.groupBy(binned_df.columns)
            .count()
            .select(*binned_df.columns, (F.col("count") / total).alias(output_col))
        )

    actual_df = materialize(compute_bin_shares(scorable_df, ["as_of_date"], "actual"))
    run_dates = constant_array(collect_distinct_values(actual_df, "as_of_date"), "date")
    expected_df = compute_bin_shares(train_df, [], "expected").withColumn(
        "as_of_date", F.explode(run_dates)
    )
    joined_df = actual_df.join(expected_df, ["as_of_date", "feature", "bin"], "full")
    return joined_df.groupBy("as_of_date", "feature").agg(_psi_agg())


def score_drift(
    scores_df: DataFrame, threshold: float = HIGH_RISK_THRESHOLD
) -> DataFrame:
    """Summarize the score distribution per model and run date, with its PSI against the model's prior run.

    `scores_df` is scanned three times and never fully shuffled, so it should be a stored or materialized table.
    """
    values_df = scores_df.selectExpr(*RUN_KEY, "lapse_risk AS value", "1 AS n")
    lower_median_pos = F.expr("(total - 1) DIV 2")
    upper_median_pos = F.expr("total DIV 2")
    top_start_pos = F.col("total") - top_count(F.col("total"), TOP_PERCENT)
    top_row_count = F.least("n", F.greatest(F.col("upto") - top_start_pos, F.lit(0)))
    summaries_df = _summarize_distributions(
        values_df,
        RUN_KEY,
        positions=[lower_median_pos, upper_median_pos, top_start_pos],
        amounts={
            "score_sum": F.col("value"),
            "n_above": indicator(F.col("value") > threshold),
        },
        measures=[
            F.expr("sum(score_sum) / sum(n) AS mean_score"),
            ((value_at(lower_median_pos) + value_at(upper_median_pos)) / 2).alias(
                "median_score"
            ),
            (
                F.sum(top_row_count * F.expr("score_sum / n")) / F.sum(top_row_count)
            ).alias("top_decile_mean"),
            F.expr("sum(n_above) / sum(n) AS share_above"),
        ],
    )
    psi_df = _psi_against_prior_date(values_df, summaries_df, "model_name").selectExpr(
        *RUN_KEY, "prior_date", "psi AS score_psi"
    )
    return summaries_df.drop("edges").join(psi_df, list(RUN_KEY), "left")


def compute_category_mix_drift(
    df: DataFrame, feature_cols: Sequence[str] = MIX_FEATURES
) -> DataFrame:
    """Compare each category's count and share with the prior run date; a category absent on either date counts as 0."""
    normalized_df = df.withColumns(
        {col_name: category(col_name) for col_name in feature_cols}
    )
    counts_df = materialize(
        normalized_df.unpivot("as_of_date", list(feature_cols), "feature", "category")
        .groupBy(F.col("as_of_date").alias("counted_on"), "feature", "category")
        .count()
    )
    totals_df = (
        counts_df.filter(F.col("feature") == feature_cols[0])
        .groupBy("counted_on")
        .agg(F.sum("count").alias("size"))
    )
    # Each date's counts are used twice: in its own comparison, and as the baseline for the next date.
    date_mappings = (
        {
            **run,
            "as_of_date": current_run["counted_on"],
            "prior_date": prior_run["counted_on"],
            "is_prior": run is prior_run,
        }
        for prior_run, current_run in pairwise(
            collect_bounded(totals_df.orderBy("counted_on"), "run dates")
        )
        for run in (prior_run, current_run)
    )
    schema = "counted_on date, size bigint, as_of_date date, prior_date date, is_prior boolean"
    return (
        counts_df.join(
            F.broadcast(create_local_df(df.sparkSession, date_mappings, schema)),
            "counted_on",
        )
        .groupBy("as_of_date", "feature", "category", "prior_date")
        .agg(
            F.expr("sum(IF(is_prior, 0, count)) AS n"),
            F.expr("sum(IF(is_prior, count, 0)) AS prior_n"),
            F.expr("sum(IF(is_prior, 0, count / size)) AS share"),
            F.expr("sum(IF(is_prior, count / size, 0)) AS prior_share"),
        )
        .withColumn("share_change", F.expr("share - prior_share"))
    )


def compute_decile_migration(scores_df: DataFrame) -> DataFrame:
    """Count the policies that moved from each risk decile in a model's prior run to each decile in the current run.

    A stable distribution can hide changes in ranking, which would change the contact lists. Decile 1 is
    the riskiest; 0 means the policy was not scored in that run. `share` is relative to the prior decile's size.
    """
    predictions_df = materialize(
        scores_df.select(*RUN_KEY, "policy_id", F.col("lapse_risk").alias("y_prob"))
    )
    prior_date = F.lag("as_of_date").over(
        Window.partitionBy("model_name").orderBy("as_of_date")
    )
    run_pairs_df = (
        predictions_df.select(*RUN_KEY)
        .distinct()
        .withColumn("prior_date", prior_date)
        .dropna()
    )
    date_mapping_df = run_pairs_df.withColumn(
        "scored_on", F.explode(F.array("prior_date", "as_of_date"))
    )
    prior_decile_key = [*RUN_KEY, "prior_date", "prior_decile_no"]
    return (
        assign_score_deciles(predictions_df, RUN_KEY, ["policy_id"])
        .withColumnRenamed("as_of_date", "scored_on")
        .join(broadcast_if_small(date_mapping_df), ["model_name", "scored_on"])
        .groupBy(*RUN_KEY, "prior_date", "policy_id")
        .agg(
            F.expr("max(IF(scored_on = prior_date, decile_no, 0)) AS prior_decile_no"),
            F.expr("max(IF(scored_on = as_of_date, decile_no, 0)) AS decile_no"),
        )
        .groupBy(*prior_decile_key, "decile_no")
        .agg(F.count("*").alias("n"))
        .withColumn(
            "share", F.col("n") / F.sum("n").over(Window.partitionBy(prior_decile_key))
        )
    )


def approx_score_quantiles(
    scores_df: DataFrame, percentiles: Sequence[int] = SCORE_PERCENTILES
) -> DataFrame:
    """Estimate score percentiles per run from mergeable sketches, with relative rank error at most 1 / `SKETCH_ACCURACY`."""
    quantiles = F.percentile_approx(
        "lapse_risk", [pct / 100 for pct in percentiles], SKETCH_ACCURACY
    )
    return (
        scores_df.groupBy(*RUN_KEY)
        .agg(
            F.count("*").alias("n"),
            F.map_from_arrays(F.lit(list(percentiles)), quantiles).alias("scores"),
        )
        .select(*RUN_KEY, F.explode("scores").alias("pct", "score_at"), "n")
        .select(*RUN_KEY, "pct", "n", "score_at")
    )


def _summarize_distributions(
    values_df: DataFrame,
    group_cols: Sequence[str],
    positions: Sequence[Column] = (),
    amounts: Mapping[str, Column] | None = None,
    measures: Sequence[Column] = (),
) -> DataFrame:
    """Return one row per group with its count `n`, its interior bin `edges`, and any additional `measures`.

    Each row of `values_df` represents `n` occurrences of its `value`. The measures aggregate over rank ranges,
    which are split at the bin edges and at `positions` and hold the sums of `amounts`.
    """
    edge_positions = quantile_positions(PSI_BINS)
    # Group nulls separately so they do not affect the rank positions.
    rank_ranges_df = aggregate_rank_ranges(
        values_df.withColumn("is_missing", F.isnull("value")),
        [*group_cols, "is_missing"],
        F.coalesce("value", F.lit(0.0)),
        [*edge_positions, *positions],
        amounts={"n": F.col("n"), **(amounts or {})},
    ).withColumn("value", F.expr("IF(is_missing, NULL, value)"))
    edges = F.array(*map(value_at, edge_positions))
    summaries_df = rank_ranges_df.groupBy(*group_cols).agg(
        F.sum("n").alias("n"), edges.alias("edges"), *measures
    )
    return to_local_relation(summaries_df, "monitored distributions")


def _psi_against_prior_date(
    values_df: DataFrame, summaries_df: DataFrame, series_col: str
) -> DataFrame:
    """Compute `psi` for every date after the first, binning both dates with the prior date's edges."""
    date_window = Window.partitionBy(series_col).orderBy("as_of_date")
    run_pairs_df = summaries_df.select(
        series_col,
        "as_of_date",
        "n",
        F.lag("as_of_date").over(date_window).alias("prior_date"),
        F.lag("n").over(date_window).alias("prior_n"),
        F.lag("edges").over(date_window).alias("edges"),
    ).filter("prior_date IS NOT NULL")
    date_mapping_df = run_pairs_df.withColumn(
        "counted_on", F.explode(F.array("prior_date", "as_of_date"))
    )
    group_cols = [series_col, "as_of_date", "prior_date", "n", "prior_n"]
    return (
        values_df.selectExpr(
            series_col, "as_of_date AS counted_on", "value", "n AS count"
        )
        .join(broadcast_if_small(date_mapping_df), [series_col, "counted_on"])
        .groupBy(*group_cols, _bin_index(F.col("value"), F.col("edges")))
        .agg(
            F.expr("sum(IF(counted_on = as_of_date, count, 0)) / n AS actual"),
            F.expr("sum(IF(counted_on = prior_date, count, 0)) / prior_n AS expected"),
        )
        .groupBy(group_cols)
        .agg(_psi_agg())
    )


def _bin_index(value: Column, edges: Column) -> Column:
    """Return the number of edges strictly below `value`, or -1 if it is null."""
    return F.when(value.isNull(), -1).otherwise(
        sum(indicator(edges[i] < value) for i in range(PSI_BINS - 1))
    )


def _psi_agg() -> Column:
    """Aggregate the PSI from per-bin `actual` and `expected` shares, flooring the null or 0 shares of empty bins."""
    actual, expected = (
        F.greatest(share_col, F.lit(PSI_SHARE_FLOOR))
        for share_col in ("actual", "expected")
    )
    return F.sum((actual - expected) * F.ln(actual / expected)).alias("psi")
