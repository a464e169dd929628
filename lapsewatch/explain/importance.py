"""Permutation importance: the drop in a model's PR-AUC when one feature is permuted."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.domain import DEFAULT_SEED, DEFAULT_TARGET, PANEL_KEY
from lapsewatch.errors import InputError
from lapsewatch.evaluation.metrics import curve_metrics
from lapsewatch.models.risk_model import RiskModel
from lapsewatch.operators.execution import materialize, get_shuffle_partitions
from lapsewatch.operators.sampling import (
    MAX_SAMPLE_ROWS,
    class_capped_sample,
    with_random_rank,
)
from lapsewatch.sources.schemas import require_columns

DEFAULT_REPEATS = 3
IMPORTANCE_COLUMNS = (
    "feature",
    "driver_rank",
    "pr_auc_drop_mean",
    "pr_auc_drop_std",
    "baseline_pr_auc",
)

_BASELINE_VARIANT = 0


def permutation_importance(
    df: DataFrame,
    model: RiskModel,
    target: str = DEFAULT_TARGET,
    keys: Sequence[str] = PANEL_KEY,
    repeats: int = DEFAULT_REPEATS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the mean and sample standard deviation of each feature's PR-AUC drop, ranked by the mean."""
    return _compute_importance(df, model, target, keys, repeats, seed).select(
        *IMPORTANCE_COLUMNS
    )


def sampled_permutation_importance(
    df: DataFrame,
    model: RiskModel,
    target: str = DEFAULT_TARGET,
    keys: Sequence[str] = PANEL_KEY,
    repeats: int = DEFAULT_REPEATS,
    seed: int = DEFAULT_SEED,
    max_rows: int = MAX_SAMPLE_ROWS,
) -> DataFrame:
    """Estimate permutation importance on a class-capped sample and report the sample size.

    Sampling raises the event rate, so the results are not comparable with those on the full dataset.
    """
    required_cols = dict.fromkeys([*keys, *model.encoder.features, target])
    require_columns(df, required_cols, "the rows to explain")
    sample_df = materialize(
        class_capped_sample(df.select(*required_cols), [], keys, target, max_rows, seed)
    )
    return _compute_importance(sample_df, model, target, keys, repeats, seed)


def _compute_importance(
    df: DataFrame,
    model: RiskModel,
    target: str,
    keys: Sequence[str],
    repeats: int,
    seed: int,
) -> DataFrame:
    require_columns(df, [*keys, target], "the rows to explain")
    if repeats < 1:
        raise InputError("Permutation importance needs at least one repeat.")
    columns = model.encoder.columns
    encoded_df = model.encoder.encode(df).select(
        *keys, *columns, F.col(target).alias("y_true")
    )
    scored_df = _score_permutations(
        _with_permuted_values(encoded_df, columns, keys, repeats, seed), model, repeats
    )
    metrics_df = curve_metrics(scored_df, ["variant"]).withColumn(
        "shuffled", F.expr(f"int((variant - 1) DIV {repeats})")
    )

    # The unpartitioned windows are safe: from here on there is only one row per feature and repeat.
    baseline = F.max(
        F.when(F.col("variant") == _BASELINE_VARIANT, F.col("pr_auc"))
    ).over(Window.partitionBy())
    pr_auc_drop = F.expr("baseline_pr_auc - pr_auc")
    summary_df = (
        metrics_df.withColumn("baseline_pr_auc", baseline)
        .filter(F.col("variant") != _BASELINE_VARIANT)
        .groupBy(F.get(F.lit(model.encoder.features), "shuffled").alias("feature"))
        .agg(
            F.avg(pr_auc_drop).alias("pr_auc_drop_mean"),
            F.coalesce(F.stddev_samp(pr_auc_drop), F.lit(0.0)).alias("pr_auc_drop_std"),
            F.expr("max(baseline_pr_auc) AS baseline_pr_auc"),
            F.expr("max(n) AS sample_rows"),
            F.expr("bigint(round(max(n * base_rate))) AS sample_positives"),
        )
    )
    rank = F.row_number().over(Window.orderBy(F.desc("pr_auc_drop_mean"), "feature"))
    return summary_df.withColumn("driver_rank", rank).select(
        *IMPORTANCE_COLUMNS, "sample_rows", "sample_positives"
    )


def _with_permuted_values(
    encoded_df: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str],
    repeats: int,
    seed: int,
) -> DataFrame:
    """Return the original values as `v0_<position>` and each repeat's permuted values as `v<repeat>_<position>`.

    Rows are ranked in `repeats` + 1 independent random orderings and grouped by rank. Ordering 0 supplies
    the label and original values; the others supply the permuted values. Each repeat is therefore a uniform
    permutation of all rows. All columns share that permutation, which leaves each column's estimate unbiased.
    """
    replicated_df = encoded_df.withColumn(
        "repeat", F.explode(F.sequence(F.lit(0), F.lit(repeats)))
    )
    permuted_df = (
        with_random_rank(replicated_df, ["repeat"], ["repeat", *keys], seed)
        # Pin the partition count, because the rows are about to be scored and exploded.
        .repartition(get_shuffle_partitions(encoded_df.sparkSession), "rank")
        .groupBy("rank")
        .agg(
            F.expr("max(IF(repeat = 0, y_true, NULL)) AS y_true"),
            *(
                F.expr(
                    f"max(IF(repeat = {repeat}, `{name}`, NULL)) AS v{repeat}_{position}"
                )
                for repeat in range(repeats + 1)
                for position, name in enumerate(columns)
            ),
        )
    )
    return materialize(permuted_df)


def _score_permutations(
    permuted_df: DataFrame, model: RiskModel, repeats: int
) -> DataFrame:
    """Score each row unchanged (`variant` 0), then once per feature and repeat with that feature permuted.

    Each row is passed to the model once, along with its permuted values; only the scores are exploded.
    """
    positions = range(len(model.encoder.columns))
    risks = model.swapped_risks(
        *([f"v{repeat}_{i}" for i in positions] for repeat in range(repeats + 1))
    )
    return permuted_df.select("y_true", F.posexplode(risks).alias("variant", "y_prob"))
