"""Build contact lists from current scores, per model and run date."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.domain import CENSOR_DATE, HIGH_RISK_THRESHOLD, RUN_KEY
from lapsewatch.features.outcomes import with_outcome
from lapsewatch.features.records import SCORE_KEY
from lapsewatch.functions.arrays import constant_array
from lapsewatch.functions.dates import horizon_end
from lapsewatch.functions.numbers import finite, holds
from lapsewatch.operators.bounded import broadcast_if_small
from lapsewatch.operators.execution import materialize
from lapsewatch.operators.ranking import with_running_totals
from lapsewatch.operators.search import with_upper_bound_index
from lapsewatch.operators.selection import top_n_per_group

TOP_K = 1_000
DOLLARS_PER_SCORE = 1.0

_PRODUCT_ECONOMICS_COLUMNS = ("margin_saved", "save_rate", "contact_cost")


def select_top_k(scores: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the `k` highest scores of each run with their `contact_rank`, breaking ties by lowest policy ID.

    For small `k`, Spark applies a window group limit before the shuffle. For larger `k`, `top_n_per_group`
    avoids sorting the whole run.
    """
    scores = scores.select(*SCORE_KEY, "lapse_risk")
    if k <= int(
        scores.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        rank = F.row_number().over(
            Window.partitionBy(*RUN_KEY).orderBy(F.desc("lapse_risk"), "policy_id")
        )
        top_scores = scores.withColumn("rank", rank).filter(F.col("rank") <= k)
    else:
        top_scores = top_n_per_group(
            materialize(scores), RUN_KEY, -F.col("lapse_risk"), ["policy_id"], F.lit(k)
        )
    return top_scores.selectExpr(
        *RUN_KEY, "bigint(rank) AS contact_rank", "policy_id", "lapse_risk"
    )


def select_above_threshold(
    scores: DataFrame, threshold: float = HIGH_RISK_THRESHOLD
) -> DataFrame:
    """Return all scores strictly above `threshold`, with no row limit."""
    return scores.filter(F.col("lapse_risk") > threshold).select(
        *RUN_KEY, "policy_id", "lapse_risk", "model_version"
    )


def with_agent_and_channel(contacts: DataFrame, policies: DataFrame) -> DataFrame:
    """Add `agent_id` and `channel`. Contacts with no match in `policies` are kept with nulls."""
    assignments = policies.select("policy_id", "agent_id", "channel")
    return contacts.join(assignments, "policy_id", "left").select(
        *contacts.columns, "agent_id", "channel"
    )


def with_expected_value(
    scores: DataFrame,
    policies: DataFrame,
    products: DataFrame,
    risk_col: str = "lapse_risk",
) -> DataFrame:
    """Add `expected_value`: expected margin saved minus contact cost, or null if the product has no valid pricing."""
    prices = products.select(
        "product_code",
        *(finite(name).alias(name) for name in _PRODUCT_ECONOMICS_COLUMNS),
    )
    # Force a sort-merge join: Spark estimates these two columns from their share of the file size
    # and would otherwise broadcast millions of policies.
    policy_products = policies.select("policy_id", "product_code").hint("merge")
    return (
        scores.join(policy_products, "policy_id", "left")
        .join(
            broadcast_if_small(prices.dropna().filter("contact_cost >= 0")),
            "product_code",
            "left",
        )
        .withColumn(
            "expected_value",
            F.expr(f"margin_saved * save_rate * {risk_col} - contact_cost"),
        )
    )


def select_within_budget(
    valued_scores: DataFrame, dollars_per_score: float = DOLLARS_PER_SCORE
) -> DataFrame:
    """Select each run's contacts in descending order of expected value until its budget is spent.

    The budget is based on all scores in the run, including unpriced ones. The result is a prefix of the
    ranking: leftover budget is never spent on a cheaper, lower-ranked contact.
    """
    candidates = materialize(
        valued_scores.select(
            *RUN_KEY, "policy_id", "lapse_risk", "expected_value", "contact_cost"
        )
    )
    budgets = candidates.groupBy(*RUN_KEY).agg(
        (F.count("*") * dollars_per_score).alias("budget")
    )
    selected = with_running_totals(
        candidates.filter("expected_value > 0").join(
            broadcast_if_small(budgets), list(RUN_KEY)
        ),
        by=[*RUN_KEY, "budget"],
        order=[-F.col("expected_value"), "policy_id"],
        amounts={
            "contact_rank": F.lit(1),
            "cumulative_cost": F.col("contact_cost"),
            "cumulative_value": F.col("expected_value"),
        },
        keep=F.expr("cumulative_cost <= budget"),
    )
    return selected.select(
        *RUN_KEY,
        "contact_rank",
        "policy_id",
        "lapse_risk",
        "expected_value",
        "contact_cost",
        "cumulative_cost",
        "cumulative_value",
    )


def with_contact_decisions(
    valued_scores: DataFrame, dollars_per_score: float = DOLLARS_PER_SCORE
) -> DataFrame:
    """Add a `contacted` flag to every row, using the budget rule of `select_within_budget`.

    Rows with positive expected value also get `contact_rank` and `cumulative_cost`. Calibrated values often tie,
    so ties are broken by highest `lapse_risk`. `valued_scores` is scanned several times, so materialize it first.
    """
    has_positive_value = holds(F.col("expected_value") > 0)
    ranked = with_running_totals(
        valued_scores.filter(has_positive_value),
        by=RUN_KEY,
        order=[-F.col("expected_value"), -F.col("lapse_risk"), "policy_id"],
        amounts={"contact_rank": F.lit(1), "cumulative_cost": F.col("contact_cost")},
    )
    budgets = valued_scores.groupBy(*RUN_KEY).agg(
        (F.count("*") * dollars_per_score).alias("budget")
    )
    contacted = holds(F.expr("cumulative_cost <= budget")).alias("contacted")
    return (
        ranked.unionByName(
            valued_scores.filter(~has_positive_value), allowMissingColumns=True
        )
        .join(broadcast_if_small(budgets), list(RUN_KEY))
        .select(*valued_scores.columns, "contact_rank", "cumulative_cost", contacted)
    )


def compute_expected_value_curve(valued_scores: DataFrame) -> DataFrame:
    """Compute the cost and expected value of contacting all priced scores above each whole-percent threshold.

    `is_best` marks each run's most valuable threshold, preferring the highest on ties. Each score is binned
    once, at the highest threshold it exceeds, and the 100 bins are then accumulated in descending order.
    """
    # Negate both sides so that the upper-bound search counts the thresholds a score does not exceed.
    negated_thresholds = constant_array(
        [-(percent / 100) for percent in reversed(range(100))], "double"
    )
    binned = with_upper_bound_index(
        valued_scores.dropna(subset="expected_value"),
        "_not_exceeded",
        -F.col("lapse_risk"),
        negated_thresholds,
        100,
    )
    amounts = {
        "contacts": F.lit(1),
        "total_cost": F.col("contact_cost"),
        "expected_saves": F.expr("save_rate * lapse_risk"),
        "total_value": F.col("expected_value"),
    }
    bin_totals = binned.groupBy(
        *RUN_KEY, F.expr("99 - _not_exceeded").alias("highest")
    ).agg(
        F.struct(
            *(F.sum(amount).alias(name) for name, amount in amounts.items())
        ).alias("band")
    )
    threshold_grid = (
        bin_totals.groupBy(*RUN_KEY)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("highest", "band"))).alias(
                "bands"
            )
        )
        .withColumn("threshold_percent", F.explode(F.sequence(F.lit(0), F.lit(99))))
        .withColumn("band", F.try_element_at("bands", "threshold_percent"))
    )
    run_window = Window.partitionBy(*RUN_KEY)
    descending_window = run_window.orderBy(F.desc("threshold_percent"))
    curve = threshold_grid.select(
        *RUN_KEY,
        "threshold_percent",
        *(
            F.coalesce(F.sum(f"band.{name}").over(descending_window), F.lit(0)).alias(
                name
            )
            for name in amounts
        ),
    )
    best_first_window = run_window.orderBy(
        F.desc("total_value"), F.desc("threshold_percent")
    )
    return curve.withColumn("is_best", F.row_number().over(best_first_window) == 1)


def backtest_rules(
    valued_scores: DataFrame,
    terminations: DataFrame,
    observed_until: date = CENSOR_DATE,
) -> DataFrame:
    """Backtest each contact `rule` on runs with known outcomes, reporting lapses reached, cost and value.

    The rules are 'top_k', 'threshold' and 'budget' with their defaults, plus 'everyone' as a baseline.
    `expected_value` is predicted from the scores; `realised_value` counts a saved margin only for policies
    that actually lapsed. Unpriced contacts are excluded from both. A rule that selects no contacts has no row.
    """
    matured_scores = valued_scores.filter(horizon_end("as_of_date") <= observed_until)
    projected = matured_scores.select(
        *SCORE_KEY,
        "lapse_risk",
        "model_version",
        "expected_value",
        *_PRODUCT_ECONOMICS_COLUMNS,
    )
    labelled = materialize(with_outcome(projected, terminations, observed_until))
    contacts_by_rule = {
        "top_k": select_top_k(labelled),
        "threshold": select_above_threshold(labelled),
        "budget": select_within_budget(labelled),
    }
    selections = (
        contacts.select(*SCORE_KEY, F.lit(rule).alias("rule"))
        for rule, contacts in contacts_by_rule.items()
    )
    total_lapses = F.max("lapses_reached").over(Window.partitionBy(*RUN_KEY))
    return (
        labelled.join(reduce(DataFrame.union, selections), list(SCORE_KEY))
        .unionByName(labelled.withColumn("rule", F.lit("everyone")))
        .groupBy(*RUN_KEY, "rule")
        .agg(
            F.expr("count(*) AS contacts"),
            F.expr("count_if(outcome = 'lapsed') AS lapses_reached"),
            F.expr("sum(contact_cost) AS total_cost"),
            F.expr("sum(expected_value) AS expected_value"),
            F.expr(
                "sum(IF(outcome = 'lapsed', margin_saved * save_rate, 0) - contact_cost) AS realised_value"
            ),
        )
        .fillna(0)
        .withColumn("capture_rate", F.try_divide("lapses_reached", total_lapses))
    )
