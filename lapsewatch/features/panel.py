"""Build the policy-quarter modelling table from right-censored policies.

Each quarter in which a policy was at risk becomes one row, labelled with the outcome over the
following horizon. The expansion uses `explode`, a narrow transformation, so it needs no join or shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.domain import (
    CATEGORICAL_FEATURES,
    TERMINATION_CAUSES,
    CENSOR_DATE,
    MARKET_CHANGE_COL,
    TRAIN_END,
    VAL_END,
)
from lapsewatch.errors import InputError
from lapsewatch.functions.dates import month_diff, quarter_diff, time_split
from lapsewatch.functions.numbers import finite, holds, indicator, integer_divide
from lapsewatch.operators.execution import repartition_for_parallelism
from lapsewatch.operators.selection import aggregate_rank_ranges, value_at
from lapsewatch.sources.schemas import require_columns

# Some exports store durations divided by 100. They are detected by a 99th percentile below five.
DURATION_UNIT_PERCENTILE = 99
DURATION_UNIT_THRESHOLD = 5.0
HUNDREDTHS_SCALE = 100

# Generate tenures in blocks so that a long duration cannot create an array too large for its task.
QUARTERS_PER_BLOCK = 1024

# A policy takes a few bytes on disk but explodes into dozens of rows, so this is about a million rows per task.
POLICIES_PER_TASK = 40_000

_MAX_INT = 2**31 - 1
_REQUIRED_COLUMNS = (
    "policy_id",
    "issue_date",
    "duration",
    *CATEGORICAL_FEATURES,
    "annual_premium",
    *TERMINATION_CAUSES,
    "allcause",
)


@dataclass(frozen=True)
class PanelSettings:
    """Configuration for building a panel.

    `duration_scale` converts durations to quarters and is auto-detected if None. Set it explicitly for a
    new portfolio whose true durations are all short. If `max_quarters` is set, a longer observation period
    fails the build, so that a wrong unit cannot silently inflate the row count.
    """

    horizon_qtrs: int = 1
    include_djia: bool = False
    censor_date: date = CENSOR_DATE
    train_end: date = TRAIN_END
    val_end: date = VAL_END
    duration_scale: int | None = None
    max_quarters: int | None = None

    def __post_init__(self) -> None:
        if self.horizon_qtrs < 1:
            raise InputError("The horizon must be at least one quarter.")
        if self.val_end < self.train_end:
            raise InputError(
                "The validation period cannot end before the training period."
            )

    def with_scale_of(self, policies: DataFrame) -> "PanelSettings":
        """Return these settings with `duration_scale` detected from `policies`, unless it is already set."""
        return (
            self
            if self.duration_scale
            else replace(self, duration_scale=detect_duration_scale(policies))
        )


def detect_duration_scale(policies: DataFrame) -> int:
    """Detect the factor that converts `duration` to quarters.

    It only matters whether the percentile is below the threshold. The count of durations below the threshold
    and the nearest duration on either side determine that exactly, so no sort is needed.
    """
    require_columns(policies, ["duration"], "the policies")
    duration = F.col("duration")
    is_below = duration < DURATION_UNIT_THRESHOLD
    n, n_below, max_below, min_above = (
        policies.select(finite("duration").alias("duration"))
        .agg(
            F.count(duration),
            F.count_if(is_below),
            F.max(F.when(is_below, duration)),
            F.min(F.when(~is_below, duration)),
        )
        .first()
    )
    if n == 0:
        return 1
    position = (n - 1) * DURATION_UNIT_PERCENTILE // 100
    lower, upper = (
        max_below if index < n_below else min_above
        for index in (position, position + 1)
    )
    return _scale_from_percentile(_interpolate_percentile(n, lower, upper))


def duration_percentile(policies: DataFrame) -> float | None:
    """Return the exact, linearly interpolated percentile of the finite durations used to detect their unit."""
    durations_df = policies.select(finite("duration").alias("duration")).dropna()
    position = F.expr(f"(total - 1) * {DURATION_UNIT_PERCENTILE} DIV 100")
    rank_ranges_df = aggregate_rank_ranges(
        durations_df, [], F.col("duration"), [position, position + 1]
    )
    n, lower, upper = rank_ranges_df.agg(
        F.sum("n"), value_at(position), value_at(position + 1)
    ).first()
    return _interpolate_percentile(n, lower, upper) if n else None


def with_survival_times(
    policies: DataFrame, settings: PanelSettings = PanelSettings()
) -> DataFrame:
    """Add the event time `duration_qtr`, the observed time `duration_obs_qtr` and `at_risk`.

    A policy without a duration is censored: it was observed from its issue quarter through the quarter
    of the censor date. A policy is at risk if it was observed for longer than the horizon. A duration that
    overflows a 32-bit integer fails the job.
    """
    duration = finite("duration")
    scaled = duration * settings.with_scale_of(policies).duration_scale
    overflow_error = F.raise_error(
        F.format_string(
            "Policy %d lasts %s quarters; check its duration.", "policy_id", scaled
        )
    )
    quarters = F.when(F.abs(scaled) > _MAX_INT, overflow_error).otherwise(
        F.round(scaled).cast("int")
    )
    censored_quarters = (
        quarter_diff(F.col("issue_date"), F.lit(settings.censor_date)) + 1
    )
    return (
        policies.withColumn("duration_qtr", quarters)
        .withColumn("duration_obs_qtr", F.coalesce("duration_qtr", censored_quarters))
        .withColumn("at_risk", holds(F.col("duration_obs_qtr") > settings.horizon_qtrs))
    )


def build_survival_base(
    policies: DataFrame, settings: PanelSettings = PanelSettings()
) -> DataFrame:
    """Return each policy's survival times, with the duration percentile and scale used to derive them."""
    percentile = duration_percentile(policies)
    scale = settings.duration_scale or _scale_from_percentile(percentile)
    return with_survival_times(
        policies, replace(settings, duration_scale=scale)
    ).select(
        "policy_id",
        F.lit(percentile).cast("double").alias("duration_p99"),
        F.lit(scale).alias("duration_scale"),
        "duration_qtr",
        "duration_obs_qtr",
        "at_risk",
    )


def repartition_policies(policies: DataFrame) -> DataFrame:
    """Repartition a scan of policies so that each panel partition stays small, regardless of portfolio size."""
    return repartition_for_parallelism(
        policies, "policy_id", rows_per_task=POLICIES_PER_TASK
    )


def build_panel(
    policies: DataFrame,
    settings: PanelSettings = PanelSettings(),
    splits: Sequence[str] = (),
) -> DataFrame:
    """Build one row per policy and tenure quarter whose full horizon was observed.

    Rows stop one horizon before the end of observation. An event therefore has at most one positive row,
    regardless of the horizon, and policies observed no longer than the horizon have no rows.

    `splits` keeps only those time splits. Unlike a downstream filter, it avoids generating the other quarters.
    """
    first_tenure, last_tenure = _tenure_range(settings, splits)
    numeric_cols = [
        "annual_premium",
        *([MARKET_CHANGE_COL] if settings.include_djia else []),
    ]
    require_columns(policies, [*_REQUIRED_COLUMNS, *numeric_cols], "the policies")
    # Negative durations produce no rows, so drop them before they can fail the 32-bit overflow check.
    candidates_df = policies.filter(~holds(finite("duration") < 0))
    quarters_df = (
        with_survival_times(candidates_df, settings.with_scale_of(policies))
        .filter(F.col("at_risk") & (first_tenure <= last_tenure))
        .withColumns({name: finite(name) for name in numeric_cols})
        # Date arithmetic is slow, so do it once per policy and derive each quarter's year and split from its tenure.
        .withColumns(
            {
                "_issue_year": F.year("issue_date"),
                "_issue_quarter": F.quarter("issue_date"),
            }
        )
        .withColumns(
            {
                "_train_end": _tenure_as_of(settings.train_end),
                "_val_end": _tenure_as_of(settings.val_end),
            }
        )
        .withColumn(
            "_block",
            F.explode(F.sequence(first_tenure, last_tenure, F.lit(QUARTERS_PER_BLOCK))),
        )
        .withColumn(
            "_block_end", F.least(F.col("_block") + QUARTERS_PER_BLOCK - 1, last_tenure)
        )
        .withColumn("tenure_qtr", F.explode(F.sequence("_block", "_block_end")))
        .withColumn(
            "as_of_date", F.expr("add_months(issue_date, 3 * (tenure_qtr - 1))")
        )
    )
    terminates_in_horizon = F.expr(
        f"allcause = 1 AND duration_qtr - tenure_qtr BETWEEN 1 AND {settings.horizon_qtrs}"
    )
    panel_df = quarters_df.select(
        "policy_id",
        "issue_date",
        F.col("tenure_qtr").cast("bigint"),
        "as_of_date",
        *CATEGORICAL_FEATURES,
        *numeric_cols,
        F.expr("_issue_year + (_issue_quarter + tenure_qtr - 2) DIV 4").alias(
            "as_of_year"
        ),
        F.expr("bigint((_issue_quarter + tenure_qtr - 2) % 4 + 1)").alias(
            "as_of_quarter"
        ),
        time_split(F.col("tenure_qtr"), F.col("_train_end"), F.col("_val_end")).alias(
            "split"
        ),
        *(
            indicator(terminates_in_horizon & (F.col(cause) == 1)).alias(
                f"y_{cause}_next"
            )
            for cause in TERMINATION_CAUSES
        ),
        indicator(terminates_in_horizon).alias("y_any_next"),
    )
    return filter_splits(panel_df, *splits) if splits else panel_df


def filter_splits(rows: DataFrame, *splits: str) -> DataFrame:
    """Return the rows in the given time splits. Rows with a null split are excluded."""
    return rows.filter(F.col("split").isin(*splits))


def _tenure_range(
    settings: PanelSettings, splits: Sequence[str]
) -> tuple[Column, Column]:
    """Return the first and last tenure quarter that can fall in `splits`, or the full range for a null issue date."""

    def tenure_in_month_of(day: date) -> Column:
        return (
            integer_divide(month_diff(F.col("issue_date"), F.lit(day)), 3).cast("int")
            + 1
        )

    first, last = F.lit(1), _last_tenure(settings)
    if splits and "train" not in splits:
        first = F.greatest(
            first,
            tenure_in_month_of(
                settings.train_end if "val" in splits else settings.val_end
            ),
        )
    if splits and "test" not in splits:
        last = F.least(
            last,
            tenure_in_month_of(
                settings.val_end if "val" in splits else settings.train_end
            ),
        )
    return first, last


def _tenure_as_of(day: date) -> Column:
    """Return the last tenure quarter dated on or before `day`; less than 1 for a policy issued later."""
    quarters = integer_divide(month_diff(F.col("issue_date"), F.lit(day)), 3).cast(
        "int"
    )
    return quarters + (F.add_months("issue_date", 3 * quarters) <= day).cast("int")


def _last_tenure(settings: PanelSettings) -> Column:
    observed = F.col("duration_obs_qtr")
    if settings.max_quarters is not None:
        message = F.format_string(
            "Policy %d lasts %d quarters; check the duration unit.",
            "policy_id",
            observed,
        )
        observed = F.when(observed <= settings.max_quarters, observed).otherwise(
            F.raise_error(message)
        )
    return observed - settings.horizon_qtrs


def _interpolate_percentile(n: int, lower: float, upper: float | None) -> float:
    fraction = (n - 1) * DURATION_UNIT_PERCENTILE % 100 / 100
    return lower + (upper - lower) * fraction if fraction else lower


def _scale_from_percentile(percentile: float | None) -> int:
    return (
        HUNDREDTHS_SCALE
        if percentile is not None and percentile < DURATION_UNIT_THRESHOLD
        else 1
    )
