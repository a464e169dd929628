"""Isotonic calibration: a per-group, non-decreasing least-squares mapping from score to event rate.

The pool adjacent violators algorithm (PAVA) can merge blocks in any order. Scores are therefore partitioned
into ranges of bounded size and pooled per range, and the process repeats on the resulting blocks until each
group fits in one range. Block rates within a range are strictly increasing fractions, so m rows produce at
most about m^(2/3) blocks.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.evaluation.metrics import score_histogram
from lapsewatch.functions.numbers import integer_divide
from lapsewatch.operators.bounded import broadcast_if_small
from lapsewatch.operators.execution import materialize
from lapsewatch.operators.ranking import with_rank
from lapsewatch.operators.search import with_upper_bound_index

ROWS_PER_RANGE = 250_000


def fit_isotonic(
    val_df: DataFrame,
    by: Sequence[str] = ("model_name",),
    range_size: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Return one row per group with the knots of its calibration curve: ascending `scores` and their `rates`."""
    return fit_to_histogram(score_histogram(val_df, by), by, range_size)


def fit_to_histogram(
    histogram: DataFrame, by: Sequence[str], range_size: int = ROWS_PER_RANGE
) -> DataFrame:
    """Like `fit_isotonic`, for input aggregated to `n` and `positives` per group and distinct `y_prob`."""

    def pool_adjacent_violators(blocks: pa.Table) -> pa.Table:
        blocks, pooled = blocks.sort_by("low"), []
        for last, (n, positives) in enumerate(
            zip(blocks["n"].to_pylist(), blocks["positives"].to_pylist())
        ):
            first = last
            while pooled and pooled[-1][3] * n >= positives * pooled[-1][2]:
                first, _, prev_n, prev_positives = pooled.pop()
                n = n + prev_n
                positives = positives + prev_positives
            pooled.append((first, last, n, positives))
        first, last, n, positives = map(list, zip(*pooled))
        start_columns = {name: blocks[name].take(first) for name in (*by, "low")}
        return pa.table(
            {
                **start_columns,
                "high": blocks["high"].take(last),
                "n": n,
                "positives": positives,
            }
        )

    def get_max_group_size(blocks: DataFrame) -> int:
        return blocks.groupBy(*by).count().agg(F.max("count")).first()[0] or 0

    blocks = materialize(
        histogram.selectExpr(*by, "y_prob AS low", "y_prob AS high", "n", "positives")
    )
    max_size = get_max_group_size(blocks)
    while max_size > range_size:
        ranges = with_rank(blocks, by, ["low"]).withColumn(
            "range", integer_divide(F.col("rank") - 1, range_size)
        )
        blocks = materialize(
            ranges.groupBy(*by, "range").applyInArrow(
                pool_adjacent_violators, blocks.schema
            )
        )
        prev_max_size = max_size
        max_size = get_max_group_size(blocks)
        # Widen the ranges once pooling stalls: the remaining blocks are the curve's knots, which end up in one row.
        if 2 * max_size > prev_max_size:
            range_size *= 2
    sorted_blocks = F.sort_array(
        F.collect_list(F.expr("struct(low, high, positives / n AS rate)"))
    ).alias("blocks")
    return (
        blocks.groupBy(*by)
        .applyInArrow(pool_adjacent_violators, blocks.schema)
        .groupBy(*by)
        .agg(sorted_blocks)
        .selectExpr(
            *by,
            "flatten(transform(blocks, block -> array(block.low, block.high))) AS scores",
            "flatten(transform(blocks, block -> array(block.rate, block.rate))) AS rates",
        )
    )


def apply_isotonic(
    scored_df: DataFrame,
    curves_df: DataFrame,
    how: str = "inner",
    score_col: str = "y_prob",
) -> DataFrame:
    """Add `calibrated_prob`, linearly interpolated between knots and clamped outside their range.

    A 'left' join keeps groups that have no calibration curve.
    """
    max_knots = curves_df.agg(F.max(F.size("scores"))).first()[0] or 0
    joined_df = scored_df.join(
        broadcast_if_small(curves_df), curves_df.drop("scores", "rates").columns, how
    )
    indexed_df = with_upper_bound_index(
        joined_df, "passed", F.col(score_col), F.col("scores"), max_knots
    ).withColumns(
        {
            "lower": F.expr("greatest(passed - 1, 0)"),
            "upper": F.expr("least(passed, size(scores) - 1)"),
        }
    )
    fraction = f"coalesce(try_divide({score_col} - scores[lower], scores[upper] - scores[lower]), 0)"
    # `least` prevents rounding error from pushing a value above the next knot's rate.
    calibrated = f"least(rates[lower] + (rates[upper] - rates[lower]) * {fraction}, rates[upper])"
    return indexed_df.select(
        *scored_df.columns, F.expr(calibrated).alias("calibrated_prob")
    )
