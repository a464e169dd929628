"""Deterministic permutation and sampling queries on the panel."""

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.domain import DEFAULT_TARGET, PANEL_KEY
from lapsewatch.operators import sampling
from lapsewatch.queries import inputs


def permute_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Permute the premium within each split, keeping the key of each value's source row."""
    panel_df = inputs.panel(spark, data_dir).select(
        *PANEL_KEY, "split", "annual_premium"
    )
    permuted_df = sampling.with_permuted_columns(
        panel_df, ["split"], PANEL_KEY, [*PANEL_KEY, "annual_premium"]
    )
    return permuted_df.withColumnRenamed("donor_annual_premium", "permuted_premium")


def class_capped_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample at most 50,000 rows per split, including as many surrenders as possible up to half of that limit."""
    panel_df = inputs.panel(spark, data_dir).select(*PANEL_KEY, "split", DEFAULT_TARGET)
    return sampling.class_capped_sample(panel_df, ["split"], PANEL_KEY, DEFAULT_TARGET)
