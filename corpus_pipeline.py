"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. Its result is written
as Parquet to the shared checkpoint directory and read back, so no stage is recomputed. All stages except the
last preserve their input columns, including any extra ones. Every stage reads the full document text and
returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.llm import queries
from lapsewatch.llm.cluster import store
from lapsewatch.llm.near_duplicates import drop_near_duplicates
from lapsewatch.llm.personal_data import sanitise
from lapsewatch.llm.quality_classifier import fit_quality_model


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on the `labels` table and keep documents scoring at or above the threshold.

    Scores depend only on the text, so duplicate rows get the same result. Null text is scored as empty text.
    """
    return fit_quality_model(docs, queries.table(spark, sf_dir, "labels")).keep(
        docs, queries.QUALITY_THRESHOLD
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each near-duplicate cluster.

    Rows that share an id are reduced to one. Rows with a null id or no words are never treated as duplicates.
    """
    return drop_near_duplicates(docs)


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact personal data (PII) and the terms that reveal it.

    All rows are kept, including duplicates, and `n_chars` is recomputed if present. Null text stays null.
    """
    redacted_df = sanitise(docs)
    return (
        redacted_df.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else redacted_df
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents so that each source matches its target weight.

    Upsampled copies keep their `doc_id`. A null source is treated as a separate source, null text counts as
    zero words, and duplicate rows are sampled identically.
    """
    return queries.training_mix(docs).apply(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including upsampled copies, and assign each chunk a position in a sequence.

    Null or empty text yields one chunk containing only the end token. Null ids are passed through.
    """
    return queries.packing_plan(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("personal_data", remove_personal_data),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table in `sf_dir`."""
    docs = queries.table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
