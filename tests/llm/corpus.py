"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lapsewatch.operators.bounded import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "  Ünïcödé \U0001f600 e\u0301 İstanbul ΟΔΟΣ \u4e2d\u6587 ",
    "no\u00a0break\u2003space\x85next\x1cline\x00nul",
    "\ufeffit's 12,345.6 <|endoftext|> they'll\n\nstay",
    "x" * 20_000,
]

# Names that the operators use for their intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "a b block component count found host item kept key known length listed lot n node offset path plan pool position "
    "rank rate row rule score seed sequence_id shard size spans term terms verdict weight"
).split()

_SYLLABLES = "ka lo mi ne ru sa te vo zu bi do fe".split()


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    columns = StructType.fromDDL(schema).names
    return create_local_df(spark, (dict(zip(columns, row)) for row in rows), schema)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return table(spark, enumerate(texts), "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.lit("mine")
            for name in (*CONFLICTING_COLUMN_NAMES, "odd.name")
            if name not in df.columns
        }
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed: int, n_words: int) -> str:
    """Generate random words of one to three syllables. Short words repeat much more often than long ones."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def replace_words(text: str, seed: int, n_edits: int) -> str:
    """Replace `n_edits` randomly chosen words with new, unique words."""
    words = text.split()
    for i in random.Random(seed).sample(range(len(words)), n_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)
