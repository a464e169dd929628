"""Spark helpers for the corpus operators: materialization, size-checked broadcasts and shipping code to executors."""

import io
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lapsewatch.operators.execution import materialize
from lapsewatch.sources import files

MAX_BROADCAST_BYTES = 16 * 2**20
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
MAX_BATCH_BYTES = 4 * 2**20

Batches = Iterator[pa.RecordBatch]


def store(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize `rows` to shared storage and let Spark clean up the upstream shuffle files.

    This truncates the lineage, so losing an executor never triggers recomputation of earlier stages.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_SETTING)
    conf.set(SHUFFLE_CLEANUP_SETTING, True)
    try:
        return materialize(rows, path)
    finally:
        conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


@contextmanager
def stored_briefly(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `store`, but for a large temporary table that is only read inside the `with` block."""
    with files.scratch_folder(rows.sparkSession) as temp_dir:
        yield store(rows, files.join(temp_dir, "table"))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the estimated size of `df` is at most `MAX_BROADCAST_BYTES`.

    `df` should be materialized and have a flat schema. Larger tables are returned unchanged and use a shuffle
    join, where adaptive query execution handles skewed keys.
    """
    variable_lengths = (
        F.ifnull(F.octet_length(name), F.lit(0))
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    )
    size_bytes = (
        df.agg(F.sum(sum(variable_lengths, F.lit(16 * len(df.columns))))).first()[0]
        or 0
    )
    return F.broadcast(df) if size_bytes <= MAX_BROADCAST_BYTES else df


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `rows`."""
    existing_names = {column.lower() for column in rows.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def map_batches(
    rows: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply `func` with `mapInArrow`, first making this package importable on the workers."""
    prepare_workers(rows.sparkSession)
    return rows.mapInArrow(func, schema)


@cache
def prepare_workers(spark: SparkSession) -> None:
    """Make this library importable in the session's Python workers, whether or not it is installed there.

    Also lowers the Arrow batch size unless the session already sets it. Spark's default suits narrow rows;
    with full documents it holds several large off-heap buffers per task.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, MAX_BATCH_BYTES)
    package_dir = Path(__file__).resolve().parents[1]
    if not package_dir.is_dir():
        # Imported from an archive, which `--py-files` has already distributed to the executors.
        return
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for module_path in package_dir.rglob("*.py"):
            zip_file.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    path = files.write_bytes(
        spark,
        files.make_temp_path(spark, package_dir.name) + ".zip",
        [archive.getvalue()],
    )
    spark.sparkContext.addPyFile(path)
