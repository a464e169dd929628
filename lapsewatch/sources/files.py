"""Path utilities and I/O for small JSON files on any Hadoop-compatible file system."""

import json
import math
import posixpath
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date
from typing import Any

from pyspark.sql import SparkSession

from lapsewatch.errors import InputError

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def join(folder: str, *names: str) -> str:
    return posixpath.join(folder, *names)


def parent(path: str) -> str:
    return posixpath.dirname(path.rstrip("/"))


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory for checkpoints and intermediate tables, which all executors must be able to access.

    On a cluster, configure it with `spark.checkpoint.dir`. It may be left unset only in local mode, which
    falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or checkpoint_dir
    if shared_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise InputError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="lapsewatch-")
    if checkpoint_dir is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def make_temp_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return join(get_shared_dir(spark), f"{label}-{uuid.uuid4().hex[:12]}")


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Create a temporary directory under the shared directory and delete it on exit."""
    path = make_temp_path(spark, "scratch")
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.isFile(hadoop_path)


def get_total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def change_suffix(spark: SparkSession, folder: str, old: str, new: str) -> None:
    """Rename the files in a directory that end in `old` to end in `new`."""
    for name in list_dir(spark, folder):
        if name.endswith(old):
            fs, hadoop_path = _resolve_path(spark, join(folder, name))
            fs.rename(
                hadoop_path,
                _resolve_path(spark, join(folder, name.removesuffix(old) + new))[1],
            )


def write_json(
    spark: SparkSession, path: str, document: Any, indent: int | None = 2
) -> None:
    """Write a single JSON file, creating parent directories and overwriting any existing file.

    JSON does not support NaN or infinity, so they are serialized as strings that Spark parses back to doubles.
    """
    text = json.dumps(_plain(document), indent=indent, allow_nan=False) + "\n"
    write_bytes(spark, path, [text.encode()])


def write_bytes(spark: SparkSession, path: str, chunks: Iterable[bytes]) -> str:
    """Stream chunks to a single file, overwriting any existing file, and return its fully qualified path."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        for chunk in chunks:
            stream.write(chunk)
    finally:
        stream.close()
    return fs.makeQualified(hadoop_path).toString()


def read_json(spark: SparkSession, path: str) -> Any | None:
    """Read a JSON file. Return None if it is missing or invalid, such as after a partial write."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        content = bytes(stream.readAllBytes())
    finally:
        stream.close()
    try:
        return json.loads(content)
    except ValueError:
        return None


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    # Bypass the local file system's checksum sidecar files, which an interrupted write leaves inconsistent.
    is_local = fs.getUri().getScheme() == "file"
    return (fs.getRawFileSystem() if is_local else fs), hadoop_path


def _plain(value: Any) -> Any:
    if isinstance(value, Mapping):
        return {key: _plain(item) for key, item in value.items()}
    if isinstance(value, (list, tuple)):
        return [_plain(item) for item in value]
    if isinstance(value, float) and not math.isfinite(value):
        return json.dumps(value)
    return value.isoformat() if isinstance(value, date) else value
