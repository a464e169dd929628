"""Shuffle billions of 64-bit keys as sorted, compressed runs.

Using one Spark row per n-gram would make the shuffle several times larger than the corpus. Instead, a run
holds one batch's data for one shard: sorted, delta-encoded keys and their integer value columns.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from lapsewatch.llm.cluster import Batches, map_batches
from lapsewatch.llm.vectors import run_start_mask

RUN_TYPE = "array<array<binary>>"
RUNS_SCHEMA = f"shard int, run {RUN_TYPE}"
ARROW_RUN_TYPE = pa.list_(pa.list_(pa.binary()))

_MERGE_THRESHOLD = 2_000_000


def encode_run(keys: np.ndarray, columns: Iterable[np.ndarray]) -> list[list[bytes]]:
    """Delta-encode the keys and compress each column's byte planes separately, omitting all-zero high bytes."""
    compressor = zstandard.ZstdCompressor(level=1)

    def compress_planes(column: np.ndarray) -> list[bytes]:
        values = column.astype("<u8")
        num_bytes = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
        return [
            compressor.compress(values.view(np.uint8)[byte_index::8].tobytes())
            for byte_index in range(num_bytes)
        ]

    return [
        compress_planes(np.diff(keys, prepend=np.uint64(0))),
        *map(compress_planes, columns),
    ]


def decode_run(run: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
    """Decode a run into its keys and a matrix with one row per value column."""
    columns = [
        [np.frombuffer(zstandard.decompress(plane), np.uint8) for plane in planes]
        for planes in run.as_py()
    ]
    raw_bytes = np.zeros((len(columns), len(columns[0][0]), 8), np.uint8)
    for column_bytes, planes in zip(raw_bytes, columns):
        for byte_index, plane in enumerate(planes):
            column_bytes[:, byte_index] = plane
    values = raw_bytes.view("<i8")[:, :, 0]
    return np.cumsum(values[0].view(np.uint64)), values[1:]


def group_by_shard(shard_ids: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct shard id with its row indices in ascending order."""
    order = np.argsort(
        shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0))), kind="stable"
    )
    for indices in np.split(order, np.flatnonzero(run_start_mask(shard_ids[order])))[
        1:
    ]:
        yield int(shard_ids[indices[0]]), indices


def deal(
    keys: np.ndarray, columns: Sequence[np.ndarray], shard_ids: np.ndarray
) -> pa.RecordBatch:
    """Partition sorted keys and their columns by shard id, returning one `RUNS_SCHEMA` row per shard."""
    runs = {
        shard: encode_run(keys[indices], (column[indices] for column in columns))
        for shard, indices in group_by_shard(shard_ids)
    }
    return pa.record_batch(
        {
            "shard": pa.array(list(runs), pa.int32()),
            "run": pa.array(list(runs.values()), ARROW_RUN_TYPE),
        }
    )


def sum_by_key(
    keys: np.ndarray, columns: Iterable[np.ndarray], labels: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and each column's sum per key.

    The first `labels` columns are key attributes and are combined with bitwise OR instead of summed, so each
    entry must be either the value for that key or 0.
    """
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(run_start_mask(keys))
    aggregations = zip(chain(repeat(np.bitwise_or, labels), repeat(np.add)), columns)
    return keys[starts], np.stack(
        [
            ufunc.reduceat(column[order], starts, dtype=np.int64)
            for ufunc, column in aggregations
        ]
    )


def merge(
    runs: Sequence[tuple[np.ndarray, np.ndarray]], labels: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    keys, columns = zip(*runs)
    return sum_by_key(np.concatenate(keys), map(np.concatenate, zip(*columns)), labels)


def reduce_runs(
    runs: DataFrame,
    num_shards: int,
    finalize: Callable[[np.ndarray, np.ndarray], Batches],
    schema: str,
    labels: int = 0,
) -> DataFrame:
    """Sum each shard's runs by key, using one task per shard, and apply `finalize` to the keys and totals."""

    def reduce_partition(batches: Batches) -> Batches:
        decoded_runs, unmerged_size = [], 0
        for run in (run for batch in batches for run in batch["run"]):
            decoded_runs.append(decode_run(run))
            unmerged_size += decoded_runs[-1][1].size
            if unmerged_size > _MERGE_THRESHOLD:
                decoded_runs = [merge(decoded_runs, labels)]
                unmerged_size = 0
        if decoded_runs:
            decoded_runs = [merge(decoded_runs, labels)]
            yield from finalize(*decoded_runs.pop())

    return map_batches(
        runs.repartitionById(num_shards, "shard"), reduce_partition, schema
    )
