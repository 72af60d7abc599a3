"""Array helpers for work on Arrow batches inside tasks."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

Batches = Iterator[pa.RecordBatch]

# Small enough for the arrays made from one slice to stay in the processor's cache.
SLICE_BYTES = 1 << 18
SUM_CHUNK_SIZE = 32


def release_memory() -> None:
    """Hand freed memory back to the system. Else a worker keeps its peak, and carries it into its later tasks."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers, one to one. The constants are those of SplitMix64."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Like `np.unique`, which takes several times as long on integers."""
    values = np.sort(values)
    is_new = np.ones(len(values), bool)
    is_new[1:] = values[1:] != values[:-1]
    return values[is_new]


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where each of consecutive runs of these lengths starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The integers of all ranges with these starts and lengths, one range after another."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def slice_batch(
    batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES, max_rows: int = 4096
) -> Batches:
    """Runs of rows with about `limit` bytes, or list elements, in `column`. A longer row is a run of its own."""
    measure = (
        pc.list_value_length if batch[column].type.num_fields else pc.binary_length
    )
    bounds = lengths_to_offsets(measure(batch[column]).fill_null(0).to_numpy())
    start = 0
    while start < batch.num_rows:
        fitting = np.searchsorted(bounds, bounds[start] + limit, "right") - 1 - start
        length = min(max(fitting, 1), max_rows)
        yield batch.slice(start, length)
        start += length


def get_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of never-null strings or binaries, end to end and not copied, and their bounds."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes of each run of `data`, not copied."""
    offsets = pa.array(bounds * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(data)]
    )


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_numpy_rows(lists: pa.Array) -> list[np.ndarray]:
    """Each never-null list of numbers as an array."""
    values = lists.values.to_numpy()
    bounds = lists.offsets.to_pylist()
    return [values[start:end] for start, end in zip(bounds, bounds[1:])]


def iter_sorted_groups(batches: Batches, keys: Sequence[str]) -> Batches:
    """One batch for each run of rows that agree in the never-null integer `keys`. The caller bounds the runs."""

    def runs(batch: pa.RecordBatch) -> Batches:
        changes = np.any(
            [np.diff(batch[name].to_numpy()) != 0 for name in keys], axis=0
        )
        return (
            batch[start:end]
            for start, end in pairwise(
                [0, *np.flatnonzero(changes) + 1, batch.num_rows]
            )
        )

    parts = (run for batch in batches if batch.num_rows for run in runs(batch))
    for _, group in groupby(parts, lambda run: [run[name][0] for name in keys]):
        yield pa.concat_batches(list(group))


def sum_over_tasks(
    rows: DataFrame, terms: Callable[[Batches], Iterable[np.ndarray]], shape: tuple
) -> np.ndarray:
    """The sum of all arrays of this `shape` that `terms` makes of the batches of `rows`.

    Each task adds up its own. A shuffle adds up the tasks' sums piece by piece, so only one array is collected.
    """
    size = int(np.prod(shape))
    pieces = -(-size // SUM_CHUNK_SIZE)
    cells = [f"cell_{number}" for number in range(SUM_CHUNK_SIZE)]

    def within_task(batches: Batches) -> Batches:
        total = np.zeros((SUM_CHUNK_SIZE, pieces))
        for term in terms(batches):
            total.ravel()[:size] += term.ravel()
        if total.any():
            yield pa.record_batch([np.arange(pieces), *total], ["piece", *cells])

    layout = ", ".join(["piece long", *(f"{name} double" for name in cells)])
    result = np.zeros((SUM_CHUNK_SIZE, pieces))
    summed = rows.mapInArrow(within_task, layout).groupBy("piece").sum(*cells).toArrow()
    result[:, summed["piece"].to_numpy()] = [
        column.to_numpy() for column in summed.columns[1:]
    ]
    return result.ravel()[:size].reshape(shape)
