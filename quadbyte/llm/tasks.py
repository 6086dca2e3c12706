"""Utilities for code that runs inside Spark tasks."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import SparkSession

from quadbyte.functions.sizes import MIB
from quadbyte.parallel.joins import BROADCAST_LIMIT_BYTES
from quadbyte.sources.arrow import byte_lengths

Model = TypeVar("Model")

# Per-row overhead added to the text size, so batches of empty texts are also bounded.
ROW_BYTES = 64

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 * MIB


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already configures a size.

    A batch of 10,000 full texts would be buffered several times outside the executor's heap.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, _BATCH_BYTES)


def release_memory() -> None:
    """Release freed memory to the OS. A Python worker would otherwise retain it until it exits."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def broadcast_model(
    spark: SparkSession, path: str, build_model: Callable[[bytes], Model]
) -> Callable[[], Model]:
    """Broadcast a vocabulary file and return a getter that lazily builds a model from it.

    Executors do not need access to ``path``. Each Python worker calls ``build_model`` once and
    caches the result across tasks.
    """
    if Path(path).stat().st_size > BROADCAST_LIMIT_BYTES:
        raise ValueError(f"{path} is larger than {BROADCAST_LIMIT_BYTES} bytes")
    broadcast_var = spark.sparkContext.broadcast({"content": Path(path).read_bytes()})

    def get_model() -> Model:
        cache = broadcast_var.value
        if "model" not in cache:
            cache["model"] = build_model(cache["content"])
        return cache["model"]

    return get_model


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows in order so that ``column`` exceeds ``target_bytes`` by less than one row."""
    buffer, remaining_bytes = [], target_bytes
    for batch in batches:
        while batch.num_rows:
            cumulative_bytes = np.cumsum(byte_lengths(batch[column]) + ROW_BYTES)
            num_rows = min(
                int(np.searchsorted(cumulative_bytes, remaining_bytes)) + 1,
                batch.num_rows,
            )
            buffer.append(batch[:num_rows])
            batch = batch[num_rows:]
            remaining_bytes = remaining_bytes - cumulative_bytes[num_rows - 1]
            if remaining_bytes <= 0:
                yield pa.concat_batches(buffer)
                buffer, remaining_bytes = [], target_bytes
    if buffer:
        yield pa.concat_batches(buffer)


def to_python_list(column: pa.Array | pa.ChunkedArray) -> list:
    """Convert a string or binary column to a Python list, faster than ``to_pylist``."""
    return column.to_numpy(zero_copy_only=False).tolist()


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across machines."""
    hashes = map(xxhash.xxh3_64_intdigest, to_python_list(words.cast(pa.binary())))
    return np.fromiter(hashes, np.uint64, len(words))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit integers with the SplitMix64 finaliser, which is bijective."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert sizes of contiguous items to their start offsets, followed by the final end offset."""
    return np.cumulative_sum(np.asarray(sizes), dtype=np.int64, include_initial=True)
