"""A corpus-wide join on words or shingles that avoids shuffling one row per occurrence.

Documents are partitioned into *blocks* of a few megabytes, and each block hashes its distinct keys
to *buckets*. A bucket receives all requests for a key, computes the result once, and returns it to
every requesting block. Positions stay local to their block, and even the most frequent key is sent
at most once per block, which prevents skew.

All keys sent from one block to one bucket are batched into a single row, a *packet*. Responses
preserve request order, so the keys do not need to be shuffled back.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from quadbyte.llm.columns import text_or_empty
from quadbyte.llm.tasks import (
    ROW_BYTES,
    to_python_list,
    release_memory,
    use_small_batches,
)
from quadbyte.sources.arrow import binary_column, get_data_buffer
from quadbyte.workspace import task_count

# Blocks may be smaller than requested by up to this factor, to use otherwise idle cores.
_SPREAD_FACTOR = 16

# Cap a stage at this multiple of the default task count; beyond it, tasks process multiple blocks.
_MAX_TASK_WAVES = 4


class TextBlocks(NamedTuple):
    """Texts partitioned into ``count`` blocks, with as many buckets, across ``tasks`` tasks."""

    rows: DataFrame
    count: int
    tasks: int

    def ask(
        self, build_requests: Callable[[pa.Table], pa.Table], schema: str
    ) -> GroupedData:
        """Build request packets from each block's ``doc_id, text`` and group them by ``bucket``."""

        def build_packets(block: pa.Table) -> pa.Table:
            packets = build_requests(_decompress_block(block))
            release_memory()
            return packets.append_column(
                "block", pa.repeat(block["block"][0], len(packets))
            )

        requests = self.rows.groupBy("block").applyInArrow(
            build_packets, f"bucket int, {schema}, block int"
        )
        return requests.repartitionById(self.tasks, "bucket").groupBy("bucket")

    def receive(
        self,
        responses: DataFrame,
        finalize: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``finalize`` to each block's texts and its response packets, sorted by bucket."""

        def process_block(block: pa.Table, packets: pa.Table) -> pa.Table:
            result = finalize(_decompress_block(block), packets.sort_by("bucket"))
            release_memory()
            return result

        by_block = responses.repartitionById(self.tasks, "block").groupBy("block")
        return (
            self.rows.groupBy("block")
            .cogroup(by_block)
            .applyInArrow(process_block, schema)
        )


def partition_texts(
    docs: DataFrame, id_col: str, text_col: str, block_bytes: int
) -> TextBlocks:
    """Hash-partition documents into blocks by id and text, so task retries see the same rows."""

    @F.arrow_udf("binary")
    def compress_texts(texts: pa.Array) -> pa.Array:
        compress = zstandard.ZstdCompressor(level=1).compress
        return pa.array(
            map(compress, to_python_list(texts.cast(pa.binary()))), pa.binary()
        )

    use_small_batches(docs.sparkSession)
    texts = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        text_or_empty(text_col).alias("text"),
    )
    total_bytes = (
        texts.agg(F.sum(F.octet_length("text").cast("long") + ROW_BYTES)).first()[0]
        or 1
    )
    min_blocks = total_bytes / block_bytes
    parallelism = task_count(docs.sparkSession)
    num_blocks = math.ceil(
        max(min_blocks, min(parallelism, min_blocks * _SPREAD_FACTOR))
    )
    block_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_blocks)).cast("int")
    rows = texts.select(
        block_id.alias("block"), "doc_id", compress_texts("text").alias("text")
    )
    num_tasks = min(num_blocks, parallelism * _MAX_TASK_WAVES)
    return TextBlocks(rows.repartitionById(num_tasks, "block"), num_blocks, num_tasks)


def _decompress_block(block: pa.Table) -> pa.Table:
    texts = map(zstandard.ZstdDecompressor().decompress, to_python_list(block["text"]))
    return pa.table({"doc_id": block["doc_id"], "text": pa.array(texts, pa.string())})


def route_to_buckets(hashes: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Assign sorted ``hashes`` to buckets and return the non-empty bucket ids and their counts."""
    bucket_ids = ((hashes >> 32) * buckets >> 32).astype(np.int32)
    return np.unique(bucket_ids, return_counts=True)


def to_binary_column(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Pack a flat numeric array into a binary column, with ``counts[i]`` values in row ``i``."""
    return binary_column(values, counts * values.itemsize)


def from_binary_column(column: pa.ChunkedArray, dtype: np.dtype | str) -> np.ndarray:
    """Unpack a binary column into a flat NumPy array of ``dtype``."""
    if not len(column):
        return np.empty(0, dtype)
    return np.frombuffer(get_data_buffer(column.combine_chunks()), dtype)
