"""Exact top-k search by inner product on a bit-sliced index (Rinfret, O'Neil and O'Neil, 2001).

The index stores each quantized dimension as one bitmap per bit position, with one bit per row.
Scores are sums of the dimensions weighted by the query's components, computed with AND, OR and XOR
on whole bitmaps, 64 rows per instruction. The top rows are then selected from the most significant
slice of the sums downward, and only their scores are decoded to integers.

Rows are indexed in blocks and queries are processed in batches. Each (block, batch) pair is one
bounded work unit, and Spark merges the partial top-k results.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from quadbyte.workspace import materialize, task_count

BLOCK_ROWS = 8192
BATCH_QUERIES = 256

# Merge fan-in: the number of per-block results combined for a query in one step.
MERGE_WIDTH = 1024

_WORD_DTYPE = np.dtype("<u8")
_ALL_ROWS_MASK = ~np.uint64(0)


class BitSlicedIndex(NamedTuple):
    """Index rows of ``block, ids, digits, slices``, with ``block`` in the range ``[0, blocks)``."""

    rows: DataFrame
    blocks: int


def quantize(
    vectors_df: DataFrame,
    scale: float = 64,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return ``vec_id, vector`` with each component ``x`` as the integer ``floor(scale * x)``.

    Rows with a null id, a null vector, or any null or non-finite component are dropped.
    """
    is_finite = F.forall(vector_col, lambda x: F.abs(x) < float("inf"))
    quantized = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))
    valid_df = vectors_df.filter(F.col(id_col).isNotNull() & is_finite)
    return valid_df.select(
        F.col(id_col).cast("long").alias("vec_id"), quantized.alias("vector")
    )


def build_index(vectors_df: DataFrame, block_rows: int = BLOCK_ROWS) -> BitSlicedIndex:
    """Build a bit-sliced index over the ``vec_id, vector`` rows returned by :func:`quantize`.

    Rows are deduplicated by id, keeping the lexicographically smallest vector. Shorter vectors are
    zero-padded.
    """

    def index_block(group: pa.Table) -> pa.Table:
        ids, matrix = _to_matrix(group)
        bit_width = int(np.where(matrix < 0, ~matrix, matrix).max()).bit_length() + 1
        slices = np.stack(
            [_pack_bitmap(matrix.T >> bit & 1) for bit in range(bit_width)], axis=1
        )
        columns = {
            "ids": [ids.tobytes()],
            "digits": [bit_width],
            "slices": [slices.tobytes()],
        }
        return pa.table({"block": group["group"][:1], **columns})

    grouped, num_blocks = _group_vectors(vectors_df, block_rows)
    schema = "block long, ids binary, digits long, slices binary"
    return BitSlicedIndex(
        materialize(grouped.applyInArrow(index_block, schema)), num_blocks
    )


def search(
    index: BitSlicedIndex,
    queries_df: DataFrame,
    k: int,
    exclude_self: bool = True,
    batch_queries: int = BATCH_QUERIES,
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for each query's ``k`` highest inner products.

    ``queries_df`` is deduplicated and padded as in :func:`build_index`. Ties are broken by ascending
    ``vec_id``, and ``exclude_self`` excludes the row with the query's own id. If there are fewer
    than ``k`` rows, all are returned. An error is raised if a score could overflow 64 bits.
    """
    if k < 1:
        raise ValueError(f"k must be positive, not {k}")

    def pack_queries(group: pa.Table) -> pa.Table:
        ids, matrix = _to_matrix(group)
        columns = {"query_ids": [ids.tobytes()], "weights": [matrix.tobytes()]}
        return pa.table({"batch": group["group"][:1], **columns})

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                yield _block_top_k(batch[row : row + 1].to_pylist()[0], k, exclude_self)

    grouped, num_batches = _group_vectors(queries_df, batch_queries)
    query_batches_df = grouped.applyInArrow(
        pack_queries, "batch long, query_ids binary, weights binary"
    )
    num_partitions = min(
        task_count(queries_df.sparkSession), num_batches * index.blocks
    )

    def replicate_to_work_units(
        df: DataFrame, replica_col: str, num_replicas: int
    ) -> DataFrame:
        replicated_df = df.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        )
        replicated_df = replicated_df.withColumn(
            "unit", F.expr(f"batch * {index.blocks}L + block")
        )
        return (
            replicated_df.drop(replica_col)
            .repartition(num_partitions, "unit")
            .hint("merge")
        )

    work_units_df = replicate_to_work_units(index.rows, "batch", num_batches).join(
        replicate_to_work_units(query_batches_df, "block", index.blocks), "unit"
    )
    top_k_df = work_units_df.mapInArrow(
        search_partition, "query_id long, block long, vec_id long, score long"
    )

    sort_cols = [F.desc("score"), "vec_id"]
    num_partials = index.blocks
    while True:
        top_k_df = top_k_df.withColumn("block", F.expr(f"block div {MERGE_WIDTH}"))
        rank = F.row_number().over(
            Window.partitionBy("query_id", "block").orderBy(*sort_cols)
        )
        top_k_df = top_k_df.withColumn("rank", rank).filter(F.col("rank") <= k)
        if (num_partials := -(-num_partials // MERGE_WIDTH)) == 1:
            return top_k_df.select("query_id", "rank", "vec_id", "score")


def _group_vectors(vectors_df: DataFrame, size: int) -> tuple[GroupedData, int]:
    """Deduplicate vectors by id and hash them into groups of about ``size`` rows.

    Return the grouped data and the number of groups.
    """
    num_groups = max(-(-vectors_df.count() // size), 1)
    deduplicated_df = vectors_df.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    group_id = F.pmod(F.xxhash64("vec_id"), F.lit(num_groups))
    return deduplicated_df.withColumn("group", group_id).groupBy("group"), num_groups


def _to_matrix(group: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return a group's sorted ids and a zero-padded matrix with one vector per row."""
    group = group.sort_by("vec_id")
    vectors = group["vector"].combine_chunks()
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(group), max(lengths.max(), 1)), "<i8")
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return group["vec_id"].to_numpy().astype("<i8"), matrix


def _pack_bitmap(bits: np.ndarray) -> np.ndarray:
    """Pack the last axis into 64-bit words."""
    padded = np.zeros((*bits.shape[:-1], -(-bits.shape[-1] // 64) * 64), bool)
    padded[..., : bits.shape[-1]] = bits
    return np.packbits(padded, axis=-1, bitorder="little").view(_WORD_DTYPE)


def _unpack_bitmap(bitmap: np.ndarray) -> np.ndarray:
    return np.unpackbits(bitmap.view(np.uint8), axis=-1, bitorder="little").view(bool)


def _ripple_carry_add(
    total: np.ndarray, addend: Iterator[np.ndarray], carry: np.ndarray
) -> None:
    """Add ``addend`` to ``total`` in place with a ripple-carry adder. Overwrites ``carry``."""
    generated_carry = np.empty_like(carry)
    for total_slice, addend_slice in zip(total, addend):
        np.bitwise_and(total_slice, addend_slice, out=generated_carry)
        total_slice ^= addend_slice
        total_slice ^= carry
        carry &= ~total_slice
        carry |= generated_carry


def _weighted_sums(slices: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the scores in two's complement, as bitmaps indexed by bit position and query."""
    _, bit_width, num_words = slices.shape
    max_l1_norm = np.abs(weights.astype(np.float64)).sum(axis=1).max()
    score_width = int(max_l1_norm).bit_length() + bit_width
    if score_width > 64:
        raise OverflowError(
            "The scores may not fit 64 bits; quantize with a smaller scale"
        )

    sums = np.zeros((score_width, len(weights), num_words), _WORD_DTYPE)
    for dim_slices, dim_weights in zip(slices, weights.T):
        sign_extended = dim_slices[np.minimum(np.arange(score_width), bit_width - 1)]

        # Queries have few distinct weights, so shift and add only once per magnitude.
        magnitudes, product_indices = np.unique(
            np.abs(dim_weights), return_inverse=True
        )
        products = np.zeros((score_width, len(magnitudes), num_words), _WORD_DTYPE)
        for shift in range(int(magnitudes[-1]).bit_length()):
            mask = np.where(magnitudes >> shift & 1, _ALL_ROWS_MASK, 0)[:, None]
            partial_product = (bit_slice & mask for bit_slice in sign_extended)
            _ripple_carry_add(
                products[shift:], partial_product, np.zeros_like(products[0])
            )

        # For negative weights, subtract by adding the complement with a carry-in of 1.
        signed_products = np.concatenate([products, ~products], axis=1)
        product_indices += len(magnitudes) * (dim_weights < 0)
        carry = np.where(dim_weights < 0, _ALL_ROWS_MASK, 0)[:, None].repeat(
            num_words, axis=1
        )
        _ripple_carry_add(
            sums,
            (bit_slice.take(product_indices, axis=0) for bit_slice in signed_products),
            carry,
        )
    return sums


def _select_top_k(sums: np.ndarray, eligible: np.ndarray, k: int) -> np.ndarray:
    """Return a boolean mask of the top ``k`` eligible rows for each query."""
    selected, tied = np.zeros_like(eligible), eligible
    for is_higher in [~sums[-1], *sums[-2::-1]]:
        candidates = selected | tied & is_higher
        exceeds_k = np.bitwise_count(candidates).sum(axis=1, keepdims=True) > k
        selected = np.where(exceeds_k, selected, candidates)
        tied = tied & np.where(exceeds_k, is_higher, ~is_higher)

    # Remaining ties all have the cutoff score. Rows are sorted by id, so the lowest ids are kept.
    selected = _unpack_bitmap(selected)
    tied = _unpack_bitmap(tied)
    remaining_slots = k - selected.sum(axis=1, keepdims=True)
    return selected | tied & (tied.cumsum(axis=1, dtype=np.int32) <= remaining_slots)


def _block_top_k(work_unit: dict, k: int, exclude_self: bool) -> pa.RecordBatch:
    ids = np.frombuffer(work_unit["ids"], "<i8")
    query_ids = np.frombuffer(work_unit["query_ids"], "<i8")
    eligible = _pack_bitmap((ids != query_ids[:, None]) | (not exclude_self))
    slices = np.frombuffer(work_unit["slices"], _WORD_DTYPE).reshape(
        -1, work_unit["digits"], eligible.shape[1]
    )
    sums = _weighted_sums(
        slices, np.frombuffer(work_unit["weights"], "<i8").reshape(len(query_ids), -1)
    )

    query_idx, row_idx = np.nonzero(_select_top_k(sums, eligible, k))
    score_bits = (
        sums[:, query_idx, row_idx // 64] >> (row_idx % 64).astype(np.uint64) & 1
    ).astype(np.int64)
    bit_weights = np.append(1 << np.arange(len(sums) - 1), -(1 << len(sums) - 1))
    columns = [
        query_ids[query_idx],
        np.full(len(row_idx), work_unit["block"]),
        ids[row_idx],
        bit_weights @ score_bits,
    ]
    return pa.record_batch(columns, ["query_id", "block", "vec_id", "score"])
