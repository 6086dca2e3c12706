"""Deduplicate a stream by record index, regardless of how late duplicates arrive.

A watermark would evict old indices, and ``dropDuplicates`` without one keeps a state row for
every record ever seen. Indices are dense, so the state is stored as one compressed bitmap per page
of 65,536 indices: at most one bit per record, and a few dozen bytes once a page is full.
"""

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from quadbyte.sources import arrow

_PAGE_BITS = 16
_PAGE_POSITIONS = 2**_PAGE_BITS


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Drop streaming rows whose ``idx`` has already been seen.

    All columns must be numeric or boolean and contain no nulls.
    """
    array_schema = ", ".join(f"{name} array<{dtype}>" for name, dtype in stream.dtypes)
    deduplicated = (
        stream.mapInArrow(_group_by_page, f"page bigint, {array_schema}")
        .groupBy("page")
        .applyInPandasWithState(
            _filter_unseen_rows,
            array_schema,
            "seen binary",
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )
    return deduplicated.select(F.inline(F.arrays_zip(*stream.columns)))


def _group_by_page(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch and group it into one row of arrays per page.

    Array rows make the stateful operator much cheaper, and bursts of duplicates skip the shuffle.
    """
    for batch in batches:
        idx, first_indices = np.unique(batch["idx"].to_numpy(), return_index=True)
        pages, counts = np.unique(idx >> _PAGE_BITS, return_counts=True)
        array_columns = [
            arrow.list_column(column, counts)
            for column in batch.take(first_indices).columns
        ]
        yield pa.record_batch(
            [pages, *array_columns], names=["page", *batch.schema.names]
        )


def _filter_unseen_rows(
    _page: tuple[int], frames: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    seen = np.zeros(_PAGE_POSITIONS, bool)
    if state.exists:
        seen[:] = np.unpackbits(np.frombuffer(zlib.decompress(state.get[0]), np.uint8))
    for pdf in frames:
        columns = {
            name: np.concatenate(list(pdf[name])) for name in pdf.columns.drop("page")
        }
        offsets, first_indices = np.unique(
            columns["idx"] % _PAGE_POSITIONS, return_index=True
        )
        unseen_indices = first_indices[~seen[offsets]]
        seen[offsets] = True
        yield pd.DataFrame(
            {name: [column[unseen_indices]] for name, column in columns.items()}
        )
    state.update((zlib.compress(np.packbits(seen)),))
