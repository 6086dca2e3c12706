"""Pure-Python reference implementation of the format, and helpers to build and compare tables."""

import math
import struct
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from itertools import cycle
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from quadbyte.sources.tables import SCHEMAS

U32_MAX = 2**32 - 1
LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1
NOON = datetime(2025, 3, 3, 12)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "decimal(38,0)": pa.decimal128(38, 0),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def pack(values: Iterable[int], byte_order: str = ">") -> bytes:
    return b"".join(struct.pack(f"{byte_order}I", value) for value in values)


def unpack(data: bytes) -> list[int]:
    return list(struct.unpack_from(f">{len(data) // 4}I", data))


def summary(values: Sequence[int]) -> tuple[int, int, int]:
    return sum(values), min(values, default=2**32), max(values, default=0)


def split_into_blocks(
    file_id: int, data: bytes, block_sizes: Iterable[int], first: int = 0, step: int = 1
) -> list[tuple]:
    """Split a file into ``file_blocks`` rows, cycling through ``block_sizes``."""
    payloads, offset = [], 0
    for size in cycle(block_sizes):
        payloads.append(data[offset : offset + size])
        offset += size
        if offset >= len(data):
            break
    return [
        (file_id, first + i * step, payload, i == len(payloads) - 1, NOON)
        for i, payload in enumerate(payloads)
    ]


def make_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    fields = [field.split() for field in schema.split(", ")]
    arrow_schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Build a DataFrame; ``schema`` is a DDL string or the name of an input table."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_spans(
    spark: SparkSession, files: dict[int, Sequence[int]], records_per_span: int
) -> DataFrame:
    """Split files into spans, in reverse order so that adjacent spans are not merged on read."""
    rows = [
        (
            file_id,
            4 * len(values),
            first_idx,
            pack(values[first_idx : first_idx + records_per_span]),
        )
        for file_id, values in files.items()
        for first_idx in range(0, max(len(values), 1), records_per_span)
    ]
    schema = "file_id bigint, size_bytes bigint, first_idx bigint, data binary"
    return make_df(spark, reversed(rows), schema)


def write_tables(folder: Path, **rows: Iterable[tuple]) -> str:
    """Write every input table as Parquet. Tables not given in ``rows`` are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(rows.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql(tables_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{tables_dir}/{name}.parquet").create_view(name)
        result = connection.sql(query)
        return result.columns, result.fetchall()


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as a sorted list of tuples."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def assert_matches_sql(df: DataFrame, tables_dir: str, query: str) -> None:
    columns, expected = run_sql(tables_dir, query)
    assert df.columns == columns
    actual = collect_sorted(df)
    assert len(actual) == len(expected)
    for row, expected_row in zip(actual, sorted(expected, key=_sort_key)):
        assert all(
            map(_values_match, row, expected_row)
        ), f"{row} is not {expected_row}"


def _sort_key(row: tuple) -> list[tuple]:
    return [(value is None, value) for value in row if not isinstance(value, float)]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected and type(actual) is type(expected)


def current_version_path(folder: Path) -> Path:
    """Return the path of an output folder's current version."""
    return folder / (folder / "_CURRENT").read_text()


def list_visible(folder: Path) -> list[Path]:
    return sorted(
        path for path in folder.iterdir() if not path.name.startswith(("_", "."))
    )


def concat_files(folder: Path) -> bytes:
    """Concatenate a folder's non-hidden files in name order."""
    return b"".join(path.read_bytes() for path in list_visible(folder))


@contextmanager
def work_of(spark: SparkSession) -> Iterator[Counter]:
    """Sum the input, output and shuffle metrics of jobs run in the block. Populated on exit."""
    sc = spark.sparkContext
    metrics = Counter()
    tag = uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(tag)
    scala_sc = sc._jsc.sc()
    scala_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, scala_sc.statusTracker().getJobIdsForTag(tag)
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        stage_data = scala_sc.statusStore().lastStageAttempt(stage_id)
        for name in ("inputRecords", "outputRecords", "shuffleWriteBytes"):
            metrics[name] += getattr(stage_data, name)()
