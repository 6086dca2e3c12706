"""Exact analytics on Spark for packed files of unsigned 32-bit big-endian integers."""

import sys

from pyspark import cloudpickle

from quadbyte.operators.aggregates import (
    exact_sum,
    global_max,
    global_min,
    merge_summaries,
    summarize,
    summarize_chunks,
)
from quadbyte.operators.create import create_file
from quadbyte.operators.files import (
    file_sizes,
    scan_u32be,
    scan_u32be_range,
    summarize_file,
    write_u32be,
)
from quadbyte.operators.generate import generate_u32
from quadbyte.operators.records import decode_u32be, drop_partial_records, encode_u32be
from quadbyte.sources.datasource import register

__all__ = [
    "create_file",
    "decode_u32be",
    "drop_partial_records",
    "encode_u32be",
    "exact_sum",
    "file_sizes",
    "generate_u32",
    "global_max",
    "global_min",
    "merge_summaries",
    "register",
    "scan_u32be",
    "scan_u32be_range",
    "summarize",
    "summarize_chunks",
    "summarize_file",
    "write_u32be",
]

# Pickle the package's code by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
