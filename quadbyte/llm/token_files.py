"""Token id files made of range-coded blocks that can be verified and decoded independently.

Each file is a sequence of blocks. Reading the files in name order yields documents sorted by id.
All numbers are little-endian. A block contains whole documents and has this layout:

    magic "QBT1" | document count u32 | body bytes u64 | body CRC-32 u32 | token ids CRC-32 u32
    body: doc_ids i64[] | doc_id null flags u8[] | token counts u32[] | range-coded token ids

A Parquet table named ``index``, with one row per block, is stored alongside the files.
"""

import itertools
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadbyte.functions.sizes import MIB
from quadbyte.llm import range_coder
from quadbyte.llm.columns import text_or_empty
from quadbyte.llm.exchange import to_binary_column
from quadbyte.llm.tasks import sizes_to_offsets, rebatch_by_bytes, broadcast_model
from quadbyte.llm.text_encoder import TextEncoder
from quadbyte.parallel.prefix import SUM, BucketedRows, with_prefix_aggregates
from quadbyte.sources import storage, versions
from quadbyte.workspace import materialize, qualify_path, task_count

BLOCK_TEXT_BYTES = 12 * MIB

_MAGIC = b"QBT1"
_HEADER_FORMAT = "<4sIQII"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_BLOCKS_SCHEMA = "file string, offset long, length long, first_doc_id long, last_doc_id long, n_tokens long"


def write_token_files(
    docs_df: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    eos_token_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_text_bytes: int = BLOCK_TEXT_BYTES,
) -> None:
    """Tokenize each document, append ``eos_token_id``, and publish to ``output_dir`` in id order.

    ``tokenizer_path`` points to a ``tokenizers`` library file. No other special tokens are added,
    and special token strings in the input are encoded as plain text. Null or empty text produces
    only the EOS token. Documents are never split, so a very long one produces a larger block. Null
    ids sort first, and rows with duplicate ids are all written in a deterministic order. Other
    columns are ignored, and empty input produces no token files.
    """
    spark = docs_df.sparkSession
    get_encoder = broadcast_model(spark, tokenizer_path, TextEncoder)
    texts_df = docs_df.select(
        F.col(id_col).cast("long").alias("doc_id"),
        text_or_empty(text_col).alias("text"),
    ).withColumn("tie", F.xxhash64("text"))
    sorted_df = texts_df.repartitionByRange("doc_id", "tie").sortWithinPartitions(
        "doc_id", "tie"
    )

    with versions.replacing(qualify_path(spark, output_dir)) as version_path:

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            block_batches = rebatch_by_bytes(batches, "text", block_text_bytes)
            if (first_batch := next(block_batches, None)) is None:
                return
            filename = f"part-{TaskContext.get().partitionId():08d}.tokens"
            with storage.atomic_output(f"{version_path}/{filename}") as stream:
                for batch in itertools.chain([first_batch], block_batches):
                    token_ids, token_counts = get_encoder().encode(batch["text"])
                    token_ids = np.insert(
                        token_ids, np.cumsum(token_counts), eos_token_id
                    )
                    block = _pack_block(batch["doc_id"], token_counts + 1, token_ids)
                    location = {
                        "file": [filename],
                        "offset": [stream.tell()],
                        "length": [len(block)],
                    }
                    stream.write(block)
                    doc_ids = batch["doc_id"]
                    doc_id_range = {
                        "first_doc_id": doc_ids[:1],
                        "last_doc_id": doc_ids[-1:],
                    }
                    yield pa.record_batch(
                        location | doc_id_range | {"n_tokens": [len(token_ids)]}
                    )

        blocks_df = materialize(
            sorted_df.mapInArrow(write_partition, _BLOCKS_SCHEMA)
        ).withColumn("one", F.lit(1))
        bucketed_blocks = BucketedRows(blocks_df, [], ["offset"], ["file"])
        index_df = with_prefix_aggregates(
            bucketed_blocks, start=(SUM, "n_tokens"), block_no=(SUM, "one")
        )
        index_df.drop("one").write.parquet(f"{version_path}/index")


def read_token_files(
    spark: SparkSession, input_dir: str, doc_ids: tuple[int, int] | None = None
) -> DataFrame:
    """Read token files as ``doc_id, start, n_tokens, ids``, with the token ids packed as binary.

    ``start`` is the document's global token offset. ``doc_ids`` is an inclusive ``(min, max)`` range
    used to prune blocks and filter rows. A corrupt block raises an error that identifies its file.
    """
    version_path = versions.get_current(qualify_path(spark, input_dir))
    if version_path is None:
        raise FileNotFoundError(f"No token files have been published at {input_dir}")

    def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            filesystem, path = storage.resolve(f"{version_path}/{entry['file']}")
            with filesystem.open_input_file(path) as file:
                block = file.read_at(entry["length"], entry["offset"])
            block_doc_ids, token_counts, token_ids = _unpack_block(
                block, f"{path} at byte {entry['offset']}"
            )
            token_offsets = entry["start"] + sizes_to_offsets(token_counts)[:-1]
            columns = [
                block_doc_ids,
                token_offsets,
                token_counts,
                to_binary_column(token_ids, token_counts),
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

    index_df = spark.read.parquet(f"{version_path}/index")
    if doc_ids:
        index_df = index_df.filter(
            (index_df.last_doc_id >= doc_ids[0]) & (index_df.first_doc_id <= doc_ids[1])
        )
    repartitioned_df = index_df.repartitionById(
        task_count(spark), F.col("block_no").cast("int")
    )
    tokens_df = repartitioned_df.mapInArrow(
        read_blocks, "doc_id long, start long, n_tokens long, ids binary"
    )
    return tokens_df.filter(F.col("doc_id").between(*doc_ids)) if doc_ids else tokens_df


def _pack_block(
    doc_ids: pa.Array, token_counts: np.ndarray, token_ids: np.ndarray
) -> bytes:
    doc_id_values = doc_ids.fill_null(0).to_numpy().astype("<i8")
    null_mask = doc_ids.is_null().to_numpy(zero_copy_only=False)
    body = b"".join(
        [
            doc_id_values,
            null_mask,
            token_counts.astype("<u4"),
            range_coder.encode(token_ids),
        ]
    )
    checksums = zlib.crc32(body), zlib.crc32(token_ids)
    return (
        struct.pack(_HEADER_FORMAT, _MAGIC, len(doc_id_values), len(body), *checksums)
        + body
    )


def _unpack_block(
    block: bytes, location: str
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    header = block[:_HEADER_BYTES].ljust(_HEADER_BYTES)
    body = block[_HEADER_BYTES:]
    magic, num_docs, body_size, body_crc, token_ids_crc = struct.unpack(
        _HEADER_FORMAT, header
    )
    if (magic, body_size, body_crc) != (_MAGIC, len(body), zlib.crc32(body)):
        raise ValueError(f"The block in {location} is damaged")
    doc_ids = np.frombuffer(body, "<i8", num_docs)
    null_mask = np.frombuffer(body, bool, num_docs, doc_ids.nbytes)
    token_counts = np.frombuffer(
        body, "<u4", num_docs, doc_ids.nbytes + null_mask.nbytes
    )
    token_ids = range_coder.decode(
        body[doc_ids.nbytes + null_mask.nbytes + token_counts.nbytes :]
    )
    if zlib.crc32(token_ids) != token_ids_crc:
        raise ValueError(
            f"The block in {location} does not decode to the ids that were written"
        )
    return pa.array(doc_ids, mask=null_mask), token_counts.astype(np.int64), token_ids
