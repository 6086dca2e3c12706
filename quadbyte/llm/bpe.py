"""Byte-level BPE tokenization using a global shuffle of distinct words.

Texts are split into pre-tokens with their positions. Words are hash-partitioned so that each
distinct word in the corpus is tokenized exactly once. Its token ids are joined back to every text
block containing the word, and the texts are reassembled by position. Decoding maps ids to bytes
through a lookup table.
"""

import base64
import heapq

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadbyte.functions.sizes import MIB
from quadbyte.llm import pretokens
from quadbyte.llm.columns import TOKEN_ID_DTYPE
from quadbyte.llm.exchange import (
    partition_texts,
    from_binary_column,
    route_to_buckets,
    to_binary_column,
)
from quadbyte.llm.tasks import hash_words, to_python_list, broadcast_model
from quadbyte.sources.arrow import (
    byte_lengths,
    get_data_buffer,
    list_column,
    split_by_size,
)

BLOCK_BYTES = 16 * MIB

_IDS_PER_BATCH = 1 << 18

# Word delimiter within a packet. This byte never occurs in valid UTF-8.
_WORD_SEPARATOR = b"\xff"


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Parse a rank file. Each line has a base64 token and its rank, which is also its id."""
    lines = (line.split() for line in content.splitlines() if line.strip())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "A byte-level vocabulary must have a token for each of the 256 bytes"
        )
    return ranks


def merge_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Return a word's token ids, merging adjacent pairs in rank order, leftmost first on ties.

    A heap of pairs over a linked list of parts keeps this ``O(n log n)``, even for megabyte words.
    """
    if word in ranks:
        return [ranks[word]]
    size, get_rank = len(word), ranks.get
    next_pos = list(range(1, size + 2))
    prev_pos = list(range(-1, size))
    pairs = [
        (rank, start, start + 1, start + 2)
        for start in range(size - 1)
        if (rank := get_rank(word[start : start + 2])) is not None
    ]
    heapq.heapify(pairs)
    while pairs:
        _, start, middle, end = heapq.heappop(pairs)
        if next_pos[start] != middle or next_pos[middle] != end:
            continue
        next_pos[start], next_pos[middle], prev_pos[end] = end, -1, start
        if start and (rank := get_rank(word[prev_pos[start] : end])) is not None:
            heapq.heappush(pairs, (rank, prev_pos[start], start, end))
        if end < size and (rank := get_rank(word[start : next_pos[end]])) is not None:
            heapq.heappush(pairs, (rank, start, end, next_pos[end]))

    ids, start = [], 0
    while start < size:
        ids.append(ranks[word[start : next_pos[start]]])
        start = next_pos[start]
    return ids


def encode_texts(
    docs: DataFrame,
    ranks_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each row into ``doc_id, n_tokens, ids``, with the ids packed (see ``id_list``).

    Texts of any length are split by ``pretokens.PATTERN``, with no special tokens. Null or empty
    text yields no tokens. Rows with null or duplicate document ids are still encoded. Other columns
    are ignored, and empty input gives empty output. ``round_trip`` adds a ``decoded`` column
    equivalent to :func:`decode_ids`, without needing a second Python worker per task.
    """
    get_ranks = broadcast_model(docs.sparkSession, ranks_path, parse_ranks)
    get_tokens = broadcast_model(docs.sparkSession, ranks_path, _build_token_table)
    blocks = partition_texts(docs, id_col, text_col, block_bytes)
    num_buckets = blocks.count

    # Packets store ids in the smallest dtype that fits, with an unused id terminating each word.
    word_end_id = max(get_ranks().values()) + 1
    id_dtype = np.min_scalar_type(word_end_id).newbyteorder("<")

    def build_word_requests(block: pa.Table) -> pa.Table:
        words = pretokens.split(block["text"].combine_chunks()).words
        order, hashes = _sort_by_hash(words)
        bucket_ids, counts = route_to_buckets(hashes, num_buckets)
        lists = list_column(words.take(order).cast(pa.binary()), counts)
        return pa.table(
            {"bucket": bucket_ids, "words": pc.binary_join(lists, _WORD_SEPARATOR)}
        )

    def encode_bucket(packets: pa.Table) -> pa.Table:
        ranks = get_ranks()
        lists = pc.split_pattern(packets["words"].combine_chunks(), _WORD_SEPARATOR)
        words = lists.flatten().dictionary_encode()
        ids, counts = [], []
        for word in to_python_list(words.dictionary):
            token_ids = merge_word(word, ranks)
            ids += [*token_ids, word_end_id]
            counts.append(len(token_ids) + 1)
        requests = pretokens.Pretokens(
            words.dictionary, words.indices, lists.offsets.to_numpy()
        )
        responses = requests.assemble(
            to_binary_column(np.array(ids, id_dtype), np.array(counts))
        )
        return packets.select(["block", "bucket"]).append_column("ids", responses)

    def reassemble_block(block: pa.Table, packets: pa.Table) -> pa.Table:
        pretokenized = pretokens.split(block["text"].combine_chunks())
        flat_ids = from_binary_column(packets["ids"], id_dtype)
        counts = np.diff(np.flatnonzero(flat_ids == word_end_id), prepend=-1) - 1
        ids = to_binary_column(
            flat_ids[flat_ids != word_end_id].astype(TOKEN_ID_DTYPE), counts
        )
        order, _ = _sort_by_hash(pretokenized.words)
        packed = pretokenized.assemble(ids.take(order.argsort()))
        n_tokens = byte_lengths(packed) // TOKEN_ID_DTYPE.itemsize
        rows = pa.table(
            {"doc_id": block["doc_id"], "n_tokens": n_tokens, "ids": packed}
        )
        return (
            rows.append_column("decoded", _decode(packed, get_tokens()))
            if round_trip
            else rows
        )

    requests = blocks.ask(build_word_requests, "words binary")
    responses = requests.applyInArrow(
        encode_bucket, "block int, bucket int, ids binary"
    )
    schema = "doc_id long, n_tokens long, ids binary" + ", decoded binary" * round_trip
    return blocks.receive(responses, reassemble_block, schema)


def decode_ids(spark: SparkSession, ids: Column | str, ranks_path: str) -> Column:
    """Decode packed token ids to bytes.

    The token lookup table is broadcast, which preserves token order and avoids a shuffle.
    The result is null if ``ids`` is null or contains an out-of-vocabulary id.
    """
    get_tokens = broadcast_model(spark, ranks_path, _build_token_table)

    @F.arrow_udf("binary")
    def decode(packed: pa.Array) -> pa.Array:
        return pc.if_else(
            packed.is_valid(), _decode(packed.fill_null(b""), get_tokens()), None
        )

    return decode(ids)


def _decode(packed: pa.Array, token_table: pa.Array) -> pa.Array:
    counts, remainders = np.divmod(byte_lengths(packed), TOKEN_ID_DTYPE.itemsize)
    if remainders.any():
        raise ValueError(f"Packed ids must have {TOKEN_ID_DTYPE.itemsize} bytes each")
    texts = [packed[:0]]
    for start, end in split_by_size(counts, _IDS_PER_BATCH):
        ids = np.frombuffer(get_data_buffer(packed[start:end]), TOKEN_ID_DTYPE)
        tokens = token_table.take(np.minimum(ids, len(token_table) - 1))
        texts.append(pc.binary_join(list_column(tokens, counts[start:end]), b""))
    return pa.concat_arrays(texts)


def _build_token_table(content: bytes) -> pa.Array:
    """Build an array of token bytes indexed by id, with a trailing null for unknown ids."""
    tokens = {rank: token for token, rank in parse_ranks(content).items()}
    return pa.array([tokens.get(rank) for rank in range(max(tokens) + 2)], pa.binary())


def _sort_by_hash(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort words by hash (the request order), and the sorted hashes."""
    hashes = hash_words(words)
    sort_keys = [("hash", "ascending"), ("word", "ascending")]
    order = pc.sort_indices(
        pa.table({"hash": hashes, "word": words}), sort_keys
    ).to_numpy()
    return order, hashes[order]
