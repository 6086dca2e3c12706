"""Update token counts incrementally after edits, without re-encoding the whole document.

Each document has a segment tree. A leaf covers consecutive whole pre-tokens, and each node stores
the character and token counts of its subtree. An edit locates its leaf by character count,
re-encodes from just before the edit until the pre-token boundaries realign with the old ones, and
updates the ancestors of the changed leaves. BPE never merges across pre-tokens, so the root count
stays exact.
"""

import itertools
import operator
import struct
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadbyte.functions.sizes import MIB
from quadbyte.llm import pretokens
from quadbyte.llm.bpe import parse_ranks
from quadbyte.llm.columns import text_or_empty
from quadbyte.llm.tasks import (
    ROW_BYTES,
    rebatch_by_bytes,
    to_python_list,
    broadcast_model,
)

LEAF_WORDS = 24

TokenCountFn = Callable[[list[str]], np.ndarray]

_BATCH_BYTES = 8 * MIB
_PRETOKEN_PATTERN = regex.compile(pretokens.PATTERN)

# Delimits words counted in one call. Its mix of letters and symbols cannot occur in a pre-token.
_SEPARATOR = "<|next word|>"

_STATS_COLUMNS = [
    "doc_id",
    "n_chars",
    "n_tokens",
    "n_edits",
    "tokens_before",
    "encoded_chars",
]
_TREES_SCHEMA = ", ".join(f"{name} long" for name in _STATS_COLUMNS) + ", tree binary"
_EDIT_COLUMNS = ["edit_no", "start", "length", "replacement"]


class CountTree:
    """A text and its segment tree of character and token counts.

    Node 1 is the root, and node n has children 2n and 2n+1.
    """

    def __init__(self, text: str, char_sums: list[int], token_sums: list[int]):
        self.text = text
        self.chars = char_sums
        self.tokens = token_sums
        self.edits = 0
        self.tokens_before = token_sums[1]
        self.encoded_chars = 0

    @classmethod
    def unpack(cls, packed_tree: bytes) -> "CountTree":
        """Deserialize a tree produced by :meth:`pack`."""
        data = zstandard.decompress(packed_tree)
        (num_nodes,) = struct.unpack_from("<I", data)
        sums = np.frombuffer(data, "<u4", 2 * num_nodes, 4)
        return cls(
            data[4 + sums.nbytes :].decode(), *sums.reshape(2, num_nodes).tolist()
        )

    def pack(self) -> bytes:
        """Serialize and compress the node sums and the text."""
        sums = np.array([len(self.chars), *self.chars, *self.tokens], "<u4")
        return zstandard.compress(sums.tobytes() + self.text.encode(), level=1)

    def replace(
        self, start: int, length: int, replacement: str, count: TokenCountFn
    ) -> None:
        """Replace ``length`` characters at ``start``, clamped to the text, and update the counts."""
        end = min(max(start + max(length, 0), 0), len(self.text))
        start = min(max(start, 0), end)
        first_leaf, leaf_start = self._leaf_at(max(start - pretokens.LOOKAHEAD, 0))
        self.text = self.text[:start] + replacement + self.text[end:]

        # Re-split until a word ends on an old leaf boundary past the edit. The rest is unaffected.
        length_delta = len(replacement) - (end - start)
        matches = _PRETOKEN_PATTERN.finditer(self.text, leaf_start)
        words, position = [], leaf_start
        last_leaf = first_leaf
        old_boundary = leaf_start + self.chars[first_leaf]
        while old_boundary < end or position != old_boundary + length_delta:
            if old_boundary < end or position > old_boundary + length_delta:
                last_leaf += 1
                old_boundary += self.chars[last_leaf]
            else:
                words.append(next(matches)[0])
                position += len(words[-1])

        self._refill(
            first_leaf,
            last_leaf + 1,
            [len(word) for word in words],
            count(words).tolist(),
        )
        self.edits += 1
        self.encoded_chars += position - leaf_start

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """Return the leaf containing the character at ``position``, and the leaf's start offset."""
        node, offset = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= offset + self.chars[node] and self.chars[node + 1]:
                offset += self.chars[node]
                node += 1
        return node, offset

    def _refill(
        self, first: int, stop: int, char_counts: list[int], token_counts: list[int]
    ) -> None:
        """Distribute words across leaves ``[first, stop)``, rebuilding the tree if they overflow."""
        words_per_leaf = -(-len(char_counts) // (stop - first))
        for sums, sizes in ((self.chars, char_counts), (self.tokens, token_counts)):
            if words_per_leaf > 2 * LEAF_WORDS:
                sums[:] = _build_sum_tree(
                    sums[len(sums) // 2 : first] + _sum_into_leaves(sizes) + sums[stop:]
                )
                continue
            for i, node in enumerate(range(first, stop)):
                delta = (
                    sum(sizes[i * words_per_leaf : (i + 1) * words_per_leaf])
                    - sums[node]
                )
                while node:
                    sums[node] += delta
                    node //= 2


def _sum_into_leaves(sizes: np.ndarray | list[int]) -> list[int]:
    return np.add.reduceat(sizes, np.arange(0, len(sizes), LEAF_WORDS)).tolist()


def _build_sum_tree(leaves: list[int]) -> list[int]:
    """Build an array-backed segment tree over the non-empty leaves."""
    level = [size for size in leaves if size]
    level += [0] * ((1 << max(len(level) - 1, 0).bit_length()) - len(level))
    nodes = level
    while len(level) > 1:
        level = list(map(operator.add, level[::2], level[1::2]))
        nodes = level + nodes
    return [0, *nodes]


def word_counter(rank_file: bytes) -> TokenCountFn:
    """Return a function that maps a list of pre-tokens to their token counts."""
    ranks = parse_ranks(rank_file)
    separator_id = max(ranks.values()) + 1
    encoding = tiktoken.Encoding(
        "words",
        pat_str=r"(?s).+",
        mergeable_ranks=ranks,
        special_tokens={_SEPARATOR: separator_id},
    )

    def count_tokens(words: list[str]) -> np.ndarray:
        joined = _SEPARATOR.join(["", *words, ""])
        token_ids = encoding.encode_to_numpy(
            joined, allowed_special="all", disallowed_special=()
        )
        separator_indices = np.flatnonzero(token_ids == separator_id)
        return separator_indices[1:] - separator_indices[:-1] - 1

    return count_tokens


def build_count_trees(
    docs_df: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return ``doc_id, n_chars, n_tokens, n_edits, tokens_before, encoded_chars, tree`` per row.

    ``tree`` includes the text, so the result can be persisted and passed to :func:`apply_edits`
    repeatedly. ``n_edits``, ``tokens_before`` and ``encoded_chars`` describe only the latest step.
    Null text is treated as empty, and there is no length limit. Rows with null or duplicate ids
    each get a tree. Other columns are ignored, and empty input produces an empty result.
    """
    get_counter = broadcast_model(docs_df.sparkSession, ranks_path, word_counter)

    def build_trees(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, CountTree]]:
        for batch in rebatch_by_bytes(batches, "text", _BATCH_BYTES):
            pretokenized = pretokens.split(batch["text"])
            char_counts = pc.utf8_length(pretokenized.words).to_numpy()[
                pretokenized.slots
            ]
            token_counts = get_counter()(to_python_list(pretokenized.words))[
                pretokenized.slots
            ]
            rows = zip(batch["doc_id"].to_pylist(), to_python_list(batch["text"]))
            for (doc_id, text), (start, end) in zip(
                rows, itertools.pairwise(pretokenized.bounds)
            ):
                sums = (
                    _build_sum_tree(_sum_into_leaves(sizes[start:end]))
                    for sizes in (char_counts, token_counts)
                )
                tree = CountTree(text, *sums)
                tree.encoded_chars = len(text)
                yield doc_id, tree

    texts_df = docs_df.select(
        F.col(id_col).cast("long").alias("doc_id"),
        text_or_empty(text_col).alias("text"),
    )
    return texts_df.mapInArrow(
        lambda batches: _trees_to_batches(build_trees(batches)), _TREES_SCHEMA
    )


def apply_edits(trees_df: DataFrame, edits: DataFrame, ranks_path: str) -> DataFrame:
    """Apply ``edits`` (``doc_id, edit_no, start, length, replacement``) and return the new trees.

    Each edit replaces ``length`` characters at ``start``, a zero-based offset into the text after
    all earlier edits. Edits are applied in ``edit_no`` order, with ties broken by the other columns,
    nulls first. Ranges are clamped to the text. A null length is treated as 0 and a null
    replacement as empty. Edits are skipped if they are duplicates, have a null start, or match no
    tree. Trees that share an id each receive all edits for that id. Edits are streamed, so there is
    no limit per document.
    """
    get_counter = broadcast_model(trees_df.sparkSession, ranks_path, word_counter)

    def update_trees(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, CountTree]]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for doc_id, group in itertools.groupby(rows, operator.itemgetter(0)):
            doc_trees, previous_edit = [], None
            for _, packed_tree, *edit in group:
                if packed_tree is not None and doc_id is None:
                    yield doc_id, CountTree.unpack(packed_tree)
                elif packed_tree is not None:
                    doc_trees.append(CountTree.unpack(packed_tree))
                elif edit != previous_edit:
                    previous_edit = edit
                    for tree in doc_trees:
                        tree.replace(*edit[1:], get_counter())
            yield from ((doc_id, tree) for tree in doc_trees)

    valid_edits_df = edits.dropna(subset=["doc_id", "start"]).select(
        *(F.col(name).cast("long") for name in ("doc_id", "edit_no", "start")),
        F.coalesce(F.col("length").cast("long"), F.lit(0)).alias("length"),
        text_or_empty("replacement").alias("replacement"),
    )
    combined_df = trees_df.select("doc_id", "tree").unionByName(
        valid_edits_df, allowMissingColumns=True
    )
    partition_key = F.coalesce("doc_id", F.xxhash64("tree"))
    sorted_df = combined_df.repartition(partition_key).sortWithinPartitions(
        "doc_id", F.isnull("tree"), *_EDIT_COLUMNS
    )
    return sorted_df.mapInArrow(
        lambda batches: _trees_to_batches(update_trees(batches)), _TREES_SCHEMA
    )


def text_of(tree_col: Column | str) -> Column:
    """Extract the text from a column of serialized trees."""

    @F.arrow_udf("string")
    def extract_text_udf(packed_trees: pa.Array) -> pa.Array:
        texts = (
            tree and CountTree.unpack(tree).text
            for tree in to_python_list(packed_trees)
        )
        return pa.array(texts, pa.string())

    return extract_text_udf(tree_col)


def _trees_to_batches(
    trees: Iterator[tuple[int, CountTree]],
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        [*((name, pa.int64()) for name in _STATS_COLUMNS), ("tree", pa.binary())]
    )
    while True:
        rows, estimated_bytes = [], 0
        for doc_id, tree in trees:
            edit_stats = (tree.edits, tree.tokens_before, tree.encoded_chars)
            rows.append(
                (doc_id, tree.chars[1], tree.tokens[1], *edit_stats, tree.pack())
            )
            if (
                estimated_bytes := estimated_bytes + len(tree.text) + ROW_BYTES
            ) >= _BATCH_BYTES:
                break
        if not rows:
            return
        yield pa.record_batch(list(zip(*rows)), schema=schema)
