"""Operators that prepare text corpora for training language models.

Nothing else in quadbyte imports this package. It additionally requires ``regex``, ``tiktoken``,
``tokenizers``, ``xxhash`` and ``zstandard`` on both the driver and the executors.
"""

from quadbyte.llm.bpe import decode_ids, encode_texts
from quadbyte.llm.columns import id_list
from quadbyte.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from quadbyte.llm.language import (
    drop_unidentified,
    fit_language_model,
    identify_languages,
)
from quadbyte.llm.mixing import cyclic_weights, mix_sources, plan_mix
from quadbyte.llm.near_dedup import drop_near_duplicates, mark_near_duplicates
from quadbyte.llm.sharding import assign_shards, rows_to_move, shard_of, write_shards
from quadbyte.llm.shingles import Similarity
from quadbyte.llm.token_counts import apply_edits, build_count_trees, text_of
from quadbyte.llm.token_files import read_token_files, write_token_files
from quadbyte.llm.top_k import build_index, quantize, search
from quadbyte.llm.web_archives import (
    list_members,
    read_archives,
    read_index,
    read_records,
    resolve_revisits,
    write_archives,
)

__all__ = [
    "Similarity",
    "apply_edits",
    "assign_shards",
    "build_count_trees",
    "build_index",
    "cyclic_weights",
    "decode_ids",
    "drop_exact_duplicates",
    "drop_near_duplicates",
    "drop_unidentified",
    "encode_texts",
    "fit_language_model",
    "id_list",
    "identify_languages",
    "list_members",
    "mark_exact_duplicates",
    "mark_near_duplicates",
    "mix_sources",
    "plan_mix",
    "quantize",
    "read_archives",
    "read_index",
    "read_records",
    "read_token_files",
    "resolve_revisits",
    "rows_to_move",
    "search",
    "shard_of",
    "text_of",
    "write_archives",
    "write_shards",
    "write_token_files",
]
