"""Small test corpora. All texts are synthetic."""

import base64
import functools
import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadbyte.llm.jobs import RANK_FILE, get_tokenizer_path
from quadbyte.llm.pretokens import PATTERN
from tests.helpers import LONG_MAX, LONG_MIN, make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "It's Bob's, isn't it?  We'll see:\n\n 'tis 3½ o'clock ",
    "Größe und 重さ　ですか 🙂\x00\x1f٣",
    "<|endoftext|> and <|next word|>",
    "a" * 30_000,
    " ".join(f"word{i % 977}" for i in range(60_000)),
]

# The edge-case texts, plus a duplicate row, a duplicate ID, a null ID and the min/max bigint IDs.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (3, EDGE_CASE_TEXTS[3]),
    (4, "another text under the same id"),
    (None, "a text without an id"),
    (LONG_MIN, "the least id"),
    (LONG_MAX, "the greatest id"),
]

# Column names the operators use internally.
CONFLICTING_COLUMNS = (
    "row size digest checksum keep_id group_size kept class_id block bucket ids tree draw one "
    "part shard slot score rate copies target weight source_key rank count tie sha256 payload "
    "vector group _salt _bucket"
).split()


def make_documents(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text``, any extra columns and the conflicting ones."""
    return with_conflicting_columns(
        make_df(
            spark,
            rows,
            "doc_id bigint, text string" + (extra_schema and f", {extra_schema}"),
        )
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    conflicting_columns = {name: F.lit("clash") for name in CONFLICTING_COLUMNS}
    return df.coalesce(3).withColumns(
        conflicting_columns | {"tags": F.create_map(F.lit("a"), F.lit(1))}
    )


def random_words(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    return [
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    ]


def read_table_rows(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def sql_rows(query: str, **views: pa.Table) -> list[tuple]:
    with duckdb.connect() as connection:
        for name, view in views.items():
            connection.register(name, view)
        return sorted(connection.sql(query).fetchall())


@functools.cache
def tiktoken_encoding() -> tiktoken.Encoding:
    with open(get_tokenizer_path(RANK_FILE), "rb") as rank_file:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, rank_file)
        }
    return tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def tiktoken_ids(text: str | None) -> list[int]:
    return tiktoken_encoding().encode_ordinary(text or "")
