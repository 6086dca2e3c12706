"""End-to-end corpus jobs with their production settings.

Each job takes ``(spark, tables)``, where ``tables`` is a directory containing the Parquet tables
``documents`` (doc_id, text, lang, source), ``pages`` (page_id, url, html) and ``embeddings``
(vec_id, embedding). Tokenization jobs load their vocabulary from the ``tokenizers`` directory,
which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadbyte.llm import (
    bpe,
    exact_dedup,
    language,
    mixing,
    near_dedup,
    sharding,
    token_files,
    top_k,
    web_archives,
)
from quadbyte.llm.columns import word_count
from quadbyte.workspace import materialize, output_folder

TOKENIZER_FILE = "byte_bpe_50k.json"
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MIX_MAX_COPIES = 2

SHARDS = 40
ROW_OVERHEAD_BYTES = 16

NEIGHBOURS = 20
QUERY_STRIDE = 20


def load(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read the table ``name`` from ``<tables>/<name>.parquet``, a file or a directory."""
    return spark.read.parquet(f"{tables}/{name}.parquet")


def get_tokenizer_path(filename: str, tokenizers: str | None = None) -> str:
    """Return the path of a vocabulary file."""
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], filename)


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents held out from language model training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def mix_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Plan a mix 1.5 times the corpus size and report how many words each document contributes."""
    docs = load(spark, tables, "documents")
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    weights = mixing.cyclic_weights(doc_sizes, SOURCE_WEIGHTS)
    plan = mixing.plan_mix(
        doc_sizes, weights, MIX_BUDGET, MIX_MAX_COPIES, size=F.col("size")
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def pack_token_files(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    tokenizers: str | None = None,
) -> DataFrame:
    """Write all documents to range-coded token files, then read back and summarize each one."""
    output_dir = output_folder(spark, output, "token-files")
    docs = load(spark, tables, "documents")
    token_files.write_token_files(
        docs, output_dir, get_tokenizer_path(TOKENIZER_FILE, tokenizers)
    )
    stored_docs = token_files.read_token_files(spark, output_dir)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def identify_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Train a language classifier on 75% of the documents and run it on all of them."""
    docs = load(spark, tables, "documents").withColumn("held_out", is_held_out())
    model = language.fit_language_model(docs.filter("NOT held_out"))
    return language.identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "ambiguous", "rejected"
    )


def archive_pages(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write all pages to ZIP-packaged web archives, then read back and summarize each record."""
    output_dir = output_folder(spark, output, "web-archives")
    web_archives.write_archives(load(spark, tables, "pages"), output_dir)
    records = web_archives.read_archives(spark, output_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def encode_documents(
    spark: SparkSession, tables: str, tokenizers: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning digests of its token ids and decoded bytes."""
    ranks_path = get_tokenizer_path(RANK_FILE, tokenizers)
    return bpe.encode_texts(
        load(spark, tables, "documents"), ranks_path, round_trip=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def find_exact_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Mark exact duplicates by text, keeping the largest id in each group."""
    return exact_dedup.mark_exact_duplicates(
        load(spark, tables, "documents"), keep="largest"
    )


EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def find_near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster near-duplicate documents with at least 80% similarity over five-word shingles."""
    return near_dedup.mark_near_duplicates(load(spark, tables, "documents"))


def search_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th vector, excluding itself."""
    vectors = top_k.quantize(load(spark, tables, "embeddings"))
    queries = vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    return top_k.search(top_k.build_index(vectors), queries, NEIGHBOURS)


TOP_K_INNER_PRODUCTS_SQL = f"""
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scores AS (
    SELECT asked.vec_id AS query_id, other.vec_id,
           list_inner_product(asked.vector, other.vector)::BIGINT AS score
    FROM vectors asked JOIN vectors other ON asked.vec_id != other.vec_id
    WHERE asked.vec_id % {QUERY_STRIDE} = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= {NEIGHBOURS}
"""


def shard_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Assign each document a shard and slot, plus the shard it would get if one were added."""
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    docs = load(spark, tables, "documents").select(
        "doc_id",
        (F.length(text_bytes).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    shard_after_resize = sharding.shard_of(F.col("doc_id"), SHARDS + 1)
    return sharding.assign_shards(materialize(docs), SHARDS).withColumn(
        "grown_shard", shard_after_resize
    )
