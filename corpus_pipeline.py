"""Corpus pipeline: language identification, deduplication, source mixing and tokenization.

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's output. Results are
written as Parquet to the shared checkpoint directory, so executor loss reruns no earlier stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadbyte.llm import bpe, exact_dedup, jobs, language, mixing, near_dedup
from quadbyte.workspace import write_scratch_table


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or whose language is ambiguous."""
    model = language.fit_language_model(docs.filter(~jobs.is_held_out()))
    return language.drop_unidentified(docs, model)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the document with the largest id."""
    return exact_dedup.drop_exact_duplicates(docs, keep="largest")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return near_dedup.drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights, emitting each document zero, one or two times."""
    weights = mixing.cyclic_weights(docs, jobs.SOURCE_WEIGHTS)
    return mixing.mix_sources(docs, weights, jobs.MIX_BUDGET, jobs.MIX_MAX_COPIES)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's packed token ids, with SHA-256 digests of the ids and the decoded text."""
    ranks_path = jobs.get_tokenizer_path(jobs.RANK_FILE)
    return bpe.encode_texts(docs, ranks_path, round_trip=True).select(
        "doc_id",
        "n_tokens",
        "ids",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("language_id", keep_identified),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mix_sources", mix),
    ("bpe_encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = jobs.load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_scratch_table(stage(spark, docs, sf_dir), name)
    return docs
