import math
import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from quadbyte.llm import jobs, top_k
from tests.helpers import LONG_MAX, LONG_MIN, collect_sorted
from tests.llm.corpus import sql_rows, with_conflicting_columns


def quantize_embeddings(spark, rows):
    embeddings_df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    return top_k.quantize(with_conflicting_columns(embeddings_df))


def brute_force_top_k(rows, k, exclude_self):
    vectors = {}
    for vec_id, vector in rows:
        if None not in (vec_id, vector) and all(
            x is not None and math.isfinite(x) for x in vector
        ):
            quantized = [math.floor(64 * x) for x in vector]
            vectors[vec_id] = min(quantized, vectors.get(vec_id, quantized))
    expected = []
    for query_id, query_vector in sorted(vectors.items()):
        candidate_ids = (
            vec_id for vec_id in vectors if vec_id != query_id or not exclude_self
        )
        ranked = sorted(
            (-sum(a * b for a, b in zip(query_vector, vectors[vec_id])), vec_id)
            for vec_id in candidate_ids
        )
        expected += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return expected


@pytest.mark.parametrize(
    ("spread", "k", "block_rows", "exclude_self"),
    [(0.02, 7, 16, True), (1.0, 1, 1000, False), (2e6, 500, 70, True)],
)
def test_search_matches_brute_force(
    spark, monkeypatch, spread, k, block_rows, exclude_self
):
    monkeypatch.setattr(top_k, "MERGE_WIDTH", 3)
    rng = random.Random(7)
    rows = [
        (vec_id, [rng.uniform(-spread, spread) for _ in range(5)])
        for vec_id in range(-50, 80)
    ]
    rows += [(vec_id, rows[0][1]) for vec_id in (LONG_MIN, LONG_MAX, *range(100, 170))]
    rows += [rows[3], (rows[4][0], rows[5][1]), (None, [1.0]), (200, None), (201, [])]
    rows += [
        (202, [1.0, None]),
        (203, [math.nan]),
        (204, [-math.inf]),
        (205, [-0.5, 0.5]),
    ]
    vectors_df = quantize_embeddings(spark, rows)
    index = top_k.build_index(vectors_df, block_rows)
    result_df = top_k.search(index, vectors_df, k, exclude_self, batch_queries=90)
    assert collect_sorted(result_df) == brute_force_top_k(rows, k, exclude_self)


def test_search_without_candidates_or_queries_returns_no_rows(spark):
    empty_df = quantize_embeddings(spark, [])
    single_row_df = quantize_embeddings(spark, [(1, [0.0])])
    for vectors_df, queries_df in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert top_k.search(top_k.build_index(vectors_df), queries_df, 3).count() == 0


def test_search_raises_when_scores_could_overflow(spark):
    vectors_df = quantize_embeddings(spark, [(1, [1e9]), (2, [1e9])])
    with pytest.raises(PySparkException, match="may not fit 64 bits"):
        top_k.search(top_k.build_index(vectors_df), vectors_df, 1).collect()


def test_job_matches_reference_sql(spark, sample_tables):
    embeddings_table = pq.read_table(f"{sample_tables}/embeddings.parquet")
    expected = sql_rows(jobs.TOP_K_INNER_PRODUCTS_SQL, embeddings=embeddings_table)
    result_df = jobs.search_embeddings(spark, sample_tables)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert collect_sorted(result_df) == expected
