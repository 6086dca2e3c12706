import hashlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quadbyte.llm import exact_dedup, jobs
from tests.helpers import LONG_MAX, LONG_MIN, collect_sorted
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, sql_rows

ROWS = [
    *EDGE_CASE_ROWS,
    *(
        (doc_id, "a third of all rows")
        for doc_id in (None, LONG_MIN, LONG_MAX, *range(100, 300))
    ),
    *((1000 + i, f"text {i % 170}") for i in range(400)),
    (None, "a text without an id"),
    (50, "Text 1"),
    (51, "text 1 "),
]


def brute_force_dedup(rows, select_id):
    marked_rows = []
    for doc_id, text in rows:
        group_ids = [
            other_id
            for other_id, other_text in rows
            if (other_text or "") == (text or "")
        ]
        keep_id = select_id(
            (other_id for other_id in group_ids if other_id is not None), default=None
        )
        digest = hashlib.sha256((text or "").encode()).hexdigest()
        marked_rows.append((doc_id, keep_id, len(group_ids), doc_id == keep_id, digest))
    return marked_rows


@pytest.mark.parametrize(("keep", "best"), [("smallest", min), ("largest", max)])
def test_mark_exact_duplicates_matches_brute_force(spark, keep, best):
    marked_df = exact_dedup.mark_exact_duplicates(make_documents(spark, ROWS), keep)
    assert Counter(collect_sorted(marked_df)) == Counter(brute_force_dedup(ROWS, best))


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_digest", lambda text: F.lit(b"always the same"))
    marked_df = exact_dedup.mark_exact_duplicates(make_documents(spark, ROWS)).drop(
        "text_sha256"
    )
    assert Counter(collect_sorted(marked_df)) == Counter(
        row[:4] for row in brute_force_dedup(ROWS, min)
    )


@pytest.mark.usefixtures("either_join")
def test_keeps_one_full_row_per_distinct_text(spark):
    docs_df = make_documents(spark, ROWS)
    deduplicated_df = exact_dedup.drop_exact_duplicates(docs_df, "largest")
    expected = {
        row
        for row, marked_row in zip(ROWS, brute_force_dedup(ROWS, max))
        if marked_row[3]
    }
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert Counter(
        (*row[:2], row.digest) for row in deduplicated_df.collect()
    ) == Counter((*row, "clash") for row in expected)


def test_empty_input_returns_no_rows(spark):
    assert exact_dedup.mark_exact_duplicates(make_documents(spark, [])).count() == 0
    assert exact_dedup.drop_exact_duplicates(make_documents(spark, [])).count() == 0


def test_job_matches_reference_sql(spark, sample_tables):
    docs_table = pq.read_table(f"{sample_tables}/documents.parquet")
    expected = sql_rows(jobs.EXACT_DUPLICATES_SQL, documents=docs_table)
    assert collect_sorted(jobs.find_exact_copies(spark, sample_tables)) == expected
