import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq

import corpus_pipeline
from quadbyte.workspace import write_scratch_table
from tests.helpers import make_arrow_table
from tests.llm.corpus import make_documents, random_words, tiktoken_ids

LABELS_SCHEMA = "lang string, source string"


def test_each_stage_transforms_previous_stage_output(spark):
    rng = random.Random(12)
    alphabets = {"aa": "abcdefg", "zz": "tuvwxyz"}
    clean_rows = [
        (
            100 * lang_index + i,
            " ".join(random_words(rng, 150, alphabet)),
            lang,
            f"source {i % 3}",
        )
        for lang_index, (lang, alphabet) in enumerate(alphabets.items())
        for i in range(12)
    ]
    clean_rows += [(None, " ".join(random_words(rng, 2000, "abcdefg")), None, None)]
    unidentifiable_rows = [
        (300, None, "aa", "x"),
        (301, "", None, "x"),
        (302, "1 2 3", "zz", None),
    ]
    exact_duplicates = [clean_rows[0], (-1, *clean_rows[1][1:])]
    near_duplicates = [(400, f"{clean_rows[2][1]} bag", "aa", "x")]

    docs_df = make_documents(
        spark,
        clean_rows + unidentifiable_rows + exact_duplicates + near_duplicates,
        LABELS_SCHEMA,
    )
    input_dtypes, stage_outputs = docs_df.dtypes, {}
    for stage_name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = write_scratch_table(stage(spark, docs_df, "unused"), stage_name)
        stage_outputs[stage_name] = docs_df.collect()

    def get_row_counts(stage_name):
        return Counter(row[:4] for row in stage_outputs[stage_name])

    assert get_row_counts("language_id") == Counter(
        clean_rows + exact_duplicates + near_duplicates
    )
    assert get_row_counts("exact_dedup") == Counter(clean_rows + near_duplicates)
    assert get_row_counts("near_dedup") == Counter(clean_rows)
    mixed_counts = get_row_counts("mix_sources")
    assert mixed_counts <= Counter(clean_rows * 2)
    assert all(mixed_counts[row] == 2 for row in clean_rows if row[3] == "source 0")

    text_by_id = {row[0]: row[1] for row in clean_rows}
    encoded_rows = stage_outputs["bpe_encode"]
    assert Counter(row.doc_id for row in encoded_rows) == Counter(
        row[0] for row in mixed_counts.elements()
    )
    for row in encoded_rows:
        assert np.frombuffer(row.ids, "<u4").tolist() == tiktoken_ids(
            text_by_id[row.doc_id]
        )
        assert (
            row.decoded_sha256
            == hashlib.sha256(text_by_id[row.doc_id].encode()).hexdigest()
        )


def test_pipeline_handles_empty_table(spark, tmp_path):
    empty_table = make_arrow_table([], f"doc_id bigint, text string, {LABELS_SCHEMA}")
    pq.write_table(empty_table, tmp_path / "documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
