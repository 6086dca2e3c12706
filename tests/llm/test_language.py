import itertools
import random
import zlib

import numpy as np
import pytest

from quadbyte.llm import jobs, language
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    random_words,
    read_table_rows,
)

# Synthetic languages, distinguishable by their alphabets.
ALPHABETS = {f"l{i}": "abcdefghijklmnopqrstuvwxyz"[3 * i :][:5] for i in range(8)}


def make_labelled_rows(rng, languages, rows_per_language):
    return [
        (doc_id, " ".join(random_words(rng, 20, ALPHABETS[lang])), lang)
        for lang in languages
        for doc_id in range(rows_per_language)
    ]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(4)
    rows = make_labelled_rows(rng, ALPHABETS, 12) + make_labelled_rows(rng, ["l0"], 300)
    rows += (
        [rows[20]] * 300
        + [(*row, None) for row in EDGE_CASE_ROWS]
        + [(1, "123", "digits")]
    )
    return language.fit_language_model(
        make_documents(spark, rows, "lang string"), sample_size=64
    )


@pytest.mark.parametrize("languages", [2, 4, 6, 7, 16, 100])
def test_codewords_differ_in_at_least_half_their_bits(languages):
    codewords = language.build_codewords(languages)
    hamming_distances = [
        (left != right).sum() for left, right in itertools.combinations(codewords, 2)
    ]
    assert 2 * min(hamming_distances) >= codewords.shape[1]
    assert (np.abs(codewords.sum(axis=0)) < languages).all()


def test_decoding_corrects_single_bit_errors_and_weights_bits_by_reliability(model):
    for lang_index, codeword in enumerate(model.code):
        corrupted_codewords = codeword * (1 - 2 * np.eye(len(codeword)))
        assert (model.losses(corrupted_codewords).argmin(axis=1) == lang_index).all()

    codewords = np.array([[1, 1], [-1, -1]])
    bit_weights = np.array([[0.9, 0.1], [0.9, 0.1]])
    losses = model._replace(code=codewords, trust=bit_weights).losses(
        np.array([[0.5, -1.0]])
    )
    assert losses.argmin() == 0


def test_learns_rare_languages_despite_class_imbalance(spark, model):
    assert model.languages == list(ALPHABETS)
    held_out_df = make_documents(
        spark, make_labelled_rows(random.Random(5), ALPHABETS, 5), "lang string"
    )
    for row in language.identify_languages(held_out_df, model).collect():
        assert (row.lang_pred, row.rejected, row.row) == (row.lang, False, "clash")
        assert 0.9 < row.score <= 1


def test_training_sample_is_independent_of_partitioning(spark):
    docs_df = make_documents(
        spark,
        make_labelled_rows(random.Random(7), ["l0", "l1", "l2"], 40),
        "lang string",
    )
    model_a, model_b = (
        language.fit_language_model(docs_df.repartition(num_partitions), 12)
        for num_partitions in (1, 7)
    )
    assert np.array_equal(model_a.coefficients, model_b.coefficients)


def test_rejects_texts_with_no_letters_or_low_confidence(spark, model):
    rng = random.Random(6)
    mixed_language_words = (
        random_words(rng, 200, ALPHABETS["l1"]) * 900
        + random_words(rng, 200, "vwxyz") * 2700
    )
    texts = [None, "", "12 + ٣ = 🙂", "未知" * 50, " ".join(mixed_language_words)]
    docs_df = make_documents(
        spark, [*enumerate(texts), (None, "abc dab"), (None, "abc dab")]
    )
    rows = language.identify_languages(docs_df, model).drop("text").collect()
    assert [row[-4:] for row in rows[:3]] == [("und", 0.0, False, True)] * 3
    assert rows[3].lang_pred in ALPHABETS and rows[3].score < 0.5
    assert [row.lang_pred for row in rows[4:]] == ["l7", "l0", "l0"]

    identified_df = language.drop_unidentified(docs_df, model, min_gap=0.1)
    assert identified_df.dtypes == docs_df.dtypes
    assert [row.doc_id for row in identified_df.select("doc_id").collect()] == [
        4,
        None,
        None,
    ]


@pytest.mark.parametrize(
    ("rows", "verdict"), [([], ("und", 0.0)), ([(1, "a", "en")], ("en", 1.0))]
)
def test_supports_models_with_zero_or_one_language(spark, rows, verdict):
    model = language.fit_language_model(make_documents(spark, rows, "lang string"))
    (row,) = language.identify_languages(
        make_documents(spark, [(1, "some words")]), model
    ).collect()
    assert row[-4:] == (*verdict, False, False)
    assert language.identify_languages(make_documents(spark, []), model).count() == 0


def test_job_is_accurate_on_held_out_documents(spark, sample_tables):
    labels = {
        doc["doc_id"]: doc["lang"]
        for doc in read_table_rows(sample_tables, "documents")
    }
    rows = jobs.identify_languages(spark, sample_tables).collect()
    expected_split = [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 4 == 2) for doc_id in labels
    ]
    assert sorted(row[:2] for row in rows) == sorted(expected_split)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )
    assert np.mean([row.rejected for row in rows]) < 0.01
