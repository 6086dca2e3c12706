import hashlib
import itertools
import struct
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from quadbyte.llm import bpe, id_list, jobs, pretokens
from tests.helpers import make_df, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    read_table_rows,
    tiktoken_ids,
)

EDGE_CASE_TEXT_STRATEGY = st.text(
    "''strevmldS 1½.  \n\t\x1c\x85\xa0 　é重🙂", max_size=30
)


@pytest.fixture(scope="module")
def ranks(ranks_path):
    return bpe.parse_ranks(Path(ranks_path).read_bytes())


@settings(max_examples=500)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY | st.text(), max_size=5))
def test_the_split_equals_the_pattern(texts):
    found = pretokens.split(pa.array(["sliced off", *texts], pa.string())[1:])
    words = found.words.take(found.slots).to_pylist()
    split = [words[start:end] for start, end in itertools.pairwise(found.bounds)]
    assert split == [regex.findall(pretokens.PATTERN, text) for text in texts]


@given(EDGE_CASE_TEXT_STRATEGY | st.text("aabehnrt ", max_size=200))
def test_words_merge_as_in_tiktoken(ranks, text):
    words = regex.findall(pretokens.PATTERN, text)
    merged = [bpe.merge_word(word.encode(), ranks) for word in words]
    assert list(itertools.chain(*merged)) == tiktoken_ids(text)


@pytest.mark.parametrize("block_bytes", [30_000, bpe.BLOCK_BYTES])
def test_odd_rows_encode_as_in_tiktoken_and_decode_to_their_text(
    spark, ranks_path, block_bytes
):
    encoded = bpe.encode_texts(
        make_documents(spark, EDGE_CASE_ROWS), ranks_path, block_bytes=block_bytes
    )
    decoded = bpe.decode_ids(spark, "ids", ranks_path)
    rows = encoded.select("doc_id", decoded, "n_tokens", id_list("ids")).collect()
    assert Counter((row[0], row[1].decode()) for row in rows) == Counter(
        (doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS
    )
    for _, text, n_tokens, ids in rows:
        assert (n_tokens, ids) == (len(ids), tiktoken_ids(text.decode()))


def test_each_distinct_word_is_encoded_once_and_texts_are_shuffled_once(
    spark, ranks_path, monkeypatch
):
    calls = spark.sparkContext.accumulator(0)
    merge_word = bpe.merge_word

    def counted(word, ranks):
        calls.add(1)
        return merge_word(word, ranks)

    counted.__module__ = bpe.__name__
    monkeypatch.setattr(bpe, "merge_word", counted)
    docs = make_documents(
        spark, [(number, "one two three two") for number in range(200)]
    )
    encoded = bpe.encode_texts(docs, ranks_path, block_bytes=2000)
    assert len(encoded.collect()) == 200
    assert calls.value == 3
    assert "ReusedExchange" in encoded._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_a_corpus_without_words(spark, ranks_path, rows):
    encoded = bpe.encode_texts(make_documents(spark, rows), ranks_path, round_trip=True)
    assert collect_sorted(encoded) == [(1, 0, b"", b"")] * len(rows)


def test_null_and_unknown_ids_decode_to_null(spark, ranks_path):
    (hi,) = tiktoken_ids("hi")
    packed = [None, b"", struct.pack("<2I", hi, 2**32 - 1), struct.pack("<2I", hi, hi)]
    rows = make_df(spark, enumerate(packed), "n bigint, ids binary").coalesce(1)
    decoded = rows.select("n", bpe.decode_ids(spark, "ids", ranks_path))
    assert collect_sorted(decoded) == list(enumerate([None, b"", None, b"hihi"]))


def test_a_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.parse_ranks(b"YQ== 0\n")


def test_the_job_gives_the_digests_of_tiktoken(spark, sample_tables):
    expected = []
    for doc in read_table_rows(sample_tables, "documents"):
        ids = tiktoken_ids(doc["text"])
        contents = struct.pack(f"<{len(ids)}I", *ids), doc["text"].encode()
        digests = (hashlib.sha256(content).hexdigest() for content in contents)
        expected.append((doc["doc_id"], len(ids), *digests))
    assert collect_sorted(jobs.encode_documents(spark, sample_tables)) == sorted(
        expected
    )
