import itertools
import struct
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

from quadbyte.llm import id_list, jobs, range_coder, read_token_files, write_token_files
from quadbyte.llm.text_encoder import TextEncoder
from tests.helpers import current_version_path, collect_sorted
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, read_table_rows


def encode_with_reference_tokenizer(path, texts, eos_id=0):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    encodings = (
        tokenizer.encode(text or "", add_special_tokens=False) for text in texts
    )
    return [(*encoding.ids, eos_id) for encoding in encodings]


def bits_per_id(ids):
    block = range_coder.encode(ids)
    assert np.array_equal(range_coder.decode(block), ids)
    return 8 * len(block) / len(ids)


@settings(max_examples=30)
@given(
    st.lists(st.integers(0, 3) | st.integers(0, range_coder.ID_LIMIT - 1), min_size=1)
)
def test_range_coder_round_trips_arbitrary_ids(ids):
    bits_per_id(np.array(ids))


def test_random_and_constant_ids_compress_close_to_entropy():
    rng = np.random.default_rng(1)
    assert bits_per_id(rng.integers(0, 256, 100_001)) < 8.4
    assert bits_per_id(rng.permutation(range_coder.ID_LIMIT)) < 21
    assert bits_per_id(np.full(100_001, 7)) < 0.3


def test_range_coder_uses_each_context_order():
    rng = np.random.default_rng(2)
    assert bits_per_id(rng.geometric(0.1, 200_000)) < 5.1

    first_ids = rng.integers(0, 256, 100_000)
    assert bits_per_id(np.stack([first_ids, first_ids + 256], axis=1).ravel()) < 4.5

    first_ids, second_ids = rng.integers(0, 32, (2, 70_000))
    third_ids = (first_ids + second_ids) % 32
    assert (
        bits_per_id(np.stack([first_ids, second_ids, third_ids + 32], axis=1).ravel())
        < 3.9
    )


def test_encoded_bytes_stay_compatible_with_existing_files():
    block = range_coder.encode(np.arange(50_000) ** 3 // 7 % 311)
    assert zlib.crc32(block[-4096:]) == 0x03979024


@pytest.mark.parametrize("memory_bytes", [0, 100, 2**20])
def test_token_ids_are_independent_of_cache_size(tokenizer_path, memory_bytes):
    encoder = TextEncoder(Path(tokenizer_path).read_bytes(), memory_bytes)
    texts = [text or "" for _, text in EDGE_CASE_ROWS] * 2
    for text, expected in zip(
        texts, encode_with_reference_tokenizer(tokenizer_path, texts)
    ):
        ids, counts = encoder.encode(pa.array([text]))
        assert (*ids, 0) == expected
        assert counts.tolist() == [len(ids)]


def test_cache_evicts_least_recently_used_words(tokenizer_path):
    encoder = TextEncoder(Path(tokenizer_path).read_bytes(), memory_bytes=48)
    for text in (" one two", " six", " one", " ten"):
        encoder.encode(pa.array([text]))
    assert encoder.remembered == [" ten", " one", " six"]


@pytest.mark.parametrize("ids", [[], [-1], [range_coder.ID_LIMIT]])
def test_range_coder_rejects_empty_or_out_of_range_ids(ids):
    with pytest.raises(ValueError, match="one or more ids"):
        range_coder.encode(np.array(ids, np.int64))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_edge_case_rows_round_trip_in_doc_id_order(spark, tmp_path, name):
    path = jobs.get_tokenizer_path(name)
    write_token_files(
        make_documents(spark, EDGE_CASE_ROWS),
        str(tmp_path),
        path,
        9,
        block_text_bytes=200,
    )
    stored_df = read_token_files(spark, str(tmp_path)).withColumn("ids", id_list("ids"))
    rows = sorted(stored_df.collect(), key=lambda row: row.start)

    doc_ids, texts = zip(*EDGE_CASE_ROWS)
    expected = Counter(zip(doc_ids, encode_with_reference_tokenizer(path, texts, 9)))
    assert Counter((row.doc_id, tuple(row.ids)) for row in rows) == expected
    assert [row.doc_id for row in rows] == sorted(
        doc_ids, key=lambda doc_id: (doc_id is not None, doc_id)
    )
    end_offsets = list(itertools.accumulate(len(row.ids) for row in rows))
    assert [row.start + row.n_tokens for row in rows] == end_offsets


def test_corruption_is_reported_and_isolated_to_one_block(
    spark, tmp_path, tokenizer_path
):
    docs_df = make_documents(
        spark, [(doc_id, f"text number {doc_id}") for doc_id in range(4)]
    )
    write_token_files(docs_df, str(tmp_path), tokenizer_path, block_text_bytes=1)
    last_file = max(current_version_path(tmp_path).glob("*.tokens"))

    # Simulate corruption by flipping a bit in the last byte of the last block.
    content = last_file.read_bytes()
    last_file.write_bytes(content[:-1] + bytes([content[-1] ^ 1]))
    intact_df = read_token_files(spark, str(tmp_path), doc_ids=(1, 2))
    assert collect_sorted(intact_df.select("doc_id", "start")) == [(1, 4), (2, 8)]
    with pytest.raises(
        PySparkException, match=f"{last_file.name} at byte .* is damaged"
    ):
        read_token_files(spark, str(tmp_path)).collect()


def test_empty_input_writes_no_token_files(spark, tmp_path, tokenizer_path):
    with pytest.raises(FileNotFoundError):
        read_token_files(spark, str(tmp_path))
    write_token_files(make_documents(spark, []), str(tmp_path), tokenizer_path)
    assert read_token_files(spark, str(tmp_path)).count() == 0
    assert not list(tmp_path.rglob("*.tokens"))


def test_job_matches_reference_tokenizer(
    spark, sample_tables, tokenizer_path, tmp_path
):
    docs = sorted(
        read_table_rows(sample_tables, "documents"), key=lambda doc: doc["doc_id"]
    )
    expected, token_offset = [], 0
    for doc, ids in zip(
        docs,
        encode_with_reference_tokenizer(tokenizer_path, [doc["text"] for doc in docs]),
    ):
        checksum = zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
        expected.append((doc["doc_id"], token_offset, len(ids), checksum))
        token_offset += len(ids)
    assert (
        collect_sorted(jobs.pack_token_files(spark, sample_tables, str(tmp_path)))
        == expected
    )
    assert (
        8
        * sum(file.stat().st_size for file in tmp_path.rglob("*.tokens"))
        / token_offset
        < 8.5
    )
