import random
from collections import Counter
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quadbyte.llm import apply_edits, build_count_trees, text_of, token_counts
from quadbyte.llm.token_counts import CountTree
from tests.helpers import LONG_MAX, make_df, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    random_words,
    tiktoken_ids,
    with_conflicting_columns,
)

EDITS_SCHEMA = (
    "doc_id bigint, edit_no bigint, start bigint, length bigint, replacement string"
)
TEXT_FRAGMENTS = st.text("''srelt 1.  \né🙂", max_size=40)


@pytest.fixture(scope="module")
def count(ranks_path):
    return token_counts.word_counter(Path(ranks_path).read_bytes())


def collect_texts_and_counts(trees_df):
    rows = trees_df.select("doc_id", text_of("tree"), "n_chars", "n_tokens").collect()
    for _, text, *counts in rows:
        assert counts == [len(text), len(tiktoken_ids(text))]
    return Counter(row[:2] for row in rows)


@pytest.mark.parametrize("leaf_words", [1, 3])
@settings(max_examples=200)
@given(
    edits=st.lists(
        st.tuples(st.integers(0, 60), st.integers(0, 9), TEXT_FRAGMENTS), max_size=12
    )
)
def test_tree_counts_stay_exact_after_arbitrary_edits(count, leaf_words, edits):
    tree, text = CountTree("", [0, 0], [0, 0]), ""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(token_counts, "LEAF_WORDS", leaf_words)
        for start, length, replacement in edits:
            tree.replace(start, length, replacement, count)
            tree = CountTree.unpack(tree.pack())
            text = text[:start] + replacement + text[start + length :]
            assert (tree.text, tree.chars[1]) == (text, len(text))
            assert tree.tokens[1] == len(tiktoken_ids(text))
    for sums in (tree.chars, tree.tokens):
        internal_nodes = range(1, len(sums) // 2)
        assert all(
            sums[node] == sums[2 * node] + sums[2 * node + 1] for node in internal_nodes
        )


def test_handles_edge_case_rows_and_edits(spark, ranks_path):
    trees_df = build_count_trees(make_documents(spark, EDGE_CASE_ROWS), ranks_path)
    original_rows = Counter((doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS)
    assert collect_texts_and_counts(trees_df) == original_rows

    edits = [
        (0, 2, 1, 0, "2"),
        *[(0, 1, 5, None, "ab")] * 2,
        (1, None, 0, 0, "first"),
        (1, 0, 0, 0, "a"),
        (1, 0, 0, 0, "b"),
        (3, 0, 4, LONG_MAX, None),
        (4, 0, -5, 7, "<"),
        (6, 0, 15_000, 1, " "),
        (2, 0, None, 0, "no start"),
        (None, 0, 0, 0, "no id"),
        (99, 0, 0, 0, "no such document"),
    ]
    expected_transforms = {
        0: lambda text: "a2b",
        1: lambda text: "bafirst",
        3: lambda text: "It's",
        4: lambda text: f"<{text[2:]}",
        6: lambda text: f"{text[:15_000]} {text[15_001:]}",
    }
    edited_df = apply_edits(
        trees_df,
        with_conflicting_columns(make_df(spark, edits, EDITS_SCHEMA)),
        ranks_path,
    )
    expected = (
        (doc_id, expected_transforms.get(doc_id, str)(text))
        for doc_id, text in original_rows.elements()
    )
    assert collect_texts_and_counts(edited_df) == Counter(expected)


def test_edits_to_stored_trees_are_retokenized_incrementally(
    spark, ranks_path, tmp_path
):
    rng = random.Random(3)
    text = " ".join(random_words(rng, 50_000))
    trees_df = build_count_trees(
        make_documents(spark, [(1, text), (2, "untouched")]), ranks_path
    )
    for batch in range(2):
        trees_df.write.parquet(str(tmp_path / str(batch)))
        edits = [
            (1, edit_no, rng.randrange(len(text)), 9, "new words")
            for edit_no in range(50)
        ]
        for _, _, start, length, replacement in edits:
            text = text[:start] + replacement + text[start + length :]
        stored_df = spark.read.parquet(str(tmp_path / str(batch)))
        trees_df = apply_edits(
            stored_df, make_df(spark, edits[::-1], EDITS_SCHEMA), ranks_path
        )
    assert collect_texts_and_counts(trees_df) == Counter([(1, text), (2, "untouched")])
    unedited_stats, (n_edits, encoded_chars) = collect_sorted(
        trees_df.select("n_edits", "encoded_chars")
    )
    assert (unedited_stats, n_edits) == ((0, 0), 50)
    assert encoded_chars < 50 * 400


def test_empty_input_returns_no_rows(spark, ranks_path):
    trees_df = build_count_trees(make_documents(spark, []), ranks_path)
    assert (
        apply_edits(
            trees_df, make_df(spark, [(1, 0, 0, 0, "x")], EDITS_SCHEMA), ranks_path
        ).count()
        == 0
    )
