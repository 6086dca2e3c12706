import math
import random
import re
from collections import Counter, defaultdict

import pytest

from quadbyte.llm import jobs, mixing
from tests.helpers import make_df, collect_sorted
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, read_table_rows

WEIGHTS_SCHEMA = "source string, weight double"


def count_words(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def allocate_budget(sizes, weights, budget, max_copies):
    """Allocate the budget by weight, redistributing any excess from capped sources."""
    capped_targets = {}
    while True:
        uncapped_weights = {
            source: weights.get(source, 0)
            for source in sizes
            if source not in capped_targets
        }
        scale = (budget * sum(sizes.values()) - sum(capped_targets.values())) / (
            sum(uncapped_weights.values()) or 1
        )
        over_cap = [
            source
            for source in uncapped_weights
            if scale * uncapped_weights[source] > max_copies * sizes[source]
        ]
        if not over_cap:
            return capped_targets | {
                source: scale * weight for source, weight in uncapped_weights.items()
            }
        capped_targets |= {source: max_copies * sizes[source] for source in over_cap}


def assert_balanced(rows, weights, budget, max_copies):
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in allocate_budget(sizes, weights, budget, max_copies).items():
        source_rows = rows_by_source[source]
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert [row.target for row in source_rows] == pytest.approx(
            [target] * len(source_rows)
        )
        assert sum(row.rate * row.size for row in source_rows) == pytest.approx(
            target, rel=2e-4
        )
        assert all(
            math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= max_copies
            for row in source_rows
        )

        unclipped_rows = [
            row for row in source_rows if row.size and 1e-9 < row.rate < max_copies
        ]
        tilts = [math.log(row.rate) / row.size for row in unclipped_rows]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))
        row_counts = Counter((row.doc_id, row.size) for row in source_rows)
        max_group_size = max(size * count for (_, size), count in row_counts.items())
        assert (
            abs(sum(row.copies * row.size for row in source_rows) - target)
            <= max_group_size / 2 + 1e-6
        )


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    sources = ["hot"] * 4 + ["rare", "unlisted", "tiny share", "", None]
    texts = ("w " * int(2 ** rng.uniform(0, 10)) for _ in range(900))
    rows = [
        (doc_id, text, rng.choice(sources)) for doc_id, text in enumerate(texts, 100)
    ]
    edge_case_rows = [(*row, "odd") for row in EDGE_CASE_ROWS] + [
        (50, None, "blank"),
        (51, "one row", "single"),
    ]
    return make_documents(spark, rows + edge_case_rows, "source string")


@pytest.mark.usefixtures("either_join")
def test_exponentially_tilted_rates_meet_targets_within_rounding_error(spark, docs):
    weights = {
        "hot": 3,
        "rare": 9,
        "tiny share": 0.01,
        "": 1,
        None: 0.5,
        "odd": 2,
        "blank": 1,
    }
    weights_df = make_df(
        spark,
        [*weights.items(), ("hot", 1), ("single", None), ("absent", 7)],
        WEIGHTS_SCHEMA,
    )
    rows = mixing.plan_mix(docs, weights_df, budget=1.2, max_copies=3).collect()
    assert len(rows) == docs.count()
    assert all(
        row.size == count_words(row.text) and row.weight == "clash" for row in rows
    )
    assert_balanced(rows, weights | {"hot": 4}, 1.2, 3)


def test_mix_replicates_full_rows_as_planned_regardless_of_partitioning(spark, docs):
    weights_df = make_df(spark, [("hot", 3), (None, 1)], WEIGHTS_SCHEMA)
    plan_rows = mixing.plan_mix(docs, weights_df, budget=0.3).collect()
    mixed_df = mixing.mix_sources(docs.repartition(5), weights_df, budget=0.3)
    assert mixed_df.dtypes == docs.dtypes
    expected = {(row.doc_id, "clash"): row.copies for row in plan_rows if row.copies}
    assert Counter(collect_sorted(mixed_df.select("doc_id", "size"))) == expected


def test_infeasible_budget_assigns_max_copies_to_every_row(spark):
    docs_df = make_documents(spark, [(1, "a b", "x"), (2, "c", "y")], "source string")
    plan_df = mixing.plan_mix(
        docs_df, make_df(spark, [("x", 1), ("y", 5)], WEIGHTS_SCHEMA), 9, max_copies=2
    )
    assert collect_sorted(plan_df.select("doc_id", "target", "copies")) == [
        (1, 4.0, 2),
        (2, 2.0, 2),
    ]


def test_weights_cycle_by_code_point_with_null_last(spark):
    sources = ["", "B", "a", "￿", "🙂", None]
    docs_df = make_documents(
        spark, [(1, "", source) for source in sources * 2], "source string"
    )
    assert dict(mixing.cyclic_weights(docs_df, (5, 2, 1, 3)).collect()) == dict(
        zip(sources, [5, 2, 1, 3, 5, 2])
    )


def test_empty_input_returns_no_rows(spark):
    docs_df = make_documents(spark, [], "source string")
    assert mixing.mix_sources(docs_df, mixing.cyclic_weights(docs_df, [1])).count() == 0


def test_job_mixes_all_documents(spark, sample_tables):
    rows = jobs.mix_documents(spark, sample_tables).collect()
    input_docs = read_table_rows(sample_tables, "documents")
    assert sorted(row[:2] for row in rows) == sorted(
        (doc["doc_id"], count_words(doc["text"])) for doc in input_docs
    )
    assert all(row.taken == row.size * row.copies for row in rows)
    sources = sorted({doc["source"] for doc in input_docs})
    assert_balanced(
        rows, {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}, 1.5, 2
    )
