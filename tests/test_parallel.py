import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quadbyte.parallel import joins, prefix
from quadbyte.parallel.slices import distribute_slices
from tests.helpers import LONG_MAX, LONG_MIN, make_df, collect_sorted

SCHEMA = "key bigint, position bigint, amount bigint, marked bigint"


def make_ordered_rows(positions):
    rng = random.Random(3)
    return [
        (key, position, rng.randrange(100), rng.choice([position, None, None]))
        for key in (1, 2)
        for position in sorted(rng.sample(positions, 60))
    ]


def assert_running_aggregates(bucketed, rows):
    result = prefix.with_prefix_aggregates(
        bucketed,
        total=(prefix.SUM, "amount"),
        least=(prefix.MIN, "amount"),
        greatest=(prefix.MAX, "amount"),
        following=(prefix.NEXT, "marked"),
        whole=(prefix.KEY_TOTAL, "amount"),
    )
    expected = []
    for row in rows:
        group = [other for other in rows if other[0] == row[0]]
        preceding = [other[2] for other in group if other[1] < row[1]]
        following = [
            other[3] for other in group if other[1] > row[1] and other[3] is not None
        ]
        running = (
            sum(preceding),
            min(preceding, default=None),
            max(preceding, default=None),
        )
        expected.append(
            (
                *row,
                *running,
                min(following, default=None),
                sum(other[2] for other in group),
            )
        )
    assert collect_sorted(result.drop(*bucketed.buckets)) == expected


@pytest.mark.parametrize(
    ("positions", "bits", "levels"),
    [
        (range(64), 6, 0),
        (range(-100, 100), 3, 2),
        ([LONG_MIN, LONG_MAX, *range(-29, 29)], 20, 3),
    ],
)
def test_running_aggregates_over_position_buckets(spark, positions, bits, levels):
    rows = make_ordered_rows(positions)
    bucketed = prefix.bucket_by_position(
        make_df(spark, rows, SCHEMA), ["key"], "position", bits
    )
    assert len(bucketed.buckets) == levels
    assert_running_aggregates(bucketed, rows)


def test_running_aggregates_over_range_buckets(spark):
    rows = make_ordered_rows(range(10**12))
    bucketed = prefix.bucket_by_range(
        make_df(spark, rows, SCHEMA), ["key"], ["position"]
    )
    assert (
        bucketed.rows.groupBy(*bucketed.group).count().agg(F.max("count")).first()[0]
        < 30
    )
    assert_running_aggregates(bucketed, rows)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("limit", [0, joins.BROADCAST_LIMIT_BYTES])
def test_lookup_matches_plain_join_with_and_without_broadcast(
    spark, monkeypatch, how, limit
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", limit)
    keys = [1] * 50 + [2, 3, None]
    fact_df = make_df(spark, [*enumerate(keys), (0, 1)], "id bigint, key bigint")
    dim_df = make_df(
        spark, [(1, "hot"), (2, None), (4, "unused")], "key bigint, note string"
    )
    lookup = joins.LookupTable(dim_df, ["key"])
    assert lookup.is_small == (limit > 0)
    assert collect_sorted(lookup.join_to(fact_df, how)) == collect_sorted(
        fact_df.join(dim_df, "key", how)
    )


def test_lookup_size_accounts_for_long_strings(spark):
    wide_df = spark.range(40).withColumn("note", F.repeat(F.lit("x"), 2**20))
    assert not joins.LookupTable(wide_df, ["id"]).is_small


def test_slices_cover_each_interval_once(spark):
    intervals_df = make_df(
        spark, [(1, 5, 31), (2, 20, 20), (3, 0, 10)], "id bigint, a bigint, b bigint"
    )
    assert collect_sorted(distribute_slices(intervals_df, "a", "b", 10)) == [
        (1, 5, 10),
        (1, 10, 20),
        (1, 20, 30),
        (1, 30, 31),
        (2, 20, 20),
        (3, 0, 10),
    ]


def test_long_interval_is_distributed_evenly_across_partitions(spark):
    slices_df = distribute_slices(
        make_df(spark, [(0, 8000)], "a bigint, b bigint"), "a", "b", 10, 8
    )
    partition_sizes = Counter(
        row[0] for row in slices_df.select(F.spark_partition_id()).collect()
    )
    assert list(partition_sizes.values()) == [100] * 8
