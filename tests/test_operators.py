"""Tests comparing joins and ordered operators to reference results, with skew and many ties."""

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from tests.support import (
    make_df,
    simulate_cache_loss,
    simulate_shuffle_loss,
    get_physical_plan,
    collect_tuples,
)
from tillroll.operators.joins import HotKeys, lookup, repeated_lookup
from tillroll.operators.ordered import running_by_key, running_totals, value_runs
from tillroll.operators.pruning import key_range_filter
from tillroll.operators.series import fill_gaps


def make_skewed_df(session):
    """Build a DataFrame where 50% of keys are 7, 25% are null, and the rest are uniform."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 4 = 1 THEN id % 1009 END AS key"
    return session.range(0, 60_000, 1, 4).selectExpr("id", key_expr)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(strained, how):
    df = make_skewed_df(strained)
    lookup_df = strained.range(0, 1000, 7).selectExpr("id AS key", "id * 2 AS value")
    assert HotKeys(df, "key").lanes("key") is not None
    joined_df = lookup(df, lookup_df, "key", how)
    assert Counter(collect_tuples(joined_df)) == Counter(
        collect_tuples(df.join(lookup_df, "key", how))
    )


def test_salted_lookup_distributes_hot_key_across_partitions(strained):
    lookup_df = strained.range(1009).toDF("key")
    joined_df = lookup(make_skewed_df(strained), lookup_df, "key", "left")
    partition_sizes = [
        size
        for _, size in collect_tuples(joined_df.groupBy(spark_partition_id()).count())
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 2


def test_repeated_lookup_shuffles_only_lookup_tables_and_recovers_from_data_loss(
    strained,
):
    df = make_skewed_df(strained)
    lookup_dfs = [
        strained.range(0, 1000, step).selectExpr("id AS key", "-id AS x")
        for step in (1, 7)
    ]
    with repeated_lookup(df, "key") as join:
        for lookup_df in lookup_dfs:
            joined_df = join(lookup_df)
            assert Counter(joined_df.collect()) == Counter(
                df.join(lookup_df, "key").collect()
            )
            plan_above_scan, cache_scan, _ = get_physical_plan(joined_df).partition(
                "InMemoryTableScan"
            )
            assert cache_scan and "Exchange" not in plan_above_scan

        partition_sizes = dict(
            collect_tuples(join(lookup_dfs[0]).groupBy(spark_partition_id()).count())
        ).values()
        assert max(partition_sizes) < sum(partition_sizes) / 2

        simulate_cache_loss(strained)
        simulate_shuffle_loss(strained)
        assert Counter(collect_tuples(join(lookup_df))) == Counter(
            collect_tuples(df.join(lookup_df, "key"))
        )
    assert "InMemoryTableScan" not in get_physical_plan(joined_df.select("id"))


def test_all_hot_keys_are_salted_regardless_of_count(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3000")
    df = session.range(0, 12_000_000, 1, 8).selectExpr(
        "id % 1200 AS key", "id AS unique"
    )
    hot_keys = HotKeys(df, "key", "unique")
    keys_df = hot_keys.with_lanes(session.range(1300).toDF("key"), "key")
    assert [
        key for key, n_salts in sorted(collect_tuples(keys_df)) if n_salts > 1
    ] == list(range(1200))
    assert hot_keys.lanes("unique") is None


def test_large_join_result_of_small_tables_is_not_broadcast(spark):
    artists_df = spark.range(100).selectExpr(
        "id AS artist", "repeat(string(id), 5000) AS name"
    )
    tracks_df = spark.range(6000).selectExpr("id AS key", "id div 6000 AS artist")
    joined_df = lookup(
        spark.range(9).toDF("key"), tracks_df.join(artists_df, "artist"), "key", "left"
    )
    assert len(joined_df.collect()) == 9
    assert (
        "BroadcastHashJoin [key"
        not in joined_df._jdf.queryExecution().executedPlan().toString()
    )


def test_lookup_rejects_joins_incompatible_with_salting(strained):
    df = make_skewed_df(strained)
    with pytest.raises(ValueError):
        lookup(df, df, "key", "full")
    with pytest.raises(TypeError):
        lookup(df, strained.range(9).selectExpr("int(id) AS key"), "key")


def test_running_totals_span_range_partitions_and_reset_per_group(strained):
    rng = random.Random(0)
    rows = [
        (rng.choice("aab"), i, rng.choice([5, 5, 5, -2, 9, None])) for i in range(900)
    ]
    totals_df = running_totals(
        make_df(strained, rows, "group", "id", "amount"),
        [desc("amount"), "id"],
        {"amount": col("amount")},
        group=["group"],
    )
    expected = []
    for group in "ab":
        group_rows = [(i, amount) for g, i, amount in rows if g == group]
        group_rows.sort(key=lambda row: (row[1] is None, -(row[1] or 0)))
        running_sums = list(
            itertools.accumulate(amount or 0 for _, amount in group_rows)
        )
        expected += [
            (i, running_sum, running_sums[-1])
            for (i, _), running_sum in zip(group_rows, running_sums)
        ]
    assert sorted(
        collect_tuples(totals_df.select("id", "running_amount", "total_amount"))
    ) == sorted(expected)


def test_running_aggregates_span_range_partitions_for_hot_key(strained):
    rng = random.Random(2)
    rows = [
        (rng.choice([7, 7, rng.randrange(99)]), i, rng.randrange(999))
        for i in range(900)
    ]
    aggregations = {"total": (F.sum, col("value")), "highest": (F.max, col("value"))}
    expected = []
    for _, key_rows in itertools.groupby(sorted(rows), key=lambda row: row[0]):
        values = []
        for row in key_rows:
            values.append(row[2])
            expected.append((*row, sum(values), max(values)))
    actual_df = running_by_key(
        make_df(strained, rows, "key", "id", "value"), "key", ["id"], aggregations
    )
    assert sorted(collect_tuples(actual_df)) == expected


def test_key_range_filter_keeps_given_keys_and_prunes_other_ranges(spark):
    keys = [None, 5, *range(9000, 9010)]
    predicate = key_range_filter(make_df(spark, [(key,) for key in keys], "id"), "id")
    assert [
        key for (key,) in collect_tuples(spark.range(10_000).filter(predicate))
    ] == keys[1:]
    extremes_df = make_df(spark, [(-(2**63),), (0,), (2**63 - 1,)], "id")
    assert extremes_df.filter(key_range_filter(extremes_df, "id")).count() == 3


@pytest.mark.parametrize("change_rate", [0.002, 0.9])
def test_value_runs_are_merged_across_range_partitions(strained, change_rate):
    rng = random.Random(1)
    values = itertools.accumulate(int(rng.random() < change_rate) for _ in range(1200))
    rows = [
        (rng.choice([1, 2, 2, 2, 2, 2, 3]), i // 50, i, v % 2)
        for i, v in enumerate(values)
    ]
    expected = []
    for key, key_rows in itertools.groupby(sorted(rows), key=lambda row: row[0]):
        previous_value = None
        for run_number, (value, run) in enumerate(
            itertools.groupby(key_rows, lambda row: row[3]), 1
        ):
            times = [row[1] for row in run]
            expected.append(
                (
                    key,
                    run_number,
                    value,
                    previous_value,
                    times[0],
                    times[-1],
                    len(times),
                )
            )
            previous_value = value
    columns = ("key", "time", "id", "value")
    assert (
        sorted(collect_tuples(value_runs(make_df(strained, rows, *columns), *columns)))
        == expected
    )


def test_salting_and_range_partitioning_are_deterministic_after_shuffle_loss(strained):
    joined_df = lookup(
        make_skewed_df(strained), strained.range(1009).toDF("key"), "key", "left"
    )
    numbered_df = running_totals(joined_df, ["key", "id"], {"rows": lit(1)})
    for df in (joined_df.withColumn("task", spark_partition_id()), numbered_df):
        before = Counter(collect_tuples(df))
        simulate_shuffle_loss(strained)
        assert Counter(collect_tuples(df)) == before


def test_fill_gaps_zero_fills_missing_periods_through_end_period(spark):
    df = make_df(
        spark, [("a", 1, 5), ("a", 3, 6), ("b", 4, 7)], "group", "period", "amount"
    )
    filled_df = fill_gaps(df, ["group"], "period", through=lit(4))
    expected = [("a", 1, 5), ("a", 2, 0), ("a", 3, 6), ("a", 4, 0), ("b", 4, 7)]
    assert sorted(collect_tuples(filled_df)) == expected
