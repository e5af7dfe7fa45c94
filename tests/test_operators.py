"""Tests for the generic operators against standard window functions and brute-force references."""

import random
from itertools import groupby

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, rank, spark_partition_id

from dockside.operators.as_of import as_of_join
from dockside.operators.graph import chain_ends, connected_components
from dockside.operators.joins import build_pushdown_filter
from dockside.operators.latest import get_latest_per_key
from dockside.operators.runs import collapse_consecutive_rows
from dockside.operators.skew import HotKeys, salted_join, join_dimensions
from dockside.operators.windows import (
    OrderedGroups,
    lead_row,
    lag_row,
    row_number,
    running_max,
    running_sum,
    with_rank,
)
from tests.compare import assert_same_rows
from tests.rows import make_df, nulls_first, values

nullable_small_ints = st.none() | st.integers(0, 2)


@pytest.fixture
def series():
    """Return (key, time, value) rows skewed towards the "hot" and null keys."""
    rng = random.Random(7)
    keys = ["hot"] * 30 + [None] * 20 + [f"k{i}" for i in range(30)]
    return [
        (rng.choice(keys), time, rng.choice([None, 1, 1, 1, 2])) for time in range(600)
    ]


@given(
    st.lists(
        st.tuples(nullable_small_ints, nullable_small_ints, nullable_small_ints),
        max_size=40,
    ),
    st.randoms(),
)
def test_latest_per_key_ignores_input_order_and_is_idempotent(spark, rows, rng):
    latest_by_key = {}
    for key, value, time in sorted(rows, key=lambda row: nulls_first(row[::-1])):
        latest_by_key[key] = (key, value, time)
    rng.shuffle(rows)
    latest_df = get_latest_per_key(
        make_df(spark, "key int, value int, time int", rows), ["key"], ["time"]
    )
    assert values(latest_df) == sorted(latest_by_key.values(), key=nulls_first)
    assert values(get_latest_per_key(latest_df, ["key"], ["time"])) == values(latest_df)


def test_unnormalised_keys_do_not_widen_pushdown_range(spark):
    sequential_ids = [(f"SH{i}",) for i in range(9)]
    df = make_df(spark, "id string", [*sequential_ids, (None,), (" SH6",), ("sh5",)])
    keys_df = make_df(spark, "id string", [(" SH6",), ("sh4",), ("SH4",), ("SH6",)])
    assert values(df.filter(build_pushdown_filter(keys_df))) == [
        (None,),
        (" SH6",),
        ("SH4",),
        ("SH5",),
        ("SH6",),
    ]


def test_small_groups_are_not_split(spark, series):
    df = make_df(spark, "key string, time long, value int", series)
    assert not OrderedGroups.sized_on(df, ["key"], ["time"]).large_groups


def test_detects_skewed_group_with_one_third_of_rows(spark):
    df = spark.range(600_000).select(expr("if(id % 3 = 0, -1, id) AS key"), "id")
    assert len(OrderedGroups.sized_on(df, ["key"], ["id"]).large_groups) == 1


@pytest.mark.parametrize("keys", [["key"], []])
def test_split_groups_match_unsplit_window(spark, series, split_small_groups, keys):
    df = make_df(spark, "key string, time long, value int", series)
    window_functions = {
        "position": row_number(),
        "total": running_sum("time"),
        "highest": running_max("value"),
        "before": lag_row("value"),
        "after": lead_row("time", "value"),
    }
    split_groups = OrderedGroups.sized_on(df, keys, ["time DESC"])
    assert split_groups.large_groups
    unsplit_groups = OrderedGroups(keys, ["time DESC"])
    assert_same_rows(
        split_groups.annotate(df, **window_functions),
        unsplit_groups.annotate(df, **window_functions),
    )


def test_duplicate_rows_get_consecutive_row_numbers(spark, split_small_groups):
    df = make_df(spark, "key string, value int", [("same", 1)] * 500)
    numbered_df = OrderedGroups.sized_on(df, ["key"], ["value"]).annotate(
        df, n=row_number()
    )
    assert values(numbered_df, "n") == [(i,) for i in range(1, 501)]


def test_duplicate_rows_are_balanced_across_partitions(spark):
    duplicates_df = spark.range(200_000).selectExpr("'same' AS key", "1 AS value")
    numbered_df = OrderedGroups.sized_on(duplicates_df, ["key"], ["value"]).annotate(
        duplicates_df, n=row_number()
    )
    partition_counts_df = numbered_df.groupBy(spark_partition_id()).count()
    assert partition_counts_df.agg(F.max("count")).first()[0] < 50_000


def test_with_rank_matches_builtin_rank(spark, series, split_small_groups):
    df = make_df(spark, "key string, time long, value int", series)
    expected_rank = rank().over(Window.orderBy(desc("key"), "value")).cast("long")
    ranked_df = with_rank(df, "rank", ["key DESC", "value"])
    assert_same_rows(ranked_df, df.withColumn("rank", expected_rank))


def test_collapse_consecutive_rows_matches_brute_force(
    spark, series, split_small_groups
):
    expected = []
    for key in {key for key, _, _ in series}:
        key_rows = [(time, value) for k, time, value in series if k == key]
        runs = [list(run) for _, run in groupby(key_rows, key=lambda row: row[1])]
        start_times = [run[0][0] for run in runs] + [None]
        for run_no, run in enumerate(runs, start=1):
            expected.append(
                (key, run_no, *run[0], len(run), run[-1][0], start_times[run_no])
            )

    df = make_df(spark, "key string, time long, value int", series)
    runs_df = collapse_consecutive_rows(
        df, OrderedGroups.sized_on(df, ["key"], ["time"]), ["value"]
    )
    columns = ("key", "run_no", "time", "value", "run_rows", "run_last", "next_start")
    assert values(runs_df, *columns) == sorted(expected, key=nulls_first)


def test_as_of_join_matches_brute_force(spark, series, split_small_groups):
    history = [(key, time // 2, time * 7 % 601) for key, time, _ in series[::2]]
    history.append(("hot", None, 999))
    left_rows = [(key, time // 2) for key, time, _ in series[1::2]] + [
        ("hot", None),
        ("new", 5),
    ]

    def lookup_as_of(key, time):
        candidates = (
            v
            for k, t, v in history
            if None not in (key, time, t) and k == key and t <= time
        )
        return key, time, max(candidates, default=None)

    joined_df = as_of_join(
        make_df(spark, "key string, time long", left_rows),
        make_df(spark, "key string, time long, value long", history),
        ["key"],
        "time",
        "value",
    )
    assert values(joined_df) == sorted(
        (lookup_as_of(*row) for row in left_rows), key=nulls_first
    )


@pytest.mark.parametrize("edges_per_task", [20, 250_000])
def test_connected_components_on_path_star_and_cycle_graphs(spark, edges_per_task):
    path = [(n, n + 1) for n in range(300)]
    star = [(1000, n) for n in range(1001, 1400)]
    cycle = [(2000 + n, 2000 + (n + 1) % 9) for n in range(9)]
    edges_df = make_df(
        spark, "a long, b long", [*path, *star, *cycle, *cycle, (3000, 3000)]
    )
    components = {}
    for node, label in connected_components(
        edges_df.repartition(8), edges_per_task
    ).collect():
        components.setdefault(label, []).append(node)
    expected = [range(301), range(1000, 1400), range(2000, 2009), [3000]]
    assert sorted(map(sorted, components.values())) == [
        list(nodes) for nodes in expected
    ]


def test_chain_ends_distinguishes_long_chains_from_cycles(spark):
    chain = [(n, n + 1) for n in range(33)]
    cycles = [(100, 100), (200, 201), (201, 202), (202, 203), (203, 200), (204, 200)]
    ends_df = chain_ends(make_df(spark, "node long, target long", chain + cycles))
    assert values(ends_df) == [(n, 33, 33 - n) for n, _ in chain] + [
        (n, None, None) for n, _ in cycles
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_distributes_hot_key_and_matches_unsalted_join(spark, how):
    df = spark.range(3000).selectExpr("id", "if(id % 3 = 0, NULL, id % 500) AS key")
    lookup_df = make_df(
        spark, "key long, value int", [(None, 0), (1, 1), (1, 2), (900, 3)]
    )
    salted_df = HotKeys.of(df, ["key"]).salt(df, ["id"])
    assert (
        salted_df.groupBy("key", "_salt").count().groupBy().max("count").first()[0]
        < 200
    )

    expected_df = df.join(lookup_df, df.key.eqNullSafe(lookup_df.key), how).drop(
        lookup_df.key
    )
    assert values(salted_join(df, lookup_df, ["key"], ["id"], how)) == values(
        expected_df
    )


def test_join_dimensions_balances_hot_and_null_keys_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    facts_df = spark.range(6000).selectExpr(
        "id", "if(id % 3 = 0, NULL, id % 500) AS sku", "if(id % 3 > 0, 7, id) AS buyer"
    )
    products_df = make_df(spark, "sku long, weight int", [(None, 0), (1, 1), (900, 3)])
    buyers_df = make_df(spark, "buyer long, name string", [(7, "hot"), (3, "rare")])
    joined_df = join_dimensions(
        facts_df, {"sku": products_df, "buyer": buyers_df}, ["id"]
    )

    expected_df = facts_df.join(products_df, "sku", "left").join(
        buyers_df, "buyer", "left"
    )
    assert values(joined_df, *expected_df.columns) == values(expected_df)
    partition_counts_df = (
        joined_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert max(row_count for _, row_count in partition_counts_df.collect()) < 2000
