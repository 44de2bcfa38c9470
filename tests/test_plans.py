"""Tests for the reusable query plan helpers against plain Python reference results."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from loglantern.plans.graphs import (
    connected_components,
    follow_chains,
    page_rank,
    shortest_hops,
)
from loglantern.plans.ordering import with_row_number, with_previous, with_running_total
from loglantern.plans.sessions import with_session
from loglantern.plans.skew import detect_hot_keys, lookup_join, many_to_many_join
from loglantern.plans.staging import (
    BROADCAST_BYTES_SETTING,
    new_staging_path,
    get_checkpoint_dir,
    stage,
)
from loglantern.session import session_settings
from tests.building import time_at, make_df
from tests.comparing import assert_same_rows, collect_records, rows

SCHEMA = "id bigint, key string, event_time timestamp, amount int"
ORDER_COLUMNS = ["event_time", "id"]


@pytest.fixture(scope="module")
def skewed():
    """Return time-ordered records with two hot keys (one null) and many tied timestamps."""
    rng = random.Random(3)
    records = [
        {
            "id": row_id,
            "key": rng.choice(["hot", None, f"cold{rng.randrange(20)}"]),
            "event_time": time_at(rng.choice([50, rng.randrange(300)])),
            "amount": rng.choice([None, -1, 2, 5]),
        }
        for row_id in range(600)
    ]
    return sorted(records, key=lambda row: (row["event_time"], row["id"]))


def make_edges_df(spark, edges):
    records = [
        dict(zip(("source", "target", "weight"), edge, strict=False)) for edge in edges
    ]
    return make_df(spark, records, "source bigint, target bigint, weight bigint")


def test_with_previous_returns_prior_value_per_key(spark, any_size, skewed):
    last_amounts, expected = {}, []
    for row in skewed:
        expected.append((row["id"], last_amounts.get(row["key"])))
        last_amounts[row["key"]] = row["amount"]
    result_df = with_previous(
        make_df(spark, skewed, SCHEMA), ["key"], ORDER_COLUMNS, "amount", "x"
    )
    assert_same_rows(result_df.select("id", "x"), expected)


def test_with_running_total_accumulates_per_key_in_order(spark, any_size, skewed):
    totals, expected = Counter(), []
    for row in skewed:
        totals[row["key"]] += row["amount"] or 0
        expected.append((row["id"], totals[row["key"]]))
    result_df = with_running_total(
        make_df(spark, skewed, SCHEMA),
        ["key"],
        ORDER_COLUMNS,
        F.zeroifnull("amount"),
        "x",
    )
    assert_same_rows(result_df.select("id", "x"), expected)


def test_with_session_splits_only_when_gap_is_exceeded(spark, any_size, skewed):
    gap = timedelta(minutes=3)
    last_seen, session_ids, expected = {}, {}, []
    for row in skewed:
        if (
            row["key"] not in last_seen
            or row["event_time"] - last_seen[row["key"]] > gap
        ):
            session_ids[row["key"]] = row["id"]
        last_seen[row["key"]] = row["event_time"]
        expected.append((row["id"], session_ids[row["key"]]))
    result_df = with_session(make_df(spark, skewed, SCHEMA), ["key"], gap, "session")
    assert_same_rows(result_df.select("id", "session"), expected)


def test_row_numbers_are_consecutive_and_ordered(spark, any_size, skewed):
    result_df = with_row_number(
        make_df(spark, skewed, SCHEMA), [F.col("event_time"), F.col("id")], "place"
    )
    assert rows(result_df.select("place", "id")) == [
        (n, row["id"]) for n, row in enumerate(skewed, 1)
    ]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_is_null_safe_and_matches_each_row_once(
    spark, any_size, skewed, how
):
    names = {"hot": "a", None: "b", "cold1": "c", "unused": "d"}
    entries = [{"key": key, "name": name} for key, name in names.items()]
    lookup = stage(make_df(spark, entries, "key string, name string"))
    result_df = lookup_join(
        make_df(spark, skewed, SCHEMA), lookup, ["key"], spread_by=["id"], how=how
    )
    expected = [(row["id"], names.get(row["key"])) for row in skewed]
    matched = [row for row in expected if row[1]]
    assert_same_rows(
        result_df.select("id", "name"), expected if how == "left" else matched
    )


def test_hot_key_is_spread_across_partitions(spark, as_if_huge):
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 1000)
    logs_df = spark.range(30_000).select(
        "id", key.alias("key"), F.lit(time_at()).alias("event_time")
    )
    keys_df = spark.range(-1, 1000).toDF("key")
    with session_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        assert rows(
            logs_df.filter(detect_hot_keys(logs_df, ["key"])).select("key").distinct()
        ) == [(-1,)]
        for result_df in (
            lookup_join(
                logs_df,
                keys_df.withColumn("x", F.col("key")),
                ["key"],
                spread_by=["id"],
            ),
            many_to_many_join(keys_df, stage(logs_df), ["key"], ["key"], ["id"]),
            many_to_many_join(logs_df, stage(keys_df), ["key"], ["id"], ["key"]),
            with_previous(logs_df, ["key"], ORDER_COLUMNS, "id", "x"),
            with_running_total(logs_df, ["key"], ORDER_COLUMNS, F.lit(1), "x"),
            with_session(logs_df, ["key"], timedelta(minutes=1), "x"),
        ):
            records = collect_records(
                result_df.withColumn("task", F.spark_partition_id())
            )
            hot_row_counts = Counter(row["task"] for row in records if row["key"] == -1)
            assert max(hot_row_counts.values()) < hot_row_counts.total() / 3


def test_connected_components_handles_long_chains_hubs_and_cycles(spark, any_size):
    rng = random.Random(5)
    chain = rng.sample(range(300), 300)
    edges = list(zip(chain, chain[1:], strict=False)) + [
        (1000, leaf) for leaf in range(1001, 1200)
    ]
    edges += [(-1, -2), (-2, -3), (-3, -1), (-1, -2), (-1, -1), (-7, -8)]
    nodes_by_component = defaultdict(set)
    for node, component in rows(connected_components(make_edges_df(spark, edges)).rows):
        nodes_by_component[component].add(node)
    expected = [{-7, -8}, {-1, -2, -3}, set(range(1000, 1200)), set(chain)]
    assert sorted(nodes_by_component.values(), key=len) == expected


def test_connected_components_planning_does_not_stall_on_long_chain(spark):
    chain_df = (
        spark.range(100_000).select("id", F.col("id") + 1).toDF("source", "target")
    )
    sizes_df = connected_components(chain_df).rows.groupBy("component").count()
    assert rows(sizes_df.select("count")) == [(100_001,)]


def test_shortest_hops_finds_minimum_distance_and_terminates_on_cycles(spark, any_size):
    edges_df = make_edges_df(spark, [(1, 2), (2, 3), (3, 1), (1, 3), (3, 4), (5, 1)])
    origins_df = make_df(
        spark, [{"origin": 1}, {"origin": 4}, {"origin": 9}], "origin bigint"
    )
    assert_same_rows(
        shortest_hops(edges_df, origins_df), [(1, 2, 1), (1, 3, 1), (1, 4, 2)]
    )


def test_page_rank_redistributes_dangling_node_scores(spark, any_size):
    edges = [(1, 2, 3), (1, 3, 1), (2, 1, 1), (2, 3, 1), (4, 1, 2)]
    scores = dict.fromkeys([1, 2, 3, 4], 0.25)
    for _ in range(7):
        contributions = dict.fromkeys(scores, scores[3] / 4)
        for source, target, weight in edges:
            out_weight = sum(edge[2] for edge in edges if edge[0] == source)
            contributions[target] += scores[source] * weight / out_weight
        scores = {
            node: 0.2 / 4 + 0.8 * amount for node, amount in contributions.items()
        }
    expected = zip(scores, [3, 3, 2, 0], scores.values(), strict=True)
    assert_same_rows(
        page_rank(make_edges_df(spark, edges), damping=0.8, iterations=7), expected
    )


def test_follow_chains_traverses_only_from_start_nodes(spark, any_size):
    links = [
        {"key": step, "node": n, "next": n + step}
        for step in (3, 40)
        for n in range(30)
    ]
    starts_df = make_df(
        spark, [{"key": 3, "node": 1}, {"key": 40, "node": 0}], "key int, node int"
    )
    result = follow_chains(
        make_df(spark, links, "key int, node int, next int"), starts_df, ["key"]
    )
    assert_same_rows(
        result.rows, [(3, node) for node in range(1, 32, 3)] + [(40, 0), (40, 40)]
    )


def test_broadcast_size_check_accounts_for_string_length(spark):
    with session_settings(spark, {BROADCAST_BYTES_SETTING: "1000"}):
        short, long = (
            stage(spark.range(3).select(F.lit("x" * n).alias("t"))) for n in (1, 1000)
        )
        assert (short.count, short.fits_broadcast(), long.fits_broadcast()) == (
            3,
            True,
            False,
        )


def test_staging_path_is_under_configured_checkpoint_dir(spark):
    assert new_staging_path(spark, "job").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_missing_checkpoint_dir_raises_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
