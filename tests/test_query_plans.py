"""Tests for the shuffle behavior of expensive queries and the helpers that reduce shuffle size."""

import re

from pyspark.sql import functions as F

from loglantern.operators.dashboard import panel_sums
from loglantern.plans.bloom import with_possible_match
from loglantern.plans.skew import with_key_totals
from loglantern.plans.staging import stage
from loglantern.queries import examples, investigation, learning, upkeep
from loglantern.sources.tables import read_table
from tests.comparing import assert_same_rows, get_physical_plan


def get_shuffled_columns(df) -> set[str]:
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", get_physical_plan(df)
    )
    return set(re.findall(r"(\w+)#", " ".join(exchange_inputs)))


def test_log_search_applies_partial_window_limit_before_shuffle(spark, sample_dir):
    assert "row_number(), 20, Partial" in get_physical_plan(
        investigation.log_search(spark, sample_dir)
    )


def test_reconciliation_shuffles_fingerprints_instead_of_messages(spark, sample_dir):
    shuffled_columns = get_shuffled_columns(
        upkeep.live_history_reconcile(spark, sample_dir)
    )
    assert "fingerprint" in shuffled_columns and "msg" not in shuffled_columns


def test_template_join_does_not_shuffle_message_text(spark, sample_dir, as_if_huge):
    shuffled_columns = get_shuffled_columns(
        learning.message_template_mining(spark, sample_dir)
    )
    assert "shape_id" in shuffled_columns and not {"msg", "shape"} & shuffled_columns


def test_panel_sums_filters_time_range_before_aggregating(spark, sample_dir):
    sums_df = panel_sums(
        read_table(spark, sample_dir, "raw_logs"), examples.PANEL_RANGE
    )
    plan_nodes = re.findall(r"^\(\d+\) (\w+)", get_physical_plan(sums_df), re.MULTILINE)
    assert plan_nodes.index("Filter") < plan_nodes.index("HashAggregate")


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    members = stage(spark.range(0, 20_000, 10))
    candidates_df = with_possible_match(
        spark.range(20_000), members, "id", "passes"
    ).filter("passes")
    assert candidates_df.filter("id % 10 = 0").count() == 2000
    assert candidates_df.count() < 2400


def test_with_key_totals_does_not_shuffle_hot_key_rows(spark):
    keyed_df = spark.range(0, 3000, 1, 3).withColumn(
        "key", F.when(F.col("id") % 3 > 0, F.col("id"))
    )
    totals_df = with_key_totals(
        stage(keyed_df), ["key"], size=F.count("*"), first=F.min("id")
    )
    assert_same_rows(
        totals_df, [(n, n, 1, n) if n % 3 else (n, None, 1000, 0) for n in range(3000)]
    )
    assert (
        totals_df.filter("size > 1").select(F.spark_partition_id()).distinct().count()
        == 3
    )
