"""Tests for batch analysis settings, row order and query plans not covered by SQL comparisons."""

import random
import re
from collections import Counter
from datetime import timedelta
from itertools import combinations

import pytest

from loglantern.functions.conditions import is_alert
from loglantern.functions.times import TimeRange
from loglantern.operators import dashboard
from loglantern.operators.cooldown import apply_cooldown
from loglantern.operators.episodes import correlated_alert_groups
from loglantern.operators.latency import smoothed_latency
from loglantern.operators.metrics import service_metrics
from loglantern.operators.search import search_messages
from loglantern.queries import sql
from loglantern.queries.alerting import configured_rule_alerts, error_rate_alerts
from loglantern.queries.dashboard import latency_series, volume_series
from loglantern.queries.metrics import combined_service_metrics
from loglantern.sinks.tables import METRICS
from loglantern.sinks.versioned import VersionedTable
from loglantern.sources.tables import read_table
from tests.building import time_at, table, write_tables
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    rows,
)


@pytest.mark.parametrize("series", [latency_series, volume_series])
def test_series_are_sorted_by_time_ascending(spark, sample_dir, as_if_huge, series):
    timestamps = [row[0] for row in rows(series(spark, sample_dir))]
    assert timestamps == sorted(timestamps)


def test_ranks_services_by_total_volume_within_time_range(spark):
    counts = [("a", 0, 1), ("b", 1, 5), (None, 1, 5), ("a", 2, 99)]
    metrics_df = table(
        spark,
        "aggregated_logs",
        [
            {"service": name, "window_start": time_at(minute), "events": n}
            for name, minute, n in counts
        ],
    )
    ranked_df = dashboard.service_volume(
        metrics_df, TimeRange(time_at(0), time_at(1)), busiest_first=True
    )
    assert rows(ranked_df) == [("b", 5, 1), (None, 5, 2), ("a", 1, 3)]


def test_dashboard_query_prunes_partitions_and_columns(spark, store):
    daily_records = [
        {"window_start": time_at(1440 * day), "events": day} for day in range(3)
    ]
    store.replace_history(METRICS, table(spark, "aggregated_logs", daily_records))
    series_df = dashboard.volume_series(
        store.read(METRICS), TimeRange(time_at(1440), time_at(1441))
    )
    plan = get_physical_plan(series_df)
    assert re.search(r"PartitionFilters: .*day#\d+ >= 2024-01-02", plan)
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(window_start", plan)
    assert not re.search(r"ReadSchema: .*latency_ms", plan)
    assert rows(series_df) == [(time_at(1440), None, 1)]


def test_window_metrics_use_one_shuffle_and_prune_columns(spark, sample_dir):
    plan = get_physical_plan(error_rate_alerts(spark, sample_dir))
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 1
    assert "ReadSchema: struct<event_time:timestamp,service:string,status:int>" in plan


def test_filters_do_not_reparse_payloads(spark, sample_dir):
    plan = get_physical_plan(combined_service_metrics(spark, sample_dir))
    assert "from_json" in plan
    assert not re.search(r"Condition : .*(from_json|RLIKE)", plan)


def test_window_duration_need_not_be_a_multiple_of_slide(spark):
    seconds = random.Random(1).choices(range(-300, 300), k=200)
    expected = Counter(
        start
        for second in seconds
        for start in range(-400, 400, 40)
        if 0 <= second - start < 90
    )
    logs_df = table(
        spark, "raw_logs", [{"event_time": time_at(0, second)} for second in seconds]
    )
    result_df = service_metrics(logs_df, timedelta(seconds=90), timedelta(seconds=40))
    assert_same_rows(
        result_df.select("window_start", "window_end", "events"),
        [
            (time_at(0, start), time_at(0, start + 90), n)
            for start, n in expected.items()
        ],
    )


def test_rejects_slide_longer_than_window(spark):
    with pytest.raises(ValueError, match="slide"):
        service_metrics(
            table(spark, "raw_logs", []), timedelta(minutes=1), timedelta(minutes=2)
        )


def test_invalid_enabled_rules_are_reported(spark, tmp_path, caplog):
    valid_rule = {
        "metric": "events",
        "threshold": 1.0,
        "window_minutes": 5,
        "enabled": True,
    }
    overrides = [
        {},
        {"metric": "depth"},
        {"window_minutes": 0},
        {"threshold": float("nan")},
        {"metric": None, "enabled": False},
    ]
    rules = [
        valid_rule | override | {"rule_id": rule_id}
        for rule_id, override in enumerate(overrides)
    ]
    data_dir = write_tables(tmp_path, raw_logs=[], alert_rules=rules)
    configured_rule_alerts(spark, data_dir, output=data_dir)
    assert_same_rows(
        VersionedTable(spark, f"{data_dir}/skipped_rules")
        .read()
        .select("rule_id", "problem"),
        [(1, "unknown_metric"), (2, "no_positive_window"), (3, "no_threshold")],
    )
    assert "skipped 3 enabled rules" in caplog.text


@pytest.mark.parametrize("max_walked", [0, 100, 1000])
def test_sequential_and_join_based_cooldown_match_reference(spark, max_walked):
    rng = random.Random(2)
    alerts = [
        {"id": alert_id, "service": service, "event_time": time_at(rng.randrange(200))}
        for alert_id, service in enumerate([None] * 300 + ["a"] * 40 + ["b"])
    ]
    cooldown = timedelta(minutes=7)
    last_emitted_by_service = {}
    expected = []
    for alert in sorted(alerts, key=lambda alert: (alert["event_time"], alert["id"])):
        last_emitted = last_emitted_by_service.get(alert["service"])
        if last_emitted and alert["event_time"] - last_emitted[2] < cooldown:
            last_emitted[3] += 1
        else:
            last_emitted_by_service[alert["service"]] = [*alert.values(), 0]
            expected.append(last_emitted_by_service[alert["service"]])
    result_df = apply_cooldown(table(spark, "raw_logs", alerts), cooldown, max_walked)
    assert_same_rows(result_df, map(tuple, expected))


def test_join_based_cooldown_handles_many_duplicates(spark, awkward_dir, as_if_huge):
    alerts_df = read_table(spark, awkward_dir, "raw_logs").filter(is_alert())
    result_df = apply_cooldown(alerts_df, max_walked=50)
    assert_matches_sql(result_df, awkward_dir, sql.build_statement("alert_cooldown"))


def test_alert_groups_match_brute_force(spark):
    rng = random.Random(4)
    alerts = [
        {
            "id": alert_id,
            "event_time": time_at(0, 20 * rng.randrange(400)),
            "host": rng.choice(["a", "b", "", None]),
            "request_id": rng.choice(
                [f"r{rng.randrange(80)}", f"r{alert_id}", "", None]
            ),
        }
        for alert_id in range(300)
    ]
    groups = {alert["id"]: {alert["id"]} for alert in alerts}
    for left, right in combinations(alerts, 2):
        matching_keys = {
            key
            for key in ("host", "request_id")
            if left[key] and left[key] == right[key]
        }
        within_window = abs(left["event_time"] - right["event_time"]) <= timedelta(
            seconds=60
        )
        if "request_id" in matching_keys or ("host" in matching_keys and within_window):
            merged = groups[left["id"]] | groups[right["id"]]
            groups.update(dict.fromkeys(merged, merged))
    result_df = correlated_alert_groups(table(spark, "raw_logs", alerts))
    assert_same_rows(
        result_df,
        [(alert_id, min(group), len(group), 0) for alert_id, group in groups.items()],
    )


@pytest.mark.parametrize("weight", [0.01, 0.2, 0.99])
def test_smoothing_matches_ewma_recurrence_across_many_blocks(spark, any_size, weight):
    rng = random.Random(6)
    latencies = [rng.uniform(1, 500) for _ in range(3000)]
    latencies[500] = 1e200
    smoothed, expected = latencies[0], []
    for row_id, latency in enumerate(latencies, start=1):
        smoothed = weight * latency + (1 - weight) * smoothed
        expected.append((row_id, smoothed))
    series = [
        {"window_start": time_at(n // 7), "latency_ms": ms}
        for n, ms in enumerate(latencies)
    ]
    result_df = smoothed_latency(table(spark, "aggregated_logs", series), weight)
    assert_same_rows(result_df.select("id", "smoothed_ms"), expected)


@pytest.mark.parametrize(
    ("term", "ids"),
    [("a.c", [2]), ("\\E(", [3]), ("É", [5]), ("%", []), ("\U0001f600B", [6])],
)
def test_search_term_is_matched_literally(spark, term, ids):
    messages = ["abc", "x" * 50_000 + "\nA.C", "\\e(", "é", "É", "\U0001f600b", None]
    logs_df = table(
        spark, "raw_logs", [{"event_time": time_at(), "msg": text} for text in messages]
    )
    assert [row[0] for row in rows(search_messages(logs_df, term))] == ids
