"""Tests that models outperform their baselines on held-out data without target leakage."""

import math
import random
from collections import Counter
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from loglantern.functions.times import instant
from loglantern.models.anomalies import score_minutes
from loglantern.models.expected_latency import LatencyModel
from loglantern.models.forecast import traffic_forecast
from loglantern.models.hosts import cluster_hosts
from loglantern.models.incidents import score_windows
from loglantern.models.templates import assign_templates
from loglantern.queries import examples, learning
from loglantern.sources.tables import read_table
from tests.building import time_at, table
from tests.comparing import run_sql, assert_same_rows, collect_records, rows

LABELLED_WINDOWS_SQL = """
SELECT service, window_start, events,
       EXISTS (FROM reported_incidents i
               WHERE i.service = w.service AND started_at <= window_start + INTERVAL 5 MINUTE
                 AND coalesce(ended_at, 'infinity') > window_start + INTERVAL 5 MINUTE),
       errors / events
FROM ten_minute_windows w
WHERE service IS NOT NULL AND window_start >= '2025-03-09'
"""

FORECAST_HOURS_SQL = """
WITH hours AS (
    SELECT service, avg(events) AS baseline,
           TIMESTAMP '2025-03-10' + to_hours(unnest(range(24))) AS hour_start
    FROM stored_metrics JOIN service_catalog USING (service)
    WHERE window_start < '2025-03-10'
    GROUP BY service
)
SELECT service, hour_start, baseline,
       (SELECT avg(events) FROM stored_metrics m
        WHERE m.service = h.service AND date_trunc('hour', window_start) = hour_start)
FROM hours h
"""

HELD_OUT_LATENCIES_SQL = """
WITH timed AS (
    SELECT *, CASE WHEN event_time < '2025-03-09' THEN ln(1 + latency_ms) END AS learned
    FROM stored_logs
    WHERE latency_ms >= 0
)
SELECT id, service, latency_ms,
       coalesce(avg(learned) OVER (PARTITION BY service), avg(learned) OVER ())
FROM timed
QUALIFY learned IS NULL
"""

HOST_FEATURES_SQL = """
SELECT host, count(*) FILTER (status >= 500) / count(*), avg(ln(1 + latency_ms))
FROM stored_logs
WHERE host <> '' AND latency_ms >= 0
GROUP BY host
HAVING count(*) >= 10
"""


def area_under_curve(windows: list[tuple]) -> float:
    labels = np.array([window[3] for window in windows])
    ranks = pd.Series([window[4] for window in windows]).rank().to_numpy()
    return (ranks[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def assert_same_rows_except_last_column(
    actual: list[tuple], expected: list[tuple]
) -> None:
    assert actual
    assert_same_rows(
        [row[:-1] for row in actual], [row[: len(actual[0]) - 1] for row in expected]
    )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (examples.incident_window_model, LABELLED_WINDOWS_SQL),
        (examples.traffic_forecast, FORECAST_HOURS_SQL),
        (examples.expected_latency_model, HELD_OUT_LATENCIES_SQL),
        (learning.host_behaviour_clusters, HOST_FEATURES_SQL),
    ],
    ids=["incidents", "forecast", "latency", "hosts"],
)
def test_edge_case_rows_get_finite_non_negative_predictions(
    spark, awkward_dir, as_if_huge, query, statement
):
    results = rows(query(spark, awkward_dir))
    assert_same_rows_except_last_column(results, run_sql(awkward_dir, statement))
    assert all(0 <= row[-1] < math.inf for row in results)


def test_incident_model_auc_exceeds_error_rate_baseline(spark, large_dir):
    results = rows(examples.incident_window_model(spark, large_dir))
    error_rate_baseline = run_sql(large_dir, LABELLED_WINDOWS_SQL)
    assert_same_rows_except_last_column(results, error_rate_baseline)
    assert all(0 <= row[-1] <= 1 for row in results)
    assert area_under_curve(results) > max(area_under_curve(error_rate_baseline), 0.9)


def test_incident_model_is_robust_to_unclosed_incident(spark, sample_dir):
    logs_df = read_table(spark, sample_dir, "raw_logs")
    unclosed_incident = {"incident_id": 0, "service": "finder", "started_at": time_at()}
    incidents_df = read_table(spark, sample_dir, "incident_labels").union(
        table(spark, "incident_labels", [unclosed_incident])
    )
    results = rows(score_windows(logs_df, incidents_df, examples.LEARN_BEFORE))
    assert area_under_curve(results) > area_under_curve(
        run_sql(sample_dir, LABELLED_WINDOWS_SQL)
    )


def test_incident_scores_ignore_held_out_labels(spark, sample_dir):
    logs_df = read_table(spark, sample_dir, "raw_logs")
    incidents_df = read_table(spark, sample_dir, "incident_labels")
    train_incidents_df = incidents_df.where(
        F.col("started_at") < instant(examples.LEARN_BEFORE)
    )
    full_scores_df, train_only_scores_df = (
        score_windows(logs_df, labels_df, examples.LEARN_BEFORE).drop("labelled")
        for labels_df in (incidents_df, train_incidents_df)
    )
    assert_same_rows(full_scores_df, rows(train_only_scores_df))


def test_forecast_outperforms_mean_baseline(spark, large_dir):
    results = rows(examples.traffic_forecast(spark, large_dir))
    assert_same_rows_except_last_column(results, run_sql(large_dir, FORECAST_HOURS_SQL))
    baseline, actual, forecast = np.array(
        [row[2:] for row in results if row[3] is not None]
    ).T
    assert abs(forecast - actual).sum() < 0.5 * abs(baseline - actual).sum()


def test_forecast_ignores_data_from_target_day(spark, sample_dir):
    metrics_df = read_table(spark, sample_dir, "aggregated_logs")
    catalog_df = read_table(spark, sample_dir, "service_catalog")
    train_metrics_df = metrics_df.where(
        F.col("window_start") < instant(examples.LEARN_BEFORE)
    )
    full_forecast_df, train_only_forecast_df = (
        traffic_forecast(input_df, catalog_df, date(2025, 3, 9)).drop("actual_events")
        for input_df in (metrics_df, train_metrics_df)
    )
    assert_same_rows(full_forecast_df, rows(train_only_forecast_df))


def test_latency_model_outperforms_service_mean_baseline(spark, sample_dir):
    results = sorted(rows(examples.expected_latency_model(spark, sample_dir)))
    baseline = sorted(run_sql(sample_dir, HELD_OUT_LATENCIES_SQL))
    assert_same_rows_except_last_column(results, baseline)
    actual, predicted = np.log1p([row[2:] for row in results]).T
    assert (
        abs(predicted - actual).sum()
        < 0.75 * abs([row[3] for row in baseline] - actual).sum()
    )


def test_latency_model_predicts_unseen_routes_from_path_structure(spark):
    route_latencies = [("/api/export/12?part=1", 3000), ("/api/notes", 30)] * 50
    train_logs = [
        {"event_time": time_at(), "path": path, "latency_ms": ms}
        for path, ms in route_latencies
    ]
    model = LatencyModel.fit(table(spark, "raw_logs", train_logs))
    unseen_logs = [
        {"event_time": time_at(), "path": path}
        for path in ("/new/dump/7?x", "/new/list", None)
    ]
    predictions_df = model.predict(table(spark, "raw_logs", unseen_logs)).select(
        "id", "expected_ms"
    )
    assert dict(rows(predictions_df)) == pytest.approx(
        {1: 3000, 2: 30, 3: 300}, rel=0.15
    )


@pytest.mark.parametrize("folder", ["sample_dir", "large_dir"])
def test_host_clusters_explain_most_of_the_variance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    results = rows(learning.host_behaviour_clusters(spark, data_dir))
    assert_same_rows_except_last_column(results, run_sql(data_dir, HOST_FEATURES_SQL))
    features = pd.DataFrame([row[1:3] for row in results])
    clusters = [row[3] for row in results]
    scaled = (features - features.mean()) / features.std()
    residuals = scaled - scaled.groupby(np.array(clusters)).transform("mean")
    assert set(clusters) == {0, 1, 2, 3}
    assert (residuals**2).to_numpy().sum() <= 0.45 * (scaled**2).to_numpy().sum()


@pytest.mark.parametrize(
    ("statuses", "clusters"),
    [([200, 200, 200], [0, 0, 0]), ([500, 200, 500], [1, 0, 1])],
)
def test_identical_hosts_share_a_cluster_and_cluster_zero_is_healthiest(
    spark, statuses, clusters
):
    logs = [
        {"host": f"h{n}", "status": status, "latency_ms": 9}
        for n, status in enumerate(statuses)
    ]
    results = sorted(rows(cluster_hosts(table(spark, "raw_logs", logs * 10))))
    assert [row[-1] for row in results] == clusters


def test_injected_anomalies_are_flagged_with_correct_main_signal(spark, any_size):
    rng = random.Random(9)
    metric_rows = []
    for step in range(4 * 144):
        events = int(
            300 * math.exp(math.sin(2 * math.pi * step / 144) + rng.gauss(0, 0.05))
        )
        metric_rows.append(
            {
                "id": step,
                "window_start": time_at(10 * step),
                "events": events,
                "errors": sum(rng.random() < 0.02 for _ in range(events)),
                "latency_ms": rng.choice([None, *[rng.gauss(100, 5)] * 9]),
            }
        )
    # Step 108 is the daily low; 700 events would be normal at the daily peak.
    metric_rows[108] |= {"events": 700, "errors": 14}
    metric_rows[200] |= {"errors": metric_rows[200]["events"] // 3}
    metric_rows[400] |= {"latency_ms": 400.0}
    scored = collect_records(
        score_minutes(table(spark, "aggregated_logs", metric_rows))
    )
    flagged = {row["id"]: row["main_signal"] for row in scored if row["anomalous"]}
    assert flagged == {108: "traffic", 200: "errors", 400: "latency"}


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_every_metric_row_gets_a_finite_anomaly_score(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    scores = rows(learning.metric_anomaly_model(spark, data_dir).select("id", "score"))
    assert_same_rows_except_last_column(
        scores, run_sql(data_dir, "SELECT id FROM aggregated_logs")
    )
    assert all(0 <= score < math.inf for _, score in scores)


def test_recovers_templates_from_generated_messages(spark, any_size):
    rng = random.Random(10)

    def choose_word() -> str:
        return rng.choice(["notes", "quotes", "slots", "drafts", "größe", "offers"])

    def make_stack_trace() -> str:
        depth = rng.randrange(1, 40)
        return "crashed" + "".join(
            f"\r\n\tat shop.{choose_word()}.run({line})" for line in range(depth)
        )

    message_factories = {
        "moved <*> to <*> in <*> ms": lambda: f"moved {choose_word()} to {choose_word()} in 12 ms",
        "cache hit for <*>": lambda: f"cache hit for {rng.choice(['7aaf83ff', 'deadbeef'])}\n",
        "cache miss for <*>": lambda: f"cache miss for {rng.randrange(10**6)}",
        "crashed\n\tat shop.<*>.run(<*>)": make_stack_trace,
        "crashed\n\tat shop.<*>.run(<*>)\ncaused by disk": lambda: make_stack_trace()
        + "\ncaused by disk",
        "": lambda: rng.choice([None, "", "\n"]),
        **{
            text: lambda text=text: text
            for text in ("done", "ok", "ready", "stopped", "idle")
        },
    }
    expected_templates = list(message_factories) * 100
    logs_df = table(
        spark,
        "raw_logs",
        [{"msg": message_factories[template]()} for template in expected_templates],
    )
    assert_same_rows(
        assign_templates(logs_df).select("id", "template"),
        enumerate(expected_templates, start=1),
    )


def test_template_mining_iterates_until_convergence(spark):
    # Each iteration adds one wildcard to each message, so the first message needs eight.
    words = "north south east west up down left right".split()
    messages = [
        " ".join([*["1"] * num_wildcards, *words[num_wildcards:], "reached"])
        for num_wildcards in range(9)
    ]
    logs_df = table(spark, "raw_logs", [{"msg": message} for message in messages])
    assert rows(assign_templates(logs_df).select("template").distinct()) == [
        ("<*> " * 8 + "reached",)
    ]


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_every_log_is_assigned_a_template_from_a_small_catalog(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assignments = rows(
        learning.message_template_mining(spark, data_dir).select("id", "template")
    )
    assert_same_rows_except_last_column(
        assignments, run_sql(data_dir, "SELECT id FROM raw_logs")
    )
    template_counts = Counter(template for _, template in assignments)
    assert 5 < len(template_counts) < 80
    catalog_df = learning.message_template_catalog(spark, data_dir)
    assert_same_rows(catalog_df.select("template", "logs"), template_counts.items())
