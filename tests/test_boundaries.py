"""Boundary tests for ties, nulls and exact thresholds, with hand-computed expected rows."""

from datetime import date

import pytest

from loglantern.functions.times import TimeRange
from loglantern.queries import alerting, dashboard, intake, investigation, metrics
from tests.building import time_at, make_payload, write_tables
from tests.comparing import assert_same_rows

MICROSECOND = 0.000001
MINUTES_PER_DAY = 24 * 60


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a query on the given tables, assigning row IDs from 1."""

    def run_query(query, *query_args, **tables):
        tables_with_ids = {
            name: [
                {"id": n, "incident_id": n} | row for n, row in enumerate(rows, start=1)
            ]
            for name, rows in tables.items()
        }
        return query(spark, write_tables(tmp_path, **tables_with_ids), *query_args)

    return run_query


def log(event_time, service="web", **fields) -> dict:
    return {"event_time": event_time, "service": service} | fields


def make_minute_metric(minute, events=1, errors=0, service="web", **fields) -> dict:
    return dict(
        window_start=time_at(minute),
        service=service,
        events=events,
        errors=errors,
        **fields
    )


def make_topic_record(broker_time, event_time, **fields) -> dict:
    return {"broker_time": broker_time, "value": make_payload(event_time, **fields)}


def make_incident(start, end, service="web") -> dict:
    return {"service": service, "started_at": start, "ended_at": end}


def test_clock_skew_requires_five_logs_and_majority_offset_of_thirty_seconds(run):
    skews_by_host = {
        "ahead": [30, 30, 30, 0, 0],
        "almost": [30, 30, 30 - MICROSECOND, 0, 0],
        "half": [-30, -30, -30, 0, 0, 0],
        "behind": [-30] * 5,
        "few": [99] * 4,
        "": [99] * 5,
        None: [99] * 5,
    }
    records = [
        make_topic_record(time_at(0), time_at(0, skew), host=host)
        for host in skews_by_host
        for skew in skews_by_host[host]
    ]
    assert_same_rows(
        run(intake.host_clock_skew, log_topic=records),
        [
            ("ahead", 5, 3, 0, 30.0, "ahead"),
            ("almost", 5, 2, 0, 30.0, "in_step"),
            ("half", 6, 0, 3, 0.0, "in_step"),
            ("behind", 5, 0, 5, -30.0, "behind"),
            ("few", 4, 4, 0, 99.0, "unknown"),
        ],
    )


def test_log_is_late_once_watermark_reaches_its_window_end(run):
    records = [
        make_topic_record(time_at(20), time_at(6)),
        # Same broker time as the record above, so no watermark applies yet.
        make_topic_record(time_at(20), time_at(-99), status=500),
        # These windows end 5, 0 and -1 minutes before the max event time so far (minute 6).
        make_topic_record(time_at(21), time_at(0, 59), status=500),
        make_topic_record(time_at(21), time_at(5), status=499),
        make_topic_record(time_at(21), time_at(6), service=None),
    ]
    late_counts = {0: (2, 1), 2: (1, 1), 5: (1, 1), 10: (0, 0), 30: (0, 0)}
    assert_same_rows(
        run(intake.late_record_audit, log_topic=records),
        [("web", grace, 4, *late_counts[grace]) for grace in late_counts]
        + [(None, grace, 1, 0, 0) for grace in late_counts],
    )


def test_backtest_fires_above_threshold_and_does_not_match_adjacent_intervals(run):
    # Error rates: 25% in the first window, 100% in the second, and 100% for the null service.
    logs = [log(time_at(0), status=status) for status in (500, 499, 200, None)]
    logs += [log(time_at(10), status=500), log(time_at(0), None, status=500)]
    incidents = [
        make_incident(time_at(5), None),
        make_incident(time_at(-5), time_at(0)),
        make_incident(time_at(20), time_at(30)),
    ]
    incidents += [
        make_incident(time_at(0), time_at(0)),
        make_incident(time_at(0), None, None),
        make_incident(None, time_at(9)),
    ]
    assert_same_rows(
        run(alerting.error_rule_backtest, raw_logs=logs, incident_labels=incidents),
        [(percent, 3, 2, 3, 1, 300.0) for percent in (1, 5, 10)]
        + [(percent, 2, 1, 3, 1, 900.0) for percent in (25, 50)],
    )


def test_incident_interval_includes_start_and_excludes_end(run):
    logs = [
        log(time_at(0, -MICROSECOND), status=500, user_id="before"),
        log(time_at(0), status=500, user_id="ann"),
        log(time_at(1), latency_ms=2001, user_id="Ann"),
        log(time_at(1), latency_ms=2000, status=499, user_id="content"),
        log(time_at(2), status=503, user_id=""),
        log(time_at(5), status=500, user_id="ann", latency_ms=1),
        log(time_at(1), None, status=500),
    ]
    incidents = [
        make_incident(time_at(0), time_at(5)),
        make_incident(time_at(0), None),
        make_incident(time_at(1), time_at(1)),
    ]
    assert_same_rows(
        run(
            investigation.incident_impact,
            raw_logs=logs,
            incident_labels=[*incidents, make_incident(time_at(0), None, None)],
        ),
        [
            (1, "web", 4, 2, 1, 2, 2000.5),
            (2, "web", 5, 3, 1, 2, 1334.0),
            (3, "web", 0, 0, 0, 0, None),
            (4, None, 0, 0, 0, 0, None),
        ],
    )


def test_anomaly_requires_over_three_stddevs_and_ten_points_in_trailing_hour(run):
    def make_series(service, baseline, last_minute, last_counts):
        history = [
            make_minute_metric(n, events, service=service)
            for n, events in enumerate(baseline)
        ]
        return history + [
            make_minute_metric(last_minute, events, service=service)
            for events in last_counts
        ]

    # The mean is 10 and the sample standard deviation is sqrt(36 / 9).
    baseline_counts = [7, 7, 13, 13] + [10] * 6
    metric_rows = make_series(None, baseline_counts, 60, [9, 8]) + make_series(
        "low", baseline_counts, 60, [3]
    )
    metric_rows += make_series("exactly", baseline_counts, 60, [16]) + make_series(
        "too_old", baseline_counts, 61, [99]
    )
    metric_rows += make_series("flat", [10] * 10, 60, [99])
    assert_same_rows(
        run(metrics.volume_anomalies, aggregated_logs=metric_rows),
        [
            (None, time_at(60), 17, 10, 10.0, 2.0, 3.5),
            ("low", time_at(60), 3, 10, 10.0, 2.0, -3.5),
        ],
    )


def test_gap_fill_forward_fills_last_written_latency_within_each_day(run):
    metric_rows = [
        make_minute_metric(0),
        make_minute_metric(1, 2, 1, latency_ms=9.0),
        make_minute_metric(1, latency_ms=5.0),
        make_minute_metric(1),
    ]
    metric_rows += [
        make_minute_metric(3),
        make_minute_metric(MINUTES_PER_DAY),
        make_minute_metric(2, service=None),
    ]
    assert_same_rows(
        run(metrics.metrics_gap_fill, aggregated_logs=metric_rows),
        [
            ("web", time_at(0), False, 1, 0, None),
            ("web", time_at(1), False, 4, 1, 5.0),
            ("web", time_at(2), True, 0, 0, 5.0),
            ("web", time_at(3), False, 1, 0, 5.0),
            ("web", time_at(MINUTES_PER_DAY), False, 1, 0, None),
            (None, time_at(2), False, 1, 0, None),
        ],
    )


def test_burn_rate_is_daily_and_null_without_events_or_budget(run):
    budgets = {"web": 0.1, "zero": 0.0, "none": None, "nan": float("nan")}
    catalog = [
        {"service": name, "team": "a", "error_budget": budget}
        for name, budget in budgets.items()
    ]
    metric_rows = [
        make_minute_metric(0, 10, 2, name)
        for name in (*budgets, "web", "unlisted", None)
    ]
    metric_rows += [
        make_minute_metric(MINUTES_PER_DAY, 0, 0),
        make_minute_metric(2 * MINUTES_PER_DAY, 60, 0),
    ]
    assert_same_rows(
        run(
            metrics.error_budget_burn,
            aggregated_logs=metric_rows,
            service_catalog=catalog,
        ),
        [
            ("web", date(2024, 1, 1), "a", 20, 4, 2.0, 2.0),
            ("web", date(2024, 1, 2), "a", 0, 0, None, 2.0),
            ("web", date(2024, 1, 3), "a", 60, 0, 0.0, 0.5),
            *(
                (name, date(2024, 1, 1), "a", 10, 2, None, None)
                for name in ("zero", "none", "nan")
            ),
        ],
    )


def test_peak_window_excludes_start_and_ties_resolve_to_earliest(run):
    seconds_by_ip = {
        "apart": [0, 60],
        "within": [0, 60 - MICROSECOND],
        "tied": [0, 0, 90, 90],
    }
    seconds_by_ip |= {"": [0], None: [0]}
    logs = [
        log(time_at(0, second), ip=ip)
        for ip in seconds_by_ip
        for second in seconds_by_ip[ip]
    ]
    assert_same_rows(
        run(investigation.client_rate_peaks, raw_logs=logs),
        [
            ("apart", 2, 1, time_at(0)),
            ("within", 2, 2, time_at(0, 60 - MICROSECOND)),
            ("tied", 4, 2, time_at(0)),
        ],
    )


def test_selects_latest_window_in_range_and_breaks_ties_by_most_errors(run):
    metric_rows = [
        make_minute_metric(5, 9, 3),
        make_minute_metric(5, 9, 2),
        make_minute_metric(4, 9, 9),
        make_minute_metric(6, 9, 9),
    ]
    metric_rows += [
        make_minute_metric(0, 9, 7, "Web"),
        make_minute_metric(1, 9, 0, "Web"),
        make_minute_metric(0, 9, 1, None),
    ]
    metric_rows += [make_minute_metric(-1, service="gone")]
    assert_same_rows(
        run(
            dashboard.latest_service_errors,
            TimeRange(time_at(0), time_at(5)),
            aggregated_logs=metric_rows,
        ),
        [
            ("Web", 0, time_at(1), 1),
            ("web", 3, time_at(5), 2),
            (None, 1, time_at(0), 3),
        ],
    )


def test_time_range_filters_logs_by_event_time_and_metrics_by_window_start(run):
    records = [
        make_topic_record(time_at(9), time_at(0, 29), level="too early"),
        make_topic_record(time_at(9), time_at(0, 30), level="INFO"),
        make_topic_record(
            time_at(9), time_at(1, 59), level="too late", status=500, latencyMs=4
        ),
    ]
    documents = [{"timestamp": time_at(1).isoformat(), "service": "web"}]
    time_range = TimeRange(time_at(0, 30), time_at(1))
    assert_same_rows(
        run(
            dashboard.dashboard_refresh,
            None,
            time_range,
            log_topic=records,
            log_documents=documents,
        ),
        [
            ("levels", "INFO", None, 1.0),
            ("levels", None, None, 1.0),
            ("service_volume", "web", None, 2.0),
            ("service_errors", "web", None, 1.0),
            ("latency_series", "web", time_at(1), 4.0),
            ("volume_series", "web", time_at(1), 2.0),
            ("latest_errors", "web", time_at(1), 1.0),
        ],
    )
