"""Tests for the additional streaming jobs across micro-batches, restarts and replays."""

import random
import re
from datetime import timedelta
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from loglantern.queries import sql
from loglantern.queries.common import Workspace
from loglantern.queries.streams import (
    stream_alert_notifications,
    stream_drop_redeliveries,
    stream_metrics_upsert,
    stream_rate_limited_metrics,
)
from loglantern.sources.live import PayloadFolder
from loglantern.sources.tables import read_table, table_path
from loglantern.streaming import alerts, sessions
from loglantern.streaming.context import AlertContextSink
from loglantern.streaming.control import supervise_queries
from loglantern.streaming.notifications import ThrottledNotificationSink
from loglantern.streaming.silences import HostSilenceSink
from loglantern.streaming.upsert import MetricsUpsertSink
from tests.building import (
    FakeTopic,
    time_at,
    delete_last_commits,
    make_payload,
    table,
    write_lines,
)
from tests.comparing import run_sql, assert_same_rows, rows


def test_metrics_upsert_emits_open_window_and_updates_it_with_late_data(
    spark, topic, streams, tmp_path
):
    sink = MetricsUpsertSink(spark, str(tmp_path / "table"))

    def run_batch(*payloads):
        topic.deliver(*payloads)
        supervise_queries(sink.start(topic.source.stream(spark), streams))
        return sorted(rows(sink.read().select("window_start", "events", "latency_ms")))

    assert run_batch(
        make_payload(time_at(0), latencyMs=10), make_payload(time_at(0))
    ) == [(time_at(0), 2, 10.0)]
    assert run_batch(make_payload(time_at(600)))[1] == (time_at(600), 1, None)
    assert run_batch(make_payload(time_at(0), latencyMs=30))[0] == (time_at(0), 3, 20.0)


def test_host_silence_opens_closes_and_is_retracted_by_late_data(
    spark, topic, streams, tmp_path
):
    sink = HostSilenceSink(spark, str(tmp_path / "table"))

    def run_batch(**minute_by_host):
        topic.deliver(
            *(
                make_payload(time_at(minute), host=host)
                for host, minute in minute_by_host.items()
            )
        )
        supervise_queries(sink.start(topic.source.stream(spark), streams))
        return rows(sink.read())

    assert run_batch(a=0, b=10) == []
    assert run_batch(b=11) == [("a", time_at(0), None)]
    assert run_batch(a=20) == [("a", time_at(0), time_at(20))]
    assert run_batch(a=10) == []


def test_notification_cooldown_persists_across_restarts_and_replays(
    spark, streams, tmp_path
):
    sink = ThrottledNotificationSink(spark, str(tmp_path / "table"))
    for minutes in ([0, 0, 4], [9, -30], [10, 19, 25]):
        input_dir = write_lines(
            tmp_path / "inbox", [make_payload(time_at(m), status=500) for m in minutes]
        )
        supervise_queries(sink.start(PayloadFolder(input_dir).stream(spark), streams))
        delete_last_commits(streams.checkpoint_root)
    assert_same_rows(
        sink.read().select("event_time"),
        [(time_at(0),), (time_at(10),), (time_at(25),)],
    )


def test_future_timestamp_does_not_mute_service_and_all_alerts_are_counted(
    spark, tmp_path
):
    fake_topic = FakeTopic(Path(table_path(str(tmp_path), "log_topic")))
    future_time = time_at(3_000_000)
    for arrival, event_times in (
        (time_at(0), [future_time]),
        (time_at(60), [time_at(-5), time_at(9), time_at(60), time_at(60)]),
    ):
        fake_topic.deliver(
            *(make_payload(time, status=500) for time in event_times), arrival=arrival
        )
        sent_df = stream_alert_notifications(spark, str(tmp_path), output=str(tmp_path))
    assert_same_rows(sent_df.select("event_time"), [(future_time,), (time_at(60),)])
    counts_df = ThrottledNotificationSink(
        spark, str(tmp_path / "notifications")
    ).tally()
    assert rows(counts_df.select("service", "notified", "suppressed", "late")) == [
        ("web", 2, 2, 1)
    ]


def test_host_silence_sink_rewrites_only_affected_day_partitions(spark, tmp_path):
    sink = HostSilenceSink(spark, str(tmp_path / "table"))
    day_minutes = 24 * 60

    def add_batch_and_list_files(batch_id: int, *minutes: int) -> set[str]:
        logs_df = table(
            spark,
            "raw_logs",
            [{"host": "a", "event_time": time_at(m)} for m in minutes],
        )
        sink.add_batch(logs_df, batch_id)
        return set(sink.pauses.read().inputFiles())

    def get_partition_days(files: set[str]) -> set[int]:
        return {int(re.search(r"end_day=(\d+)", path)[1]) for path in files}

    files_before = add_batch_and_list_files(
        0, 0, 30, day_minutes, day_minutes + 30, 2 * day_minutes
    )
    first_day = min(get_partition_days(files_before))
    files_after = add_batch_and_list_files(1, 15, 2 * day_minutes + 5)
    assert get_partition_days(files_before & files_after) == {
        first_day + 1,
        first_day + 2,
    }
    boundaries = [0, 15, 30, day_minutes, day_minutes + 30, 2 * day_minutes]
    assert_same_rows(
        sink.read(),
        [("a", time_at(start), time_at(end)) for start, end in pairwise(boundaries)],
    )


def test_hot_request_without_offsets_is_split_across_tasks(
    spark, as_if_huge, streams, tmp_path
):
    error_payloads = [make_payload(time_at(0), requestId="r", status=500)] * 400
    input_dir = write_lines(
        tmp_path / "inbox",
        [*error_payloads, make_payload(time_at(0), requestId="r", service="db")],
    )
    sink = AlertContextSink(spark, str(tmp_path / "table"))
    supervise_queries(sink.start(PayloadFolder(input_dir).stream(spark), streams))
    rows_per_task = [
        size for _, size in rows(sink.read().groupBy(F.input_file_name()).count())
    ]
    assert sum(rows_per_task) == 400 and max(rows_per_task) < 300


def test_alert_context_is_not_duplicated_after_failure_between_writes(
    spark, topic, streams, tmp_path, monkeypatch
):
    def fail_write(*_):
        raise OSError("made to fail")

    error_payload = make_payload(time_at(0), requestId="r", status=500)
    topic.deliver(error_payload, make_payload(time_at(1), requestId="r", service="db"))
    sink = AlertContextSink(spark, str(tmp_path / "table"))
    with monkeypatch.context() as patched, pytest.raises(
        Exception, match="made to fail"
    ):
        patched.setattr(sink.seen, "append", fail_write)
        supervise_queries(sink.start(topic.source.stream(spark), streams))
    topic.deliver(make_payload(time_at(-1), requestId="r", service="auth"))
    supervise_queries(sink.start(topic.source.stream(spark), streams))
    assert_same_rows(
        sink.read().select("record_offset", "context_offset"), [(0, 1), (0, 2)]
    )


def test_open_session_resumes_after_restart(spark, topic, store, streams):
    def run_batch(*payloads):
        topic.deliver(*payloads)
        supervise_queries(
            sessions.start_session_summaries(topic.source.stream(spark), store, streams)
        )
        return rows(
            sessions.SESSION_SUMMARIES.own_columns(
                store.read(sessions.SESSION_SUMMARIES)
            )
        )

    assert run_batch(make_payload(time_at(0), sessionId="s", status=500)) == []
    assert (
        run_batch(
            make_payload(time_at(30), sessionId="s", latencyMs=7),
            make_payload(time_at(64), sessionId="t"),
        )
        == []
    )
    assert run_batch(make_payload(time_at(65), sessionId="t")) == [
        ("s", time_at(0), time_at(30), 2, 1, 7)
    ]
    assert all(spark.conf.get(key, None) is None for key in sessions.STATE_SETTINGS)


def test_open_error_rate_windows_resume_after_restart(spark, topic, store, streams):
    for payloads in (
        [make_payload(time_at(0), status=500)],
        [make_payload(time_at(5))] * 19,
        [make_payload(time_at(15))],
    ):
        topic.deliver(*payloads)
        supervise_queries(
            alerts.start_error_rate_alerts(topic.source.stream(spark), store, streams)
        )
    alerts_df = store.read(alerts.ERROR_RATE_ALERTS).select("window_end", "events")
    assert_same_rows(alerts_df, [(time_at(minute), 1) for minute in range(1, 6)])


def test_critical_alerts_are_not_duplicated_on_replay(spark, topic, store, streams):
    catalog_df = table(
        spark, "service_catalog", [{"service": "web", "team": "a", "critical": True}]
    )
    for latency in (2001, 2002):
        topic.deliver(
            make_payload(time_at(0), latencyMs=latency),
            make_payload(time_at(0), latencyMs=2000),
        )
        payloads_df = topic.source.stream(spark)
        supervise_queries(
            alerts.start_critical_latency_alerts(
                payloads_df, catalog_df, store, streams
            )
        )
        delete_last_commits(streams.checkpoint_root)
    alerts_df = store.read(alerts.CRITICAL_LATENCY_ALERTS).select("team", "latency_ms")
    assert_same_rows(alerts_df, [("a", 2001), ("a", 2002)])


@pytest.mark.parametrize(
    ("job", "cap", "counted", "per_delivery"),
    [
        (stream_metrics_upsert, None, "sum(events)", 3),
        (stream_drop_redeliveries, None, "count(*) - 1", 1),
    ],
)
def test_job_resumes_as_new_topic_files_arrive(
    spark, tmp_path, job, cap, counted, per_delivery
):
    fake_topic = FakeTopic(Path(table_path(str(tmp_path), "log_topic")))
    for num_files in range(1, 5):
        fake_topic.deliver(
            make_payload(time_at(0)),
            make_payload(time_at(num_files)),
            make_payload(time_at(num_files)),
        )
        result_df = job(
            spark, str(tmp_path), str(tmp_path / "output"), max_records_per_batch=cap
        )
        assert rows(result_df.selectExpr(counted)) == [(num_files * per_delivery,)]


def test_rate_limited_job_cannot_resume_from_original_files(
    spark, awkward_dir, tmp_path
):
    workspace = Workspace(spark, str(tmp_path), "test")
    workspace.replay(awkward_dir)
    with pytest.raises(ValueError, match="cannot resume"):
        workspace.topic(awkward_dir)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_rate_limited_metrics_count_all_logs_within_watermark(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected_bounds = run_sql(
        data_dir,
        """
        WITH clocked AS (
            SELECT *, date_trunc('minute', event_time) AS minute,
                   minute + INTERVAL 6 MINUTE > max(event_time) OVER (ORDER BY broker_time) AS safe
            FROM live_logs
        )
        SELECT minute, service, count(*) FILTER (safe), count(*),
               count(*) FILTER (safe AND status >= 500), count(*) FILTER (status >= 500),
               avg(latency_ms)
        FROM clocked
        WHERE minute + INTERVAL 6 MINUTE <= (SELECT max(event_time) FROM clocked)
        GROUP BY ALL
        """,
    )
    output_rows = rows(stream_rate_limited_metrics(spark, data_dir))
    assert all(end - start == timedelta(minutes=1) for start, end, *_ in output_rows)
    actual = {(start, service): metrics for start, _, service, *metrics in output_rows}
    assert len(actual) == len(output_rows)
    for (
        minute,
        service,
        on_time_logs,
        total_logs,
        on_time_errors,
        total_errors,
        avg_latency,
    ) in expected_bounds:
        actual_logs, actual_errors, actual_latency = actual.pop(
            (minute, service), (0, 0, None)
        )
        assert on_time_logs <= actual_logs <= total_logs
        assert on_time_errors <= actual_errors <= total_errors
        assert on_time_logs < total_logs or actual_latency == pytest.approx(avg_latency)
    assert not actual
