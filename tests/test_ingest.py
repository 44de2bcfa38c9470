"""Tests for decoding, cleaning, normalizing and encoding records."""

import json
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loglantern.functions.text import snake_case
from loglantern.functions.wire import parse_integer, parse_timestamp
from loglantern.operators import ingest, intake
from loglantern.operators.alerts import request_alerts
from loglantern.operators.duplicates import fingerprint
from loglantern.operators.metrics import service_metrics
from loglantern.queries.intake import publish_logs, quarantine_rejected_records
from loglantern.schemas import INT, LOG, TOPIC_RECORD, WIRE_RECORD
from loglantern.session import session_settings
from loglantern.sinks.versioned import VersionedTable
from loglantern.sources.tables import read_table
from tests.building import time_at, make_df, make_payload
from tests.comparing import assert_same_rows, collect_records, rows


def test_payload_batch_produces_expected_metrics_and_alerts(spark):
    error_payload = make_payload(
        time_at(0, 10.123), level="ERROR", status=500, latencyMs=200
    )
    # The last four payloads are synthetic and intentionally malformed.
    values = [
        make_payload(time_at(0), status=200, latencyMs=100, extra=1),
        error_payload,
        error_payload,
        make_payload(time_at(0, 20), status=499, latencyMs=2000),
        make_payload(
            time_at(),
            timestamp="2024-01-01T10:00:59.999999999Z",
            status=200,
            latencyMs=2001,
        ),
        make_payload(time_at(1), level="ERROR", status=404),
        make_payload(
            time_at(), timestamp="2024-01-01 10:01:30", service="auth", latencyMs=3000
        ),
        make_payload(
            time_at(), timestamp="2024-01-01T12:01:40+02:00", service="auth", status=503
        ),
        make_payload(time_at(1, 50), service=None, status=200, latencyMs=10),
        make_payload(time_at(1, 55), service="auth", status="500", latencyMs=1000),
        make_payload(time_at(), timestamp="2024-02-30T10:00:00Z", status=500),
        "{}",
        "not json",
        None,
    ]
    binary_records = [{"value": value and value.encode()} for value in values]
    logs_df = ingest.logs_from_payloads(make_df(spark, binary_records, "value binary"))

    assert logs_df.schema.simpleString() == LOG.simpleString()
    assert_same_rows(
        service_metrics(logs_df),
        [
            (time_at(0), time_at(1), "web", 5, 2, 900.2),
            (time_at(1), time_at(2), "auth", 3, 1, 2000.0),
            (time_at(1), time_at(2), "web", 1, 0, None),
            (time_at(1), time_at(2), None, 1, 0, 10.0),
        ],
    )
    expected_event_times = [
        time_at(0, 10.123),
        time_at(0, 10.123),
        time_at(0, 59.999999),
        time_at(1, 30),
        time_at(1, 40),
    ]
    assert_same_rows(
        request_alerts(logs_df, clock=time_at(60)).select("event_time", "alert_time"),
        [(event_time, time_at(60)) for event_time in expected_event_times],
    )


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kolkata", "America/Los_Angeles"])
def test_parse_timestamp_is_independent_of_session_time_zone(spark, zone):
    expected = {
        "2025-03-09": datetime(2025, 3, 9),
        "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
        "\t2025-03-09T02:30:00.5Z\n": datetime(2025, 3, 9, 2, 30, 0, 500_000),
        "2025-03-09T02:30:00.999999999+05:30": datetime(2025, 3, 8, 21, 0, 0, 999_999),
        "1969-12-31T23:59:59.9999999Z": datetime(1969, 12, 31, 23, 59, 59, 999_999),
        "2025-03-09T00:00:00-18:00": datetime(2025, 3, 9, 18),
        **dict.fromkeys(
            ["02:30:00", "2025-02-29", "2025-03-09T02:30", "2025-03", "today", ""]
        ),
    }
    input_df = make_df(spark, [{"text": text} for text in expected], "text string")
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        assert dict(rows(input_df.select("text", parse_timestamp("text")))) == expected


def test_parse_integer_accepts_only_in_range_integers(spark):
    expected = {" 0200\n": 200, "+7": 7, "-2147483648": -(2**31)}
    expected |= dict.fromkeys(["2147483648", "12.5", "12ms", "1,250", "NaN", "", "-"])
    input_df = make_df(spark, [{"text": text} for text in expected], "text string")
    assert dict(rows(input_df.select("text", parse_integer("text", INT)))) == expected


def test_accepts_documents_with_typed_fields(spark):
    typed_df = make_df(
        spark, [{"timestamp": "2024-01-01", "status": 500, "latencyMs": 7}], WIRE_RECORD
    )
    (log,) = collect_records(
        ingest.logs_from_documents(typed_df.withColumn("_class", F.lit("Line")))
    )
    assert (list(log), log["status"], log["latency_ms"]) == (LOG.names, 500, 7)


def test_snake_case_splits_only_on_lowercase_to_uppercase_boundary():
    names = ["latencyMs", "requestID", "HTTPStatus", "p95Latency", "user_id"]
    expected = ["latency_ms", "request_id", "httpstatus", "p95latency", "user_id"]
    assert [snake_case(name) for name in names] == expected


LOG_STRATEGY = st.fixed_dictionaries(
    {name: st.none() | st.text() for name in LOG.names}
    | {
        "event_time": st.datetimes(),
        "status": st.none() | st.integers(-(2**31), 2**31 - 1),
        "latency_ms": st.none() | st.integers(-(2**63), 2**63 - 1),
    }
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(LOG_STRATEGY, min_size=5, max_size=20))
def test_logs_round_trip_through_encoding_and_decoding(spark, logs):
    decoded_df = ingest.logs_from_payloads(
        ingest.encode_payloads(make_df(spark, logs, LOG))
    )
    assert_same_rows(
        decoded_df, [tuple(log[name] for name in LOG.names) for log in logs]
    )


def test_published_files_contain_all_stored_logs(spark, awkward_dir, tmp_path):
    published = collect_records(publish_logs(spark, awkward_dir, output=str(tmp_path)))
    logs_df = read_table(spark, awkward_dir, "raw_logs")

    lines_df = spark.read.text(str(tmp_path / "payloads"))
    assert_same_rows(lines_df, [(row["value"],) for row in published])
    assert_same_rows(ingest.logs_from_payloads(lines_df), rows(logs_df.drop("id")))
    event_time_by_id = dict(rows(logs_df.select("id", "event_time")))
    for row in published:
        fields = json.loads(row["value"])
        assert fields.keys() <= set(WIRE_RECORD.names)
        assert row["time_text"] == fields["timestamp"]
        assert (
            row["time_text"]
            == event_time_by_id[row["id"]].isoformat(timespec="microseconds") + "Z"
        )


def test_quarantine_preserves_original_records(spark, awkward_dir, tmp_path):
    quarantine_rejected_records(spark, awkward_dir, output=str(tmp_path))
    documents = collect_records(read_table(spark, awkward_dir, "log_documents"))
    originals = {row["_id"]: row for row in documents}
    for row in collect_records(read_table(spark, awkward_dir, "log_topic")):
        broker_time = row["broker_time"].isoformat(timespec="microseconds") + "Z"
        key = f"{row['topic_partition']}:{row['record_offset']}"
        originals[key] = row | {"broker_time": broker_time}

    quarantined = collect_records(
        VersionedTable(spark, str(tmp_path / "quarantine")).read()
    )
    assert len({row["reason"] for row in quarantined}) == 4
    for row in quarantined:
        original = originals[row["record_key"]]
        assert dict.fromkeys(original) | json.loads(row["record"]) == original


def test_field_drift_counts_duplicate_keys_once_per_payload(spark):
    values = ['{"a":1,"a":2}', '{\n"a":null,"a":{"b":1}}']
    payloads_df = make_df(spark, [{"value": value} for value in values], TOPIC_RECORD)
    assert rows(intake.field_drift(payloads_df).select("field", "records")) == [
        ("a", 2)
    ]


def test_fingerprints_differ_when_values_shift_between_columns(spark):
    pairs = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("a:1", "b"),
        ("a", "1:b"),
        ("-1", ""),
    ]
    logs = [
        {"event_time": time_at(), "level": level, "service": service}
        for level, service in pairs
    ]
    assert make_df(spark, logs, LOG).select(fingerprint()).distinct().count() == len(
        pairs
    )
