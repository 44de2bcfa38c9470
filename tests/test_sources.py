"""Tests for history exports, streaming sources, paced replay and synthetic load-test data."""

import json
import uuid
from collections import Counter
from datetime import timedelta

import pytest

from loglantern.jobs.traffic import start_traffic
from loglantern.operators.ingest import logs_from_documents, logs_from_payloads
from loglantern.queries.intake import profile_history_export
from loglantern.schemas import DOCUMENT, LOG, TOPIC_RECORD
from loglantern.sources.live import CapturedTopic, KafkaTopic, PayloadFolder, from_kafka
from loglantern.sources.replay import PacedReplay
from loglantern.sources.synthetic import generate_logs
from loglantern.sources.tables import read_table, table_path
from loglantern.streaming.control import StreamRunner, supervise_queries
from tests.building import START, time_at, make_df, write_lines, write_tables
from tests.comparing import collect_records, rows


def collect_batches(stream_df, work_dir) -> list[list[dict]]:
    batches = []
    runner = StreamRunner(str(work_dir / "checkpoints"), catch_up=True)
    supervise_queries(
        runner.for_each_batch(
            stream_df,
            "test",
            lambda batch_df, _: batches.append(collect_records(batch_df)),
        )
    )
    return batches


def test_history_export_is_profiled_and_previewed(spark, tmp_path, capsys):
    messages = ["marker\n\U0001f600"] * 6 + ["", None]
    export_path = write_lines(
        tmp_path, [json.dumps({"msg": message}) for message in messages]
    )
    profile = {
        row[0]: row[1:]
        for row in rows(profile_history_export(spark, export_path, preview=True))
    }
    assert profile == dict.fromkeys(DOCUMENT.names, (8, 0, 0, None)) | {
        "msg": (8, 7, 1, 8)
    }
    stdout = capsys.readouterr().out
    assert "latencyMs: string" in stdout
    assert stdout.count("marker") == 5


def test_kafka_settings_map_to_reader_options():
    assert KafkaTopic("broker.test:9092").reader_options() == {
        "kafka.bootstrap.servers": "broker.test:9092",
        "subscribe": "logs",
        "startingOffsets": "latest",
    }
    rate_limited_topic = KafkaTopic(
        "b", max_records_per_batch=1000, options={"minPartitions": "64"}
    )
    assert rate_limited_topic.reader_options()["maxOffsetsPerTrigger"] == "1000"
    assert rate_limited_topic.reader_options()["minPartitions"] == "64"


def test_from_kafka_converts_rows_to_topic_records(spark):
    message = {"value": "é".encode(), "partition": 3, "offset": 9, "timestamp": START}
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    result_df = from_kafka(make_df(spark, [message], schema))
    assert (result_df.schema, rows(result_df)) == (TOPIC_RECORD, [(3, 9, START, "é")])


def test_payload_folder_limits_files_per_batch(spark, tmp_path):
    for lines in (["a", "b"], ["c"], ["d"]):
        input_dir = write_lines(tmp_path / "inbox", lines)
    batches = collect_batches(
        PayloadFolder(input_dir, max_files_per_batch=2).stream(spark), tmp_path
    )
    assert len(batches) == 2
    assert sorted(row["value"] for batch in batches for row in batch) == list("abcd")
    assert list(batches[0][0]) == TOPIC_RECORD.names


def test_captured_topic_starts_at_given_broker_time(spark, tmp_path):
    write_tables(
        tmp_path, log_topic=[{"broker_time": time_at(minute)} for minute in range(3)]
    )
    source = CapturedTopic(table_path(str(tmp_path), "log_topic"), start=time_at(1))
    (batch,) = collect_batches(source.stream(spark), tmp_path)
    assert [row["broker_time"] for row in batch] == [time_at(1), time_at(2)]


def test_paced_replay_is_complete_ordered_rate_limited_and_resumable(
    spark, large_dir, tmp_path
):
    topic_df = read_table(spark, large_dir, "log_topic")
    max_batch_size = PacedReplay(topic_df, str(tmp_path / "replay")).cap_for(4)

    def run_replay() -> list[list[dict]]:
        sources = PacedReplay(topic_df, str(tmp_path / "replay")).deliveries(
            max_batch_size
        )
        return [
            batch
            for source in sources
            for batch in collect_batches(source.stream(spark), tmp_path)
        ]

    batches = run_replay()
    assert len(batches) >= 4
    assert max(map(len, batches)) <= max_batch_size
    broker_times = [
        time
        for batch in batches
        for time in sorted(row["broker_time"] for row in batch)
    ]
    assert broker_times == sorted(
        time for (time,) in rows(topic_df.select("broker_time"))
    )
    assert run_replay() == []


def test_interrupted_replay_resumes_then_batches_new_records(spark, topic, tmp_path):
    def make_replay() -> PacedReplay:
        return PacedReplay(
            spark.read.parquet(str(topic.folder)), str(tmp_path / "replay")
        )

    topic.deliver(*"abcde")
    next(make_replay().deliveries(2))
    topic.deliver(*"fgh")
    assert make_replay().cap_for(batches=2) == 2
    batches = [
        "".join(sorted(row["value"] for row in batch))
        for source in make_replay().deliveries(2)
        for batch in collect_batches(source.stream(spark), tmp_path)
    ]
    assert batches == ["ab", "cd", "e", "fg", "h"]


def test_synthetic_logs_match_expected_distribution_and_are_deterministic_per_seed(
    spark,
):
    logs_df = generate_logs(spark, 20_000, START)
    logs = collect_records(logs_df)
    assert logs_df.schema.simpleString() == LOG.simpleString()
    assert logs[-1]["event_time"] == START + 19_999 * timedelta(milliseconds=300)
    level_ratios = {
        level: n / len(logs)
        for level, n in Counter(log["level"] for log in logs).items()
    }
    assert level_ratios == pytest.approx(
        {"INFO": 0.7, "WARN": 0.2, "ERROR": 0.1}, abs=0.015
    )
    assert all((log["level"] == "ERROR") == (log["status"] >= 500) for log in logs)
    assert all(log["host"].startswith(log["service"]) for log in logs)
    assert {log["latency_ms"] for log in logs} == set(range(5, 1505))
    assert len({uuid.UUID(log["request_id"]) for log in logs}) == len(logs)
    for column, cardinality in (("user_id", 200), ("host", 15), ("ip", 254)):
        assert len({log[column] for log in logs}) == cardinality
    assert collect_records(generate_logs(spark, 50, START)) == logs[:50]
    assert collect_records(generate_logs(spark, 50, START, seed=1)) != logs[:50]


def test_traffic_job_publishes_batches_of_configured_size(spark, streams, tmp_path):
    payload_folder = PayloadFolder(str(tmp_path / "inbox"))
    supervise_queries(start_traffic(spark, payload_folder, streams, rows_per_batch=25))
    assert logs_from_payloads(spark.read.text(payload_folder.path)).count() == 25
