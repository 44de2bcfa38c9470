"""Tests for replaying rejected records, using synthetic malformed payloads."""

import json

import pytest

from loglantern.queries.intake import replay_rejected_records
from loglantern.sinks.versioned import VersionedTable
from tests.building import time_at, make_payload, write_tables
from tests.comparing import assert_same_rows

EPOCH_MILLIS = 1_704_103_200_001
PAYLOADS = [
    make_payload(time_at(0)),
    f"<13> host:\n{make_payload(time_at(1), status=500)}",
    json.dumps({"timestamp": EPOCH_MILLIS}),
    "prefix " + json.dumps({"timestamp": f" {EPOCH_MILLIS}\n"}),
    json.dumps({"timestamp": EPOCH_MILLIS // 10}),
    f"cut off {make_payload(time_at(0))[:-1]}",
    None,
]


@pytest.fixture
def replay(spark, tmp_path):
    topic_records = [
        {
            "topic_partition": 0,
            "record_offset": offset,
            "broker_time": time_at(0),
            "value": value,
        }
        for offset, value in enumerate(PAYLOADS)
    ]
    documents = [
        {"_id": "a", "timestamp": str(EPOCH_MILLIS), "status": " 404"},
        {"_id": "b"},
    ]
    data_dir = write_tables(tmp_path, log_topic=topic_records, log_documents=documents)

    def run_replay(**recovery_options):
        result_df = replay_rejected_records(
            spark, data_dir, output=data_dir, **recovery_options
        )
        return result_df.select("record_key", "recovered", "event_time", "status")

    return run_replay


def expected_unresolved_rows(*extra_keys: str) -> list[tuple]:
    return [(key, False, None, None) for key in ("0:4", "0:5", "0:6", "b", *extra_keys)]


def test_recovers_each_log_once_across_failures_and_relaxed_options(
    replay, monkeypatch
):
    def fail_write(*_):
        raise OSError("made to fail")

    with monkeypatch.context() as patched, pytest.raises(OSError, match="made to fail"):
        patched.setattr(VersionedTable, "replace", fail_write)
        replay(epoch_millis=False)
    prefixed_rows = [("0:1", True, time_at(1), 500)]
    assert_same_rows(
        replay(epoch_millis=False),
        prefixed_rows + expected_unresolved_rows("0:2", "0:3", "a"),
    )

    statuses = {"0:2": None, "0:3": None, "a": 404}
    epoch_millis_rows = [
        (key, True, time_at(0, 0.001), status) for key, status in statuses.items()
    ]
    assert_same_rows(
        replay(), prefixed_rows + epoch_millis_rows + expected_unresolved_rows()
    )
