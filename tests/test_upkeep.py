"""Tests that merge, cleanup and rebuild jobs are idempotent."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from loglantern.functions.times import DAY_COLUMN
from loglantern.operators import retention
from loglantern.operators.duplicates import deduplicate_logs
from loglantern.queries import sql, upkeep
from loglantern.schemas import LOG
from loglantern.sinks.versioned import VersionedTable
from loglantern.sources.tables import read_table
from tests.comparing import assert_same_rows, collect_records, rows


def test_history_merge_preserves_ids_and_is_idempotent(spark, awkward_dir, tmp_path):
    def merge_and_count_added() -> int:
        report_df = upkeep.raw_logs_merge_history(
            spark, awkward_dir, output=str(tmp_path)
        )
        return report_df.agg(F.sum("added_rows")).first()[0]

    assert merge_and_count_added() > 0
    assert merge_and_count_added() == 0
    merged_rows = rows(
        VersionedTable(spark, str(tmp_path / "logs")).read().drop(DAY_COLUMN)
    )
    assert len({row[0] for row in merged_rows}) == len(merged_rows)
    assert set(rows(read_table(spark, awkward_dir, "raw_logs"))) < set(merged_rows)


def test_remove_replays_keeps_rows_intact_and_leaves_no_duplicates(
    spark, awkward_dir, tmp_path
):
    upkeep.raw_logs_remove_replays(spark, awkward_dir, output=str(tmp_path))
    deduped_df = (
        VersionedTable(spark, str(tmp_path / "logs")).read().select("id", *LOG.names)
    )
    assert set(rows(deduped_df)) < set(rows(read_table(spark, awkward_dir, "raw_logs")))
    assert_same_rows(
        deduplicate_logs(deduped_df), [(*row, 1) for row in rows(deduped_df)]
    )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_archive_keeps_failed_or_slow_requests_and_samples_ten_percent_of_others(
    spark, request, any_size, tmp_path, folder
):
    data_dir = request.getfixturevalue(folder)
    logs_df = read_table(spark, data_dir, "raw_logs")
    sampled_df = upkeep.sample_requests(spark, data_dir, output=str(tmp_path)).select(
        "id", "weight"
    )
    weights = dict(rows(sampled_df))
    logs_by_request = defaultdict(list)
    for log in collect_records(logs_df):
        logs_by_request[log["request_id"] or log["id"]].append(log)

    healthy_weights = []
    for request_logs in logs_by_request.values():
        (weight,) = {weights.get(log["id"]) for log in request_logs}
        if any(
            (log["status"] or 0) >= 500 or (log["latency_ms"] or 0) > 2000
            for log in request_logs
        ):
            assert weight == 1
        else:
            healthy_weights.append(weight)
    assert set(healthy_weights) == {10, None}
    assert abs(
        healthy_weights.count(10) - len(healthy_weights) / 10
    ) <= 1 + 1.5 * math.sqrt(len(healthy_weights))

    archive_df = (
        VersionedTable(spark, str(tmp_path / "archive")).read().drop(DAY_COLUMN)
    )
    assert_same_rows(
        retention.sample_requests(logs_df.repartition(7)), rows(archive_df)
    )
