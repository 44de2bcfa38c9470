"""Table maintenance: deduplication, backfill merges, reconciliation and retention."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from loglantern.functions.times import DAY_COLUMN, with_day
from loglantern.jobs import merges
from loglantern.jobs.retention import archive_expired_logs, summarize_storage_tiers
from loglantern.operators import duplicates, retention
from loglantern.operators.ingest import logs_from_documents, logs_from_payloads
from loglantern.operators.metrics import service_metrics
from loglantern.queries.common import Workspace
from loglantern.sinks.tables import RAW_LOGS
from loglantern.sources.tables import read_table
from loglantern.storage import Folder

RETENTION = timedelta(hours=72)


def metrics_upsert_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert historical metrics into a copy of the stored metrics, keyed by minute and service."""
    target = Workspace(spark, output, "metrics_upsert_history").table(
        "metrics", DAY_COLUMN
    )
    merges.seed_metrics(target, read_table(spark, data_dir, "aggregated_logs"))
    merges.upsert_metrics(target, service_metrics(_read_history_logs(spark, data_dir)))
    return target.read().drop(DAY_COLUMN)


def raw_logs_merge_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Insert only the missing historical logs into a copy of the stored logs."""
    target = Workspace(spark, output, "raw_logs_merge_history").table(
        "logs", DAY_COLUMN
    )
    merges.seed_logs(target, read_table(spark, data_dir, "raw_logs"))
    return merges.insert_missing_logs(target, _read_history_logs(spark, data_dir))


def raw_logs_remove_replays(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a copy of the stored logs without duplicates from replays and repeated backfills."""
    deduplicated_logs = duplicates.deduplicate_logs(
        read_table(spark, data_dir, "raw_logs")
    )
    workspace = Workspace(spark, output, "raw_logs_remove_replays")
    saved_logs = workspace.save(
        with_day(deduplicated_logs, "event_time"), "logs", DAY_COLUMN
    )
    return saved_logs.select("id", "event_time", "service", "request_id", "copies")


def raw_logs_retention(
    spark: SparkSession,
    data_dir: str,
    keep_for: timedelta = RETENTION,
    clock: datetime | None = None,
) -> DataFrame:
    """Archive expired logs in a job's output folder, compact the rest and summarize both tiers."""
    workspace = Workspace(spark, data_dir, "raw_logs_retention")
    if not Folder(spark, workspace.root).has(RAW_LOGS.name):
        raise FileNotFoundError(f"no job has written raw logs to {workspace.root}")
    archive = workspace.table("raw_logs_archive", DAY_COLUMN)
    for table in (
        workspace.store.history(RAW_LOGS),
        workspace.store.settle_live(RAW_LOGS),
    ):
        if table.current():
            archive_expired_logs(
                table, archive, before=(clock or datetime.now(UTC)) - keep_for
            )
    return summarize_storage_tiers(workspace.store.read(RAW_LOGS), archive)


def live_history_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile topic and history to find logs missing from one or double-counted by hybrid runs."""
    live_logs = logs_from_payloads(read_table(spark, data_dir, "log_topic"))
    return duplicates.reconcile(live_logs, _read_history_logs(spark, data_dir))


def sample_requests(
    spark: SparkSession, data_dir: str, output: str | None = None, one_in: int = 10
) -> DataFrame:
    """Archive all logs for every unhealthy request and for a weighted sample of other requests."""
    sampled_logs = retention.sample_requests(
        read_table(spark, data_dir, "raw_logs"), one_in
    )
    workspace = Workspace(spark, output, "sample_requests")
    archive = workspace.save(
        with_day(sampled_logs, "event_time"), "archive", DAY_COLUMN
    )
    return archive.select("id", "request_id", "service", "event_time", "weight")


def _read_history_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs_from_documents(read_table(spark, data_dir, "log_documents"))
