"""Additional streaming jobs. Each processes the captured topic and returns its output table."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from loglantern.jobs.serving import Monitoring, start_live
from loglantern.operators.cooldown import COOLDOWN
from loglantern.queries.common import Workspace
from loglantern.sinks.tables import METRICS
from loglantern.sources.tables import read_table
from loglantern.streaming import alerts, sessions
from loglantern.streaming.context import AlertContextSink
from loglantern.streaming.control import supervise_queries
from loglantern.streaming.notifications import ThrottledNotificationSink
from loglantern.streaming.redeliveries import DeduplicatingLogSink
from loglantern.streaming.silences import HostSilenceSink
from loglantern.streaming.upsert import MetricsUpsertSink

# Minimum number of micro-batches for the initial backlog when the caller sets no batch size limit.
BACKLOG_BATCHES = 4

TableJob = (
    AlertContextSink
    | MetricsUpsertSink
    | DeduplicatingLogSink
    | HostSilenceSink
    | ThrottledNotificationSink
)


def stream_rate_limited_metrics(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_records_per_batch: int | None = None,
) -> DataFrame:
    """Aggregate a backlog in rate-limited batches, dropping late logs for closed minute windows."""
    workspace = Workspace(spark, output, "stream_rate_limited_metrics")
    replay = workspace.replay(data_dir)
    metrics_only = Monitoring(tables=(METRICS,))
    for source in replay.deliveries(
        max_records_per_batch or replay.cap_for(BACKLOG_BATCHES)
    ):
        supervise_queries(
            *start_live(spark, source, workspace.store, workspace.streams, metrics_only)
        )
    return workspace.read(METRICS)


def stream_error_rate_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Alert when a service's error rate exceeds 5% in a ten-minute window sliding every minute."""
    workspace = Workspace(spark, output, "stream_error_rate_alerts")
    payloads = workspace.topic(data_dir).stream(spark)
    supervise_queries(
        alerts.start_error_rate_alerts(payloads, workspace.store, workspace.streams)
    )
    return workspace.read(alerts.ERROR_RATE_ALERTS)


def stream_critical_latency_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Alert the owning team about each slow request to a critical service."""
    workspace = Workspace(spark, output, "stream_critical_latency_alerts")
    payloads = workspace.topic(data_dir).stream(spark)
    catalog = read_table(spark, data_dir, "service_catalog")
    supervise_queries(
        alerts.start_critical_latency_alerts(
            payloads, catalog, workspace.store, workspace.streams
        )
    )
    return workspace.read(alerts.CRITICAL_LATENCY_ALERTS)


def stream_session_summaries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Summarize each session's traffic and errors after its inactivity timeout."""
    workspace = Workspace(spark, output, "stream_session_summaries")
    payloads = workspace.topic(data_dir).stream(spark)
    supervise_queries(
        sessions.start_session_summaries(payloads, workspace.store, workspace.streams)
    )
    return workspace.read(sessions.SESSION_SUMMARIES)


def stream_metrics_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_records_per_batch: int | None = None,
) -> DataFrame:
    """Upsert metrics in each micro-batch, including open minute windows and late logs."""
    workspace = Workspace(spark, output, "stream_metrics_upsert")
    sink = MetricsUpsertSink(spark, workspace.path("current_metrics"))
    return _process_backlog(sink, workspace, data_dir, max_records_per_batch)


def stream_drop_redeliveries(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_records_per_batch: int | None = None,
) -> DataFrame:
    """Deduplicate logs redelivered by producers so that each live log is stored once."""
    workspace = Workspace(spark, output, "stream_drop_redeliveries")
    sink = DeduplicatingLogSink(spark, workspace.path("distinct_logs"))
    return _process_backlog(sink, workspace, data_dir, max_records_per_batch)


def stream_alert_context(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_records_per_batch: int | None = None,
) -> DataFrame:
    """Join each failure to other services' logs for the same request within one minute of it."""
    workspace = Workspace(spark, output, "stream_alert_context")
    sink = AlertContextSink(spark, workspace.path("alert_context"))
    return _process_backlog(sink, workspace, data_dir, max_records_per_batch)


def stream_silent_hosts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_records_per_batch: int | None = None,
) -> DataFrame:
    """Detect when a host stops logging for over ten minutes and when it resumes."""
    workspace = Workspace(spark, output, "stream_silent_hosts")
    sink = HostSilenceSink(spark, workspace.path("host_silences"))
    return _process_backlog(sink, workspace, data_dir, max_records_per_batch)


def stream_alert_notifications(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_records_per_batch: int | None = None,
    wait: timedelta = COOLDOWN,
) -> DataFrame:
    """Write live alerts to an outbox, throttled by default to one per service every ten minutes."""
    workspace = Workspace(spark, output, "stream_alert_notifications")
    sink = ThrottledNotificationSink(spark, workspace.path("notifications"), wait)
    return _process_backlog(sink, workspace, data_dir, max_records_per_batch)


def _process_backlog(
    job: TableJob, workspace: Workspace, data_dir: str, cap: int | None
) -> DataFrame:
    for source in workspace.deliveries(data_dir, cap):
        supervise_queries(job.start(source.stream(workspace.spark), workspace.streams))
    return job.read()
