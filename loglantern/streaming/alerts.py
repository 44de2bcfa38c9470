"""Streaming error rate and critical latency alerts, which supplement the per-request alerts."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from loglantern.functions.conditions import SLOW_REQUEST_MS
from loglantern.functions.times import MINUTE
from loglantern.operators import alerts
from loglantern.operators.ingest import logs_from_payloads
from loglantern.operators.metrics import METRIC_FIELDS
from loglantern.schemas import BIGINT, DOUBLE, TIMESTAMP, RECORD_POSITION, TEXT, struct
from loglantern.sinks.tables import OutputTable, Store
from loglantern.streaming.control import StreamRunner

ERROR_RATE_ALERTS = OutputTable(
    "error_rate_alerts",
    struct(
        window_start=TIMESTAMP,
        window_end=TIMESTAMP,
        service=TEXT,
        events=BIGINT,
        errors=BIGINT,
        error_rate=DOUBLE,
    ),
    "window_start",
)

CRITICAL_LATENCY_ALERTS = OutputTable(
    "critical_latency_alerts",
    struct(
        topic_partition=BIGINT,
        record_offset=BIGINT,
        event_time=TIMESTAMP,
        service=TEXT,
        team=TEXT,
        latency_ms=BIGINT,
        request_id=TEXT,
        host=TEXT,
    ),
    "event_time",
)


def start_error_rate_alerts(
    payloads: DataFrame,
    store: Store,
    runner: StreamRunner,
    window: timedelta = alerts.ERROR_RATE_WINDOW,
    threshold: float = alerts.ERROR_RATE_THRESHOLD,
    slide: timedelta = MINUTE,
) -> StreamingQuery:
    """Append an alert for each closed sliding window that breaches the error rate threshold."""
    logs = logs_from_payloads(payloads, fields=METRIC_FIELDS)
    alerts_df = alerts.error_rate_alerts(logs, window, threshold, slide)
    return runner.append(
        alerts_df, store, ERROR_RATE_ALERTS, window=window, slide=slide
    )


def start_critical_latency_alerts(
    payloads: DataFrame,
    catalog: DataFrame,
    store: Store,
    runner: StreamRunner,
    latency_threshold_ms: int = SLOW_REQUEST_MS,
) -> StreamingQuery:
    """Append an alert, tagged with the owning team, for each slow request to a critical service."""
    logs = logs_from_payloads(
        payloads, RECORD_POSITION, CRITICAL_LATENCY_ALERTS.schema.names
    )
    alerts_df = alerts.critical_latency_alerts(
        logs, catalog, latency_threshold_ms, RECORD_POSITION
    )
    return runner.append(alerts_df, store, CRITICAL_LATENCY_ALERTS)
