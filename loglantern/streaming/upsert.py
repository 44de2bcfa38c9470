"""Upsert streaming metrics so open windows appear immediately and late logs update their window."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loglantern.functions.times import HOUR, MINUTE, period_number
from loglantern.operators.ingest import logs_from_payloads
from loglantern.operators.metrics import (
    METRIC_FIELDS,
    merge_sums,
    metrics_from_sums,
    window_sums,
)
from loglantern.schemas import METRIC
from loglantern.sinks.versioned import VersionedTable
from loglantern.streaming.control import StreamRunner


class MetricsUpsertSink:
    """Upserts one row of metrics per time window and service.

    Allowed lateness is unbounded, so streaming state could never be evicted. The table stores the
    running sums instead, and each batch rewrites only the affected hourly partitions.
    """

    def __init__(self, spark: SparkSession, path: str, window: timedelta = MINUTE):
        self.table = VersionedTable(spark, path, "hour")
        self.window = window

    def start(self, payloads: DataFrame, runner: StreamRunner) -> StreamingQuery:
        """Start the streaming query that writes to this sink."""
        logs = logs_from_payloads(payloads, fields=METRIC_FIELDS)
        return runner.for_each_batch(
            logs, "current_metrics", self.add_batch, window=self.window
        )

    def add_batch(self, logs: DataFrame, batch_id: int) -> None:
        """Merge the batch's windowed sums into the table, unless the batch is already committed."""
        if not self.table.has_batch(batch_id):
            sums = window_sums(logs, self.window)
            updates = sums.withColumn("hour", period_number("window_start", HOUR))
            self.table.merge(updates, self._combine, batch_id)

    def _combine(self, existing: DataFrame, updates: DataFrame) -> DataFrame:
        sums = merge_sums(
            existing.select(*updates.columns).union(updates), by=["service", "hour"]
        )
        return metrics_from_sums(
            sums, self.window, keep=["latency_sum", "latency_count", "hour"]
        )

    def read(self) -> DataFrame:
        """Return the metrics for all logs processed so far."""
        return self.table.read(METRIC)
