"""Queries that compute service metrics and derive time series from stored metrics."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from loglantern.functions.times import MINUTE
from loglantern.jobs.rebuilds import rebuild_metrics
from loglantern.operators import errors, latency, metrics, traffic
from loglantern.queries.common import Workspace, read_combined_logs
from loglantern.sources.tables import read_table


def rebuild_service_metrics(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    window: timedelta = MINUTE,
) -> DataFrame:
    """Rebuild the metrics table from the stored logs, including late-arriving records."""
    workspace = Workspace(spark, output, "rebuild_service_metrics")
    return rebuild_metrics(
        workspace.store, read_table(spark, data_dir, "raw_logs"), window
    )


def sliding_service_metrics(
    spark: SparkSession,
    data_dir: str,
    window: timedelta = 5 * MINUTE,
    slide: timedelta = MINUTE,
) -> DataFrame:
    """Compute sliding-window metrics, which give smoother charts than one-minute windows."""
    return metrics.service_metrics(
        read_table(spark, data_dir, "raw_logs"), window, slide
    )


def combined_service_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics per minute and service over the union of live and historical logs."""
    return metrics.combined_metrics(
        read_combined_logs(spark, data_dir, metrics.METRIC_FIELDS)
    )


def service_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored metrics with throughput and error rate."""
    return metrics.with_rates(read_table(spark, data_dir, "aggregated_logs")).select(
        "id",
        "window_start",
        "service",
        "events",
        "errors",
        "events_per_sec",
        "error_rate",
    )


def metrics_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write hourly and daily metric rollups for long dashboard time ranges."""
    rollup = metrics.roll_up(read_table(spark, data_dir, "aggregated_logs"))
    return Workspace(spark, output, "metrics_rollup").save(
        rollup, "metrics_rollup", "grain"
    )


def metrics_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill gaps in each service's time series, so charts show minutes without events as zero."""
    return metrics.fill_gaps(read_table(spark, data_dir, "aggregated_logs"))


def smoothed_latency(
    spark: SparkSession, data_dir: str, weight: float = 0.2
) -> DataFrame:
    """Apply exponential smoothing to each service's latency series."""
    return latency.smoothed_latency(
        read_table(spark, data_dir, "aggregated_logs"), weight
    )


def volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find minutes in which a service's traffic deviates sharply from the preceding hour."""
    return traffic.volume_anomalies(read_table(spark, data_dir, "aggregated_logs"))


def error_budget_burn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily error budget burn for each service in the catalog."""
    catalog = read_table(spark, data_dir, "service_catalog")
    return errors.error_budget_burn(
        read_table(spark, data_dir, "aggregated_logs"), catalog
    )


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact median and tail latency per service and hour."""
    return latency.exact_percentiles(read_table(spark, data_dir, "raw_logs"))


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate median and tail latency per service and day."""
    return latency.estimated_percentiles(read_table(spark, data_dir, "raw_logs"))
