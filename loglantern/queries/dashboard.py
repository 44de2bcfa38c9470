"""Queries for the dashboard panels.

Panels read from ``tables``: a data directory or any store, such as a database loaded by the jobs.
"""

from os import PathLike

from pyspark.sql import DataFrame, SparkSession

from loglantern.functions.times import ALL_TIME, TimeRange
from loglantern.operators import dashboard
from loglantern.operators.ingest import logs_from_documents
from loglantern.queries.common import Workspace, read_combined_logs
from loglantern.sinks.tables import METRICS, RAW_LOGS, OutputTable, Store
from loglantern.sources.tables import read_table


def level_distribution(
    spark: SparkSession, tables: str | Store, time_range: TimeRange = ALL_TIME
) -> DataFrame:
    """Return log counts per level, in descending order."""
    return dashboard.level_distribution(_read(spark, tables, RAW_LOGS), time_range)


def service_volume(
    spark: SparkSession, tables: str | Store, time_range: TimeRange = ALL_TIME
) -> DataFrame:
    """Return total events per service, sorted by service name."""
    return dashboard.service_volume(_read(spark, tables, METRICS), time_range)


def service_errors(
    spark: SparkSession, tables: str | Store, time_range: TimeRange = ALL_TIME
) -> DataFrame:
    """Return total server errors per service, in descending order."""
    return dashboard.service_errors(_read(spark, tables, METRICS), time_range)


def latency_series(
    spark: SparkSession, tables: str | Store, time_range: TimeRange = ALL_TIME
) -> DataFrame:
    """Return a time series of mean latency per service."""
    return dashboard.latency_series(_read(spark, tables, METRICS), time_range)


def volume_series(
    spark: SparkSession, tables: str | Store, time_range: TimeRange = ALL_TIME
) -> DataFrame:
    """Return a time series of event counts per service."""
    return dashboard.volume_series(_read(spark, tables, METRICS), time_range)


def latest_service_errors(
    spark: SparkSession, tables: str | Store, time_range: TimeRange = ALL_TIME
) -> DataFrame:
    """Return the server error count in each service's latest window."""
    metrics = _read(spark, tables, METRICS)
    return dashboard.latest_service_errors(metrics, time_range)


def dashboard_panels(
    spark: SparkSession, tables: str | Store, time_range: TimeRange = ALL_TIME
) -> DataFrame:
    """Compute the data points for all six panels from the stored logs and metrics."""
    logs = _read(spark, tables, RAW_LOGS)
    metrics = _read(spark, tables, METRICS)
    return dashboard.stored_panels(logs, metrics, time_range)


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    time_range: TimeRange = ALL_TIME,
) -> DataFrame:
    """Recompute all six panels from both raw sources, overwriting the previous refresh."""
    panels = dashboard.all_panels(
        read_combined_logs(spark, data_dir, dashboard.PANEL_FIELDS), time_range
    )
    return Workspace(spark, output, "dashboard_refresh").save(panels, "panels", "panel")


def hour_of_day_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count historical logs per service and hour of day."""
    documents = read_table(spark, data_dir, "log_documents")
    return dashboard.hour_of_day_volume(logs_from_documents(documents))


def hour_of_day_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count historical ERROR-level logs per service and hour of day."""
    documents = read_table(spark, data_dir, "log_documents")
    return dashboard.hour_of_day_errors(logs_from_documents(documents))


def _read(spark: SparkSession, tables: str | Store, table: OutputTable) -> DataFrame:
    if isinstance(tables, str | PathLike):
        return read_table(spark, tables, table.name)
    return tables.read(table)
