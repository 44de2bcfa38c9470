"""Examples of the date-dependent queries, with dates fixed to match the sample shop's logs.

The reference queries in ``sql`` use the same dates. Nothing else in the library does: the
underlying queries cover all time, use the current time, or require a date argument.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from loglantern.functions.times import TimeRange
from loglantern.queries import alerting, dashboard, learning, serving

PANEL_RANGE = TimeRange(datetime(2025, 3, 4, 6), datetime(2025, 3, 10, 18))
REFRESH_RANGE = TimeRange(datetime(2025, 3, 1, 6), datetime(2025, 3, 11, 1, 30))
DATABASE_RANGE = TimeRange(datetime(2025, 3, 1, 6), datetime(2025, 3, 11, 2))
CLOCK = datetime(2025, 3, 11, 3)
LEARN_BEFORE = datetime(2025, 3, 9)
FORECAST_DAY = date(2025, 3, 10)


def level_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return log counts per level for the sample week."""
    return dashboard.level_distribution(spark, data_dir, PANEL_RANGE)


def service_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total events per service for the sample week."""
    return dashboard.service_volume(spark, data_dir, PANEL_RANGE)


def service_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total server errors per service for the sample week."""
    return dashboard.service_errors(spark, data_dir, PANEL_RANGE)


def latency_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a time series of mean latency per service for the sample week."""
    return dashboard.latency_series(spark, data_dir, PANEL_RANGE)


def volume_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a time series of event counts per service for the sample week."""
    return dashboard.volume_series(spark, data_dir, PANEL_RANGE)


def latest_service_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the server error count in each service's latest window of the sample week."""
    return dashboard.latest_service_errors(spark, data_dir, PANEL_RANGE)


def dashboard_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh all six panels for the ten days of sample source data."""
    return dashboard.dashboard_refresh(
        spark, data_dir, output, time_range=REFRESH_RANGE
    )


def hybrid_database_dashboard(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute all six panels via a database for the ten days of sample source data."""
    return serving.hybrid_database_dashboard(
        spark, data_dir, output, time_range=DATABASE_RANGE
    )


def stream_request_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream request alerts with the detection time set to an hour after the sample topic ends."""
    return serving.stream_request_alerts(spark, data_dir, output, clock=CLOCK)


def replay_request_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild request alerts with the detection time set to an hour after the sample topic ends."""
    return alerting.replay_request_alerts(spark, data_dir, output, clock=CLOCK)


def incident_window_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute incident scores for the last two days of the sample week."""
    return learning.incident_window_model(spark, data_dir, LEARN_BEFORE)


def expected_latency_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict latencies for the last two days of the sample week."""
    return learning.expected_latency_model(spark, data_dir, LEARN_BEFORE)


def traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast traffic for the last day of the sample week."""
    return learning.traffic_forecast(spark, data_dir, FORECAST_DAY)
