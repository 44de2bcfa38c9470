"""Queries for the six dashboard panels and the two hour-of-day reports.

Five panels read per-minute metrics rather than raw logs. Windows are filtered by start time.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglantern.functions.conditions import has_error_level
from loglantern.functions.times import MINUTE, TimeRange, floor_to_period, utc_hour
from loglantern.operators.metrics import (
    METRIC_FIELDS,
    merge_sums,
    metrics_from_sums,
    window_sums,
)
from loglantern.plans.ordering import with_row_number
from loglantern.plans.staging import stage
from loglantern.schemas import METRIC

# Log fields the panels require in addition to the event time.
PANEL_FIELDS = ("level", *METRIC_FIELDS)


def level_distribution(logs: DataFrame, time_range: TimeRange) -> DataFrame:
    """Count logs per level, in descending order. Levels are free text and are matched exactly."""
    logs_in_range = time_range.filter(logs, "event_time")
    counts = logs_in_range.groupBy(F.col("level").alias("log_level")).count()
    return with_row_number(
        counts, [F.desc("count"), F.asc_nulls_last("log_level")], "row_order"
    )


def service_volume(
    metrics: DataFrame, time_range: TimeRange, busiest_first: bool = False
) -> DataFrame:
    """Sum events per service, ordered by name, or by descending volume if ``busiest_first``."""
    totals = _service_totals(metrics, time_range).select("service", "total_events")
    volume_order = [F.desc("total_events")] if busiest_first else []
    return with_row_number(
        totals, [*volume_order, F.asc_nulls_last("service")], "row_order"
    )


def service_errors(metrics: DataFrame, time_range: TimeRange) -> DataFrame:
    """Sum server errors per service, in descending order, including services with no errors."""
    totals = _service_totals(metrics, time_range).select("service", "total_errors")
    return with_row_number(
        totals, [F.desc("total_errors"), F.asc_nulls_last("service")], "row_order"
    )


def latest_service_errors(metrics: DataFrame, time_range: TimeRange) -> DataFrame:
    """Return each service's error count in its latest window, breaking ties by highest count."""
    latest = _service_totals(metrics, time_range).select(
        "service", "newest.errors", "newest.time"
    )
    return with_row_number(latest, [F.asc_nulls_last("service")], "row_order")


def latency_series(metrics: DataFrame, time_range: TimeRange) -> DataFrame:
    """Return mean latency per service and window in time order, without re-aggregating."""
    return _series(metrics, time_range, F.col("latency_ms").alias("avg_latency_ms"))


def volume_series(metrics: DataFrame, time_range: TimeRange) -> DataFrame:
    """Return event counts per service and window in time order, without re-aggregating."""
    return _series(metrics, time_range, F.col("events").alias("event_count"))


def _service_totals(metrics: DataFrame, time_range: TimeRange) -> DataFrame:
    """Aggregate metrics for the three per-service panels. Spark prunes unused columns."""
    return (
        time_range.filter(metrics, "window_start")
        .groupBy("service")
        .agg(
            F.sum("events").alias("total_events"),
            F.sum("errors").alias("total_errors"),
            F.max(F.struct(F.col("window_start").alias("time"), "errors")).alias(
                "newest"
            ),
        )
    )


def _series(metrics: DataFrame, time_range: TimeRange, value: Column) -> DataFrame:
    # Adding id to the sort keys lets Spark split a skewed minute across partitions.
    sort_keys = [name for name in ("window_start", "id") if name in metrics.columns]
    sorted_metrics = time_range.filter(metrics, "window_start").orderBy(*sort_keys)
    return sorted_metrics.select(F.col("window_start").alias("time"), "service", value)


def panel_sums(logs: DataFrame, time_range: TimeRange) -> DataFrame:
    """Aggregate logs by minute, service, level and ``in_range`` flag.

    A log is included if its event time or the start of its minute is in range.
    """
    in_range = time_range.holds("event_time")
    filtered = logs.filter(
        in_range | time_range.holds(floor_to_period("event_time", MINUTE))
    )
    return window_sums(
        filtered.withColumn("in_range", in_range), by=["service", "level", "in_range"]
    )


def all_panels(logs: DataFrame, time_range: TimeRange) -> DataFrame:
    """Compute all six panels in one scan, as ``(panel, label, point_time, amount)`` rows."""
    sums = stage(panel_sums(logs, time_range)).rows
    metrics = metrics_from_sums(merge_sums(sums))
    levels = sums.filter("in_range").groupBy("level").agg(F.sum("events").alias("logs"))
    return _panel_points(levels, metrics, time_range)


def stored_panels(
    logs: DataFrame, metrics: DataFrame, time_range: TimeRange
) -> DataFrame:
    """Like ``all_panels``, but read from the raw log and metric tables, scanning each once."""
    levels = (
        time_range.filter(logs, "event_time")
        .groupBy("level")
        .agg(F.count("*").alias("logs"))
    )
    metrics_in_range = stage(
        time_range.filter(metrics, "window_start").select(*METRIC.names)
    ).rows
    return _panel_points(levels, metrics_in_range, time_range)


def _panel_points(
    levels: DataFrame, metrics: DataFrame, time_range: TimeRange
) -> DataFrame:
    def make_point(
        panel: str, label_col: str, value_col: str, time_col: str | None = None
    ) -> Column:
        return F.struct(
            F.lit(panel).alias("panel"),
            F.col(label_col).alias("label"),
            (F.col(time_col) if time_col else F.lit(None).cast("timestamp")).alias(
                "point_time"
            ),
            F.col(value_col).cast("double").alias("amount"),
        )

    def explode_points(df: DataFrame, *points: Column) -> DataFrame:
        return df.select(F.inline(F.array(*points)))

    per_level = explode_points(levels, make_point("levels", "level", "logs"))
    per_service = explode_points(
        _service_totals(metrics, time_range),
        make_point("service_volume", "service", "total_events"),
        make_point("service_errors", "service", "total_errors"),
        make_point("latest_errors", "service", "newest.errors", "newest.time"),
    )
    per_minute = explode_points(
        time_range.filter(metrics, "window_start"),
        make_point("latency_series", "service", "latency_ms", "window_start"),
        make_point("volume_series", "service", "events", "window_start"),
    )
    return per_level.union(per_service).union(per_minute)


def hour_of_day_volume(logs: DataFrame) -> DataFrame:
    """Count logs per service and UTC hour of day, across all dates."""
    return logs.groupBy("service", utc_hour("event_time").alias("hour")).count()


def hour_of_day_errors(logs: DataFrame) -> DataFrame:
    """Count ERROR-level logs per service and UTC hour of day, regardless of status code."""
    return hour_of_day_volume(logs.filter(has_error_level())).withColumnRenamed(
        "count", "errors"
    )
