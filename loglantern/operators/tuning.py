"""Backtesting of candidate alert thresholds against stored logs."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglantern.functions.conditions import is_alert, is_error, is_slow
from loglantern.functions.times import seconds_between
from loglantern.operators.alerts import ERROR_RATE_WINDOW
from loglantern.operators.metrics import service_metrics

LATENCY_THRESHOLDS_MS = (250, 500, 1000, 2000, 5000)
ERROR_THRESHOLDS_PERCENT = (1, 5, 10, 25, 50)


def latency_threshold_sweep(
    logs: DataFrame, thresholds_ms: Sequence[int] = LATENCY_THRESHOLDS_MS
) -> DataFrame:
    """Count the alerts each service would raise at each threshold, in a single aggregation."""
    threshold_counts = [
        F.struct(
            F.lit(threshold).alias("threshold_ms"),
            F.count("*").alias("logs"),
            F.count_if(is_alert(threshold)).alias("alerts"),
            F.count_if(is_slow(threshold) & ~is_error()).alias("latency_only"),
        )
        for threshold in thresholds_ms
    ]
    service_counts = logs.groupBy("service").agg(
        F.array(*threshold_counts).alias("outcomes")
    )
    return service_counts.select("service", F.inline("outcomes"))


def error_rule_backtest(
    logs: DataFrame,
    incidents: DataFrame,
    thresholds_percent: Sequence[int] = ERROR_THRESHOLDS_PERCENT,
    window: timedelta = ERROR_RATE_WINDOW,
) -> DataFrame:
    """Count fired windows, true positives and detected incidents for each error-rate threshold.

    A fired window is a true positive if it overlaps a reported incident for the same service.
    Detection delay is measured from the incident's start to the end of the first such window.
    """
    thresholds = F.explode(F.lit(list(thresholds_percent))).alias("threshold_percent")
    is_open = F.col("ended_at").isNull()
    valid_incidents = incidents.dropna(subset=["service", "started_at"]).filter(
        is_open | (F.col("ended_at") > F.col("started_at"))
    )
    overlaps = (
        (F.col("service") == F.col("reported_service"))
        & (F.col("started_at") < F.col("window_end"))
        & (is_open | (F.col("window_start") < F.col("ended_at")))
    )
    fired_windows = (
        service_metrics(logs, window)
        .join(
            valid_incidents.withColumnRenamed("service", "reported_service"),
            overlaps,
            "left",
        )
        .select("*", thresholds)
        .filter(F.col("errors") * 100 > F.col("events") * F.col("threshold_percent"))
    )
    window_counts = (
        fired_windows.groupBy("threshold_percent", "window_start", "service")
        .agg(F.max("incident_id").alias("incident_id"))
        .groupBy("threshold_percent")
        .agg(
            F.count("*").alias("fired_windows"),
            F.count("incident_id").alias("true_windows"),
        )
    )
    detections = (
        fired_windows.groupBy("threshold_percent", "incident_id")
        .agg(F.min(seconds_between("started_at", "window_end")).alias("delay"))
        .groupBy("threshold_percent")
        .agg(
            F.count("delay").alias("detected"),
            F.avg("delay").alias("mean_delay_seconds"),
        )
    )
    count_columns = ["fired_windows", "true_windows", "incidents", "detected"]
    return (
        valid_incidents.agg(F.count("*").alias("incidents"))
        .select("incidents", thresholds)
        .join(window_counts, "threshold_percent", "left")
        .join(detections, "threshold_percent", "left")
        .fillna(0, count_columns)
        .select("threshold_percent", *count_columns, "mean_delay_seconds")
    )
