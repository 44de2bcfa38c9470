"""Traffic, error and latency metrics per service and window."""

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglantern.functions.conditions import is_error
from loglantern.functions.times import (
    DAY,
    EPOCH,
    HOUR,
    MINUTE,
    floor_to_period,
    instant,
    format_interval,
    to_micros,
    period_number,
    seconds_between,
    shift_timestamp,
)

# Allowed lateness: how long a streaming window stays open for out-of-order logs.
GRACE = timedelta(minutes=5)

# Log columns required to compute metrics, in addition to the event time.
METRIC_FIELDS = ("service", "status", "latency_ms")

ROLLUP_GRAINS = {"hour": HOUR, "day": DAY}


def _additive_aggregates() -> dict[str, Column]:
    """Return the partial aggregates for a window's metrics. Unlike means, these can be summed."""
    return {
        "events": F.count("*"),
        "errors": F.count_if(is_error()),
        "latency_sum": F.sum(F.col("latency_ms").cast("double")),
        "latency_count": F.count("latency_ms"),
    }


def _alias_aggregates(aggregates: dict[str, Column]) -> list[Column]:
    return [aggregate.alias(name) for name, aggregate in aggregates.items()]


def window_sums(
    logs: DataFrame,
    window: timedelta = MINUTE,
    by: Sequence[str] = ("service",),
    **extra: Column
) -> DataFrame:
    """Compute additive counts and sums, plus any ``extra`` aggregates, per tumbling window."""
    start = floor_to_period("event_time", window).alias("window_start")
    return logs.groupBy(start, *by).agg(
        *_alias_aggregates(_additive_aggregates() | extra)
    )


def merge_sums(
    sums: DataFrame, by: Sequence[str] = ("service",), **extra: Column
) -> DataFrame:
    """Merge partial aggregates from ``window_sums`` that share a window and grouping key."""
    totals = {name: F.sum(name) for name in _additive_aggregates()}
    return sums.groupBy("window_start", *by).agg(*_alias_aggregates(totals | extra))


def metrics_from_sums(
    sums: DataFrame, window: timedelta = MINUTE, keep: Sequence[str] = ()
) -> DataFrame:
    """Convert window sums to the metric table schema, followed by the ``keep`` columns."""
    return sums.select(
        "window_start",
        shift_timestamp("window_start", window).alias("window_end"),
        "service",
        "events",
        "errors",
        F.try_divide("latency_sum", "latency_count").alias("latency_ms"),
        *keep,
    )


def service_metrics(
    logs: DataFrame,
    window: timedelta = MINUTE,
    slide: timedelta | None = None,
    allowed_lateness: timedelta = GRACE,
) -> DataFrame:
    """Compute event count, server error count and mean latency per service and non-empty window.

    Windows overlap if ``slide`` is shorter than ``window``. For streaming input, a window closes
    once the latest event time is ``allowed_lateness`` past its end; later arrivals are dropped.
    """
    slide = slide or window
    if not timedelta(0) < slide <= window:
        raise ValueError(
            "window and slide must be positive, and the slide at most the window"
        )
    if logs.isStreaming:
        sums = _watermarked_sums(logs, window, slide, allowed_lateness)
    elif slide == window:
        sums = window_sums(logs, window)
    else:
        # Pre-aggregate into panes to avoid replicating raw logs across overlapping windows.
        pane = timedelta(microseconds=math.gcd(to_micros(window), to_micros(slide)))
        start = _window_start("window_start", window, slide)
        sums = merge_sums(window_sums(logs, pane).withColumn("window_start", start))
    return metrics_from_sums(sums, window)


def _window_start(time_col: str, window: timedelta, slide: timedelta) -> Column:
    return F.window(time_col, format_interval(window), format_interval(slide))["start"]


def _watermarked_sums(
    logs: DataFrame, window: timedelta, slide: timedelta, allowed_lateness: timedelta
) -> DataFrame:
    """Compute windowed sums over a stream with a watermark.

    Spark's watermark starts at the Unix epoch and would drop pre-1970 events even in the first
    batch. The watermark is therefore set on a derived ``clock`` column: the event time, shifted
    into the window's first slide interval and clamped to be no earlier than the epoch.
    """
    offset = F.pmod(F.unix_micros("event_time"), F.lit(to_micros(slide)))
    clamped = F.greatest(
        F.timestamp_micros(F.unix_micros("window_start") + offset), instant(EPOCH)
    )
    return (
        logs.withColumn("window_start", _window_start("event_time", window, slide))
        .withColumn("clock", clamped)
        .withWatermark("clock", format_interval(allowed_lateness + window - slide))
        .groupBy(F.window("clock", format_interval(slide)), "window_start", "service")
        .agg(*_alias_aggregates(_additive_aggregates()))
    )


def combined_metrics(combined_logs: DataFrame, window: timedelta = MINUTE) -> DataFrame:
    """Compute metrics across both log sources, with the live source's count as ``live_events``."""
    sums = window_sums(
        combined_logs, window, live_events=F.count_if(F.col("source") == "live")
    )
    return metrics_from_sums(sums, window, keep=["live_events"])


def with_rates(metrics: DataFrame) -> DataFrame:
    """Add ``events_per_sec`` and ``error_rate``; each is null where undefined."""
    seconds = seconds_between("window_start", "window_end")
    return metrics.withColumns(
        {
            "events_per_sec": F.when(seconds > 0, F.col("events") / seconds),
            "error_rate": F.try_divide("errors", "events"),
        }
    )


def roll_up(metrics: DataFrame) -> DataFrame:
    """Roll up each service's metrics by hour and day, weighting mean latency by event count."""
    measured_events = F.when(F.col("latency_ms").isNotNull(), F.col("events"))
    window_totals = metrics.groupBy("window_start", "service").agg(
        F.sum("events").alias("events"),
        F.sum("errors").alias("errors"),
        F.sum(F.col("latency_ms") * F.col("events")).alias("latency_sum"),
        F.sum(measured_events).alias("latency_count"),
    )
    periods = [
        F.struct(
            F.lit(grain).alias("grain"),
            floor_to_period("window_start", duration).alias("period_start"),
        )
        for grain, duration in ROLLUP_GRAINS.items()
    ]
    return (
        window_totals.select("*", F.inline(F.array(*periods)))
        .groupBy("grain", "period_start", "service")
        .agg(
            F.sum("events").alias("events"),
            F.sum("errors").alias("errors"),
            F.try_divide(F.sum("errors"), F.sum("events")).alias("error_rate"),
            F.try_divide(F.sum("latency_sum"), F.sum("latency_count")).alias(
                "weighted_latency_ms"
            ),
            F.max("events").alias("peak_events"),
        )
    )


def fill_gaps(metrics: DataFrame) -> DataFrame:
    """Return a row for every minute between each service's first and last metric of the day.

    Missing minutes get zero counts and a forward-filled latency.
    """
    measurement_id = F.when(F.col("latency_ms").isNotNull(), F.col("id"))
    minute_metrics = metrics.groupBy(
        "service",
        period_number("window_start", DAY).alias("day"),
        period_number("window_start", MINUTE).alias("reported"),
    ).agg(
        F.sum("events").alias("events"),
        F.sum("errors").alias("errors"),
        F.max_by("latency_ms", measurement_id).alias("latency_ms"),
    )
    # Each window partition has at most 1,440 rows, regardless of traffic volume.
    day_window = Window.partitionBy("service", "day").orderBy("reported")
    running_window = day_window.rowsBetween(Window.unboundedPreceding, 0)
    is_filled = F.col("minute") != F.col("reported")
    return (
        minute_metrics.withColumns(
            {
                "until": F.coalesce(
                    F.lead("reported").over(day_window) - 1, F.col("reported")
                ),
                "last_latency_ms": F.last("latency_ms", ignorenulls=True).over(
                    running_window
                ),
            }
        )
        .withColumn("minute", F.explode(F.sequence("reported", "until")))
        .select(
            "service",
            F.timestamp_micros(F.col("minute") * to_micros(MINUTE)).alias(
                "window_start"
            ),
            is_filled.alias("filled"),
            F.when(is_filled, 0).otherwise(F.col("events")).alias("events"),
            F.when(is_filled, 0).otherwise(F.col("errors")).alias("errors"),
            "last_latency_ms",
        )
    )
