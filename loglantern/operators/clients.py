"""Traffic analysis by user, session and client IP address."""

import math
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglantern.functions.conditions import null_if_empty, is_error, is_non_empty
from loglantern.functions.times import shift_timestamp, utc_date
from loglantern.plans.ordering import with_running_total
from loglantern.plans.sessions import with_session

VISIT_GAP = timedelta(minutes=30)
PEAK_SPAN = timedelta(seconds=60)

# A sketch of 2**14 registers takes at most 16 KB and has a standard error of 0.8%.
USER_SKETCH_BITS = 14

# Per-task IP sketches are pre-merged in this many groups so no single task merges them all.
SKETCH_MERGE_GROUPS = 512


def user_visits(logs: DataFrame, gap: timedelta = VISIT_GAP) -> DataFrame:
    """Sessionize logs into one row per user visit, splitting on inactivity longer than ``gap``."""
    user_logs = logs.filter(is_non_empty("user_id")).select(
        "id", "event_time", "user_id", "request_id", is_error().alias("failed")
    )
    return (
        with_session(user_logs, ["user_id"], gap, "visit")
        .groupBy("user_id", "visit")
        .agg(
            F.min("event_time").alias("started_at"),
            F.max("event_time").alias("ended_at"),
            F.count("*").alias("logs"),
            F.count_distinct(null_if_empty("request_id")).alias("requests"),
            F.count_if("failed").alias("errors"),
            F.max_by("failed", F.struct("event_time", "id")).alias("ended_on_error"),
        )
        .drop("visit")
    )


def client_rate_peaks(logs: DataFrame, window: timedelta = PEAK_SPAN) -> DataFrame:
    """Return each IP's peak log count in a sliding ``window`` and when it was first reached.

    Each log increments a running count at its event time and decrements it ``window`` later, so
    the cost does not depend on the number of logs per window. Decrements sort first on ties.
    """
    deltas = F.array(
        F.struct(F.col("event_time").alias("at"), F.lit(1).alias("change")),
        F.struct(
            shift_timestamp("event_time", window).alias("at"), F.lit(-1).alias("change")
        ),
    )
    events = logs.filter(is_non_empty("ip")).select("ip", "id", F.inline(deltas))
    counts = with_running_total(
        events, ["ip"], ["at", "change", "id"], F.col("change"), "load"
    )
    peak = F.min(F.struct((-F.col("load")).alias("negated_load"), "at"))
    return (
        counts.filter(F.col("change") == 1)
        .groupBy("ip")
        .agg(
            F.count("*").alias("logs"),
            (-peak["negated_load"]).alias("peak_logs"),
            peak["at"].alias("peak_at"),
        )
    )


def find_heavy_hitters(
    logs: DataFrame, share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find the IPs with at least ``share`` of all logs, using a frequent-items sketch.

    Takes one scan and does not shuffle by IP. Count error is at most ``tolerance`` times the total,
    and no IP with a share below ``share - tolerance`` is returned.
    """
    # The sketch's error is at most 3.5 / slots, and its maximum load factor is 0.75.
    max_items = math.ceil(0.75 * 3.5 / (tolerance / 2))
    top_k = math.ceil(1 / (share - tolerance))
    partial_sketches = (
        logs.filter(is_non_empty("ip"))
        .groupBy((F.spark_partition_id() % SKETCH_MERGE_GROUPS).alias("group"))
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col("ip"), F.lit(max_items)
            ).alias("sketch"),
            F.count("*").alias("logs"),
        )
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), F.lit(max_items)
    )
    return (
        # Spark cannot merge zero sketches; grouping by a constant returns no rows on empty input.
        partial_sketches.groupBy(F.lit("all"))
        .agg(
            F.call_function("approx_top_k_estimate", merged_sketch, F.lit(top_k)).alias(
                "top"
            ),
            F.sum("logs").alias("total_logs"),
        )
        .select(F.inline("top").alias("ip", "estimated_logs"), "total_logs")
        .filter(
            F.col("estimated_logs") >= (share - tolerance / 2) * F.col("total_logs")
        )
    )


def daily_user_sketches(logs: DataFrame) -> DataFrame:
    """Count signed-in users' logs and build a HyperLogLog user sketch per service and day."""
    return (
        logs.filter(is_non_empty("user_id"))
        .groupBy("service", utc_date("event_time").alias("log_date"))
        .agg(
            F.count("*").alias("logs"),
            F.hll_sketch_agg("user_id", USER_SKETCH_BITS).alias("users"),
        )
    )


def daily_and_weekly_users(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing seven-day distinct users from the daily sketches."""
    week = (
        Window.partitionBy("service")
        .orderBy(F.unix_date("log_date"))
        .rangeBetween(-6, 0)
    )
    return sketches.select(
        "service",
        "log_date",
        "logs",
        F.hll_sketch_estimate("users").alias("day_users"),
        F.hll_sketch_estimate(F.hll_union_agg("users").over(week)).alias("week_users"),
    )


def estimate_users_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate distinct users per service from ``start_date`` to ``end_date``, inclusive."""
    return (
        sketches.filter(F.col("log_date").between(start_date, end_date))
        .groupBy("service")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("users")).alias("users"))
    )
