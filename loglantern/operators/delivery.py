"""Topic delivery health checks: missing offsets, lag and late-arriving logs."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglantern.functions.conditions import is_error, is_non_empty
from loglantern.functions.times import MINUTE, period_number, seconds_between
from loglantern.operators.ingest import decode_payloads, with_event_time
from loglantern.operators.metrics import GRACE
from loglantern.plans.ordering import with_previous
from loglantern.plans.skew import lookup_join
from loglantern.plans.staging import stage
from loglantern.schemas import RECORD_POSITION

GRACE_CHOICES_MINUTES = (0, 2, 5, 10, 30)
CLOCK_TOLERANCE = timedelta(seconds=30)

# Offsets are unique within a partition, so an offset block holds at most 2**14 records.
OFFSET_BLOCK_BITS = 14


def partition_health(payloads: DataFrame, max_delay: timedelta = GRACE) -> DataFrame:
    """Report volume, offset gaps and logs delayed beyond ``max_delay`` per topic partition.

    Gaps are detected within offset blocks and then between blocks, so a large partition is never
    sorted by a single task.
    """
    with_size = payloads.withColumn("bytes", F.zeroifnull(F.octet_length("value")))
    passthrough_cols = [*RECORD_POSITION, "broker_time", "bytes"]
    records = with_event_time(
        decode_payloads(with_size, passthrough_cols, fields=())
    ).select(
        *RECORD_POSITION,
        "bytes",
        F.shiftright("record_offset", OFFSET_BLOCK_BITS).alias("block"),
        (
            seconds_between("event_time", "broker_time") > max_delay.total_seconds()
        ).alias("delayed"),
    )
    window = Window.partitionBy("topic_partition", "block").orderBy("record_offset")
    block_stats = stage(
        records.withColumn(
            "step", F.col("record_offset") - F.lag("record_offset").over(window)
        )
        .groupBy("topic_partition", "block")
        .agg(
            F.count("*").alias("records"),
            F.min("record_offset").alias("first"),
            F.max("record_offset").alias("last"),
            F.max("step").alias("inner_step"),
            F.sum("bytes").alias("bytes"),
            F.count_if("delayed").alias("delayed"),
        )
    )
    max_offset_delta = F.greatest(
        "inner_step", F.col("first") - F.col("before"), F.lit(1)
    )
    return (
        with_previous(block_stats, ["topic_partition"], ["block"], "last", "before")
        .groupBy("topic_partition")
        .agg(
            F.sum("records").alias("records"),
            F.min("first").alias("first_offset"),
            F.max("last").alias("last_offset"),
            (F.max("last") - F.min("first") - F.sum("records") + 1).alias(
                "missing_offsets"
            ),
            (F.max(max_offset_delta) - 1).alias("longest_gap"),
            F.sum("bytes").alias("payload_bytes"),
            F.sum("delayed").alias("delayed_logs"),
        )
    )


def host_clock_skew(
    logs: DataFrame, tolerance: timedelta = CLOCK_TOLERANCE, min_logs: int = 5
) -> DataFrame:
    """Detect clock skew per host by comparing ``event_time`` with ``broker_time``.

    Delivery lag affects some logs, whereas clock skew affects most of them. A host with at least
    ``min_logs`` is therefore ``ahead`` or ``behind`` if over half are off by ``tolerance`` or more.
    """
    skew_seconds = seconds_between("broker_time", "event_time")
    log_count = F.count("*")
    ahead_count = F.count_if(skew_seconds >= tolerance.total_seconds())
    behind_count = F.count_if(-skew_seconds >= tolerance.total_seconds())
    clock_status = (
        F.when(log_count < min_logs, "unknown")
        .when(2 * ahead_count > log_count, "ahead")
        .when(2 * behind_count > log_count, "behind")
        .otherwise("in_step")
    )
    return (
        logs.filter(is_non_empty("host"))
        .groupBy("host")
        .agg(
            log_count.alias("logs"),
            ahead_count.alias("logs_ahead"),
            behind_count.alias("logs_behind"),
            F.max(skew_seconds).alias("max_lead_seconds"),
            clock_status.alias("clock"),
        )
    )


def late_record_audit(
    logs: DataFrame, grace_periods_minutes: Sequence[int] = GRACE_CHOICES_MINUTES
) -> DataFrame:
    """Count logs whose ``broker_time`` is after their window closed, per service and grace period.

    The watermark follows a running maximum over all logs, but no global sort is needed: a minute
    window closes when the first log arrives whose event time is over the grace period past it.
    """
    arrivals = stage(
        logs.select(
            "service",
            "broker_time",
            period_number("event_time", MINUTE).alias("minute"),
            is_error().alias("failed"),
        )
    )
    close_times = stage(_closing_times(arrivals.rows, grace_periods_minutes))
    lateness_stats = []
    for grace in grace_periods_minutes:
        is_late = F.col("broker_time") > F.col(f"closed_{grace}")
        lateness_stats.append(
            F.struct(
                F.lit(grace).alias("grace_minutes"),
                F.count("*").alias("logs"),
                F.count_if(is_late).alias("late_logs"),
                F.count_if(is_late & F.col("failed")).alias("late_errors"),
            )
        )
    with_row_id = arrivals.rows.withColumn("row", F.monotonically_increasing_id())
    return (
        lookup_join(
            with_row_id,
            close_times,
            ["minute"],
            spread_by=["row"],
            at_most=arrivals.count,
        )
        .groupBy("service")
        .agg(F.array(*lateness_stats).alias("outcomes"))
        .select("service", F.inline("outcomes"))
    )


def _closing_times(
    arrivals: DataFrame, grace_periods_minutes: Sequence[int]
) -> DataFrame:
    """Return each minute's close time per grace period as ``closed_<grace>``, null if still open.

    Each event minute emits two markers: its first arrival, and a probe at the earliest minute that
    would close it. The window function runs over these markers rather than the full logs.
    """
    minute, grace = F.col("minute"), F.col("grace")
    null_timestamp = F.lit(None).cast("timestamp")
    markers = F.array(
        F.struct(minute.alias("at"), F.col("first_arrival").alias("arrival")),
        F.struct((minute + grace + 1).alias("at"), null_timestamp.alias("arrival")),
    )
    lookahead_window = Window.partitionBy("grace").orderBy(F.desc("at"))
    return (
        arrivals.groupBy("minute")
        .agg(F.min("broker_time").alias("first_arrival"))
        .withColumn("grace", F.explode(F.lit(list(grace_periods_minutes))))
        .select("minute", "grace", F.inline(markers))
        .withColumn("closed", F.min("arrival").over(lookahead_window))
        .filter(F.col("arrival").isNull())
        .groupBy("minute")
        .agg(
            *(
                F.min(F.when(grace == period, F.col("closed"))).alias(
                    f"closed_{period}"
                )
                for period in grace_periods_minutes
            )
        )
    )
