"""Detect when a host stops logging and when it resumes."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loglantern.functions.conditions import is_non_empty
from loglantern.functions.times import DAY, to_micros, micros_between, period_number
from loglantern.operators.ingest import logs_from_payloads
from loglantern.plans.staging import stage
from loglantern.schemas import TIMESTAMP, TEXT, struct
from loglantern.sinks.versioned import VersionedTable
from loglantern.streaming.control import StreamRunner

SILENCE_THRESHOLD = timedelta(minutes=10)

SILENCE_SCHEMA = struct(host=TEXT, silent_from=TIMESTAMP, resumed_at=TIMESTAMP)

# Partition value for open-ended gaps: a day number greater than that of any valid date.
OPEN_ENDED_SENTINEL = 10**9


class HostSilenceSink:
    """Maintains a table of the gaps longer than ``threshold`` in each host's logs.

    The only state is the gaps, including the unbounded ones before a host's first log and after
    its last. A new log can only shorten, split or remove the gap that contains it. The table is
    partitioned by gap end day, so a batch skips partitions before its earliest log and rewrites
    only those that change.
    """

    def __init__(
        self, spark: SparkSession, path: str, threshold: timedelta = SILENCE_THRESHOLD
    ):
        self.pauses = VersionedTable(spark, f"{path}/pauses", "end_day")
        self.max_quiet = threshold

    def start(self, payloads: DataFrame, runner: StreamRunner) -> StreamingQuery:
        """Start the streaming query that writes to this sink."""
        logs = logs_from_payloads(payloads, fields=["host"]).filter(
            is_non_empty("host")
        )
        return runner.for_each_batch(
            logs, "host_pauses", self.add_batch, gap=self.max_quiet
        )

    def add_batch(self, logs: DataFrame, batch_id: int) -> None:
        """Update the stored gaps from a batch of logs. This operation is idempotent."""
        # No gap within a time bucket can exceed the threshold, so pre-aggregate each to one span.
        spans = stage(
            logs.groupBy(
                "host", period_number("event_time", self.max_quiet).alias("slot")
            )
            .agg(
                F.min("event_time").alias("first_seen"),
                F.max("event_time").alias("last_seen"),
            )
            .drop("slot"),
            first_day=F.min(period_number("first_seen", DAY)),
        )
        if not spans.count:
            return
        days = [
            day
            for day in self.pauses.partitions()
            if int(day) >= spans.measures["first_day"]
        ]
        existing = self.pauses.read(SILENCE_SCHEMA, only=days)
        end_day = F.coalesce(
            period_number("resumed_at", DAY), F.lit(OPEN_ENDED_SENTINEL)
        )
        diff = stage(
            existing.withColumn("holds", F.lit(False))
            .union(
                self._interrupted(existing, spans.rows).withColumn("holds", F.lit(True))
            )
            .groupBy(*SILENCE_SCHEMA.names, end_day.alias("end_day"))
            .agg(
                F.bool_or("holds").alias("holds"), (F.count("*") == 1).alias("changed")
            ),
            changed_days=F.collect_set(F.when(F.col("changed"), F.col("end_day"))),
        )
        if changed_days := diff.measures["changed_days"]:
            gaps = diff.rows.filter(
                F.col("holds") & F.col("end_day").isin(changed_days)
            )
            self.pauses.replace(
                gaps.select(*SILENCE_SCHEMA.names, "end_day"),
                batch_id,
                only=changed_days,
            )

    def _interrupted(self, gaps: DataFrame, new_spans: DataFrame) -> DataFrame:
        """Recompute each host's most recent gaps after adding new activity spans.

        A null start means the gap has no lower bound.
        """
        gap_window = Window.partitionBy("host").orderBy("silent_from")
        existing_spans = gaps.select(
            "host", F.lag("resumed_at").over(gap_window), "silent_from"
        )
        start_sentinels = new_spans.select("host", F.lit(None), F.lit(None))
        span_window = Window.partitionBy("host").orderBy("first_seen")
        return (
            new_spans.union(existing_spans)
            .union(start_sentinels)
            .groupBy("host", "first_seen")
            .agg(F.max("last_seen").alias("last_seen"))
            .select(
                "host",
                F.max("last_seen").over(span_window),
                F.lead("first_seen").over(span_window),
            )
            .toDF(*SILENCE_SCHEMA.names)
            .filter(
                F.coalesce(self._too_long("silent_from", "resumed_at"), F.lit(True))
            )
        )

    def _too_long(self, start: Column | str, end: Column | str) -> Column:
        return micros_between(start, end) > to_micros(self.max_quiet)

    def read(self) -> DataFrame:
        """Return the gaps detected so far. ``resumed_at`` is null while a host is still silent."""
        max_event_time = (
            self.pauses.read(SILENCE_SCHEMA, only=[OPEN_ENDED_SENTINEL])
            .agg(F.max("silent_from"))
            .scalar()
        )
        exceeds_threshold = self._too_long(
            "silent_from", F.coalesce("resumed_at", max_event_time)
        )
        return self.pauses.read(SILENCE_SCHEMA).filter(exceeds_threshold)
