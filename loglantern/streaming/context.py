"""Correlate each failure in the stream with other services' logs for the same request."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loglantern.functions.conditions import is_error, is_non_empty
from loglantern.functions.times import (
    to_micros,
    micros_between,
    period_number,
    shift_timestamp,
)
from loglantern.operators.ingest import logs_from_payloads
from loglantern.plans.skew import lookup_join, many_to_many_join
from loglantern.plans.staging import stage
from loglantern.schemas import BIGINT, INT, RECORD_POSITION, TEXT, struct
from loglantern.sinks.versioned import VersionedTable
from loglantern.streaming.control import StreamRunner

CONTEXT_WINDOW = timedelta(seconds=60)

# Each partition of the log history table spans this many context windows.
WINDOWS_PER_PERIOD = 60

# Columns used to salt skewed request IDs. Not every source provides a partition and offset.
SALTED_KEY = ("event_time", "ticket")
CONTEXT_SALTED_KEY = ("context_time", "context_ticket")

PAIR_SCHEMA = struct(
    topic_partition=BIGINT,
    record_offset=BIGINT,
    context_partition=BIGINT,
    context_offset=BIGINT,
    request_id=TEXT,
    service=TEXT,
    context_service=TEXT,
    context_status=INT,
)


class AlertContextSink:
    """Appends each failure/context pair once, in the batch where its second log arrives.

    A stream-stream join would drop logs behind the watermark and send a hot request ID to one task.
    Instead, logs are stored in a narrow history table and each batch reads only nearby partitions.
    """

    def __init__(
        self, spark: SparkSession, path: str, reach: timedelta = CONTEXT_WINDOW
    ):
        self.pairs = VersionedTable(spark, f"{path}/pairs")
        self.seen = VersionedTable(spark, f"{path}/seen", "period")
        self.reach = reach

    def start(self, payloads: DataFrame, runner: StreamRunner) -> StreamingQuery:
        """Start the streaming query that writes to this sink."""
        logs = logs_from_payloads(
            payloads, RECORD_POSITION, ["request_id", "service", "status"]
        )
        traced_logs = logs.filter(
            is_non_empty("request_id") & F.col("service").isNotNull()
        )
        return runner.for_each_batch(
            traced_logs, "alert_context", self.add_batch, reach=self.reach
        )

    def add_batch(self, logs: DataFrame, batch_id: int) -> None:
        """Write the batch's new pairs, then append its logs to the history table."""
        if self.seen.has_batch(batch_id):
            return

        def period_at(offset: timedelta) -> Column:
            return period_number(
                shift_timestamp("event_time", offset), self.reach * WINDOWS_PER_PERIOD
            )

        periods = F.concat(
            F.collect_set(period_at(-self.reach)), F.collect_set(period_at(self.reach))
        )
        extra_cols = {
            "period": period_at(timedelta(0)),
            "ticket": F.monotonically_increasing_id(),
        }
        batch = stage(logs.withColumns(extra_cols), periods=periods)
        if not self.pairs.has_batch(batch_id):
            candidates = batch.rows.withColumn("is_new", F.lit(True))
            if self.seen.current():
                history = self.seen.read(
                    batch.rows.schema, only=batch.measures["periods"]
                )
                requests = batch.rows.select(
                    "request_id", F.lit(False).alias("is_new")
                ).distinct()
                related_logs = lookup_join(
                    history, requests, ["request_id"], spread_by=SALTED_KEY
                )
                candidates = candidates.unionByName(stage(related_logs).rows)
            self.pairs.append(find_new_pairs(candidates, self.reach), batch_id)
        self.seen.append(batch.rows, batch_id)

    def read(self) -> DataFrame:
        """Return all pairs found so far."""
        return self.pairs.read(PAIR_SCHEMA)


def find_new_pairs(logs: DataFrame, reach: timedelta) -> DataFrame:
    """Join failures to other services' logs for the same request, at most ``reach`` apart.

    At least one side must have ``is_new`` set. Distinct (request, service, time bucket) keys are
    joined before individual logs, so logs from the same service are never compared to each other.
    """
    bucketed = logs.withColumn("slot", period_number("event_time", reach))
    failures = bucketed.filter(is_error())
    context_logs = bucketed.select(
        "request_id",
        F.col("topic_partition").alias("context_partition"),
        F.col("record_offset").alias("context_offset"),
        *(
            F.col(name).alias(f"context_{name}")
            for name in ("service", "status", "slot", "is_new")
        ),
        F.col("event_time").alias("context_time"),
        F.col("ticket").alias("context_ticket"),
    )
    failure_keys = ["request_id", "service", "slot", "is_new"]
    context_keys = ["request_id", "context_service", "context_slot", "context_is_new"]
    nearby_buckets = F.explode(F.sequence(F.col("slot") - 1, F.col("slot") + 1))
    key_pairs = (
        failures.select(*failure_keys)
        .distinct()
        .withColumn("context_slot", nearby_buckets)
        .join(
            context_logs.select(*context_keys).distinct(),
            ["request_id", "context_slot"],
        )
        .filter(F.col("service") != F.col("context_service"))
        .filter(F.col("is_new") | F.col("context_is_new"))
    )
    matched_failures = stage(
        lookup_join(failures, key_pairs, failure_keys, spread_by=SALTED_KEY)
    )
    within_window = F.abs(micros_between("event_time", "context_time")) <= to_micros(
        reach
    )
    pairs = many_to_many_join(
        context_logs, matched_failures, context_keys, CONTEXT_SALTED_KEY, SALTED_KEY
    )
    return pairs.filter(within_window).select(*PAIR_SCHEMA.names)
