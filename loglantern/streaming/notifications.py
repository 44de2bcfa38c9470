"""An outbox of throttled alert notifications, to be consumed by a chat or email sender."""

import logging
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loglantern.functions.conditions import is_alert
from loglantern.functions.times import shift_timestamp
from loglantern.operators.cooldown import COOLDOWN, apply_cooldown
from loglantern.operators.ingest import logs_from_payloads
from loglantern.plans.skew import lookup_join
from loglantern.plans.staging import StagedTable, stage
from loglantern.schemas import BIGINT, TIMESTAMP, INT, RECORD_POSITION, TEXT, struct
from loglantern.sinks.versioned import VersionedTable
from loglantern.streaming.control import StreamRunner

log = logging.getLogger(__name__)

NOTIFICATION_SCHEMA = struct(
    topic_partition=BIGINT,
    record_offset=BIGINT,
    event_time=TIMESTAMP,
    service=TEXT,
    status=INT,
    latency_ms=BIGINT,
    msg=TEXT,
    request_id=TEXT,
    host=TEXT,
)
COUNT_COLUMNS = ("notified", "suppressed", "late")
SERVICE_STATE_SCHEMA = struct(
    service=TEXT, notified_at=TIMESTAMP, **dict.fromkeys(COUNT_COLUMNS, BIGINT)
)


class ThrottledNotificationSink:
    """Appends an alert only if it is at least ``cooldown`` after its service's last notification.

    The cooldown uses event time capped at arrival time, so future timestamps caused by clock skew
    cannot suppress a service's alerts.

    Notifications cannot be retracted, so an alert older than the last notification is skipped and
    counted as ``late``, even if it would have been selected in an earlier batch.
    """

    def __init__(self, spark: SparkSession, path: str, cooldown: timedelta = COOLDOWN):
        self.outbox = VersionedTable(spark, f"{path}/outbox")
        self.latest = VersionedTable(spark, f"{path}/latest")
        self.wait = cooldown

    def start(self, payloads: DataFrame, runner: StreamRunner) -> StreamingQuery:
        """Start the streaming query that writes to the outbox."""
        logs = logs_from_payloads(
            payloads, [*RECORD_POSITION, "broker_time"], NOTIFICATION_SCHEMA.names
        )
        alerts = logs.filter(is_alert()).withColumn(
            "time", F.least("event_time", "broker_time")
        )
        return runner.for_each_batch(alerts, "notifications", self.add_batch)

    def add_batch(self, alerts: DataFrame, batch_id: int) -> None:
        """Append the batch's notifications to the outbox, then update the per-service state."""
        if self.latest.has_batch(batch_id):
            return
        state = self.tally()
        classified = stage(
            self._judge(alerts, stage(state.select("service", "notified_at"))),
            **{name: F.count_if(F.col("outcome") == name) for name in COUNT_COLUMNS},
        )
        is_notified = F.col("outcome") == "notified"
        if not self.outbox.has_batch(batch_id):
            self.outbox.append(
                classified.rows.filter(is_notified).select(*NOTIFICATION_SCHEMA.names),
                batch_id,
            )
        outcome_flags = (
            (F.col("outcome") == name).cast("bigint") for name in COUNT_COLUMNS
        )
        updated_state = (
            state.union(
                classified.rows.select(
                    "service", F.when(is_notified, F.col("time")), *outcome_flags
                )
            )
            .groupBy("service")
            .agg(F.max("notified_at"), *map(F.sum, COUNT_COLUMNS))
        )
        self.latest.replace(updated_state.toDF(*SERVICE_STATE_SCHEMA.names), batch_id)
        log.info("alerts of batch %d: %s", batch_id, classified.measures)

    def _judge(self, alerts: DataFrame, last_notified: StagedTable) -> DataFrame:
        """Classify each alert by adding an ``outcome``, which is one of ``COUNT_COLUMNS``."""
        # Break ties by partition and offset. The generated ID distinguishes records without them.
        alert_id = F.struct(*RECORD_POSITION, F.monotonically_increasing_id())
        joined = lookup_join(
            alerts,
            last_notified,
            ["service"],
            spread_by=NOTIFICATION_SCHEMA.names,
            how="left",
        )
        staged_alerts = stage(joined.withColumn("id", alert_id)).rows
        in_cooldown = F.coalesce(
            F.col("time") < shift_timestamp("notified_at", self.wait), F.lit(False)
        )
        eligible = staged_alerts.filter(~in_cooldown).withColumn(
            "event_time", F.col("time")
        )
        selected = apply_cooldown(eligible, self.wait).selectExpr(
            "log_id AS id", "true AS chosen"
        )
        outcome = (
            F.when(F.col("chosen"), "notified")
            .when(F.col("time") < F.col("notified_at"), "late")
            .otherwise("suppressed")
        )
        return staged_alerts.join(selected, "id", "left").withColumn("outcome", outcome)

    def tally(self) -> DataFrame:
        """Return each service's last notification time and alert counts by outcome."""
        return self.latest.read(SERVICE_STATE_SCHEMA)

    def read(self) -> DataFrame:
        """Return all notifications written so far."""
        return self.outbox.read(NOTIFICATION_SCHEMA)
