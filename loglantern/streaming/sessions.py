"""Streaming session summaries, emitted after a period of inactivity."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loglantern.functions.conditions import is_error, is_non_empty
from loglantern.functions.times import format_interval, shift_timestamp
from loglantern.operators.ingest import logs_from_payloads
from loglantern.operators.metrics import GRACE
from loglantern.schemas import BIGINT, TIMESTAMP, TEXT, struct
from loglantern.session import session_settings
from loglantern.sinks.tables import OutputTable, Store
from loglantern.streaming.control import StreamRunner

SESSION_GAP = timedelta(minutes=30)

# Spark's watermark starts at 1970 and would drop earlier events even from the first batch, so the
# watermark column is the event time shifted forward by exactly 2,000 years.
EVENT_TIME_OFFSET = timedelta(days=730_485)

STATE_SETTINGS = {
    # Merge sessions within each partition first, to reduce the shuffle size for hot sessions.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    # Open session state grows with traffic, so keep it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

SESSION_SUMMARIES = OutputTable(
    "session_summaries",
    struct(
        session_id=TEXT,
        started_at=TIMESTAMP,
        ended_at=TIMESTAMP,
        logs=BIGINT,
        errors=BIGINT,
        max_latency_ms=BIGINT,
    ),
    "started_at",
)


def start_session_summaries(
    payloads: DataFrame,
    store: Store,
    runner: StreamRunner,
    gap: timedelta = SESSION_GAP,
    watermark_delay: timedelta = GRACE,
) -> StreamingQuery:
    """Append a row per session window once event time is ``gap + watermark_delay`` past its logs."""
    summaries = (
        logs_from_payloads(payloads, fields=["session_id", "status", "latency_ms"])
        .filter(is_non_empty("session_id"))
        .withColumn("clock", shift_timestamp("event_time", EVENT_TIME_OFFSET))
        .withWatermark("clock", format_interval(watermark_delay))
        .groupBy("session_id", F.session_window("clock", format_interval(gap)))
        .agg(
            F.min("event_time").alias("started_at"),
            F.max("event_time").alias("ended_at"),
            F.count("*").alias("logs"),
            F.count_if(is_error()).alias("errors"),
            F.max("latency_ms").alias("max_latency_ms"),
        )
    )
    with session_settings(payloads.sparkSession, STATE_SETTINGS):
        return runner.append(summaries, store, SESSION_SUMMARIES, gap=gap)
