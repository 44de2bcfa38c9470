"""Publish synthetic traffic to a topic to load test the streaming job."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loglantern.operators.ingest import encode_payloads
from loglantern.sources.live import KafkaTopic, PayloadFolder
from loglantern.sources.synthetic import (
    EVENT_INTERVAL,
    generate_log_stream,
    generate_logs,
)
from loglantern.streaming.control import StreamRunner


def publish_backlog(
    spark: SparkSession, topic: KafkaTopic | PayloadFolder, num_rows: int, seed: int = 0
) -> None:
    """Publish ``num_rows`` logs in one batch, with event times leading up to the current time."""
    logs = generate_logs(
        spark, num_rows, datetime.now(UTC) - num_rows * EVENT_INTERVAL, seed=seed
    )
    topic.publish(encode_payloads(logs))


def start_traffic(
    spark: SparkSession,
    topic: KafkaTopic | PayloadFolder,
    runner: StreamRunner,
    rows_per_batch: int,
    seed: int = 0,
) -> StreamingQuery:
    """Start a streaming query that publishes ``rows_per_batch`` logs on every trigger."""

    def publish_batch(payloads: DataFrame, _batch_id: int) -> None:
        topic.publish(payloads)

    payloads = encode_payloads(generate_log_stream(spark, rows_per_batch, seed))
    return runner.for_each_batch(payloads, "traffic", publish_batch)
