"""Deduplicate streamed raw logs, regardless of how often or how late they are redelivered."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loglantern.functions.times import HOUR, period_number
from loglantern.operators.duplicates import fingerprint
from loglantern.operators.ingest import logs_from_payloads
from loglantern.plans.staging import stage
from loglantern.schemas import LOG
from loglantern.sinks.versioned import VersionedTable
from loglantern.streaming.control import StreamRunner


class DeduplicatingLogSink:
    """Appends only logs that are not already in the table.

    Streaming state would either grow unbounded or miss late duplicates, so batches are anti-joined
    to the table. Duplicates share an event time, so a batch reads only its own hours' fingerprints.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path, "hour")

    def start(self, payloads: DataFrame, runner: StreamRunner) -> StreamingQuery:
        """Start the streaming query that writes to this sink."""
        return runner.for_each_batch(
            logs_from_payloads(payloads), "distinct_logs", self.add_batch
        )

    def add_batch(self, logs: DataFrame, batch_id: int) -> None:
        """Deduplicate the batch and append the logs that are not yet stored."""
        if self.table.has_batch(batch_id):
            return
        keyed_logs = logs.distinct().withColumns(
            {"fingerprint": fingerprint(), "hour": period_number("event_time", HOUR)}
        )
        batch = stage(keyed_logs, hours=F.collect_set("hour"))
        existing = self.table.read(keyed_logs.schema, only=batch.measures["hours"])
        new_logs = batch.rows.join(
            existing.select("fingerprint"), "fingerprint", "left_anti"
        )
        self.table.append(new_logs.withColumn("id", F.expr("uuid()")), batch_id)

    def read(self) -> DataFrame:
        """Return all distinct logs processed so far."""
        return self.table.read(LOG)
