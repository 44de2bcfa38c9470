"""Start, monitor and stop groups of streaming queries."""

import json
import logging
import zlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from loglantern.functions.times import format_interval
from loglantern.plans.skew import get_shuffle_partitions
from loglantern.session import session_settings
from loglantern.sinks.tables import OutputTable, Store
from loglantern.storage import Folder

log = logging.getLogger(__name__)

POLL_SECONDS = 0.5

# A cluster that is still starting up reports fewer cores than it will have.
MIN_STATE_PARTITIONS = 8


@dataclass(frozen=True)
class StreamRunner:
    """Starts streaming queries, each with its own checkpoint under ``checkpoint_root``.

    With ``catch_up``, a query processes all available data and then terminates. Otherwise it
    triggers a batch every ``trigger_interval`` until it is stopped.

    ``state_partitions`` is fixed on a query's first run. Every batch commits every partition, so
    it defaults to the cluster's core count, not the far higher shuffle partition count of a large
    batch job. ``pinned_settings`` are also fixed on the first run, as saved state depends on them.
    """

    checkpoint_root: str
    trigger_interval: timedelta = timedelta(seconds=30)
    catch_up: bool = False
    state_partitions: int | None = None

    def append(
        self,
        df: DataFrame,
        store: Store,
        table: OutputTable,
        **pinned_settings: timedelta,
    ) -> StreamingQuery:
        """Start a query that appends a streaming DataFrame to a table."""
        spark = df.sparkSession
        self._pin(spark, table.name, pinned_settings)
        observed_df = df.observe("written", F.count("*").alias("rows"))
        writer = store.live_writer(table, observed_df, self._checkpoint(table.name))
        cores = max(spark.sparkContext.defaultParallelism, MIN_STATE_PARTITIONS)
        num_partitions = self.state_partitions or min(
            cores, get_shuffle_partitions(spark)
        )
        with session_settings(
            spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
        ):
            return self._start(writer, table.name)

    def for_each_batch(
        self,
        df: DataFrame,
        name: str,
        batch_handler: Callable[[DataFrame, int], object],
        **pinned_settings: timedelta,
    ) -> StreamingQuery:
        """Start a query that calls ``batch_handler`` with each micro-batch and its ID."""
        self._pin(df.sparkSession, name, pinned_settings)
        return self._start(df.writeStream.foreachBatch(batch_handler), name)

    def _pin(
        self, spark: SparkSession, name: str, settings: dict[str, timedelta]
    ) -> None:
        """Reject changed settings on restart, as Spark does not detect a new window duration."""
        if settings:
            Folder(spark, self.checkpoint_root).pin(name, **settings)

    def _checkpoint(self, name: str) -> str:
        return f"{self.checkpoint_root}/{name}"

    def _start(self, writer: DataStreamWriter, name: str) -> StreamingQuery:
        if self.catch_up:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=format_interval(self.trigger_interval)
            )
        # Query names must be unique in a session, which may run a job under several checkpoints.
        writer = writer.queryName(
            f"{name}@{zlib.crc32(self.checkpoint_root.encode()):08x}"
        )
        return writer.option("checkpointLocation", self._checkpoint(name)).start()


@dataclass(frozen=True)
class BatchReport:
    """Progress metrics for one micro-batch of one output.

    Spark aggregates before it drops late data, so ``late_groups`` counts groups and not logs.
    """

    output: str
    batch_id: int
    input_rows: int
    written_rows: int | None
    late_groups: int


def get_batch_reports(query: StreamingQuery) -> list[BatchReport]:
    """Return recent batch reports from Spark's progress metrics, without rescanning the data."""
    return _parse_batch_reports(query.recentProgress)


def _parse_batch_reports(
    updates: Iterable[StreamingQueryProgress],
) -> list[BatchReport]:
    """Convert progress updates to batch reports, skipping those Spark emits while idle."""
    reports = []
    for progress in (json.loads(update.json) for update in updates):
        if "addBatch" in progress["durationMs"]:
            written_rows = (
                progress.get("observedMetrics", {}).get("written", {}).get("rows")
            )
            late_groups = sum(
                state["numRowsDroppedByWatermark"]
                for state in progress["stateOperators"]
            )
            output = progress["name"].partition("@")[0]
            reports.append(
                BatchReport(
                    output,
                    progress["batchId"],
                    progress["numInputRows"],
                    written_rows,
                    late_groups,
                )
            )
    return reports


@contextmanager
def stopping(queries: Iterable[StreamingQuery]) -> Iterator[None]:
    """Stop all the queries on exit, even if the block raises."""
    with ExitStack() as stack:
        for query in queries:
            stack.callback(query.stop)
        yield


def supervise_queries(
    *queries: StreamingQuery, check: Callable[[], object] = lambda: None
) -> None:
    """Wait for the queries to terminate, logging each batch.

    If a query fails or ``check`` raises, the remaining queries are stopped and the error propagates.
    """
    last_logged_ids = dict.fromkeys(queries, -1)
    with stopping(queries):
        while last_logged_ids:
            for query in list(last_logged_ids):
                check()
                terminated = query.awaitTermination(POLL_SECONDS)
                last_logged_ids[query] = _log_new_batches(query, last_logged_ids[query])
                if terminated:
                    del last_logged_ids[query]


def _log_new_batches(query: StreamingQuery, last_logged_id: int) -> int:
    progress = query.lastProgress
    if progress is None:
        return last_logged_id
    has_missed_batches = progress.batchId > last_logged_id + 1
    for report in (
        get_batch_reports(query)
        if has_missed_batches
        else _parse_batch_reports([progress])
    ):
        if report.batch_id > last_logged_id:
            log.log(
                logging.WARNING if report.late_groups else logging.INFO, "%s", report
            )
            last_logged_id = report.batch_id
    return max(last_logged_id, progress.batchId - 1)
