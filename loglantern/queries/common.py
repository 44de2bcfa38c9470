"""Shared helpers for the ready-to-run jobs."""

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame, SparkSession

from loglantern.operators import ingest
from loglantern.plans.staging import new_staging_path
from loglantern.sinks.database import Database, DatabaseStore
from loglantern.sinks.files import FileStore
from loglantern.sinks.tables import DEFAULT_TABLE_NAMES, OutputTable, TableNames
from loglantern.sinks.versioned import VersionedTable
from loglantern.sources.live import CapturedTopic
from loglantern.sources.replay import PacedReplay
from loglantern.sources.tables import read_table, table_path
from loglantern.storage import Folder
from loglantern.streaming.control import StreamRunner


class Workspace:
    """A job's output directory, containing its tables and streaming checkpoints."""

    def __init__(
        self,
        spark: SparkSession,
        output: str | None,
        job: str,
        names: TableNames = DEFAULT_TABLE_NAMES,
    ):
        self.spark = spark
        self.root = str(output).rstrip("/") if output else new_staging_path(spark, job)
        self.store = FileStore(spark, self.root, names)
        self.streams = StreamRunner(self.path("checkpoints"), catch_up=True)

    def path(self, name: str) -> str:
        """Return the path of ``name`` under the workspace root."""
        return f"{self.root}/{name}"

    def table(self, name: str, partition_by: str | None = None) -> VersionedTable:
        """Return a versioned table in the workspace."""
        return VersionedTable(self.spark, self.path(name), partition_by)

    def save(
        self, rows: DataFrame, name: str, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite a table with ``rows`` and read it back."""
        table = self.table(name, partition_by)
        table.replace(rows)
        return table.read()

    def read(self, table: OutputTable) -> DataFrame:
        """Read a table from the store, excluding store-generated columns."""
        return table.own_columns(self.store.read(table))

    def database_store(self, database: Database | None) -> DatabaseStore:
        """Return a store for the serving tables. Local mode defaults to an embedded database."""
        database = database or Database.embedded(self.spark, self.path("database"))
        return DatabaseStore(self.spark, database, side_output=self.store)

    def topic(self, data_dir: str, name: str = "log_topic") -> CapturedTopic:
        """Return a topic in ``data_dir`` as a streaming source that picks up new files."""
        self._pin_topic(capped=False)
        return CapturedTopic(table_path(data_dir, name))

    def replay(self, data_dir: str) -> PacedReplay:
        """Return a source that replays the topic in ``data_dir`` in size-limited batches."""
        self._pin_topic(capped=True)
        return PacedReplay(
            read_table(self.spark, data_dir, "log_topic"), self.path("replay")
        )

    def deliveries(
        self, data_dir: str, max_batch_size: int | None
    ) -> Iterable[CapturedTopic]:
        """Return one topic source for each catch-up run of a stream."""
        return (
            [self.topic(data_dir)]
            if max_batch_size is None
            else self.replay(data_dir).deliveries(max_batch_size)
        )

    def _pin_topic(self, capped: bool) -> None:
        """Pin the source mode: a resumed stream would reprocess all records if its path changed."""
        Folder(self.spark, self.root).pin("topic", capped=capped)


def read_combined_logs(
    spark: SparkSession, data_dir: str, fields: Collection[str]
) -> DataFrame:
    """Union topic and historical logs, tagged by ``source``, decoding ``fields`` from payloads."""
    return ingest.union_sources(
        ingest.logs_from_payloads(
            read_table(spark, data_dir, "log_topic"), fields=fields
        ),
        ingest.logs_from_documents(read_table(spark, data_dir, "log_documents")),
    )
