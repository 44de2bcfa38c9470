"""The serving tables as Parquet files, partitioned by day."""

from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DateType, StructType

from loglantern.functions.times import DAY_COLUMN, with_day
from loglantern.schemas import BIGINT, TIMESTAMP, TEXT, empty_table, struct
from loglantern.sinks.tables import (
    DEFAULT_TABLE_NAMES,
    LoadResult,
    OutputTable,
    TableNames,
)
from loglantern.sinks.versioned import VersionedTable
from loglantern.storage import Folder, generate_unique_name

# Spark's streaming file sink lists its committed files in this folder.
SINK_METADATA_DIR = "_spark_metadata"


@dataclass(frozen=True)
class FileStore:
    """Stores each table under ``<root>/<table>/live`` and ``<root>/<table>/history``.

    They are separate because readers of a streaming sink's folder see only that stream's files.
    After a rebuild, ``<root>/<table>/rebuilt`` supersedes the rows both held at that time.
    """

    spark: SparkSession
    root: str
    names: TableNames = DEFAULT_TABLE_NAMES

    screened_fields = ()

    def screen(self, logs: DataFrame) -> tuple[DataFrame, None]:
        """Accept all logs, since files have no column constraints."""
        return logs, None

    def history(self, table: OutputTable) -> VersionedTable:
        """Return the versioned table that holds backfilled rows."""
        return VersionedTable(self.spark, self._path(table, "history"), DAY_COLUMN)

    def rebuilt(self, table: OutputTable) -> VersionedTable:
        """Return the versioned table that holds rebuilt rows."""
        return VersionedTable(self.spark, self._path(table, "rebuilt"), DAY_COLUMN)

    def replace_history(
        self, table: OutputTable, df: DataFrame, origin: str = ""
    ) -> LoadResult:
        """Overwrite the table's history rows with ``df``. Readers see the old rows until commit."""
        history = self.history(table)
        backfill_id = generate_unique_name("backfill")
        row_count = history.replace(
            _with_storage_columns(table, df), origin=origin, backfill=backfill_id
        )
        return LoadResult(history.read(), row_count)

    def history_origin(self, table: OutputTable) -> str | None:
        """Return the latest backfill's ``origin``."""
        return self.history(table).mark("origin")

    def rebuild(
        self, table: OutputTable, df: DataFrame, settings: dict[str, Any]
    ) -> DataFrame:
        """Supersede all current rows of a ``dated`` table with ``df`` and return the new rows."""
        max_created_at = (
            self._live(table).agg(F.unix_micros(F.max("created_at"))).first()[0]
        )
        rebuilt = self.rebuilt(table)
        rebuilt.replace(
            _with_storage_columns(table, df),
            live_until=max_created_at or 0,
            settings=settings,
        )
        return table.own_columns(rebuilt.read())

    def live_writer(
        self, table: OutputTable, df: DataFrame, checkpoint: str
    ) -> DataStreamWriter:
        """Return a writer for Spark's built-in file sink, which skips already committed batches."""
        path = self._path(table, "live")
        has_checkpoint = Folder(self.spark, checkpoint).has("metadata")
        if (
            not has_checkpoint
            and Folder(self.spark, f"{path}/{SINK_METADATA_DIR}").names()
        ):
            # A new stream's batch IDs restart at zero, so the sink would silently skip its batches.
            raise ValueError(
                f"{path} belongs to a stream whose checkpoint is not {checkpoint}"
            )
        writer = _with_storage_columns(table, df).writeStream.format("parquet")
        return writer.partitionBy(DAY_COLUMN).option("path", path)

    def read(self, table: OutputTable) -> DataFrame:
        """Return the union of live and history rows, substituting rebuilt rows where they apply."""
        schema = _stored_schema(table)
        rebuilt = self.rebuilt(table)
        live_df = self._live(table)
        history_df = self.history(table).read(schema)
        if rebuilt.current() is None:
            return live_df.unionByName(history_df)
        new_live_df = live_df.filter(
            F.unix_micros("created_at") > rebuilt.mark("live_until")
        )
        if "window_end" in schema.names:
            return _merge_rebuilt_windows(
                rebuilt.read(schema), new_live_df, live_df.unionByName(history_df)
            )
        return rebuilt.read(schema).unionByName(new_live_df)

    def settle_live(self, table: OutputTable) -> VersionedTable:
        """Copy new live rows to a versioned table that, unlike the file sink, can be rewritten."""
        settled_table = self._settled(table)
        pending_df = self._streamed(table, settled_table)
        if max_written_at := pending_df.agg(F.max("written_at")).first()[0]:
            settled_table.append(
                pending_df.drop("written_at"), live_until=max_written_at
            )
        return settled_table

    def _settled(self, table: OutputTable) -> VersionedTable:
        return VersionedTable(self.spark, self._path(table, "settled"), DAY_COLUMN)

    def _live(self, table: OutputTable) -> DataFrame:
        settled_table = self._settled(table)
        pending_df = self._streamed(table, settled_table).drop("written_at")
        return (
            pending_df.unionByName(settled_table.read())
            if settled_table.current()
            else pending_df
        )

    def _streamed(self, table: OutputTable, settled_table: VersionedTable) -> DataFrame:
        """Read sink rows not yet copied to ``settled_table``, with their file modification time."""
        path = self._path(table, "live")
        schema = _stored_schema(table)
        if not Folder(self.spark, path).has(SINK_METADATA_DIR):
            return empty_table(self.spark, struct(schema, written_at=BIGINT))
        written_at = F.unix_micros("_metadata.file_modification_time")
        df = (
            self.spark.read.schema(schema)
            .parquet(path)
            .withColumn("written_at", written_at)
        )
        high_water_mark = settled_table.mark("live_until")
        return (
            df.filter(F.col("written_at") > high_water_mark) if high_water_mark else df
        )

    def _path(self, table: OutputTable, subdir: str) -> str:
        return f"{self.root}/{self.names.of(table)}/{subdir}"


def _merge_rebuilt_windows(
    rebuilt_df: DataFrame, new_live_df: DataFrame, original_df: DataFrame
) -> DataFrame:
    """Combine rebuilt windows before the cutover with live and history windows from then on.

    The cutover is the first window the stream closed after the rebuild. Windows that were open
    during the rebuild appear in both inputs and must be counted only once.
    """
    resume_start = new_live_df.agg(F.min("window_start")).scalar()
    overlap_start = (
        rebuilt_df.filter(F.col("window_end") > resume_start)
        .agg(F.min("window_start"))
        .scalar()
    )
    is_after_cutover = F.coalesce(
        F.col("window_start") >= F.least(resume_start, overlap_start), F.lit(False)
    )
    return rebuilt_df.filter(~is_after_cutover).unionByName(
        original_df.filter(is_after_cutover)
    )


def _with_storage_columns(table: OutputTable, df: DataFrame) -> DataFrame:
    """Add storage columns. Random IDs avoid coordination between tasks, batches or jobs."""
    audit_columns = ["current_timestamp() AS created_at"] if table.dated else []
    base_df = table.own_columns(df).selectExpr("uuid() AS id", "*", *audit_columns)
    output_df = with_day(base_df, table.time_column)
    # Derived tables are small, so rebalance to avoid writing one file per task and day.
    return (
        output_df.hint("rebalance", DAY_COLUMN)
        if table.dated and not df.isStreaming
        else output_df
    )


def _stored_schema(table: OutputTable) -> StructType:
    audit_fields = {"created_at": TIMESTAMP} if table.dated else {}
    return struct(
        struct(id=TEXT), table.schema, **audit_fields, **{DAY_COLUMN: DateType()}
    )
