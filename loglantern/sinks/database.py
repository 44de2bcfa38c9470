"""The serving tables in a relational database, written and read through Spark's JDBC source."""

import json
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, closing, contextmanager
from dataclasses import dataclass, field
from datetime import datetime
from typing import Any
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructField

from loglantern import schemas
from loglantern.functions.times import TimeRange
from loglantern.operators.limits import TEXT_WIDTHS, fits_limits, contains_nul
from loglantern.plans.staging import is_local, stage
from loglantern.sinks.files import FileStore
from loglantern.sinks.tables import RAW_LOGS, SERVING_TABLES, LoadResult, OutputTable
from loglantern.storage import Folder, Journal, generate_unique_name

HISTORY_LOAD = "history"
WRITE_ATTEMPTS = 3
FETCH_SIZE = 10_000

# JDBC's calendar omits the ten days of the Gregorian cutover and would shift their timestamps.
CALENDAR_GAP = TimeRange(
    datetime(1582, 10, 5), datetime(1582, 10, 14, 23, 59, 59, 999_999)
)

EMBEDDED_SETTINGS = {
    # Errors are raised as exceptions, so Derby needs no log file in the working directory.
    "derby.stream.error.method": "java.io.OutputStream.nullOutputStream",
    # Tuned for bulk loads: preallocate IDs and flush the transaction log in large chunks.
    "derby.language.sequence.preallocator": "100000",
    "derby.storage.logBufferSize": "1048576",
    "derby.storage.checkpointInterval": "128000000",
}

SQL_TYPES = {
    schemas.TIMESTAMP: "TIMESTAMP",
    schemas.INT: "INT",
    schemas.BIGINT: "BIGINT",
    schemas.DOUBLE: "DOUBLE PRECISION",
}


@dataclass(frozen=True)
class Dialect:
    """Database-specific JDBC driver, type mappings and constraints."""

    jdbc_class: str
    text_type: str
    sized_text: bool
    stores_nul: bool

    def accepts(self) -> Column:
        """Return a predicate for logs the tables can store. Invalid logs would block the stream."""
        is_valid = fits_limits() & ~CALENDAR_GAP.holds("event_time").eqNullSafe(True)
        return is_valid if self.stores_nul else is_valid & ~contains_nul()

    def column_type(self, table: OutputTable, column: StructField) -> str:
        """Return the SQL type for a column in the table's schema."""
        if column.dataType == schemas.TEXT:
            width = TEXT_WIDTHS.get(column.name) if self.sized_text else None
            return f"VARCHAR({width})" if width else self.text_type
        if table is RAW_LOGS and column.name == "latency_ms":
            return "INT"
        return SQL_TYPES[column.dataType]

    def create_table(self, table: OutputTable, name: str | None = None) -> str:
        """Build the CREATE TABLE statement. The database generates ``id`` and ``created_at``."""
        columns = ['"id" BIGINT GENERATED BY DEFAULT AS IDENTITY PRIMARY KEY']
        columns += [
            f'"{column.name}" {self.column_type(table, column)}'
            for column in table.schema
        ]
        if table.dated:
            columns.append('"created_at" TIMESTAMP DEFAULT CURRENT_TIMESTAMP')
        return f"CREATE TABLE {name or table.name} ({', '.join(columns)})"


DIALECTS = {
    "postgresql": Dialect(
        "org.postgresql.Driver", "TEXT", sized_text=True, stores_nul=False
    ),
    # Spark binds null strings as CLOB for Derby, which VARCHAR columns reject.
    "derby": Dialect(
        "org.apache.derby.jdbc.EmbeddedDriver",
        "CLOB",
        sized_text=False,
        stores_nul=True,
    ),
}


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. ``properties`` holds credentials and Spark's JDBC options."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8

    @classmethod
    def embedded(cls, spark: SparkSession, path: str) -> "Database":
        """Configure an in-process Derby database, which remote executors cannot reach.

        The database is stored at ``path`` if the path is local, and in memory otherwise.
        """
        if not is_local(spark):
            raise ValueError(
                "an embedded database needs a local session; pass a connection"
            )
        for key, value in EMBEDDED_SETTINGS.items():
            spark._jvm.System.setProperty(key, value)
        uri = urlsplit(path)
        storage = "directory" if uri.scheme in ("", "file") else "memory"
        return cls(f"jdbc:derby:{storage}:{uri.path};create=true")

    @property
    def dialect(self) -> Dialect:
        """The dialect for the JDBC URL's subprotocol."""
        subprotocol = self.url.removeprefix("jdbc:").partition(":")[0]
        if subprotocol not in DIALECTS:
            raise ValueError(
                f"unsupported database {subprotocol!r}; use one of {sorted(DIALECTS)}"
            )
        return DIALECTS[subprotocol]


class DatabaseStore:
    """Stores the serving tables in a database, using the table names from ``side_output``.

    All other tables, such as the rejected logs table, are written to files.

    Every row carries the ``load_id`` of the backfill or micro-batch that wrote it. A batch first
    deletes rows from its earlier attempts. A backfill deletes the previous backfill only after its
    own load completes. This makes replays and reruns idempotent and prevents data loss on failure.
    """

    screened_fields = tuple(schemas.LOG.names)

    def __init__(self, spark: SparkSession, database: Database, side_output: FileStore):
        self.spark = spark
        self.database = database
        self.side_output = side_output
        self.names = side_output.names
        for table in SERVING_TABLES:
            self.create_if_missing(table)

    def create_if_missing(self, table: OutputTable) -> None:
        """Create a table, or add ``load_id`` to an existing one that lacks it."""
        name = self.names.of(table)
        with self._transaction() as connection:
            existing_columns = _get_column_names(connection, name)
            if not existing_columns:
                _execute_update(
                    connection, self.database.dialect.create_table(table, name)
                )
            if "load_id" not in existing_columns:
                _execute_update(
                    connection, f'ALTER TABLE {name} ADD COLUMN "load_id" VARCHAR(64)'
                )
                _execute_update(
                    connection, f'CREATE INDEX {name}_load ON {name} ("load_id")'
                )

    def screen(self, logs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split logs into valid and rejected rows based on the tables' column constraints."""
        if not logs.isStreaming:
            # The source may change between reads, so both outputs must come from one snapshot.
            logs = stage(logs).rows
        is_valid = self.database.dialect.accepts()
        return logs.filter(is_valid), logs.filter(~is_valid)

    def replace_history(
        self, table: OutputTable, df: DataFrame, origin: str = ""
    ) -> LoadResult:
        """Overwrite the table's history rows with ``df``, which must come from validated logs."""
        if table not in SERVING_TABLES:
            return self.side_output.replace_history(table, df, origin)
        load = LoadResult(table.own_columns(df), df.count())
        load_id = generate_unique_name(HISTORY_LOAD)
        self._load(table, load, load_id)
        stale_loads_clause = (
            f'FROM {self.names.of(table)} WHERE "load_id" LIKE ? AND "load_id" <> ?'
        )
        with self._transaction() as connection:
            _execute_update(
                connection, f"DELETE {stale_loads_clause}", f"{HISTORY_LOAD}%", load_id
            )
        self._loads(table).add(
            {"origin": origin, "load_id": load_id, "rows": load.row_count}
        )
        return load

    def history_origin(self, table: OutputTable) -> str | None:
        """Return the latest backfill's ``origin`` if all of its rows are still in the database."""
        if table not in SERVING_TABLES:
            return self.side_output.history_origin(table)
        last_load = self._loads(table).latest()
        is_complete = (
            last_load and self._count(table, last_load["load_id"]) == last_load["rows"]
        )
        return last_load["origin"] if is_complete else None

    def live_writer(
        self, table: OutputTable, df: DataFrame, checkpoint: str
    ) -> DataStreamWriter:
        """Return a stream writer that stores each micro-batch as one load."""
        if table not in SERVING_TABLES:
            return self.side_output.live_writer(table, df, checkpoint)

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Include the stream ID so that load IDs do not collide with an earlier stream's.
            stream_id = json.loads(
                Folder(self.spark, checkpoint).read_note("metadata")
            )["id"]
            staged = stage(table.own_columns(batch_df))
            self._load(
                table, LoadResult(staged.rows, staged.count), f"{stream_id}:{batch_id}"
            )

        return df.writeStream.foreachBatch(write_batch)

    def read(self, table: OutputTable) -> DataFrame:
        """Read the table in parallel, partitioned by ``id`` range."""
        if table not in SERVING_TABLES:
            return self.side_output.read(table)
        with self._transaction() as connection:
            min_id = _number(
                connection, f'SELECT MIN("id") FROM {self.names.of(table)}'
            )
            max_id = _number(
                connection, f'SELECT MAX("id") FROM {self.names.of(table)}'
            )
        return self.spark.read.load(
            format="jdbc",
            partitionColumn="id",
            lowerBound=min_id,
            upperBound=max_id + self.database.max_connections,
            # Large-object columns cannot be compared inside the database.
            pushDownPredicate=self.database.dialect.sized_text,
            **self._options(table),
        )

    def _load(self, table: OutputTable, load: LoadResult, load_id: str) -> None:
        """Insert the rows exactly once. On failure, delete them if the database is reachable."""
        with ExitStack() as on_failure:
            on_failure.callback(self._remove, table, load_id)
            for _ in range(WRITE_ATTEMPTS):
                self._remove(table, load_id)
                if load.row_count:
                    self._append(table, load.rows.withColumn("load_id", F.lit(load_id)))
                # An executor lost just after its commit makes Spark insert that partition twice.
                if self._count(table, load_id) == load.row_count:
                    on_failure.pop_all()
                    return
            raise RuntimeError(
                f"{table.name} does not hold the {load.row_count} rows of {load_id}"
            )

    def _remove(self, table: OutputTable, load_id: str) -> None:
        with self._transaction() as connection:
            _execute_update(
                connection,
                f'DELETE FROM {self.names.of(table)} WHERE "load_id" = ?',
                load_id,
            )

    def _count(self, table: OutputTable, load_id: str) -> int:
        statement = f'SELECT COUNT(*) FROM {self.names.of(table)} WHERE "load_id" = ?'
        with self._transaction() as connection:
            return _number(connection, statement, load_id)

    def _loads(self, table: OutputTable) -> Journal:
        return Journal(
            self.spark, f"{self.side_output.root}/database_loads/{self.names.of(table)}"
        )

    def _append(self, table: OutputTable, df: DataFrame) -> None:
        df.write.save(format="jdbc", mode="append", **self._options(table))

    def _options(self, table: OutputTable) -> dict[str, str]:
        return {
            "url": self.database.url,
            "driver": self.database.dialect.jdbc_class,
            "dbtable": self.names.of(table),
            "numPartitions": str(self.database.max_connections),
            # Without this, the PostgreSQL driver buffers a task's entire result set in memory.
            "fetchsize": str(FETCH_SIZE),
            **self.database.properties,
        }

    @contextmanager
    def _transaction(self) -> Iterator[Any]:
        """Yield a transactional connection for statements that Spark's JDBC source cannot run."""
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        for key, value in self.database.properties.items():
            properties.setProperty(key, value)
        jdbc_driver = getattr(jvm, self.database.dialect.jdbc_class)()
        with closing(jdbc_driver.connect(self.database.url, properties)) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
                connection.commit()
            finally:
                connection.rollback()


def _prepare_statement(connection: Any, sql: str, params: tuple[str, ...]) -> closing:
    statement = connection.prepareStatement(sql)
    for position, value in enumerate(params, start=1):
        statement.setString(position, value)
    return closing(statement)


def _execute_update(connection: Any, sql: str, *params: str) -> None:
    with _prepare_statement(connection, sql, params) as statement:
        statement.executeUpdate()


def _number(connection: Any, sql: str, *params: str) -> int:
    """Execute a scalar query and return its integer result, or 0 for NULL."""
    with _prepare_statement(connection, sql, params) as statement:
        result = statement.executeQuery()
        result.next()
        return result.getLong(1)


def _get_column_names(connection: Any, table_name: str) -> set[str]:
    metadata = connection.getMetaData()
    stored_name = (
        table_name.upper() if metadata.storesUpperCaseIdentifiers() else table_name
    )
    names = set()
    with closing(
        metadata.getColumns(None, connection.getSchema(), stored_name, None)
    ) as columns:
        while columns.next():
            names.add(columns.getString("COLUMN_NAME"))
    return names
