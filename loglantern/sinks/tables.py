"""Serving table definitions and the interface that storage backends implement."""

import re
from dataclasses import astuple, dataclass
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from loglantern import schemas
from loglantern.functions.text import snake_case_columns


@dataclass(frozen=True)
class OutputTable:
    """An output table definition. Stores add a unique ``id`` and, if ``dated``, ``created_at``."""

    name: str
    schema: StructType
    time_column: str
    dated: bool = True

    def own_columns(self, df: DataFrame) -> DataFrame:
        """Convert camelCase column names to snake_case and select this table's columns."""
        return snake_case_columns(df).select(*self.schema.names)


RAW_LOGS = OutputTable("raw_logs", schemas.LOG, "event_time", dated=False)
METRICS = OutputTable("aggregated_logs", schemas.METRIC, "window_start")
ALERTS = OutputTable("alerts", schemas.ALERT, "event_time")
SERVING_TABLES = (RAW_LOGS, METRICS, ALERTS)

REJECTED_LOGS = OutputTable("refused_logs", schemas.LOG, "event_time")
FUTURE_DATED_LOGS = OutputTable("ahead_logs", schemas.DELIVERED_LOG, "broker_time")
RULE_ALERTS = OutputTable("rule_alerts", schemas.RULE_ALERT, "observed_at")


@dataclass(frozen=True)
class TableNames:
    """Physical names of the tables that downstream tools read."""

    raw_logs: str = RAW_LOGS.name
    aggregated_logs: str = METRICS.name
    alerts: str = ALERTS.name
    rule_alerts: str = RULE_ALERTS.name

    def __post_init__(self) -> None:
        # The names are interpolated into paths and SQL statements without escaping.
        names = astuple(self)
        valid_names = {
            name.lower()
            for name in names
            if re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name)
        }
        if len(valid_names) < len(names):
            raise ValueError(
                f"table names must be distinct plain identifiers, not {names}"
            )

    def of(self, table: OutputTable) -> str:
        """Return the table's physical name."""
        return vars(self).get(table.name, table.name)


DEFAULT_TABLE_NAMES = TableNames()


class LoadResult(NamedTuple):
    """The result of a batch write: the written rows, which are cheap to reread, and their count."""

    rows: DataFrame
    row_count: int


class Store(Protocol):
    """A storage backend for the serving tables. Each table combines live and history rows."""

    # The log fields that ``screen`` validates.
    screened_fields: tuple[str, ...]

    def screen(self, logs: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Return valid and rejected logs. The latter is None if the store has no constraints."""

    def replace_history(
        self, table: OutputTable, df: DataFrame, origin: str = ""
    ) -> LoadResult:
        """Overwrite the table's history rows with ``df``, leaving its live rows unchanged."""

    def history_origin(self, table: OutputTable) -> str | None:
        """Return the latest backfill's ``origin`` if all of its rows are in the table."""

    def live_writer(
        self, table: OutputTable, df: DataFrame, checkpoint: str
    ) -> DataStreamWriter:
        """Return a stream writer that appends each row to the table exactly once."""

    def read(self, table: OutputTable) -> DataFrame:
        """Return the union of the table's live and history rows."""
