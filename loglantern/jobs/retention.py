"""Retention for raw-log tables: archive expired logs and compact the remaining data."""

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglantern.functions.times import DAY_COLUMN, TimeRange, instant
from loglantern.sinks.versioned import VersionedTable

log = logging.getLogger(__name__)


class TableSize(NamedTuple):
    """Row and file counts for a table."""

    rows: int
    files: int


def archive_expired_logs(
    table: VersionedTable, archive: VersionedTable, before: datetime
) -> tuple[TableSize, TableSize]:
    """Move logs older than ``before`` to the archive. Returns the table's old and new size.

    Both tables are partitioned by day. Logs are deleted only after they are archived, and any
    ``id`` already in the archive is skipped, so a failed run is safe to retry.
    """
    old_size = _size(table)
    is_retained = F.col("event_time") >= instant(before)
    expired_df = (
        TimeRange(end=before).filter(table.read(), "event_time").filter(~is_retained)
    )
    if days := expired_df.agg(F.collect_set(F.col(DAY_COLUMN).cast("string"))).first()[
        0
    ]:
        archived_ids = archive.read(expired_df.schema, only=days).select("id")
        archive.append(
            expired_df.join(archived_ids, "id", "anti").hint("rebalance", DAY_COLUMN)
        )
    table.compact(keep=is_retained, also=days)
    table.free_space()
    new_size = _size(table)
    log.info("%s went from %s to %s", table.path, old_size, new_size)
    return old_size, new_size


def summarize_storage_tiers(
    current_df: DataFrame, archive: VersionedTable
) -> DataFrame:
    """Summarize current and archived logs by storage tier, day and service."""
    return (
        current_df.withColumn("tier", F.lit("current"))
        .union(archive.read(current_df.schema).withColumn("tier", F.lit("archive")))
        .groupBy("tier", F.col(DAY_COLUMN).alias("log_date"), "service")
        .agg(
            F.count("*").alias("logs"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
            F.min("event_time").alias("first_event"),
            F.max("event_time").alias("last_event"),
        )
    )


def _size(table: VersionedTable) -> TableSize:
    df = table.read()
    return TableSize(df.count(), len(df.inputFiles()))
