"""Merge backfilled metrics and logs into existing tables. Both merges are safe to rerun."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglantern.functions.times import DAY_COLUMN, utc_date, with_day
from loglantern.operators.duplicates import find_missing_logs
from loglantern.plans.skew import null_safe_join
from loglantern.plans.staging import stage
from loglantern.schemas import METRIC, TEXT
from loglantern.sinks.versioned import VersionedTable

log = logging.getLogger(__name__)

METRIC_KEY = ("window_start", "service")
METRIC_VALUES = tuple(name for name in METRIC.names if name not in METRIC_KEY)


def seed_metrics(target: VersionedTable, existing_df: DataFrame) -> None:
    """Initialize a new target table from existing metrics, keeping the latest row per key."""
    if target.current() is None:
        # Numeric ids increase in write order, but UUIDs are unordered.
        order_columns = (
            ["created_at", "id"]
            if existing_df.schema["id"].dataType == TEXT
            else ["id"]
        )
        latest_values = (
            F.max_by(name, F.struct(*order_columns)).alias(name)
            for name in METRIC_VALUES
        )
        latest_df = existing_df.groupBy(*METRIC_KEY).agg(*latest_values)
        target.replace(_with_action(latest_df, "kept"))


def upsert_metrics(target: VersionedTable, metrics: DataFrame) -> None:
    """Upsert one row per minute and service, rewriting only the affected day partitions.

    ``action`` records the last merge operation applied to a row, or ``kept`` if there was none.
    """

    def merge_updates(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        action = F.when(F.count("*") > 1, "updated").otherwise(F.first("action"))
        return (
            existing_df.withColumn("is_new", F.lit(False))
            .unionByName(updates_df.withColumn("is_new", F.lit(True)))
            .groupBy(*METRIC_KEY, DAY_COLUMN)
            .agg(
                *(F.max_by(name, "is_new").alias(name) for name in METRIC_VALUES),
                action.alias("action"),
            )
            .select(*existing_df.columns)
        )

    rewritten_count = target.merge(_with_action(metrics, "inserted"), merge_updates)
    log.info("rewrote %d metric rows in %s", rewritten_count, target.path)


def _with_action(metrics: DataFrame, action: str) -> DataFrame:
    return with_day(
        metrics.select(*METRIC.names, F.lit(action).alias("action")), "window_start"
    )


def seed_logs(target: VersionedTable, existing_df: DataFrame) -> None:
    """Initialize a new target table from existing logs, preserving all rows and ids."""
    if target.current() is None:
        target.replace(with_day(existing_df, "event_time"))


def insert_missing_logs(target: VersionedTable, logs: DataFrame) -> DataFrame:
    """Insert distinct logs missing from the target, checking only the day partitions in ``logs``.

    Returns the existing, inserted and total row counts per day and service.
    """
    existing_df = target.read()
    days = logs.agg(F.collect_set(utc_date("event_time").cast("string"))).first()[0]
    missing_df = find_missing_logs(logs, target.read(only=days)).select(
        _generate_log_id(existing_df).alias("id"), "*"
    )
    counts_before = stage(existing_df.groupBy(DAY_COLUMN, "service").count()).rows
    inserted_count = target.append(with_day(missing_df, "event_time"))
    log.info("added %d logs to %s", inserted_count, target.path)
    counts_after = (
        target.read()
        .groupBy(DAY_COLUMN, "service")
        .agg(F.count("*").alias("total_rows"))
    )
    return null_safe_join(
        counts_after, counts_before, [DAY_COLUMN, "service"], "left"
    ).select(
        F.col(DAY_COLUMN).alias("log_date"),
        "service",
        F.zeroifnull("count").alias("stored_rows"),
        (F.col("total_rows") - F.zeroifnull("count")).alias("added_rows"),
        "total_rows",
    )


def _generate_log_id(existing_df: DataFrame) -> Column:
    """Generate a UUID if ids are strings, otherwise an integer above the current maximum id."""
    if existing_df.schema["id"].dataType == TEXT:
        return F.expr("uuid()")
    max_id = existing_df.agg(F.max("id")).first()[0] or 0
    return F.monotonically_increasing_id() + (max_id + 1)
