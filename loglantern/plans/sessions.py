"""Sessionization of each key's rows based on an inactivity gap."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglantern.functions.times import floor_to_period, to_micros, micros_between
from loglantern.plans.skew import detect_hot_keys, lookup_join
from loglantern.plans.staging import stage


def with_session(
    df: DataFrame, keys: Sequence[str], gap: timedelta, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the ``id`` of the session's first row by ``event_time`` and ``id``.

    Rows exactly ``gap`` apart belong to the same session. To avoid a full sort of hot keys, their
    rows are grouped into time buckets of length ``gap``. Rows in a bucket always share a session,
    so only one summary row per bucket is sorted.
    """
    is_hot_key = detect_hot_keys(df, keys)
    if is_hot_key is None:
        return _assign_session_ids(df, keys, gap, "event_time", output_col)

    bucket_keys = [*keys, "_slot"]
    bucketed = df.filter(is_hot_key).withColumn(
        "_slot", floor_to_period("event_time", gap)
    )
    summaries = (
        bucketed.groupBy(*bucket_keys)
        .agg(
            F.min(F.struct("event_time", "id")).alias("first"),
            F.max("event_time").alias("last"),
        )
        .select(*bucket_keys, "first.*", "last")
    )
    sessions = stage(
        _assign_session_ids(summaries, keys, gap, "last", output_col).select(
            *bucket_keys, output_col
        )
    )
    return _assign_session_ids(
        df.filter(~is_hot_key), keys, gap, "event_time", output_col
    ).unionByName(
        lookup_join(bucketed, sessions, bucket_keys, spread_by=["id"]).drop("_slot")
    )


def _assign_session_ids(
    df: DataFrame, keys: Sequence[str], gap: timedelta, end_col: str, output_col: str
) -> DataFrame:
    """Assign session ids to non-overlapping intervals from ``event_time`` to ``end_col``."""
    key_window = Window.partitionBy(*keys).orderBy("event_time", "id")
    idle_micros = micros_between(F.lag(end_col).over(key_window), "event_time")
    start_id = F.when(
        F.coalesce(idle_micros > to_micros(gap), F.lit(True)), F.col("id")
    )
    running_window = key_window.rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn(output_col, start_id).withColumn(
        output_col, F.last(output_col, True).over(running_window)
    )
