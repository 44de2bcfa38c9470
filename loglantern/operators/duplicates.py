"""Log deduplication and reconciliation, using null-safe equality on all twelve columns.

Every operator aggregates first, so even heavily duplicated logs are reduced before the shuffle.
Logs that are only compared, and not returned, are shuffled as fingerprints.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglantern.functions.times import HOUR, floor_to_period
from loglantern.schemas import LOG


def deduplicate_logs(stored_logs: DataFrame) -> DataFrame:
    """Return one row per distinct log, with its minimum ``id`` and occurrence count."""
    return (
        stored_logs.groupBy(*LOG.names)
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"))
        .select("id", *LOG.names, "copies")
    )


def find_missing_logs(candidates: DataFrame, stored_logs: DataFrame) -> DataFrame:
    """Return the distinct logs in ``candidates`` that are missing from ``stored_logs``."""
    stored_fingerprints = stored_logs.select(
        fingerprint().alias("fingerprint")
    ).distinct()
    deduplicated = (
        candidates.select(*LOG.names)
        .distinct()
        .withColumn("fingerprint", fingerprint())
    )
    return deduplicated.join(stored_fingerprints, "fingerprint", "anti").select(
        *LOG.names
    )


def reconcile(live_logs: DataFrame, history_logs: DataFrame) -> DataFrame:
    """Count the distinct logs found in both sources or in only one, per hour and service."""
    in_live = F.col("live")
    in_history = F.col("history")
    is_live = F.col("is_live")
    key_cols = [floor_to_period("event_time", HOUR), "service", fingerprint()]
    return (
        live_logs.select(*key_cols, F.lit(True))
        .union(history_logs.select(*key_cols, F.lit(False)))
        .toDF("hour_start", "service", "fingerprint", "is_live")
        .groupBy("hour_start", "service", "fingerprint")
        .agg(F.bool_or(is_live).alias("live"), F.bool_or(~is_live).alias("history"))
        .groupBy("hour_start", "service")
        .agg(
            F.count_if(in_live & in_history).alias("in_both"),
            F.count_if(~in_history).alias("live_only"),
            F.count_if(~in_live).alias("history_only"),
        )
    )


def fingerprint() -> Column:
    """Return the 32-byte SHA-256 hash of a log's twelve columns, for use as a comparison key."""
    values = [
        (F.unix_micros(name) if name == "event_time" else F.col(name)).cast("string")
        for name in LOG.names
    ]
    # Length prefixes keep field boundaries unambiguous and distinguish null from empty strings.
    prefixed = [
        part for col in values for part in (F.nvl(F.octet_length(col), F.lit(-1)), col)
    ]
    return F.unhex(F.sha2(F.concat_ws(":", *prefixed), 256))
