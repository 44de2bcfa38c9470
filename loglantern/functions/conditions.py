"""Predicates for identifying errors, slow requests and alerts in logs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SERVER_ERROR_STATUS = 500
SLOW_REQUEST_MS = 2000
KNOWN_LEVELS = ("DEBUG", "INFO", "WARN", "ERROR")


def is_error() -> Column:
    """Check whether the request returned a server error. False if the status is null."""
    status = F.col("status")
    return status.isNotNull() & (status >= SERVER_ERROR_STATUS)


def has_error_level() -> Column:
    """Check whether the log level is ``ERROR``, regardless of status."""
    return F.col("level").eqNullSafe("ERROR")


def is_slow(threshold_ms: int = SLOW_REQUEST_MS) -> Column:
    """Check whether the request latency exceeds the threshold. False if the latency is null."""
    latency = F.col("latency_ms")
    return latency.isNotNull() & (latency > threshold_ms)


def is_alert(threshold_ms: int = SLOW_REQUEST_MS) -> Column:
    """Check whether the request returned a server error or was slow."""
    return is_error() | is_slow(threshold_ms)


def is_non_empty(column_name: str) -> Column:
    """Check whether a string column is neither null nor empty."""
    return F.col(column_name).isNotNull() & (F.col(column_name) != "")


def null_if_empty(column_name: str) -> Column:
    """Convert empty strings to null so that counts and joins skip them."""
    return F.when(F.col(column_name) != "", F.col(column_name))
