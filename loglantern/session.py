"""Spark sessions for the command line and for tests. The library runs in any session."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Spark's default timestamp encoding has no statistics, which prevents data skipping by time.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streams stage rows in every micro-batch, so Spark should clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression slows down query plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_settings_lock = threading.RLock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("loglantern")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULTS, **(settings or {})}).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. Streams started in the block keep the overrides."""
    with _settings_lock, ExitStack() as restore_stack:
        for key, value in settings.items():
            previous_value = spark.conf.get(key, None)
            if previous_value is None:
                restore_stack.callback(spark.conf.unset, key)
            else:
                restore_stack.callback(spark.conf.set, key, previous_value)
            spark.conf.set(key, value)
        yield
