"""Synthetic logs for load tests. Fields hash the row ID, so data is reproducible at any size."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglantern.functions.times import instant, to_micros
from loglantern.schemas import LOG

# Traffic distribution: values are sampled uniformly from each tuple or range.
LEVELS = ("INFO",) * 7 + ("WARN",) * 2 + ("ERROR",)
SERVICES = ("web", "orders", "payments", "auth", "users")
PATH = "/api/v1/test"
ERROR_STATUSES = (500, 503, 504)
OTHER_STATUSES = (200, 201, 204, 404)
ERROR_MESSAGE = "simulated failure"
OTHER_MESSAGE = "ok"
LATENCIES_MS = range(5, 1505)
USERS = range(200)
HOSTS_PER_SERVICE = range(1, 4)
IP_OCTETS = range(1, 255)
SESSIONS = range(10_000)
EVENT_INTERVAL = timedelta(milliseconds=300)


def generate_logs(
    spark: SparkSession,
    num_rows: int,
    start: datetime,
    interval: timedelta = EVENT_INTERVAL,
    seed: int = 0,
) -> DataFrame:
    """Generate ``num_rows`` logs, one every ``interval`` beginning at ``start``."""
    event_micros = F.unix_micros(instant(start)) + F.col("id") * to_micros(interval)
    return _generate_log_fields(
        spark.range(num_rows), F.col("id"), F.timestamp_micros(event_micros), seed
    )


def generate_log_stream(
    spark: SparkSession, rows_per_batch: int, seed: int = 0
) -> DataFrame:
    """Generate an unbounded log stream, using the batch timestamp as the event time."""
    rate_stream = spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=rows_per_batch
    )
    return _generate_log_fields(
        rate_stream, F.col("value"), F.current_timestamp(), seed
    )


def _generate_log_fields(
    df: DataFrame, row_id: Column, event_time: Column, seed: int
) -> DataFrame:
    def sample_int(field: str, values: range) -> Column:
        return (
            F.pmod(F.xxhash64(F.lit(seed), F.lit(field), row_id), len(values))
            + values.start
        )

    def sample_choice(field: str, choices: Sequence) -> Column:
        return F.get(
            F.lit(list(choices)), sample_int(field, range(len(choices))).cast("int")
        )

    level = sample_choice("level", LEVELS)
    service = sample_choice("service", SERVICES)
    is_error = level == "ERROR"
    digest = F.md5(F.concat_ws(":", F.lit(seed), row_id))
    fields = {
        "event_time": event_time,
        "level": level,
        "service": service,
        "path": F.lit(PATH),
        "status": F.when(is_error, sample_choice("status", ERROR_STATUSES)).otherwise(
            sample_choice("status", OTHER_STATUSES)
        ),
        "latency_ms": sample_int("latency", LATENCIES_MS),
        "msg": F.when(is_error, ERROR_MESSAGE).otherwise(OTHER_MESSAGE),
        "user_id": F.concat(F.lit("u"), sample_int("user", USERS)),
        "host": F.concat(
            service, F.lit("-host-"), sample_int("host", HOSTS_PER_SERVICE)
        ),
        "ip": F.concat(F.lit("10.0.0."), sample_int("ip", IP_OCTETS)),
        "request_id": F.regexp_replace(
            digest, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"
        ),
        "session_id": F.concat(F.lit("sess-"), sample_int("session", SESSIONS)),
    }
    return df.select(*(fields[name].alias(name) for name in LOG.names))
