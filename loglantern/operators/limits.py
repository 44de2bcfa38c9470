"""Column limits of the relational serving tables, validated in Spark before writing."""

from collections.abc import Iterator, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglantern.schemas import LOG, TEXT

# Maximum length, in characters, of each text column in the serving tables.
TEXT_WIDTHS = {
    "level": 20,
    "service": 100,
    "user_id": 100,
    "host": 100,
    "ip": 50,
    "request_id": 100,
    "session_id": 100,
}
# The raw-log table stores latency as a signed 32-bit integer.
MIN_LATENCY_MS = -(2**31)
MAX_LATENCY_MS = 2**31 - 1

LIMITED_FIELDS = (*TEXT_WIDTHS, "latency_ms")


def _limit_checks() -> Iterator[tuple[str, Column, int, Column]]:
    """Yield ``(column name, measured value, limit, violation predicate)`` for each limit."""
    for name, max_length in TEXT_WIDTHS.items():
        length = F.length(name)
        yield name, length, max_length, length > max_length
    latency = F.col("latency_ms")
    yield "latency_ms", latency, MAX_LATENCY_MS, latency > MAX_LATENCY_MS
    yield "latency_ms", latency, MIN_LATENCY_MS, latency < MIN_LATENCY_MS


def fits_limits() -> Column:
    """Return a predicate matching logs within all column limits. Nulls are treated as valid."""
    return ~F.coalesce(
        reduce(or_, (violated for *_, violated in _limit_checks())), F.lit(False)
    )


def contains_nul() -> Column:
    """Return a predicate matching logs with a NUL character in any text column.

    Some databases cannot store this character.
    """
    text_columns = (field.name for field in LOG if field.dataType == TEXT)
    return F.concat_ws("", *text_columns).contains("\0")


def limit_violations(logs: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return one row per log and violated limit, with the ``keep`` columns first."""
    check_results = [
        F.struct(
            F.lit(name).alias("column_name"),
            value.cast("bigint").alias("measured"),
            F.lit(limit).cast("bigint").alias("allowed"),
            violated.alias("broken"),
        )
        for name, value, limit, violated in _limit_checks()
    ]
    invalid = logs.filter(~fits_limits())
    return (
        invalid.select(*keep, F.inline(F.array(*check_results)))
        .filter("broken")
        .drop("broken")
    )
