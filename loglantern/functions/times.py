"""UTC time arithmetic on epoch microseconds, independent of the session time zone."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Partition column for date-partitioned tables: the UTC date of their timestamp column.
DAY_COLUMN = "day"


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows, watermarks and triggers."""
    return f"{to_micros(duration)} microseconds"


def as_utc(moment: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC."""
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def instant(moment: datetime) -> Column:
    """Convert a datetime to a timestamp literal."""
    return F.timestamp_micros(F.lit(to_micros(as_utc(moment) - EPOCH)))


def shift_timestamp(timestamp: Column | str, offset: timedelta) -> Column:
    """Add ``offset`` to a timestamp. Unlike interval arithmetic, this ignores daylight saving."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(offset))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed seconds from ``start`` to ``end``, including the fractional part."""
    return micros_between(start, end) / to_micros(SECOND)


def floor_to_period(timestamp: Column | str, period: timedelta | Column) -> Column:
    """Round a timestamp down to the start of its epoch-aligned period.

    To vary the period per row, pass a column of microseconds.
    """
    period_micros = (
        F.lit(to_micros(period)) if isinstance(period, timedelta) else period
    )
    epoch_micros = F.unix_micros(timestamp)
    return F.timestamp_micros(epoch_micros - F.pmod(epoch_micros, period_micros))


def period_number(timestamp: Column | str, period: timedelta) -> Column:
    """Return the index of a timestamp's period, counted from the epoch; negative before 1970."""
    return F.call_function(
        "div",
        F.unix_micros(floor_to_period(timestamp, period)),
        F.lit(to_micros(period)),
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return F.pmod(period_number(timestamp, HOUR), F.lit(24)).cast("int")


def format_iso_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as an ISO-8601 UTC string with six fractional digits."""
    timestamp_ntz = F.timestamp_add(
        "MICROSECOND",
        F.unix_micros(timestamp),
        F.lit("1970-01-01").cast("timestamp_ntz"),
    )
    # Casting timestamp_ntz to string avoids the session time zone, which date_format would apply.
    seconds = F.substring_index(timestamp_ntz.cast("string"), ".", 1)
    fraction = F.lpad(
        F.pmod(F.unix_micros(timestamp), F.lit(to_micros(SECOND))).cast("string"),
        6,
        "0",
    )
    return F.concat(
        F.replace(seconds, F.lit(" "), F.lit("T")), F.lit("."), fraction, F.lit("Z")
    )


def with_day(df: DataFrame, time_column: str) -> DataFrame:
    """Add the day partition column, set to the UTC date of ``time_column``."""
    return df.withColumn(DAY_COLUMN, utc_date(time_column))


@dataclass(frozen=True)
class TimeRange:
    """A time range with inclusive bounds. Omitting a bound leaves that side unbounded."""

    start: datetime | None = None
    end: datetime | None = None

    def __post_init__(self) -> None:
        if self.start and self.end and as_utc(self.end) < as_utc(self.start):
            raise ValueError(
                f"the range ends at {self.end}, before its start at {self.start}"
            )

    def holds(self, timestamp: Column | str) -> Column:
        """Check whether a timestamp is within the range."""
        return self._between(
            F.col(timestamp) if isinstance(timestamp, str) else timestamp, instant
        )

    def filter(self, df: DataFrame, time_column: str) -> DataFrame:
        """Filter rows to the range, with partition pruning for tables partitioned by day."""
        if DAY_COLUMN in df.columns:
            df = df.filter(
                self._between(F.col(DAY_COLUMN), lambda bound: utc_date(instant(bound)))
            )
        return df.filter(self.holds(time_column))

    def _between(
        self, value: Column, to_column: Callable[[datetime], Column]
    ) -> Column:
        start_condition = value >= to_column(self.start) if self.start else F.lit(True)
        return (
            start_condition & (value <= to_column(self.end))
            if self.end
            else start_condition
        )


ALL_TIME = TimeRange()
