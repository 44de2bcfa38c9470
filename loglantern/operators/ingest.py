"""Convert between wire-format records and logs, in both batch and streaming jobs.

A *record* has the twelve wire fields, typed and in snake_case, with its timestamp still a string.
A *log* is a record with a valid timestamp, which is replaced by the parsed ``event_time``.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loglantern.functions.text import snake_case
from loglantern.functions.times import format_iso_timestamp
from loglantern.functions.wire import (
    CORRUPT_RECORD_COLUMN,
    is_json_object,
    parse_integer,
    parse_json_object,
    parse_timestamp,
)
from loglantern.schemas import LOG, TEXT, WIRE_RECORD

# All log columns except event_time. Spark cannot prune JSON fields by itself, so jobs that need
# only a subset request it explicitly, which saves about a quarter of the decoding cost.
ALL_FIELDS = tuple(LOG.names[1:])


def decode_payloads(
    payloads: DataFrame, keep: Sequence[str] = (), fields: Collection[str] = ALL_FIELDS
) -> DataFrame:
    """Parse each JSON ``value`` into a record with columns ``keep``, ``timestamp`` and ``fields``.

    A payload that is not a well-formed JSON object yields all-null fields. A malformed or
    out-of-range number nulls only its own field.
    """
    schema = StructType(
        [f for f in WIRE_RECORD if snake_case(f.name) in ("timestamp", *fields)]
    )
    raw_json = F.col("value").cast("string")
    parsed = F.col("_parsed")
    is_well_formed = parsed[CORRUPT_RECORD_COLUMN].isNull() | is_json_object(raw_json)
    return (
        _with_pushdown_barrier(payloads, "_parsed", parse_json_object(raw_json, schema))
        .withColumn("_record", F.when(is_well_formed, parsed))
        .select(*keep, "_record.*")
        .drop(CORRUPT_RECORD_COLUMN)
        .toDF(*keep, *map(snake_case, schema.names))
    )


def clean_documents(documents: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Convert history documents to records, prepending ``keep`` columns and dropping the rest."""
    fields = []
    for field in WIRE_RECORD:
        text = F.col(field.name).cast("string")
        fields.append(
            text if field.dataType == TEXT else parse_integer(text, field.dataType)
        )
    return documents.select(*keep, *fields).toDF(
        *keep, *map(snake_case, WIRE_RECORD.names)
    )


def with_event_time(records: DataFrame) -> DataFrame:
    """Add ``event_time`` parsed from ``timestamp``, or null if it is missing or invalid."""
    return _with_pushdown_barrier(records, "event_time", parse_timestamp("timestamp"))


def normalize(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Convert records to logs, dropping only those with a missing or invalid timestamp."""
    fields = [name for name in ALL_FIELDS if name in records.columns]
    valid_records = with_event_time(records).filter(F.col("event_time").isNotNull())
    return valid_records.select(*keep, "event_time", *fields)


def logs_from_payloads(
    payloads: DataFrame, keep: Sequence[str] = (), fields: Collection[str] = ALL_FIELDS
) -> DataFrame:
    """Decode and normalize live payloads."""
    return normalize(decode_payloads(payloads, keep, fields), keep)


def logs_from_documents(documents: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Clean and normalize history documents."""
    return normalize(clean_documents(documents, keep), keep)


def union_sources(live: DataFrame, history: DataFrame) -> DataFrame:
    """Union both sources on the columns of ``live``, prepending a ``source`` column."""
    return live.select(F.lit("live").alias("source"), "*").union(
        history.select(F.lit("history"), *live.columns)
    )


def encode_payloads(logs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Serialize each log losslessly to a single-line JSON ``value``, alongside ``time_text``."""
    field_map = {name: snake_case(name) for name in WIRE_RECORD.names} | {
        "timestamp": "time_text"
    }
    record = F.struct(
        *(F.col(source_col).alias(name) for name, source_col in field_map.items())
    )
    with_time_text = logs.withColumn("time_text", format_iso_timestamp("event_time"))
    return with_time_text.select(*keep, "time_text", F.to_json(record).alias("value"))


def _with_pushdown_barrier(
    df: DataFrame, name: str, expensive_expr: Column
) -> DataFrame:
    """Add a column through a generator so predicate pushdown cannot duplicate its evaluation.

    Spark inlines a regular column's expression into every filter on it, but not a generator's.
    """
    return df.withColumn(name, F.explode(F.array(expensive_expr)))
