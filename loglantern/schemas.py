"""Explicit schemas for all records and tables. Schema inference is never used."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()


def struct(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by ``fields``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in fields.items()]
    )


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    return (
        spark.range(1)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


# The fields of a log record, named and typed as producers send them.
WIRE_RECORD = struct(
    timestamp=TEXT,
    level=TEXT,
    service=TEXT,
    path=TEXT,
    status=INT,
    latencyMs=BIGINT,
    msg=TEXT,
    userId=TEXT,
    host=TEXT,
    ip=TEXT,
    requestId=TEXT,
    sessionId=TEXT,
)

# History stores are loosely typed, so every field is read as a string and cast afterwards.
DOCUMENT = struct(**dict.fromkeys(WIRE_RECORD.names, TEXT))

TOPIC_RECORD = struct(
    topic_partition=BIGINT, record_offset=BIGINT, broker_time=TIMESTAMP, value=TEXT
)

# The composite key that uniquely identifies a topic record.
RECORD_POSITION = ("topic_partition", "record_offset")

LOG = struct(
    event_time=TIMESTAMP,
    level=TEXT,
    service=TEXT,
    path=TEXT,
    status=INT,
    latency_ms=BIGINT,
    msg=TEXT,
    user_id=TEXT,
    host=TEXT,
    ip=TEXT,
    request_id=TEXT,
    session_id=TEXT,
)

# A log with its topic partition, offset and broker timestamp.
DELIVERED_LOG = struct(TOPIC_RECORD[:-1], LOG)

METRIC = struct(
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    service=TEXT,
    events=BIGINT,
    errors=BIGINT,
    latency_ms=DOUBLE,
)

ALERT = struct(
    event_time=TIMESTAMP,
    alert_time=TIMESTAMP,
    service=TEXT,
    status=INT,
    msg=TEXT,
    request_id=TEXT,
    host=TEXT,
)

RULE_ALERT = struct(
    rule=TEXT, service=TEXT, observed_at=TIMESTAMP, measured=DOUBLE, team=TEXT
)

CATALOG_ENTRY = struct(service=TEXT, team=TEXT, critical=BOOLEAN, error_budget=DOUBLE)

ALERT_RULE = struct(
    rule_id=BIGINT,
    service=TEXT,
    metric=TEXT,
    threshold=DOUBLE,
    window_minutes=INT,
    channel=TEXT,
    enabled=BOOLEAN,
)

INCIDENT = struct(
    incident_id=BIGINT,
    service=TEXT,
    started_at=TIMESTAMP,
    ended_at=TIMESTAMP,
    symptom=TEXT,
)
