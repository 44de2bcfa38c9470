"""Source data quality audits: rejected records, row counts, schema drift and field profiles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglantern.functions.conditions import is_alert
from loglantern.functions.times import MINUTE, floor_to_period, format_iso_timestamp
from loglantern.functions.wire import is_json_object, object_field_names
from loglantern.operators import ingest
from loglantern.operators.metrics import METRIC_FIELDS
from loglantern.schemas import RECORD_POSITION, WIRE_RECORD

SOURCES = ("live", "history")


def with_payload_key(payloads: DataFrame) -> DataFrame:
    """Add a human-readable ``record_key`` that locates the record in the topic."""
    return payloads.withColumn("record_key", F.concat_ws(":", *RECORD_POSITION))


def with_document_key(documents: DataFrame) -> DataFrame:
    """Add a ``record_key`` that locates the document in the collection."""
    return documents.withColumn("record_key", F.col("_id"))


def rejected_records(payloads: DataFrame, documents: DataFrame) -> DataFrame:
    """Return rejected records with the reason, the invalid value and the full ``record``."""
    is_rejected = F.col("event_time").isNull()
    timestamp_error = F.when(F.col("timestamp").isNull(), "no_time").otherwise(
        "bad_time"
    )
    value = F.col("value")
    payload_error = (
        F.when(value.isNull() | (value == ""), "no_payload")
        .when(~is_json_object(value), "not_json_object")
        .otherwise(timestamp_error)
    )

    def build_report(
        df: DataFrame, reason: Column, evidence: str, *cols: Column | str
    ) -> DataFrame:
        return df.select(
            "record_key",
            reason.alias("reason"),
            F.col(evidence).alias("evidence"),
            F.to_json(F.struct(*cols)).alias("record"),
        )

    decoded = ingest.decode_payloads(payloads, keep=payloads.columns, fields=())
    live = with_payload_key(ingest.with_event_time(decoded).filter(is_rejected))
    history = with_document_key(ingest.with_event_time(documents).filter(is_rejected))
    broker_time = format_iso_timestamp("broker_time").alias("broker_time")
    return ingest.union_sources(
        build_report(
            live, payload_error, "value", *RECORD_POSITION, broker_time, "value"
        ),
        build_report(history, timestamp_error, "timestamp", *documents.columns),
    )


def row_accounting(payloads: DataFrame, documents: DataFrame) -> DataFrame:
    """Count received records, rejected records and expected serving-table rows per source."""
    live = ingest.decode_payloads(payloads, fields=METRIC_FIELDS)
    all_records = ingest.union_sources(live, ingest.clean_documents(documents))
    minute_counts = (
        ingest.with_event_time(all_records)
        .groupBy(
            "source", floor_to_period("event_time", MINUTE).alias("minute"), "service"
        )
        .agg(F.count("*").alias("records"), F.count_if(is_alert()).alias("alerts"))
    )
    # Add a placeholder row per source so that empty sources are reported with zero counts.
    source_placeholders = payloads.sparkSession.range(1).select(
        F.explode(F.lit(list(SOURCES))).alias("source")
    )
    is_valid = F.col("minute").isNotNull()

    def sum_if(col_name: str, condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col(col_name))))

    return (
        minute_counts.unionByName(source_placeholders, allowMissingColumns=True)
        .groupBy("source")
        .agg(
            sum_if("records", F.lit(True)).alias("records"),
            sum_if("records", ~is_valid).alias("rejected"),
            sum_if("records", is_valid).alias("raw_rows"),
            F.count("minute").alias("metric_rows"),
            sum_if("alerts", is_valid).alias("alert_rows"),
        )
    )


def field_drift(payloads: DataFrame) -> DataFrame:
    """Report each top-level payload field, whether the schema declares it, and when it was seen."""
    # Producers use few distinct field lists, so aggregate by list before exploding into fields.
    field_names = object_field_names(F.col("value").cast("string"))
    schema_counts = payloads.groupBy(field_names.alias("names")).agg(
        F.count("*").alias("records"),
        F.min("broker_time").alias("first_seen"),
        F.max("broker_time").alias("last_seen"),
    )
    # A plain explode would make Spark re-parse each payload just to filter out empty field lists.
    return (
        schema_counts.withColumn("field", F.explode_outer("names"))
        .filter(F.col("field").isNotNull())
        .groupBy("field")
        .agg(
            F.col("field").isin(WIRE_RECORD.names).alias("declared"),
            F.sum("records").alias("records"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def field_profile(documents: DataFrame) -> DataFrame:
    """Profile each string field's non-null count, empty count and maximum length in one scan."""
    profiles = [
        F.struct(
            F.lit(name).alias("field"),
            F.count("*").alias("documents"),
            F.count(name).alias("filled"),
            F.count_if(F.col(name) == "").alias("blank"),
            F.max(F.length(name)).alias("longest"),
        )
        for name in documents.columns
    ]
    return documents.agg(F.array(*profiles).alias("profiles")).select(
        F.inline("profiles")
    )
