"""Individual ingestion steps and data quality audits for the two raw sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglantern.functions.wire import parse_timestamp
from loglantern.jobs.quarantine import RepairOptions, Quarantine
from loglantern.operators import delivery, ingest, intake, limits
from loglantern.queries.common import Workspace
from loglantern.schemas import RECORD_POSITION
from loglantern.sources.history import History
from loglantern.sources.live import KafkaTopic, PayloadFolder
from loglantern.sources.tables import read_table


def parse_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every payload into the twelve schema fields, tolerating malformed payloads."""
    return ingest.decode_payloads(
        read_table(spark, data_dir, "log_topic"), keep=RECORD_POSITION
    )


def parse_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each historical document's timestamp string, returning null if it is invalid."""
    return read_table(spark, data_dir, "log_documents").select(
        F.col("_id").alias("doc_id"), parse_timestamp("timestamp").alias("event_time")
    )


def clean_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop store metadata fields from historical documents, then cast and rename the rest."""
    return ingest.clean_documents(read_table(spark, data_dir, "log_documents"))


def quarantine_rejected_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine each rejected record in full, with its rejection reason, for repair and replay."""
    rejected_df = intake.rejected_records(*_read_raw_sources(spark, data_dir))
    return (
        Workspace(spark, output, "quarantine")
        .save(rejected_df, "quarantine")
        .drop("record")
    )


def replay_rejected_records(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    line_prefix: bool = True,
    epoch_millis: bool = True,
) -> DataFrame:
    """Recover each log rejected for a line prefix or an epoch timestamp exactly once."""
    quarantine = Quarantine(
        spark, Workspace(spark, output, "replay_rejected_records").root
    )
    quarantine.admit(intake.rejected_records(*_read_raw_sources(spark, data_dir)))
    quarantine.replay(RepairOptions(line_prefix, epoch_millis))
    return quarantine.outcomes().drop(
        "level", "path", "user_id", "host", "ip", "session_id"
    )


def serving_limit_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the log values that violate the relational tables' column limits."""
    payloads, documents = _read_raw_sources(spark, data_dir)
    key_cols = ["record_key"]
    logs = ingest.union_sources(
        ingest.logs_from_payloads(
            intake.with_payload_key(payloads), key_cols, limits.LIMITED_FIELDS
        ),
        ingest.logs_from_documents(intake.with_document_key(documents), key_cols),
    )
    return limits.limit_violations(logs, keep=["source", *key_cols])


def publish_logs(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    topic: KafkaTopic | None = None,
) -> DataFrame:
    """Publish the stored logs as JSON payloads to ``topic``, or to text files by default."""
    payloads = ingest.encode_payloads(
        read_table(spark, data_dir, "raw_logs"), keep=["id"]
    )
    sink = topic or PayloadFolder(
        Workspace(spark, output, "publish_logs").path("payloads")
    )
    sink.publish(payloads)
    return payloads


def profile_history_export(
    spark: SparkSession, export_dir: str, optional: bool = False, preview: bool = False
) -> DataFrame:
    """Profile each field in a directory of exported JSON documents before a backfill.

    A missing directory fails unless ``optional``. ``preview`` prints the schema and five documents.
    """
    history = History.json_export(export_dir, optional)
    if preview:
        history.preview(spark)
    return intake.field_profile(history.read(spark))


def ingest_row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the records of both sources against rejected records and the serving tables."""
    return intake.row_accounting(*_read_raw_sources(spark, data_dir))


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields producers actually send, to detect schema drift from undeclared fields."""
    return intake.field_drift(read_table(spark, data_dir, "log_topic"))


def topic_partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each topic partition for missing offsets, load skew and delivery lag."""
    return delivery.partition_health(read_table(spark, data_dir, "log_topic"))


def late_record_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late logs that streaming metrics could drop at each of several watermark delays."""
    payloads = read_table(spark, data_dir, "log_topic")
    logs = ingest.logs_from_payloads(
        payloads, keep=["broker_time"], fields=["service", "status"]
    )
    return delivery.late_record_audit(logs)


def host_clock_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hosts with clock skew relative to the broker."""
    payloads = read_table(spark, data_dir, "log_topic")
    logs = ingest.logs_from_payloads(payloads, keep=["broker_time"], fields=["host"])
    return delivery.host_clock_skew(logs)


def _read_raw_sources(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "log_topic"), read_table(
        spark, data_dir, "log_documents"
    )
