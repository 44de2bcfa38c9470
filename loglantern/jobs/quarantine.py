"""Quarantine records rejected during ingestion, and replay them with more lenient parsing."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglantern.functions.times import DAY_COLUMN, format_iso_timestamp, with_day
from loglantern.functions.wire import WHITESPACE_CHARS
from loglantern.operators import ingest
from loglantern.schemas import DOCUMENT, LOG, TEXT, struct
from loglantern.sinks.versioned import VersionedTable

log = logging.getLogger(__name__)

RECORD_KEY = struct(source=TEXT, record_key=TEXT)
RECOVERED_LOG = struct(RECORD_KEY, LOG)


@dataclass(frozen=True)
class RepairOptions:
    """Producer formatting errors to repair during replay. No other errors are repaired."""

    # Strip any text before the payload's first opening brace.
    line_prefix: bool = True
    # Accept timestamps given as 13-digit epoch milliseconds.
    epoch_millis: bool = True

    def logs(self, rejected_df: DataFrame) -> DataFrame:
        """Repair and reparse rejected records, returning the valid logs with their record keys."""
        key_columns = RECORD_KEY.names
        value = F.from_json("record", struct(value=TEXT))["value"]
        if self.line_prefix:
            value = F.regexp_replace(value, r"\A[^{]+", "")
        payloads = rejected_df.filter("source = 'live'").withColumn("value", value)
        documents = (
            rejected_df.filter("source = 'history'")
            .withColumn("document", F.from_json("record", DOCUMENT))
            .select(*key_columns, "document.*")
        )
        decoded_df = ingest.decode_payloads(payloads, key_columns)
        records = decoded_df.union(ingest.clean_documents(documents, key_columns))
        if self.epoch_millis:
            trimmed = F.btrim("timestamp", F.lit(WHITESPACE_CHARS))
            millis = F.when(trimmed.rlike(r"\A\d{13}\z"), trimmed).cast("bigint")
            timestamp = F.coalesce(
                format_iso_timestamp(F.timestamp_millis(millis)), "timestamp"
            )
            records = records.withColumn("timestamp", timestamp)
        return ingest.normalize(records, key_columns)


class Quarantine:
    """A table of unresolved records, and a raw-log table of those recovered by replay.

    A recovered log is written with its record key before the record leaves quarantine, and
    existing keys are skipped. Every step is therefore idempotent and safe to retry after a failure.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.open = VersionedTable(spark, f"{path}/quarantine")
        self.recovered = VersionedTable(spark, f"{path}/recovered_logs", DAY_COLUMN)

    def admit(self, rejected_df: DataFrame) -> None:
        """Append rejected records that are not already quarantined or recovered."""
        self.open.append(
            _exclude_existing_records(
                _exclude_existing_records(rejected_df, self.open), self.recovered
            )
        )

    def replay(self, repair_options: RepairOptions) -> None:
        """Reprocess unresolved records, store the recovered logs and remove them from quarantine."""
        logs = repair_options.logs(
            _exclude_existing_records(self.open.read(), self.recovered)
        )
        self.recovered.append(
            with_day(logs.selectExpr("uuid() AS id", "*"), "event_time")
        )
        self.open.replace(_exclude_existing_records(self.open.read(), self.recovered))
        totals = self.outcomes().groupBy("source", "recovered").count()
        for source, recovered, count in totals.collect():
            log.info(
                "%d %s records are %s",
                count,
                source,
                "recovered" if recovered else "open",
            )

    def outcomes(self) -> DataFrame:
        """Return each record's key and ``recovered`` flag, plus its log columns if recovered."""
        unresolved_df = self.open.read(RECORD_KEY).withColumn("recovered", F.lit(False))
        recovered_df = self.recovered.read(RECOVERED_LOG).withColumn(
            "recovered", F.lit(True)
        )
        return unresolved_df.unionByName(recovered_df, allowMissingColumns=True)


def _exclude_existing_records(records: DataFrame, table: VersionedTable) -> DataFrame:
    return records.join(table.read(RECORD_KEY), RECORD_KEY.names, "anti")
