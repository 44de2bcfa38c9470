"""Streaming sources of log payloads. Every source returns the ``schemas.TOPIC_RECORD`` columns."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from loglantern.functions.times import instant
from loglantern.schemas import TOPIC_RECORD
from loglantern.storage import is_file


class LiveSource(Protocol):
    """Source interface for the streaming jobs."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Return the records as a streaming DataFrame."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath.

    ``start`` is ``earliest``, ``latest`` or JSON offsets, and applies only to a query without a
    checkpoint. ``options``, such as security settings, are passed to the connector unchanged.
    """

    servers: str
    topic: str = "logs"
    start: str = "latest"
    max_records_per_batch: int | None = None
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def reader_options(self) -> dict[str, str]:
        """Return the read options for the Kafka connector."""
        max_offsets = self.max_records_per_batch
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "startingOffsets": self.start,
            **({"maxOffsetsPerTrigger": str(max_offsets)} if max_offsets else {}),
            **self.options,
        }

    def stream(self, spark: SparkSession) -> DataFrame:
        """Return the records as a streaming DataFrame."""
        return from_kafka(
            spark.readStream.load(format="kafka", **self.reader_options())
        )

    def publish(self, payloads: DataFrame) -> None:
        """Write the ``value`` column to the topic as records without a key."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.topic,
            **self.options,
        }
        payloads.select("value").write.save(format="kafka", mode="append", **options)


def from_kafka(messages: DataFrame) -> DataFrame:
    """Convert Kafka connector rows to the topic record schema."""
    return messages.select(
        F.col("partition").cast("bigint").alias("topic_partition"),
        F.col("offset").alias("record_offset"),
        F.col("timestamp").alias("broker_time"),
        F.col("value").cast("string"),
    )


@dataclass(frozen=True)
class PayloadFolder:
    """A landing directory of text files, one payload per line. Partition and offset are null."""

    path: str
    max_files_per_batch: int | None = None

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream the lines, using each file's modification time as ``broker_time``."""
        return (
            _file_reader(spark, self.max_files_per_batch)
            .text(self.path)
            .select(
                F.lit(None).cast("bigint").alias("topic_partition"),
                F.lit(None).cast("bigint").alias("record_offset"),
                F.col("_metadata.file_modification_time").alias("broker_time"),
                "value",
            )
        )

    def publish(self, payloads: DataFrame) -> None:
        """Append the ``value`` column to the directory as new text files."""
        payloads.select("value").write.mode("append").text(self.path)


@dataclass(frozen=True)
class CapturedTopic:
    """Topic records saved as Parquet, optionally filtered to ``broker_time >= start``.

    Batches consist of whole files. To limit them by record count, see ``replay.PacedReplay``.
    """

    path: str
    start: datetime | None = None
    max_files_per_batch: int | None = None

    def stream(self, spark: SparkSession) -> DataFrame:
        """Return the records as a streaming DataFrame."""
        path = self.path
        if is_file(spark, path):
            # The file source accepts only a directory or a glob pattern.
            path = re.sub(r"([^/]+)$", r"{\1}", path)
        records = (
            _file_reader(spark, self.max_files_per_batch)
            .schema(TOPIC_RECORD)
            .parquet(path)
        )
        return (
            records.filter(F.col("broker_time") >= instant(self.start))
            if self.start
            else records
        )


def _file_reader(spark: SparkSession, max_files: int | None) -> DataStreamReader:
    reader = spark.readStream
    return reader.option("maxFilesPerTrigger", max_files) if max_files else reader
