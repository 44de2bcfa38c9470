"""Helpers for building small test inputs. Timestamps are naive and interpreted as UTC."""

import json
import os
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loglantern.plans.skew import HOT_KEY_ROWS_SETTING
from loglantern.plans.staging import BROADCAST_BYTES_SETTING
from loglantern.sources.live import CapturedTopic
from loglantern.sources.tables import SCHEMAS, table_path

START = datetime(2024, 1, 1, 10)

# Force the hot-key and non-broadcast code paths, even for tiny inputs.
LARGE_DATA_SETTINGS = {
    HOT_KEY_ROWS_SETTING: "2",
    BROADCAST_BYTES_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def time_at(minutes: float = 0, seconds: float = 0) -> datetime:
    """Return ``START`` plus the given offset."""
    return START + timedelta(minutes=minutes, seconds=seconds)


def make_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    """Build an Arrow table, filling missing columns with nulls."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[dict], schema: StructType | str
) -> DataFrame:
    """Build a DataFrame with multiple partitions."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema).repartition(3)


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame with the named table's schema; ``id`` defaults to the 1-based row number."""
    rows_with_ids = ({"id": row_id} | row for row_id, row in enumerate(rows, start=1))
    return make_df(spark, rows_with_ids, SCHEMAS[name])


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write the given tables to ``folder`` as Parquet and return its path."""
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(rows, SCHEMAS[name]), table_path(str(folder), name)
        )
    return str(folder)


def make_payload(event_time: datetime, **fields) -> str:
    """Build a JSON wire record. The service is ``web`` unless overridden in ``fields``."""
    return json.dumps(
        {"timestamp": f"{event_time.isoformat()}Z", "service": "web"} | fields
    )


def write_lines(folder: Path, lines: Iterable[str]) -> str:
    """Write ``lines`` to a new file in ``folder`` and return the directory path."""
    folder.mkdir(exist_ok=True)
    text = "".join(f"{line}\n" for line in lines)
    (folder / f"{len(list(folder.iterdir()))}.json").write_text(text, encoding="utf-8")
    return str(folder)


class FakeTopic:
    """A file-backed topic where each ``deliver`` call appends one micro-batch."""

    def __init__(self, folder: Path):
        folder.mkdir()
        self.folder = folder
        self.source = CapturedTopic(str(folder), max_files_per_batch=1)
        self.offset = 0

    def deliver(self, *payloads: str | None, arrival: datetime = START) -> None:
        records = [
            {
                "topic_partition": 0,
                "record_offset": offset,
                "broker_time": arrival,
                "value": value,
            }
            for offset, value in enumerate(payloads, start=self.offset)
        ]
        self.offset += len(records)
        temp_path = self.folder / f"_{self.offset}.parquet"
        pq.write_table(make_arrow_table(records, SCHEMAS["log_topic"]), temp_path)
        os.utime(temp_path, (1_700_000_000 + self.offset,) * 2)
        temp_path.rename(self.folder / f"{self.offset}.parquet")


def delete_last_commits(checkpoint_root: str) -> None:
    """Delete each stream's last commit to simulate a crash between batch write and commit."""
    for commits_dir in Path(checkpoint_root).glob("*/commits"):
        last_batch_id = max(
            int(entry.name) for entry in commits_dir.iterdir() if entry.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
