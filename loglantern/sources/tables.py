"""Schemas and readers for the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from loglantern import schemas
from loglantern.sinks.files import FileStore
from loglantern.sinks.tables import METRICS, RAW_LOGS
from loglantern.storage import Folder

ROW_ID = schemas.struct(id=schemas.BIGINT)

SCHEMAS = {
    "log_topic": schemas.TOPIC_RECORD,
    "misdated_topic": schemas.TOPIC_RECORD,
    "log_documents": schemas.struct(
        schemas.DOCUMENT, _id=schemas.TEXT, _class=schemas.TEXT
    ),
    "raw_logs": schemas.struct(ROW_ID, schemas.LOG),
    "aggregated_logs": schemas.struct(
        ROW_ID, schemas.METRIC, created_at=schemas.TIMESTAMP
    ),
    "service_catalog": schemas.CATALOG_ENTRY,
    "alert_rules": schemas.ALERT_RULE,
    "incident_labels": schemas.INCIDENT,
}

SERVING_TABLES = {table.name: table for table in (RAW_LOGS, METRICS)}


def table_path(data_dir: str, name: str) -> str:
    """Return the table's path, which may be a single file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` with its declared schema.

    ``data_dir`` may also be the output directory of the streaming job or the backfill. In that
    case, logs and metrics are read from the serving tables with the same names.
    """
    if name in SERVING_TABLES:
        folder = Folder(spark, str(data_dir))
        if folder.has(name) and not folder.has(f"{name}.parquet"):
            return FileStore(spark, folder.path).read(SERVING_TABLES[name])
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
