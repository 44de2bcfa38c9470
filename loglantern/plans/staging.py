"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructType

from loglantern.session import session_settings
from loglantern.storage import Folder, generate_unique_name

BROADCAST_BYTES_SETTING = "spark.loglantern.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 8 * 1024 * 1024


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="loglantern-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_staging_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{generate_unique_name(purpose)}"


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary directory for intermediate tables, and delete it and its tables on exit."""
    checkpoint_folder = Folder(spark, get_checkpoint_dir(spark))
    name = checkpoint_folder.reserve("scratch")
    try:
        yield f"{checkpoint_folder.path}/{name}"
    finally:
        checkpoint_folder.discard(name)


@dataclass(frozen=True)
class StagedTable:
    """A table materialized to shared storage, with statistics collected during the write."""

    rows: DataFrame
    count: int
    size_bytes: int
    measures: dict[str, Any]

    def fits_broadcast(self, allowance: int = 1) -> bool:
        """Return whether the measured size is within the broadcast limit.

        ``allowance`` multiplies the limit, for joins whose other side is very costly to shuffle.
        """
        conf = self.rows.sparkSession.conf
        limit = conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
        return self.size_bytes <= allowance * int(limit)

    def for_join(self) -> DataFrame:
        """Return the DataFrame with a broadcast hint if it fits, or a sort-merge hint otherwise."""
        return self.rows.hint("broadcast" if self.fits_broadcast() else "merge")


def stage(rows: DataFrame, **measures: Column) -> StagedTable:
    """Checkpoint ``rows`` to truncate lineage, aggregating ``measures`` in the same pass."""
    get_checkpoint_dir(rows.sparkSession)
    return _measured(rows, lambda observed_df: observed_df.checkpoint(), measures)


def stage_by_key(rows: DataFrame, key: str, num_partitions: int) -> StagedTable:
    """Stage ``rows`` partitioned and sorted by ``key``, so joins on it shuffle only the other side."""
    # With AQE enabled, a checkpoint loses its output partitioning and sort order.
    with session_settings(rows.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        return stage(rows.repartition(num_partitions, key).sortWithinPartitions(key))


def stage_as_table(
    rows: DataFrame, folder: str | None = None, **measures: Column
) -> StagedTable:
    """Like ``stage``, but write Parquet. Use for large results and iterative self-joins.

    A checkpoint inherits Spark's size estimate, which each self-join squares until planning
    stalls on numbers with millions of digits. Reading Parquet resets the estimate to the real size.
    """

    def write_and_read(observed_df: DataFrame) -> DataFrame:
        path = f"{folder or get_checkpoint_dir(rows.sparkSession)}/{generate_unique_name('staged')}"
        observed_df.write.parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    return _measured(rows, write_and_read, measures)


def _measured(
    rows: DataFrame, save: Callable[[DataFrame], DataFrame], measures: dict[str, Column]
) -> StagedTable:
    observation = Observation()
    staged_df = save(
        rows.observe(
            observation,
            F.count("*").alias("_count"),
            F.sum(_estimate_row_bytes(rows.schema)).alias("_bytes"),
            *(measure.alias(name) for name, measure in measures.items()),
        )
    )
    stats = dict(observation.get)
    return StagedTable(staged_df, stats.pop("_count"), stats.pop("_bytes") or 0, stats)


def _estimate_row_bytes(schema: StructType) -> Column:
    """Estimate row size as an 8-byte header, 8 bytes per column and any variable-length data."""
    size = F.lit(8 * (len(schema) + 1)).cast("bigint")
    for field in schema:
        if isinstance(field.dataType, StringType | BinaryType):
            size += F.coalesce(F.octet_length(field.name), F.lit(0))
        elif not isinstance(field.dataType, AtomicType):
            size += F.coalesce(
                F.octet_length(F.col(field.name).cast("string")), F.lit(0)
            )
    return size
