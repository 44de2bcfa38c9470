"""A versioned Parquet table with atomic overwrites and merges."""

import re
from collections import Counter, deque
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loglantern.plans.staging import stage
from loglantern.schemas import empty_table
from loglantern.storage import Folder, Journal

# Load folders use Hive-style partition names so that Spark can read several as one table.
LOAD_PREFIX = "table_load="

# Number of folders in one partition and tier that triggers compaction into the next tier.
FAN_IN = 8

# A version remains readable until this many newer versions exist.
RETAINED_VERSIONS = 3


@dataclass(frozen=True)
class Version:
    """A manifest of the table's folders after a commit, with the last committed micro-batch ID.

    ``marks`` holds custom metadata that writers committed along with their rows.
    """

    number: int
    schema: dict
    folders: list[str]
    batch_id: int | None
    marks: dict[str, Any] = field(default_factory=dict)


class VersionedTable:
    """Writes each load to a new folder, then commits a manifest listing the current folders.

    A load is visible to readers only once its manifest exists, so a job that fails midway leaves
    the table unchanged and is safe to rerun. Concurrent writers are not supported.

    Appends are compacted in tiers, so n appends leave O(log n) folders per partition. A writer
    deletes only the superseded folders that it wrote itself, never those from another run.

    ``partition_by`` must name a non-null column of dates, integers or path-safe strings.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        kept_versions: int = RETAINED_VERSIONS,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_by = partition_by
        self.kept_versions = kept_versions
        self._home = Folder(spark, self.path)
        self._versions = Journal(spark, f"{self.path}/_versions")
        self._superseded: deque[set[str]] = deque()

    def current(self) -> Version | None:
        """Return the latest version, or None before the first write."""
        latest = self._versions.latest()
        return latest and Version(**latest)

    def mark(self, name: str) -> Any:
        """Return the latest commit metadata value for ``name``, or None if it is not set."""
        version = self.current()
        return version and version.marks.get(name)

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a micro-batch is already committed, as when replayed after a restart."""
        version = self.current()
        last_batch_id = (
            -1 if version is None or version.batch_id is None else version.batch_id
        )
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"{self.path} was written by a stream whose checkpoint is gone"
            )
        return batch_id == last_batch_id

    def partitions(self) -> set[str]:
        """Return the values of all non-empty partitions as strings."""
        return set(map(_parse_partition_value, self._folders()))

    def read(
        self, schema: StructType | None = None, only: Collection | None = None
    ) -> DataFrame:
        """Read the current version, optionally pruned to the partitions in ``only``.

        If ``schema`` is given, only its columns are read and an unwritten table reads as empty.
        """
        version = self.current()
        if version is None and schema is None:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        schema = schema or StructType.fromJson(version.schema)
        folders = version.folders if version else []
        return self._scan(
            folders if only is None else _filter_by_partitions(folders, only), schema
        )

    def replace(
        self,
        rows: DataFrame,
        batch_id: int | None = None,
        only: Collection | None = None,
        **metadata: Any,
    ) -> int:
        """Overwrite the table, or the partitions in ``only``, and return the written row count."""
        folders = self._folders()
        replaced_folders = (
            folders if only is None else _filter_by_partitions(folders, only)
        )
        return self._write(rows, replaced_folders, batch_id, metadata)

    def append(
        self, rows: DataFrame, batch_id: int | None = None, **metadata: Any
    ) -> int:
        """Append ``rows`` to the table and return the written row count."""
        row_count = self._write(rows, [], batch_id, metadata)
        while folders_to_compact := _find_compaction_candidates(self._folders()):
            self._rewrite(folders_to_compact, F.lit(True))
        return row_count

    def compact(self, keep: Column | None = None, also: Collection = ()) -> None:
        """Compact small files in each partition that has changed since its last compaction.

        Partitions in ``also`` are rewritten too. If ``keep`` is given, the rewritten partitions
        retain only the rows that match it.
        """
        folders = self._folders()
        folder_counts = Counter(map(_parse_partition_value, folders))
        dirty_partitions = {
            partition for partition, count in folder_counts.items() if count > 1
        }
        dirty_partitions.update(
            _parse_partition_value(name) for name in folders if _parse_tier(name) == 0
        )
        if folders_to_compact := _filter_by_partitions(
            folders, {*dirty_partitions, *also}
        ):
            self._rewrite(folders_to_compact, F.lit(True) if keep is None else keep)

    def merge(
        self,
        changes: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> int:
        """Overwrite the partitions affected by ``changes`` with ``combine(existing_df, changes)``.

        Returns the number of rows in those partitions.
        """
        staged = stage(
            changes, touched=F.collect_set(F.col(self.partition_by).cast("string"))
        )
        affected_partitions = staged.measures["touched"]
        existing_df = (
            self.read(only=affected_partitions)
            if self.current()
            else staged.rows.limit(0)
        )
        return self.replace(
            combine(existing_df, staged.rows), batch_id, only=affected_partitions
        )

    def free_space(self, kept_versions: int = 0) -> None:
        """Delete this writer's folders superseded before the last ``kept_versions`` commits."""
        while len(self._superseded) > kept_versions:
            for folder in self._superseded.popleft():
                self._home.discard(folder)

    def unused_paths(self) -> list[str]:
        """List orphaned paths from earlier runs, for a retention job to delete between writes."""
        active_loads = _loads(self._folders())
        orphaned_loads = [
            name
            for name in self._home.names()
            if name.startswith(LOAD_PREFIX) and name not in active_loads
        ]
        return [
            f"{self.path}/{name}" for name in orphaned_loads
        ] + self._versions.outdated_paths()

    def _rewrite(self, folders: list[str], keep: Column) -> None:
        rows = self._scan(folders, StructType.fromJson(self.current().schema)).filter(
            keep
        )
        rebalanced_df = rows.hint("rebalance", *filter(None, [self.partition_by]))
        self._write(
            rebalanced_df, folders, None, {}, tier=max(map(_parse_tier, folders)) + 1
        )

    def _folders(self) -> list[str]:
        version = self.current()
        return version.folders if version else []

    def _scan(self, folders: list[str], schema: StructType) -> DataFrame:
        if not folders:
            return empty_table(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*(f"{self.path}/{name}" for name in folders)).select(
            *schema.names
        )

    def _write(
        self,
        rows: DataFrame,
        replaced_folders: list[str],
        batch_id: int | None,
        metadata: dict,
        tier: int = 0,
    ) -> int:
        previous_version = self.current() or Version(0, {}, [], None)
        load_folder = self._home.reserve(
            f"{LOAD_PREFIX}v{previous_version.number + 1}t{tier}"
        )
        observation = Observation()
        observed_df = rows.observe(observation, F.count("*").alias("rows"))
        observed_df.write.parquet(
            f"{self.path}/{load_folder}", partitionBy=self.partition_by
        )
        row_count = observation.get["rows"]
        added_folders = [load_folder] if row_count else []
        if self.partition_by:
            names = Folder(self.spark, f"{self.path}/{load_folder}").names()
            added_folders = [
                f"{load_folder}/{name}"
                for name in names
                if name.startswith(f"{self.partition_by}=")
            ]
        version = Version(
            previous_version.number + 1,
            rows.schema.jsonValue(),
            sorted(set(previous_version.folders).difference(replaced_folders))
            + added_folders,
            previous_version.batch_id if batch_id is None else batch_id,
            previous_version.marks | metadata,
        )
        self._versions.add(asdict(version))
        self._superseded.append(
            {
                *replaced_folders,
                *_loads([load_folder, *replaced_folders]) - _loads(version.folders),
            }
        )
        self.free_space(self.kept_versions)
        return row_count


def _loads(folders: list[str]) -> set[str]:
    return {folder.partition("/")[0] for folder in folders}


def _parse_partition_value(folder: str) -> str:
    return folder.partition("/")[2].partition("=")[2]


def _parse_tier(folder: str) -> int:
    return int(re.match(rf"{LOAD_PREFIX}v\d+(?:t(\d+))?", folder)[1] or 0)


def _find_compaction_candidates(folders: list[str]) -> list[str]:
    """Return the folders in the lowest-tier (tier, partition) groups of size ``FAN_IN`` or more."""
    group_keys = [
        (_parse_tier(folder), _parse_partition_value(folder)) for folder in folders
    ]
    eligible_keys = {
        key for key, count in Counter(group_keys).items() if count >= FAN_IN
    }
    lowest_tier = min(eligible_keys, default=(None,))[0]
    return [
        name
        for name, key in zip(folders, group_keys)
        if key in eligible_keys and key[0] == lowest_tier
    ]


def _filter_by_partitions(folders: list[str], partitions: Collection) -> list[str]:
    partition_values = {str(partition) for partition in partitions}
    return [
        folder
        for folder in folders
        if _parse_partition_value(folder) in partition_values
    ]
