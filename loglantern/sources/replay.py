"""Replay a captured topic in arrival order, in batches of bounded size.

Spark's file source cannot limit a batch by record count, so records are copied to an inbox
directory one slice at a time. The caller lets its queries catch up after each slice.
"""

from collections.abc import Iterator
from itertools import pairwise
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglantern.plans.ordering import with_row_number
from loglantern.schemas import RECORD_POSITION, TOPIC_RECORD
from loglantern.sources.live import CapturedTopic
from loglantern.storage import Folder, Journal

MAX_BATCH_RECORDS = 200_000_000
SLICE_PREFIX = "slice-"


class PacedReplay:
    """Manages the inbox directory under ``path`` and tracks which captured files were sliced."""

    def __init__(self, records: DataFrame, path: str):
        self._spark = records.sparkSession
        self._records = records
        self._inbox = Folder(self._spark, f"{path}/inbox")
        self._plans = Journal(self._spark, f"{path}/plans")

    def cap_for(self, batches: int) -> int:
        """Return the last run's batch size limit, or the largest giving ``batches`` batches."""
        if plan := self._plans.latest():
            return plan["cap"]
        return min(
            max((self._records.count() - 1) // (batches - 1), 1), MAX_BATCH_RECORDS
        )

    def deliveries(self, max_records: int) -> Iterator[CapturedTopic]:
        """Yield the inbox source after writing each slice of at most ``max_records`` records.

        An interrupted run is completed first. Newly captured files follow as additional slices.
        """
        source = CapturedTopic(f"{self._inbox.path}/{SLICE_PREFIX}*")
        plan = self._plans.latest() or {"seen": [], "first_slice": 0, "cuts": []}
        if self._inbox.has(f"{SLICE_PREFIX}0"):
            yield source
        yield from (source for _ in self._release(plan))
        if new_files := sorted(
            set(self._records.inputFiles()).difference(plan["seen"])
        ):
            plan = {
                "seen": plan["seen"] + new_files,
                "files": new_files,
                "cap": max_records,
                "first_slice": plan["first_slice"] + len(plan["cuts"][1:]),
                "cuts": [None, *self._cuts(new_files, max_records), None],
            }
            self._plans.add(plan)
            yield from (source for _ in self._release(plan))

    def _read(self, files: list[str]) -> DataFrame:
        return self._spark.read.schema(TOPIC_RECORD).parquet(*map(unquote, files))

    def _cuts(self, files: list[str], max_records: int) -> list[tuple]:
        """Return the start key of each slice after the first. Sorts only keys, not payloads."""
        sort_keys = self._read(files).select(_arrival_order_key().alias("place"))
        ranked = with_row_number(sort_keys, [F.col("place")], "number", "bigint")
        starts = ranked.filter(
            (F.col("number") > 1) & ((F.col("number") - 1) % max_records == 0)
        )
        return sorted({tuple(row.place) for row in starts.collect()})

    def _release(self, plan: dict) -> Iterator[None]:
        for slice_id, (start, end) in enumerate(
            pairwise(plan["cuts"]), plan["first_slice"]
        ):
            if self._inbox.has(f"{SLICE_PREFIX}{slice_id}"):
                continue
            df = self._read(plan["files"])
            time = F.col("broker_time")
            # The plain timestamp predicates can be pushed down to skip data outside the slice.
            if start:
                df = df.filter(
                    (time >= _boundary_time(start))
                    & (_arrival_order_key() >= _boundary_key(start))
                )
            if end:
                df = df.filter(
                    (time <= _boundary_time(end))
                    & (_arrival_order_key() < _boundary_key(end))
                )
            temp_name = self._inbox.reserve("_draft")
            df.write.parquet(f"{self._inbox.path}/{temp_name}")
            self._inbox.publish(temp_name, f"{SLICE_PREFIX}{slice_id}")
            yield


def _arrival_order_key() -> Column:
    return F.array(F.unix_micros("broker_time"), *RECORD_POSITION)


def _boundary_key(boundary: tuple) -> Column:
    return F.array(*(F.lit(part).cast("bigint") for part in boundary))


def _boundary_time(boundary: tuple) -> Column:
    return F.timestamp_micros(F.lit(boundary[0]))
