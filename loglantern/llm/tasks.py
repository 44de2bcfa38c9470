"""Helpers for running Python functions in Spark tasks over size-bounded slices of Arrow data."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from itertools import groupby, islice, pairwise
from operator import itemgetter
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from loglantern.plans.skew import get_shuffle_partitions
from loglantern.plans.staging import get_checkpoint_dir
from loglantern.storage import Folder, generate_unique_name

# Python objects use far more memory than the raw text, so limit the bytes converted at a time.
SLICE_BYTES = 1 << 20
OUTPUT_ROWS = 1024

PACKED_RECORDS_SCHEMA = "bucket int, records binary"


def ship_library() -> None:
    """Make this package importable on all current and future executors of the active session."""
    _ship_once(SparkSession.active().sparkContext.applicationId)


@cache
def _ship_once(application_id: str) -> None:
    spark = SparkSession.active()
    package_dir = Path(__file__).resolve().parents[1]
    if not package_dir.is_dir():
        # The package was imported from an archive, which spark-submit has already distributed.
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.write(source, source.relative_to(package_dir.parent))
    folder = Folder(spark, get_checkpoint_dir(spark))
    name = f"{generate_unique_name(package_dir.name)}.zip"
    folder.write_note(name, buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.path}/{name}")


def slice_by_size(
    values: pa.Array, sizes: pa.Array, target_size: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices whose ``sizes`` sum to about ``target_size``, never splitting a value."""
    slice_ids = np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64) // target_size
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(values)]
    return (values[start:end] for start, end in pairwise(boundaries) if start < end)


def map_text_slices(
    text: Column | str,
    compute_factory: Callable[[], Callable[[list[bytes]], Sequence]],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Compute one value per text with a batched Arrow UDF.

    Each task calls ``compute_factory`` once and applies the returned function to lists of texts.
    Texts are passed as UTF-8 bytes, and nulls as empty bytes.
    """
    ship_library()
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compute = compute_factory()
        for texts in batches:
            for chunk in slice_by_size(texts, pc.binary_length(texts), slice_bytes):
                yield pa.array(compute(chunk.to_pylist()), arrow_type)

    return F.arrow_udf(apply, spark_type)(F.coalesce(text, F.lit("")).cast("binary"))


def map_texts(
    text: Column | str, compute: Callable[[bytes], Any], return_type: str
) -> Column:
    """Apply ``compute`` to each text as UTF-8 bytes. Nulls are passed as empty bytes."""
    return map_text_slices(
        text, lambda: lambda texts: list(map(compute, texts)), return_type
    )


def map_batches(
    rows: DataFrame,
    compute: Callable[[pa.RecordBatch], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Map each Arrow batch to zero or more output batches, each given as a sequence of columns."""
    ship_library()
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in compute(batch):
                yield pa.record_batch(list(columns), schema=arrow_schema)

    return rows.mapInArrow(apply, schema)


def map_rows(
    rows: DataFrame, compute: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Apply ``compute`` to each partition's row iterator. Input and output rows are tuples."""
    ship_library()
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = compute(_iter_rows(batches))
        while chunk := list(islice(results, OUTPUT_ROWS)):
            yield pa.record_batch(list(map(list, zip(*chunk))), schema=arrow_schema)

    return rows.mapInArrow(apply, schema)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    compute: Callable[[tuple, Iterator[tuple]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Call ``compute`` with each key and an iterator of its rows' other columns, sorted by ``order_by``.

    Unlike ``applyInArrow``, this has no fixed cost per group and never holds a group in memory.
    """
    num_keys = len(keys)

    def apply_to_groups(row_iter: Iterator[tuple]) -> Iterator[tuple]:
        for key, group in groupby(row_iter, lambda row: row[:num_keys]):
            yield from compute(key, (row[num_keys:] for row in group))

    keys_first_df = rows.select(
        *keys, *(name for name in rows.columns if name not in keys)
    )
    sorted_df = keys_first_df.repartition(*keys).sortWithinPartitions(*keys, *order_by)
    return map_rows(sorted_df, apply_to_groups, schema)


def pack_records(records: np.ndarray, bucket_ids: np.ndarray) -> list:
    """Pack records into one row per non-empty bucket, returned as ``PACKED_RECORDS_SCHEMA`` columns.

    Shuffle cost per row is largely independent of row size, so small records are packed together.
    """
    bucket_ids = bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0)))
    bucket_bytes = np.bincount(bucket_ids) * records.itemsize
    used_buckets = np.flatnonzero(bucket_bytes).astype(np.int32)
    offsets = np.append(0, np.cumsum(bucket_bytes[used_buckets]))
    payload = records.take(np.argsort(bucket_ids, kind="stable")).view(np.uint8)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(payload)]
    return [
        used_buckets,
        pa.Array.from_buffers(pa.large_binary(), len(used_buckets), buffers).cast(
            pa.binary()
        ),
    ]


def map_buckets(
    rows: DataFrame,
    num_buckets: int,
    record_dtype: np.dtype,
    compute: Callable[[np.ndarray], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Shuffle ``pack_records`` output by bucket and map each bucket's records to batches of columns."""
    ship_library()
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group in groupby(_iter_rows(batches), itemgetter(0)):
            for columns in compute(
                np.frombuffer(b"".join(map(itemgetter(1), group)), record_dtype)
            ):
                yield pa.record_batch(list(columns), schema=arrow_schema)

    partitioned_df = rows.repartitionById(
        min(num_buckets, get_shuffle_partitions(rows.sparkSession)), "bucket"
    )
    return partitioned_df.sortWithinPartitions("bucket").mapInArrow(apply, schema)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        rows_per_slice = max(1, len(batch) * SLICE_BYTES // max(batch.nbytes, 1))
        for start in range(0, len(batch), rows_per_slice):
            yield from zip(*map(_to_pylist, batch.slice(start, rows_per_slice).columns))


def _to_pylist(column: pa.Array) -> list:
    """Convert an Arrow array to a list, using the much faster NumPy path when it is lossless."""
    if pa.types.is_integer(column.type) and column.null_count:
        null_mask = column.is_null().to_numpy(zero_copy_only=False)
        return np.where(null_mask, None, column.fill_null(0).to_numpy()).tolist()
    if pa.types.is_integer(column.type) or column.type in (pa.binary(), pa.bool_()):
        return column.to_numpy(zero_copy_only=False).tolist()
    return column.to_pylist()


class WordCache(dict):
    """Cache of ``compute(word)`` results, cleared when the total word length exceeds ``capacity``."""

    def __init__(self, compute: Callable[[Any], Any], capacity: int = 6_000_000):
        super().__init__()
        self._compute = compute
        self._capacity = capacity
        self._used = 0

    def __missing__(self, word: str | bytes) -> Any:
        value = self._compute(word)
        self._used += len(word)
        if self._used > self._capacity:
            self.clear()
            self._used = len(word)
        self[word] = value
        return value
