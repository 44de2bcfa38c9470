"""Skew-aware window functions that avoid processing a hot key or a whole table in one task.

Non-skewed keys use a regular window. Hot keys are range-partitioned; each partition is windowed
independently and then adjusted using a one-row summary of the preceding partitions.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from loglantern.plans.skew import (
    detect_hot_keys,
    null_safe_join,
    get_shuffle_partitions,
)
from loglantern.plans.staging import StagedTable, stage

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
ROWS_PER_PARTITION = 2**33


def with_previous(
    source: DataFrame | StagedTable,
    keys: Sequence[str],
    order_by: Sequence[str],
    column: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with the value of ``column`` from the previous row of the same key.

    ``order_by`` must have no ties within a key.
    """
    return _scan(
        source,
        keys,
        order_by,
        output_col,
        # Wrap in a struct to distinguish a null previous value from a missing previous row.
        within=lambda window: F.lag(F.struct(F.col(column).alias("value"))).over(
            window
        ),
        summary=F.max_by(column, F.struct(*order_by)),
        carry=lambda summary, window: F.lag(summary).over(window),
        combine=lambda local, prefix: F.when(local.isNull(), prefix).otherwise(
            local["value"]
        ),
    )


def with_running_total(
    source: DataFrame | StagedTable,
    keys: Sequence[str],
    order_by: Sequence[str],
    amount: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with the running total of ``amount`` per key.

    ``order_by`` must have no ties within a key.
    """
    start = Window.unboundedPreceding
    return _scan(
        source,
        keys,
        order_by,
        output_col,
        within=lambda window: F.sum(amount).over(window.rowsBetween(start, 0)),
        summary=F.sum(amount),
        carry=lambda summary, window: F.sum(summary).over(
            window.rowsBetween(start, -1)
        ),
        combine=lambda local, prefix: local + F.coalesce(prefix, F.lit(0)),
    )


def _scan(
    source: DataFrame | StagedTable,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    within: Callable[[WindowSpec], Column],
    summary: Column,
    carry: Callable[[Column, WindowSpec], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    df, count = (
        (source.rows, source.count)
        if isinstance(source, StagedTable)
        else (source, None)
    )

    def apply_window(
        subset: DataFrame, partition_by: Sequence[str], prefix: Column
    ) -> DataFrame:
        local = within(Window.partitionBy(*partition_by).orderBy(*order_by))
        result = combine(F.col("_own"), prefix).alias(output_col)
        return subset.withColumn("_own", local).select(*df.columns, result)

    is_hot_key = detect_hot_keys(df, keys, at_most=count)
    if is_hot_key is None:
        return apply_window(df, keys, F.lit(None))

    # Range bounds are sampled, so stage the result to give both consumers the same partitions.
    range_keys = [*keys, "_piece"]
    num_partitions = get_shuffle_partitions(df.sparkSession)
    partitioned = stage(
        df.filter(is_hot_key)
        .repartitionByRange(2 * num_partitions, *keys, *order_by)
        .withColumn("_piece", F.spark_partition_id())
    ).rows
    prefix_window = Window.partitionBy(*keys).orderBy("_piece")
    prefixes = (
        partitioned.groupBy(*range_keys)
        .agg(summary.alias("_summary"))
        .select(*range_keys, carry(F.col("_summary"), prefix_window).alias("_carried"))
    )
    # Safe to broadcast: at most one row per range partition and hot key, regardless of input size.
    joined = null_safe_join(partitioned, F.broadcast(prefixes), range_keys)
    # Set the partition count: duplicates compress so well that Spark would otherwise coalesce.
    hot_result = apply_window(
        joined.repartition(num_partitions, *range_keys), range_keys, F.col("_carried")
    )
    return apply_window(df.filter(~is_hot_key), keys, F.lit(None)).unionByName(
        hot_result
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[Column], output_col: str, dtype: str = "int"
) -> DataFrame:
    """Sort the whole table in parallel and add a 1-based row number as ``output_col``."""
    indexed = stage(
        df.orderBy(*order_by).withColumns(
            {
                "_piece": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id() % ROWS_PER_PARTITION,
            }
        ),
        last_piece=F.max("_piece"),
    )
    max_partition_id = indexed.measures["last_piece"] or 0
    row_counts = (
        dict(indexed.rows.groupBy("_piece").count().collect())
        if max_partition_id
        else {}
    )
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max_partition_id)), initial=1
    )
    row_number = F.get(F.lit(list(offsets)), F.col("_piece")) + F.col("_place")
    return indexed.rows.select(*df.columns, row_number.cast(dtype).alias(output_col))
