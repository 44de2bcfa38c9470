"""Hot key detection, and skew-aware joins and aggregations.

Sampling only affects how work is partitioned. Every row is processed, and results are the same
regardless of which keys are classified as hot.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglantern.plans.staging import StagedTable

HOT_KEY_ROWS_SETTING = "spark.loglantern.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 20_000

# Expected number of sampled rows for a key at the hot key threshold.
MIN_HOT_KEY_SAMPLES = 100


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def detect_hot_keys(
    df: DataFrame, keys: Sequence[str], at_most: int | None = None
) -> Column | None:
    """Return a predicate matching the hot keys, or None if there are none.

    A hot key has at least an average shuffle partition's share of the rows, so the partition
    count bounds the number of keys collected to the driver. ``at_most`` is a known upper bound on
    the row count; sampling is skipped if it is below the hot key threshold.
    """
    min_rows = _get_hot_key_threshold(df.sparkSession, DEFAULT_HOT_KEY_ROWS)
    if at_most is not None and at_most < min_rows:
        return None
    return _build_hot_key_predicate(min_rows, df, keys)


def detect_staged_hot_keys(table: StagedTable, keys: Sequence[str]) -> Column | None:
    """Like ``detect_hot_keys``, but use the row count to sample less and find smaller hot keys."""
    spark = table.rows.sparkSession
    min_rows = max(
        _get_hot_key_threshold(spark, 2 * MIN_HOT_KEY_SAMPLES),
        table.count // get_shuffle_partitions(spark),
    )
    return (
        _build_hot_key_predicate(min_rows, table.rows, keys)
        if table.count >= min_rows
        else None
    )


def _get_hot_key_threshold(spark: SparkSession, default: int) -> int:
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(default)))


def _build_hot_key_predicate(
    min_rows: int, df: DataFrame, keys: Sequence[str]
) -> Column | None:
    num_partitions = get_shuffle_partitions(df.sparkSession)
    sample_fraction = min(1.0, MIN_HOT_KEY_SAMPLES / min_rows)
    key_hash = F.xxhash64(*keys)
    top_counts = (
        df.select(*keys)
        .sample(sample_fraction, seed=0)
        .select(key_hash.alias("key"))
        .rollup("key")
        .agg(F.count("*").alias("seen"))
        .orderBy(F.desc("seen"))
        .limit(num_partitions + 1)
        .collect()
    )
    sample_counts = dict(top_counts)
    cutoff = max(
        sample_counts.pop(None, 0) / num_partitions, min_rows * sample_fraction
    )
    hot_key_hashes = [key for key, count in sample_counts.items() if count >= cutoff]
    return key_hash.isin(hot_key_hashes) if hot_key_hashes else None


def aggregate_by_key(
    df: DataFrame, keys: Sequence[str], aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a chain of aggregations that all group by at least ``keys``.

    Non-hot keys are repartitioned once for the whole chain. Hot keys use Spark's default plan,
    which shuffles for each aggregation but performs map-side partial aggregation first.
    """
    is_hot = detect_hot_keys(df, keys)
    if is_hot is None:
        return aggregate(df.repartition(*keys))
    return aggregate(df.filter(~is_hot).repartition(*keys)).unionByName(
        aggregate(df.filter(is_hot))
    )


def with_key_totals(
    table: StagedTable, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add per-key ``aggregates`` to each row.

    Non-hot keys use a window, which takes one shuffle. Hot keys are aggregated separately and
    broadcast-joined back to avoid shuffling their rows. The broadcast holds at most one row per
    shuffle partition.
    """
    df = table.rows
    is_hot = detect_staged_hot_keys(table, keys)
    window_cols = {
        name: expr.over(Window.partitionBy(*keys)) for name, expr in aggregates.items()
    }
    if is_hot is None:
        return df.withColumns(window_cols)
    hot_df = df.filter(is_hot)
    totals_df = hot_df.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    non_hot_df = df.filter(~is_hot).withColumns(window_cols)
    return non_hot_df.unionByName(null_safe_join(hot_df, F.broadcast(totals_df), keys))


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner or left equi-join, keeping one copy of each join key."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame | StagedTable,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    at_most: int | None = None,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a lookup table with few rows per key.

    Broadcast the lookup table if it is staged and fits the broadcast limit. Otherwise, salt any
    hot keys with ``salted_join``.
    """
    can_broadcast = isinstance(lookup, StagedTable) and lookup.fits_broadcast()
    is_hot = None if can_broadcast else detect_hot_keys(df, keys, at_most)
    lookup_df = lookup.for_join() if isinstance(lookup, StagedTable) else lookup
    return salted_join(df, lookup_df, keys, spread_by, is_hot, how)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    is_hot: Column | None,
    how: str = "inner",
) -> DataFrame:
    """Join with hot keys salted by a hash of ``spread_by``, replicating lookup rows per salt."""
    if is_hot is None:
        return null_safe_join(df, lookup_df, keys, how)
    # Salts hash to arbitrary partitions, so an even distribution needs several per partition.
    num_salts = F.when(is_hot, 4 * get_shuffle_partitions(df.sparkSession)).otherwise(1)
    salted_df = df.withColumn(
        "_salt", F.pmod(F.xxhash64(*spread_by), num_salts).cast("int")
    )
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return null_safe_join(salted_df, replicated_df, [*keys, "_salt"], how).drop("_salt")


def many_to_many_join(
    left: DataFrame,
    right: StagedTable,
    keys: Sequence[str],
    left_salt_cols: Sequence[str],
    right_salt_cols: Sequence[str],
) -> DataFrame:
    """Inner-join two possibly skewed tables, salting each hot key on the side where it is hot."""
    is_hot = detect_hot_keys(right.rows, keys, right.count)
    if is_hot is None:
        return lookup_join(left, right, keys, left_salt_cols)
    # Force a sort-merge join: a broadcast would concentrate the fan-out in the few left-side tasks.
    hot_right_df = right.rows.filter(is_hot).hint("merge")
    return lookup_join(
        left.filter(~is_hot), right.rows.filter(~is_hot), keys, left_salt_cols
    ).unionByName(
        salted_join(hot_right_df, left.filter(is_hot), keys, right_salt_cols, is_hot)
    )
