"""Latency analysis: percentiles, slowest routes, moving averages and regression on load."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglantern.functions.conditions import is_error
from loglantern.functions.text import normalize_route
from loglantern.functions.times import HOUR, floor_to_period, utc_date
from loglantern.plans.ordering import with_running_total

PERCENTILES = (50, 95, 99)

# Approximate percentiles have a relative rank error of at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 2000

# The EWMA is computed in blocks over which weights decay by about 1e-50, well within the range of
# a double. After seven blocks the weight underflows to zero, so older blocks can be ignored.
BLOCK_DECAY = 1e-50
LOOKBACK_BLOCKS = 7


def _measured(df: DataFrame) -> DataFrame:
    return df.filter(F.col("latency_ms").isNotNull())


def exact_percentiles(logs: DataFrame) -> DataFrame:
    """Compute exact nearest-rank latency percentiles per service and hour.

    Logs are pre-aggregated into a latency histogram, so only distinct latencies are sorted.
    """
    keys = ["service", "hour_start"]
    histogram = (
        _measured(logs)
        .groupBy(
            "service",
            floor_to_period("event_time", HOUR).alias("hour_start"),
            "latency_ms",
        )
        .count()
    )
    latency_window = Window.partitionBy(*keys).orderBy("latency_ms")
    start = Window.unboundedPreceding
    end = Window.unboundedFollowing
    ranked = histogram.withColumns(
        {
            "rank": F.sum("count").over(latency_window.rowsBetween(start, 0)),
            "total": F.sum("count").over(latency_window.rowsBetween(start, end)),
        }
    )
    percentiles = (
        F.min(
            F.when(F.col("rank") * 100 >= F.col("total") * p, F.col("latency_ms"))
        ).alias(f"p{p}_ms")
        for p in PERCENTILES
    )
    return ranked.groupBy(*keys).agg(
        F.sum("count").alias("measured"),
        *percentiles,
        F.max("latency_ms").alias("max_ms"),
    )


def estimated_percentiles(logs: DataFrame, accuracy: int = RANK_ACCURACY) -> DataFrame:
    """Compute approximate latency percentiles per service and day using bounded-size sketches."""
    estimates = F.percentile_approx(
        "latency_ms", [p / 100 for p in PERCENTILES], accuracy
    )
    return (
        _measured(logs)
        .groupBy("service", utc_date("event_time").alias("log_date"))
        .agg(
            F.count("*").alias("measured"),
            *(estimates[i].alias(f"p{p}_ms") for i, p in enumerate(PERCENTILES)),
        )
    )


def slowest_routes(logs: DataFrame, top_n: int = 3, min_logs: int = 5) -> DataFrame:
    """Return the ``top_n`` routes by mean latency for each service.

    Routes with fewer than ``min_logs`` latency measurements are excluded.
    """
    rank_window = Window.partitionBy("service").orderBy(
        F.desc("mean_latency_ms"), "route"
    )
    return (
        _measured(logs)
        .filter(F.col("path").isNotNull())
        .groupBy("service", normalize_route("path").alias("route"))
        .agg(
            F.count("*").alias("logs"),
            F.count_if(is_error()).alias("errors"),
            F.avg("latency_ms").alias("mean_latency_ms"),
        )
        .filter(F.col("logs") >= min_logs)
        .withColumn("row_order", F.row_number().over(rank_window))
        .filter(F.col("row_order") <= top_n)
    )


def smoothed_latency(metrics: DataFrame, alpha: float = 0.2) -> DataFrame:
    """Compute the exponentially weighted moving average (EWMA) of latency per service.

    ``alpha`` is the weight of the latest row. The recurrence unrolls to a running sum of values
    scaled by powers of ``1 - alpha``. The sum is computed per block of rows, and each block's
    decayed total is carried over to subsequent blocks.
    """
    if not 0 < alpha < 1:
        raise ValueError("the weight must lie strictly between 0 and 1")
    decay = 1 - alpha
    block_size = math.ceil(math.log(BLOCK_DECAY, decay))
    columns = ["id", "service", "window_start", "latency_ms"]
    numbered = with_running_total(
        _measured(metrics).select(*columns),
        ["service"],
        ["window_start", "id"],
        F.lit(1),
        "number",
    )
    offset = F.col("number") % block_size
    decay_to_block_end = F.pow(F.lit(decay), block_size - 1 - F.col("step"))
    row_weight = F.when(F.col("number") == 1, 1.0).otherwise(alpha)
    terms = numbered.withColumns(
        {"block": F.col("number") - offset, "step": offset}
    ).withColumn("term", F.col("latency_ms") * row_weight * decay_to_block_end)
    distance = F.col("blocks_later") * block_size
    carryover_terms = (
        terms.groupBy("service", "block")
        .agg(F.sum("term").alias("total"))
        .withColumn(
            "blocks_later", F.explode(F.sequence(F.lit(1), F.lit(LOOKBACK_BLOCKS)))
        )
        .select(
            "service",
            (F.col("block") + distance).alias("block"),
            F.lit(-1).alias("step"),
            (F.col("total") * F.pow(F.lit(decay), distance)).alias("term"),
        )
    )
    block_window = Window.partitionBy("service", "block").orderBy("step")
    return (
        terms.unionByName(carryover_terms, allowMissingColumns=True)
        .withColumn(
            "smoothed_ms", F.sum("term").over(block_window) / decay_to_block_end
        )
        .filter(F.col("step") >= 0)
        .select(*columns, "smoothed_ms")
    )


def fit_latency_to_load(metrics: DataFrame) -> DataFrame:
    """Fit a least-squares regression of mean latency on events per window for each service."""
    latency = F.col("latency_ms")
    events = F.col("events")
    # Rounding can leave a tiny variance in a constant column, so compare min and max instead.
    load_varies = F.min(events) < F.max(events)
    both_vary = load_varies & (F.min(latency) < F.max(latency))
    return (
        _measured(metrics)
        .groupBy("service")
        .agg(
            F.count("*").alias("observations"),
            F.when(load_varies, F.regr_slope(latency, events)).alias("slope"),
            F.when(load_varies, F.regr_intercept(latency, events)).alias("intercept"),
            F.when(both_vary, F.regr_r2(latency, events)).alias("r_squared"),
        )
    )
