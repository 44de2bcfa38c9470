"""Anomaly detection on per-service traffic volume."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglantern.functions.times import HOUR, to_micros, period_number, shift_timestamp

# Relative tolerance, so floating-point error does not flag a z-score equal to the threshold.
SCORE_TOLERANCE = 1e-12


def volume_anomalies(
    metrics: DataFrame,
    baseline: timedelta = HOUR,
    min_points: int = 10,
    threshold: float = 3.0,
) -> DataFrame:
    """Return windows whose event count has an absolute z-score above ``threshold``.

    Z-scores are relative to the preceding ``baseline`` period. Each service's series is
    partitioned into time buckets of 24 such periods. Rows near the end of a bucket are replicated
    into the next one to provide the baseline for its first rows.
    """
    bucket_duration = 24 * baseline
    row_bucket = period_number("window_start", bucket_duration)
    last_bucket = period_number(
        shift_timestamp("window_start", baseline), bucket_duration
    )
    baseline_window = (
        Window.partitionBy("service", "stretch")
        .orderBy("moment")
        .rangeBetween(-to_micros(baseline), -1)
    )
    return (
        metrics.groupBy("service", "window_start")
        .agg(F.sum("events").alias("events"))
        .withColumn("stretch", F.explode(F.sequence(row_bucket, last_bucket)))
        .withColumn("moment", F.unix_micros("window_start"))
        .withColumns(
            {
                "baseline_points": F.count("*").over(baseline_window),
                "baseline_mean": F.avg("events").over(baseline_window),
                "baseline_sd": F.stddev_samp("events").over(baseline_window),
            }
        )
        .filter(
            (F.col("stretch") == row_bucket) & (F.col("baseline_points") >= min_points)
        )
        .withColumn(
            "z_score",
            F.try_divide(F.col("events") - F.col("baseline_mean"), "baseline_sd"),
        )
        .filter(F.abs("z_score") > threshold * (1 + SCORE_TOLERANCE))
        .drop("stretch", "moment")
    )
