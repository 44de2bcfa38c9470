"""Unsupervised anomaly detection on per-minute metrics, by service and time of day."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglantern.models.daily_pattern import curve_at, fit_daily_curves
from loglantern.plans.skew import lookup_join
from loglantern.plans.staging import stage

# Converts a median absolute deviation to a standard deviation, assuming a normal distribution.
MAD_TO_SD = 1.4826
MEDIAN_ACCURACY = 1000
ANOMALY_SCORE = 4.0


def score_minutes(metrics: DataFrame, threshold: float = ANOMALY_SCORE) -> DataFrame:
    """Compute robust z-scores for each metric row's traffic, error rate and latency.

    Each signal is compared with the service's daily curve. The residual is scaled by the service's
    MAD and by sampling noise, so a single error in a low-traffic minute is not flagged.
    ``score`` is the largest absolute z-score, and ``main_signal`` is the signal that produced it.
    """
    events = F.greatest("events", F.lit(0))
    error_rate = F.least(
        F.greatest(F.try_divide("errors", "events"), F.lit(0.0)), F.lit(1.0)
    )
    latency = F.when(F.col("latency_ms") >= 0, F.col("latency_ms"))
    # After these transforms, sampling noise depends only on the event count.
    signals = {
        "traffic": F.log1p(events),
        "errors": F.asin(F.sqrt(error_rate)),
        "latency": F.log1p(latency),
    }
    noise_variance = {
        "traffic": F.exp(
            -F.greatest(curve_at("traffic_curve", "window_start"), F.lit(0.0))
        ),
        "errors": 0.5 / (events + 1.0),
        "latency": 1.0 / (events + 1.0),
    }

    curves = stage(fit_daily_curves(metrics, signals))
    residuals = lookup_join(metrics, curves, ["service"], spread_by=["id"]).select(
        *metrics.columns,
        *(
            (value - curve_at(f"{name}_curve", "window_start")).alias(
                f"{name}_distance"
            )
            for name, value in signals.items()
        ),
        *(variance.alias(f"{name}_noise") for name, variance in noise_variance.items()),
    )
    service_mads = residuals.groupBy("service").agg(
        *(_median_abs(f"{name}_distance").alias(f"{name}_mad") for name in signals)
    )
    z_scores = {
        f"{name}_z": F.col(f"{name}_distance")
        / F.sqrt((MAD_TO_SD * F.col(f"{name}_mad")) ** 2 + F.col(f"{name}_noise"))
        for name in signals
    }
    top_signal = F.greatest(
        *(
            F.struct(F.abs(f"{name}_z").alias("size"), F.lit(name).alias("name"))
            for name in signals
        )
    )
    return (
        lookup_join(residuals, stage(service_mads), ["service"], spread_by=["id"])
        .withColumns(z_scores)
        .select(
            *("id", "service", "window_start", "events", "errors", "latency_ms"),
            *z_scores,
            top_signal["size"].alias("score"),
            top_signal["name"].alias("main_signal"),
            (top_signal["size"] > threshold).alias("anomalous"),
        )
    )


def _median_abs(column: str) -> Column:
    return F.percentile_approx(F.abs(column), 0.5, MEDIAN_ACCURACY)
