"""Daily seasonality per service, modelled as 24 hourly values per signal.

Services may have no data for some hours, so each curve has three components: a daily harmonic
pooled across all services, a per-service harmonic shrunk towards the pooled one, and an hourly
residual whose weight grows with the number of days observed.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglantern.functions.times import DAY, HOUR, floor_to_period, to_micros, utc_hour
from loglantern.plans.staging import stage

HOURS = 24

# Prior weight of the pooled harmonic, equivalent to about two observed hours of a service.
WAVE_PRIOR = 1.0
# Number of observed days at which an hourly residual is shrunk by half.
HOUR_PRIOR = 1.0

MOMENTS = ("cos_cos", "cos_sin", "sin_sin", "cos_value", "sin_value")


def fit_daily_curves(metrics: DataFrame, signals: Mapping[str, Column]) -> DataFrame:
    """Fit a ``<signal>_curve`` array per service and signal; null if the signal has no data."""
    series = stage(
        _compute_series_moments(_compute_hourly_medians(metrics, signals))
    ).rows
    pooled_moments = series.groupBy("signal").agg(
        *(F.sum(name).alias(name) for name in MOMENTS)
    )
    pooled_fit = pooled_moments.select(
        "signal", _fit_harmonic(F.lit(0.0), F.lit(0.0)).alias("shared")
    )

    def predict_hour(hour: Column) -> Column:
        cos, sin = _encode_cyclical_hour(hour)
        harmonic = (
            F.col("value")
            + F.col("wave.cos") * (cos - F.col("cos"))
            + F.col("wave.sin") * (sin - F.col("sin"))
        )
        observed = F.try_element_at("hours", hour)
        residual_weight = observed["days"] / (observed["days"] + HOUR_PRIOR)
        return harmonic + F.zeroifnull(residual_weight * (observed["value"] - harmonic))

    curves = (
        # Safe to broadcast: one row per signal.
        series.join(F.broadcast(pooled_fit), "signal")
        .withColumn("wave", _fit_harmonic(F.col("shared.cos"), F.col("shared.sin")))
        .withColumn("curve", F.transform(F.lit(list(range(HOURS))), predict_hour))
    )
    return curves.groupBy("service").agg(
        *(
            F.max(F.when(F.col("signal") == name, F.col("curve"))).alias(
                f"{name}_curve"
            )
            for name in signals
        )
    )


def curve_at(curve_col: str, time_col: str) -> Column:
    """Evaluate a curve at a timestamp, interpolating linearly between hour midpoints."""
    position = F.pmod(
        F.unix_micros(time_col) - to_micros(HOUR / 2), F.lit(to_micros(DAY))
    ) / to_micros(HOUR)
    hour = F.floor(position).cast("int")
    before = F.get(curve_col, hour)
    after = F.get(curve_col, (hour + 1) % HOURS)
    return before + (after - before) * (position - hour)


def _encode_cyclical_hour(hour: Column) -> tuple[Column, Column]:
    radians = hour * (2 * math.pi / HOURS)
    return F.cos(radians), F.sin(radians)


def _compute_hourly_medians(
    metrics: DataFrame, signals: Mapping[str, Column]
) -> DataFrame:
    """Compute the median of hourly means across days, which is robust to a one-day spike or outage."""
    return (
        metrics.groupBy(
            "service", floor_to_period("window_start", HOUR).alias("hour_start")
        )
        .agg(*(F.avg(value).alias(name) for name, value in signals.items()))
        .unpivot(["service", "hour_start"], list(signals), "signal", "value")
        .filter(F.col("value").isNotNull())
        .groupBy("service", "signal", utc_hour("hour_start").alias("hour"))
        .agg(F.count("*").alias("days"), F.median("value").alias("value"))
    )


def _compute_series_moments(hourly_medians: DataFrame) -> DataFrame:
    """Aggregate hourly values, weighted means and centred cross-products per service and signal."""
    cos, sin = _encode_cyclical_hour(F.col("hour"))
    terms = {"cos": cos, "sin": sin, "value": F.col("value")}

    def weighted_mean(term: Column) -> Column:
        return F.sum(term * F.col("days")) / F.sum("days")

    def cross_product_sum(name: str) -> Column:
        x, y = (terms[part] for part in name.split("_"))
        return (weighted_mean(x * y) - weighted_mean(x) * weighted_mean(y)) * F.sum(
            "days"
        )

    by_hour = F.map_from_entries(
        F.collect_list(F.struct("hour", F.struct("days", "value")))
    )
    return hourly_medians.groupBy("service", "signal").agg(
        by_hour.alias("hours"),
        *(weighted_mean(term).alias(name) for name, term in terms.items()),
        *(cross_product_sum(name).alias(name) for name in MOMENTS),
    )


def _fit_harmonic(prior_cos: Column, prior_sin: Column) -> Column:
    """Fit a ridge regression of the value on the cosine and sine of the time of day."""
    cos_cos = F.col("cos_cos") + WAVE_PRIOR
    sin_sin = F.col("sin_sin") + WAVE_PRIOR
    cos_sin = F.col("cos_sin")
    cos_value = F.col("cos_value") + WAVE_PRIOR * prior_cos
    sin_value = F.col("sin_value") + WAVE_PRIOR * prior_sin
    determinant = cos_cos * sin_sin - cos_sin * cos_sin
    return F.struct(
        ((sin_sin * cos_value - cos_sin * sin_value) / determinant).alias("cos"),
        ((cos_cos * sin_value - cos_sin * cos_value) / determinant).alias("sin"),
    )
