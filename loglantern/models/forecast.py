"""Next-day traffic forecasts per service."""

from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglantern.functions.times import DAY, HOUR, instant, to_micros, utc_hour
from loglantern.models.daily_pattern import fit_daily_curves


def traffic_forecast(metrics: DataFrame, catalog: DataFrame, day: date) -> DataFrame:
    """Forecast events per minute for each catalog service and hour of ``day`` from earlier rows.

    The forecast is the service's daily curve, fitted on a log scale. The output also includes the
    historical mean as a baseline, and the actual values where available.
    """
    midnight = datetime.combine(day, time(), UTC)
    start = F.col("window_start")
    catalog_metrics = metrics.join(catalog, "service", "left_semi")
    history = catalog_metrics.filter(start < instant(midnight))
    curves = fit_daily_curves(
        history, {"traffic": F.log1p(F.greatest("events", F.lit(0)))}
    )
    baselines = history.groupBy("service").agg(F.avg("events").alias("baseline_events"))
    actuals = (
        catalog_metrics.filter(
            (start >= instant(midnight)) & (start < instant(midnight + DAY))
        )
        .groupBy("service", utc_hour(start).alias("hour"))
        .agg(F.avg("events").alias("actual_events"))
    )
    hour_start = F.unix_micros(instant(midnight)) + F.col("hour") * to_micros(HOUR)
    return (
        curves.join(baselines, "service")
        .select("*", F.posexplode("traffic_curve").alias("hour", "typical"))
        .join(actuals, ["service", "hour"], "left")
        .select(
            "service",
            F.timestamp_micros(hour_start).alias("hour_start"),
            "baseline_events",
            "actual_events",
            F.greatest(F.expm1("typical"), F.lit(0.0)).alias("forecast_events"),
        )
    )
