"""Predict expected request latency, so slowness is measured against comparable requests."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglantern.functions.text import mask_ids
from loglantern.functions.times import utc_hour
from loglantern.plans.skew import lookup_join
from loglantern.plans.staging import StagedTable, stage

# (factor, prior count) pairs, from coarse to fine. Each is fitted to the residuals of the previous
# ones. The prior count is the number of logs at which a level's effect is shrunk by half.
FACTORS = (
    ("service", 1),
    ("path_shape", 2),
    ("hour", 10),
    ("host", 15),
    ("route", 15),
)


@dataclass(frozen=True)
class LatencyModel:
    """An additive model of log latency: a global mean plus one effect per factor.

    Effects are stored as Spark tables, so the model scales to any number of hosts and routes.
    Unseen values have zero effect, so their predictions fall back to the coarser factors.
    """

    mean: float
    effects: dict[str, StagedTable]

    @classmethod
    def fit(cls, logs: DataFrame) -> "LatencyModel":
        """Fit the model in a single scan of the logs with non-negative latency."""
        totals = (
            _with_hour_and_route(logs.filter(F.col("latency_ms") >= 0))
            .groupBy("service", "host", "hour", "route")
            .agg(
                F.min("id").alias("id"),
                F.count("*").alias("logs"),
                F.sum(F.log1p("latency_ms")).alias("total"),
            )
        )
        staged_totals = stage(
            _with_path_shape(totals), mean=F.sum("total") / F.sum("logs")
        )
        model = cls(staged_totals.measures["mean"] or 0.0, {})
        for factor, prior_count in FACTORS:
            residual_sum = F.sum(F.col("total") - F.col("logs") * F.col("explained"))
            effect = (residual_sum / (F.sum("logs") + prior_count)).alias("effect")
            factor_effects = stage(
                model._explain(staged_totals.rows).groupBy(factor).agg(effect)
            )
            model = cls(model.mean, model.effects | {factor: factor_effects})
        return model

    def predict(self, logs: DataFrame) -> DataFrame:
        """Add ``expected_ms``, using only each log's service, host, path and time."""
        expected = F.greatest(F.expm1("explained"), F.lit(0.0)).alias("expected_ms")
        featurized = _with_path_shape(_with_hour_and_route(logs))
        return self._explain(featurized).select(*logs.columns, expected)

    def _explain(self, df: DataFrame) -> DataFrame:
        df = df.withColumn("explained", F.lit(self.mean))
        for factor, effects in self.effects.items():
            df = (
                lookup_join(df, effects, [factor], spread_by=["id"], how="left")
                .withColumn("explained", F.col("explained") + F.zeroifnull("effect"))
                .drop("effect")
            )
        return df


def _with_hour_and_route(logs: DataFrame) -> DataFrame:
    """Add the UTC ``hour`` and ``route``: the path with ids masked and any query reduced to ``?``."""
    path = F.col("path")
    query_suffix = F.when(path.contains("?"), "?").otherwise("")
    route = F.concat(mask_ids(F.substring_index(path, "?", 1), "#"), query_suffix)
    return logs.withColumns({"hour": utc_hour("event_time"), "route": route})


def _with_path_shape(df: DataFrame) -> DataFrame:
    """Add ``path_shape``, a route pattern such as ``/w/w/#?`` that generalizes to unseen routes."""
    return df.withColumn("path_shape", F.regexp_replace("route", "[^/#?]+", "w"))
