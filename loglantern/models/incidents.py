"""Scoring a service's windows by how much they look like the incidents that people reported."""

import logging
from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from loglantern.functions.conditions import is_slow
from loglantern.functions.times import instant, period_number, shift_timestamp
from loglantern.operators.metrics import window_sums
from loglantern.plans.staging import stage

log = logging.getLogger(__name__)

INCIDENT_WINDOW = timedelta(minutes=10)

# Rates are taken as if this many normal logs were present too, so one bad log is weak evidence.
PRIOR_LOGS = 4
# Incidents outlast a window, so the windows just before it are evidence too.
LOOKBACK_WINDOWS = 2
# A service's record starts out as one window in an incident against this many calm ones.
PRIOR_NON_INCIDENT_WINDOWS = 100


def score_windows(
    logs: DataFrame,
    incidents: DataFrame,
    learn_before: datetime,
    window: timedelta = INCIDENT_WINDOW,
) -> DataFrame:
    """Fit a logistic regression to windows before ``learn_before``, and score the later ones.

    A score uses only logs up to its window's end. If the learning windows are all of one class,
    there is nothing to learn and the score is the window's error rate.
    """
    learning = F.col("window_start") < instant(learn_before)
    labelled = _with_incident_label(_window_sums(logs, window), incidents, window)
    windows = stage(
        labelled.withColumn(
            "features",
            F.array(*_symptom_features(learning), *_baseline_features(learning)),
        ),
        classes=F.size(F.collect_set(F.when(learning, F.col("labelled")))),
    )
    if windows.measures["classes"] == 2:
        score = _fit_probability(windows.rows.filter(learning))
    else:
        log.warning(
            "the learning windows have only one class, so the error rate is the score"
        )
        score = F.col("errors") / F.col("events")
    later = windows.rows.filter(~learning)
    return later.select(
        "service", "window_start", "events", "labelled", score.alias("score")
    )


def _fit_probability(windows: DataFrame) -> Column:
    """The fitted model as a plain expression, so that scoring stays in generated code."""
    examples = windows.select(
        array_to_vector(F.col("features")).alias("features"),
        F.col("labelled").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=1e-3, maxIter=30, tol=1e-4).fit(examples)
    weights = enumerate(model.coefficients.toArray().tolist())
    log_odds = model.intercept + sum(
        F.col("features")[place] * weight for place, weight in weights
    )
    return 1 / (1 + F.exp(-log_odds))


def _window_sums(logs: DataFrame, window: timedelta) -> DataFrame:
    log_latency = F.when(F.col("latency_ms") >= 0, F.log1p("latency_ms"))
    return window_sums(
        logs.filter(F.col("service").isNotNull()),
        window,
        slow=F.count_if(is_slow()),
        timed=F.count(log_latency),
        log_latency=F.zeroifnull(F.sum(log_latency)),
    ).withColumn("number", period_number("window_start", window))


def _symptom_features(learning: Column) -> list[Column]:
    """Errors, slow requests and latency beyond the service's normal, in and before the window."""
    features = []
    for amount, among in (
        ("errors", "events"),
        ("slow", "events"),
        ("log_latency", "timed"),
    ):
        normal = F.try_divide(
            _training_sum(F.col(amount), learning),
            _training_sum(F.col(among), learning),
        )
        if among == "events":
            # For a new service, any error or slow request is news; its latency says nothing yet.
            normal = F.zeroifnull(normal)
        for total in (F.col, _lookback_sum):
            excess = (total(amount) - normal * total(among)) / (
                total(among) + PRIOR_LOGS
            )
            features.append(F.zeroifnull(excess))
    return features


def _baseline_features(learning: Column) -> list[Column]:
    """How busy the service is, and how often it has been in an incident.

    The latter absorbs reports that were never closed, which would otherwise teach the model that
    calm windows are incidents.
    """
    troubled = F.zeroifnull(_training_sum(F.lit(1), learning & F.col("labelled")))
    calm = F.zeroifnull(_training_sum(F.lit(1), learning & ~F.col("labelled")))
    return [
        F.log1p("events"),
        F.log1p(F.zeroifnull(_lookback_sum("events"))),
        F.log((troubled + 1) / (calm + PRIOR_NON_INCIDENT_WINDOWS)),
    ]


def _service_window_spec() -> WindowSpec:
    """A service's windows, whose number depends on the time span and not on the traffic."""
    return Window.partitionBy("service").orderBy("number")


def _lookback_sum(name: str) -> Column:
    return F.sum(name).over(_service_window_spec().rangeBetween(-LOOKBACK_WINDOWS, -1))


def _training_sum(amount: Column, among: Column) -> Column:
    always = _service_window_spec().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return F.sum(F.when(among, amount)).over(always)


def _with_incident_label(
    windows: DataFrame, incidents: DataFrame, window: timedelta
) -> DataFrame:
    """Add ``labelled``: whether an incident of the service covers the window's midpoint."""
    midpoint = shift_timestamp(F.col("scored.window_start").outer(), window / 2)
    covering = incidents.filter(
        (F.col("service") == F.col("scored.service").outer())
        & (F.col("started_at") <= midpoint)
        & (F.col("ended_at").isNull() | (F.col("ended_at") > midpoint))
    )
    return windows.alias("scored").withColumn("labelled", covering.exists())
