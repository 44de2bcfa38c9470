"""Alert rules. The three built-in rules support both batch and streaming input.

The catalog and the rule table carry no broadcast hint. Spark broadcasts them when their measured
size allows it, and otherwise shuffles and splits skewed partitions.
"""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglantern.functions.conditions import SLOW_REQUEST_MS, is_alert, is_slow
from loglantern.functions.times import MINUTE, floor_to_period, instant, to_micros
from loglantern.operators.metrics import (
    GRACE,
    merge_sums,
    service_metrics,
    window_sums,
    with_rates,
)
from loglantern.plans.skew import null_safe_join
from loglantern.schemas import ALERT, RULE_ALERT

ERROR_RATE_WINDOW = timedelta(minutes=10)
ERROR_RATE_THRESHOLD = 0.05


def request_alerts(
    logs: DataFrame,
    latency_threshold_ms: int = SLOW_REQUEST_MS,
    clock: datetime | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Return an alert per failed or slow request, stamped with ``clock`` or the current time."""
    alert_time = instant(clock) if clock else F.current_timestamp()
    alert_logs = logs.filter(is_alert(latency_threshold_ms))
    return alert_logs.withColumn("alert_time", alert_time).select(*keep, *ALERT.names)


def critical_latency_alerts(
    logs: DataFrame,
    catalog: DataFrame,
    latency_threshold_ms: int = SLOW_REQUEST_MS,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Return an alert per slow request to a critical service, with the owning team."""
    critical_services = catalog.filter(F.col("critical")).select("service", "team")
    return (
        logs.filter(is_slow(latency_threshold_ms))
        .join(critical_services, "service")
        .select(
            *keep, "event_time", "service", "team", "latency_ms", "request_id", "host"
        )
    )


def error_rate_alerts(
    logs: DataFrame,
    window: timedelta = ERROR_RATE_WINDOW,
    threshold: float = ERROR_RATE_THRESHOLD,
    slide: timedelta | None = None,
    grace_period: timedelta = GRACE,
) -> DataFrame:
    """Return the windows in which a service's server error rate exceeds ``threshold``."""
    return (
        with_rates(service_metrics(logs, window, slide, grace_period))
        .filter(F.col("error_rate") > threshold)
        .select(
            "window_start", "window_end", "service", "events", "errors", "error_rate"
        )
    )


@dataclass(frozen=True, eq=False)
class AlertRules:
    """The error-rate and critical-latency rules, with the catalog that maps services to teams."""

    catalog: DataFrame
    error_rate_threshold: float = ERROR_RATE_THRESHOLD
    error_rate_window: timedelta = ERROR_RATE_WINDOW
    latency_threshold_ms: int = SLOW_REQUEST_MS

    def alerts(
        self, logs: DataFrame, on_time_logs: DataFrame, grace_period: timedelta = GRACE
    ) -> DataFrame:
        """Union both rules' alerts. Error-rate windows slide by a minute over ``on_time_logs``."""
        latency = critical_latency_alerts(
            logs, self.catalog, self.latency_threshold_ms
        ).selectExpr(
            "'critical_latency'", "service", "event_time", "double(latency_ms)", "team"
        )
        window = self.error_rate_window
        threshold = self.error_rate_threshold
        error_rate = (
            error_rate_alerts(on_time_logs, window, threshold, MINUTE, grace_period)
            .join(self.catalog, "service", "left")
            .selectExpr("'error_rate'", "service", "window_end", "error_rate", "team")
        )
        return latency.union(error_rate).toDF(*RULE_ALERT.names)


def _rule_metrics() -> dict[str, Column]:
    """Map each supported rule metric to its expression over the window aggregates."""
    return {
        "events": F.col("events"),
        "error_rate": F.try_divide("errors", "events"),
        "mean_latency_ms": F.try_divide("latency_sum", "latency_count"),
        "max_latency_ms": F.col("max_latency_ms"),
    }


def _validate_enabled_rules(rules: DataFrame) -> DataFrame:
    metric = F.col("metric")
    minutes = F.col("window_minutes")
    threshold = F.col("threshold")
    validation_error = (
        F.when(metric.isNull() | ~metric.isin(*_rule_metrics()), "unknown_metric")
        .when(minutes.isNull() | (minutes <= 0), "no_positive_window")
        .when(threshold.isNull() | F.isnan(threshold), "no_threshold")
    )
    return rules.filter(F.col("enabled")).withColumn("problem", validation_error)


def invalid_rules(rules: DataFrame) -> DataFrame:
    """Return the enabled rules that fail validation, with the reason in ``problem``."""
    return _validate_enabled_rules(rules).filter(F.col("problem").isNotNull())


def configured_rule_alerts(logs: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the windows in which a valid, enabled rule's metric exceeds its threshold.

    Logs are pre-aggregated by minute once, regardless of the number of rules. A rule with a null
    service applies to each service separately and is matched by a null-safe join on ``scope``.
    """
    valid_rules = _validate_enabled_rules(rules).filter(F.col("problem").isNull())
    scopes = F.array_distinct(F.array(F.col("service"), F.lit(None)))
    minute_sums = window_sums(logs, MINUTE, max_latency_ms=F.max("latency_ms"))
    sums_with_rules = null_safe_join(
        minute_sums.withColumn("scope", F.explode(scopes)),
        valid_rules.withColumnRenamed("service", "scope"),
        ["scope"],
    )
    window_micros = F.col("window_minutes").cast("bigint") * to_micros(MINUTE)
    rule_windows = merge_sums(
        sums_with_rules.withColumn(
            "window_start", floor_to_period("window_start", window_micros)
        ),
        by=["rule_id", "service", "metric", "threshold", "channel"],
        max_latency_ms=F.max("max_latency_ms"),
    )
    metric_value = F.coalesce(
        *(
            F.when(F.col("metric") == name, value)
            for name, value in _rule_metrics().items()
        )
    )
    return (
        rule_windows.withColumn("measured", metric_value.cast("double"))
        .filter(F.col("measured") > F.col("threshold"))
        .select("rule_id", "service", "window_start", "metric", "measured", "channel")
    )
