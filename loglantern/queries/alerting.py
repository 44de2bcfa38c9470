"""Alert generation from stored logs, alert suppression and rule tuning."""

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from loglantern.functions.conditions import SLOW_REQUEST_MS, is_alert
from loglantern.jobs.rebuilds import rebuild_alerts
from loglantern.operators import alerts, cooldown, episodes, tuning
from loglantern.queries.common import Workspace
from loglantern.sources.tables import read_table

log = logging.getLogger(__name__)


def replay_request_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    latency_threshold_ms: int = SLOW_REQUEST_MS,
    clock: datetime | None = None,
) -> DataFrame:
    """Rebuild the alert table from stored logs, e.g. after a threshold change or a lost write."""
    store = Workspace(spark, output, "replay_request_alerts").store
    logs = read_table(spark, data_dir, "raw_logs")
    return rebuild_alerts(store, logs, latency_threshold_ms, clock)


def critical_latency_alerts(
    spark: SparkSession, data_dir: str, latency_threshold_ms: int = SLOW_REQUEST_MS
) -> DataFrame:
    """Return slow requests to critical services, with their owning teams."""
    logs = read_table(spark, data_dir, "raw_logs").withColumnRenamed("id", "log_id")
    catalog = read_table(spark, data_dir, "service_catalog")
    return alerts.critical_latency_alerts(
        logs, catalog, latency_threshold_ms, keep=("log_id",)
    )


def error_rate_alerts(
    spark: SparkSession,
    data_dir: str,
    window: timedelta = alerts.ERROR_RATE_WINDOW,
    threshold: float = alerts.ERROR_RATE_THRESHOLD,
) -> DataFrame:
    """Return windows where a service's error rate exceeds ``threshold`` (default: 5% in 10 min)."""
    return alerts.error_rate_alerts(
        read_table(spark, data_dir, "raw_logs"), window, threshold
    )


def configured_rule_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Evaluate the rule table over the logs. Enabled but invalid rules go to ``skipped_rules``."""
    rules = read_table(spark, data_dir, "alert_rules")
    skipped_table = Workspace(spark, output, "configured_rule_alerts").table(
        "skipped_rules"
    )
    if num_skipped := skipped_table.replace(alerts.invalid_rules(rules)):
        log.warning(
            "skipped %d enabled rules as invalid; see %s",
            num_skipped,
            skipped_table.path,
        )
    return alerts.configured_rule_alerts(read_table(spark, data_dir, "raw_logs"), rules)


def alert_episodes(
    spark: SparkSession, data_dir: str, gap: timedelta = episodes.EPISODE_GAP
) -> DataFrame:
    """Sessionize bursts of request alerts into episodes per service."""
    return episodes.alert_episodes(_read_alerting_logs(spark, data_dir), gap)


def alert_cooldown(
    spark: SparkSession, data_dir: str, wait: timedelta = cooldown.COOLDOWN
) -> DataFrame:
    """Return the alerts that trigger a notification under a per-service cooldown."""
    return cooldown.apply_cooldown(_read_alerting_logs(spark, data_dir), wait)


def correlated_alert_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate alerts by shared requests and hosts, so that an outage forms a single group."""
    return episodes.correlated_alert_groups(_read_alerting_logs(spark, data_dir))


def latency_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts each service would raise at alternative latency thresholds."""
    return tuning.latency_threshold_sweep(read_table(spark, data_dir, "raw_logs"))


def error_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the error-rate rule against reported incidents at several thresholds."""
    incidents = read_table(spark, data_dir, "incident_labels")
    return tuning.error_rule_backtest(
        read_table(spark, data_dir, "raw_logs"), incidents
    )


def _read_alerting_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_logs").filter(is_alert())
