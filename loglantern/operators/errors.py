"""Error analysis: signatures, outlier hosts, error budget burn and incident impact."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglantern.functions.conditions import (
    KNOWN_LEVELS,
    null_if_empty,
    has_error_level,
    is_alert,
    is_error,
    is_non_empty,
    is_slow,
)
from loglantern.functions.text import message_signature
from loglantern.functions.times import utc_date
from loglantern.plans.skew import lookup_join
from loglantern.plans.staging import stage


def level_status_agreement(logs: DataFrame) -> DataFrame:
    """Cross-tabulate errors by log level and status code per service, and count unknown levels."""
    is_level_error = has_error_level()
    is_status_error = is_error()
    return logs.groupBy("service").agg(
        F.count("*").alias("logs"),
        F.count_if(is_level_error & is_status_error).alias("both_errors"),
        F.count_if(is_level_error & ~is_status_error).alias("level_only"),
        F.count_if(~is_level_error & is_status_error).alias("status_only"),
        F.count_if(~is_level_error & ~is_status_error).alias("neither"),
        (F.count("*") - F.count_if(F.col("level").isin(*KNOWN_LEVELS))).alias(
            "unknown_levels"
        ),
    )


def error_signatures(logs: DataFrame) -> DataFrame:
    """Group level or status errors by the message's first line, with numbers and IDs masked."""
    return (
        logs.filter(F.col("msg").isNotNull() & (has_error_level() | is_error()))
        .groupBy(message_signature("msg").alias("signature"))
        .agg(
            F.count("*").alias("logs"),
            F.count_distinct("service").alias("services"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
            F.min("id").alias("example_id"),
        )
    )


def host_error_outliers(
    logs: DataFrame,
    min_logs: int = 20,
    min_rate: float = 0.05,
    peer_factor: float = 2.0,
) -> DataFrame:
    """Compare each host's error rate with the pooled rate of the service's other hosts.

    An outlier has at least ``min_logs`` and a rate above both ``min_rate`` and ``peer_factor``
    times that of its peers.
    """
    hosts = stage(
        logs.filter(is_non_empty("host"))
        .groupBy("service", "host")
        .agg(F.count("*").alias("logs"), F.count_if(is_error()).alias("errors"))
    )
    services = hosts.rows.groupBy("service").agg(
        F.sum("logs").alias("all_logs"), F.sum("errors").alias("all_errors")
    )
    rate = F.col("errors") / F.col("logs")
    peer_rate = F.try_divide(
        F.col("all_errors") - F.col("errors"), F.col("all_logs") - F.col("logs")
    )
    is_outlier = (
        (F.col("logs") >= min_logs)
        & (rate > min_rate)
        & (rate > peer_factor * peer_rate)
    )
    return lookup_join(
        hosts.rows, services, ["service"], ["host"], at_most=hosts.count
    ).select(
        *hosts.rows.columns,
        rate.alias("error_rate"),
        peer_rate.alias("peer_error_rate"),
        F.coalesce(is_outlier, F.lit(False)).alias("outlier"),
    )


def error_budget_burn(metrics: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute daily and cumulative error budget burn rates for each service in the catalog."""
    window = Window.partitionBy("service").orderBy("log_date")
    budget = F.col("error_budget")

    def compute_burn_rate(errors: Column, events: Column) -> Column:
        return F.when(
            (budget > 0) & ~F.isnan(budget) & (events != 0), errors / (events * budget)
        )

    cumulative_rate = compute_burn_rate(
        F.sum("errors").over(window), F.sum("events").over(window)
    )
    return (
        metrics.groupBy("service", utc_date("window_start").alias("log_date"))
        .agg(F.sum("events").alias("events"), F.sum("errors").alias("errors"))
        .join(catalog, "service")
        .select(
            "service",
            "log_date",
            "team",
            "events",
            "errors",
            compute_burn_rate(F.col("errors"), F.col("events")).alias("burn_rate"),
            cumulative_rate.alias("running_burn_rate"),
        )
    )


def incident_impact(logs: DataFrame, incidents: DataFrame) -> DataFrame:
    """Summarize the service's traffic, failures and affected users during each incident."""
    event_time = F.col("event_time")
    ended_at = F.col("ended_at")
    impact = (
        logs.join(incidents, "service")
        .filter(
            (event_time >= F.col("started_at"))
            & (ended_at.isNull() | (event_time < ended_at))
        )
        .groupBy("incident_id")
        .agg(
            F.count("*").alias("logs"),
            F.count_if(is_error()).alias("errors"),
            F.count_if(is_slow()).alias("slow_logs"),
            F.count_distinct(F.when(is_alert(), null_if_empty("user_id"))).alias(
                "affected_users"
            ),
            F.avg("latency_ms").alias("mean_latency_ms"),
        )
    )
    return (
        incidents.select("incident_id", "service")
        .join(impact, "incident_id", "left")
        .fillna(0, ["logs", "errors", "slow_logs", "affected_users"])
    )
