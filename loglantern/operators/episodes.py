"""Group related request alerts by sessionization and correlation."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglantern.functions.conditions import null_if_empty, is_error, is_non_empty
from loglantern.plans.graphs import connected_components
from loglantern.plans.sessions import with_session
from loglantern.plans.skew import lookup_join
from loglantern.plans.staging import StagedTable, stage

EPISODE_GAP = timedelta(minutes=5)
HOST_LINK_GAP = timedelta(seconds=60)


def alert_episodes(alerts: DataFrame, gap: timedelta = EPISODE_GAP) -> DataFrame:
    """Sessionize each service's alerts into one row per episode, splitting on gaps over ``gap``."""
    projected = alerts.select("id", "event_time", "service", "status", "host")
    return (
        with_session(projected, ["service"], gap, "first_log_id")
        .groupBy("service", "first_log_id")
        .agg(
            F.min("event_time").alias("started_at"),
            F.max("event_time").alias("ended_at"),
            F.count("*").alias("alerts"),
            F.count_if(is_error()).alias("errors"),
            F.count_distinct(null_if_empty("host")).alias("hosts"),
        )
        .select(
            "service",
            "started_at",
            "ended_at",
            "first_log_id",
            "alerts",
            "errors",
            "hosts",
        )
    )


def correlated_alert_groups(
    alerts: DataFrame, gap: timedelta = HOST_LINK_GAP
) -> DataFrame:
    """Group alerts transitively connected by a shared request ID, or a shared host within ``gap``.

    To avoid a pairwise self-join, each host session becomes one node and each request links its
    nodes to the one with the minimum ID, so the graph has at most one edge per alert.
    """
    projected = alerts.select("id", "event_time", "service", "host", "request_id")
    with_host = with_session(
        projected.filter(is_non_empty("host")), ["host"], gap, "node"
    )
    no_host = projected.filter(~is_non_empty("host")).withColumn("node", F.col("id"))
    members = stage(
        with_host.unionByName(no_host).select("id", "service", "request_id", "node")
    )

    def join_lookup(
        df: DataFrame,
        lookup: DataFrame | StagedTable,
        join_key: str,
        how: str = "inner",
    ) -> DataFrame:
        return lookup_join(
            df, lookup, [join_key], spread_by=["id"], how=how, at_most=members.count
        )

    traced = members.rows.filter(is_non_empty("request_id"))
    links = (
        traced.groupBy("request_id")
        .agg(F.min("node").alias("target"), F.max("node").alias("last"))
        .filter(F.col("target") != F.col("last"))
    )
    edges = join_lookup(traced, links, "request_id").select(
        F.col("node").alias("source"), "target"
    )
    labeled_alerts = join_lookup(
        members.rows, connected_components(edges), "node", "left"
    ).select("id", "service", F.coalesce("component", "node").alias("component"))
    group_stats = labeled_alerts.groupBy("component").agg(
        F.min("id").alias("group_id"),
        F.count("*").alias("group_size"),
        F.count_distinct("service").alias("group_services"),
    )
    return join_lookup(labeled_alerts, group_stats, "component").select(
        F.col("id").alias("log_id"), "group_id", "group_size", "group_services"
    )
