"""Request tracing across services and analysis of the resulting call graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglantern.functions.conditions import is_error, is_non_empty
from loglantern.plans.graphs import page_rank, shortest_hops
from loglantern.plans.ordering import with_previous
from loglantern.plans.skew import aggregate_by_key


def request_traces(logs: DataFrame) -> DataFrame:
    """Return one summary row per request, listing its services in order of first appearance."""
    return aggregate_by_key(
        logs.filter(is_non_empty("request_id")), ["request_id"], _summarize
    )


def _summarize(logs: DataFrame) -> DataFrame:
    """Summarize each request, pre-aggregating to collect one entry per service, not per log."""
    sort_key = F.struct("event_time", "id", "service")
    service_summaries = logs.groupBy("request_id", "service").agg(
        F.count("*").alias("logs"),
        F.count_if(is_error()).alias("errors"),
        F.min(sort_key).alias("first"),
        F.max("event_time").alias("ended_at"),
        F.max(F.when(is_error(), sort_key)).alias("last_failure"),
        F.max("latency_ms").alias("max_latency_ms"),
    )
    return service_summaries.groupBy("request_id").agg(
        F.sum("logs").alias("logs"),
        F.sum("errors").alias("errors"),
        F.min("first.event_time").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.array_join(F.sort_array(F.collect_list("first"))["service"], ">").alias(
            "service_path"
        ),
        F.max("last_failure")["service"].alias("last_failed_service"),
        F.max("max_latency_ms").alias("max_latency_ms"),
    )


def service_calls(logs: DataFrame) -> DataFrame:
    """Infer a call wherever consecutive logs of a request come from different services."""
    traced_logs = logs.filter(
        is_non_empty("request_id") & F.col("service").isNotNull()
    ).select(
        "request_id",
        "event_time",
        "id",
        F.col("service").alias("callee"),
        "status",
        "latency_ms",
    )
    lagged = with_previous(
        traced_logs, ["request_id"], ["event_time", "id"], "callee", "caller"
    )
    return lagged.filter(F.col("caller") != F.col("callee"))


def call_edges(logs: DataFrame) -> DataFrame:
    """Compute call count, failed call count and mean latency per caller and callee."""
    return (
        service_calls(logs)
        .groupBy("caller", "callee")
        .agg(
            F.count("*").alias("calls"),
            F.count_if(is_error()).alias("failed_calls"),
            F.avg("latency_ms").alias("mean_latency_ms"),
        )
    )


def critical_service_dependents(
    logs: DataFrame, catalog: DataFrame, min_requests: int = 3
) -> DataFrame:
    """Return the transitive dependents of each critical service, with their minimum hop count.

    An edge must appear in at least ``min_requests`` distinct requests, which filters out
    spurious edges caused by clock skew.
    """
    reversed_edges = (
        service_calls(logs)
        .groupBy(F.col("callee").alias("source"), F.col("caller").alias("target"))
        .agg(F.count_distinct("request_id").alias("requests"))
        .filter(F.col("requests") >= min_requests)
    )
    origins = catalog.filter(F.col("critical")).select(F.col("service").alias("origin"))
    return shortest_hops(reversed_edges, origins).toDF(
        "critical_service", "dependent", "hops"
    )


def failure_source_rank(
    logs: DataFrame, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Run PageRank over failed calls, so that services where failures originate score highest."""
    failure_edges = (
        service_calls(logs)
        .filter(is_error())
        .groupBy(F.col("caller").alias("source"), F.col("callee").alias("target"))
        .agg(F.count("*").alias("weight"))
    )
    return page_rank(failure_edges, damping, iterations).toDF(
        "service", "failed_calls", "score"
    )
