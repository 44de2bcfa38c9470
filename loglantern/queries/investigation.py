"""Queries for root cause and user impact analysis."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from loglantern.operators import clients, errors, latency, search, traces
from loglantern.queries.common import Workspace
from loglantern.sources.tables import read_table


def log_search(
    spark: SparkSession, data_dir: str, term: str = "timeout", newest: int = 20
) -> DataFrame:
    """Return each service's latest logs whose message contains ``term``."""
    return search.search_messages(_read_logs(spark, data_dir), term, newest)


def error_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group error messages that differ only in numbers and IDs."""
    return errors.error_signatures(_read_logs(spark, data_dir))


def level_status_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mismatches between ERROR level and server error status, and unknown log levels."""
    return errors.level_status_agreement(_read_logs(spark, data_dir))


def host_error_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each host's error rate and flag outliers far above the rest of their service."""
    return errors.host_error_outliers(_read_logs(spark, data_dir))


def incident_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize traffic, failures and affected users for each reported incident."""
    incidents = read_table(spark, data_dir, "incident_labels")
    return errors.incident_impact(_read_logs(spark, data_dir), incidents)


def slowest_routes(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    """Return each service's slowest routes, normalizing paths to ignore IDs and query strings."""
    return latency.slowest_routes(_read_logs(spark, data_dir), top)


def request_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each request across the services that logged it."""
    return traces.request_traces(_read_logs(spark, data_dir))


def service_call_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the service call graph, with traffic, errors and latency per edge."""
    return traces.call_edges(_read_logs(spark, data_dir))


def critical_service_dependents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all direct and transitive dependents of critical services."""
    catalog = read_table(spark, data_dir, "service_catalog")
    return traces.critical_service_dependents(_read_logs(spark, data_dir), catalog)


def failure_source_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank services as likely root causes by propagating scores along failed calls."""
    return traces.failure_source_rank(_read_logs(spark, data_dir))


def user_visits(
    spark: SparkSession, data_dir: str, gap: timedelta = clients.VISIT_GAP
) -> DataFrame:
    """Sessionize each user's logs into visits, showing which had errors or ended in one."""
    return clients.user_visits(_read_logs(spark, data_dir), gap)


def client_rate_peaks(
    spark: SparkSession, data_dir: str, span: timedelta = clients.PEAK_SPAN
) -> DataFrame:
    """Find each client IP's busiest window (default: 60 s), to detect retry storms and scripts."""
    return clients.client_rate_peaks(_read_logs(spark, data_dir), span)


def approx_heavy_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: client IPs that account for at least 0.5% of all traffic."""
    return clients.find_heavy_hitters(_read_logs(spark, data_dir))


def approx_distinct_users(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store daily user sketches per service, and estimate daily and weekly distinct users."""
    sketches = clients.daily_user_sketches(_read_logs(spark, data_dir))
    workspace = Workspace(spark, output, "approx_distinct_users")
    return clients.daily_and_weekly_users(workspace.save(sketches, "user_sketches"))


def _read_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_logs")
