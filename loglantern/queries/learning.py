"""Models trained on the stored logs and metrics."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglantern.functions.times import instant
from loglantern.models import anomalies, forecast, hosts, incidents, templates
from loglantern.models.expected_latency import LatencyModel
from loglantern.operators import latency
from loglantern.sources.tables import read_table


def incident_window_model(
    spark: SparkSession, data_dir: str, learn_before: datetime
) -> DataFrame:
    """Train on incidents before ``learn_before`` and score later ten-minute windows per service."""
    labels = read_table(spark, data_dir, "incident_labels")
    return incidents.score_windows(
        read_table(spark, data_dir, "raw_logs"), labels, learn_before
    )


def traffic_forecast(spark: SparkSession, data_dir: str, day: date) -> DataFrame:
    """Forecast each catalog service's events per minute for every hour of ``day``."""
    catalog = read_table(spark, data_dir, "service_catalog")
    return forecast.traffic_forecast(
        read_table(spark, data_dir, "aggregated_logs"), catalog, day
    )


def expected_latency_model(
    spark: SparkSession, data_dir: str, learn_before: datetime
) -> DataFrame:
    """Fit the baseline latency of each request type, and predict it for later logs."""
    valid_logs = read_table(spark, data_dir, "raw_logs").filter(
        F.col("latency_ms") >= 0
    )
    is_training = F.col("event_time") < instant(learn_before)
    model = LatencyModel.fit(valid_logs.filter(is_training))
    predictions = model.predict(valid_logs.filter(~is_training))
    return predictions.select("id", "service", "latency_ms", "expected_ms")


def host_behaviour_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 4
) -> DataFrame:
    """Cluster hosts by latency and error rate."""
    return hosts.cluster_hosts(read_table(spark, data_dir, "raw_logs"), clusters)


def latency_load_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each service's latency as a function of load, for capacity planning."""
    return latency.fit_latency_to_load(read_table(spark, data_dir, "aggregated_logs"))


def message_template_mining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine message templates and assign one to every log."""
    templated_logs = templates.assign_templates(read_table(spark, data_dir, "raw_logs"))
    return templated_logs.select(
        "id", "service", "event_time", "template_id", "template"
    )


def message_template_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the mined templates with usage statistics, to help identify new message types."""
    return templates.template_catalog(read_table(spark, data_dir, "raw_logs"))


def metric_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each service's daily baseline and compute an anomaly score for every minute."""
    return anomalies.score_minutes(read_table(spark, data_dir, "aggregated_logs"))
