"""Plain-text search over full log messages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglantern.functions.text import contains_ignore_case
from loglantern.plans.skew import null_safe_join


def search_messages(logs: DataFrame, term: str, limit: int = 20) -> DataFrame:
    """Return each service's latest ``limit`` logs containing ``term``, with its total match count.

    Each task shuffles only its local top rows and partial counts per service.
    """
    matches = logs.filter(contains_ignore_case(F.col("msg"), term)).select(
        "id", "service", "event_time", "msg"
    )
    rank_window = Window.partitionBy("service").orderBy(
        F.desc("event_time"), F.desc("id")
    )
    ranked = matches.withColumn("row_order", F.row_number().over(rank_window))
    match_counts = matches.groupBy("service").agg(F.count("*").alias("total_matches"))
    return null_safe_join(
        ranked.filter(F.col("row_order") <= limit), match_counts, ["service"]
    )
