"""Alert throttling: each notification starts a cooldown that suppresses subsequent alerts.

Each decision depends on the previous notification, so a window function cannot express it.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglantern.functions.times import to_micros
from loglantern.plans.graphs import follow_chains
from loglantern.plans.ordering import with_running_total
from loglantern.plans.skew import null_safe_join
from loglantern.plans.staging import stage

COOLDOWN = timedelta(minutes=10)

# Maximum number of alerts per service (a few megabytes) to fold as a single array.
MAX_FOLD_ALERTS = 200_000
# The fold copies its accumulator on every append, so the notification count is capped too.
MAX_FOLD_NOTIFICATIONS = 5_000


def apply_cooldown(
    alerts: DataFrame, cooldown: timedelta = COOLDOWN, max_walked: int = MAX_FOLD_ALERTS
) -> DataFrame:
    """Return the alerts that trigger a notification and how many alerts each one suppressed.

    A service's first alert notifies, followed by the first one at least ``cooldown`` after the
    last notification. Alerts are counted per service first: small services use a sequential fold,
    while larger ones get the same result from distributed joins.
    """
    if cooldown <= timedelta(0):
        raise ValueError("the wait must be positive")
    events = alerts.select("service", F.unix_micros("event_time").alias("time"), "id")
    # A service notifies at most once per cooldown-sized time bucket.
    max_notifications = F.approx_count_distinct(
        F.floor(F.col("time") / to_micros(cooldown))
    )
    too_large = (F.count("*") > max_walked) | (
        max_notifications > MAX_FOLD_NOTIFICATIONS
    )
    hot_services = stage(
        events.groupBy("service").agg(too_large.alias("busy")).filter("busy")
    )
    if hot_services.count:
        flagged = null_safe_join(events, hot_services.for_join(), ["service"], "left")
        is_hot = F.col("busy").isNotNull()
        notifications = _throttle_by_fold(
            flagged.filter(~is_hot), cooldown
        ).unionByName(_throttle_by_pointer_jumping(flagged.filter(is_hot), cooldown))
    else:
        notifications = _throttle_by_fold(events, cooldown)
    return notifications.select(
        F.col("id").alias("log_id"),
        "service",
        F.timestamp_micros("time").alias("event_time"),
        "suppressed",
    )


def _throttle_by_fold(alerts: DataFrame, cooldown: timedelta) -> DataFrame:
    """Fold over each service's sorted alerts, accumulating the indices of those that notify."""
    queue = F.col("queue")
    notify_indices = F.col("places")

    def append_if_due(acc: Column, index: Column) -> Column:
        elapsed = queue[index]["time"] - queue[F.element_at(acc, -1)]["time"]
        return F.when(
            elapsed >= to_micros(cooldown), F.array_append(acc, index)
        ).otherwise(acc)

    def build_notification(index: Column, ordinal: Column) -> Column:
        next_index = F.coalesce(F.get(notify_indices, ordinal + 1), F.size(queue))
        return queue[index].withField(
            "suppressed", (next_index - index - 1).cast("bigint")
        )

    all_indices = F.sequence(F.lit(0), F.size(queue) - 1)
    return (
        alerts.groupBy("service")
        .agg(F.sort_array(F.collect_list(F.struct("time", "id"))).alias("queue"))
        .withColumn(
            "places", F.aggregate(all_indices, F.array(F.lit(0)), append_if_due)
        )
        .select(
            "service", F.inline_outer(F.transform(notify_indices, build_notification))
        )
    )


def _throttle_by_pointer_jumping(alerts: DataFrame, cooldown: timedelta) -> DataFrame:
    """Link each alert to the first one after its cooldown, then traverse from the first alert.

    Alerts with the same timestamp collapse into the first, as only it can notify. One running count
    gives both ends of a link: its value just before the alert gives the alert's row number, and its
    value at the cooldown-end marker is the row number of the last suppressed alert.
    """
    alerts_by_time = alerts.groupBy("service", "time").agg(
        F.min("id").alias("id"), F.count("*").alias("n")
    )
    markers = F.array(
        F.struct(F.col("time").alias("at"), F.lit(1).alias("is_alert")),
        F.struct(
            (F.col("time") + to_micros(cooldown)).alias("at"),
            F.lit(0).alias("is_alert"),
        ),
    )
    running_counts = with_running_total(
        stage(alerts_by_time.select("service", "id", "n", F.inline(markers))),
        ["service"],
        ["at", "is_alert", "id"],
        F.col("is_alert") * F.col("n"),
        "so_far",
    )
    nodes = stage(
        running_counts.groupBy("service", "id").agg(
            F.min("at").alias("time"),
            (F.min(F.col("so_far") - F.col("n")) + 1).alias("node"),
            (F.max("so_far") + 1).alias("next"),
        )
    ).rows
    chain = follow_chains(nodes, nodes.filter(F.col("node") == 1), ["service"])
    return null_safe_join(nodes, chain.for_join(), ["service", "node"]).select(
        "service", "time", "id", (F.col("next") - F.col("node") - 1).alias("suppressed")
    )
