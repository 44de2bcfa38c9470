"""Request-level log sampling for long-term storage. Each request is kept or dropped in full."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglantern.functions.conditions import is_alert, is_non_empty
from loglantern.plans.bloom import with_possible_match
from loglantern.plans.skew import lookup_join
from loglantern.plans.staging import StagedTable, stage


def sample_requests(logs: DataFrame, one_in_n: int = 10, seed: int = 0) -> DataFrame:
    """Keep all logs of requests with an error or slow log, and sample the remaining requests.

    The sampling rate is ``1 / one_in_n``, and ``weight`` is the number of requests each retained
    request represents. Sampling hashes the request id, so it is deterministic across runs. A log
    without a request id is treated as its own request.
    """
    is_traced = is_non_empty("request_id")
    alerting_requests = stage(
        logs.filter(is_traced & is_alert())
        .select("request_id", F.lit(True).alias("marked"))
        .distinct()
    )
    has_alert = is_alert() | F.col("marked").isNotNull()
    sample_hash = F.when(is_traced, F.xxhash64(F.lit(seed), "request_id")).otherwise(
        F.xxhash64(F.lit(seed), "id")
    )
    return (
        _mark_alerting_requests(logs, alerting_requests)
        .filter(has_alert | (F.pmod(sample_hash, one_in_n) == 0))
        .select(*logs.columns, F.when(has_alert, 1).otherwise(one_in_n).alias("weight"))
    )


def _mark_alerting_requests(
    logs: DataFrame, alerting_requests: StagedTable
) -> DataFrame:
    """Add the ``marked`` flag by left-joining to ``alerting_requests``.

    If that table is too large to broadcast, logs are pre-filtered with a Bloom filter so that
    only those whose sampling outcome could change are shuffled.
    """
    if alerting_requests.fits_broadcast():
        return lookup_join(logs, alerting_requests, ["request_id"], ["id"], "left")
    flagged = with_possible_match(logs, alerting_requests, "request_id", "suspected")
    needs_join = (
        F.col("suspected") & is_non_empty("request_id") & ~is_alert().eqNullSafe(True)
    )
    joined = lookup_join(
        flagged.filter(needs_join), alerting_requests, ["request_id"], ["id"], "left"
    )
    passthrough = flagged.filter(~needs_join.eqNullSafe(True))
    return joined.unionByName(passthrough, allowMissingColumns=True)
