"""Tests that sketch-based estimates stay within their documented error bounds."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date

import pytest

from loglantern.operators.clients import estimate_users_between
from loglantern.queries.investigation import approx_distinct_users, approx_heavy_clients
from loglantern.queries.metrics import approx_latency_percentiles
from loglantern.sinks.versioned import VersionedTable
from tests.building import time_at, write_tables
from tests.comparing import run_sql, rows


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write logs whose cardinality exceeds every sketch's capacity, with IPs near the cutoff."""
    rng = random.Random(8)
    addresses = ["flood"] * 50_000 + ["just in"] * 750 + ["just out"] * 599
    addresses += [f"rare{index}" for index in range(150_000 - len(addresses))]
    rng.shuffle(addresses)
    logs = [
        {
            "id": index,
            "event_time": time_at(rng.choice([0, 1, 6, 7]) * 1440),
            "user_id": f"u{rng.randrange(100_000)}",
            "latency_ms": rng.randrange(-5, 10**6),
            "ip": address,
        }
        for index, address in enumerate(addresses)
    ]
    return write_tables(tmp_path_factory.mktemp("crowded"), raw_logs=logs)


@pytest.fixture(params=["large_dir", "awkward_dir", "crowded_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def get_values_by_day(data_dir: str, column: str) -> dict[tuple, list]:
    values = defaultdict(list)
    for service, day, value in run_sql(
        data_dir, f"SELECT service, event_time::DATE, {column} FROM stored_logs"
    ):
        if value not in (None, ""):
            values[service, day].append(value)
    return values


def test_percentile_rank_error_is_within_one_thousandth(spark, data_dir):
    latencies = get_values_by_day(data_dir, "latency_ms")
    for service, day, sample_count, *estimates in rows(
        approx_latency_percentiles(spark, data_dir)
    ):
        sorted_latencies = sorted(latencies.pop((service, day)))
        assert sample_count == len(sorted_latencies)
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
            min_rank = bisect_left(sorted_latencies, estimate) + 1
            max_rank = bisect_right(sorted_latencies, estimate)
            tolerance = 0.001 * sample_count + 1
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * sample_count <= max_rank + tolerance
            )
    assert not latencies


def test_distinct_user_estimates_are_within_five_percent(spark, data_dir):
    users = get_values_by_day(data_dir, "user_id")
    results = rows(approx_distinct_users(spark, data_dir))
    assert len(results) == len(users)
    for service, day, log_count, daily_users, weekly_users in results:
        week_keys = [
            key for key in users if key[0] == service and 0 <= (day - key[1]).days <= 6
        ]
        exact_weekly_users = len({user for key in week_keys for user in users[key]})
        assert log_count == len(users[service, day])
        assert daily_users == pytest.approx(
            len(set(users[service, day])), rel=0.05, abs=2
        )
        assert weekly_users == pytest.approx(exact_weekly_users, rel=0.05, abs=2)


def test_estimates_users_in_date_range_from_compact_stored_sketches(
    spark, crowded_dir, tmp_path
):
    approx_distinct_users(spark, crowded_dir, output=str(tmp_path))
    sketches_df = VersionedTable(spark, str(tmp_path / "user_sketches")).read()
    assert all(len(sketch) < 17_000 for (sketch,) in rows(sketches_df.select("users")))
    ((exact_count,),) = run_sql(
        crowded_dir, "SELECT count(DISTINCT user_id) FROM raw_logs"
    )
    ((_, estimate),) = rows(
        estimate_users_between(sketches_df, date(2024, 1, 1), date(2024, 1, 31))
    )
    assert estimate == pytest.approx(exact_count, rel=0.05)


def test_finds_all_heavy_hitters_and_excludes_infrequent_ips(spark, data_dir):
    counts = Counter(ip for (ip,) in run_sql(data_dir, "SELECT ip FROM raw_logs") if ip)
    total = counts.total()
    results = rows(approx_heavy_clients(spark, data_dir))
    assert {ip for ip, *_ in results} >= {
        ip for ip, n in counts.items() if n >= 0.005 * total
    }
    for ip, estimate, total_logs in results:
        assert total_logs == total
        assert counts[ip] >= 0.004 * total
        assert abs(estimate - counts[ip]) <= 0.001 * total
