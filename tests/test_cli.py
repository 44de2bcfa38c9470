"""End-to-end CLI tests, from synthetic traffic generation to dashboard queries."""

import pytest

from loglantern.cli import main
from loglantern.queries.catalog import get_all_queries
from loglantern.schemas import RULE_ALERT
from loglantern.sinks.tables import RAW_LOGS
from loglantern.sources.live import KafkaTopic
from tests.building import time_at, make_payload, write_lines, write_tables
from tests.comparing import assert_same_rows, rows


def test_generated_traffic_and_history_are_queryable_end_to_end(
    spark, store, tmp_path, capsys
):
    payload_dir = tmp_path / "inbox"
    panel_dir = tmp_path / "panel"
    history_path = write_lines(
        tmp_path / "history",
        [make_payload(time_at(0), status=500, service="legacy")] * 2,
    )

    def run_cli(command: str) -> None:
        main(command.split(), spark)

    run_cli(f"generate --payload-dir {payload_dir} --rows 2000")
    run_cli(
        f"run --payload-dir {payload_dir} --history-json {history_path} --output {store.root} --catch-up"
    )
    run_cli(f"generate --payload-dir {payload_dir} --rows 10 --seed 1")
    run_cli(
        f"live --payload-dir {payload_dir} --output {store.root} --catch-up --batch-cap 100"
    )
    run_cli(f"backfill --history-json {history_path} --output {store.root} --window 1h")
    assert store.read(RAW_LOGS).count() == 2012

    run_cli(
        f"query service_errors {store.root} --time-range 2024-01-01/2024-01-02 --save {panel_dir}"
    )
    assert rows(spark.read.parquet(str(panel_dir))) == [("legacy", 2, 1)]
    for name in (
        "alert_episodes",
        "alert_cooldown",
        "correlated_alert_groups",
        "request_traces",
    ):
        assert get_all_queries()[name](spark, store.root).count() > 0

    run_cli(f"query log_search {store.root} --term FAILURE --newest 1")
    assert capsys.readouterr().out.count("simulated failure") == 5
    run_cli(f"preview --history-json {history_path}")
    assert "legacy" in capsys.readouterr().out


def test_live_job_runs_both_alert_rules_with_custom_table_names(spark, tmp_path):
    slow_failure = make_payload(time_at(0), status=500, latencyMs=2001)
    payload_dir = write_lines(
        tmp_path / "inbox", [slow_failure, make_payload(time_at(6))]
    )
    write_tables(
        tmp_path, service_catalog=[{"service": "web", "team": "a", "critical": True}]
    )
    rule_args = f"--catalog {tmp_path}/service_catalog.parquet --error-rate-window 2m"
    output_args = f"--output {tmp_path} --names logs,minutes,requests,pages"
    main(
        f"live --payload-dir {payload_dir} {output_args} {rule_args} --catch-up".split(),
        spark,
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "pages" / "live")).select(*RULE_ALERT.names),
        [
            ("critical_latency", "web", time_at(0), 2001.0, "a"),
            ("error_rate", "web", time_at(1), 1.0, "a"),
        ],
    )


def test_kafka_secrets_are_read_from_environment(spark, monkeypatch):
    # Dummy password for testing only.
    monkeypatch.setenv("LOGLANTERN_KAFKA_KEY_PASSWORD", "made-up")
    captured_options = []
    monkeypatch.setattr(
        KafkaTopic, "publish", lambda topic, _: captured_options.append(topic.options)
    )
    main("generate --kafka broker.test:9092 --rows 1".split(), spark)
    assert captured_options == [{"kafka.ssl.key.password": "made-up"}]


def test_query_help_lists_all_queries(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in get_all_queries())


def test_rejects_reversed_time_range(capsys):
    with pytest.raises(SystemExit):
        main(
            [
                "query",
                "service_errors",
                "tables",
                "--time-range",
                "2025-01-02/2025-01-01",
            ]
        )
    assert "invalid time_range" in capsys.readouterr().err


def test_mongodb_source_requires_uri_env_var(spark, monkeypatch):
    monkeypatch.delenv("LOGLANTERN_MONGODB_URI", raising=False)
    with pytest.raises(SystemExit, match="LOGLANTERN_MONGODB_URI"):
        main(["preview", "--mongodb", "shop.logs"], spark)
