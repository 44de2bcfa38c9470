"""Tests for the JDBC store, using an embedded Derby database."""

import pytest
from py4j.protocol import Py4JJavaError

from loglantern.cli import main
from loglantern.operators.dashboard import service_errors
from loglantern.schemas import ALERT, LOG
from loglantern.sinks.database import DIALECTS, Database, DatabaseStore
from loglantern.sinks.tables import ALERTS, METRICS, RAW_LOGS, TableNames
from tests.building import time_at, make_df, make_payload, write_lines
from tests.comparing import assert_same_rows, rows


@pytest.fixture
def database(spark, tmp_path):
    return Database.embedded(spark, str(tmp_path / "database"))


@pytest.fixture
def tables(spark, database, store):
    return DatabaseStore(spark, database, side_output=store)


def test_values_round_trip_and_camel_case_columns_are_accepted(spark, tables):
    logs_df = make_df(
        spark,
        [
            {
                "event_time": time_at(0, 0.000001),
                "service": "web ",
                "msg": "é\n" * 40_000,
                "ip": "",
            },
            {
                "event_time": time_at(1),
                "level": "\U0001f600" * 20,
                "latency_ms": -(2**31),
            },
        ],
        LOG,
    )
    tables.replace_history(
        RAW_LOGS, logs_df.withColumnRenamed("latency_ms", "latencyMs")
    )
    assert_same_rows(tables.read(RAW_LOGS).select(*LOG.names), rows(logs_df))


def test_removes_duplicates_inserted_by_task_retry(spark, tables, monkeypatch):
    original_append = tables._append

    def append_duplicates_once(table, batch_df):
        monkeypatch.undo()
        original_append(table, batch_df.union(batch_df))

    monkeypatch.setattr(tables, "_append", append_duplicates_once)
    tables.replace_history(ALERTS, make_df(spark, [{"event_time": time_at(0)}], ALERT))
    assert tables.read(ALERTS).count() == 1


def test_write_error_propagates(spark, tables):
    out_of_range_df = make_df(
        spark, [{"event_time": time_at(0), "latency_ms": 2**40}], LOG
    )
    with pytest.raises(Py4JJavaError, match="outside the range"):
        tables.replace_history(RAW_LOGS, out_of_range_df)


def test_failed_reload_preserves_previous_load(spark, tables, monkeypatch):
    original_append = tables._append

    def append_and_fail(table, batch_df):
        original_append(table, batch_df)
        raise OSError("made to fail")

    tables.replace_history(
        ALERTS, make_df(spark, [{"status": 500}] * 2, ALERT), "first"
    )
    monkeypatch.setattr(tables, "_append", append_and_fail)
    with pytest.raises(OSError, match="made to fail"):
        tables.replace_history(
            ALERTS, make_df(spark, [{"status": 503}], ALERT), "second"
        )
    assert rows(tables.read(ALERTS).select("status")) == [(500,)] * 2
    assert tables.history_origin(ALERTS) == "first"


def test_dashboard_query_uses_custom_table_names(
    spark, database, store, tmp_path, capsys
):
    history_path = write_lines(
        tmp_path / "history", [make_payload(time_at(0), status=500, service="legacy")]
    )
    store_args = (
        f"{store.root} --jdbc-url {database.url} --names my_logs,my_minutes,my_alerts"
    )
    main(f"backfill --history-json {history_path} --output {store_args}".split(), spark)
    main(f"query service_errors {store_args}".split(), spark)
    assert "legacy" in capsys.readouterr().out
    assert spark.read.jdbc(database.url, "my_minutes").count() == 1


@pytest.mark.parametrize(
    "names", [["logs; DROP TABLE alerts"], ["../logs"], ["ALERTS"]]
)
def test_rejects_invalid_or_duplicate_table_names(names):
    with pytest.raises(ValueError, match="plain identifiers"):
        TableNames(*names)


def test_replace_history_preserves_preexisting_rows(spark, database, store):
    make_df(spark, [{"status": 500}], ALERT).write.jdbc(database.url, ALERTS.name)
    tables = DatabaseStore(spark, database, side_output=store)
    for status in (501, 502):
        tables.replace_history(ALERTS, make_df(spark, [{"status": status}], ALERT))
    assert_same_rows(
        spark.read.jdbc(database.url, ALERTS.name).select("status"), [(500,), (502,)]
    )


def test_nul_characters_are_rejected_by_postgresql_dialect_but_not_derby(spark):
    logs_df = make_df(spark, [{"msg": "a\0b"}, {"msg": "ab"}, {}], LOG)
    assert logs_df.filter(DIALECTS["derby"].accepts()).count() == 3
    assert_same_rows(
        logs_df.filter(DIALECTS["postgresql"].accepts()).select("msg"),
        [("ab",), (None,)],
    )


def test_postgresql_ddl_uses_validated_column_widths():
    # Dummy password for testing only.
    database = Database("jdbc:postgresql://db.test/logs", {"password": "made-up"})
    ddl = database.dialect.create_table(RAW_LOGS)
    for column in (
        '"level" VARCHAR(20)',
        '"ip" VARCHAR(50)',
        '"msg" TEXT',
        '"latency_ms" INT',
    ):
        assert column in ddl
    assert '"latency_ms" DOUBLE PRECISION' in DIALECTS["postgresql"].create_table(
        METRICS
    )
    assert "made-up" not in repr(database)
