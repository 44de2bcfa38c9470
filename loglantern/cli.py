"""Command-line interface. Credentials come from environment variables, never from arguments."""

import argparse
import inspect
import logging
import os
import re
import signal
from argparse import BooleanOptionalAction
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime, timedelta
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from loglantern.functions.times import TimeRange
from loglantern.jobs import traffic
from loglantern.jobs.serving import (
    STANDARD,
    Monitoring,
    backfill,
    run_hybrid,
    start_live,
)
from loglantern.operators.alerts import (
    ERROR_RATE_THRESHOLD,
    ERROR_RATE_WINDOW,
    AlertRules,
)
from loglantern.plans.staging import new_staging_path
from loglantern.queries.catalog import get_all_queries
from loglantern.schemas import CATALOG_ENTRY, empty_table
from loglantern.session import build_session
from loglantern.sinks.database import Database, DatabaseStore
from loglantern.sinks.files import FileStore
from loglantern.sinks.tables import DEFAULT_TABLE_NAMES, Store, TableNames
from loglantern.sources.history import History
from loglantern.sources.live import KafkaTopic, PayloadFolder
from loglantern.streaming.control import StreamRunner, supervise_queries

MONGODB_URI_VARIABLE = "LOGLANTERN_MONGODB_URI"
LOGIN_VARIABLES = {"user": "LOGLANTERN_DB_USER", "password": "LOGLANTERN_DB_PASSWORD"}
KAFKA_VARIABLES = {
    "kafka.sasl.jaas.config": "LOGLANTERN_KAFKA_JAAS_CONFIG",
    "kafka.ssl.key.password": "LOGLANTERN_KAFKA_KEY_PASSWORD",
    "kafka.ssl.keystore.password": "LOGLANTERN_KAFKA_KEYSTORE_PASSWORD",
    "kafka.ssl.truststore.password": "LOGLANTERN_KAFKA_TRUSTSTORE_PASSWORD",
}

DURATION_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


def duration(text: str) -> timedelta:
    """Parse a duration such as ``30s``, ``5m``, ``1h`` or ``7d``."""
    if not re.fullmatch(r"\d+[smhd]", text):
        raise ValueError(text)
    return timedelta(**{DURATION_UNITS[text[-1]]: int(text[:-1])})


def time_range(text: str) -> TimeRange:
    """Parse an ISO-8601 ``START/END`` range."""
    start, end = text.split("/")
    return TimeRange(datetime.fromisoformat(start), datetime.fromisoformat(end))


def key_value(text: str) -> tuple[str, str]:
    """Parse a ``KEY=VALUE`` pair."""
    key, value = text.split("=", 1)
    return key, value


def table_names(text: str) -> TableNames:
    """Parse ``RAW,METRICS,ALERTS``, with an optional fourth name for the rule alerts table."""
    return TableNames(*text.split(","))


def database(url: str) -> Database:
    """Build a ``Database`` from a JDBC URL, with credentials from the environment."""
    return Database(url, _read_env_vars(LOGIN_VARIABLES))


def _read_env_vars(env_vars: Mapping[str, str]) -> dict[str, str]:
    return {
        key: os.environ[name] for key, name in env_vars.items() if name in os.environ
    }


# Command-line parsers for query parameters, keyed by type annotation.
TYPE_PARSERS: dict[type, Callable[[str], object]] = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    timedelta: duration,
    TimeRange: time_range,
    TableNames: table_names,
    Database: database,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, creating a Spark session if none is provided."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("loglantern").setLevel(logging.INFO)
    try:
        args.command(spark or _create_spark_session(), args)
    except KeyboardInterrupt:
        raise SystemExit("interrupted; run the same command again to go on") from None


def _create_spark_session() -> SparkSession:
    """Create a session with SIGINT and SIGTERM handlers that let streams stop gracefully."""
    spark = build_session()
    # PySpark's own handler calls into the JVM, which fails if another call is in progress.
    for stop_signal in (signal.SIGINT, signal.SIGTERM):
        signal.signal(stop_signal, signal.default_int_handler)
    return spark


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="loglantern", description="Monitor services from logs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    live_options = _add_topic_options, _add_streaming_options, _add_serving_options
    for name, command, *option_groups in (
        ("run", _run, *live_options, _add_history_options, _add_restart_options),
        ("live", _live, *live_options),
        ("backfill", _backfill, _add_history_options, _add_serving_options),
        ("preview", _preview, _add_history_options),
        ("generate", _generate, _add_topic_options, _add_traffic_options),
        ("query", _query, _add_query_options),
    ):
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for add_options in option_groups:
            add_options(subparser)
    return parser


def _add_topic_options(parser: argparse.ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--kafka", metavar="SERVERS", help="Kafka bootstrap servers"
    )
    source_group.add_argument(
        "--payload-dir", help="folder of text files with one payload per line"
    )
    parser.add_argument("--topic", default=KafkaTopic.topic, help="Kafka topic")
    parser.add_argument(
        "--kafka-option",
        type=key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
    )
    parser.add_argument(
        "--trigger",
        type=duration,
        default=StreamRunner.trigger_interval,
        help="time between batches",
    )


def _add_streaming_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--start", default=KafkaTopic.start, help="Kafka's starting offsets"
    )
    parser.add_argument(
        "--batch-cap", type=int, help="most Kafka records, or files, per batch"
    )
    parser.add_argument(
        "--catch-up", action="store_true", help="stop when nothing is waiting"
    )
    parser.add_argument(
        "--max-clock-lead", type=duration, help="set aside logs dated later"
    )
    parser.add_argument(
        "--state-partitions", type=int, help="tasks that hold the open windows"
    )
    parser.add_argument(
        "--checkpoints", help="restart state; OUTPUT/checkpoints by default"
    )
    parser.add_argument(
        "--alert-rules", action="store_true", help="also write rule alerts"
    )
    parser.add_argument(
        "--catalog", help="Parquet table of teams and critical services"
    )
    parser.add_argument(
        "--error-rate-threshold", type=float, default=ERROR_RATE_THRESHOLD
    )
    parser.add_argument("--error-rate-window", type=duration, default=ERROR_RATE_WINDOW)


def _add_restart_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--reload-history", action="store_true", help="even if already loaded"
    )


def _add_history_options(parser: argparse.ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--mongodb", metavar="DB.COLLECTION", help=f"at ${MONGODB_URI_VARIABLE}"
    )
    source_group.add_argument(
        "--history-json", help="files with one JSON document per line"
    )
    source_group.add_argument(
        "--history-parquet", help="Parquet copy of the collection"
    )
    parser.add_argument(
        "--history-optional", action="store_true", help="go on if unreadable"
    )


def _add_store_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--jdbc-url", help="the database that holds the tables, if not the folder"
    )
    parser.add_argument(
        "--names",
        type=table_names,
        default=DEFAULT_TABLE_NAMES,
        help=table_names.__doc__,
    )


def _add_serving_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--output", required=True, help="folder for the tables")
    _add_store_options(parser)
    parser.add_argument(
        "--window", type=duration, default=STANDARD.window, help="metric window"
    )
    parser.add_argument(
        "--grace", type=duration, default=STANDARD.grace, help="wait for late logs"
    )
    parser.add_argument(
        "--latency-threshold-ms", type=int, default=STANDARD.latency_threshold_ms
    )


def _add_traffic_options(parser: argparse.ArgumentParser) -> None:
    volume_group = parser.add_mutually_exclusive_group(required=True)
    volume_group.add_argument("--rows", type=int, help="publish so many logs at once")
    volume_group.add_argument(
        "--rows-per-batch", type=int, help="publish so many on every trigger"
    )
    parser.add_argument("--seed", type=int, default=0)
    parser.set_defaults(start=KafkaTopic.start, batch_cap=None)


def _add_query_options(parser: argparse.ArgumentParser) -> None:
    """Add a subcommand per query, with an option for each parameter of a supported type."""
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in get_all_queries().items():
        summary = query.__doc__.partition("\n")[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name, help=summary, description=inspect.getdoc(query)
        )
        subparser.add_argument("folder", help="the folder to read")
        subparser.add_argument(
            "--save", help="write the whole result to this new Parquet folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print without --save"
        )
        _, source_param, *params = inspect.signature(query).parameters.values()
        if takes_store := Store in get_args(source_param.annotation):
            _add_store_options(subparser)
        param_names = []
        for param in params:
            param_type = (get_args(param.annotation) or [param.annotation])[0]
            flag = f"--{param.name.replace('_', '-')}"
            if param_type is not bool and param_type not in TYPE_PARSERS:
                continue
            kwargs = (
                {"action": BooleanOptionalAction}
                if param_type is bool
                else {"type": TYPE_PARSERS[param_type]}
            )
            required = param.default is param.empty
            subparser.add_argument(
                flag, default=param.default, required=required, **kwargs
            )
            param_names.append(param.name)
        subparser.set_defaults(
            query=query, settings=param_names, takes_store=takes_store
        )


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the live job and the history backfill concurrently."""
    sources = _build_source(args), _build_history_source(args)
    run_hybrid(
        spark,
        *sources,
        *_build_streaming_setup(spark, args),
        reload_history=args.reload_history,
    )


def _live(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream live logs into the raw-log, metric and alert tables."""
    supervise_queries(
        *start_live(spark, _build_source(args), *_build_streaming_setup(spark, args))
    )


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the history collection into the raw-log, metric and alert tables."""
    backfill(
        spark,
        _build_history_source(args),
        _build_store(spark, args.output, args),
        _build_monitoring_config(args),
    )


def _preview(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the history source's schema and five sample documents."""
    _build_history_source(args).preview(spark)


def _generate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish synthetic logs for load testing."""
    topic = _build_source(args)
    if args.rows is not None:
        traffic.publish_backlog(spark, topic, args.rows, args.seed)
    else:
        runner = StreamRunner(new_staging_path(spark, "traffic"), args.trigger)
        supervise_queries(
            traffic.start_traffic(spark, topic, runner, args.rows_per_batch, args.seed)
        )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a built-in query against a data directory."""
    query_kwargs = {name: getattr(args, name) for name in args.settings}
    source = args.folder
    if args.takes_store and (args.jdbc_url or args.names != DEFAULT_TABLE_NAMES):
        source = _build_store(spark, args.folder, args)
    result: DataFrame = args.query(spark, source, **query_kwargs)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.show, truncate=False)


def _build_source(args: argparse.Namespace) -> KafkaTopic | PayloadFolder:
    if args.kafka:
        options = dict(args.kafka_option) | _read_env_vars(KAFKA_VARIABLES)
        return KafkaTopic(args.kafka, args.topic, args.start, args.batch_cap, options)
    return PayloadFolder(args.payload_dir, args.batch_cap)


def _build_history_source(args: argparse.Namespace) -> History:
    if args.mongodb:
        if MONGODB_URI_VARIABLE not in os.environ:
            raise SystemExit(f"set {MONGODB_URI_VARIABLE} to the connection string")
        database, _, collection = args.mongodb.partition(".")
        uri = os.environ[MONGODB_URI_VARIABLE]
        return History.mongodb(uri, database, collection, args.history_optional)
    if args.history_json:
        return History.json_export(args.history_json, args.history_optional)
    return History.parquet(args.history_parquet, args.history_optional)


def _build_streaming_setup(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[Store, StreamRunner, Monitoring, AlertRules | None]:
    return (
        _build_store(spark, args.output, args),
        _build_stream_config(args),
        _build_monitoring_config(args),
        _rules(spark, args),
    )


def _build_store(spark: SparkSession, path: str, args: argparse.Namespace) -> Store:
    file_store = FileStore(spark, path, args.names)
    return (
        DatabaseStore(spark, database(args.jdbc_url), file_store)
        if args.jdbc_url
        else file_store
    )


def _rules(spark: SparkSession, args: argparse.Namespace) -> AlertRules | None:
    if not (args.alert_rules or args.catalog):
        return None
    reader = spark.read.schema(CATALOG_ENTRY)
    catalog = (
        reader.parquet(args.catalog)
        if args.catalog
        else empty_table(spark, CATALOG_ENTRY)
    )
    rule_params = (
        args.error_rate_threshold,
        args.error_rate_window,
        args.latency_threshold_ms,
    )
    return AlertRules(catalog, *rule_params)


def _build_stream_config(args: argparse.Namespace) -> StreamRunner:
    checkpoint_dir = args.checkpoints or f"{args.output}/checkpoints"
    return StreamRunner(
        checkpoint_dir, args.trigger, args.catch_up, args.state_partitions
    )


def _build_monitoring_config(args: argparse.Namespace) -> Monitoring:
    return Monitoring(
        window=args.window,
        grace=args.grace,
        latency_threshold_ms=args.latency_threshold_ms,
        max_clock_lead=getattr(args, "max_clock_lead", None),
    )
