"""The command line: run a query over an archive, or keep a live job running."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tickloom import schemas
from tickloom.functions.clock import MINUTE
from tickloom.jobs.backfill import candle_table
from tickloom.operators.candles import get_closing_prices
from tickloom.operators.trades import get_tracked_symbols
from tickloom.plans.catalog import Query, discover_queries
from tickloom.plans.inputs import Periods
from tickloom.session import (
    STREAMING_SETTINGS,
    build_session,
    scratch_space,
    create_small_df,
)
from tickloom.sources.archive import read_records
from tickloom.sources.logs import DropFolder, Log, Sink
from tickloom.sources.topics import open_topic, create_topic_sink
from tickloom.streaming.features import (
    FEATURE_ROW_SCHEMA,
    INDICATOR_ROW_SCHEMA,
    start_final_features,
    start_live_features,
)
from tickloom.streaming.forecasts import start_forecasts
from tickloom.streaming.ingest import Ingest, start_history_consumer
from tickloom.streaming.runtime import Job, Source, StreamSettings, console_sink
from tickloom.streaming.trades import DELIVERED_TRADE_SCHEMA

_TOPIC = "kafka://host:port/name, or a folder"


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Streaming jobs run until SIGINT or SIGTERM."""
    parser = build_parser()
    options = parser.parse_args(argv)
    if options.command == "features" and options.late and not options.final:
        parser.error("--late needs --final; without it, no trade is too late")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tickloom").setLevel(logging.INFO)

    if options.command == "list":
        print(
            "\n".join(
                f"{name:30}{_get_query_summary(query)}"
                for name, query in discover_queries().items()
            )
        )
    elif options.command == "describe":
        query = discover_queries()[options.query]
        defaults = (
            f"--set {param.name}={_format_value(param.default)}"
            for param in _get_declared_parameters(query)
        )
        print(inspect.getdoc(query), "", *defaults, sep="\n")
    elif options.command == "run":
        query = discover_queries()[options.query]
        try:
            parameters = parse_query_parameters(query, options.set)
        except ValueError as error:
            parser.error(str(error))
        with scratch_space():
            result = query(
                build_session(master=options.master), options.archive, **parameters
            )
            _write_or_show(result, options.result)
    else:
        spark = build_session(
            f"tickloom-{options.command}", options.master, STREAMING_SETTINGS
        )
        options.start_job(spark, options).run_until_interrupted()


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each streaming subcommand sets a `start_job` handler."""
    parser = argparse.ArgumentParser(prog="tickloom", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="name the queries and say what each returns")
    describe = commands.add_parser(
        "describe", help="explain a query and its parameters"
    )
    describe.add_argument("query", choices=discover_queries(), metavar="query")

    run = commands.add_parser("run", help="run a query over an archive")
    run.add_argument("query", choices=discover_queries(), metavar="query")
    run.add_argument("archive", help="folder of the Parquet tables")
    run.add_argument(
        "--result", help="new Parquet folder for the result; by default it is shown"
    )
    run.add_argument(
        "--set", action="append", default=[], metavar="NAME=VALUE", help="parameter"
    )

    streaming = argparse.ArgumentParser(add_help=False)
    streaming.add_argument(
        "--checkpoint", required=True, help="shared folder for position and state"
    )
    streaming.add_argument(
        "--every", type=float, default=0, help="seconds between micro-batches"
    )
    streaming.add_argument(
        "--state-partitions", type=int, help="fixed at the first start"
    )
    consumer = argparse.ArgumentParser(add_help=False, parents=[streaming])
    consumer.add_argument("--start", choices=("latest", "earliest"), default="latest")

    ingest = commands.add_parser(
        "ingest", parents=[streaming], help="backfill, then follow the feed"
    )
    ingest.add_argument(
        "--frames", required=True, help="folder in which feed frames arrive"
    )
    ingest.add_argument(
        "--symbols", required=True, nargs="+", help="the symbols to publish"
    )
    ingest.add_argument("--trade-topic", required=True, help=_TOPIC)
    ingest.add_argument("--history-topic", required=True, help=_TOPIC)
    ingest.add_argument("--quarantine", required=True, help="folder for unusable input")
    backfill = ingest.add_mutually_exclusive_group(required=True)
    backfill.add_argument("--pages", help="Parquet table of the fetched backfill pages")
    backfill.add_argument("--no-backfill", dest="backfill", action="store_false")
    ingest.add_argument(
        "--end", type=instant, help="end of the backfill; by default now"
    )
    ingest.add_argument(
        "--months", type=int, default=3, help="its length, in months of 30 days"
    )
    # File sources have no starting offset, so the first run reads all existing frames.
    ingest.set_defaults(start_job=_start_ingest, start="earliest")

    history = commands.add_parser(
        "history", parents=[consumer], help="keep the candles current"
    )
    history.add_argument("--history-topic", required=True, help=_TOPIC)
    history.add_argument("--candles", required=True, help="folder of the candle table")
    history.set_defaults(start_job=_start_history)

    features = commands.add_parser(
        "features", parents=[consumer], help="publish live indicators"
    )
    features.add_argument("--trade-topic", required=True, help=_TOPIC)
    features.add_argument("--feature-topic", required=True, help=_TOPIC)
    features.add_argument(
        "--debug", help="also send the rows to 'console' or to this folder"
    )
    features.add_argument("--minutes", type=int, default=1, help="length of a bar")
    features.add_argument(
        "--final", action="store_true", help="send closed bars only, each once"
    )
    features.add_argument(
        "--late", help="with --final: folder for the trades that came too late"
    )
    features.set_defaults(start_job=_start_features)

    forecast = commands.add_parser(
        "forecast", parents=[consumer], help="publish live forecasts"
    )
    forecast.add_argument("--trade-topic", required=True, help=_TOPIC)
    forecast.add_argument("--forecast-topic", required=True, help=_TOPIC)
    forecast.add_argument("--model", required=True, help="folder of a saved model")
    forecast.add_argument(
        "--candles", required=True, help="Parquet table of the candle history"
    )
    forecast.add_argument(
        "--handover", required=True, type=instant, help="first live bar's start"
    )
    forecast.add_argument("--late", help="folder for the trades that came too late")
    forecast.set_defaults(start_job=_start_forecasts)
    return parser


def instant(text: str) -> datetime:
    """Parse an ISO date or timestamp as a UTC datetime, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC) if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def parse_query_parameters(
    query: Query, assignments: Sequence[str]
) -> dict[str, object]:
    """Parse `NAME=VALUE` strings into keyword arguments using the query's type annotations."""
    type_parsers = {bool: _switch, datetime: instant, Periods: _periods}
    param_types = {
        param.name: param.annotation for param in _get_declared_parameters(query)
    }
    parsers = {
        name: type_parsers.get(type_, type_) for name, type_ in param_types.items()
    }
    parameters = {}
    for assignment in assignments:
        name, _, text = assignment.partition("=")
        if name not in parsers:
            raise ValueError(
                f"{query.__name__} has no parameter {name!r}, only {list(parsers)}"
            )
        parameters[name] = parsers[name](text)
    return parameters


def _get_declared_parameters(query: Query) -> list[inspect.Parameter]:
    """Return the query's parameters, excluding the leading session and archive."""
    return list(inspect.signature(query).parameters.values())[2:]


def _get_query_summary(query: Query) -> str:
    return inspect.getdoc(query).splitlines()[0]


def _format_value(value: object) -> str:
    if isinstance(value, tuple):
        return ",".join(map(str, value))
    return value.isoformat() if isinstance(value, datetime) else str(value).lower()


def _periods(text: str) -> Periods:
    return tuple(map(int, text.split(",")))


def _switch(text: str) -> bool:
    if text not in ("true", "false"):
        raise ValueError(f"expected true or false, not {text!r}")
    return text == "true"


def _write_or_show(result: DataFrame, output_path: str | None) -> None:
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(truncate=False)


def _build_stream_settings(
    source: Source, options: argparse.Namespace
) -> StreamSettings:
    trigger_interval = timedelta(seconds=options.every)
    partitions = options.state_partitions
    return StreamSettings(
        source, options.checkpoint, options.start, trigger_interval, partitions
    )


def _build_late_sink(spark: SparkSession, options: argparse.Namespace) -> Sink | None:
    return (
        Log(spark, options.late, DELIVERED_TRADE_SCHEMA).append
        if options.late
        else None
    )


def _start_ingest(spark: SparkSession, options: argparse.Namespace) -> Job:
    symbol_rows = [{"symbol": symbol} for symbol in options.symbols]
    ingest = Ingest(
        frames=_build_stream_settings(
            DropFolder(spark, options.frames, schemas.FEED_FRAME_SCHEMA), options
        ),
        trade_topic=open_topic(spark, options.trade_topic),
        history_topic=open_topic(spark, options.history_topic),
        quarantine=options.quarantine,
        tracked=get_tracked_symbols(
            create_small_df(
                spark, symbol_rows, schemas.build_schema(symbol=schemas.STRING)
            )
        ),
    )
    pages = options.pages and read_records(
        spark, options.pages, schemas.CANDLE_PAGE_SCHEMA
    )
    return ingest.start(
        pages, options.end or datetime.now(UTC), options.months, options.backfill
    )


def _start_history(spark: SparkSession, options: argparse.Namespace) -> Job:
    settings = _build_stream_settings(open_topic(spark, options.history_topic), options)
    return start_history_consumer(settings, candle_table(spark, options.candles))


def _start_features(spark: SparkSession, options: argparse.Namespace) -> Job:
    sinks = [
        create_topic_sink(
            open_topic(spark, options.feature_topic), in_order_of="window_start"
        )
    ]
    if options.debug == "console":
        sinks.append(console_sink)
    elif options.debug:
        schema = INDICATOR_ROW_SCHEMA if options.final else FEATURE_ROW_SCHEMA
        sinks.append(Log(spark, options.debug, schema).append)
    settings = _build_stream_settings(open_topic(spark, options.trade_topic), options)
    length = options.minutes * MINUTE
    if options.final:
        return start_final_features(
            settings, sinks, length, late=_build_late_sink(spark, options)
        )
    return start_live_features(settings, sinks, length)


def _start_forecasts(spark: SparkSession, options: argparse.Namespace) -> Job:
    settings = _build_stream_settings(open_topic(spark, options.trade_topic), options)
    topic = open_topic(spark, options.forecast_topic)
    history = get_closing_prices(
        read_records(spark, options.candles, schemas.STORED_CANDLE_SCHEMA)
    )
    late_sink = _build_late_sink(spark, options)
    return start_forecasts(
        settings, topic, options.model, history, options.handover, late_sink
    )
