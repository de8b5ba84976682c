"""Test the CLI, from listing queries to running the streaming jobs end to end."""

import json
import re
import signal

import pyarrow.parquet as pq
import pytest

from tests.records import (
    NOON,
    build_archive_table,
    make_page_candle,
    event,
    frame,
    page,
    table,
    trade,
)
from tests.support import collect_sorted_tuples
from tickloom import cli
from tickloom.functions.clock import FOUR_HOURS, utc
from tickloom.plans.catalog import discover_queries
from tickloom.schemas import FORECAST_SCHEMA, TRADE_SCHEMA
from tickloom.session import STREAMING_SETTINGS
from tickloom.sources.archive import read_archive
from tickloom.sources.logs import Log
from tickloom.sources.topics import FolderTopic, decode, encode
from tickloom.streaming.features import FEATURE_ROW_SCHEMA, INDICATOR_ROW_SCHEMA
from tickloom.streaming.runtime import console_sink


@pytest.fixture
def live_settings(setting):
    """Restore the shared session's config after the test, since streaming commands modify it."""
    for name, value in STREAMING_SETTINGS.items():
        setting(name, value)


def run_until_caught_up(spark, command, base_dir):
    argv = command.split()
    options = cli.build_parser().parse_args(
        [*argv, "--checkpoint", f"{base_dir}/state/{argv[0]}"]
    )
    with options.start_job(spark, options) as job:
        job.catch_up()


def test_list_describes_every_query(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(discover_queries())
    assert all(line.endswith(".") for line in lines)


def test_described_defaults_are_valid_parameters(capsys):
    for name, query in discover_queries().items():
        cli.main(["describe", name])
        assignments = re.findall(
            r"^--set (\S+)$", capsys.readouterr().out, re.MULTILINE
        )
        parameters = cli.parse_query_parameters(query, assignments)
        assert tuple(parameters.values()) == (query.__defaults__ or ())


def test_run_passes_parameters_and_writes_the_result(spark, odd_archive, tmp_path):
    parameters = (
        "--set start=2024-01-01 --set end=2024-01-02T01:00+01:00 --set page_size=4"
    )
    cli.main(
        f"run backfill_requests {odd_archive} --result {tmp_path}/out {parameters}".split()
    )
    output_df = spark.read.parquet(f"{tmp_path}/out").filter("symbol = 'never'")
    assert collect_sorted_tuples(output_df, "missing") == [(2,), (4,)]


def test_parameters_are_parsed_as_declared_types():
    query = discover_queries()["candle_backfill_to_topic"]
    parameters = cli.parse_query_parameters(
        query, ["end=2024-04-01", "months=1", "output=a=b"]
    )
    assert parameters == {"end": utc(2024, 4, 1), "months": 1, "output": "a=b"}


def test_indicator_periods_are_configurable(spark, odd_archive):
    for name, assignment, column in (
        ("rsi", "period=7", "rsi_7"),
        ("sma", "periods=2,5", "sma_5"),
    ):
        query = discover_queries()[name]
        parameters = cli.parse_query_parameters(query, [assignment])
        assert query(spark, odd_archive, **parameters).columns[-1] == column


@pytest.mark.parametrize(
    "command",
    [
        "ingest --frames f --symbols s --history-topic h --quarantine q --pages p --start latest",
        "features --feature-topic f --late l",
    ],
)
def test_rejects_option_with_no_effect(command):
    with pytest.raises(SystemExit, match="2"):
        cli.main(f"{command} --trade-topic t --checkpoint c".split())


@pytest.mark.parametrize("assignment", ["colour=red", "batches=many", "backfill=maybe"])
def test_invalid_parameter_is_a_usage_error(assignment):
    with pytest.raises(SystemExit, match="2"):
        cli.main(["run", "ingest_backfill_then_live", "anywhere", "--set", assignment])


def test_end_to_end_pipeline_produces_candles_features_and_forecasts(spark, tmp_path):
    times = [NOON + step * FOUR_HOURS for step in range(4)]
    frames = [
        frame(event(time, s=symbol), time)
        for time in times
        for symbol in ("AAA", "OTHER")
    ]
    historical_candles = [
        make_page_candle(NOON - step * FOUR_HOURS, 10.0 + step % 3)
        for step in range(1, 121)
    ]
    pages = [page(historical_candles), page(historical_candles, "OTHER")]
    (tmp_path / "frames").mkdir()
    pq.write_table(
        build_archive_table("feed_frames", frames),
        tmp_path / "frames" / "first.parquet",
    )
    pq.write_table(build_archive_table("candle_pages", pages), tmp_path / "pages")

    history_args = f"--history-topic {tmp_path}/history"
    candles_args = f"--candles {tmp_path}/archive/candles.parquet"
    run_until_caught_up(
        spark,
        f"""ingest --frames {tmp_path}/frames --pages {tmp_path}/pages --end 2024-04-17 {history_args}
        --symbols Aaa --trade-topic {tmp_path}/trades --quarantine {tmp_path}/quarantine""",
        tmp_path,
    )
    run_until_caught_up(
        spark, f"history {history_args} {candles_args} --start earliest", tmp_path
    )
    candles_df = read_archive(spark, f"{tmp_path}/archive", "candles")
    assert collect_sorted_tuples(candles_df.groupBy("symbol").count()) == [("aaa", 120)]

    # The topic set `appended_at` to the current time, which would make these old trades all late.
    on_time_topic = FolderTopic(spark, f"{tmp_path}/timely")
    trade_time_expr = (
        "timestamp_millis(bigint(get_json_object(string(value), '$.timestamp')))"
    )
    published_df = FolderTopic(spark, f"{tmp_path}/trades").read()
    on_time_topic.publish(
        published_df.selectExpr("key", "value", f"{trade_time_expr} AS appended_at")
    )
    source_args = f"--trade-topic {tmp_path}/timely --start earliest"

    run_until_caught_up(
        spark,
        f"""features {source_args} --feature-topic {tmp_path}/features
        --final --minutes 5 --debug {tmp_path}/debug""",
        tmp_path,
    )
    debug_df = Log(spark, f"{tmp_path}/debug", INDICATOR_ROW_SCHEMA).read()
    assert collect_sorted_tuples(debug_df, "window_start", "ema_3") == [
        (time, 10.5) for time in times[:3]
    ]

    cli.main(
        f"run return_forecast_model {tmp_path}/archive --set output={tmp_path}/model".split()
    )
    run_until_caught_up(
        spark,
        f"""forecast {source_args} --forecast-topic {tmp_path}/forecasts {candles_args}
        --model {tmp_path}/model --handover 2024-04-02T12:00""",
        tmp_path,
    )
    forecasts_df = decode(
        FolderTopic(spark, f"{tmp_path}/forecasts").read(), FORECAST_SCHEMA
    )
    assert collect_sorted_tuples(forecasts_df, "forecast_for", "is_scored") == [
        (time, True) for time in times[1:3]
    ]


@pytest.mark.parametrize(
    "number", [signal.SIGINT, signal.SIGTERM], ids=lambda sig: sig.name
)
@pytest.mark.usefixtures("live_settings")
def test_signal_triggers_graceful_shutdown_after_current_batch(
    spark, tmp_path, monkeypatch, capsys, number
):
    def raise_signal_then_write(batch_df, delivery):
        signal.raise_signal(number)
        console_sink(batch_df, delivery)

    monkeypatch.setattr(cli, "console_sink", raise_signal_then_write)
    trades_df = table(spark, "trades", [trade()]).select(*TRADE_SCHEMA.names)
    FolderTopic(spark, f"{tmp_path}/trades").publish(encode(trades_df))
    original_handler = signal.getsignal(number)
    command = f"""features --trade-topic {tmp_path}/trades --feature-topic {tmp_path}/features
    --checkpoint {tmp_path}/checkpoint --start earliest --debug console"""
    cli.main(command.split())

    assert not spark.streams.active and signal.getsignal(number) == original_handler
    assert (tmp_path / "checkpoint" / "revised-bars" / "commits" / "0").exists()
    assert (
        decode(
            FolderTopic(spark, f"{tmp_path}/features").read(), FEATURE_ROW_SCHEMA
        ).count()
        == 1
    )
    assert json.loads(capsys.readouterr().out.splitlines()[-1])["rsi_14"] == 100
