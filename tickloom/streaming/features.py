"""Indicators on streaming bars.

Structured Streaming doesn't support row-based windows. Trades are therefore aggregated into bars in
Spark's state store, and the batch indicators run on each micro-batch plus the preceding stored rows.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tickloom.functions.clock import FOUR_HOURS, MINUTE, add_duration
from tickloom.jobs.feature_table import FeatureTable
from tickloom.operators.features import (
    BAR_FEATURES,
    MODEL_INPUT_SCHEMA,
    model_input_columns,
)
from tickloom.operators.indicators import (
    Indicators,
    ShiftSpec,
    add_indicators,
    build_warm_up_rows,
)
from tickloom.operators.keys import join_null_safe
from tickloom.operators.series import BARS
from tickloom.schemas import BAR_SCHEMA, STRING, TIMESTAMP, build_schema
from tickloom.session import cached
from tickloom.sources.logs import WriteId, Sink
from tickloom.sources.messages import ALLOWED_DELAY
from tickloom.sources.revised import MergeOnReadTable
from tickloom.streaming.bars import start_closed_bars, start_bar_updates
from tickloom.streaming.runtime import Job, StreamSettings, fan_out

FINAL_FEATURES = BAR_FEATURES.without_labels()
BAR_LABELS = Indicators(horizon=1, tolerance=BAR_FEATURES.tolerance)

FEATURE_ROW_SCHEMA = build_schema(BAR_SCHEMA, BAR_FEATURES.schema)
INDICATOR_ROW_SCHEMA = build_schema(BAR_SCHEMA, FINAL_FEATURES.schema)
MODEL_INPUT_ROW_SCHEMA = build_schema(
    build_schema(symbol=STRING, timestamp=TIMESTAMP), MODEL_INPUT_SCHEMA
)


def start_live_features(
    trades: StreamSettings,
    sinks: Sequence[Sink],
    length: timedelta = MINUTE,
    indicators: Indicators = BAR_FEATURES,
) -> Job:
    """Start the main stream, which writes trade bars with indicators and labels to all `sinks`.

    A row is emitted as soon as its bar has a trade, and again whenever later input can change it.
    The final version of each row matches a batch computation over all trades.
    """
    path = f"{trades.checkpoint}/features"
    feature_table = FeatureTable(trades.spark, path, indicators, BARS, state_only=True)

    def update_features(bars_df: DataFrame, write_id: WriteId) -> None:
        feature_table.update(bars_df, write_id, fan_out(sinks))

    return start_bar_updates(trades, [update_features], length)


class RollingFeatures:
    """Adds indicators to closed bars, keeping only each symbol's most recent bars as state.

    `deliver` is a sink for closed bars. It writes each bar to `sink` once: immediately or, if
    `indicators` includes labels, after the lookahead bar has closed.
    """

    def __init__(self, stream: StreamSettings, indicators: Indicators, sink: Sink):
        self._tails = MergeOnReadTable(
            stream.spark, f"{stream.checkpoint}/tails", ["symbol"]
        )
        self._indicators = indicators
        self._sink = sink

    def start_from(self, history_df: DataFrame, length: timedelta) -> None:
        """Seed the state from historical `timestamp`, `price` and `volume`, unless it exists."""
        if self._tails.version:
            return
        start = col("timestamp")
        warm_up_df = build_warm_up_rows(history_df, self._indicators).withColumns(
            {
                "window_start": start,
                "window_end": add_duration(start, length),
                "_is_live": lit(False),
            }
        )
        self._tails.replace(self._remembered(warm_up_df))

    def deliver(self, bars_df: DataFrame, write_id: WriteId) -> None:
        """Process a batch of closed bars, which must be newer than each symbol's previous bars."""
        if self._tails.has_applied(write_id):
            return
        indicators = self._indicators
        has_state = bool(self._tails.version)
        input_df = bars_df.withColumns({"_is_live": lit(True), "_is_new": lit(True)})
        if has_state:
            state_df = join_null_safe(
                self._tails.read(), bars_df.select("symbol"), ["symbol"], "left_semi"
            )
            input_df = input_df.unionByName(state_df, allowMissingColumns=True)

        flags = {
            "_is_due": ShiftSpec(indicators.lookahead, "_is_new"),
            "_is_old": indicators.is_old,
        }
        features_df = add_indicators(
            input_df, indicators, series=BARS, shifted=flags, resume=has_state
        )
        with cached(features_df):
            output_df = features_df.filter("_is_due AND _is_live")
            self._sink(
                output_df.select(*BAR_SCHEMA.names, *indicators.columns), write_id
            )
            self._tails.upsert(
                self._remembered(features_df.filter("NOT _is_old")), write_id
            )

    def _remembered(self, df: DataFrame) -> DataFrame:
        return df.select(*BAR_SCHEMA.names, "_is_live", *self._indicators.ema_columns)


def start_final_features(
    trades: StreamSettings,
    sinks: Sequence[Sink],
    length: timedelta = MINUTE,
    delay: timedelta = ALLOWED_DELAY,
    indicators: Indicators = FINAL_FEATURES,
    late: Sink | None = None,
) -> Job:
    """Start a job that writes each closed bar and its indicators to all `sinks` once, as final.

    With `BAR_LABELS` or other labels, a bar is buffered until the symbol's next bar has closed.
    Late trades are routed to `late`.
    """
    rolling_features = RollingFeatures(trades, indicators, fan_out(sinks))
    return start_closed_bars(trades, [rolling_features.deliver], length, delay, late)


def start_model_inputs(
    trades: StreamSettings,
    sinks: Sequence[Sink],
    history_df: DataFrame,
    handover: datetime,
    length: timedelta = FOUR_HOURS,
    delay: timedelta = ALLOWED_DELAY,
    late: Sink | None = None,
) -> Job:
    """Start a job that writes model inputs to all `sinks` for each closed bar from `handover` on.

    Each symbol is warmed up with its `history_df` rows before `handover`, so that even the longest
    moving averages are correct from the first live bar. Late trades are routed to `late`.
    """

    def write_model_inputs(features_df: DataFrame, write_id: WriteId) -> None:
        inputs_df = features_df.select(
            "symbol", col("window_start").alias("timestamp"), *model_input_columns()
        )
        fan_out(sinks)(inputs_df, write_id)

    def process_live_bars(bars_df: DataFrame, write_id: WriteId) -> None:
        rolling_features.deliver(
            bars_df.filter(col("window_start") >= handover), write_id
        )

    rolling_features = RollingFeatures(trades, FINAL_FEATURES, write_model_inputs)
    rolling_features.start_from(history_df.filter(col("timestamp") < handover), length)
    return start_closed_bars(trades, [process_live_bars], length, delay, late)
