"""Recover from an outage by replaying recorded frames through the full pipeline in one batch."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct
from pyspark.sql.types import StructField

from tickloom.functions.clock import MINUTE
from tickloom.operators.bars import BAR_KEY, build_trade_bars
from tickloom.operators.features import BAR_FEATURES
from tickloom.operators.indicators import add_indicators
from tickloom.operators.keys import join_null_safe
from tickloom.operators.series import BARS
from tickloom.schemas import DOUBLE
from tickloom.sources.feed import get_accepted_trades, classify_frames
from tickloom.sources.topics import Topic, read_latest_records, create_topic_sink

# Floating-point sums vary slightly with the order in which trades are added.
_ROUNDING_TOLERANCE = 1e-10


def publish_recorded_features(
    frames: DataFrame, topic: Topic, length: timedelta = MINUTE
) -> None:
    """Publish the final feature rows that the streaming jobs would have produced for `frames`.

    Only rows that are missing from the topic or have different values are published. Reruns are
    therefore idempotent, and a recording that extends an earlier one publishes only the changes.
    """
    bars = build_trade_bars(get_accepted_trades(classify_frames(frames)), length)
    features = add_indicators(bars, BAR_FEATURES, series=BARS)
    value_fields = [field for field in features.schema if field.name not in BAR_KEY]
    published = read_latest_records(topic, features.schema, BAR_KEY).select(
        *BAR_KEY, struct(*(field.name for field in value_fields)).alias("_published")
    )
    is_unchanged = " AND ".join(map(_matches_published_sql, value_fields))
    updates = join_null_safe(features, published, BAR_KEY, "left").filter(
        f"NOT ({is_unchanged})"
    )
    create_topic_sink(topic, in_order_of="window_start")(updates.drop("_published"))


def _matches_published_sql(field: StructField) -> str:
    """Build a null-safe SQL check that `field` matches its published value within tolerance."""
    name = field.name
    published = f"_published.{field.name}"
    if field.dataType != DOUBLE:
        return f"{name} <=> {published}"
    # Rounding error scales with the price for price differences, and with 100 for percentages.
    is_percentage = name.startswith(("rsi_", "momentum_")) or "_pct_" in name
    scale = "0" if name == "volume" else "100" if is_percentage else "abs(price)"
    abs_tolerance = f"{_ROUNDING_TOLERANCE} * greatest(abs({name}), {scale})"
    return f"nvl(abs({name} - {published}) <= {abs_tolerance}, {name} <=> {published})"
