"""As-of join: match each event to the latest state known at its event time.

Events usually far outnumber states, so they are read once and only equi-joined. Each state is
exploded into the time buckets that its validity interval overlaps. The few long-lived states, such
as each key's last one, are joined on the key alone. Both sets are materialized first so that Spark
has size statistics: it broadcasts a small one, and otherwise shuffles and splits the skewed keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, expr, lead, struct

from tickloom.session import materialize

_MAX_ENUMERATED_PERIODS = 256


def as_of_join(
    events: DataFrame,
    states: DataFrame,
    *,
    event_time: Column,
    known_from: Column,
    period: int,
    key: Sequence[str] = ("symbol",),
) -> DataFrame:
    """Join each event to the latest state for its key with `known_from <= event_time`.

    The state columns are null if there is no match, or if the event's key or time is null. Times
    are integers.

    Args:
        period: Time bucket width, ideally the typical interval between a key's states. It affects
            only performance: an event is compared with every state that is valid in its bucket.
    """
    payload = struct(*(name for name in states.columns if name not in key))
    versions_df = states.select(
        *key, known_from.alias("_from"), payload.alias("_state")
    ).dropna()
    valid_until = lead("_from").over(Window.partitionBy(*key).orderBy("_from"))
    first_bucket = f"(_from div {period})"
    last_bucket = f"((_until - 1) div {period})"
    buckets_sql = f"if({last_bucket} < {first_bucket} + {_MAX_ENUMERATED_PERIODS}, sequence({first_bucket}, {last_bucket}), NULL)"
    bucketed_df = versions_df.withColumn("_until", valid_until).selectExpr(
        "*", f"explode_outer({buckets_sql}) _period"
    )
    bucketed_df = materialize(bucketed_df, "states-by-period")
    long_lived_df = materialize(bucketed_df.filter("_period IS NULL"), "lasting-states")

    joined_df = events.withColumn("_time", event_time).selectExpr(
        "*", f"_time div {period} _period"
    )
    joined_df = _join_state(joined_df, bucketed_df, [*key, "_period"], "_brief")
    joined_df = _join_state(joined_df, long_lived_df, key, "_lasting")
    result_df = joined_df.withColumn("_known", coalesce("_brief", "_lasting"))
    return result_df.select(*events.columns, "_known.*")


def _join_state(
    events: DataFrame, states: DataFrame, join_keys: Sequence[str], output_col: str
) -> DataFrame:
    keys_match = " AND ".join(
        f"event.{column} = state.{column}" for column in join_keys
    )
    join_condition = expr(
        f"{keys_match} AND _time >= _from AND nvl(_time < _until, true)"
    )
    joined_df = events.alias("event").join(
        states.alias("state"), join_condition, "left"
    )
    return joined_df.select("event.*", col("_state").alias(output_col))
