"""Test the results and physical plans of the as-of and watchlist joins at any input size."""

from random import Random

import pytest
from pyspark.sql.functions import col

from tests.support import get_physical_plan, collect_sorted_tuples
from tickloom.operators.asof import as_of_join
from tickloom.plans.features import trades_with_known_features
from tickloom.plans.research import watchlist_return_correlation

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


def run_as_of_join(spark, events, states):
    events_with_ids = [(event_id, *event) for event_id, event in enumerate(events)]
    return as_of_join(
        spark.createDataFrame(events_with_ids, "id long, symbol string, at long"),
        spark.createDataFrame(states, "symbol string, since long, state string"),
        event_time=col("at"),
        known_from=col("since"),
        period=10,
    )


@pytest.mark.parametrize("limit", ["-1", "10m"], ids=["shuffled", "broadcast"])
def test_joins_latest_state_as_of_event_time(spark, setting, limit):
    setting(BROADCAST_THRESHOLD_KEY, limit)
    rng = Random(1)
    symbols = ("aaa", "", "stateless", None)
    states = [
        (symbol, known_from, rng.choice(["up", "down", None]))
        for symbol in ("aaa", "", None)
        for known_from in {0, 10, 5000, 10**12, *rng.sample(range(-50, 200), 12)}
    ]
    event_times = [None, 4999, 5000, 10**9, 10**15, *range(-60, 230)]
    events = [
        (symbol, event_time) for symbol in symbols for event_time in event_times
    ] + [("aaa", 10)] * 600

    def get_latest_state(symbol, event_time):
        has_join_keys = symbol is not None and event_time is not None
        candidates = [
            state[1:]
            for state in states
            if has_join_keys and state[0] == symbol and state[1] <= event_time
        ]
        return max(candidates, default=(None, None))

    result_df = run_as_of_join(spark, events, states)
    assert ("Broadcast" in get_physical_plan(result_df)) == (limit != "-1")
    assert [row[1:] for row in collect_sorted_tuples(result_df)] == [
        (*event, *get_latest_state(*event)) for event in events
    ]


@pytest.mark.parametrize(
    ("times", "known"),
    [([0, 10**12], 0), (range(-9, 10), 5), ([], None)],
    ids=["far apart", "crowded", "no states"],
)
def test_handles_sparse_dense_and_empty_states(spark, times, known):
    result_df = run_as_of_join(
        spark, [("aaa", 5)], [("aaa", known_from, "up") for known_from in times]
    )
    assert collect_sorted_tuples(result_df, "since") == [(known,)]


def test_trades_are_scanned_once_with_broadcast_disabled(spark, setting, odd_archive):
    setting(BROADCAST_THRESHOLD_KEY, "-1")
    scans = get_physical_plan(trades_with_known_features(spark, odd_archive)).split(
        "FileScan"
    )[1:]
    assert sum("trade_id" in scan.split("]")[0] for scan in scans) == 1


def test_returns_are_not_shuffled_by_timestamp(spark, odd_archive):
    plan = get_physical_plan(watchlist_return_correlation(spark, odd_archive))
    assert plan.count("Join") == plan.count("BroadcastHashJoin") == 1
    assert "hashpartitioning(timestamp" not in plan
