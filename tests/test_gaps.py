"""Tests for detecting trade ID gaps and missing candles."""

from itertools import pairwise
from random import Random

from tests.records import candle, table, trade, write_archive
from tests.support import collect_sorted_tuples
from tickloom.functions.clock import FOUR_HOURS, epoch_ms, utc
from tickloom.operators.gaps import find_trade_id_gaps
from tickloom.plans.quality import backfill_requests


def test_trade_id_gaps_match_gaps_between_sorted_ids(spark, any_segments):
    rng = Random(4)
    dense_ids = [trade_id for trade_id in range(-300, 300) if rng.random() < 0.9]
    block_boundary_ids = [1023, 1024, 1087, 1089, 1150, 1152]
    sparse_ids = rng.sample(range(2000, 10**5), 600)
    ids = sorted(
        [-(2**62), *dense_ids, *block_boundary_ids, *sparse_ids, 2**63 - 3, 2**63 - 1]
    )
    times_by_id = {
        trade_id: (None, index, index + 10**6) for index, trade_id in enumerate(ids)
    }
    trades = [
        trade(trade_id=trade_id, timestamp=time)
        for trade_id in ids
        for time in times_by_id[trade_id]
    ]

    expected = [
        (
            "aaa",
            low + 1,
            high - 1,
            high - low - 1,
            times_by_id[low][2],
            times_by_id[high][1],
        )
        for low, high in pairwise(ids)
        if high - low > 1
    ]
    unrelated_trades = [
        trade("bbb", trade_id=1088),
        trade(None, trade_id=1151),
        trade(trade_id=None),
    ]
    assert (
        collect_sorted_tuples(
            find_trade_id_gaps(table(spark, "trades", trades + unrelated_trades))
        )
        == expected
    )


def test_backfill_covers_all_gaps_with_one_request_per_page(spark, tmp_path):
    open_times = [utc(2024, 3, 1) + step * FOUR_HOURS for step in range(13)]
    existing_candles = [candle("aaa", open_times[step]) for step in (0, 2, 9, 10, 11)]
    archive = write_archive(tmp_path, candles=existing_candles)
    assert collect_sorted_tuples(
        backfill_requests(spark, archive, open_times[0], open_times[12], page_size=5)
    ) == [
        ("aaa", "AAA", epoch_ms(open_times[1]), epoch_ms(open_times[4]), 3),
        ("aaa", "AAA", epoch_ms(open_times[5]), epoch_ms(open_times[8]), 4),
    ]
