"""Tests that long series are split into balanced segments without changing results."""

from itertools import accumulate

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tests.support import to_pandas_df, collect_sorted_tuples, values
from tickloom.operators import series
from tickloom.operators.series import (
    BORROWED,
    SEGMENT,
    SEGMENT_ROWS_SETTING,
    Running,
    SeriesSpec,
)

BY_TIME_AND_ID = SeriesSpec(order=("time", "id"))


@pytest.fixture
def skewed(spark):
    """Return 60,000 rows, a third of which share a null symbol and the same timestamp."""
    symbol_expr = "if(id % 3 = 0, NULL, string(id % 500)) AS symbol"
    return spark.range(60_000).selectExpr(
        "id", symbol_expr, "if(id % 3 = 0, 0, id) AS time"
    )


def test_skewed_series_is_distributed_across_tasks(skewed, setting):
    setting(SEGMENT_ROWS_SETTING, "2000")
    segments = BY_TIME_AND_ID.segments(skewed)
    partitioned_df = segments.spread(segments.assign(skewed)).withColumn(
        "task", spark_partition_id()
    )

    segment_sizes = [
        size
        for (size,) in collect_sorted_tuples(
            partitioned_df.groupBy(*segments.key).count(), "count"
        )
    ]
    hot_key_counts = values(
        partitioned_df.where("symbol IS NULL").groupBy("task").count(),
        "count",
        ["task"],
    )
    assert sum(segment_sizes) == 60_000 and max(segment_sizes) < 2_800
    assert len(hot_key_counts) == segments.tasks and max(hot_key_counts) < 8_000


def test_segment_overlap_covers_window_with_bounded_overhead(skewed, setting):
    setting(SEGMENT_ROWS_SETTING, "2000")
    segments = BY_TIME_AND_ID.segments(skewed, before=20, after=3)
    pdf = to_pandas_df(segments.overlapping(skewed).where("symbol IS NULL"))
    assert sorted(pdf.id[~pdf[BORROWED]]) == list(range(0, 60_000, 3))
    assert len(pdf) < 20_000 * 1.15
    for _, segment_pdf in pdf.groupby(SEGMENT):
        owned_ids = segment_pdf.id[~segment_pdf[BORROWED]]
        required_ids = range(
            max(owned_ids.min() - 3 * 20, 0),
            min(owned_ids.max() + 3 * 3 + 1, 60_000),
            3,
        )
        assert set(required_ids) <= set(segment_pdf.id)


def test_short_series_are_not_split(skewed):
    assert not BY_TIME_AND_ID.segments(skewed).is_split


def test_segment_size_grows_to_respect_split_limit(skewed, short_segments, monkeypatch):
    monkeypatch.setattr(series, "MAX_CUTS", 20)
    assert 0 < BY_TIME_AND_ID.segments(skewed).most_cuts <= 20


def test_running_aggregates_span_segment_boundaries(spark, any_segments):
    numbers = [(i * 37) % 101 if i % 450 < 40 else None for i in range(1500)]
    df = spark.createDataFrame(enumerate(numbers), "id long, number long")
    df = df.selectExpr("*", "'aaa' AS symbol", "0 AS time")
    number_col = col("number")
    aggregates = {
        "greatest": Running.greatest(number_col),
        "latest": Running.latest(number_col),
        "to_come": Running.total(number_col, later=True),
    }
    result_df = BY_TIME_AND_ID.segments(df).running(df, aggregates)

    def exclusive_scan(items, combine):
        def combine_non_null(acc, value):
            return (
                acc if value is None else value if acc is None else combine(acc, value)
            )

        return list(accumulate([None, *items[:-1]], combine_non_null))

    assert values(result_df, "greatest", ["id"]) == exclusive_scan(numbers, max)
    assert values(result_df, "latest", ["id"]) == exclusive_scan(
        numbers, lambda _, value: value
    )
    assert (
        values(result_df, "to_come", ["id"])
        == exclusive_scan(numbers[::-1], int.__add__)[::-1]
    )
