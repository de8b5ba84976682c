"""Tests that each query with reference SQL matches the result of running that SQL in DuckDB."""

import pytest

from tests.records import write_archive
from tests.support import assert_same_rows, run_sql, get_reference_sql
from tickloom.plans.catalog import discover_queries

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]
# Queries that use a different code path when a series is too long for a single task.
CHUNKED_QUERIES = (
    "sma",
    "ema",
    "bollinger_bands",
    "rsi",
    "macd",
    "volatility",
    "momentum",
    "prediction_targets",
    "sma_by_elapsed_time",
    "macd_crossovers",
    "bollinger_breakout_runs",
    "all_features",
    "candle_features",
    "latest_feature_vector",
    "features_incremental_update",
    "features_range_rebuild",
    "trades_with_known_features",
    "trade_topic_audit",
    "trade_id_gaps",
    "rsi_zone_outcomes",
)
# Respectively: one grand total row, one row per pair of 29 columns, and one per candidate setting.
EMPTY_INPUT_ROW_COUNTS = {
    "distinct_trades_estimate": 1,
    "feature_correlations": 406,
    "indicator_period_search": 62,
}


def assert_matches_reference_sql(spark, archive, name):
    query = QUERIES[name]
    assert_same_rows(query(spark, archive), run_sql(archive, get_reference_sql(query)))


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, archive, name):
    assert_matches_reference_sql(spark, archive, name)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql_on_edge_cases(spark, odd_archive, name):
    assert_matches_reference_sql(spark, odd_archive, name)


@pytest.mark.parametrize("name", CHUNKED_QUERIES)
def test_query_matches_reference_sql_with_segmented_series(
    spark, archive, short_segments, name
):
    assert_matches_reference_sql(spark, archive, name)


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_archive(spark, tmp_path, name):
    result_df = QUERIES[name](spark, write_archive(tmp_path))
    assert len(result_df.collect()) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
