"""Incremental updates to stored features, without reprocessing the full history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from tickloom.functions.columns import evaluate_once
from tickloom.operators.indicators import Indicators, add_indicators
from tickloom.operators.keys import join_null_safe
from tickloom.operators.series import ROWS_LEFT, SeriesSpec

STATUS_COL = "status"
FIRST_CHANGE_COL = "_first_change"


def find_first_changes(changes: DataFrame, series: SeriesSpec) -> DataFrame:
    """Return the sort key of the earliest changed row per series, as `FIRST_CHANGE_COL`."""
    return changes.groupBy(*series.key).agg(F.min(series.place).alias(FIRST_CHANGE_COL))


def select_rows_to_recompute(
    stored_df: DataFrame,
    changes: DataFrame,
    first_changes: DataFrame,
    indicators: Indicators,
    series: SeriesSpec,
) -> DataFrame:
    """Select the input rows that `changes` add or can affect, plus the lookback rows they need.

    Changes are upserted by row identity, with `STATUS_COL` set to "new". Stored rows are marked
    "revisited" if they follow a series' first change or their labels look ahead to it. Earlier
    lookback rows have a null status and keep their stored EMAs to seed the recomputation.

    Args:
        first_changes: The result of `find_first_changes` over `changes` and the stored rows whose
            key or position they change.
    """
    identity_columns = series.identity
    affected_df = join_null_safe(stored_df, first_changes, series.key)
    is_before_change = series.place < col(FIRST_CHANGE_COL)

    preceding_df = affected_df.filter(is_before_change).select(
        *changes.columns, *indicators.ema_columns
    )
    context_df = (
        series.last_rows(preceding_df, indicators.lookback + indicators.lookahead)
        .withColumn(
            STATUS_COL, when(col(ROWS_LEFT) < indicators.lookahead, "revisited")
        )
        .drop(ROWS_LEFT)
    )
    # Without `evaluate_once`, Spark pushes the anti join below the filter and shuffles every
    # stored row.
    following_df = (
        affected_df.filter(~is_before_change)
        .select(evaluate_once(struct(*changes.columns)).alias("_row"))
        .select("_row.*", lit("revisited").alias(STATUS_COL))
    )
    unchanged_df = join_null_safe(
        following_df, changes.select(*identity_columns), identity_columns, "left_anti"
    )
    upserted_df = changes.withColumn(STATUS_COL, lit("new")).unionByName(unchanged_df)
    return upserted_df.unionByName(context_df, allowMissingColumns=True)


def recompute_features(
    df: DataFrame, indicators: Indicators, series: SeriesSpec
) -> DataFrame:
    """Recompute features for `select_rows_to_recompute` output, keeping rows with a status."""
    features_df = add_indicators(df, indicators, series=series, resume=True)
    return features_df.dropna(subset=STATUS_COL).select(
        *features_df.drop(STATUS_COL).columns, STATUS_COL
    )
