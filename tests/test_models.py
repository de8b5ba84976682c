"""Tests that compare models with baselines on held-out candles and check for data leakage."""

import json
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, timestamp_millis, when

from tests.records import NOON, candle, make_price_point, table
from tests.support import assert_same_rows, to_pandas_df, run_sql, collect_sorted_tuples
from tickloom.functions.clock import FOUR_HOURS, HOUR
from tickloom.models.examples import build_complete_examples
from tickloom.models.forecast import (
    DIRECTION_MODEL_CONFIG,
    PREDICTION_COL,
    RETURN_MODEL_CONFIG,
    TreeModelConfig,
    load_model,
)
from tickloom.models.moments import compute_moments_by_group
from tickloom.models.regimes import REGIME_FEATURES, cluster_regimes
from tickloom.models.smoothing import fit_smoothing
from tickloom.operators.features import MODEL_INPUTS, MODEL_TARGET
from tickloom.plans import features_sql, forecasts, inputs_sql, streams, streams_sql
from tickloom.plans.inputs import read_stored_candles
from tickloom.session import materialize

JOIN_KEYS = ["symbol", "timestamp"]
TEST_START = pd.Timestamp("2024-03-22")
EXAMPLES_SQL = f"""
SELECT * FROM ({features_sql.CANDLE_TRAINING_SET}) JOIN (
    SELECT symbol, timestamp, lead(timestamp) OVER (PARTITION BY symbol ORDER BY timestamp) AS due
    FROM ({inputs_sql.CANDLE_PRICES})) USING (symbol, timestamp)
"""


@pytest.fixture(scope="module")
def examples(spark, odd_archive):
    return materialize(
        build_complete_examples(read_stored_candles(spark, odd_archive)), "examples"
    )


def join_examples(result, archive):
    """Join the result one-to-one with the reference SQL examples and verify the train/test split."""
    expected = to_pandas_df(run_sql(archive, EXAMPLES_SQL)).dropna()
    actual = to_pandas_df(result)
    joined = actual.merge(
        expected, on=JOIN_KEYS, suffixes=("_found", ""), validate="one_to_one"
    )
    assert len(joined) == len(actual) == len(expected)
    assert ((joined.split == "train") == (joined.due < TEST_START)).all()
    return joined


def error(pdf, predictions):
    return np.sqrt(
        np.mean((pdf[MODEL_TARGET].to_numpy() - np.asarray(predictions)) ** 2)
    )


def build_momentum_design_matrix(pdf):
    return np.column_stack([np.ones(len(pdf)), pdf.momentum_1])


def compute_linear_baseline_error(train, eval_pdf):
    """Fit a linear regression on `momentum_1` and return its RMSE on `eval_pdf`."""
    weights = np.linalg.lstsq(build_momentum_design_matrix(train), train[MODEL_TARGET])[
        0
    ]
    return error(eval_pdf, build_momentum_design_matrix(eval_pdf) @ weights)


def predict_logistic_baseline(train, eval_pdf):
    """Return probabilities from a logistic regression on `momentum_1`, fitted by Newton's method."""
    design = build_momentum_design_matrix(train)
    weights = np.zeros(2)
    for _ in range(30):
        probability = 1 / (1 + np.exp(-design @ weights))
        hessian = design.T * (probability * (1 - probability)) @ design
        weights += np.linalg.solve(
            hessian, design.T @ ((train[MODEL_TARGET] > 0) - probability)
        )
    return 1 / (1 + np.exp(-build_momentum_design_matrix(eval_pdf) @ weights))


def test_fit_from_moments_matches_least_squares(spark):
    columns = ["1", "sin(id)", "id % 7", "2 - 3 * sin(id) + id % 7 / 2 + cos(id * id)"]
    df = spark.range(3000)
    group_moments = compute_moments_by_group(df, col("id") < 1000, columns)
    moments = group_moments[True] + group_moments[False]
    matrix = np.array(df.selectExpr(*columns).collect())

    weights, (sum_squared_errors,), *_ = np.linalg.lstsq(matrix[:, :-1], matrix[:, -1])
    assert (group_moments[True].rows, moments.rows) == (1000, 3000)
    assert moments.ridge_weights(np.zeros(3)) == pytest.approx(weights)
    assert moments.rmse(weights) == pytest.approx(np.sqrt(sum_squared_errors / 3000))


def test_return_model_is_comparable_to_linear_baseline(spark, archive):
    pdf = join_examples(forecasts.return_forecast_model(spark, archive), archive)
    train = pdf[pdf.split == "train"]
    test = pdf[pdf.split == "test"]
    np.testing.assert_allclose(
        pdf[f"{MODEL_TARGET}_found"], pdf[MODEL_TARGET], atol=1e-9
    )
    assert error(train, train[PREDICTION_COL]) <= compute_linear_baseline_error(
        train, train
    )
    assert error(test, test[PREDICTION_COL]) <= 1.05 * compute_linear_baseline_error(
        train, test
    )


def test_classifier_is_comparable_to_logistic_baseline(spark, archive):
    pdf = join_examples(forecasts.direction_classifier(spark, archive), archive)
    assert pdf.up_probability.between(0, 1).all()
    assert (pdf.predicted_direction == (pdf.up_probability > 0.5)).all()
    assert (pdf.target_direction_1 == (pdf[MODEL_TARGET] > 0)).all()
    for split, margin in {"train": 1.02, "test": 1.05}.items():
        split_pdf = pdf[pdf.split == split]
        baseline = predict_logistic_baseline(pdf[pdf.split == "train"], split_pdf)
        residuals = [
            split_pdf.target_direction_1 - probability
            for probability in (split_pdf.up_probability, baseline)
        ]
        assert np.mean(residuals[0] ** 2) <= margin * np.mean(residuals[1] ** 2)


def test_per_symbol_models_fit_at_least_as_well_as_linear_baseline(spark, any_archive):
    pdf = join_examples(
        forecasts.per_symbol_forecast_models(spark, any_archive), any_archive
    )
    for _, symbol_pdf in pdf.groupby("symbol"):
        train = symbol_pdf[symbol_pdf.split == "train"]
        assert (symbol_pdf.train_rows == len(train)).all()
        assert (np.isfinite(symbol_pdf[PREDICTION_COL]) == (len(train) >= 40)).all()
        if len(train) >= 40:
            assert (
                error(train, train[PREDICTION_COL])
                <= compute_linear_baseline_error(train, train) + 1e-9
            )


def test_walk_forward_folds_train_only_on_earlier_examples(spark, archive):
    examples = to_pandas_df(run_sql(archive, EXAMPLES_SQL)).dropna()
    predictions = to_pandas_df(forecasts.walk_forward_forecasts(spark, archive)).drop(
        columns=MODEL_TARGET
    )
    joined = predictions.merge(examples, on=JOIN_KEYS, validate="one_to_one")
    assert len(joined) == examples.due.between("2024-03-04", "2024-04-01", "left").sum()
    for start, fold in joined.groupby(pd.to_datetime(joined.fold_start)):
        train = examples[examples.due < start]
        assert (fold.due - start).dt.days.between(0, 6).all()
        assert (fold.train_rows == len(train)).all()
        assert error(fold, fold[PREDICTION_COL]) <= 1.1 * compute_linear_baseline_error(
            train, fold
        )


@pytest.mark.parametrize(
    "query",
    [
        forecasts.return_forecast_model,
        forecasts.direction_classifier,
        forecasts.per_symbol_forecast_models,
    ],
)
def test_held_out_candles_do_not_leak_into_training(
    spark, odd_archive, tmp_path, query
):
    is_held_out = timestamp_millis("open_time") >= forecasts.TEST_START
    perturbed_close = col("close") * when(
        is_held_out, col("record_id") % 5 + 1
    ).otherwise(1)
    candles = read_stored_candles(spark, odd_archive).withColumn(
        "close", perturbed_close
    )
    candles.write.parquet(f"{tmp_path}/candles.parquet")
    results = (
        query(spark, archive_dir) for archive_dir in (odd_archive, str(tmp_path))
    )
    assert_same_rows(*(result.where("split = 'train'") for result in results))


@pytest.mark.parametrize(
    "recipe",
    [
        RETURN_MODEL_CONFIG,
        DIRECTION_MODEL_CONFIG,
        TreeModelConfig("random_forest", {"numTrees": 2, "maxDepth": 2}),
    ],
    ids=lambda config: config.kind,
)
def test_loaded_model_reproduces_predictions_and_validates_inputs(
    spark, tmp_path, examples, recipe
):
    model = recipe.fit(examples)
    recipe.fit(examples.limit(0)).save(spark, str(tmp_path))
    model.save(spark, str(tmp_path))
    input_df = examples.withColumn("sma_3", when(col("symbol") != "aaa", col("sma_3")))
    predictions = load_model(spark, str(tmp_path)).predict(input_df)

    assert_same_rows(predictions, model.predict(input_df), tolerance=0)
    assert predictions.where(f"isnull({PREDICTION_COL}) <> (symbol = 'aaa')").isEmpty()

    path = max((tmp_path / "versions").glob("*.json"))
    metadata = json.loads(path.read_text())
    assert metadata["inputs"] == list(MODEL_INPUTS)
    reordered = {**metadata, "inputs": metadata["inputs"][::-1]}
    path.with_name("000000003.json").write_text(json.dumps(reordered))
    with pytest.raises(ValueError, match="other inputs"):
        load_model(spark, str(tmp_path))


def test_classifier_predicts_near_zero_probability_without_positive_labels(examples):
    flat_df = examples.where("symbol = 'flat'")
    ((min_probability, max_probability),) = collect_sorted_tuples(
        DIRECTION_MODEL_CONFIG.fit(flat_df)
        .predict(flat_df)
        .agg(F.min(PREDICTION_COL), F.max(PREDICTION_COL))
    )
    assert 0 < min_probability == max_probability < 0.01


def test_model_selection_saves_candidate_with_lowest_validation_rmse(
    spark, odd_archive, tmp_path, examples
):
    ranking = to_pandas_df(
        forecasts.forecast_model_selection(spark, odd_archive, str(tmp_path))
    )
    ranking = ranking.sort_values("place")
    assert (
        ranking.validation_rmse.is_monotonic_increasing and ranking.kind.nunique() == 3
    )
    assert ranking.is_chosen.tolist() == [True] + [False] * (len(ranking) - 1)

    best_model = load_model(spark, str(tmp_path))
    pdf = to_pandas_df(best_model.predict(examples))
    test = pdf[pdf.due_at >= TEST_START]
    assert (best_model.recipe.kind, best_model.train_rows) == (
        ranking.kind.iat[0],
        len(pdf) - len(test),
    )
    assert error(test, test[PREDICTION_COL]) == pytest.approx(ranking.test_rmse.iat[0])


def test_feature_importance_measures_prediction_change_under_mean_ablation(
    spark, odd_archive, examples
):
    ranking = to_pandas_df(forecasts.forecast_feature_importance(spark, odd_archive))
    assert sorted(ranking.feature) == sorted(MODEL_INPUTS)
    assert ranking.sort_values("place").importance.is_monotonic_decreasing
    assert ranking.share.sum() == pytest.approx(1)

    train_df = examples.where(col("due_at") < forecasts.TEST_START)
    model, (mean_rsi,) = (
        RETURN_MODEL_CONFIG.fit(train_df),
        train_df.agg(avg("rsi_14")).first(),
    )
    ablated_df = model.predict(examples).withColumn("rsi_14", lit(mean_rsi))
    pdf = to_pandas_df(model.predict(ablated_df, "without"))
    train = pdf[pdf.due_at < TEST_START]
    test = pdf[pdf.due_at >= TEST_START]
    actual = ranking.set_index("feature").loc["rsi_14"]
    rmse_increase = error(test, test.without) - error(test, test[PREDICTION_COL])
    assert actual.importance == pytest.approx(
        np.std(train.without - train[PREDICTION_COL])
    )
    assert actual.test_rmse_increase == pytest.approx(rmse_increase)


def test_streaming_forecasts_match_batch_predictions(spark, odd_archive, tmp_path):
    forecasts.return_forecast_model(spark, odd_archive, str(tmp_path))
    inputs = run_sql(odd_archive, streams_sql.STREAM_FEATURES_WARM_START).to_pandas()
    inputs["timestamp"] = inputs.timestamp.dt.tz_localize("UTC")
    inputs.to_parquet(tmp_path / "inputs.parquet", coerce_timestamps="us")
    batch_predictions = load_model(spark, str(tmp_path)).predict(
        spark.read.parquet(f"{tmp_path}/inputs.parquet")
    )
    expected = batch_predictions.selectExpr(
        *JOIN_KEYS,
        "timestamp + INTERVAL 4 HOURS AS forecast_for",
        "price",
        f"isnotnull({PREDICTION_COL}) AS is_scored",
        PREDICTION_COL,
        f"price * (1 + {PREDICTION_COL} / 100) AS predicted_price",
    )
    assert collect_sorted_tuples(expected.select("is_scored").distinct()) == [
        (False,),
        (True,),
    ]
    assert_same_rows(streams.stream_forecasts(spark, odd_archive), expected)


def test_regimes_converge_and_are_ordered_by_momentum(spark, any_archive):
    result = forecasts.market_regimes(spark, any_archive)
    columns = ", ".join([*JOIN_KEYS, *REGIME_FEATURES])
    features_query = f"SELECT {columns} FROM ({features_sql.CANDLE_FEATURES})"
    complete_rows = run_sql(
        any_archive, f"FROM ({features_query}) WHERE COLUMNS(*) IS NOT NULL"
    )
    assert_same_rows(result.drop("regime"), complete_rows)

    pdf = to_pandas_df(result)
    scaled = pdf[list(REGIME_FEATURES)] / pdf[list(REGIME_FEATURES)].std()
    centroids = scaled.groupby(pdf.regime).mean()
    nearest = np.linalg.norm(
        scaled.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    ).argmin(axis=1)
    assert (
        centroids.index.tolist() == [0, 1, 2, 3]
        and centroids.momentum_6.is_monotonic_increasing
    )
    assert np.mean(nearest == pdf.regime) >= 0.99


@pytest.mark.parametrize("distinct", [1, 2, 4])
def test_regime_count_matches_distinct_point_count(spark, distinct):
    prices = [1.0] * 300 + [2.0, 3.0, 5.0][: distinct - 1]
    candles = [
        candle("aaa", NOON + step * FOUR_HOURS, price)
        for step, price in enumerate(prices)
    ]
    regimes = (
        cluster_regimes(table(spark, "candles", candles)).select("regime").distinct()
    )
    assert collect_sorted_tuples(regimes) == [(regime,) for regime in range(distinct)]


def compute_smoothing_rmse(prices, alphas):
    level, sum_squared_errors = prices[0], 0.0
    for price in prices[1:]:
        residual = price - level
        sum_squared_errors = sum_squared_errors + residual**2
        level = level + alphas * residual
    return np.sqrt(sum_squared_errors / (len(prices) - 1))


def test_smoothing_fit_is_comparable_to_fine_grid_search(
    spark, any_archive, any_segments
):
    order_by = "ORDER BY timestamp NULLS FIRST, point_id"
    series = run_sql(
        any_archive,
        f"""SELECT symbol, list(price {order_by}) AS prices FROM price_points
        WHERE price IS NOT NULL GROUP BY symbol HAVING count(*) >= 30""",
    )
    prices_by_symbol = dict(
        zip(series["symbol"].to_pylist(), series["prices"].to_pylist())
    )
    for fit in forecasts.ema_smoothing_fit(spark, any_archive).collect():
        prices = prices_by_symbol.pop(fit.symbol)
        fitted_rmse, *grid_rmses = compute_smoothing_rmse(
            prices, np.append(fit.alpha, np.linspace(2 / 73, 1, 2000))
        )
        tolerance = 1e-9 * max(prices)
        assert fit.points == len(prices) and 2 / 73 <= fit.alpha <= 1
        assert (fit.rmse, fit.naive_rmse) == pytest.approx(
            (fitted_rmse, grid_rmses[-1]), rel=1e-9, abs=tolerance
        )
        assert fitted_rmse <= 1.001 * min(grid_rmses) + tolerance
    assert not prices_by_symbol


def test_smoothing_selects_min_alpha_for_noise_and_max_alpha_for_trend(spark):
    rng = Random(2)
    times = [NOON + step * HOUR for step in range(900)]
    noisy = [
        make_price_point("noisy", time, rng.gauss(10, 1) if time > NOON else 10.0)
        for time in times
    ]
    rising = [
        make_price_point("rising", time, float(step)) for step, time in enumerate(times)
    ]
    fits = fit_smoothing(table(spark, "price_points", noisy + rising))
    assert dict(collect_sorted_tuples(fits, "symbol", "alpha")) == pytest.approx(
        {"noisy": 2 / 73, "rising": 1}
    )
