"""Streaming forecasts: score each closed four-hour bar with a saved model."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from tickloom.functions.clock import FOUR_HOURS, add_duration
from tickloom.models.examples import HAS_ALL_INPUTS
from tickloom.models.forecast import PREDICTION_COL, Model, load_model
from tickloom.operators.features import MODEL_INPUT_SCHEMA
from tickloom.schemas import (
    DOUBLE,
    FORECAST_SCHEMA,
    LONG,
    STRING,
    TIMESTAMP,
    build_schema,
)
from tickloom.sources.logs import WriteId, Sink
from tickloom.sources.topics import Topic, create_topic_sink
from tickloom.streaming.features import start_model_inputs
from tickloom.streaming.runtime import Job, StreamSettings

# A forecast with its model inputs and training row count.
DETAILED_FORECAST_SCHEMA = build_schema(
    build_schema(symbol=STRING, timestamp=TIMESTAMP, forecast_for=TIMESTAMP),
    MODEL_INPUT_SCHEMA,
    train_rows=LONG,
    predicted_pct_change=DOUBLE,
)


def generate_forecasts(inputs_df: DataFrame, model: Model) -> DataFrame:
    """Forecast the next bar for each input row. Rows with a null input aren't scored."""
    derived_columns = {
        "forecast_for": add_duration(col("timestamp"), FOUR_HOURS),
        "is_scored": expr(HAS_ALL_INPUTS),
        "predicted_price": col("price") * (1 + col(PREDICTION_COL) / 100),
        "train_rows": lit(model.train_rows).cast(LONG),
    }
    return model.predict(inputs_df).withColumns(derived_columns)


def start_forecasts(
    trades: StreamSettings,
    topic: Topic,
    model_path: str,
    history_df: DataFrame,
    handover: datetime,
    late: Sink | None = None,
    fields: StructType = FORECAST_SCHEMA,
) -> Job:
    """Start a job that publishes one forecast per closed bar, with the given `fields`.

    The model is loaded once, before the stream starts. Late trades are routed to `late`.
    """
    model = load_model(trades.spark, model_path)
    if model.recipe.is_classifier:
        raise ValueError(
            f"the model in {model_path} predicts directions, not percent changes"
        )
    publish = create_topic_sink(topic, in_order_of="timestamp")

    def score_batch(inputs_df: DataFrame, write_id: WriteId) -> None:
        publish(generate_forecasts(inputs_df, model).select(*fields.names), write_id)

    return start_model_inputs(trades, [score_batch], history_df, handover, late=late)
