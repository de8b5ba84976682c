"""End-to-end pipeline: backfill, model training, live ingestion and forecasting."""

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickloom.functions.clock import epoch_ms
from tickloom.jobs.backfill import parse_candle_messages
from tickloom.models.examples import build_complete_examples
from tickloom.models.forecast import RETURN_MODEL_CONFIG, has_model
from tickloom.operators.candles import get_closing_prices
from tickloom.session import materialize
from tickloom.sources.topics import Topic
from tickloom.streaming.forecasts import DETAILED_FORECAST_SCHEMA, start_forecasts
from tickloom.streaming.ingest import Ingest
from tickloom.streaming.runtime import Job


@dataclass(frozen=True)
class ForecastPipeline:
    """Ingest raw exchange data into the history and trade topics and publish forecasts.

    Attributes:
        ingest: The sources and both topics. The forecast stream reuses its `frames` settings.
        model: The model directory. The model is trained on the first run and reused afterwards.
    """

    ingest: Ingest
    predictions: Topic
    model: str

    def start(self, pages: DataFrame, end: datetime, months: int = 3) -> Job:
        """Backfill up to `end`, then forecast each subsequent closed bar. Safe to restart."""
        frame_settings = self.ingest.frames
        self.ingest.backfill(pages, end, months)
        published_candles = parse_candle_messages(self.ingest.history_topic.read())
        candles = materialize(
            published_candles.filter(col("open_time") < epoch_ms(end)), "history"
        )
        if not has_model(frame_settings.spark, self.model):
            RETURN_MODEL_CONFIG.fit(build_complete_examples(candles)).save(
                frame_settings.spark, self.model
            )

        trade_settings = replace(
            frame_settings,
            source=self.ingest.trade_topic,
            checkpoint=f"{frame_settings.checkpoint}/forecasts",
            start="earliest",
        )
        closing_prices = get_closing_prices(candles)
        forecast_job = start_forecasts(
            trade_settings,
            self.predictions,
            self.model,
            closing_prices,
            end,
            fields=DETAILED_FORECAST_SCHEMA,
        )
        try:
            ingest_job = self.ingest.start(None, end, backfill=False)
        except Exception:
            forecast_job.stop()
            raise
        return Job(*ingest_job.queries, *forecast_job.queries)
