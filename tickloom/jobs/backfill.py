"""Backfill the history topic and candle table with typed candles parsed from fetched pages."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from tickloom.functions.clock import DAY, epoch_ms, from_epoch_ms, utc_month
from tickloom.functions.columns import alias_columns
from tickloom.operators.candles import (
    CANDLE_KEY,
    PAGE_VERSION,
    deduplicate_page_candles,
)
from tickloom.operators.keys import join_null_safe
from tickloom.operators.trades import filter_tracked_symbols
from tickloom.schemas import CANDLE_SCHEMA, CANDLE_VALUES_SCHEMA, STORED_CANDLE_SCHEMA
from tickloom.session import materialize
from tickloom.sources.logs import OFFSET, Log
from tickloom.sources.pages import (
    extract_candles,
    page_elements,
    get_rejected_page_parts,
)
from tickloom.sources.tables import Table
from tickloom.sources.topics import (
    Topic,
    decode,
    encode,
    get_int_header,
    encode_int_headers,
)

BACKFILL_MONTH = 30 * DAY


def backfill_candles(
    pages: DataFrame,
    topic: Topic,
    quarantine: Log,
    end: datetime,
    months: int = 3,
    tracked_symbols: DataFrame | None = None,
) -> None:
    """Publish the latest version of each candle that opened in the `months` up to `end`.

    Message headers record each candle's fetch time and source page. Only versions newer than those
    on the topic are published, so reruns are idempotent and stale pages never overwrite newer data.
    Unparseable pages and rejected elements are written to `quarantine` once each.
    """
    elements = materialize(page_elements(pages), "page-elements")
    element_key = ["page_id", "position"]
    quarantined = quarantine.read().select(*element_key)
    quarantine.append(
        join_null_safe(
            get_rejected_page_parts(elements), quarantined, element_key, "left_anti"
        )
    )

    in_range = col("open_time").between(
        epoch_ms(end - months * BACKFILL_MONTH), epoch_ms(end)
    )
    candles = deduplicate_page_candles(
        filter_tracked_symbols(
            extract_candles(elements).filter(in_range), tracked_symbols
        )
    )
    version = {name: col(name) for name in PAGE_VERSION}
    version["fetched_at"] = unix_micros("fetched_at")
    header_version = struct(
        *alias_columns({name: get_int_header(name) for name in PAGE_VERSION})
    )
    messages = decode(topic.read(), CANDLE_SCHEMA, "headers")
    published = messages.groupBy(*CANDLE_KEY).agg(
        F.max(header_version).alias("_published")
    )
    is_newer = col("_published").isNull() | (
        struct(*alias_columns(version)) > col("_published")
    )
    updates = candles.join(published, list(CANDLE_KEY), "left").filter(is_newer)
    topic.publish(
        encode(updates, CANDLE_SCHEMA.names, headers=encode_int_headers(**version))
    )


def parse_candle_messages(messages: DataFrame) -> DataFrame:
    """Decode history topic messages into `STORED_CANDLE_SCHEMA`. Works on batches and streams.

    If the `fetched_at` header is missing, it defaults to the candle's open time, so the candle is
    never treated as closed.
    """
    fetched_at = timestamp_micros(get_int_header("fetched_at"))
    metadata = {
        "record_id": col(OFFSET),
        "fetched_at": coalesce(fetched_at, from_epoch_ms(col("open_time"))),
    }
    return (
        decode(messages, CANDLE_SCHEMA, "headers")
        .withColumns(metadata)
        .select(*STORED_CANDLE_SCHEMA.names)
    )


def candle_table(spark: SparkSession, path: str) -> Table:
    """Return a candle table partitioned by the UTC month of `open_time`."""
    return Table(spark, path, partition=utc_month(from_epoch_ms(col("open_time"))))


class CandleHistory:
    """A table holding one version of each candle and its outcome in the latest merge."""

    _COLUMNS = (*CANDLE_SCHEMA.names, "fetched_at")

    def __init__(self, spark: SparkSession, path: str):
        self.table = candle_table(spark, path)

    def store(self, candles: DataFrame) -> None:
        """Overwrite the history with `candles`, which must have unique keys."""
        df = candles.select(*self._COLUMNS, lit("kept").alias("outcome"))
        self.table.replace(df.withColumn("written_in", lit(self.table.version + 1)))

    def merge(self, incoming: DataFrame) -> None:
        """Upsert candles, replacing a stored version only if the incoming one was fetched later.

        Only the monthly partitions affected by `incoming` are rewritten, and the write is atomic.
        """
        self.table.merge(materialize(incoming, "incoming-candles"), self._combine)

    def read(self) -> DataFrame:
        """Read candles with the last merge's outcome: inserted, updated, confirmed or kept."""
        in_latest_write = col("written_in") == self.table.version
        outcome = when(in_latest_write, col("outcome")).otherwise("kept")
        return self.table.read().select(*self._COLUMNS, outcome.alias("outcome"))

    def _combine(self, stored: DataFrame, incoming: DataFrame) -> DataFrame:
        fields = struct(*(name for name in self._COLUMNS if name not in CANDLE_KEY))
        joined = stored.select(*CANDLE_KEY, fields.alias("old")).join(
            incoming.select(*CANDLE_KEY, fields.alias("new")), list(CANDLE_KEY), "full"
        )
        old, new = col("old"), col("new")
        value_cols = [
            name for name in CANDLE_VALUES_SCHEMA.names if name not in CANDLE_KEY
        ]
        old_values, new_values = (
            struct(*(side[c] for c in value_cols)) for side in (old, new)
        )
        is_newer = new["fetched_at"] > old["fetched_at"]
        outcome = (
            when(old.isNull(), "inserted")
            .when(is_newer & (old_values == new_values), "confirmed")
            .when(is_newer, "updated")
            .otherwise("kept")
        )
        return (
            joined.withColumn("outcome", outcome)
            .withColumn("winner", when(col("outcome") == "kept", old).otherwise(new))
            .select(*CANDLE_KEY, "winner.*", "outcome")
            .withColumn("written_in", lit(self.table.version + 1))
        )
