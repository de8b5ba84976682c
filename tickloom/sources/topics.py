"""Topics of JSON messages keyed by symbol, backed by Kafka or a folder.

Both backends return `key`, `value`, `appended_at`, `headers` and `offset` columns, so jobs can use
them interchangeably.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    current_timestamp,
    from_json,
    inline,
    lit,
    struct,
    to_json,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from tickloom.functions.columns import alias_columns
from tickloom.operators.keys import get_latest_per_key
from tickloom.schemas import BINARY, MESSAGE_SCHEMA, STRING, build_schema
from tickloom.sources.logs import OFFSET, WriteId, Log, Sink, StartPosition

KAFKA_FORMAT = "kafka"
_JSON_OPTIONS = {"timeZone": "UTC", "ignoreNullFields": "true"}
_HEADERS = ArrayType(build_schema(key=STRING, value=BINARY))


class FolderTopic(Log):
    """A topic stored as key/value records in a folder. Publishing is idempotent per write ID."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, build_schema(MESSAGE_SCHEMA, headers=_HEADERS))

    def publish(self, messages: DataFrame, write_id: WriteId | None = None) -> None:
        """Append encoded messages. A missing `appended_at` column defaults to the current time."""
        arrival_col = "appended_at" if "appended_at" in messages.columns else None
        defaults = {
            "appended_at": current_timestamp(),
            "headers": lit(None).cast(_HEADERS),
        }
        missing = {
            name: value
            for name, value in defaults.items()
            if name not in messages.columns
        }
        self.append(messages.withColumns(missing), write_id, arrival_col)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath.

    Spark's Kafka writes are at-least-once, so use `read_latest_records` where duplicates matter.
    """

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def _options(self, **overrides: str) -> dict[str, str]:
        return {**self.options, "kafka.bootstrap.servers": self.servers, **overrides}

    @staticmethod
    def _messages(records_df: DataFrame) -> DataFrame:
        metadata_exprs = (
            "timestamp AS appended_at",
            "headers",
            "partition AS log_partition",
        )
        return records_df.selectExpr("key", "value", *metadata_exprs, OFFSET)

    def publish(self, messages: DataFrame, write_id: WriteId | None = None) -> None:
        """Publish encoded messages. Those with a null key go to partition 0 to preserve order."""
        routed_df = messages.withColumn("partition", when(col("key").isNull(), 0))
        writer = routed_df.write.format(KAFKA_FORMAT).mode("append")
        writer.options(**self._options(topic=self.name)).save()

    def read(self) -> DataFrame:
        """Read all retained messages as a batch."""
        options = self._options(subscribe=self.name, includeHeaders="true")
        return self._messages(
            self.spark.read.format(KAFKA_FORMAT).options(**options).load()
        )

    def stream(self, checkpoint: str, start: StartPosition = "latest") -> DataFrame:
        """Read the topic as a stream. Spark gives checkpointed offsets precedence over `start`."""
        options = self._options(
            subscribe=self.name, includeHeaders="true", startingOffsets=start
        )
        return self._messages(
            self.spark.readStream.format(KAFKA_FORMAT).options(**options).load()
        )


Topic = FolderTopic | KafkaTopic


def open_topic(spark: SparkSession, location: str) -> Topic:
    """Open a Kafka topic for `kafka://host:port/name?option=value`, or a folder topic otherwise."""
    url = urlsplit(location)
    if url.scheme != "kafka":
        return FolderTopic(spark, location)
    return KafkaTopic(
        spark, url.netloc, url.path.lstrip("/"), dict(parse_qsl(url.query))
    )


def encode(
    df: DataFrame, fields: Sequence[str] | None = None, **extra_columns: Column
) -> DataFrame:
    """Serialize each row as a UTF-8 JSON message keyed by symbol, omitting null fields.

    Args:
        fields: Columns to include in the message value. Defaults to all columns.
        extra_columns: Additional message columns, such as `headers`.
    """
    return df.select(
        col("symbol").cast("binary").alias("key"),
        to_json(struct(*(fields or df.columns)), _JSON_OPTIONS)
        .cast("binary")
        .alias("value"),
        *alias_columns(extra_columns),
    )


def encode_int_headers(**headers: Column) -> Column:
    """Build message headers with integer values encoded as text."""
    pairs = (struct(lit(key), value.cast(STRING)) for key, value in headers.items())
    return array(*(pair.cast(_HEADERS.elementType) for pair in pairs))


def get_int_header(key: str) -> Column:
    """Parse the last header named `key` as an integer, or return null if missing or invalid."""
    last_header = try_element_at(
        F.filter("headers", lambda header: header["key"] == key), lit(-1)
    )
    return last_header["value"].cast(STRING).try_cast("long")


def decode(messages: DataFrame, schema: StructType, *extra_columns: str) -> DataFrame:
    """Deserialize messages produced by `encode`.

    Returns `message_key`, `message_value`, `OFFSET`, `extra_columns` and the fields of `schema`.
    """
    json_text = col("value").cast("string")
    return messages.select(
        col("key").cast("string").alias("message_key"),
        json_text.alias("message_value"),
        OFFSET,
        *extra_columns,
        inline(array(from_json(json_text, schema, _JSON_OPTIONS))),
    )


def read_latest_records(
    topic: Topic, schema: StructType, key: Sequence[str]
) -> DataFrame:
    """Return the latest published record per `key`, with `message_key` as the first column."""
    records_df = decode(topic.read(), schema).drop("message_value")
    return get_latest_per_key(records_df, key, [OFFSET]).drop(OFFSET)


def create_topic_sink(topic: Topic, in_order_of: str | None = None) -> Sink:
    """Create a sink that publishes rows as keyed JSON messages.

    With `in_order_of`, a single task publishes all rows for a symbol, sorted by that column. Use it
    for bars, whose count per symbol is bounded by the time range, but not for trades.
    """

    def publish(df: DataFrame, write_id: WriteId | None = None) -> None:
        if in_order_of:
            df = df.repartition("symbol").sortWithinPartitions("symbol", in_order_of)
        topic.publish(encode(df), write_id)

    return publish
