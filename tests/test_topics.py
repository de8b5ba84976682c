"""Tests for folder and Kafka topics, using a fake data source in place of the Kafka connector."""

import json
import pickle
import uuid
from datetime import UTC, datetime
from pathlib import Path
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from tests.records import table, trade
from tests.support import assert_same_rows, collect_sorted_tuples
from tickloom.sources import topics
from tickloom.sources.topics import (
    FolderTopic,
    KafkaTopic,
    read_latest_records,
    open_topic,
    create_topic_sink,
)
from tickloom.streaming.bars import BarTable, start_bar_updates
from tickloom.streaming.runtime import StreamSettings


def make_fake_connector():
    """Return a fake Kafka data source class that stores topic records in files.

    The classes are defined locally so they are pickled by value and shipped to Spark workers.
    """

    class FakeKafkaReaderWriter(DataSourceReader, DataSourceWriter):
        def __init__(self, options, topic):
            self.folder = Path(
                options["folder"], options["kafka.bootstrap.servers"], topic
            )

        def write(self, rows):
            self.folder.mkdir(parents=True, exist_ok=True)
            records = [
                (
                    row["key"],
                    row["value"],
                    row["partition"],
                    row.get("headers"),
                    datetime.now(UTC),
                )
                for row in (row.asDict(recursive=True) for row in rows)
            ]
            (self.folder / uuid.uuid4().hex).write_bytes(pickle.dumps(records))
            return WriterCommitMessage()

        def read(self, partition):
            files = self.folder.iterdir()
            records = [
                record for file in files for record in pickle.loads(file.read_bytes())
            ]
            for offset, record in enumerate(
                sorted(records, key=lambda record: record[-1])
            ):
                yield *record, offset

    class FakeKafkaStreamReader(SimpleDataSourceStreamReader):
        def __init__(self, options):
            self.records = FakeKafkaReaderWriter(options, options["subscribe"])
            self.skips_past = options["startingOffsets"] == "latest"

        def initialOffset(self):
            return {
                "offset": len(list(self.records.read(None))) if self.skips_past else 0
            }

        def read(self, start):
            records = list(self.records.read(None))
            return iter(records[start["offset"] :]), {"offset": len(records)}

        def readBetweenOffsets(self, start, end):
            return iter(list(self.records.read(None))[start["offset"] : end["offset"]])

    class FakeKafkaDataSource(DataSource):
        def schema(self):
            return """key binary, value binary, partition int,
                headers array<struct<key: string, value: binary>>,
                timestamp timestamp, offset long"""

        def reader(self, schema):
            return FakeKafkaReaderWriter(self.options, self.options["subscribe"])

        def simpleStreamReader(self, schema):
            return FakeKafkaStreamReader(self.options)

        def writer(self, schema, overwrite):
            return FakeKafkaReaderWriter(self.options, self.options["topic"])

    return FakeKafkaDataSource


@pytest.fixture
def kafka_topic(spark, tmp_path, monkeypatch):
    connector = make_fake_connector()
    spark.dataSource.register(connector)
    monkeypatch.setattr(topics, "KAFKA_FORMAT", connector.name())
    return open_topic(spark, f"kafka://broker/records?folder={tmp_path}")


def prices(spark, price):
    symbol_expr = "nullif(string(id % 3), '0') AS symbol"
    return spark.range(30).selectExpr(
        symbol_expr, "-id AS minute", f"{price}D AS price"
    )


def assert_last_version_wins(spark, topic):
    for price in (1, 2):
        create_topic_sink(topic)(prices(spark, price))
    latest_df = read_latest_records(
        topic, prices(spark, 0).schema, ["symbol", "minute"]
    )
    assert_same_rows(
        latest_df, prices(spark, 2).selectExpr("symbol AS message_key", "*")
    )


def test_open_topic_infers_type_from_location(spark, tmp_path):
    topic = open_topic(spark, "kafka://one:9092,two:9092/trades?maxOffsetsPerTrigger=5")
    assert topic == KafkaTopic(
        spark, "one:9092,two:9092", "trades", {"maxOffsetsPerTrigger": "5"}
    )
    assert isinstance(open_topic(spark, str(tmp_path)), FolderTopic)


def test_folder_topic_returns_latest_record_per_key(spark, tmp_path):
    assert_last_version_wins(spark, FolderTopic(spark, str(tmp_path)))


def test_kafka_topic_returns_latest_record_per_key(spark, kafka_topic):
    assert_last_version_wins(spark, kafka_topic)


def test_headers_round_trip_separately_from_value(spark, tmp_path, kafka_topic):
    input_df = prices(spark, 1).filter("minute = -7")
    headers = topics.encode_int_headers(minute=col("minute"))
    for topic in (kafka_topic, FolderTopic(spark, f"{tmp_path}/folder")):
        topic.publish(topics.encode(input_df, ["price"], headers=headers))
        result_df = topic.read().select(
            "value", topics.get_int_header("minute"), topics.get_int_header("other")
        )
        assert collect_sorted_tuples(result_df.toDF("value", "minute", "other")) == [
            (b'{"price":1.0}', -7, None)
        ]


@pytest.mark.parametrize(
    ("start", "bars"), [("earliest", [("aaa", 2.0)]), ("latest", [])]
)
def test_kafka_stream_respects_starting_offsets(
    spark, tmp_path, kafka_topic, start, bars
):
    create_topic_sink(kafka_topic)(
        table(spark, "trades", [trade(price=1.0), trade(price=3.0)])
    )
    settings = StreamSettings(kafka_topic, f"{tmp_path}/checkpoint", start)
    bar_table = BarTable(spark, f"{tmp_path}/bars")
    with start_bar_updates(settings, [bar_table.deliver]) as job:
        job.catch_up()
    assert collect_sorted_tuples(bar_table.read(), "symbol", "price") == bars


def test_messages_for_each_symbol_are_written_in_order_by_one_task(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path))
    create_topic_sink(topic, in_order_of="minute")(prices(spark, 1))
    for file_uri in topic.read().inputFiles():
        messages = pq.ParquetFile(urlsplit(file_uri).path).read().to_pylist()
        for key in {message["key"] for message in messages}:
            minutes = [
                json.loads(message["value"])["minute"]
                for message in messages
                if message["key"] == key
            ]
            assert len(minutes) == 10 and minutes == sorted(minutes)
