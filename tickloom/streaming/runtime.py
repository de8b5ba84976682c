"""Start, monitor and stop streaming queries.

Every query writes to a sink function that receives each micro-batch with a `WriteId` identifying it.
After a crash, Spark retries the uncommitted batch with the same ID, and sinks that already committed
it skip it. Multiple sinks fed by one stream are therefore eventually consistent.
"""

import logging
import signal
import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.clock import format_interval
from tickloom.session import cached, create_empty_df, overridden
from tickloom.sources.files import Folder
from tickloom.sources.logs import WriteId, DropFolder, Log, Sink, StartPosition
from tickloom.sources.topics import Topic

logger = logging.getLogger(__name__)

Source = Topic | Log | DropFolder

_POLL_SECONDS = 0.05


@dataclass(frozen=True)
class StreamSettings:
    """Configuration common to all streaming jobs.

    Attributes:
        source: The topic or folder to read from.
        checkpoint: A folder on shared storage for the job's offsets and state. A job with an
            existing checkpoint resumes from it, regardless of `start`.
        start: The starting position in the source for the first run.
        every: The trigger interval. By default, micro-batches run back to back.
        state_partitions: The number of state partitions, fixed at the first run. Defaults to
            `spark.sql.shuffle.partitions`.
        ends_at: The append time of the last message, if the source is a finished recording.
    """

    source: Source
    checkpoint: str
    start: StartPosition = "latest"
    every: timedelta = timedelta(0)
    state_partitions: int | None = None
    ends_at: datetime | None = None

    @property
    def spark(self) -> SparkSession:
        """The session that the job runs in."""
        return self.source.spark

    def read(self) -> DataFrame:
        """Read the source as a streaming DataFrame."""
        return self.source.stream(self.checkpoint, self.start)

    def state_of(self, name: str) -> DataFrame | None:
        """Return the named query's state as of its last committed batch, or None if it has none."""
        commits = Folder(self.spark, self.checkpoint).names(f"{name}/commits")
        if not any(commit.isdigit() for commit in commits):
            return None
        return self.spark.read.format("statestore").load(f"{self.checkpoint}/{name}")

    def run(
        self, name: str, rows: DataFrame, mode: Literal["append", "update"], sink: Sink
    ) -> StreamingQuery:
        """Start a query that passes each non-empty micro-batch to `sink`, cached for reuse."""
        spark = self.spark
        checkpoint_path = f"{self.checkpoint}/{name}"

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # The batch is bound to the stream's own session, where adaptive query execution is
            # disabled. The union rebinds it to the job's session.
            with cached(
                create_empty_df(spark, batch_df.schema).union(batch_df)
            ) as cached_df:
                if row_count := cached_df.count():
                    query_id = Folder(spark, checkpoint_path).read_json("metadata")[
                        "id"
                    ]
                    sink(cached_df, WriteId(query_id, batch_id))
                    logger.info(
                        "%s: delivered batch %d of %d rows", name, batch_id, row_count
                    )

        writer = (
            rows.writeStream.outputMode(mode)
            .option("checkpointLocation", checkpoint_path)
            .trigger(processingTime=format_interval(self.every))
            .foreachBatch(process_batch)
        )
        # A query copies the session config at startup.
        with overridden(spark, "spark.sql.shuffle.partitions", self.state_partitions):
            return writer.start()


def fan_out(sinks: Sequence[Sink]) -> Sink:
    """Create a sink that writes each batch to all `sinks` sequentially."""

    def write_to_sinks(rows: DataFrame, delivery: WriteId) -> None:
        for sink in sinks:
            sink(rows, delivery)

    return write_to_sinks


def console_sink(rows: DataFrame, delivery: WriteId) -> None:
    """Print every row as untruncated JSON. For small streams; use an `Log` for large ones."""
    print(f"Batch {delivery.sequence}")
    for line in rows.toJSON().toLocalIterator():
        print(line, flush=True)


class Job:
    """Streaming queries that run and stop together. As a context manager, stops them on exit."""

    def __init__(self, *queries: StreamingQuery):
        self.queries = queries

    def __enter__(self) -> "Job":
        return self

    def __exit__(self, *_: object) -> None:
        self.stop()

    def catch_up(self) -> None:
        """Block until all available source data has been processed."""
        for query in self.queries:
            query.processAllAvailable()

    def run_until_interrupted(self) -> None:
        """Run until SIGINT, SIGTERM or a query failure, then stop all queries. Failures propagate.

        A second signal aborts the running batch. Signal handling requires the main thread.
        """
        with _signals() as received:
            try:
                while not received:
                    if any(query.awaitTermination(1) for query in self.queries):
                        return
                logger.info(
                    "Interrupted; delivering what has been read. Signal again to force it."
                )
            finally:
                self.stop(forced=lambda: len(received) > 1)

    def stop(self, forced: Callable[[], bool] = lambda: False) -> None:
        """Stop each query gracefully, waiting without a timeout for its running batch to finish.

        Once `forced` returns True, the running batch is aborted and will be retried on restart.
        """
        for query in self.queries:
            last_progress_timestamp = _get_last_progress_timestamp(query)
            while _is_batch_in_progress(query, since=last_progress_timestamp):
                if forced():
                    logger.warning("Abandoning a batch; the next start will deliver it")
                    break
                time.sleep(_POLL_SECONDS)
            query.stop()


@contextmanager
def _signals() -> Iterator[list[int]]:
    """Capture SIGINT and SIGTERM in a list. PySpark's own handler would cancel the running batch."""
    received: list[int] = []
    previous_handlers = {
        signum: signal.signal(signum, lambda signum, _: received.append(signum))
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield received
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


def _is_batch_in_progress(query: StreamingQuery, since: str | None) -> bool:
    """Return whether the batch started after the progress report at `since` is still running."""
    return (
        query.isActive
        and query.status["isDataAvailable"]
        and _get_last_progress_timestamp(query) == since
    )


def _get_last_progress_timestamp(query: StreamingQuery) -> str | None:
    progress = query.lastProgress
    return progress.timestamp if progress else None
