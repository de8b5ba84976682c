"""Replay recorded rows through a streaming job in arrival order, for backtests and simulations."""

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros
from pyspark.sql.types import StructType

from tickloom.functions.clock import EPOCH
from tickloom.session import new_scratch_dir
from tickloom.sources.logs import Log
from tickloom.sources.topics import FolderTopic
from tickloom.streaming.runtime import Job, StreamSettings


def get_time_range(df: DataFrame, time_col: str) -> tuple[datetime, datetime]:
    """Return a column's minimum and maximum timestamps, or the epoch for both if it has none."""
    bounds = df.agg(unix_micros(F.min(time_col)), unix_micros(F.max(time_col))).first()
    first, last = (EPOCH + timedelta(microseconds=micros or 0) for micros in bounds)
    return first, last


class Replay:
    """Replays recorded rows as a live stream, using a new scratch directory.

    Args:
        arrival: Name of the arrival timestamp column, which must not contain nulls.

    Attributes:
        stream: The settings to start the job with. The source is empty until slices are replayed.
    """

    def __init__(self, recording_df: DataFrame, arrival: str):
        self._spark = recording_df.sparkSession
        self._recording = recording_df
        self._arrival = arrival
        self._first, self._last = get_time_range(recording_df, arrival)
        self.folder = new_scratch_dir(self._spark, "replay")
        self.stream = StreamSettings(
            source=self.log("source", recording_df.schema),
            checkpoint=f"{self.folder}/state",
            # State partitions are never coalesced, and each adds overhead to every micro-batch.
            state_partitions=self._spark.sparkContext.defaultParallelism,
            ends_at=self._last,
        )

    def log(self, name: str, schema: StructType) -> Log:
        """Open an append log in the scratch directory."""
        return Log(self._spark, f"{self.folder}/{name}", schema)

    def topic(self, name: str) -> FolderTopic:
        """Open a topic in the scratch directory."""
        return FolderTopic(self._spark, f"{self.folder}/{name}")

    def slices_at(self, boundaries: Sequence[datetime]) -> list[DataFrame]:
        """Split the recording by arrival time at `boundaries`, which must be in ascending order."""
        slices, remaining_df = [], self._recording
        for boundary in boundaries:
            slices.append(remaining_df.filter(col(self._arrival) < boundary))
            remaining_df = remaining_df.filter(col(self._arrival) >= boundary)
        return [*slices, remaining_df]

    def slices(self, num_slices: int) -> list[DataFrame]:
        """Split the recording into `num_slices` slices of equal duration."""
        duration = (self._last - self._first) / num_slices
        return self.slices_at(
            [self._first + i * duration for i in range(1, num_slices)]
        )

    def send(self, slice_df: DataFrame) -> None:
        """Append a slice to the source. A large slice is read in several micro-batches, in order."""
        self.stream.source.append(slice_df, arrival=self._arrival)

    def play(self, slices: Sequence[DataFrame], start_job: Callable[[], Job]) -> None:
        """Start the job, replay one slice at a time, and stop it once all input is processed."""
        with start_job() as job:
            for slice_df in slices:
                self.send(slice_df)
                job.catch_up()
            job.catch_up()

    def play_with_restart(
        self, slices: Sequence[DataFrame], start_job: Callable[[], Job]
    ) -> None:
        """Replay like `play`, but restart the job from its checkpoint halfway through."""
        midpoint = len(slices) // 2
        self.play(slices[:midpoint], start_job)
        self.play(slices[midpoint:], start_job)
