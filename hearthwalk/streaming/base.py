"""Shared streaming components: the session source and exactly-once micro-batch processing.

Exports arrive days late and some clocks are months behind, but no row may be dropped. Jobs
therefore set no watermark, and their state is unbounded; see ``session.STREAMING_SETTINGS``.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hearthwalk.operators.joins import parallelism
from hearthwalk.sources import schemas, scratch

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def read_session_stream(
    spark: SparkSession, input_path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files arriving in ``input_path`` as a stream of sessions."""
    reader = spark.readStream.schema(schemas.SESSIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_path)


class StreamJob(ABC):
    """A resumable streaming query that stores its checkpoint and tables in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def start(
        self,
        sessions: DataFrame,
        interval: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Run a micro-batch every ``interval``; if unset, process all available input and stop.

        Every micro-batch commits every state partition, and adaptive execution cannot coalesce
        them, so the default is one per core locally and the shuffle partition count on a cluster.
        The number of state partitions cannot change after the first start.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self._writer(sessions).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        conf = sessions.sparkSession.conf
        original_partitions = conf.get(_SHUFFLE_PARTITIONS_KEY)
        conf.set(_SHUFFLE_PARTITIONS_KEY, state_partitions or parallelism(self.spark))
        try:
            return writer.trigger(**trigger).start()
        finally:
            conf.set(_SHUFFLE_PARTITIONS_KEY, original_partitions)

    def drain(self, sessions: DataFrame) -> None:
        """Process the sessions that have arrived since the last run, and stop."""
        self.start(sessions).awaitTermination()

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's result for the sessions processed so far."""

    @abstractmethod
    def _writer(self, sessions: DataFrame) -> DataStreamWriter:
        """Build the stream writer, without a checkpoint location or trigger."""


class MergeStreamJob(StreamJob):
    """A job that merges each micro-batch's changes into stored tables.

    After a crash, Spark replays the last micro-batch. Writes are idempotent: each carries the
    batch's label, and a table applies a label only once.
    """

    @abstractmethod
    def _changes(self, sessions: DataFrame) -> DataFrame:
        """Return a streaming DataFrame of new or updated rows."""

    @abstractmethod
    def _apply(self, changes: DataFrame, label: str) -> None:
        """Apply one micro-batch of changes to the tables."""

    def _writer(self, sessions: DataFrame) -> DataStreamWriter:
        return (
            self._changes(sessions)
            .writeStream.outputMode("update")
            .foreachBatch(self._on_batch)
        )

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Staging updates the streaming state exactly once, however often the changes are read, and
        # moves them to the job's own session, where adaptive execution is not disabled.
        with scratch.scope(self.spark):
            self._apply(scratch.stage(batch, self.spark), f"batch-{batch_id}")
