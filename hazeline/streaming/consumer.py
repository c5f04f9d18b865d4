"""Base class for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hazeline.sources.table import Batch


class Consumer(ABC):
    """A streaming job that stores its checkpoint and any state tables under the ``home`` directory.

    Spark replays an unfinished micro-batch after a restart. Each write carries its batch ID to make it
    idempotent: a table ignores a batch it has already committed.
    """

    def __init__(self, home: str, name: str = "stream"):
        self.home, self.name = home, name

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        """Process one micro-batch."""

    def start(
        self, stream_df: DataFrame, every: str | None = "30 seconds"
    ) -> StreamingQuery:
        """Start the query with trigger interval ``every``, or with an ``availableNow`` trigger if it is None."""
        writer = stream_df.writeStream.foreachBatch(
            lambda batch_df, batch_number: self.apply(
                batch_df, Batch(self.name, batch_number)
            )
        )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            writer.option("checkpointLocation", f"{self.home}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def drain(self, stream_df: DataFrame) -> None:
        """Resume from the checkpoint, process all available data, then stop."""
        self.start(stream_df, every=None).awaitTermination()
