"""Shared checkpointing, triggers and exactly-once semantics for streaming jobs.

On restart, Spark replays the uncommitted batch with the same ID, and each table skips batches it has
already committed. Job state lives in those tables rather than in the state store, so no watermark is
needed, late rows are never dropped, and executor memory does not grow with history.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from finloom.session import get_task_slots
from finloom.sources.incremental import empty_table
from finloom.sources.location import Location

NO_BATCH_ID = -1
LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a batch for reuse across writes and unpersist it on exit. Lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


class StreamJob(ABC):
    """Base class for streaming jobs. Tables and checkpoint share ``folder``, as neither is valid without the other."""

    def __init__(self, folder: Location):
        self.folder = folder

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables. Implementations must be idempotent."""

    def check_source(self) -> None:
        """Raise if the source contains input that the stream would silently skip."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. ``"1 hour"``), or ``availableNow`` if omitted."""
        spark = stream.sparkSession
        if spark.conf.get(LISTING_PARALLELISM_KEY, None) is None:
            # By default, Spark launches one task per new file just to get its size.
            spark.conf.set(LISTING_PARALLELISM_KEY, get_task_slots(spark))
        self.check_source()

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            if every:
                self.check_source()
            self.apply(batch, batch_id)

        writer = stream.writeStream.foreachBatch(process_batch).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        return (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        ).start()

    def catch_up(self, stream: DataFrame) -> None:
        """Process all new input and block until done. The tables are created even if there is no input."""
        self.start(stream).awaitTermination()
        if not (self.folder / "checkpoint/commits").names():
            self.apply(empty_table(self.folder.spark, stream.schema), NO_BATCH_ID)
