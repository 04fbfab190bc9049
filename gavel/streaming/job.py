"""Base class for streaming jobs: checkpointing and a result table written once per micro-batch."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gavel.sources.commits import VersionedTable
from gavel.sources.tables import stream_table

FILES_PER_BATCH = 1000


class StreamJob(ABC):
    """A job that streams the feeds in `data_dir` and writes its tables under `output_dir`.

    Every table is versioned by Spark's batch ID. On restart, Spark replays the uncommitted batch
    with the same input. Tables that already committed it skip the write and the others apply it,
    which gives exactly-once semantics.
    """

    output_mode = "append"

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str,
        files_per_batch: int = FILES_PER_BATCH,
    ) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.output_dir = output_dir
        self.files_per_batch = files_per_batch

    @abstractmethod
    def source(self) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to `apply`."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch, updating the job's tables to version `batch_id`."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the last completed batch. Safe to read while the job runs."""

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Trigger a batch every `interval` (e.g. `1 minute`), or use `availableNow` if omitted."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.source()
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.output_dir}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self.apply)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process everything that has arrived since the last run, and return the result."""
        self.start().awaitTermination()
        return self.result()

    def feed(self, name: str) -> DataFrame:
        """Read a table in `data_dir` as a stream."""
        return stream_table(self.spark, self.data_dir, name, self.files_per_batch)

    def table(
        self, name: str, schema: str, key_columns: Sequence[str] = ()
    ) -> VersionedTable:
        """Return a versioned table stored under the job's `output_dir`."""
        return VersionedTable(
            self.spark, f"{self.output_dir}/{name}", schema, key_columns
        )
