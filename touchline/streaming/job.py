"""Run a streaming job indefinitely or until all available input is processed."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from touchline.sources.warehouse import Warehouse


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that updates the table `name` by calling `process` on each micro-batch of `source`.

    `process` must be idempotent. The stream resumes from a warehouse checkpoint keyed by table name and `load_id`,
    so reloading a table reprocesses the source from the beginning.
    """

    warehouse: Warehouse
    name: str
    source: DataFrame
    process: Callable[[DataFrame], None]
    load_id: str = "first"

    def start(self, every: str = "1 minute") -> StreamingQuery:
        """Start the query in the background with the given processing-time trigger interval."""
        return self._start(processingTime=every)

    def catch_up(self) -> DataFrame:
        """Process all available input, then stop and return the output table."""
        self._start(availableNow=True).awaitTermination()
        return self.read_output()

    def read_output(self) -> DataFrame:
        """Read the output table as of the last committed batch. Safe to call while the stream is running."""
        return self.warehouse.read(self.name)

    def _start(self, **trigger: str | bool) -> StreamingQuery:
        writer = self.source.writeStream.foreachBatch(
            lambda batch, _: self.process(batch)
        ).trigger(**trigger)
        return writer.start(
            checkpointLocation=self.warehouse.folder(
                f"_checkpoints/{self.name}-{self.load_id}"
            )
        )
