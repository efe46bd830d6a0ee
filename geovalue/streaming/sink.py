"""Write streams to warehouse tables with exactly-once semantics across restarts."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from geovalue.scratch import materialize, scratch_scope
from geovalue.sources.tables import empty_table
from geovalue.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Sink:
    """The target table of a stream. The checkpoint is stored in the table's directory.

    Without an `interval`, a run processes all available data and returns; the next run resumes from
    the checkpoint. With one, such as "1 minute", it keeps polling until the query is stopped. A
    table that receives upserts is compacted once it consists of `compact_after` versions, which
    does not change its contents.
    """

    warehouse: Warehouse
    table: str
    interval: str | None = None
    compact_after: int = 500

    def run(
        self,
        stream: DataFrame,
        write: Callable[[DataFrame, int], object],
        mode: str = "append",
    ) -> None:
        """Call `write(batch_df, batch_id)` for each micro-batch. A restart may replay a batch."""
        spark = self.warehouse.spark

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Materialize the batch so it can be read repeatedly and its plans can adapt to skew.
            with scratch_scope(spark):
                write(materialize(batch_df, spark), batch_id)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        query = (
            stream.writeStream.foreachBatch(write_batch)
            .option(
                "checkpointLocation", f"{self.warehouse.folder(self.table)}/progress"
            )
            .outputMode(mode)
            .trigger(**trigger)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def append(
        self,
        stream: DataFrame,
        transform: Callable[
            [DataFrame, int | str], DataFrame
        ] = lambda df, batch_id: df,
    ) -> DataFrame:
        """Apply `transform` to each micro-batch, append it exactly once, and return the table."""

        def append_batch(batch_df: DataFrame, batch_id: int | str) -> None:
            self.warehouse.add_batch(
                self.table, batch_id, transform(batch_df, batch_id)
            )

        self.run(stream, append_batch)
        if not self.warehouse.has_batches(self.table):
            append_batch(empty_table(self.warehouse.spark, stream.schema), "empty")
        return self.warehouse.read_batches(self.table)
