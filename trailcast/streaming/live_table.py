"""Maintain a keyed table from a streaming DataFrame."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from trailcast.sources.keyed_table import KeyedTable
from trailcast.workspace import scratch_scope


def deduplicate_stream(stream: DataFrame, key_cols: list[str]) -> DataFrame:
    """Deduplicate a stream on ``key_cols``, keeping the first row seen across all micro-batches.

    Spark's streaming deduplication has no map-side combine, so each task drops local duplicates before the
    shuffle. This prevents a hot key from overloading one state store partition.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(
                [*batch.select(key_cols).columns, np.arange(len(batch))],
                [*key_cols, "row"],
            )
            first_indices = indexed_keys.group_by(
                key_cols, use_threads=False
            ).aggregate([("row", "min")])
            yield batch.take(first_indices["row_min"].combine_chunks())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        key_cols
    )


@dataclass(frozen=True)
class LiveTable:
    """A table updated incrementally from a stream.

    ``changes`` transforms each micro-batch of ``stream`` into rows to upsert into ``table``.
    ``view`` transforms the stored rows into the result on read.
    """

    stream: DataFrame
    table: KeyedTable
    changes: Callable[[DataFrame], DataFrame] = lambda batch: batch
    view: Callable[[DataFrame], DataFrame] = lambda df: df

    def read(self) -> DataFrame:
        return self.view(self.table.read())

    def start(self, **trigger) -> StreamingQuery:
        """Start the query from its checkpoint with the given trigger, such as ``processingTime="1 minute"``."""
        writer = self.stream.writeStream.outputMode("update").foreachBatch(self._apply)
        return (
            writer.option("checkpointLocation", f"{self.table.path}/_checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all available input, stop the query, and return the table."""
        self.start(availableNow=True).awaitTermination()
        return self.read()

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        label = f"batch-{batch_id}"
        if label in self.table.applied():
            # This batch is already committed, but it must still be evaluated for the streaming state to advance.
            batch.write.format("noop").mode("append").save()
        else:
            with scratch_scope(self.table.spark):
                self.table.upsert(self.changes(batch), label)
