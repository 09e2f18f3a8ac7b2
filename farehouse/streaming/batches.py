"""Apply each micro-batch to stored tables exactly once."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from farehouse.storage.scratch import passing_scratch
from farehouse.storage.table import Table

# Version retention for streaming sinks. Readers must finish within this many commits.
KEPT_VERSIONS = 10


@dataclass(frozen=True)
class MicroBatch:
    """The rows of one trigger. After a failure, Spark replays them with the same batch ID.

    Each table commits the batch ID atomically with the data, which makes retries idempotent.
    """

    rows: DataFrame
    query_id: str
    number: int

    def is_in(self, table: Table) -> bool:
        """Return whether this batch has already been committed to the table."""
        return table.latest().progress.get(self.query_id, -1) >= self.number

    def recorded_in(self, table: Table) -> dict[str, int]:
        """Return the ``progress`` for the table's next version, including this batch ID."""
        return {**table.latest().progress, self.query_id: self.number}

    def append_once(
        self, table: Table, df: DataFrame, replacing: Collection[str] = ()
    ) -> None:
        """Append ``df`` unless this batch has already been committed to the table."""
        if not self.is_in(table):
            table.append(df, replacing, progress=self.recorded_in(table))


def build_foreach_batch_writer(
    stream_df: DataFrame,
    checkpoint: str,
    handler: Callable[[MicroBatch], None],
    tables_to_vacuum: Sequence[Table] = (),
) -> DataStreamWriter:
    """Build a writer that passes each micro-batch to ``handler``. The caller sets the trigger and starts it.

    After each batch, the writer frees the batch's scratch space and deletes expired data that this run
    wrote to ``tables_to_vacuum``.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID and the batch ID sequence both persist for the lifetime of the checkpoint.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with passing_scratch(batch_df.sparkSession):
            handler(MicroBatch(batch_df, query_id, batch_id))
        for table in tables_to_vacuum:
            table.free_own_outdated(KEPT_VERSIONS)

    return stream_df.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        process_batch
    )
