"""Run streaming queries with the availableNow trigger."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from spendmill.sources.stored_table import StoredTable


def process_available_batches(
    stream: DataFrame,
    batch_fn: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    output_mode: str = "append",
) -> None:
    """Call `batch_fn` on each available micro-batch, then stop. The next call resumes from the checkpoint.

    An interrupted batch is replayed with the same batch ID, so `batch_fn` must be idempotent.
    """
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint_dir
    )
    writer.foreachBatch(batch_fn).trigger(availableNow=True).start().awaitTermination()


def get_markers_if_uncommitted(
    table: StoredTable, checkpoint_dir: str, batch_id: int
) -> dict[str, int] | None:
    """Return the commit markers to write with this batch, or None if it is already committed to the table."""
    marker_key = f"last batch of {checkpoint_dir}"
    return (
        {marker_key: batch_id} if table.marks.get(marker_key, -1) < batch_id else None
    )
