"""Apply a function to each micro-batch of a stream with exactly-once semantics."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from opsloom.session import releasing_stages
from opsloom.sinks.folder import Folder
from opsloom.sinks.table import LoadId, Table


def start(
    stream: DataFrame,
    table: Table,
    batch_handler: Callable[[DataFrame, LoadId], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Run `batch_handler` on each micro-batch of `stream`, checkpointing under the target `table`.

    The query stops once it has caught up, or triggers every `interval` (e.g. `5 minutes`) if given.
    On restart, Spark replays the unfinished batch with the same `LoadId`, which non-idempotent
    writes must pass to their table. Data staged by a batch is removed when the batch ends.
    """
    folder = Folder(table.spark, table.location)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = json.loads(folder.read_text("checkpoint/metadata"))["id"]
        with releasing_stages(table.spark):
            batch_handler(batch_df, LoadId(f"stream {query_id}", batch_id))

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", folder.path("checkpoint"))
        .trigger(**trigger)
        .start()
    )
