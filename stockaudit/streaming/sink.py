"""A ``foreachBatch`` sink that writes a stream to a store."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stockaudit.sources.store import Store, Update


def start_store_stream(
    store: Store,
    stream_df: DataFrame,
    process_batch: Callable[[Update, DataFrame], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that runs ``process_batch`` on each micro-batch within a single store update.

    The query stops after processing all available data, unless ``every`` sets a trigger interval such as ``5 minutes``.

    Spark's checkpoint guarantees at-least-once delivery: rows may be replayed after a restart, and the
    source may also send duplicates. ``process_batch`` must therefore be idempotent. Its deduplication
    state lives in the store, not in Spark's streaming state: a stateful ``dropDuplicates`` would shuffle
    all duplicates of a row to one task, and would lose its state if the checkpoint were lost.
    """

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with store.update() as update:
            process_batch(update, batch_df)

    writer = stream_df.writeStream.foreachBatch(write_batch).option(
        "checkpointLocation", f"{store.folder}/stream"
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()
