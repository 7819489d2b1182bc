"""Exactly-once writes of streaming micro-batches to a store's tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from stockwatt.sources.store import Store

TRIGGER_SETTING = "spark.stockwatt.stream.interval"

BatchHandler = Callable[[Store, DataFrame], None]


def run_stream(
    name: str, stream: DataFrame, output: str | None, handler: BatchHandler
) -> Store:
    """Run ``handler`` on each micro-batch of ``stream`` and return the updated store.

    By default the query processes all available data and stops, which suits scheduled runs. Set
    ``spark.stockwatt.stream.interval`` (e.g. ``5 minutes``) to keep it running. Offsets and state
    are checkpointed under the store's root, so a run with the same ``output`` resumes from there.
    """
    spark = stream.sparkSession
    root = Store(spark, output).root
    interval = spark.conf.get(TRIGGER_SETTING, None)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    query = (
        stream.writeStream.outputMode("update")
        .foreachBatch(
            lambda batch, batch_id: apply_batch_once(
                name, root, handler, batch, batch_id
            )
        )
        .option("checkpointLocation", f"{root}/_streams/{name}")
        .trigger(**trigger)
        .start()
    )
    query.awaitTermination()
    if name not in Store(spark, root).progress:
        # No data has arrived yet. Process an empty batch so the tables exist and can be read.
        apply_batch_once(
            name, root, handler, spark.createDataFrame([], stream.schema), -1
        )
    return Store(spark, root)


def with_batch_cache(handler: BatchHandler) -> BatchHandler:
    """Cache each batch for a handler that reads it several times.

    Caching also provides size statistics, so joins can decide whether to broadcast the batch's keys.
    """

    def wrapper(store: Store, batch: DataFrame) -> None:
        try:
            batch.persist().count()
            handler(store, batch)
        finally:
            batch.unpersist()

    return wrapper


def apply_batch_once(
    name: str, root: str, handler: BatchHandler, batch: DataFrame, batch_id: int
) -> None:
    """Commit a batch's writes together with its ID, skipping batches already committed."""
    store = Store(batch.sparkSession, root)
    if name in store.progress and batch_id <= store.progress[name]:
        # Stateful operators only commit their state once their output is fully consumed.
        batch.write.format("noop").mode("append").save()
        return
    handler(store, batch)
    store.commit(**{name: batch_id})
