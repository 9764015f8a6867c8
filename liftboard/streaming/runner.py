"""Helpers for running checkpointed streaming queries.

By default, a run processes all available files and terminates. If the session sets ``spark.liftboard.triggerInterval``,
for example to ``1 minute``, the query polls for new files until it is stopped.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from liftboard.sources.scratch import session_defaults
from liftboard.sources.warehouse import StoredTable, TableSpec, Warehouse

TRIGGER_INTERVAL = "spark.liftboard.triggerInterval"

# State never expires, so keep it on disk in RocksDB rather than on the JVM heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _run_streaming_query(
    spark: SparkSession, writer: DataStreamWriter, table_path: str
) -> None:
    """Run a query until it terminates. The checkpoint is stored under ``table_path`` so it is deleted with the table."""
    interval = spark.conf.get(TRIGGER_INTERVAL, None)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    with session_defaults(spark, _STATE_STORE_DEFAULTS):
        query = writer.option("checkpointLocation", f"{table_path}/_checkpoint").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_exactly_once(
    warehouse: Warehouse, spec: TableSpec, stream_df: DataFrame
) -> DataFrame:
    """Append a stream to a table and return the full table. The file sink's metadata log ensures exactly-once writes."""
    table_path = warehouse.folder(spec)
    writer = (
        stream_df.select(*spec.schema.names)
        .writeStream.format("parquet")
        .option("path", table_path)
    )
    _run_streaming_query(warehouse.spark, writer, table_path)
    return warehouse.read(spec)


def apply_micro_batches(
    table: StoredTable, stream_df: DataFrame, batch_fn: Callable[[DataFrame, str], None]
) -> DataFrame:
    """Call ``batch_fn(batch_df, label)`` with the updated rows of each micro-batch, then return the table.

    An interrupted micro-batch is replayed on restart, so ``batch_fn`` must be idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Persist the batch, otherwise every action on it would load and update the streaming state again.
        batch_df.persist()
        try:
            batch_fn(batch_df, f"batch{batch_id}")
        finally:
            batch_df.unpersist()

    _run_streaming_query(
        table.spark,
        stream_df.writeStream.outputMode("update").foreachBatch(process_batch),
        table.folder,
    )
    return table.read()
