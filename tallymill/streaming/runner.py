"""Run a job's streaming queries until all available data has been processed."""

import threading
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallymill.sources.store import TableStore

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# A query copies the session config at startup, so jobs on other threads must not modify it at that point.
_QUERY_START_LOCK = threading.Lock()


def process_available_batches(
    store: TableStore,
    name: str,
    updates: DataFrame,
    apply_batch: Callable[[DataFrame, int], None],
    set_aside: DataFrame | None = None,
) -> None:
    """Call ``apply_batch`` on each new micro-batch of ``updates``, and append ``set_aside`` to ``<name>_set_aside``.

    Progress and state are checkpointed in the store, so the next call resumes where this one finished or
    was interrupted. ``apply_batch`` must be idempotent because the last batch may be replayed.
    """
    writers = {name: updates.writeStream.outputMode("update").foreachBatch(apply_batch)}
    if set_aside is not None:
        quarantine_table = f"{name}_set_aside"
        writers[quarantine_table] = set_aside.writeStream.format("parquet").option(
            "path", store.path(quarantine_table)
        )
    with ExitStack() as stack:
        queries = []
        with _QUERY_START_LOCK, _default_to_rocksdb(store.spark):
            for sink_name, writer in writers.items():
                checkpointed_writer = writer.option(
                    "checkpointLocation", f"{store.folder}/checkpoints/{sink_name}"
                )
                queries.append(checkpointed_writer.trigger(availableNow=True).start())
                stack.callback(queries[-1].stop)
        for query in queries:
            query.awaitTermination()


@contextmanager
def _default_to_rocksdb(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB unless a state store is already configured, since unbounded state would exhaust the JVM heap."""
    if spark.conf.get(_STATE_STORE_SETTING, None):
        yield
        return
    spark.conf.set(_STATE_STORE_SETTING, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_SETTING)
