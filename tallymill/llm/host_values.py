"""Map over pages with a large per-host lookup value, without copying it into every row."""

from collections.abc import Callable, Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.llm.batches import split_batches_by_size, to_string_list
from tallymill.llm.rows import store
from tallymill.operators.broadcast import is_small
from tallymill.operators.skew import lookup_join

# Target pages per salt bucket when a shuffle is needed. Each bucket gets one copy of its host's value.
PAGES_PER_COPY = 1_000

HostBatches = Iterable[tuple[pa.RecordBatch, Mapping[str, str]]]


def map_with_host_values(
    pages: DataFrame,
    hosts: DataFrame,
    func: Callable[[HostBatches], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` over pages with ``host`` and ``html`` columns, pairing each batch with its hosts' values.

    ``hosts`` must be materialized, with columns ``host``, ``pages`` (the page count) and ``value``. If it is small,
    it is broadcast. Otherwise each host's pages are salted into evenly sized buckets, and its value is replicated
    to each bucket and sorted ahead of the pages.
    """
    if is_small(hosts):
        broadcast = pages.sparkSession.sparkContext.broadcast(
            dict(hosts.select("host", "value").collect())
        )
        return pages.mapInArrow(
            lambda batches: func(
                (batch, broadcast.value)
                for batch in split_batches_by_size(batches, "html")
            ),
            schema,
        )

    num_copies = F.ceil(F.col("pages") / PAGES_PER_COPY)
    is_large = F.col("pages") > PAGES_PER_COPY
    large_hosts = store(hosts.filter(is_large).select("host", "pages"))
    # Pages without a host need no lookup value, so they can go to any partition.
    num_salts = F.when(F.col("host") == "", 2**31).otherwise(
        F.coalesce(num_copies, F.lit(1))
    )
    salt = F.pmod(F.xxhash64(F.spark_partition_id(), *pages.columns), num_salts).alias(
        "piece"
    )
    salted_pages = lookup_join(pages, large_hosts, ["host"], "left").select(
        *pages.columns, salt
    )
    replicated_values = hosts.select(
        "host", "value", F.explode(F.sequence(F.lit(0), num_copies - 1)).alias("piece")
    )
    combined = salted_pages.unionByName(
        replicated_values, allowMissingColumns=True
    ).repartition("host", "piece")
    ordered = combined.sortWithinPartitions("host", F.col("value").isNull())
    return ordered.mapInArrow(
        lambda batches: func(_attach_host_values(batches)), schema
    )


def _attach_host_values(batches: Iterable[pa.RecordBatch]) -> HostBatches:
    values: dict[str, str] = {}
    for batch in split_batches_by_size(batches, "html"):
        value_rows = batch.filter(batch["value"].is_valid())
        values = dict(
            [
                *list(values.items())[-1:],
                *zip(
                    to_string_list(value_rows["host"]),
                    to_string_list(value_rows["value"]),
                ),
            ]
        )
        if len(value_rows) < len(batch):
            yield batch.filter(batch["value"].is_null()), values
