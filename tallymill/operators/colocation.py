"""Colocated storage for joining two tables without a shuffle.

Both are written as Spark bucketed tables with the same key and bucket count. Each bucket is read by a single task,
so rows with hot keys are stored in a separate, unbucketed table and joined with salting.
"""

import hashlib
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.operators.skew import find_hot_keys
from tallymill.sources.store import TableStore

IS_HOT = "_is_hot"


def hot_key_hashes(*tables: DataFrame, key: str) -> DataFrame:
    """Return the ``hash`` of each hot key in the union of the tables. There are at most four per shuffle partition."""
    keys_df = reduce(DataFrame.union, [table.select(key) for table in tables])
    hashes = pa.array(find_hot_keys(keys_df, key).rows_by_hash, pa.int64())
    return keys_df.sparkSession.createDataFrame(pa.table({"hash": hashes}))


def marked_hot(rows: DataFrame, hashes: DataFrame, key: str) -> DataFrame:
    """Flag the rows whose key hash is in ``hashes``, as returned by ``hot_key_hashes``."""
    return rows.withColumn(
        IS_HOT, F.xxhash64(key).isin([row["hash"] for row in hashes.collect()])
    )


@dataclass(frozen=True)
class BucketLayout:
    """Storage layout for ``marked_hot`` output: ``count`` buckets by ``key``, with hot-key rows in ``<table>_hot``."""

    key: str
    count: int

    def replace(self, store: TableStore, table: str, rows: DataFrame) -> DataFrame:
        """Overwrite the table with one sorted file per bucket, and return all stored rows."""
        store.replace(f"{table}_hot", rows.filter(IS_HOT).drop(IS_HOT))
        bucketed_df = (
            rows.filter(~F.col(IS_HOT)).drop(IS_HOT).repartition(self.count, self.key)
        )
        with store.replacing(table, bucketed_df) as (writer, path):
            name = self._catalog_name(path)
            writer.bucketBy(self.count, self.key).sortBy(self.key).saveAsTable(
                name, format="parquet", path=path
            )
            store.spark.sql(f"DROP TABLE {name}")
        return self.read(store, table)

    def read(self, store: TableStore, table: str) -> DataFrame:
        """Read all rows and restore the hot-key flag.

        Bucketing metadata exists only in the catalog, so the directory is registered there as a table.
        """
        hot_df = store.read(f"{table}_hot")
        path = store.path(table)
        name = self._catalog_name(path)
        layout = f"CLUSTERED BY ({self.key}) INTO {self.count} BUCKETS"
        store.spark.sql(f"DROP TABLE IF EXISTS {name}")
        store.spark.sql(
            f"CREATE TABLE {name} ({hot_df.schema.toDDL()}) USING parquet {layout} LOCATION {{at}}",
            at=path,
        )
        bucketed_df = store.spark.table(name).withColumn(IS_HOT, F.lit(False))
        return bucketed_df.unionByName(hot_df.withColumn(IS_HOT, F.lit(True)))

    @staticmethod
    def _catalog_name(path: str) -> str:
        """Return the catalog table name for ``path``. The table is external, so dropping it keeps its files."""
        return "tallymill_" + hashlib.sha256(path.encode()).hexdigest()[:32]


def colocated_join(
    left: DataFrame, right: DataFrame, join: Callable[[DataFrame, DataFrame], DataFrame]
) -> DataFrame:
    """Apply a key-based ``join``, handling bucketed and hot-key rows separately if both sides have that layout."""
    if IS_HOT not in left.columns or IS_HOT not in right.columns:
        return join(left, right)
    splits = [
        [df.filter(F.col(IS_HOT) == is_hot).drop(IS_HOT) for df in (left, right)]
        for is_hot in (False, True)
    ]
    return join(*splits[0]).unionByName(join(*splits[1]))
