"""Upserts into plain Parquet, which has no ``MERGE``."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallymill.sources.location import Location
from tallymill.sources.scratch import cached
from tallymill.sources.store import TableStore

# The change log is compacted once it exceeds this many batches or grows larger than the base table.
MAX_BATCHES = 32

# Up to this many lookup keys are pushed down as equality predicates. Beyond that, a range predicate is used.
FEW_KEYS = 32


class UpsertTable:
    """A merge-on-read table for streaming upserts: base table ``name`` plus ``<name>_changes``, partitioned by batch.

    Each key resolves to the row from its latest batch, falling back to the base table. Files hold sorted key
    ranges, so key lookups can skip unrelated data. Spark's checkpoint determines which batches are committed,
    and a replayed batch overwrites its own partition.

    The schema is only required to read the table before any rows have been written.
    """

    def __init__(
        self,
        store: TableStore,
        name: str,
        keys: Sequence[str],
        schema: StructType | None = None,
    ):
        self._store = store
        self._name = name
        self._changes = f"{name}_changes"
        self._keys, self._schema = list(keys), schema

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Write ``changes`` (one row per key) as the given batch. Can be passed directly to ``foreachBatch``."""
        if batch_id < max(
            self._batches(), default=int(self._store.is_complete(self._name))
        ):
            raise RuntimeError(
                f"{self._name} holds batches after {batch_id}, so it has lost its stream's checkpoint."
            )
        with cached(changes.withColumn("batch", F.lit(batch_id).cast("bigint"))) as df:
            sorted_df = df.repartitionByRange(*self._keys).sortWithinPartitions(
                "batch", *self._keys
            )
            self._store.write_as_laid_out(self._changes, sorted_df, ["batch"])

    def read(
        self, before: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest snapshot, or the one ``before`` the running batch. ``only`` filters the first key column."""
        batch_ids = [
            batch_id
            for batch_id in self._batches()
            if before is None or batch_id < before
        ]
        dfs = (
            [self._store.read(self._name, self._schema)]
            if self._store.is_complete(self._name)
            else []
        )
        if batch_ids:
            schema = self._schema and StructType(list(self._schema)).add(
                "batch", "long"
            )
            dfs.append(
                self._store.read(self._changes, schema).filter(
                    F.col("batch") <= max(batch_ids)
                )
            )
        if not dfs:
            return self._no_rows()
        if only is not None:
            key = self._keys[0]
            key_predicate = _key_range_predicate(only, key)
            dfs = [
                df.filter(key_predicate).join(only.select(key), key, "left_semi")
                for df in dfs
            ]

        latest_df = (
            self._newest(dfs[-1]) if len(batch_ids) > 1 else dfs[-1].drop("batch")
        )
        if len(dfs) == 1:
            return latest_df
        join_condition = [
            dfs[0][column].eqNullSafe(latest_df[column]) for column in self._keys
        ]
        return (
            dfs[0].join(latest_df, join_condition, "left_anti").unionByName(latest_df)
        )

    def compact(self) -> None:
        """Merge the change log into the base table.

        Call this only after the stream has caught up, when no batch can be replayed. An interruption between
        the two writes is safe, since the remaining changes only duplicate rows already in the base table.
        """
        sorted_df = (
            self.read()
            .repartitionByRange(*self._keys)
            .sortWithinPartitions(*self._keys)
        )
        base_df = self._store.replace(self._name, sorted_df)
        self._store.replace(
            self._changes,
            base_df.limit(0).withColumn("batch", F.lit(0)),
            partition_by=["batch"],
        )

    def compact_if_due(self) -> None:
        """Compact if there are over ``MAX_BATCHES`` batches, or multiple batches whose total size exceeds the base."""
        n_batches = len(self._batches())
        if n_batches > MAX_BATCHES or (
            n_batches > 1 and self._bytes(self._changes) > self._bytes(self._name)
        ):
            self.compact()

    def _batches(self) -> list[int]:
        folders = Location(
            self._store.spark, f"{self._store.path(self._changes)}/batch=*"
        ).matching_names()
        return [int(folder.removeprefix("batch=")) for folder in folders]

    def _bytes(self, table: str) -> int:
        folder = Location(self._store.spark, self._store.path(table))
        return folder.size_in_bytes() if folder.exists() else 0

    def _newest(self, changes: DataFrame) -> DataFrame:
        latest_row = F.max_by(F.struct(*changes.drop("batch").columns), "batch").alias(
            "newest"
        )
        return changes.groupBy(*self._keys).agg(latest_row).select("newest.*")

    def _no_rows(self) -> DataFrame:
        if self._schema is None:
            raise FileNotFoundError(
                f"{self._name} has no rows yet in {self._store.folder}."
            )
        null_cols = [
            F.lit(None).cast(field.dataType).alias(field.name) for field in self._schema
        ]
        return self._store.spark.range(0).filter(F.lit(False)).select(null_cols)


def _key_range_predicate(keys: DataFrame, key: str) -> Column:
    """Build a predicate that covers all given values of ``key`` and can be pushed down to a Parquet scan."""
    key_sample = keys.select(key).distinct().take(FEW_KEYS + 1)
    if len(key_sample) > FEW_KEYS:
        return F.col(key).between(*keys.agg(F.min(key), F.max(key)).first())
    return reduce(
        operator.or_, [F.col(key) == row[0] for row in key_sample], F.lit(False)
    )
