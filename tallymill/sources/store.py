"""A directory of derived Parquet tables."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from tallymill.sources.location import Location
from tallymill.sources.reading import table_path
from tallymill.sources.scratch import create_scratch_folder


class TableStore:
    """Storage for a job's output tables. It uses the source folder layout, so it can also be read as a source.

    If no folder is given, tables are written to a scratch folder that lasts for the application's lifetime.
    Otherwise, the store tracks the tables it has created and refuses to overwrite any other data.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = (
            str(folder).rstrip("/") if folder else create_scratch_folder(spark)
        )
        self._is_scratch = not folder

    def path(self, table: str) -> str:
        """Return the table's path, first completing any interrupted version swap."""
        self._finish_swap(table)
        return table_path(self.folder, table)

    def is_complete(self, table: str) -> bool:
        """Return whether the last ``replace`` of the table completed successfully."""
        return Location(self.spark, f"{self.path(table)}/_SUCCESS").exists()

    def read(self, table: str, schema: StructType | None = None) -> DataFrame:
        """Read a stored table. Passing a schema skips inference and preserves the position of partition columns."""
        if schema is None:
            return self.spark.read.parquet(self.path(table))
        return (
            self.spark.read.schema(schema)
            .parquet(self.path(table))
            .select(schema.names)
        )

    def replace(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored table.

        The existing version is untouched until the write completes, so ``df`` may be derived from it and a failed
        write loses no data. The two versions are then swapped, and the previous one is retained for ``roll_back``.
        """
        with self.replacing(table, df) as (writer, path):
            writer.partitionBy(*partition_by).parquet(path)
        return self.read(table, df.schema)

    @contextmanager
    def replacing(
        self, table: str, df: DataFrame
    ) -> Iterator[tuple[DataFrameWriter, str]]:
        """Like ``replace``, but yield a writer for the caller to configure and the path it must write to."""
        writer = self._writer(table, df, "overwrite").option(
            "partitionOverwriteMode", "static"
        )
        path = self.path(table)
        if Location(self.spark, path).exists():
            yield writer, self._aside("previous", table)
            self._swap(table)
        else:
            yield writer, path

    def roll_back(self, table: str) -> None:
        """Undo the last ``replace`` of a table. Calling this again restores the newer version."""
        self._finish_swap(table)
        if not Location(
            self.spark, f"{self._aside('previous', table)}/_SUCCESS"
        ).exists():
            raise FileNotFoundError(
                f"{table} has no whole earlier copy in {self.folder}."
            )
        self._swap(table)

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append ``df`` to the table and return the full table."""
        self._writer(table, df, "append").parquet(self.path(table))
        return self.read(table, df.schema)

    def replace_partitions(
        self, table: str, df: DataFrame, *partition_cols: str
    ) -> DataFrame:
        """Overwrite only the partitions present in ``df`` and return the full table."""
        self.write_partitions(table, df, partition_cols)
        return self.read(table, df.schema)

    def write_partitions(
        self,
        table: str,
        df: DataFrame,
        partition_cols: Sequence[str],
        sort_by: Sequence[str] = (),
    ) -> None:
        """Like ``replace_partitions``, but skip the file listing afterwards. Sorting enables row group skipping.

        Rebalancing coalesces a small partition into one file and splits a large one across many tasks.
        """
        rebalanced_df = df.hint("rebalance", *partition_cols)
        self.write_as_laid_out(
            table,
            rebalanced_df.sortWithinPartitions(*partition_cols, *sort_by),
            partition_cols,
        )

    def write_as_laid_out(
        self, table: str, df: DataFrame, partition_cols: Sequence[str]
    ) -> None:
        """Like ``write_partitions``, for already repartitioned and sorted data. Each partition appears atomically."""
        writer = self._writer(table, df, "overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy(*partition_cols).parquet(self.path(table))

    def _aside(self, role: str, table: str) -> str:
        return table_path(f"{self.folder}/_{role}", table)

    def _swap(self, table: str) -> None:
        Location(self.spark, self.path(table)).rename(
            Location(self.spark, self._aside("leaving", table))
        )
        self._finish_swap(table)
        self.spark.catalog.refreshByPath(self.path(table))

    def _finish_swap(self, table: str) -> None:
        outgoing = Location(self.spark, self._aside("leaving", table))
        if outgoing.exists():
            current = Location(self.spark, table_path(self.folder, table))
            previous = Location(self.spark, self._aside("previous", table))
            if not current.exists():
                previous.rename(current)
            outgoing.rename(previous)

    def _writer(self, table: str, df: DataFrame, mode: str) -> DataFrameWriter:
        if not self._is_scratch:
            self._claim(table)
        return df.write.mode(mode).option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )

    def _claim(self, table: str) -> None:
        ownership_marker = Location(self.spark, f"{self.folder}/_tables/{table}")
        if ownership_marker.exists():
            return
        target = Location(self.spark, self.path(table))
        if target.exists() and target.size_in_bytes() > 0:
            raise FileExistsError(
                f"{target.uri()} holds data that no job wrote; choose another output folder."
            )
        ownership_marker.touch()
