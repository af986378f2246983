"""Read a raw table as a file stream."""

from pyspark.sql import DataFrame

from tallymill.sources.footers import (
    list_data_files,
    require_columns,
    require_file_columns,
)
from tallymill.sources.location import Location
from tallymill.sources.reading import table_path
from tallymill.sources.schemas import declared_schema
from tallymill.sources.store import TableStore

# By default a file stream skips files that are a week older than the newest one it has seen.
UNLIMITED_FILE_AGE = "36500d"


def read_stream(
    store: TableStore, source_dir: str, table: str, files_per_batch: int
) -> DataFrame:
    """Stream a raw table's files using its declared schema. The table may have no files yet.

    Raises before ingesting anything if a file added since the last call is missing a column.
    """
    spark = store.spark
    path = table_path(source_dir, table)
    if Location(spark, path).is_file():
        require_file_columns(spark, table, path)
        # A file stream requires a directory or a glob, so use a glob that matches only this file.
        path = table_path(source_dir, f"{{{table}}}")
    else:
        _check_new_files(store, table, list_data_files(spark, path))
    reader = spark.readStream.schema(declared_schema(table))
    return reader.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=UNLIMITED_FILE_AGE
    ).parquet(path)


def _check_new_files(store: TableStore, table: str, files: DataFrame) -> None:
    validated_files_table = f"stream_checked_{table}"
    if store.is_complete(validated_files_table):
        files = files.join(
            store.read(validated_files_table, files.schema), files.columns, "left_anti"
        )
    require_columns(table, files)
    store.append(validated_files_table, files.hint("rebalance"))
