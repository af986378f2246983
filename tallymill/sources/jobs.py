"""Jobs that load the raw tables into typed copies and audit their referential integrity."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from tallymill.concurrency import run_concurrently
from tallymill.sources.integrity import FOREIGN_KEYS, audit_foreign_keys
from tallymill.sources.loading import column_profile, load_table
from tallymill.sources.reading import read_source
from tallymill.sources.schemas import SOURCE_COLUMNS
from tallymill.sources.store import TableStore


def load_tables(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    tables: Sequence[str] = tuple(SOURCE_COLUMNS),
) -> DataFrame:
    """Store each raw table with its declared schema and return row and null counts for every stored column.

    A table that fails schema validation keeps its previous copy. The remaining tables are still
    loaded before the error is raised.
    """
    loaded_dfs = run_concurrently(
        spark, partial(load_table, source_dir, TableStore(spark, output_dir)), tables
    )
    return reduce(DataFrame.unionByName, map(column_profile, tables, loaded_dfs))


def integrity_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the rows with a null or orphaned id for each foreign key in the raw tables."""
    table_names = {
        table
        for foreign_key in FOREIGN_KEYS
        for table in (foreign_key.table, foreign_key.target_table)
    }
    return audit_foreign_keys(
        {table: read_source(spark, source_dir, table) for table in table_names}
    )
