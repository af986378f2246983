"""Load a raw table into a table store and profile its columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.sources.location import Location
from tallymill.sources.reading import read_validated_source
from tallymill.sources.store import TableStore


def load_table(source_dir: str, store: TableStore, table: str) -> DataFrame:
    """Overwrite the stored copy of a raw table, preserving source values. The schema is validated before writing."""
    if (
        Location(store.spark, source_dir).uri()
        == Location(store.spark, store.folder).uri()
    ):
        raise ValueError(
            f"Loading {table} into its own source folder would overwrite the source."
        )
    return store.replace(table, read_validated_source(store.spark, source_dir, table))


def column_profile(table: str, rows: DataFrame) -> DataFrame:
    """Return one row per column with the table's row count and the column's null count, using a single scan."""
    counts_df = rows.agg(
        F.count("*").alias("row_count"),
        *[F.count(column).alias(column) for column in rows.columns],
    )
    return counts_df.unpivot("row_count", rows.columns, "column_name", "filled").select(
        F.lit(table).alias("table_name"),
        "column_name",
        "row_count",
        (F.col("row_count") - F.col("filled")).alias("null_count"),
    )
