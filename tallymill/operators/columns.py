"""Helpers for naming columns safely and avoiding repeated evaluation of expensive expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame, *columns: str) -> DataFrame:
    """Return the same rows, with the given columns evaluated only once per row.

    Predicate pushdown inlines a derived column's expression into filters, so work such as text parsing
    is repeated for every predicate. Spark cannot push these filters below an explode.
    """
    for column in columns:
        df = df.withColumn(column, F.explode(F.array(column)))
    return df


def unique_column_name(base_name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``dfs``."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def column_named(name: str) -> Column:
    """Reference a column by its exact name, quoted so that dots are treated literally."""
    return F.col("`" + name.replace("`", "``") + "`")
