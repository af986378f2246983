"""Manually maintained reference data (menu, toppings, regions, pages, campaigns, product hierarchy) in one table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def entries(lookups: DataFrame, kind: str, /, **columns: str) -> DataFrame:
    """Select and alias columns for one lookup kind. ``entries(lookups, "Page", page_id="id")`` returns all page ids."""
    return lookups.filter(F.col("kind") == kind).select(
        [F.col(column).alias(alias) for alias, column in columns.items()]
    )
