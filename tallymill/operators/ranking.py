"""Top-k ranking, with and without ties."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Ties = Literal["break", "keep", "dense"]

_RANK_FUNCTIONS = {"break": F.row_number, "keep": F.rank, "dense": F.dense_rank}


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int = 1,
    ties: Ties = "break",
) -> DataFrame:
    """Return the rows ranked in each group's top ``k``, with their rank in a ``place`` column.

    ``break`` gives every row a unique rank, so ``order_by`` should end in a unique column. ``keep`` gives
    tied rows the same rank and leaves a gap after them; ``dense`` leaves no gaps. For ``k`` up to
    1,000, Spark limits each input partition to its own top ranks before the shuffle.
    """
    rank = _RANK_FUNCTIONS[ties]().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= k)


def top_k_overall(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the top ``k`` rows, ranked in a ``place`` column. Each task keeps ``k`` rows, avoiding a full sort."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn("place", F.row_number().over(Window.orderBy(*order_by)))
    )


def top_k_values(df: DataFrame, key: str, value_col: str, k: int) -> DataFrame:
    """Return the values in each group's top ``k``, with their rank (``place``) and row count (``holders``).

    Values are ranked instead of rows, so each group returns at most ``k`` rows regardless of ties.
    """
    counts_df = df.groupBy(key, value_col).agg(F.count("*").alias("holders"))
    top_values_df = top_k_per_group(counts_df, [key], [F.desc(value_col)], k)
    preceding_count = F.sum("holders").over(
        Window.partitionBy(key).orderBy(F.desc(value_col))
    ) - F.col("holders")
    ranked_df = top_values_df.withColumn("place", preceding_count + 1).filter(
        F.col("place") <= k
    )
    return ranked_df.withColumn("place", F.col("place").cast("int"))


def rows_at_maximum(df: DataFrame, value_col: str) -> DataFrame:
    """Return all rows with the global maximum value, without moving the data to a single partition."""
    return df.filter(F.col(value_col) == df.agg(F.max(value_col)).scalar())
