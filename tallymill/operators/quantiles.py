"""Exact ranks and quantiles without sorting a whole group in one task."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.nulls import not_null
from tallymill.functions.numbers import zero_if_null
from tallymill.operators.running import add_running_totals


def compute_value_ranks(
    df: DataFrame, value_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return each distinct non-null value's ``frequency``, row count ``below`` it and group ``total``, per group."""
    counts_df = (
        df.filter(not_null(value_col))
        .groupBy(*by, value_col)
        .agg(F.count("*").alias("frequency"))
    )
    below = F.col("_so_far") - F.col("frequency")
    total = F.col("_total")
    ranked_df = add_running_totals(counts_df, "frequency", [value_col], by)
    return ranked_df.select(
        *by, value_col, "frequency", below.alias("below"), total.alias("total")
    )


def compute_quantiles(
    df: DataFrame,
    value_col: str,
    percentiles: Sequence[int],
    by: Sequence[str] = (),
    method: Literal["above", "disc"] = "above",
) -> DataFrame:
    """Return each group's non-null value count (``total``) and a ``p<percentile>`` column per percentile (0-100).

    ``above`` takes the smallest value whose percent rank exceeds the percentile, falling back to the maximum.
    ``disc`` follows SQL's ``percentile_disc``. For the values 1 to 5, the medians are 4 and 3 respectively.
    """
    below, total = F.col("below"), F.col("total")
    meets_percentile = {
        "above": lambda p: below * 100 > (total - 1) * p,
        "disc": lambda p: (below + F.col("frequency")) * 100 >= total * p,
    }[method]
    aggs = [
        F.coalesce(
            F.min(F.when(meets_percentile(p), F.col(value_col))), F.max(value_col)
        ).alias(f"p{p}")
        for p in percentiles
    ]
    return (
        compute_value_ranks(df, value_col, by)
        .groupBy(*by)
        .agg(zero_if_null(F.max(total)).alias("total"), *aggs)
    )
