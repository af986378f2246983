"""Balances over time. Flows are pre-aggregated by period, so each window holds one row per period."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.dates import calendar_months_between
from tallymill.functions.numbers import percent


def add_running_balance(
    flows_df: DataFrame, key: str, period: str, amount: str, output_col: str
) -> DataFrame:
    """Add each period's closing balance, starting from 0. Expects one row per key and period."""
    window = (
        Window.partitionBy(key)
        .orderBy(period)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return flows_df.withColumn(output_col, F.sum(amount).over(window))


def forward_fill_months(
    df: DataFrame, key: str, month: str, last_month: date, output_col: str
) -> DataFrame:
    """Forward-fill each row monthly until the key's next row, or through ``last_month``.

    ``df`` must have one row per key and month, with none after ``last_month``. Months are represented by
    their first day. The month of each output row is written to ``output_col``.
    """
    next_month = F.lead(month).over(Window.partitionBy(key).orderBy(month))
    n_months = calendar_months_between(
        F.col(month), F.coalesce(next_month, F.add_months(F.lit(last_month), 1))
    )
    return (
        df.withColumn("_months", n_months)
        .withColumn("_offset", F.explode(F.sequence(F.lit(0), F.col("_months") - 1)))
        .withColumn(output_col, F.add_months(month, F.col("_offset")))
        .drop("_months", "_offset")
    )


def compute_monthly_totals(
    intervals_df: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    last_month: date,
    **amounts: Column
) -> DataFrame:
    """Sum ``amounts`` per group and ``month``, from the group's first month through ``last_month``.

    A row is active from ``start_col`` (inclusive) to ``end_col`` (exclusive, null if open-ended). It is converted to
    a positive delta at the start and a negative delta at the end, so its cost is independent of the interval length.
    Only the groups' running totals are forward-filled into months with no changes.
    """

    def build_delta(month: str, sign: int) -> Column:
        return F.struct(
            F.col(month).alias("changed"),
            *[(sign * value).alias(name) for name, value in amounts.items()]
        )

    deltas_df = intervals_df.select(
        *keys, F.inline(F.array(build_delta(start_col, 1), build_delta(end_col, -1)))
    )
    grouped = deltas_df.filter(F.col("changed") <= last_month).groupBy(*keys, "changed")
    net_deltas_df = grouped.agg(
        *[F.sum(name).alias(name) for name in amounts]
    ).withColumn("group", F.struct(*keys))
    window = Window.partitionBy("group").orderBy("changed")
    totals_df = net_deltas_df.withColumns(
        {name: F.sum(name).over(window) for name in amounts}
    )
    return forward_fill_months(
        totals_df, "group", "changed", last_month, "month"
    ).select(*keys, "month", *amounts)


def compute_balance_growth(
    flows_df: DataFrame, key: str, period: str, amount: str
) -> DataFrame:
    """Compute each key's percentage growth from its first to its last closing balance; null if the first is zero.

    ``growth_signed`` divides by the first balance, so a negative first balance flips the sign.
    ``growth_absolute`` divides by its absolute value, so an increase is always positive.
    """
    balances_df = flows_df.groupBy(key).agg(
        F.min_by(amount, period).alias("_first"), F.sum(amount).alias("_last")
    )
    change = F.col("_last") - F.col("_first")
    return balances_df.select(
        key,
        percent(change, F.col("_first")).alias("growth_signed"),
        percent(change, F.abs("_first")).alias("growth_absolute"),
    )
