"""Operators for adding calendar columns, comparing periods and filling gaps."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.dates import WeekMode, week_number
from tallymill.functions.numbers import percent


def with_calendar(df: DataFrame, day: str, week_mode: WeekMode = "sunday") -> DataFrame:
    """Add ``week_number``, ``month_number`` and ``calendar_year`` for a date column."""
    return df.withColumns(
        {
            "week_number": week_number(F.col(day), week_mode),
            "month_number": F.month(day),
            "calendar_year": F.year(day),
        }
    )


def compare_before_after(
    df: DataFrame,
    period_col: str,
    baseline: Column | int,
    n_periods: Column | int,
    measure: str,
    by: Sequence[str],
) -> DataFrame:
    """Compare the ``n_periods`` periods before the baseline with the ``n_periods`` periods that start at it.

    Returns ``<measure>_before``, ``<measure>_after``, ``<measure>_change`` and ``change_percent`` per
    group. If either range has no values, its sum and the columns derived from it are null.
    """
    offset = F.col(period_col) - baseline
    before = F.sum(F.when(offset.between(-n_periods, -1), F.col(measure)))
    after = F.sum(F.when(offset.between(0, n_periods - 1), F.col(measure)))
    return df.groupBy(*by).agg(
        before.alias(f"{measure}_before"),
        after.alias(f"{measure}_after"),
        (after - before).alias(f"{measure}_change"),
        percent(after - before, before).alias("change_percent"),
    )


def fill_range_gaps(df: DataFrame, column: str, start: int, end: int) -> DataFrame:
    """Return a row per integer from ``start`` to ``end`` inclusive, flagging those not in ``df`` as ``is_missing``."""
    expected_df = df.sparkSession.range(start, end + 1).select(
        F.col("id").cast("int").alias(column)
    )
    joined_df = expected_df.join(
        df.withColumn("is_missing", F.lit(False)), column, "left"
    )
    return joined_df.fillna(True, "is_missing")
