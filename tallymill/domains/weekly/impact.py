"""Before/after sales analysis of a business change. The after period includes the week of the baseline date."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.domains.weekly.cleaning import UNKNOWN
from tallymill.functions.dates import week_number
from tallymill.functions.nulls import not_null
from tallymill.operators.periods import compare_before_after
from tallymill.operators.ranking import top_k_per_group


def impact_report(sales: DataFrame, baseline: date, widths: Sequence[int]) -> DataFrame:
    """Compare sales before and after the baseline week number for each year and window width."""
    by_week = sales.filter(not_null("calendar_year")).groupBy(
        "calendar_year", "week_number"
    )
    weekly_totals = by_week.agg(F.sum("sales").alias("sales")).withColumn(
        "width_weeks", F.explode(F.lit(sorted(set(widths))))
    )
    group_keys = ["calendar_year", "width_weeks"]
    return compare_before_after(
        weekly_totals,
        "week_number",
        week_number(F.lit(baseline)),
        F.col("width_weeks"),
        "sales",
        group_keys,
    )


def impact_by_dimension(sales: DataFrame, baseline: date, width: int) -> DataFrame:
    """Compare before/after sales in the baseline year by region, platform, customer type, age band and demographic.

    Unknown dimension values and those with a null percentage change are excluded.
    """
    baseline_week = week_number(F.lit(baseline))
    normalized_cols = [
        F.lower(name).alias(name) for name in ("region", "platform", "customer_type")
    ]
    segment_cols = [
        F.when(F.col(name) != UNKNOWN, F.col(name)).alias(name)
        for name in ("age_band", "demographic")
    ]
    window_sales = sales.filter(
        (F.col("calendar_year") == baseline.year)
        & (F.abs(F.col("week_number") - baseline_week) <= width)
    )
    unpivoted = window_sales.unpivot(
        ["week_number", "sales"],
        normalized_cols + segment_cols,
        "dimension",
        "dimension_value",
    )
    comparison = compare_before_after(
        unpivoted,
        "week_number",
        baseline_week,
        width,
        "sales",
        ["dimension", "dimension_value"],
    )
    return comparison.filter(not_null("dimension_value", "change_percent"))


def worst_impact(by_dimension: DataFrame) -> DataFrame:
    """Return the ``impact_by_dimension`` row with the lowest percentage change for each dimension."""
    return top_k_per_group(
        by_dimension, ["dimension"], ["change_percent", "dimension_value"]
    ).drop("place")
