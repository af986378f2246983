"""Totals and shares of the cleaned weekly sales. Date-based aggregations exclude rows with a null date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.domains.weekly.cleaning import DEMOGRAPHICS, UNKNOWN
from tallymill.functions.dates import day_name
from tallymill.functions.nulls import not_null
from tallymill.functions.numbers import zero_if_null, ratio
from tallymill.functions.text import decode, equals_ignore_case, concat_in_order
from tallymill.operators.periods import fill_range_gaps
from tallymill.operators.shares import share_where

PLATFORMS = ("Retail", "Online")
LAST_WEEK = 53


def calendar_audit(sales: DataFrame) -> DataFrame:
    """Return the record count, a missing flag and the weekday names for weeks 1 to 53, across all years."""
    daily_counts = sales.groupBy(
        "week_number", F.dayofweek("week_date").alias("weekday")
    ).agg(F.count("*").alias("records"))
    weekly_counts = daily_counts.groupBy("week_number").agg(
        F.sum("records").alias("records"),
        concat_in_order(day_name(F.col("weekday")), ["weekday"]).alias("day_names"),
    )
    return fill_range_gaps(weekly_counts, "week_number", 1, LAST_WEEK).select(
        "week_number",
        zero_if_null("records").alias("records"),
        "is_missing",
        "day_names",
    )


def region_month_sales(sales: DataFrame) -> DataFrame:
    """Sum sales by region (case-insensitive) and month number, across all years."""
    grouped = sales.filter(not_null("month_number")).groupBy(
        F.lower("region").alias("region"), "month_number"
    )
    return grouped.agg(F.sum("sales").alias("total_sales"))


def platform_share(sales: DataFrame) -> DataFrame:
    """Return monthly sales and each platform's percentage share, which is null if it has no sales."""
    return _compute_sales_shares(
        sales, ["calendar_year", "month_number"], "platform", PLATFORMS
    )


def demographic_share(sales: DataFrame) -> DataFrame:
    """Return yearly sales and the percentage shares of couples, families and unknown customers."""
    return _compute_sales_shares(
        sales, ["calendar_year"], "demographic", [*DEMOGRAPHICS.values(), UNKNOWN]
    )


def retail_contribution(sales: DataFrame, platform: str = "Retail") -> DataFrame:
    """Rank age band and demographic groups by total sales on the given platform, highest first."""
    grouped = sales.filter(equals_ignore_case("platform", platform)).groupBy(
        "age_band", "demographic"
    )
    totals = grouped.agg(F.sum("sales").alias("total_sales"))
    return totals.withColumn(
        "place", F.rank().over(Window.orderBy(F.desc_nulls_last("total_sales")))
    )


def transaction_size(sales: DataFrame) -> DataFrame:
    """Return transaction counts and weighted and unweighted mean sizes by year, by platform and by both.

    The means differ because the unweighted mean of row averages ignores each row's transaction count.
    """
    group_keys = ("calendar_year", "platform")
    pre_aggregated = (
        sales.filter(not_null("calendar_year"))
        .groupBy("calendar_year", F.lower("platform").alias("platform"))
        .agg(
            F.sum("transactions").alias("transactions"),
            F.sum("sales").alias("sales"),
            F.sum("avg_transaction").alias("summed_averages"),
            F.count("avg_transaction").alias("averages"),
        )
    )
    totals = pre_aggregated.groupingSets(
        [group_keys, ["calendar_year"], ["platform"]], *group_keys
    ).agg(
        decode(
            F.grouping_id(), {0b00: "year_platform", 0b01: "year", 0b10: "platform"}
        ).alias("grain"),
        F.sum("transactions").alias("total_transactions"),
        ratio(F.sum("summed_averages"), F.sum("averages")).alias("mean_of_averages"),
        ratio(F.sum("sales"), F.sum("transactions")).alias("true_average"),
    )
    return totals.select("grain", *totals.drop("grain").columns)


def _compute_sales_shares(
    sales: DataFrame,
    period_cols: Sequence[str],
    category_col: str,
    labels: Sequence[str],
) -> DataFrame:
    shares = {
        f"{label.lower()}_percent": share_where(
            equals_ignore_case(category_col, label), "sales"
        )
        for label in labels
    }
    grouped = sales.filter(not_null(*period_cols)).groupBy(*period_cols)
    return grouped.agg(
        F.sum("sales").alias("total_sales"),
        *[share.alias(name) for name, share in shares.items()],
    )
