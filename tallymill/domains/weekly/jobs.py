"""Weekly sales job entry points. Each reads from a directory of raw tables and returns a DataFrame."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallymill.domains.weekly import cleaning, deliveries, exploration, impact
from tallymill.sources.reading import (
    read_validated_source,
    read_source,
    source_signature,
)
from tallymill.sources.store import TableStore

CHANGE_DATE = date(2020, 6, 15)
SHORT_WIDTH, LONG_WIDTH = 4, 12


def clean(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write weekly sales with parsed dates and decoded segments, plus a count of invalid dates."""
    return cleaning.write_clean_sales(
        TableStore(spark, output_dir), read_source(spark, source_dir, "weekly_sales")
    )


def impact_report(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    baseline: date = CHANGE_DATE,
    widths: Sequence[int] = (SHORT_WIDTH, LONG_WIDTH),
) -> DataFrame:
    """Write the cleaned table and a before/after sales report that includes the same weeks of other years."""
    store = TableStore(spark, output_dir)
    sales = cleaning.write_clean_sales(
        store, read_source(spark, source_dir, "weekly_sales")
    )
    return store.replace(
        "weekly_impact_report", impact.impact_report(sales, baseline, widths)
    )


def load_delivery(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    delivery_name: str = "",
) -> DataFrame:
    """Load a delivery into the history table and return totals for every stored week.

    Rows with invalid dates are quarantined under the delivery name, which defaults to a signature of its files.
    """
    delivery = read_validated_source(spark, source_dir, "weekly_sales")
    name = delivery_name or source_signature(spark, source_dir, "weekly_sales")
    return deliveries.compute_weekly_totals(
        deliveries.load_delivery(TableStore(spark, output_dir), delivery, name)
    )


def calendar_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report missing week numbers and the weekdays that week dates fall on."""
    return exploration.calendar_audit(_load_sales(spark, source_dir))


def region_month_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum sales by region and month number."""
    return exploration.region_month_sales(_load_sales(spark, source_dir))


def platform_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the retail and online shares of monthly sales."""
    return exploration.platform_share(_load_sales(spark, source_dir))


def demographic_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the shares of yearly sales for couples, families and unknown customers."""
    return exploration.demographic_share(_load_sales(spark, source_dir))


def retail_contribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank age band and demographic groups by retail sales."""
    return exploration.retail_contribution(
        cleaning.with_segments(read_source(spark, source_dir, "weekly_sales"))
    )


def transaction_size(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute transaction counts and mean transaction size by year and platform."""
    return exploration.transaction_size(_load_sales(spark, source_dir))


def impact_by_dimension(
    spark: SparkSession,
    source_dir: str,
    baseline: date = CHANGE_DATE,
    width: int = LONG_WIDTH,
) -> DataFrame:
    """Measure the sales impact of a change by region, platform, customer type, age band and demographic."""
    return impact.impact_by_dimension(_load_sales(spark, source_dir), baseline, width)


def worst_impact(
    spark: SparkSession,
    source_dir: str,
    baseline: date = CHANGE_DATE,
    width: int = LONG_WIDTH,
) -> DataFrame:
    """Find the region, platform, customer type, age band and demographic with the lowest percentage sales change."""
    return impact.worst_impact(impact_by_dimension(spark, source_dir, baseline, width))


def _load_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.clean(read_source(spark, source_dir, "weekly_sales"))
