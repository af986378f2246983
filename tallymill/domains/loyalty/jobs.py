"""Loyalty job entry points. Each reads raw tables from a source directory and returns a DataFrame."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallymill.domains.loyalty import membership, purchases
from tallymill.sources.reading import read_source
from tallymill.sources.store import TableStore

BONUS_ITEM = "Ember Classic"
PROMO_CUTOFF = date(2021, 1, 31)


def customer_report(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    bonus_item: str = BONUS_ITEM,
) -> DataFrame:
    """Write each customer's spend, visits, points and pre-membership purchases."""
    report = purchases.customer_report(
        _load_sales(spark, source_dir), _load_members(spark, source_dir), bonus_item
    )
    return TableStore(spark, output_dir).replace("loyalty_customer_report", report)


def first_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the items each customer bought on their first order date."""
    return purchases.first_items(_load_sales(spark, source_dir))


def favourite_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each customer's most purchased menu items, including ties."""
    return purchases.favourite_items(_load_sales(spark, source_dir))


def items_around_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each member's last purchases before their join date and first purchases on or after it."""
    return purchases.items_around_join(
        _load_sales(spark, source_dir), _load_members(spark, source_dir)
    )


def promo_points(
    spark: SparkSession,
    source_dir: str,
    bonus_item: str = BONUS_ITEM,
    cutoff: date = PROMO_CUTOFF,
) -> DataFrame:
    """Compute each member's points as of the cutoff date, including the welcome week bonus."""
    return purchases.promo_points(
        _load_sales(spark, source_dir),
        _load_members(spark, source_dir),
        bonus_item,
        cutoff,
    )


def member_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag each sale by membership status and rank each member's sales by order date."""
    lookups = read_source(spark, source_dir, "lookups")
    return purchases.member_ranking(
        _load_sales(spark, source_dir), _load_members(spark, source_dir), lookups
    )


def weekly_signups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count new members per week, using both Sunday-start weeks and seven-day periods from 1 January."""
    return membership.weekly_signups(_load_members(spark, source_dir))


def _load_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    orders = read_source(spark, source_dir, "customer_orders")
    return purchases.menu_sales(orders, read_source(spark, source_dir, "lookups"))


def _load_members(spark: SparkSession, source_dir: str) -> DataFrame:
    return membership.members(read_source(spark, source_dir, "registrations"))
