"""Subscription job entry points. Each job reads raw tables from a source directory and returns a DataFrame."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallymill.domains.subscriptions import billing, journeys
from tallymill.domains.subscriptions.changes import LIST_PRICES, Prices, plan_changes
from tallymill.sources.reading import read_source
from tallymill.sources.store import TableStore

REPORT_YEAR = 2020
SNAPSHOT_DAY = date(REPORT_YEAR, 12, 31)


def churn_report(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Write summary metrics for customers, churn and upgrades to the annual plan."""
    report = journeys.churn_report(_changes(spark, source_dir), year)
    return TableStore(spark, output_dir).replace("subs_churn_report", report)


def billing_periods(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    year: int = REPORT_YEAR,
    prices: Prices = LIST_PRICES,
) -> DataFrame:
    """Write the year's billing periods with their cutoff dates and prices."""
    periods = billing.billing_periods(_changes(spark, source_dir), year, prices)
    return TableStore(spark, output_dir).replace(
        f"subs_billing_periods_{year}", periods
    )


def payment_schedule(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    year: int = REPORT_YEAR,
    prices: Prices = LIST_PRICES,
) -> DataFrame:
    """Write the year's payments, with recurring charges, upgrade credits and deferred annual starts."""
    payments = billing.payment_schedule(_changes(spark, source_dir), year, prices)
    return TableStore(spark, output_dir).replace(
        f"subs_payment_schedule_{year}", payments
    )


def journey(
    spark: SparkSession, source_dir: str, prices: Prices = LIST_PRICES
) -> DataFrame:
    """Return each subscriber's sequence of plan changes, with the time spent on each plan."""
    return journeys.journey(_changes(spark, source_dir), prices)


def monthly_starts(
    spark: SparkSession, source_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Count plan starts per month, along with each plan's total starts after ``year``."""
    return journeys.monthly_starts(_changes(spark, source_dir), year)


def post_trial_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the distribution of plans that customers choose immediately after their trial."""
    return journeys.post_trial_mix(_changes(spark, source_dir))


def plan_snapshot(
    spark: SparkSession, source_dir: str, day: date = SNAPSHOT_DAY
) -> DataFrame:
    """Count customers per plan as of ``day``."""
    return journeys.plan_snapshot(_changes(spark, source_dir), day)


def days_to_annual_buckets(
    spark: SparkSession, source_dir: str, width: int = 30
) -> DataFrame:
    """Return a histogram of days from trial start to annual plan start."""
    return journeys.days_to_annual_buckets(_changes(spark, source_dir), width)


def plan_switches(
    spark: SparkSession, source_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Count customers per direct plan transition, including upgrades and downgrades."""
    return journeys.plan_switches(_changes(spark, source_dir), year)


def monthly_plan_base(
    spark: SparkSession, source_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return month-end customer counts per plan, with month-over-month gains and losses."""
    return journeys.monthly_plan_base(_changes(spark, source_dir), year)


def cohort_retention(
    spark: SparkSession, source_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return the percentage of each monthly signup cohort on a paid plan, by months since signup."""
    return journeys.cohort_retention(_changes(spark, source_dir), year)


def _changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return plan_changes(read_source(spark, source_dir, "subscriptions"))
