"""Interest panel jobs that read raw tables from a source directory and return a DataFrame."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tallymill.domains.interests import audiences, migration, quality, rankings
from tallymill.domains.interests.quality import MIN_MONTHS
from tallymill.sources.reading import read_validated_source, read_source
from tallymill.sources.store import TableStore

FIRST_MONTH = date(2018, 9, 1)
LAST_MONTH = date(2019, 8, 1)


def clean_metrics(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the panel with a date-typed month column, dropping rows with a null interest ID."""
    metrics = read_validated_source(
        spark, source_dir, "interest_metrics", any_type=["month_year"]
    )
    return migration.migrate(TableStore(spark, output_dir), metrics)


def orphan_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the interest IDs found in either the panel or the interest map, but not both."""
    return quality.orphan_keys(
        _load_panel(spark, source_dir), _load_interest_map(spark, source_dir)
    )


def coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each interest's record and month counts, and whether it appears in every month."""
    return quality.coverage(
        _load_panel(spark, source_dir), _load_interest_map(spark, source_dir)
    )


def detail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join monthly metrics to interest metadata and flag rows that predate the interest's creation."""
    return quality.detail(
        _load_panel(spark, source_dir), _load_interest_map(spark, source_dir)
    )


def coverage_curve(
    spark: SparkSession, source_dir: str, above_percent: Decimal = Decimal(90)
) -> DataFrame:
    """Return the coverage levels that include over ``above_percent`` of interests, to help choose a threshold."""
    return quality.coverage_curve(_load_panel(spark, source_dir), above_percent)


def removal_impact(
    spark: SparkSession, source_dir: str, min_months: int = MIN_MONTHS
) -> DataFrame:
    """Report the monthly impact of dropping null interest IDs and low-coverage interests."""
    return quality.removal_impact(_load_panel(spark, source_dir), min_months)


def composition_extremes(
    spark: SparkSession, source_dir: str, k: int = 10, min_months: int = MIN_MONTHS
) -> DataFrame:
    """Return the top and bottom interests by peak composition, among those meeting the coverage threshold."""
    return rankings.composition_extremes(_load_panel(spark, source_dir), k, min_months)


def best_average_rank(
    spark: SparkSession, source_dir: str, k: int = 5, min_months: int = MIN_MONTHS
) -> DataFrame:
    """Return the interests with the best mean ranking, among those meeting the coverage threshold."""
    return rankings.best_average_rank(
        _load_panel(spark, source_dir),
        _load_interest_map(spark, source_dir),
        k,
        min_months,
    )


def most_volatile(
    spark: SparkSession, source_dir: str, k: int = 5, min_months: int = MIN_MONTHS
) -> DataFrame:
    """Return the interests meeting ``min_months`` whose percentile ranking varies most, with their low and high months."""
    return rankings.most_volatile(
        _load_panel(spark, source_dir),
        _load_interest_map(spark, source_dir),
        k,
        min_months,
    )


def monthly_top_ten(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """Return each month's top interests by average composition, with their total appearance counts."""
    return rankings.monthly_top_ten(
        _load_panel(spark, source_dir), _load_interest_map(spark, source_dir), k
    )


def rolling_leader(
    spark: SparkSession,
    source_dir: str,
    first_month: date = FIRST_MONTH,
    last_month: date = LAST_MONTH,
) -> DataFrame:
    """Return each month's top interest, with a moving average and the previous two leaders."""
    return rankings.rolling_leader(
        _load_panel(spark, source_dir),
        _load_interest_map(spark, source_dir),
        first_month,
        last_month,
    )


def panel_build(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and write a monthly interest panel for members and non-members from clickstream data."""
    tables = [
        read_source(spark, source_dir, table)
        for table in ("web_events", "registrations", "lookups")
    ]
    return TableStore(spark, output_dir).replace(
        "interest_panel_build", audiences.panel_build(*tables)
    )


def _load_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    return migration.with_months(read_source(spark, source_dir, "interest_metrics"))


def _load_interest_map(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "interest_map")
