"""Ledger job entry points. Each reads raw tables from a source directory and returns a DataFrame."""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tallymill.domains.ledger import accounts, nodes, storage
from tallymill.sources.reading import read_source
from tallymill.sources.scratch import materialize
from tallymill.sources.store import TableStore

REPORT_YEAR = 2020
FIRST_MONTH = date(REPORT_YEAR, 1, 1)
LAST_MONTH = date(REPORT_YEAR, 12, 1)


def node_report(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write node counts, customer counts and mean days until reallocation, per region and overall."""
    report = nodes.node_report(
        _load_allocations(spark, source_dir), read_source(spark, source_dir, "lookups")
    )
    return TableStore(spark, output_dir).replace("ledger_node_report", report)


def closing_balance(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each customer's monthly net flow and closing balance."""
    balances = accounts.closing_balance(_load_monthly_flows(spark, source_dir))
    return TableStore(spark, output_dir).replace("ledger_closing_balance", balances)


def reallocation_quantiles(
    spark: SparkSession,
    source_dir: str,
    levels: Sequence[int] = nodes.PERCENTILE_LEVELS,
) -> DataFrame:
    """Compute exact percentiles of the days until reallocation in each region."""
    lookups = read_source(spark, source_dir, "lookups")
    return nodes.reallocation_quantiles(
        _load_allocations(spark, source_dir), lookups, levels
    )


def duration_percent_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the percent rank of each distinct allocation duration within its region."""
    return nodes.duration_percent_rank(
        _load_allocations(spark, source_dir), read_source(spark, source_dir, "lookups")
    )


def node_stays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize, per region, how long customers stay on a node before moving to a different one."""
    return nodes.node_stays(
        _load_allocations(spark, source_dir), read_source(spark, source_dir, "lookups")
    )


def out_of_range_dates(
    spark: SparkSession, source_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Audit allocations for end dates outside the expected year."""
    return nodes.out_of_range_dates(_load_allocations(spark, source_dir), year)


def type_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the count and amount for each transaction type, as totals and per-customer means."""
    return accounts.type_totals(read_source(spark, source_dir, "customer_transactions"))


def active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count customers per month with multiple deposits and a single purchase or withdrawal."""
    return accounts.active_customers(_load_monthly_flows(spark, source_dir))


def balance_growth(
    spark: SparkSession, source_dir: str, threshold_percent: Decimal = Decimal(5)
) -> DataFrame:
    """Compute the percentage of customers whose closing balance grew by more than the threshold."""
    return accounts.balance_growth(
        _load_monthly_flows(spark, source_dir), threshold_percent
    )


def storage_by_node(
    spark: SparkSession,
    source_dir: str,
    first_month: date = FIRST_MONTH,
    last_month: date = LAST_MONTH,
) -> DataFrame:
    """Compute storage demand per node at each month end in the period."""
    return storage.storage_by_node(
        _load_monthly_flows(spark, source_dir),
        _load_allocations(spark, source_dir),
        first_month,
        last_month,
    )


def storage_by_policy(
    spark: SparkSession,
    source_dir: str,
    first_month: date = FIRST_MONTH,
    last_month: date = LAST_MONTH,
) -> DataFrame:
    """Compare monthly storage demand under provisioning policies based on closing, mean and peak balances."""
    return storage.storage_by_policy(
        read_source(spark, source_dir, "customer_transactions"), first_month, last_month
    )


def storage_forecast(
    spark: SparkSession, source_dir: str, horizon: int = 3, as_of: date | None = None
) -> DataFrame:
    """Forecast monthly storage demand per region, with lower and upper bounds for capacity planning."""
    flows = materialize(_load_monthly_flows(spark, source_dir))
    return storage.storage_forecast(
        flows, _load_allocations(spark, source_dir), horizon, as_of
    )


def _load_allocations(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "customer_nodes")


def _load_monthly_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    return accounts.monthly_flows(
        read_source(spark, source_dir, "customer_transactions")
    )
