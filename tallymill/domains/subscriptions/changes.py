"""Plan definitions and the plan change log used by every subscription analysis."""

from collections.abc import Mapping
from datetime import date
from decimal import Decimal
from types import MappingProxyType

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.nulls import not_null
from tallymill.functions.numbers import MONEY
from tallymill.functions.text import decode
from tallymill.operators.lifecycle import LogColumns

# Plan codes used in the ``plan_id`` column.
TRIAL = 0
BASIC_MONTHLY = 1
PRO_MONTHLY = 2
PRO_ANNUAL = 3
CHURN = 4
PAID_PLANS = (BASIC_MONTHLY, PRO_MONTHLY, PRO_ANNUAL)

Prices = Mapping[int, Decimal]

# The name and list price of each plan code. Churn has no price.
PLAN_NAMES = {
    TRIAL: "trial",
    BASIC_MONTHLY: "basic monthly",
    PRO_MONTHLY: "pro monthly",
    PRO_ANNUAL: "pro annual",
    CHURN: "churn",
}
LIST_PRICES: Prices = MappingProxyType(
    {
        TRIAL: Decimal("0.00"),
        BASIC_MONTHLY: Decimal("9.90"),
        PRO_MONTHLY: Decimal("19.90"),
        PRO_ANNUAL: Decimal("199.00"),
    }
)

CHANGE_LOG_COLUMNS = LogColumns(key="customer_id", day="start_date", state="plan_id")


def is_complete() -> Column:
    return not_null("customer_id", "plan_id", "start_date")


def plan_changes(subscriptions: DataFrame) -> DataFrame:
    """Deduplicate the raw log and drop rows with null required fields. Unknown plan codes are kept."""
    return (
        subscriptions.filter(is_complete())
        .select("customer_id", "plan_id", "start_date")
        .distinct()
    )


def plan_name() -> Column:
    return decode(F.col("plan_id"), PLAN_NAMES).alias("plan_name")


def plan_price(prices: Prices) -> Column:
    return decode(F.col("plan_id"), prices).cast(MONEY)


def starts_in_year(year: int) -> Column:
    """Check whether ``start_date`` is in ``year``, using a date range to allow Parquet predicate pushdown."""
    return F.col("start_date").between(date(year, 1, 1), date(year, 12, 31))
