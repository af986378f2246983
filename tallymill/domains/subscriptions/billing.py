"""Subscription billing periods and payment schedules. Every function takes the output of ``plan_changes``."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.domains.subscriptions.changes import (
    BASIC_MONTHLY,
    CHURN,
    LIST_PRICES,
    CHANGE_LOG_COLUMNS,
    PAID_PLANS,
    PRO_ANNUAL,
    PRO_MONTHLY,
    Prices,
    plan_name,
    plan_price,
    starts_in_year,
)
from tallymill.functions.dates import calendar_months_between
from tallymill.functions.numbers import MONEY, ceil_to_multiple
from tallymill.operators.lifecycle import add_period_end_dates, add_transitions


def billing_periods(
    changes: DataFrame, year: int, prices: Prices = LIST_PRICES
) -> DataFrame:
    """Return the billing periods of paid plans started in ``year``.

    ``cutoff_date`` is the start of the next paid plan; ``churn_aware_cutoff`` also ends the period at churn.
    Both default to the end of the year.
    """
    is_paid = F.col("plan_id").isin(*PAID_PLANS)
    periods = add_period_end_dates(
        changes.filter(starts_in_year(year)),
        CHANGE_LOG_COLUMNS,
        date(year, 12, 31),
        cutoff_date=is_paid,
        churn_aware_cutoff=is_paid | (F.col("plan_id") == CHURN),
    )
    return periods.filter(is_paid).select(
        "customer_id",
        "plan_id",
        plan_name(),
        "start_date",
        "cutoff_date",
        "churn_aware_cutoff",
        plan_price(prices).alias("amount"),
    )


def payment_schedule(
    changes: DataFrame, year: int, prices: Prices = LIST_PRICES
) -> DataFrame:
    """Return all payments due in ``year``, numbered in date order for each customer.

    Payments are due on the plan's anchor date and then monthly or annually until the next plan change. Due
    dates are generated only for ``year``, so each change yields at most twelve rows regardless of its age.
    """
    january_offset = calendar_months_between(F.col("anchor"), F.lit(date(year, 1, 1)))
    is_annual = F.col("plan_id") == PRO_ANNUAL
    min_offset = F.greatest(january_offset, F.lit(0))
    first_offset = F.when(is_annual, ceil_to_multiple(min_offset, 12)).otherwise(
        min_offset
    )
    last_offset = january_offset + 11
    month_offsets = F.when(
        first_offset <= last_offset,
        F.sequence(first_offset, last_offset, F.when(is_annual, 12).otherwise(1)),
    )

    payments = (
        _build_billing_terms(changes.filter(F.col("start_date") <= date(year, 12, 31)))
        .withColumn("months_on", F.explode(month_offsets))
        .withColumn("payment_date", F.add_months("anchor", F.col("months_on")))
        .filter(
            F.col("next_day").isNull() | (F.col("payment_date") < F.col("next_day"))
        )
    )
    credit = F.when(
        F.col("credited") & (F.col("months_on") == 0), F.lit(prices[BASIC_MONTHLY])
    ).otherwise(0)
    return payments.select(
        "customer_id",
        "plan_id",
        "payment_date",
        (plan_price(prices) - credit).cast(MONEY).alias("amount"),
        F.row_number()
        .over(Window.partitionBy("customer_id").orderBy("payment_date"))
        .alias("payment_order"),
    )


def _build_billing_terms(changes: DataFrame) -> DataFrame:
    """Return changes to paid plans, with the billing ``anchor`` date and a ``credited`` flag for the first payment.

    An upgrade from pro monthly to annual is deferred to the end of the current billing cycle. An upgrade from
    basic to pro starts immediately and is credited the basic fee, unless it falls on a billing cycle boundary.
    """
    start = F.col("start_date")
    previous_start = F.col("previous_day")
    month_offset = calendar_months_between(previous_start, start)
    renewal_date = F.add_months(previous_start, month_offset)
    paid_until = F.when(renewal_date >= start, renewal_date).otherwise(
        F.add_months(previous_start, month_offset + 1)
    )

    is_deferred = (F.col("previous_state") == PRO_MONTHLY) & (
        F.col("plan_id") == PRO_ANNUAL
    )
    is_upgrade = (F.col("previous_state") == BASIC_MONTHLY) & F.col("plan_id").isin(
        PRO_MONTHLY, PRO_ANNUAL
    )
    terms = {
        "anchor": F.when(is_deferred, paid_until).otherwise(start),
        "credited": is_upgrade & (paid_until > start),
    }
    return (
        add_transitions(changes, CHANGE_LOG_COLUMNS)
        .filter(F.col("plan_id").isin(*PAID_PLANS))
        .withColumns(terms)
    )
