"""Transactions and balances. Deposits are credits, all other types are debits, and null amounts count as 0."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.dates import month_start
from tallymill.functions.nulls import not_null
from tallymill.functions.numbers import zero_if_null, percent, ratio
from tallymill.functions.text import equals_ignore_case
from tallymill.operators.balances import compute_balance_growth, add_running_balance


def is_valid_transaction() -> Column:
    """Check that a transaction has the customer ID and date needed to assign it to an account and month."""
    return not_null("customer_id", "txn_date")


def signed_amount() -> Column:
    amount = zero_if_null("txn_amount")
    return F.when(equals_ignore_case("txn_type", "deposit"), amount).otherwise(-amount)


def monthly_flows(transactions: DataFrame) -> DataFrame:
    """Aggregate transaction counts (total and by type) and net amount per customer and active month."""
    return (
        transactions.filter(is_valid_transaction())
        .groupBy("customer_id", month_start(F.col("txn_date")).alias("month_start"))
        .agg(
            F.count("*").alias("txn_count"),
            F.sum(signed_amount()).alias("net_amount"),
            F.count_if(equals_ignore_case("txn_type", "deposit")).alias("deposits"),
            F.count_if(equals_ignore_case("txn_type", "purchase")).alias("purchases"),
            F.count_if(equals_ignore_case("txn_type", "withdrawal")).alias(
                "withdrawals"
            ),
        )
    )


def closing_balance(flows: DataFrame) -> DataFrame:
    """Return each customer's net flow and closing balance for every month with transactions."""
    monthly_net = flows.select("customer_id", "month_start", "net_amount")
    return add_running_balance(
        monthly_net, "customer_id", "month_start", "net_amount", "closing_balance"
    )


def active_customers(flows: DataFrame) -> DataFrame:
    """Count customers per month with multiple deposits and exactly one purchase or exactly one withdrawal."""
    is_active = (F.col("deposits") > 1) & (
        (F.col("purchases") == 1) | (F.col("withdrawals") == 1)
    )
    return (
        flows.filter(is_active)
        .groupBy("month_start")
        .agg(F.count("*").alias("customers"))
    )


def balance_growth(
    flows: DataFrame, threshold_percent: Decimal = Decimal(5)
) -> DataFrame:
    """Return a one-row summary of customers whose balance growth from first to last month exceeds the threshold."""
    signed_growth_count = F.count_if(F.col("growth_signed") > threshold_percent)
    absolute_growth_count = F.count_if(F.col("growth_absolute") > threshold_percent)
    return compute_balance_growth(
        flows, "customer_id", "month_start", "net_amount"
    ).agg(
        F.count("*").alias("customers"),
        signed_growth_count.alias("grown_signed"),
        absolute_growth_count.alias("grown_absolute"),
        percent(signed_growth_count, F.count("*")).alias("percent_signed"),
        percent(absolute_growth_count, F.count("*")).alias("percent_absolute"),
    )


def type_totals(transactions: DataFrame) -> DataFrame:
    """Return the count and unsigned amount per transaction type, with means over the customers using that type."""
    per_customer = transactions.groupBy(
        F.lower("txn_type").alias("txn_type"), "customer_id"
    ).agg(
        F.count("*").alias("txn_count"),
        F.sum(zero_if_null("txn_amount")).alias("amount"),
    )

    def mean_per_customer(measure: str) -> Column:
        return ratio(
            F.sum(F.when(not_null("customer_id"), F.col(measure))),
            F.count("customer_id"),
            0,
        )

    return per_customer.groupBy("txn_type").agg(
        F.sum("txn_count").alias("txn_count"),
        F.sum("amount").alias("total_amount"),
        F.count("customer_id").alias("customers"),
        mean_per_customer("txn_count").alias("mean_count"),
        mean_per_customer("amount").alias("mean_total"),
    )
