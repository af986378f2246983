"""Plan transition, churn and retention metrics. Every function takes the output of ``plan_changes``."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.domains.subscriptions.changes import (
    CHURN,
    LIST_PRICES,
    CHANGE_LOG_COLUMNS,
    PAID_PLANS,
    PRO_ANNUAL,
    TRIAL,
    Prices,
    plan_name,
    plan_price,
    starts_in_year,
)
from tallymill.functions.dates import month_start, calendar_months_between
from tallymill.functions.nulls import not_null
from tallymill.functions.numbers import zero_if_null, percent, ratio
from tallymill.operators.lifecycle import (
    compute_monthly_state_counts,
    state_as_of,
    time_to_state,
    time_to_state_histogram,
    add_transitions,
)
from tallymill.operators.shares import share

PERCENT_TYPE = "decimal(9,1)"


def journey(changes: DataFrame, prices: Prices = LIST_PRICES) -> DataFrame:
    """Return each plan change with its step number, plan name, price, next plan and days until the next change."""
    return add_transitions(changes, CHANGE_LOG_COLUMNS).select(
        "customer_id",
        "step",
        "plan_id",
        plan_name(),
        plan_price(prices).alias("price"),
        "start_date",
        F.col("next_state").alias("next_plan_id"),
        F.datediff("next_day", "start_date").alias("days_on_plan"),
    )


def churn_report(changes: DataFrame, year: int) -> DataFrame:
    """Return a single row summarizing customer count, overall churn, post-trial (step 2) churn and annual upgrades."""
    is_churn = F.col("plan_id") == CHURN
    pair_count, total_days = time_to_state(CHANGE_LOG_COLUMNS, TRIAL, PRO_ANNUAL)
    customer_stats = (
        add_transitions(changes, CHANGE_LOG_COLUMNS)
        .groupBy("customer_id")
        .agg(
            F.bool_or(is_churn).alias("churned"),
            F.bool_or(is_churn & (F.col("step") == 2)).alias("after_trial"),
            F.count_if((F.col("plan_id") == PRO_ANNUAL) & starts_in_year(year)).alias(
                "annual_starts"
            ),
            pair_count.alias("pairs"),
            total_days.alias("days"),
        )
    )
    customer_count = F.count("*")
    churn_count = F.count_if("churned")
    post_trial_churn_count = F.count_if("after_trial")
    return customer_stats.agg(
        customer_count.alias("customers"),
        churn_count.alias("churned"),
        percent(churn_count, customer_count, 1)
        .cast(PERCENT_TYPE)
        .alias("churn_percent"),
        post_trial_churn_count.alias("churned_after_trial"),
        percent(post_trial_churn_count, customer_count, 0).alias("after_trial_percent"),
        zero_if_null(F.sum("annual_starts")).alias("annual_starts"),
        ratio(F.sum("days"), F.sum("pairs"), 0).alias("days_to_annual"),
    )


def monthly_starts(changes: DataFrame, year: int) -> DataFrame:
    """Count starts per month and plan, along with each plan's total starts after ``year``."""
    by_month_and_plan = changes.groupBy(
        month_start(F.col("start_date")).alias("month_start"), "plan_id"
    )
    starts_after_year = F.when(F.year("month_start") > year, F.col("starts")).otherwise(
        0
    )
    return by_month_and_plan.agg(F.count("*").alias("starts")).select(
        "month_start",
        F.date_format("month_start", "MMMM").alias("month_name"),
        "plan_id",
        "starts",
        F.sum(starts_after_year)
        .over(Window.partitionBy("plan_id"))
        .alias(f"starts_after_{year}"),
    )


def post_trial_mix(changes: DataFrame) -> DataFrame:
    """Return the distribution of plans at the second step of each customer's journey."""
    return _compute_plan_mix(
        add_transitions(changes, CHANGE_LOG_COLUMNS).filter(F.col("step") == 2)
    )


def plan_snapshot(changes: DataFrame, day: date) -> DataFrame:
    """Return the distribution of customers across plans as of the end of ``day``."""
    return _compute_plan_mix(state_as_of(changes, CHANGE_LOG_COLUMNS, day))


def days_to_annual_buckets(changes: DataFrame, width: int = 30) -> DataFrame:
    """Return a histogram of days from trial start to annual plan start, in buckets such as '1-30'."""
    bucket_end = F.col("bucket_end")
    return time_to_state_histogram(
        changes, CHANGE_LOG_COLUMNS, TRIAL, PRO_ANNUAL, width
    ).select(
        bucket_end,
        F.concat_ws("-", bucket_end - (width - 1), bucket_end).alias("bucket_label"),
        "pairs",
        ratio(F.col("total_days"), F.col("pairs"), 0).alias("mean_days"),
    )


def plan_switches(changes: DataFrame, year: int) -> DataFrame:
    """Count distinct customers per direct plan transition, where the source plan started in ``year``."""
    transitions = add_transitions(changes, CHANGE_LOG_COLUMNS).filter(
        starts_in_year(year) & not_null("next_state")
    )
    by_plan_pair = transitions.groupBy(
        F.col("plan_id").alias("from_plan_id"), F.col("next_state").alias("to_plan_id")
    )
    return by_plan_pair.agg(F.count_distinct("customer_id").alias("customers"))


def monthly_plan_base(changes: DataFrame, year: int) -> DataFrame:
    """Return customer counts per plan at each month end of ``year``, with month-over-month gains and losses."""
    return compute_monthly_state_counts(
        changes, CHANGE_LOG_COLUMNS, date(year, 1, 1), date(year, 12, 1)
    ).select(
        F.last_day("month_start").alias("month_end"),
        "plan_id",
        F.col("holders").alias("customers"),
        "gained",
        "lost",
    )


def cohort_retention(changes: DataFrame, year: int) -> DataFrame:
    """Return the count and percentage of each monthly signup cohort on a paid plan at each month end of ``year``."""
    cohort_month = month_start(
        F.min("start_date").over(Window.partitionBy("customer_id"))
    ).alias("cohort_month")
    with_cohort = changes.withColumn("holding", F.struct("plan_id", cohort_month))
    monthly_counts = compute_monthly_state_counts(
        with_cohort,
        replace(CHANGE_LOG_COLUMNS, state="holding"),
        date(year, 1, 1),
        date(year, 12, 1),
    )
    paying_count = F.sum(
        F.when(F.col("holding.plan_id").isin(*PAID_PLANS), F.col("holders")).otherwise(
            0
        )
    )
    cohort_age = calendar_months_between(
        F.col("holding.cohort_month"), F.col("month_start")
    ).alias("months_since_start")
    return monthly_counts.groupBy("holding.cohort_month", cohort_age).agg(
        F.sum("holders").alias("customers"),
        paying_count.alias("paying"),
        percent(paying_count, F.sum("holders")).alias("paying_percent"),
    )


def _compute_plan_mix(customer_plans: DataFrame) -> DataFrame:
    counts = customer_plans.groupBy("plan_id").agg(F.count("*").alias("customers"))
    return counts.select(
        "plan_id",
        plan_name(),
        "customers",
        share("customers", digits=1).cast(PERCENT_TYPE).alias("share_percent"),
    )
