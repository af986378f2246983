"""Streaming aggregations that produce one row per entity.

Spark partially aggregates each batch before the shuffle and keeps one state row per key, so the cost of a
batch scales with the number of keys it updates. The aggregations also work on static DataFrames.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.domains.subscriptions.changes import (
    CHURN,
    CHANGE_LOG_COLUMNS,
    is_complete,
)
from tallymill.domains.web.visits import visit_counts
from tallymill.functions.nulls import not_null
from tallymill.functions.text import is_missing
from tallymill.operators.lifecycle import latest_change
from tallymill.sources.store import TableStore
from tallymill.streaming.runner import process_available_batches
from tallymill.streaming.upserts import UpsertTable


def upsert_aggregation(
    store: TableStore,
    name: str,
    key: str,
    aggregation: DataFrame,
    set_aside: DataFrame | None = None,
) -> DataFrame:
    """Upsert a streaming aggregation's updated rows into a stored table and return that table."""
    table = UpsertTable(store, name, [key], aggregation.schema)
    process_available_batches(store, name, aggregation, table.upsert, set_aside)
    table.compact_if_due()
    return table.read()


def current_plans(subscriptions: DataFrame) -> DataFrame:
    """Return each customer's latest plan change (by date, not arrival order) and first start date."""
    latest = latest_change(CHANGE_LOG_COLUMNS)
    return (
        subscriptions.filter(is_complete())
        .groupBy("customer_id")
        .agg(
            latest["plan_id"].alias("plan_id"),
            latest["start_date"].alias("start_date"),
            F.min("start_date").alias("first_date"),
        )
        .withColumn("has_churned", F.col("plan_id") == CHURN)
    )


def order_status(orders: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each order's pizza count, run count and status, whether the order or its runs arrive first.

    The streams are unioned and aggregated because a stream-stream join would keep every row of both in state.
    """
    is_delivered = is_missing(F.col("cancellation"))
    runner = F.when(is_delivered, F.col("runner_id"))
    run_outcomes = runs.select(
        "order_id", is_delivered.alias("delivered"), runner.alias("runner")
    )
    combined_df = orders.select("order_id", "order_time").unionByName(
        run_outcomes, allowMissingColumns=True
    )
    pizza_count = F.count_if(F.col("delivered").isNull())
    run_count = F.count("delivered")
    status = (
        F.when(pizza_count == 0, "unknown_order")
        .when(run_count == 0, "unassigned")
        .when(F.bool_or("delivered"), "delivered")
        .otherwise("cancelled")
    )
    return (
        combined_df.filter(not_null("order_id"))
        .groupBy("order_id")
        .agg(
            pizza_count.alias("pizzas"),
            run_count.alias("runs"),
            F.min("order_time").alias("order_time"),
            status.alias("order_status"),
            F.min("runner").alias("runner_id"),
        )
    )


def visit_summary(events: DataFrame) -> DataFrame:
    """Return each visit's start time, end time and event counts by type."""
    return visit_counts(events).withColumnsRenamed(
        {"start_time": "visit_start_time", "end_time": "visit_end_time"}
    )
