"""Streaming jobs. Each ingests the files added since its last run and returns its output table.

To refresh a table, rerun its job with the same ``output_dir``; it resumes from the checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from tallymill.domains.subscriptions.changes import is_complete
from tallymill.functions.nulls import not_null
from tallymill.sources.reading import read_source
from tallymill.sources.store import TableStore
from tallymill.streaming import entities, restatements
from tallymill.streaming.arrivals import read_stream
from tallymill.streaming.resends import deduplicate_stream

FILES_PER_BATCH = 1_000


def visit_summary(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update the visit summary table, handling late and duplicate events."""
    store = TableStore(spark, output_dir)
    events = read_stream(store, source_dir, "web_events", files_per_batch)
    deduped_df = deduplicate_stream(
        store, "stream_visit_events", events, "event_time", not_null("visit_id")
    )
    return entities.upsert_aggregation(
        store, "stream_visit_summary", "visit_id", entities.visit_summary(deduped_df)
    )


def product_funnel(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update the product funnel, reclassifying cart adds as purchased when their visit converts."""
    store = TableStore(spark, output_dir)
    events = read_stream(store, source_dir, "web_events", files_per_batch)
    lookups = read_source(spark, source_dir, "lookups")
    return restatements.upsert_funnel(store, "stream_product_funnel", events, lookups)


def order_status(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update each order's delivery status from the order and run streams."""
    store = TableStore(spark, output_dir)
    orders = read_stream(store, source_dir, "customer_orders", files_per_batch)
    runs = read_stream(store, source_dir, "runner_orders", files_per_batch)
    status = entities.order_status(orders, runs)
    return entities.upsert_aggregation(store, "stream_order_status", "order_id", status)


def account_balances(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update monthly closing balances, restating later months after a backdated transaction."""
    store = TableStore(spark, output_dir)
    transactions = read_stream(
        store, source_dir, "customer_transactions", files_per_batch
    )
    return restatements.upsert_balances(store, "stream_account_balances", transactions)


def current_plans(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update each subscriber's current plan from the stream of plan changes."""
    store = TableStore(spark, output_dir)
    changes = read_stream(store, source_dir, "subscriptions", files_per_batch)
    plans = entities.current_plans(changes)
    incomplete_df = changes.filter(~is_complete())
    return entities.upsert_aggregation(
        store, "stream_current_plans", "customer_id", plans, set_aside=incomplete_df
    )
