"""Incrementally load deliveries of new and corrected weeks into the weekly history table."""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.domains.weekly.cleaning import with_parsed_dates
from tallymill.functions.dates import parse_day_first
from tallymill.functions.nulls import not_null
from tallymill.sources.store import TableStore

HISTORY_TABLE = "weekly_history"


def get_quarantine_table_name(delivery_name: str) -> str:
    """Return the name of the quarantine table for a delivery's rows with invalid dates."""
    if not re.fullmatch(r"[\w-]+", delivery_name):
        raise ValueError(
            f"A delivery name takes letters, digits, '_' and '-' only, not {delivery_name!r}."
        )
    return f"weekly_undated_{delivery_name}"


def load_delivery(
    store: TableStore, delivery: DataFrame, delivery_name: str
) -> DataFrame:
    """Load raw weekly rows into the history table and return the full table.

    The table is partitioned by date. Partitions present in the delivery are overwritten and no others are
    read or written, so the load is idempotent: retries and accidental reruns do not create duplicates.
    """
    store.replace(
        get_quarantine_table_name(delivery_name),
        delivery.filter(parse_day_first(F.col("week_date")).isNull()),
    )
    return store.replace_partitions(
        HISTORY_TABLE,
        with_parsed_dates(delivery).filter(not_null("week_date")),
        "week_date",
    )


def compute_weekly_totals(history: DataFrame) -> DataFrame:
    """Aggregate record counts, transactions and sales by date for reconciliation with the source."""
    return history.groupBy("week_date").agg(
        F.count("*").alias("records"),
        F.sum("transactions").alias("total_transactions"),
        F.sum("sales").alias("total_sales"),
    )
