"""Migrate the panel to a date-typed month column and drop rows with a null interest ID."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.dates import parse_month
from tallymill.functions.nulls import not_null
from tallymill.sources.store import TableStore

OLD_TABLE = "interest_working_copy"
NEW_TABLE = "interest_clean_metrics"
RECORDS_TABLE = "interest_monthly_records"


def with_months(metrics: DataFrame) -> DataFrame:
    """Recompute ``month_year`` from ``_year`` and ``_month`` as the first day of the month, or null if unparseable."""
    return metrics.withColumn(
        "month_year", parse_month(F.col("_year"), F.col("_month"))
    )


def monthly_records(panel: DataFrame) -> DataFrame:
    """Count rows per month, including rows with a null month."""
    return panel.groupBy("month_year").agg(F.count("*").alias("records"))


def identified(panel: DataFrame) -> DataFrame:
    """Filter to rows with a non-null interest ID. Rows with a null month are retained."""
    return panel.filter(not_null("interest_id"))


def migrate(store: TableStore, metrics: DataFrame) -> DataFrame:
    """Copy the panel, record its monthly row counts, and write it with parsed months and no null interest IDs.

    The new table is written alongside the old one, and each is only replaced while the other is complete.
    A rerun therefore finishes any interrupted migration from the working copy before copying the panel
    again. ``read_current_metrics`` reads whichever table is complete.
    """
    if store.is_complete(OLD_TABLE) and not store.is_complete(NEW_TABLE):
        _write_migrated_table(store, store.read(OLD_TABLE))
    return _write_migrated_table(store, store.replace(OLD_TABLE, metrics))


def read_current_metrics(store: TableStore) -> DataFrame:
    """Read the migrated panel if the migration has completed, otherwise the unmigrated working copy."""
    return store.read(NEW_TABLE if store.is_complete(NEW_TABLE) else OLD_TABLE)


def _write_migrated_table(store: TableStore, working_copy: DataFrame) -> DataFrame:
    panel = with_months(working_copy)
    store.replace(RECORDS_TABLE, monthly_records(panel))
    return store.replace(NEW_TABLE, identified(panel))
