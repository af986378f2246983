"""Build the cleaned weekly sales table used by all weekly analyses."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.dates import parse_day_first
from tallymill.functions.numbers import ratio
from tallymill.functions.text import decode
from tallymill.operators.columns import evaluate_once
from tallymill.operators.periods import with_calendar
from tallymill.sources.store import TableStore

logger = logging.getLogger(__name__)

UNKNOWN = "unknown"

# Customer segment codes. The letter encodes the demographic and the digit encodes the age band.
SEGMENTS = ("C1", "C2", "C3", "C4", "F1", "F2", "F3")
DEMOGRAPHICS = {"C": "Couples", "F": "Families"}
AGE_BANDS = {"1": "Young Adults", "2": "Middle Aged", "3": "Retirees", "4": "Retirees"}


def with_parsed_dates(weekly_sales: DataFrame) -> DataFrame:
    """Parse ``week_date`` from a day-first string to a date. Invalid values become null."""
    return evaluate_once(
        weekly_sales.withColumn("week_date", parse_day_first(F.col("week_date"))),
        "week_date",
    )


def with_segments(weekly_sales: DataFrame) -> DataFrame:
    """Normalize ``segment`` and derive ``age_band`` and ``demographic`` from it."""
    segment = F.upper("segment")
    return weekly_sales.withColumns(
        {
            "segment": F.when(segment.isin(*SEGMENTS), segment).when(
                segment == "NULL", UNKNOWN
            ),
            "age_band": decode(F.substring("segment", -1, 1), AGE_BANDS, UNKNOWN),
            "demographic": decode(
                F.upper(F.substring("segment", 1, 1)), DEMOGRAPHICS, UNKNOWN
            ),
        }
    )


def clean(weekly_sales: DataFrame) -> DataFrame:
    """Parse dates, decode segments, and add calendar columns and average sales per transaction."""
    return with_calendar(
        with_segments(with_parsed_dates(weekly_sales)), "week_date"
    ).select(
        "week_date",
        "week_number",
        "month_number",
        "calendar_year",
        "region",
        "platform",
        "segment",
        "age_band",
        "demographic",
        "customer_type",
        "transactions",
        "sales",
        ratio(F.col("sales"), F.col("transactions")).alias("avg_transaction"),
    )


def date_check(sales: DataFrame) -> DataFrame:
    """Return one row with the cleaned table's record count and the number of records without a valid date."""
    has_invalid_date = F.col("calendar_year").isNull()
    return sales.agg(
        F.count("*").alias("records"),
        F.count_if(has_invalid_date).alias("unreadable_dates"),
    )


def write_clean_sales(store: TableStore, weekly_sales: DataFrame) -> DataFrame:
    """Write the cleaned table, partitioned by year, and a data quality table with the invalid date count."""
    sales = store.replace(
        "weekly_clean", clean(weekly_sales), partition_by=["calendar_year"]
    )
    record_count, invalid_date_count = store.replace(
        "weekly_date_check", date_check(sales)
    ).first()
    logger.info(
        "%d of %d weekly rows have an unreadable date", invalid_date_count, record_count
    )
    return sales
