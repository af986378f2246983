"""Parse manually entered orders and runs into typed tables. Malformed values never fail a job or drop a row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.dates import parse_timestamp
from tallymill.functions.text import (
    is_missing,
    split_comma_list,
    normalize_missing,
    parse_quantity,
)
from tallymill.operators.lists import explode_lists
from tallymill.operators.skew import number_rows

# The unit spellings that runners use for kilometres and for minutes.
DISTANCE_UNITS = ("km",)
DURATION_UNITS = ("mins", "minute", "minutes")

LOWEST_RATING, HIGHEST_RATING = 1, 5


def clean_lines(orders: DataFrame) -> DataFrame:
    """Return order lines with missing exclusions and extras normalized to empty strings."""
    modifier_cols = [
        normalize_missing(F.col(name), "").alias(name)
        for name in ("exclusions", "extras")
    ]
    return orders.select(
        "order_id", "customer_id", "pizza_id", *modifier_cols, "order_time"
    )


def numbered_lines(orders: DataFrame) -> DataFrame:
    """Apply ``clean_lines`` and add a ``line_no`` that uniquely identifies each pizza within its order."""
    lines = clean_lines(orders)
    numbered = number_rows(lines, "order_id", "line_no")
    return numbered.select(
        "order_id", F.col("line_no").cast("int"), *lines.drop("order_id").columns
    )


def modifier_rows(lines: DataFrame) -> DataFrame:
    """Explode each line's exclusions and extras into rows, aligned by their original list position."""
    modifier_arrays = {
        "exclusion": split_comma_list(F.col("exclusions")),
        "extra": split_comma_list(F.col("extras")),
    }
    return explode_lists(lines, modifier_arrays, "list_position").select(
        "order_id",
        "customer_id",
        "pizza_id",
        "list_position",
        *modifier_arrays,
        "order_time",
    )


def clean_runs(raw_runs: DataFrame) -> DataFrame:
    """Return runs with typed measures, flagged ``unreadable`` if a non-missing value failed to parse."""
    return parse_runs(raw_runs).drop("raw")


def parse_runs(raw_runs: DataFrame) -> DataFrame:
    """Parse runs, keeping the ``raw`` row on failure so that the clean and error tables share a single parse."""
    measures = _parse_measures()
    parsed = raw_runs.select(
        "order_id",
        "runner_id",
        *[expr.alias(name) for name, expr in measures.items()],
        normalize_missing(F.col("cancellation")).alias("cancellation"),
        F.struct("*").alias("raw"),
    )
    has_parse_error = F.greatest(
        *[F.col(name).isNull() & ~is_missing(F.col("raw")[name]) for name in measures]
    )
    return parsed.withColumn("unreadable", has_parse_error).withColumn(
        "raw", F.when(F.col("unreadable"), F.col("raw"))
    )


def is_delivered() -> Column:
    """Return a predicate that matches successful deliveries in the output of ``clean_runs``."""
    return F.col("cancellation").isNull()


def unreadable_runs(raw_runs: DataFrame) -> DataFrame:
    """Return the raw rows that ``clean_runs`` flags as ``unreadable``, for manual correction."""
    return parse_runs(raw_runs).filter("unreadable").select("raw.*")


def rated_runs(raw_runs: DataFrame) -> DataFrame:
    """Filter to delivered runs with an in-range rating, drop exact duplicates and parse the measures."""
    valid_runs = raw_runs.filter(
        F.col("rating").between(LOWEST_RATING, HIGHEST_RATING)
        & is_missing(F.col("cancellation"))
    )
    return valid_runs.distinct().withColumns(_parse_measures()).drop("cancellation")


def _parse_measures() -> dict[str, Column]:
    return {
        "pickup_time": parse_timestamp(F.col("pickup_time")),
        "distance": parse_quantity(F.col("distance"), DISTANCE_UNITS, decimals=2).cast(
            "decimal(9,2)"
        ),
        "duration": parse_quantity(F.col("duration"), DURATION_UNITS).cast("int"),
    }
