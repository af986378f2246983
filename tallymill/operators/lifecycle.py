"""Operators for state change logs, where each row is valid until the same entity's next row.

An entity's changes are ordered by day, then by state. The operators expect a deduplicated log with
no nulls. An entity then has at most one row per day and state, which bounds the size of every window
and array here, regardless of how many raw rows the entity had.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.dates import month_start
from tallymill.functions.nulls import not_null
from tallymill.functions.numbers import (
    ceil_to_multiple,
    floor_to_multiple,
    zero_if_null,
)
from tallymill.operators.balances import forward_fill_months


@dataclass(frozen=True)
class LogColumns:
    """The names of a log's entity, date and state columns."""

    key: str
    day: str
    state: str


def add_transitions(log_df: DataFrame, cols: LogColumns) -> DataFrame:
    """Add each change's ``step`` number, and the state and day of the previous and next changes."""
    entity_window = Window.partitionBy(cols.key).orderBy(cols.day, cols.state)
    return log_df.withColumns(
        {
            "step": F.row_number().over(entity_window),
            "previous_state": F.lag(cols.state).over(entity_window),
            "previous_day": F.lag(cols.day).over(entity_window),
            "next_state": F.lead(cols.state).over(entity_window),
            "next_day": F.lead(cols.day).over(entity_window),
        }
    )


def latest_change(cols: LogColumns) -> Column:
    """Return an aggregate expression for the day and state of the group's latest change, as a struct."""
    return F.max(F.struct(cols.day, cols.state))


def state_as_of(log_df: DataFrame, cols: LogColumns, as_of_date: date) -> DataFrame:
    """Return each entity's latest change on or before ``as_of_date``."""
    history_df = log_df.filter(F.col(cols.day) <= as_of_date)
    return (
        history_df.groupBy(cols.key)
        .agg(latest_change(cols).alias("_last"))
        .select(cols.key, "_last.*")
    )


def add_period_end_dates(
    log_df: DataFrame, cols: LogColumns, default_end: date, **end_conditions: Column
) -> DataFrame:
    """Add an end date per keyword: the day of the next change matching its condition, or else ``default_end``."""
    # A preceding frame in descending order takes one pass; a following frame would be rescanned for every row.
    descending_window = Window.partitionBy(cols.key).orderBy(
        F.desc(cols.day), F.desc(cols.state)
    )
    later_changes_window = descending_window.rowsBetween(Window.unboundedPreceding, -1)
    return log_df.withColumns(
        {
            name: F.coalesce(
                F.min(F.when(condition, F.col(cols.day))).over(later_changes_window),
                F.lit(default_end),
            )
            for name, condition in end_conditions.items()
        }
    )


def time_to_state(cols: LogColumns, source: int, target: int) -> tuple[Column, Column]:
    """Return per-entity aggregates: the number of (source, target) change pairs and their total duration in days.

    Both are derived from counts and sums, which avoids a self-join.
    """
    source_day = _day_number(cols, source)
    target_day = _day_number(cols, target)
    pair_count = F.count(source_day) * F.count(target_day)
    return pair_count, F.count(source_day) * F.sum(target_day) - F.count(
        target_day
    ) * F.sum(source_day)


def time_to_state_histogram(
    log_df: DataFrame, cols: LogColumns, source: int, target: int, width: int
) -> DataFrame:
    """Count (source, target) change pairs by duration, in buckets of ``width`` days that end at ``bucket_end``.

    Returns ``pairs`` and ``total_days`` for each bucket. Each source change is joined to targets grouped into
    calendar blocks of ``width`` days. A block spans at most two buckets, and its prefix sums give the split directly.
    """
    day = F.col("day")
    block = F.col("block")
    source_day = F.col("source")
    changes_df = log_df.filter(F.col(cols.state).isin(source, target))
    days_df = (
        changes_df.select(cols.key, cols.state, F.unix_date(cols.day).alias("day"))
        .distinct()
        .repartition(cols.key)
    )
    sources_df = (
        days_df.filter(F.col(cols.state) == source)
        .groupBy(cols.key)
        .agg(F.collect_list(day).alias("sources"))
    )

    block_window = Window.partitionBy(cols.key, "block").orderBy(day)
    prefix_sums = F.struct(
        F.count(day).over(block_window).alias("pairs"),
        F.sum(day).over(block_window).alias("days"),
    )
    forward_filled_sums = F.array_repeat(
        prefix_sums, F.coalesce(F.lead(day).over(block_window) - day, F.lit(1))
    )
    blocks_df = (
        days_df.filter(F.col(cols.state) == target)
        .withColumn("block", floor_to_multiple(day, width))
        .withColumn("sums", forward_filled_sums)
        .groupBy(cols.key, "block")
        .agg(
            F.min(day).alias("first"),
            F.sort_array(F.flatten(F.collect_list("sums"))).alias("sums"),
        )
    )
    joined_df = blocks_df.join(sources_df, cols.key).withColumn(
        "source", F.explode("sources")
    )

    lower_end = ceil_to_multiple(block - source_day, width)
    last_index = F.size("sums") - 1
    prefix = F.get("sums", F.least(source_day + lower_end - F.col("first"), last_index))
    total = F.get("sums", last_index)

    def build_bucket(end: Column, pairs: Column, target_sum: Column) -> Column:
        return F.struct(
            end.alias("bucket_end"),
            pairs.alias("pairs"),
            (target_sum - pairs * source_day).alias("days"),
        )

    lower = build_bucket(
        lower_end, zero_if_null(prefix.pairs), zero_if_null(prefix.days)
    )
    upper = build_bucket(
        lower_end + width,
        total.pairs - zero_if_null(prefix.pairs),
        total.days - zero_if_null(prefix.days),
    )
    buckets_df = joined_df.select(F.inline(F.array(lower, upper))).filter(
        F.col("pairs") > 0
    )
    return buckets_df.groupBy("bucket_end").agg(
        F.sum("pairs").alias("pairs"), F.sum("days").alias("total_days")
    )


def compute_monthly_state_counts(
    log_df: DataFrame, cols: LogColumns, first_month: date, last_month: date
) -> DataFrame:
    """Count entities per ``month_start`` and state: ``holders`` at month end, and those ``gained`` and ``lost``.

    Only state transitions are counted, and ``holders`` is their running sum, so an entity needs no rows for
    months in which its state is unchanged. All earlier history is collapsed into one opening month.
    """
    month = F.greatest(
        month_start(F.col(cols.day)), F.add_months(F.lit(first_month), -1)
    )
    month_end_df = (
        log_df.filter(F.col(cols.day) <= F.last_day(F.lit(last_month)))
        .groupBy(cols.key, month.alias("moved_in"))
        .agg(latest_change(cols)[cols.state].alias("entered"))
        .withColumn(
            "left",
            F.lag("entered").over(Window.partitionBy(cols.key).orderBy("moved_in")),
        )
    )
    flows_df = (
        month_end_df.filter(~F.col("entered").eqNullSafe(F.col("left")))
        .unpivot("moved_in", ["entered", "left"], "move", cols.state)
        .filter(not_null(cols.state))
        .groupBy(cols.state, "moved_in")
        .agg(
            F.count_if(F.col("move") == "entered").alias("gained"),
            F.count_if(F.col("move") == "left").alias("lost"),
        )
    )
    balance = F.sum(F.col("gained") - F.col("lost")).over(
        Window.partitionBy(cols.state).orderBy("moved_in")
    )
    filled_df = forward_fill_months(
        flows_df.withColumn("holders", balance),
        cols.state,
        "moved_in",
        last_month,
        "month_start",
    )
    has_flows = F.col("month_start") == F.col("moved_in")
    return filled_df.filter(
        (F.col("month_start") >= first_month) & (has_flows | (F.col("holders") > 0))
    ).select(
        "month_start",
        cols.state,
        "holders",
        *[
            F.when(has_flows, F.col(flow)).otherwise(0).alias(flow)
            for flow in ("gained", "lost")
        ],
    )


def _day_number(cols: LogColumns, state: int) -> Column:
    return F.when(F.col(cols.state) == state, F.unix_date(cols.day))
