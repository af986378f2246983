"""Customer allocations to storage nodes and their durations."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.nulls import not_null
from tallymill.functions.numbers import mean, zero_if_null, ratio
from tallymill.operators.broadcast import broadcast_if_small
from tallymill.operators.lifecycle import LogColumns, add_transitions
from tallymill.operators.quantiles import compute_quantiles, compute_value_ranks
from tallymill.sources.lookups import entries

# Sentinel end date for allocations that are still open.
OPEN_END_DATE = date(9999, 12, 31)

PERCENTILE_LEVELS = (50, 80, 95)


def node_report(allocations: DataFrame, lookups: DataFrame) -> DataFrame:
    """Report allocations, distinct nodes and customers, and mean duration per known region, plus a grand total.

    Both distinct counts run on inputs pre-aggregated by node or customer, so Spark does not have to
    expand every allocation row for each distinct count and rollup level.
    """
    per_node = allocations.groupBy("region_id", "node_id").agg(
        F.count("node_id").alias("allocations"),
        F.sum(_allocation_days()).alias("days"),
        F.count(_allocation_days()).alias("closed"),
    )
    per_customer = allocations.select("region_id", "customer_id").distinct()
    # A rollup of empty input has no grand total row. A null placeholder guarantees one without affecting the counts.
    placeholder_row = allocations.sparkSession.range(1, numPartitions=1).select(
        F.lit(None).alias("region_id")
    )
    region_rollup = (
        per_node.unionByName(per_customer, allowMissingColumns=True)
        .unionByName(placeholder_row, allowMissingColumns=True)
        .rollup("region_id")
        .agg(
            zero_if_null(F.sum("allocations")).alias("allocations"),
            F.count_distinct("node_id").alias("nodes"),
            F.count_distinct("customer_id").alias("customers"),
            ratio(F.sum("days"), F.sum("closed"), 0).alias("mean_days"),
            (F.grouping("region_id") == 1).alias("is_total"),
        )
    )
    enriched = region_rollup.join(
        broadcast_if_small(_get_regions(lookups)), "region_id", "left"
    )
    report = enriched.filter(F.col("is_total") | not_null("region_name"))
    return report.select(
        "region_id", "region_name", "allocations", "nodes", "customers", "mean_days"
    )


def reallocation_quantiles(
    allocations: DataFrame,
    lookups: DataFrame,
    levels: Sequence[int] = PERCENTILE_LEVELS,
) -> DataFrame:
    """Compute exact percentiles of closed allocation durations, in days, per known region."""
    quantiles = compute_quantiles(
        allocations.withColumn("days", _allocation_days()),
        "days",
        levels,
        ["region_id"],
    )
    return (
        broadcast_if_small(_get_regions(lookups))
        .join(quantiles, "region_id")
        .withColumnRenamed("total", "intervals")
    )


def duration_percent_rank(allocations: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return the frequency and percent rank of each distinct allocation duration, in days, per known region."""
    ranks = compute_value_ranks(
        allocations.withColumn("days", _allocation_days()), "days", ["region_id"]
    )
    return ranks.join(broadcast_if_small(_get_regions(lookups)), "region_id").select(
        "region_id",
        "region_name",
        "days",
        F.col("frequency").alias("intervals"),
        zero_if_null(F.try_divide("below", F.col("total") - 1)).alias("percent_rank"),
    )


def node_stays(allocations: DataFrame, lookups: DataFrame) -> DataFrame:
    """Summarize, per known region, how long customers stay on a node before moving to a different one.

    Consecutive allocations to the same node are merged, so a stay can span several allocations.
    Allocations are deduplicated to one row per customer and start date, keeping the lowest region and
    node IDs. Each customer's last stay is still open and is excluded.
    """
    log_columns = LogColumns(key="customer_id", day="start_date", state="node")
    allocation_starts = (
        allocations.filter(
            not_null("customer_id", "region_id", "node_id", "start_date")
        )
        .groupBy("customer_id", "start_date")
        .agg(F.min(F.struct("region_id", "node_id")).alias("node"))
    )
    node_changes = (
        add_transitions(allocation_starts, log_columns)
        .filter(~F.col("node").eqNullSafe(F.col("previous_state")))
        .select(allocation_starts.columns)
    )
    stay_days = F.datediff("next_day", "start_date")
    stay_stats = (
        add_transitions(node_changes, log_columns)
        .filter(not_null("next_day"))
        .groupBy("node.region_id")
        .agg(
            F.count("*").alias("stays"),
            mean(stay_days).alias("mean_days"),
            F.max(stay_days).alias("longest_days"),
        )
    )
    return broadcast_if_small(_get_regions(lookups)).join(stay_stats, "region_id")


def out_of_range_dates(allocations: DataFrame, year: int) -> DataFrame:
    """Return allocations that end outside ``year``, flagging those that are still open."""
    end_date = F.col("end_date")
    out_of_range = allocations.filter(
        (end_date < date(year, 1, 1)) | (end_date > date(year, 12, 31))
    )
    return out_of_range.withColumn("still_open", end_date == OPEN_END_DATE)


def _get_regions(lookups: DataFrame) -> DataFrame:
    return entries(lookups, "Region", region_id="id", region_name="title")


def _allocation_days() -> Column:
    """Return an allocation's duration in days, or null if it is still open or either date is missing."""
    return F.when(
        F.col("end_date") != OPEN_END_DATE, F.datediff("end_date", "start_date")
    )
