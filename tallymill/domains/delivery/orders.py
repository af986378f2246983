"""Order metrics by menu item, customer and time."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.domains.delivery.cleaning import is_delivered
from tallymill.domains.delivery.menu import pizzas
from tallymill.functions.dates import day_name
from tallymill.functions.nulls import not_null
from tallymill.functions.numbers import WIDE_INTEGER, zero_if_null, ratio
from tallymill.functions.text import equals_ignore_case
from tallymill.operators.broadcast import broadcast_if_small
from tallymill.operators.colocation import colocated_join
from tallymill.operators.skew import find_hot_keys, salted_join


def get_delivered_orders(runs: DataFrame) -> DataFrame:
    """Return one row per delivered order, so that orders with several runs do not duplicate lines in a join."""
    delivered_runs = runs.filter(is_delivered() & not_null("order_id"))
    return (
        delivered_runs.select("order_id")
        .distinct()
        .withColumn("delivered", F.lit(True))
    )


def with_delivered_flag(
    lines: DataFrame, runs: DataFrame, *columns: Column | str
) -> DataFrame:
    """Select ``order_id`` and ``columns``, and add a ``delivered`` flag: true for delivered orders, otherwise null."""

    def join(lines: DataFrame, runs: DataFrame) -> DataFrame:
        return salted_join(
            lines.select("order_id", *columns),
            get_delivered_orders(runs),
            ["order_id"],
            "left",
        )

    return colocated_join(lines, runs, join)


def summarize_orders(lines: DataFrame) -> DataFrame:
    """Aggregate to one row per order. Lines may conflict, so use the minimum customer id and earliest order time."""
    return (
        lines.filter(not_null("order_id"))
        .groupBy("order_id")
        .agg(
            F.count("*").alias("lines"),
            F.count("pizza_id").alias("pizzas"),
            F.min("customer_id").alias("customer_id"),
            F.min("order_time").alias("order_time"),
        )
    )


def order_overview(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Return one row with pizza and order counts, the largest delivered order and the range of run durations."""
    lines_and_runs = lines.select(
        "order_id", "pizza_id", F.col("order_id").alias("ordered")
    ).unionByName(
        runs.select("order_id", "duration", is_delivered().alias("delivered")),
        allowMissingColumns=True,
    )
    per_order = lines_and_runs.groupBy("order_id").agg(
        F.count("ordered").alias("lines"),
        F.count("pizza_id").alias("pizzas"),
        F.bool_or("delivered").alias("delivered"),
        F.min("duration").alias("shortest"),
        F.max("duration").alias("longest"),
    )
    is_eligible = F.col("delivered") & not_null("order_id") & (F.col("pizzas") > 0)
    largest_order = F.min(
        F.when(is_eligible, F.struct(-F.col("pizzas"), "order_id", "pizzas"))
    )
    return per_order.agg(
        zero_if_null(F.sum("lines")).alias("pizzas"),
        F.count_if(F.col("lines") > 0).alias("order_count"),
        largest_order["order_id"].alias("largest_order_id"),
        largest_order["pizzas"].alias("largest_order_pizzas"),
        (F.max("longest") - F.min("shortest")).alias("duration_range"),
    )


def items_by_type(lines: DataFrame, runs: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return each menu item's ordered and delivered counts and its popularity rank."""
    flagged_lines = with_delivered_flag(lines, runs, "pizza_id")
    counts = flagged_lines.groupBy("pizza_id").agg(
        F.count("*").alias("ordered"), F.count("delivered").alias("delivered")
    )
    popularity_rank = F.row_number().over(Window.orderBy(F.desc("ordered"), "pizza_id"))
    return counts.join(broadcast_if_small(pizzas(lookups)), "pizza_id").select(
        "pizza_id",
        "pizza_name",
        "ordered",
        "delivered",
        popularity_rank.alias("popularity"),
    )


def customer_mix(
    lines: DataFrame, runs: DataFrame, lookups: DataFrame, featured: Sequence[str]
) -> DataFrame:
    """Return per-customer counts of each ``featured`` pizza, other pizzas, and delivered lines by modifier usage."""
    modifier_type_count = (F.col("exclusions") != "").cast("int") + (
        F.col("extras") != ""
    ).cast("int")
    valid_lines = lines.filter(not_null("customer_id"))
    flagged_lines = with_delivered_flag(
        valid_lines,
        runs,
        "customer_id",
        "pizza_id",
        modifier_type_count.alias("changes"),
    )

    categories = {
        re.sub(r"\W+", "_", title.lower()): equals_ignore_case("pizza_name", title)
        for title in featured
    }
    categories["other_pizzas"] = ~F.lower("pizza_name").isin(
        [title.lower() for title in featured]
    )
    menu = pizzas(lookups).select(
        "pizza_id", *[condition.alias(name) for name, condition in categories.items()]
    )
    delivered_changes = F.when(F.col("delivered"), F.col("changes"))
    return (
        flagged_lines.join(broadcast_if_small(menu), "pizza_id", "left")
        .groupBy("customer_id")
        .agg(
            *[F.count_if(name).alias(name) for name in categories],
            F.count_if(delivered_changes > 0).alias("changed"),
            F.count_if(delivered_changes == 0).alias("unchanged"),
            F.count_if(delivered_changes == 2).alias("both_changes"),
        )
    )


def customer_distance(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute each customer's mean delivery distance, both weighted by pizza count and unweighted per run.

    Both sides are pre-aggregated by order to avoid a many-to-many join between lines and runs.
    """

    def join(lines: DataFrame, runs: DataFrame) -> DataFrame:
        valid_lines = lines.filter(not_null("order_id", "customer_id"))
        line_counts = valid_lines.groupBy("order_id", "customer_id").agg(
            F.count("*").alias("lines")
        )
        order_distances = runs.groupBy("order_id").agg(
            F.sum("distance").alias("km"), F.count("distance").alias("runs")
        )
        return salted_join(
            line_counts,
            order_distances,
            ["order_id"],
            hot=find_hot_keys(valid_lines, "order_id"),
        )

    weight = F.col("lines").cast(WIDE_INTEGER)
    return (
        colocated_join(lines, runs, join)
        .groupBy("customer_id")
        .agg(
            ratio(F.sum(weight * F.col("km")), F.sum(weight * F.col("runs"))).alias(
                "km_by_line"
            ),
            ratio(F.sum("km"), F.sum("runs")).alias("km_by_run"),
        )
    )


def volume_by_time(lines: DataFrame) -> DataFrame:
    """Count pizzas by hour of day and, in separate rows, by day of week."""
    hourly_counts = (
        lines.filter(not_null("order_id", "order_time"))
        .groupBy(
            F.hour("order_time").alias("hour_of_day"),
            F.dayofweek("order_time").alias("weekday"),
        )
        .agg(F.count("*").alias("pizzas"))
    )
    grouped = hourly_counts.groupingSets(
        [["hour_of_day"], ["weekday"]], "hour_of_day", "weekday"
    )
    return grouped.agg(F.sum("pizzas").alias("pizzas")).select(
        "hour_of_day", day_name(F.col("weekday")).alias("day_name"), "pizzas"
    )
