"""Customer and member purchase analyses.

Each analysis pre-aggregates sales before joining or ranking. This leaves at most one row per customer,
day and menu item, so high-volume customers do not cause data skew.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.nulls import not_null
from tallymill.functions.numbers import (
    from_hundredths,
    to_hundredths,
    zero_if_null,
    points,
)
from tallymill.functions.text import equals_ignore_case
from tallymill.operators.broadcast import broadcast_if_small
from tallymill.operators.ranking import top_k_per_group
from tallymill.operators.skew import repeat_rows
from tallymill.operators.temporal import find_nearest_to_anchor
from tallymill.sources.lookups import entries

# Loyalty points accrual rules.
POINTS_PER_UNIT = 10
BONUS_MULTIPLIER = 2
WELCOME_DAYS = 7


def menu_sales(orders: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return one sale per order line with a customer, an order time and a known menu item. Duplicates are kept."""
    return (
        orders.filter(not_null("customer_id", "order_time"))
        .select(
            "customer_id",
            F.col("order_time").cast("date").alias("order_date"),
            "pizza_id",
        )
        .join(broadcast_if_small(_get_menu(lookups)), "pizza_id")
    )


def customer_report(sales: DataFrame, members: DataFrame, bonus_item: str) -> DataFrame:
    """Aggregate purchases, spend, visit days and points per customer, plus pre-membership totals for members."""
    before_joining = (F.col("order_date") < F.col("join_date")).cast("int")
    daily_totals = sales.groupBy("customer_id", "order_date").agg(
        F.count("*").alias("purchases"),
        F.sum(_cents()).alias("cents"),
        F.sum(
            _points_in_hundredths(equals_ignore_case("product_name", bonus_item))
        ).alias("points"),
    )
    return (
        daily_totals.join(members, "customer_id", "left")
        .groupBy("customer_id")
        .agg(
            F.sum("purchases").alias("purchases"),
            from_hundredths(F.sum("cents")).alias("spend"),
            F.count("*").alias("visit_days"),
            from_hundredths(F.sum("points")).alias("points"),
            F.min("join_date").alias("join_date"),
            F.sum(F.col("purchases") * before_joining).alias("purchases_before"),
            from_hundredths(F.sum(F.col("cents") * before_joining)).alias(
                "spend_before"
            ),
        )
    )


def first_items(sales: DataFrame) -> DataFrame:
    """Return the distinct items each customer bought on their first order date."""
    first_purchases = sales.groupBy("customer_id", "pizza_id", "product_name").agg(
        F.min("order_date").alias("order_date")
    )
    return top_k_per_group(
        first_purchases, ["customer_id"], ["order_date"], ties="keep"
    ).drop("place")


def favourite_items(sales: DataFrame) -> DataFrame:
    """Return each customer's most purchased items, including ties."""
    totals = sales.groupBy("customer_id", "pizza_id", "product_name").agg(
        F.count("*").alias("purchases")
    )
    return top_k_per_group(
        totals, ["customer_id"], [F.desc("purchases")], ties="dense"
    ).drop("place")


def items_around_join(sales: DataFrame, members: DataFrame) -> DataFrame:
    """Return all sales from each member's last order date before ``join_date`` and first on or after it."""
    nearest_sales = find_nearest_to_anchor(
        _count_purchases(sales), members, "customer_id", "order_date", "join_date"
    )
    columns = [
        "customer_id",
        "side",
        "join_date",
        "order_date",
        "pizza_id",
        "product_name",
    ]
    return repeat_rows(nearest_sales.select(*columns, "purchases"), "purchases").select(
        columns
    )


def promo_points(
    sales: DataFrame, members: DataFrame, bonus_item: str, cutoff: date
) -> DataFrame:
    """Sum each member's points through ``cutoff``, doubled for the bonus item or in the first week of membership."""
    in_welcome_period = F.datediff("order_date", "join_date").between(
        0, WELCOME_DAYS - 1
    )
    daily_points = (
        sales.filter(F.col("order_date") <= cutoff)
        .groupBy("customer_id", "order_date")
        .agg(
            F.sum(
                _points_in_hundredths(equals_ignore_case("product_name", bonus_item))
            ).alias("usual"),
            F.sum(_points_in_hundredths(F.lit(True))).alias("doubled"),
        )
    )
    earned_points = F.when(in_welcome_period, F.col("doubled")).otherwise(
        F.col("usual")
    )
    return (
        daily_points.join(members, "customer_id")
        .groupBy("customer_id")
        .agg(from_hundredths(F.sum(earned_points)).alias("points"))
    )


def member_ranking(
    sales: DataFrame, members: DataFrame, lookups: DataFrame
) -> DataFrame:
    """Return all sales, with those made as a member flagged 'Y' and dense-ranked by order date per customer.

    Product names and prices are joined last to keep them out of the shuffles.
    """
    member_flag = F.when(F.col("order_date") >= F.col("join_date"), "Y").otherwise("N")
    day_rank = F.dense_rank().over(
        Window.partitionBy("customer_id", "member_flag").orderBy("order_date")
    )
    ranked = (
        _count_purchases(sales.select("customer_id", "order_date", "pizza_id"))
        .join(members, "customer_id", "left")
        .withColumn("member_flag", member_flag)
        .withColumn("ranking", F.when(F.col("member_flag") == "Y", day_rank))
    )
    enriched = repeat_rows(ranked.drop("join_date"), "purchases").join(
        broadcast_if_small(_get_menu(lookups)), "pizza_id"
    )
    return enriched.select(
        "customer_id", "order_date", "product_name", "price", "member_flag", "ranking"
    )


def _get_menu(lookups: DataFrame) -> DataFrame:
    return entries(lookups, "Pizza", pizza_id="id", product_name="title", price="price")


def _count_purchases(sales: DataFrame) -> DataFrame:
    """Group identical sales into one row with a ``purchases`` count."""
    return sales.groupBy(*sales.columns).agg(F.count("*").alias("purchases"))


def _cents() -> Column:
    return zero_if_null(to_hundredths(F.col("price")))


def _points_in_hundredths(is_bonus_eligible: Column) -> Column:
    """Return the points earned on a sale, in hundredths."""
    return points(_cents(), POINTS_PER_UNIT, [(is_bonus_eligible, BONUS_MULTIPLIER)])
