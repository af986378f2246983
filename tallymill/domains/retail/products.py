"""Product details and sales aggregates at every level of the product hierarchy."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.numbers import MONEY, zero_if_null
from tallymill.operators.broadcast import broadcast_if_small
from tallymill.operators.hierarchy import build_ancestor_chains, flatten_hierarchy
from tallymill.operators.ranking import top_k_per_group
from tallymill.operators.shares import share
from tallymill.sources.lookups import entries


def line_revenue() -> Column:
    return F.col("qty") * F.col("price")


def line_discount() -> Column:
    """Return a line's unrounded discount amount. The ``discount`` column is a percentage."""
    return line_revenue() * F.col("discount") * Decimal("0.01")


def product_details(lookups: DataFrame) -> DataFrame:
    """Flatten styles, segments and categories into one row per product, named 'style segment - category'."""
    styles = entries(
        lookups,
        "Style",
        product_id="code",
        price="price",
        style_id="id",
        style_name="title",
        parent_id="parent_id",
    )
    segments = entries(
        lookups, "Segment", segment_id="id", segment_name="title", parent_id="parent_id"
    )
    categories = entries(
        lookups,
        "Category",
        category_id="id",
        category_name="title",
        parent_id="parent_id",
    )
    return flatten_hierarchy(
        styles, [(segments, "segment_id"), (categories, "category_id")]
    ).select(
        "product_id",
        "price",
        F.concat_ws(
            " ", "style_name", "segment_name", F.lit("-"), "category_name"
        ).alias("product_name"),
        "category_id",
        "segment_id",
        "style_id",
        "category_name",
        "segment_name",
        "style_name",
    )


def join_product_details(df: DataFrame, products: DataFrame) -> DataFrame:
    """Inner join ``df`` to ``product_details`` on ``prod_id``, adding names and ids but not the list price."""
    return df.join(
        broadcast_if_small(
            products.withColumnRenamed("product_id", "prod_id").drop("price")
        ),
        "prod_id",
    )


def product_sales(lines: DataFrame) -> DataFrame:
    """Aggregate sales per ``prod_id``, including unknown products. Product reports read this instead of raw lines."""
    return lines.groupBy("prod_id").agg(
        F.sum("qty").alias("units"),
        F.sum(line_revenue()).alias("revenue"),
        F.sum(line_discount()).alias("exact_discount"),
        F.sum(F.round(line_discount(), 2)).alias("billed_discount"),
    )


def sales_report(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return units, revenue, discount and share of parent revenue for each product, segment and category.

    Segments and categories sum the billed discounts, which are rounded per line; products and the grand
    total round once, after summing. The grand total also includes sales of unknown products.
    """

    def build_tier(
        name: str, level: str, parent_id: Column, discount_col: str
    ) -> Column:
        node_cols = F.col(f"{level}_id").alias("node_id"), F.col(f"{level}_name").alias(
            "node_name"
        )
        return F.struct(
            F.lit(name).alias("tier"),
            *node_cols,
            parent_id.alias("parent_id"),
            F.col(discount_col).alias("discount"),
        )

    tiers = F.array(
        build_tier("product", "style", F.col("segment_id"), "exact_discount"),
        build_tier("segment", "segment", F.col("category_id"), "billed_discount"),
        build_tier("category", "category", F.lit(None), "billed_discount"),
    )
    aggregates = (
        F.sum("units").alias("units"),
        F.sum("revenue").cast(MONEY).alias("revenue"),
        F.sum("discount").cast(MONEY).alias("discount_value"),
    )
    node_totals = (
        join_product_details(sales, products)
        .select("units", "revenue", F.inline(tiers))
        .groupBy("tier", "node_id", "node_name", "parent_id")
        .agg(*aggregates)
        .withColumn("share_percent", share("revenue", within=["tier", "parent_id"]))
    )
    total = (
        sales.withColumnRenamed("exact_discount", "discount")
        .agg(*aggregates)
        .withColumn("tier", F.lit("total"))
    )
    return node_totals.drop("parent_id").unionByName(total, allowMissingColumns=True)


def best_sellers(sales: DataFrame, products: DataFrame, k: int = 3) -> DataFrame:
    """Return the best sellers by units in each segment and category, and the overall top ``k`` by revenue."""
    totals = sales.withColumns(
        {"units": zero_if_null("units"), "revenue": zero_if_null("revenue").cast(MONEY)}
    )
    product_cols = ["prod_id", "product_name", "units", "revenue"]
    tier_cols = [
        F.col("segment_id").alias("segment"),
        F.col("category_id").alias("category"),
        F.lit(None).alias("overall"),
    ]
    sales_by_tier = join_product_details(totals, products).unpivot(
        product_cols, tier_cols, "tier", "node_id"
    )

    is_overall = F.col("tier") == "overall"
    order_by = [
        F.when(is_overall, F.col("revenue")).otherwise(F.col("units")).desc(),
        F.when(is_overall, F.col("prod_id")),
    ]
    ranked = top_k_per_group(
        sales_by_tier, ["tier", "node_id"], order_by, k, ties="keep"
    )
    return ranked.filter(is_overall | (F.col("place") == 1)).select(
        "tier", "node_id", "place", *product_cols
    )


def hierarchy_rollup(sales: DataFrame, lookups: DataFrame) -> DataFrame:
    """Roll up style sales through a possibly ragged hierarchy of any depth. Cycles do not cause double counting."""
    styles = entries(lookups, "Style", id="id", prod_id="code")
    ancestor_chains = styles.join(
        build_ancestor_chains(lookups.select("id", "parent_id")), "id"
    )
    node_totals = (
        sales.join(ancestor_chains, "prod_id")
        .select("units", "revenue", F.posexplode("chain").alias("steps", "node_id"))
        .groupBy("node_id")
        .agg(
            F.count("*").alias("styles"),
            F.max("steps").alias("height"),
            zero_if_null(F.sum("units")).alias("units"),
            zero_if_null(F.sum("revenue")).cast(MONEY).alias("revenue"),
        )
    )
    return broadcast_if_small(
        lookups.select(F.col("id").alias("node_id"), "kind", "title")
    ).join(node_totals, "node_id")
