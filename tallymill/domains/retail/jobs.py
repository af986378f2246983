"""Retail job entry points. Each job reads raw tables from a source directory and returns a DataFrame."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tallymill.domains.retail import combinations, products, receipts
from tallymill.sources.reading import read_source
from tallymill.sources.store import TableStore


def product_details(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the product hierarchy and prices as a denormalized product table."""
    return TableStore(spark, output_dir).replace(
        "retail_product_details", _load_products(spark, source_dir)
    )


def sales_report(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write units, revenue, discount and revenue share per product, segment and category, plus a grand total."""
    store = TableStore(spark, output_dir)
    sales = store.replace(
        "retail_product_sales", _load_product_sales(spark, source_dir)
    )
    return store.replace(
        "retail_sales_report",
        products.sales_report(sales, _load_products(spark, source_dir)),
    )


def best_sellers(spark: SparkSession, source_dir: str, k: int = 3) -> DataFrame:
    """Return the best sellers by units in each segment and category, and the overall top ``k`` by revenue."""
    return products.best_sellers(
        _load_product_sales(spark, source_dir), _load_products(spark, source_dir), k
    )


def hierarchy_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up sales through a product hierarchy of any depth."""
    return products.hierarchy_rollup(
        _load_product_sales(spark, source_dir),
        read_source(spark, source_dir, "lookups"),
    )


def transaction_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the receipt count and mean size, revenue and discount for all shoppers, members and non-members."""
    return receipts.transaction_stats(_load_sales_lines(spark, source_dir))


def revenue_quartiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the exact quartiles of revenue per receipt."""
    return receipts.revenue_quartiles(_load_sales_lines(spark, source_dir))


def revenue_quantiles_approx(
    spark: SparkSession, source_dir: str, levels: Sequence[int] = (25, 50, 75, 80, 95)
) -> DataFrame:
    """Return approximate percentiles of revenue per receipt for all shoppers, members and non-members."""
    return receipts.revenue_quantiles_approx(
        _load_sales_lines(spark, source_dir), levels
    )


def penetration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the percentage of receipts that contain each product."""
    return combinations.penetration(
        _load_sales_lines(spark, source_dir), _load_products(spark, source_dir)
    )


def top_triples(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the three products most often bought together."""
    return combinations.top_triples(
        _load_sales_lines(spark, source_dir), _load_products(spark, source_dir)
    )


def frequent_itemsets(
    spark: SparkSession, source_dir: str, min_support_percent: Decimal = Decimal(1)
) -> DataFrame:
    """Return itemsets of two or more products that meet the minimum support."""
    return combinations.frequent_itemsets(
        _load_sales_lines(spark, source_dir), min_support_percent
    )


def association_rules(
    spark: SparkSession, source_dir: str, min_support_percent: Decimal = Decimal(1)
) -> DataFrame:
    """Return association rules for product recommendations, with confidence and lift."""
    return combinations.association_rules(
        _load_sales_lines(spark, source_dir), min_support_percent
    )


def _load_sales_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "retail_sales")


def _load_product_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return products.product_sales(_load_sales_lines(spark, source_dir))


def _load_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return products.product_details(read_source(spark, source_dir, "lookups"))
