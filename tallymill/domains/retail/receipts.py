"""Receipt size and value metrics. A receipt with both member and non-member lines counts in both groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.nulls import not_null
from tallymill.functions.numbers import (
    from_hundredths,
    to_hundredths,
    mean,
    zero_if_null,
    percent,
    ratio,
)
from tallymill.operators.quantiles import compute_quantiles

# This percentile_approx accuracy limits the rank error to 0.05% of the receipt count.
SKETCH_ACCURACY = 2_000


def transaction_stats(lines: DataFrame) -> DataFrame:
    """Return each shopper group's receipt count, share of receipts, and mean product count, revenue and discount."""
    lines = lines.filter(not_null("txn_id"))
    receipt_count = F.count("cents")
    # Only total product counts are needed. Computing them separately keeps amounts out of the per-product shuffle.
    stats = (
        _aggregate_receipts(lines)
        .unionByName(_sum_distinct_product_counts(lines), allowMissingColumns=True)
        .groupBy("shopper_group")
        .agg(
            receipt_count.alias("receipts"),
            ratio(F.sum("products"), receipt_count, 0).alias("mean_products"),
            ratio(F.sum("cents"), receipt_count * 100).alias("mean_revenue"),
            mean("discount").alias("mean_discount"),
        )
        .filter(F.col("receipts") > 0)
    )
    receipt_share = percent(
        F.col("receipts"), F.max("receipts").over(Window.partitionBy())
    ).alias("share_percent")
    return stats.select(
        "shopper_group",
        "receipts",
        receipt_share,
        "mean_products",
        "mean_revenue",
        "mean_discount",
    )


def revenue_quartiles(lines: DataFrame) -> DataFrame:
    """Return a single row with the receipt count and the exact quartiles of revenue per receipt."""
    revenue = from_hundredths(F.sum(_line_revenue_cents())).alias("revenue")
    receipts = lines.filter(not_null("txn_id")).groupBy("txn_id").agg(revenue)
    return compute_quantiles(receipts, "revenue", (25, 50, 75)).withColumnRenamed(
        "total", "receipts"
    )


def revenue_quantiles_approx(
    lines: DataFrame, levels: Sequence[int] = (25, 50, 75, 80, 95)
) -> DataFrame:
    """Return approximate percentiles of revenue per receipt for each shopper group, without interpolation."""
    receipts = (
        lines.filter(not_null("txn_id"))
        .groupBy("txn_id")
        .agg(*_sum_by_shopper_group(cents=_line_revenue_cents()))
    )
    revenue_cols = [
        from_hundredths(F.col(f"{group}_cents")).alias(group)
        for group in _shopper_group_conditions()
    ]
    estimates = F.percentile_approx(
        "revenue", [level / 100 for level in levels], SKETCH_ACCURACY
    )
    stats = (
        receipts.unpivot([], revenue_cols, "shopper_group", "revenue")
        .filter(not_null("revenue"))
        .groupBy("shopper_group")
        .agg(
            F.count("*").alias("receipts"),
            F.map_from_arrays(F.lit(list(levels)), estimates).alias("by_level"),
        )
    )
    by_level = stats.select(
        "*", F.explode("by_level").alias("percentile_level", "approx_revenue")
    )
    return by_level.select(
        "shopper_group", "percentile_level", "receipts", "approx_revenue"
    )


def _aggregate_receipts(lines: DataFrame) -> DataFrame:
    """Return one row per shopper group and receipt, with revenue in ``cents`` and the rounded ``discount``."""
    cents = _line_revenue_cents()
    totals = lines.groupBy("txn_id").agg(
        *_sum_by_shopper_group(
            cents=cents, percent_cents=cents * zero_if_null("discount")
        )
    )
    group_structs = [
        F.struct(
            F.col(f"{group}_cents").alias("cents"),
            ratio(F.col(f"{group}_percent_cents"), F.lit(100 * 100), 0).alias(
                "discount"
            ),
        ).alias(group)
        for group in _shopper_group_conditions()
    ]
    receipts = totals.select(group_structs).unpivot(
        [], list(_shopper_group_conditions()), "shopper_group", "receipt"
    )
    return receipts.filter(F.col("receipt.cents").isNotNull()).select(
        "shopper_group", "receipt.*"
    )


def _sum_distinct_product_counts(lines: DataFrame) -> DataFrame:
    """Return one row per shopper group, with ``products`` as the sum of distinct product counts per receipt."""
    conditions = _shopper_group_conditions()
    group_flags = [
        F.bool_or(condition).alias(group) for group, condition in conditions.items()
    ]
    receipt_products = (
        lines.filter(not_null("prod_id")).groupBy("txn_id", "prod_id").agg(*group_flags)
    )
    totals = receipt_products.agg(
        *[F.count_if(group).alias(group) for group in conditions]
    )
    return totals.unpivot([], list(conditions), "shopper_group", "products")


def _line_revenue_cents() -> Column:
    """Return line revenue in integer cents, which use a third of the shuffle space of wide decimals."""
    return zero_if_null(F.col("qty") * to_hundredths(F.col("price")))


def _shopper_group_conditions() -> dict[str, Column]:
    return {
        "all": F.lit(True),
        "member": F.col("is_member"),
        "non_member": ~F.col("is_member"),
    }


def _sum_by_shopper_group(**measures: Column) -> list[Column]:
    """Build ``<group>_<measure>`` sums, null for empty groups. The wide format shuffles only one row per key."""
    return [
        F.sum(F.when(condition, value)).alias(f"{group}_{name}")
        for group, condition in _shopper_group_conditions().items()
        for name, value in measures.items()
    ]
