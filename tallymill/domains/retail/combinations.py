"""Market basket analysis. A receipt contains a product if any of its lines for that product has ``qty >= 1``."""

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.domains.retail.products import join_product_details
from tallymill.functions.nulls import not_null
from tallymill.functions.numbers import WIDE_INTEGER, percent, ratio
from tallymill.operators import baskets
from tallymill.operators.broadcast import broadcast_if_small
from tallymill.operators.ranking import rows_at_maximum
from tallymill.sources.scratch import materialize

# Lower bound on the support count, so a single receipt never makes an itemset frequent in a small dataset.
MIN_RECEIPTS = 2


def penetration(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return the count and percentage of receipts that contain each product."""
    return join_product_details(
        baskets.compute_item_penetration(
            lines, "txn_id", "prod_id", _has_positive_quantity()
        ),
        products,
    ).select(
        "prod_id",
        "product_name",
        F.col("baskets").alias("receipts"),
        F.col("percent").alias("penetration_percent"),
    )


def frequent_itemsets(
    lines: DataFrame, min_support_percent: Decimal = Decimal(1)
) -> DataFrame:
    """Return itemsets of two or more products that meet the minimum support, including unknown products."""
    total_receipts, min_support_count, weighted_baskets = _prepare_baskets(
        lines, min_support_percent
    )
    return baskets.find_frequent_itemsets(weighted_baskets, min_support_count).select(
        F.array_join("items", ",").alias("prod_ids"),
        F.size("items").alias("set_size"),
        F.col("baskets").alias("receipts"),
        percent(F.col("baskets"), F.lit(total_receipts)).alias("support_percent"),
    )


def association_rules(
    lines: DataFrame, min_support_percent: Decimal = Decimal(1)
) -> DataFrame:
    """Return one association rule per frequent itemset and member product, with that product as the consequent.

    ``lift`` is the rule's confidence divided by the consequent's support. A lift near 1 means the confidence
    only reflects the product's overall popularity.
    """
    total_receipts, min_support_count, weighted_baskets = _prepare_baskets(
        lines, min_support_percent
    )
    itemset_count = F.col("baskets").cast(WIDE_INTEGER)
    antecedent_count = F.col("given_baskets").cast(WIDE_INTEGER)
    return baskets.generate_association_rules(
        weighted_baskets, min_support_count
    ).select(
        F.array_join("given", ",").alias("given_prod_ids"),
        F.col("item").alias("prod_id"),
        F.col("baskets").alias("receipts"),
        percent(itemset_count, antecedent_count).alias("confidence_percent"),
        ratio(
            itemset_count * total_receipts, antecedent_count * F.col("item_baskets")
        ).alias("lift"),
    )


def top_triples(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return the three products most often bought together, including ties, for two counting variants.

    'exact' counts receipts with exactly three product lines, regardless of quantity; 'subsets'
    counts receipts of any size that contain all three products.
    """
    style_id = F.col("style_id")
    # XORing all three ids with their min and max cancels those two and leaves the middle id.
    middle_id = (
        F.bit_xor(style_id).bitwiseXOR(F.min(style_id)).bitwiseXOR(F.max(style_id))
    )
    by_receipt = join_product_details(
        lines.filter(not_null("txn_id")), products
    ).groupBy("txn_id")
    receipt_items = by_receipt.agg(
        F.sort_array(F.collect_set(F.when(_has_positive_quantity(), style_id))).alias(
            "items"
        ),
        F.when(
            F.count("*") == 3, F.array(F.min(style_id), middle_id, F.max(style_id))
        ).alias("three_lines"),
    )
    eligible_receipts = receipt_items.filter(
        (F.size("items") >= 3) | not_null("three_lines")
    )
    weighted_baskets = materialize(
        eligible_receipts.groupBy("items", "three_lines").agg(
            F.count("*").alias("baskets")
        )
    )

    by_triple = weighted_baskets.filter(not_null("three_lines")).groupBy(
        F.col("three_lines").alias("items")
    )
    exact = rows_at_maximum(by_triple.agg(F.sum("baskets").alias("baskets")), "baskets")
    subsets = baskets.find_most_frequent_itemsets(
        weighted_baskets.drop("three_lines"), 3
    )
    triples = exact.withColumn("variant", F.lit("exact")).unionByName(
        subsets.withColumn("variant", F.lit("subsets"))
    )
    return _resolve_itemset_products(triples, products)


def _prepare_baskets(
    lines: DataFrame, min_support_percent: Decimal
) -> tuple[int, int, DataFrame]:
    """Return the receipt count, the minimum support count and the output of ``build_weighted_baskets``."""
    total_receipts = lines.agg(F.count_distinct("txn_id")).first()[0]
    min_support_count = max(
        MIN_RECEIPTS, math.ceil(total_receipts * min_support_percent / 100)
    )
    return (
        total_receipts,
        min_support_count,
        baskets.build_weighted_baskets(
            lines.filter(_has_positive_quantity()),
            "txn_id",
            "prod_id",
            min_support_count,
        ),
    )


def _resolve_itemset_products(itemsets: DataFrame, products: DataFrame) -> DataFrame:
    """Replace each itemset's style ids with product codes and names, sorted by product code."""
    item_details = itemsets.withColumn("style_id", F.explode("items")).join(
        broadcast_if_small(products), "style_id"
    )
    sorted_products = F.sort_array(
        F.collect_list(F.struct("product_id", "product_name"))
    )
    return (
        item_details.groupBy("variant", "items")
        .agg(
            F.array_join(sorted_products["product_id"], ",").alias("prod_ids"),
            F.array_join(sorted_products["product_name"], " , ").alias("product_names"),
            F.max("baskets").alias("receipts"),
        )
        .drop("items")
    )


def _has_positive_quantity() -> Column:
    return F.col("qty") >= 1
