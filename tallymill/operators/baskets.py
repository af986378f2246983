"""Market basket analysis: item support, frequent itemsets and association rules.

Itemsets are extended one item at a time, and only if they are already frequent (the Apriori
principle of Agrawal and Srikant, 1994). The cost of a large basket therefore scales with the frequent
itemsets it contains rather than with all its subsets. Counts are partially aggregated in the stage
that scans the baskets, and unlike in FP-growth no task has to hold all the baskets of a popular item.
"""

import math
from collections.abc import Sequence
from functools import reduce
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tallymill.functions.nulls import not_null
from tallymill.functions.numbers import percent
from tallymill.operators.broadcast import broadcast_if_small
from tallymill.operators.ranking import rows_at_maximum
from tallymill.operators.skew import lookup_join
from tallymill.sources.scratch import materialize

# Number of top itemsets that the beam search keeps at each intermediate size.
BEAM_WIDTH = 16

# Limits on the top items, and their combinations, counted exhaustively in the first phase of
# ``find_most_frequent_itemsets``.
MAX_LEADERS, MAX_LEADING_SETS = 32, 5_000


def compute_item_penetration(
    lines_df: DataFrame, basket: str, item: str, condition: Column
) -> DataFrame:
    """Count each item's ``baskets`` with a line matching ``condition``, and their ``percent`` of all baskets."""
    return (
        lines_df.filter(condition)
        .filter(not_null(basket, item))
        .groupBy(item)
        .agg(F.count_distinct(basket).alias("baskets"))
        .withColumn("_total", lines_df.agg(F.count_distinct(basket)).scalar())
        .select(
            item, "baskets", percent(F.col("baskets"), F.col("_total")).alias("percent")
        )
    )


def build_weighted_baskets(
    lines_df: DataFrame, basket: str, item: str, min_support: int
) -> DataFrame:
    """Return each distinct sorted ``items`` array, weighted by its number of ``baskets``.

    Items with fewer than ``min_support`` lines cannot be frequent and are dropped before the arrays are built.
    Array length is therefore bounded by the line count divided by ``min_support``, regardless of basket size.
    """
    frequent_df = materialize(
        lines_df.groupBy(item)
        .count()
        .filter(F.col("count") >= min_support)
        .select(item)
    )
    filtered_df = lines_df.filter(not_null(basket)).join(
        broadcast_if_small(frequent_df), item, "left_semi"
    )
    baskets_df = filtered_df.groupBy(basket).agg(
        F.sort_array(F.collect_set(item)).alias("items")
    )
    return materialize(baskets_df.groupBy("items").agg(F.count("*").alias("baskets")))


def find_frequent_itemsets(
    baskets: DataFrame, min_support: int, max_size: int | None = None
) -> DataFrame:
    """Find all sets of two or more ``items`` in at least ``min_support`` baskets, with their ``baskets`` counts.

    ``baskets`` must have the schema returned by ``build_weighted_baskets``. Each level is built from the
    materialized prefixes and remaining items of the previous level.
    """
    prefixes_df = baskets.select(
        F.slice("items", 1, 0).alias("prefix"), F.col("items").alias("rest"), "baskets"
    )
    levels = []
    for size in count(2):
        prefixes_df = _extend_prefixes(prefixes_df)
        candidates_df = prefixes_df.select(
            "prefix", F.explode("rest").alias("item"), "baskets"
        )
        support_df = candidates_df.groupBy("prefix", "item").agg(
            F.sum("baskets").alias("baskets")
        )
        levels.append(materialize(support_df.filter(F.col("baskets") >= min_support)))
        # A frequent itemset of the next size requires size + 1 frequent subsets of this size.
        if size == max_size or len(levels[-1].take(size + 1)) <= size:
            break
        prefixes_df = _keep_frequent_extensions(prefixes_df, levels[-1])
        if size + 1 != max_size:
            prefixes_df = materialize(prefixes_df.filter(F.size("rest") >= 2))
    itemsets_df = reduce(DataFrame.unionByName, levels)
    return itemsets_df.select(
        F.concat("prefix", F.array("item")).alias("items"), "baskets"
    )


def generate_association_rules(baskets: DataFrame, min_support: int) -> DataFrame:
    """Split each frequent itemset into all rules with a single consequent ``item`` and a ``given`` antecedent.

    ``baskets``, ``item_baskets`` and ``given_baskets`` are the support counts of the itemset, the consequent
    and the antecedent.
    """
    itemsets_df = find_frequent_itemsets(baskets, min_support)
    item_support_df = _count_item_support(baskets)
    antecedents_df = itemsets_df.union(
        item_support_df.select(F.array("item"), "baskets")
    )
    return (
        itemsets_df.withColumn("item", F.explode("items"))
        .select(
            "item", F.array_remove("items", F.col("item")).alias("given"), "baskets"
        )
        .join(item_support_df.toDF("item", "item_baskets"), "item")
        .join(antecedents_df.toDF("given", "given_baskets"), "given")
    )


def find_most_frequent_itemsets(baskets: DataFrame, size: int) -> DataFrame:
    """Find the sets of ``size`` items with the highest support, including ties. ``baskets`` may contain rare items.

    The support of any known itemset is a lower bound on the maximum. If the best combination of the top items has
    higher support than every other single item, the search ends after two passes. Otherwise the best known support
    is used as a threshold to prune items and itemsets without affecting the result.
    """
    eligible_df = baskets.filter(F.size("items") >= size)
    n_top_items = max(
        n for n in range(MAX_LEADERS + 1) if math.comb(n, size) <= MAX_LEADING_SETS
    )
    ranked_items = (
        _count_item_support(eligible_df)
        .orderBy(F.desc("baskets"), "item")
        .take(n_top_items + 1)
    )
    top_df = count_itemsets_with_bitmaps(
        eligible_df, sorted(row["item"] for row in ranked_items[:n_top_items]), size
    )
    top_rows = top_df.collect()
    max_support = max((row["baskets"] for row in top_rows), default=0)
    if all(row["baskets"] < max_support for row in ranked_items[n_top_items:]):
        most_frequent = pa.Table.from_pylist(
            [row.asDict() for row in top_rows if row["baskets"] == max_support]
        )
        return (
            baskets.sparkSession.createDataFrame(most_frequent, top_df.schema)
            if top_rows
            else top_df
        )

    threshold = max(max_support, estimate_max_support(eligible_df, size))
    candidates = (
        _count_item_support(eligible_df)
        .filter(F.col("baskets") >= threshold)
        .agg(F.collect_list("item"))
        .scalar()
    )
    pruned_df = eligible_df.withColumn("items", F.array_intersect("items", candidates))
    return rows_at_maximum(
        find_frequent_itemsets(pruned_df, threshold, size).filter(
            F.size("items") == size
        ),
        "baskets",
    )


def count_itemsets_with_bitmaps(
    baskets: DataFrame, items: Sequence, size: int
) -> DataFrame:
    """Count the ``baskets`` for each observed combination of ``size`` items from a short, sorted ``items`` list.

    Each block of 64 baskets is transposed into one bitmap per item, with one bit per basket. An itemset's bitmap is
    the AND of its items' bitmaps, and itemsets absent from a block are not extended there. Blocks are assigned by
    row order, which must be deterministic across task retries, as it is for a materialized table.
    """
    if len(items) < size:
        return baskets.select("items", "baskets").limit(0)
    row_id = F.col("row")
    bitmask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), (row_id % 64).cast("int")
    )
    bitmaps = [
        F.bit_or(F.when(F.array_contains("items", item), bitmask).otherwise(0))
        for item in items
    ]
    blocks = baskets.withColumn("row", F.monotonically_increasing_id()).groupBy(
        F.shiftright(row_id, 6), "baskets"
    )
    df = blocks.agg(F.array(*bitmaps).alias("words")).withColumn(
        "holders", F.lit(-1).cast("bigint")
    )

    index_cols = [f"place_{n}" for n in range(size)]
    last_index = F.lit(-1)
    for n, index_col in enumerate(index_cols):
        df = df.withColumn(
            index_col,
            F.explode(F.sequence(last_index + 1, F.lit(len(items) - size + n))),
        )
        last_index = F.col(index_col)
        df = df.withColumn(
            "holders", F.col("holders").bitwiseAND(F.col("words")[last_index])
        ).filter("holders != 0")
    support_df = df.groupBy(*index_cols).agg(
        F.sum(F.bit_count("holders") * F.col("baskets")).alias("baskets")
    )
    item_array = F.lit(list(items)).cast(baskets.schema["items"].dataType)
    return support_df.select(
        F.array(*[item_array[F.col(name)] for name in index_cols]).alias("items"),
        "baskets",
    )


def estimate_max_support(baskets: DataFrame, size: int) -> int:
    """Estimate the maximum itemset support with a beam search over the top items, their top pairs, and so on.

    Each step extends a fixed number of itemsets, so its cost is linear in basket size. Every basket must contain
    at least ``size`` items.
    """
    candidates_df = baskets.select(
        F.explode("items").alias("item"), "baskets"
    ).withColumn("set", F.array("item"))
    for _ in range(size - 1):
        level_df = candidates_df.groupBy("item", "set").agg(
            F.sum("baskets").alias("baskets")
        )
        beam = {
            tuple(row["set"])
            for row in level_df.orderBy(F.desc("baskets"), "set").take(BEAM_WIDTH)
        }
        if not beam:
            return 1
        seeds = F.lit([list(itemset) for itemset in sorted(beam)]).cast(
            ArrayType(baskets.schema["items"].dataType)
        )
        seeded_df = baskets.withColumn("start", F.explode(seeds))
        for position in range(len(min(beam))):
            seeded_df = seeded_df.filter(
                F.array_contains("items", F.col("start")[position])
            )
        extended_df = seeded_df.withColumn("item", F.explode("items")).filter(
            ~F.array_contains("start", F.col("item"))
        )
        candidates_df = extended_df.withColumn(
            "set", F.sort_array(F.array_append("start", F.col("item")))
        )
    support_df = candidates_df.groupBy("item", "set").agg(
        F.sum("baskets").alias("baskets")
    )
    return support_df.agg(F.max("baskets")).first()[0] or 1


def _count_item_support(baskets: DataFrame) -> DataFrame:
    return (
        baskets.withColumn("item", F.explode("items"))
        .groupBy("item")
        .agg(F.sum("baskets").alias("baskets"))
    )


def _extend_prefixes(prefixes_df: DataFrame) -> DataFrame:
    """Extend ``prefix`` with each item of ``rest``, keeping the subsequent items as the new ``rest``."""
    exploded_df = prefixes_df.select("*", F.posexplode("rest").alias("index", "item"))
    return exploded_df.filter(F.col("index") + 1 < F.size("rest")).select(
        F.concat("prefix", F.array("item")).alias("prefix"),
        F.slice("rest", F.col("index") + 2, F.size("rest")).alias("rest"),
        "baskets",
    )


def _keep_frequent_extensions(
    prefixes_df: DataFrame, frequent_df: DataFrame
) -> DataFrame:
    """Filter ``rest`` to items that form a frequent itemset with ``prefix``, dropping prefixes that have none."""
    extensions_df = frequent_df.groupBy("prefix").agg(
        F.collect_list("item").alias("allowed")
    )
    return lookup_join(prefixes_df, extensions_df, ["prefix"]).select(
        "prefix", F.array_intersect("rest", "allowed").alias("rest"), "baskets"
    )
