"""Topping analytics: extras and exclusions, order labels and ingredient usage.

Codes are joined to toppings as strings. Unknown codes are ignored, and codes are deduplicated within
each list. Most lines share a small number of pizza variants, so lists are split and labels are built
once per variant rather than once per line.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.domains.delivery.menu import pizza_names, pizzas, toppings
from tallymill.domains.delivery.orders import with_delivered_flag
from tallymill.functions.nulls import not_null
from tallymill.functions.text import concat_in_order, parse_distinct_codes
from tallymill.operators.broadcast import broadcast_if_small
from tallymill.operators.lists import apply_modifiers
from tallymill.operators.skew import lookup_join, salted_join
from tallymill.sources.scratch import materialize

MODIFIER_COLUMNS = ("exclusions", "extras")
VARIANT_COLUMNS = ("pizza_id", *MODIFIER_COLUMNS)


def top_modifiers(lines: DataFrame, lookups: DataFrame) -> DataFrame:
    """Rank toppings by pizza count, separately for extras and exclusions."""
    counts = (
        _explode_modifier_codes(lines, [])
        .groupBy("modifier", "code")
        .agg(F.count("*").alias("pizzas"))
    )
    rank = F.row_number().over(
        Window.partitionBy("modifier").orderBy(F.desc("pizzas"), "topping_id")
    )
    return _join_topping_names(counts, lookups).select(
        "modifier", "topping_id", "topping_name", "pizzas", rank.alias("place")
    )


def item_labels(lines: DataFrame, lookups: DataFrame) -> DataFrame:
    """Build a label such as 'Name - Exclude a, b - Extra c' per line, plus a merged label per order and pizza type."""
    group_keys = ["order_id", "pizza_id"]
    valid_lines = lines.filter(not_null(*group_keys)).select(
        *group_keys, *MODIFIER_COLUMNS
    )
    merged_labels = _build_modifier_labels(valid_lines, group_keys, lookups, "merged")
    line_labels = _build_modifier_labels(
        valid_lines.select(*MODIFIER_COLUMNS).distinct(),
        MODIFIER_COLUMNS,
        lookups,
        "own",
    )
    labelled_lines = lookup_join(
        salted_join(valid_lines, merged_labels, group_keys, "left"),
        materialize(line_labels),
        MODIFIER_COLUMNS,
        "left",
    )
    return labelled_lines.join(
        broadcast_if_small(pizza_names(lookups)), "pizza_id"
    ).select(
        *group_keys,
        F.concat_ws("", "pizza_name", "own").alias("line_label"),
        F.concat_ws("", "pizza_name", "merged").alias("merged_label"),
    )


def ingredient_labels(lines: DataFrame, lookups: DataFrame) -> DataFrame:
    """List each line's final ingredients, sorted by topping id and by name, prefixing double portions with '2x'."""
    portions = _compute_ingredient_portions(
        lines.select(*VARIANT_COLUMNS).distinct(), lookups
    ).filter(F.col("portions") > 0)
    topping_label = F.concat(
        F.when(F.col("portions") == 2, "2x").otherwise(""), "topping_name"
    )
    variant_labels = portions.groupBy(*VARIANT_COLUMNS).agg(
        concat_in_order(topping_label, ["topping_id"]).alias("by_id"),
        concat_in_order(topping_label, [F.lower("topping_name"), "topping_id"]).alias(
            "by_name"
        ),
    )
    labelled_lines = lookup_join(
        lines.select("order_id", *VARIANT_COLUMNS),
        materialize(variant_labels),
        VARIANT_COLUMNS,
        "left",
    )
    return labelled_lines.join(
        broadcast_if_small(pizza_names(lookups)), "pizza_id"
    ).select(
        "order_id",
        "pizza_id",
        F.concat("pizza_name", F.lit(": "), "by_id").alias("label_by_id"),
        F.concat("pizza_name", F.lit(": "), "by_name").alias("label_by_name"),
    )


def ingredient_usage(
    lines: DataFrame, runs: DataFrame, lookups: DataFrame
) -> DataFrame:
    """Sum the portions of each topping used in delivered pizzas."""
    delivered_lines = with_delivered_flag(
        lines.filter(not_null("order_id")), runs, *VARIANT_COLUMNS
    ).filter("delivered")
    portions = _compute_ingredient_portions(
        delivered_lines.groupBy(*VARIANT_COLUMNS).agg(F.count("*").alias("pizzas")),
        lookups,
    )
    return (
        portions.filter(F.col("portions") > 0)
        .groupBy("topping_id", "topping_name")
        .agg(F.sum(F.col("portions") * F.col("pizzas")).alias("portions"))
    )


def line_ingredient_set(numbered_lines: DataFrame, lookups: DataFrame) -> DataFrame:
    """Build the kitchen's pick list: one row per line and recipe or extra topping, with the portions to use."""
    portions = _compute_ingredient_portions(numbered_lines, lookups)
    return portions.select(
        "order_id", "line_no", "pizza_id", "topping_id", "topping_name", "portions"
    )


def _compute_ingredient_portions(lines: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return one row per line and recipe or extra topping, with its ``portions``. Unknown pizzas are dropped."""
    recipes = pizzas(lookups).select(
        "pizza_id", parse_distinct_codes("recipe").alias("recipe")
    )
    lines_with_recipe = lines.join(broadcast_if_small(recipes), "pizza_id")
    portions = apply_modifiers(
        lines_with_recipe,
        F.col("recipe"),
        parse_distinct_codes("extras"),
        parse_distinct_codes("exclusions"),
        "code",
    )
    return _join_topping_names(portions, lookups)


def _join_topping_names(codes: DataFrame, lookups: DataFrame) -> DataFrame:
    return codes.join(broadcast_if_small(toppings(lookups)), "code")


def _explode_modifier_codes(lines: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Explode exclusions and extras into one row per line, ``modifier`` type and distinct ``code``."""
    modifier_cols = [
        F.col("exclusions").alias("exclusion"),
        F.col("extras").alias("extra"),
    ]
    unpivoted = lines.unpivot(list(id_cols), modifier_cols, "modifier", "list")
    return unpivoted.filter(F.col("list") != "").withColumn(
        "code", F.explode(parse_distinct_codes("list"))
    )


def _build_modifier_labels(
    lines: DataFrame, group_keys: Sequence[str], lookups: DataFrame, output_col: str
) -> DataFrame:
    """Build the pizza name suffix for each group of lines that has modifiers. Empty sections are omitted."""

    def format_section(modifier: str, prefix: str) -> Column:
        topping_names = F.when(F.col("modifier") == modifier, F.col("topping_name"))
        return F.concat(F.lit(prefix), concat_in_order(topping_names, ["topping_id"]))

    suffix = F.concat_ws(
        "",
        format_section("exclusion", " - Exclude "),
        format_section("extra", " - Extra "),
    )
    return (
        _join_topping_names(_explode_modifier_codes(lines, group_keys), lookups)
        .groupBy(*group_keys)
        .agg(suffix.alias(output_col))
    )
