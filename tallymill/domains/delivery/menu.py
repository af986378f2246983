"""Menu lookups for pizzas, toppings and recipes, and a stored copy of the menu that can be extended."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.numbers import zero_if_null
from tallymill.functions.text import (
    concat_in_order,
    parse_distinct_codes,
    split_comma_list,
)
from tallymill.sources.lookups import entries
from tallymill.sources.store import TableStore

NAMES_TABLE = "delivery_pizza_names"
RECIPES_TABLE = "delivery_pizza_recipes"
REQUESTS_TABLE = "delivery_added_pizzas"


def pizzas(lookups: DataFrame) -> DataFrame:
    return entries(
        lookups, "Pizza", pizza_id="id", pizza_name="title", recipe="toppings"
    )


def toppings(lookups: DataFrame) -> DataFrame:
    return entries(
        lookups, "Topping", code="code", topping_id="id", topping_name="title"
    )


def recipe_rows(lookups: DataFrame) -> DataFrame:
    """Explode each pizza's recipe into one row per token, without validating or deduplicating."""
    return pizzas(lookups).select(
        "pizza_id", F.explode(split_comma_list(F.col("recipe"))).alias("topping")
    )


def pizza_names(lookups: DataFrame) -> DataFrame:
    return pizzas(lookups).drop("recipe")


def pizza_recipes(lookups: DataFrame) -> DataFrame:
    """Return one row per pizza and recipe topping, dropping unknown topping codes."""
    codes = pizzas(lookups).select(
        "pizza_id", F.explode(parse_distinct_codes("recipe")).alias("code")
    )
    return codes.join(toppings(lookups), "code").select("pizza_id", "topping_id")


def standard_ingredients(
    names: DataFrame, recipes: DataFrame, lookups: DataFrame
) -> DataFrame:
    """List each pizza's topping names in case-insensitive alphabetical order."""
    sorted_toppings = concat_in_order(
        F.col("topping_name"), [F.lower("topping_name"), "topping_id"]
    )
    return (
        names.join(recipes.join(toppings(lookups), "topping_id"), "pizza_id", "left")
        .groupBy("pizza_id", "pizza_name")
        .agg(
            F.count("topping_id").cast("int").alias("topping_count"),
            sorted_toppings.alias("ingredients"),
        )
    )


def add_pizza(
    store: TableStore, lookups: DataFrame, name: str, recipe: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Add a pizza with the ``topping_id`` values in ``recipe``, and return the stored name and recipe tables.

    The request is logged first. Both tables are then rebuilt from the current lookups and all logged pizzas are
    appended, so the menu never goes stale and a rerun recovers from a partial failure. Names are deduplicated
    case-insensitively, keeping the latest recipe, and are skipped while they exist in the lookups.
    """
    sequence_number = (
        store.read(REQUESTS_TABLE).count() if store.is_complete(REQUESTS_TABLE) else 0
    )
    request = recipe.agg(F.collect_set("topping_id").alias("topping_ids"))
    requests = store.append(
        REQUESTS_TABLE,
        request.withColumns(
            {"serial": F.lit(sequence_number), "pizza_name": F.lit(name)}
        ),
    )
    new_pizzas = _get_new_pizzas(requests, lookups)

    store.replace(RECIPES_TABLE, pizza_recipes(lookups))
    store.replace(NAMES_TABLE, pizza_names(lookups))
    recipes = store.append(
        RECIPES_TABLE,
        new_pizzas.select("pizza_id", F.explode("topping_ids").alias("topping_id")),
    )
    return (
        store.append(NAMES_TABLE, new_pizzas.select("pizza_id", "pizza_name")),
        recipes,
    )


def _get_new_pizzas(requests: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return requested pizzas missing from the lookups, with ids assigned in request order after the max lookup id."""
    name_key = F.lower("pizza_name").alias("folded")
    deduplicated = requests.groupBy(name_key).agg(
        F.min("serial").alias("serial"),
        F.min_by("pizza_name", "serial").alias("pizza_name"),
        F.max_by("topping_ids", "serial").alias("topping_ids"),
    )
    id_offset = F.row_number().over(Window.orderBy("serial", "folded"))
    new_pizzas = deduplicated.join(
        pizzas(lookups).select(name_key), "folded", "left_anti"
    ).withColumn("number", id_offset)
    return new_pizzas.withColumn(
        "pizza_id", zero_if_null(lookups.agg(F.max("id")).scalar()) + F.col("number")
    )
