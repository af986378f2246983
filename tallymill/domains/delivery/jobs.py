"""Delivery jobs. Each reads raw tables from a source directory and returns a DataFrame."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallymill.domains.delivery import (
    cleaning,
    ingredients,
    menu,
    orders,
    pricing,
    runners,
)
from tallymill.sources.reading import read_source
from tallymill.sources.scratch import materialize
from tallymill.sources.store import TableStore

FEATURED_PIZZAS = ("Ember Classic", "Garden Drift")


def clean_orders(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the order lines with missing exclusions and extras normalized and a line number for each pizza."""
    lines = cleaning.numbered_lines(read_source(spark, source_dir, "customer_orders"))
    return TableStore(spark, output_dir).replace("delivery_clean_orders", lines)


def clean_runs(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the runs with typed measures, and copy raw rows that failed to parse to an error table."""
    parsed = materialize(
        cleaning.parse_runs(read_source(spark, source_dir, "runner_orders"))
    )
    store = TableStore(spark, output_dir)
    store.replace(
        "delivery_unreadable_runs", parsed.filter("unreadable").select("raw.*")
    )
    return store.replace("delivery_clean_runs", parsed.drop("raw"))


def modifier_rows(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each line's exploded exclusions and extras, and the exploded recipes to a separate table."""
    store = TableStore(spark, output_dir)
    store.replace(
        "delivery_recipe_rows", menu.recipe_rows(_load_lookups(spark, source_dir))
    )
    return store.replace(
        "delivery_modifier_rows",
        cleaning.modifier_rows(_load_order_lines(spark, source_dir)),
    )


def profit_report(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    tariff: pricing.PricingConfig = pricing.DEFAULT_PRICING,
) -> DataFrame:
    """Write a report of revenue, charges for extras, runner cost and net revenue."""
    lines = _load_order_lines(spark, source_dir)
    runs = _load_runs(spark, source_dir)
    report = pricing.profit_report(
        lines, runs, _load_lookups(spark, source_dir), tariff
    )
    return TableStore(spark, output_dir).replace("delivery_profit_report", report)


def order_report(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the valid ratings and one detailed record for each rated delivery."""
    store = TableStore(spark, output_dir)
    rated_runs = store.replace(
        "delivery_rated_runs",
        cleaning.rated_runs(read_source(spark, source_dir, "runner_orders")),
    )
    store.replace("delivery_ratings", runners.ratings(rated_runs))
    return store.replace(
        "delivery_order_report",
        runners.order_report(_load_order_lines(spark, source_dir), rated_runs),
    )


def extend_menu(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    name: str = "Supreme",
) -> DataFrame:
    """Add a pizza with every topping to the stored menu, and list each pizza's standard ingredients."""
    lookups = _load_lookups(spark, source_dir)
    names, recipes = menu.add_pizza(
        TableStore(spark, output_dir), lookups, name, menu.toppings(lookups)
    )
    return menu.standard_ingredients(names, recipes, lookups)


def order_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report pizza and order counts, the largest delivered order and the range of delivery durations."""
    return orders.order_overview(
        _load_order_lines(spark, source_dir), _load_runs(spark, source_dir)
    )


def items_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank menu items by popularity, with ordered and delivered counts."""
    return orders.items_by_type(
        _load_order_lines(spark, source_dir),
        _load_runs(spark, source_dir),
        _load_lookups(spark, source_dir),
    )


def customer_mix(
    spark: SparkSession, source_dir: str, featured: Sequence[str] = FEATURED_PIZZAS
) -> DataFrame:
    """Count each customer's pizzas by type, and their delivered pizzas with and without modifiers."""
    lines = _load_order_lines(spark, source_dir)
    runs = _load_runs(spark, source_dir)
    return orders.customer_mix(lines, runs, _load_lookups(spark, source_dir), featured)


def customer_distance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each customer's mean delivery distance, per pizza and per run."""
    return orders.customer_distance(
        _load_order_lines(spark, source_dir), _load_runs(spark, source_dir)
    )


def volume_by_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count pizzas ordered by hour of day and by day of week."""
    return orders.volume_by_time(_load_order_lines(spark, source_dir))


def runner_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each runner's deliveries, success rate and mean time from order to pickup."""
    return runners.runner_scorecard(
        _load_order_lines(spark, source_dir), _load_runs(spark, source_dir)
    )


def run_speed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the speed of each delivery in kilometres per hour."""
    return runners.run_speed(_load_runs(spark, source_dir))


def prep_by_size(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the mean time to pickup by order size."""
    return runners.prep_by_size(
        _load_order_lines(spark, source_dir), _load_runs(spark, source_dir)
    )


def prep_time_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit a linear regression of time to pickup on the number of pizzas."""
    return runners.prep_time_model(
        _load_order_lines(spark, source_dir), _load_runs(spark, source_dir)
    )


def top_modifiers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank toppings by how often they are added and by how often they are excluded."""
    return ingredients.top_modifiers(
        _load_order_lines(spark, source_dir), _load_lookups(spark, source_dir)
    )


def item_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a readable label for each ordered pizza that lists its exclusions and extras."""
    return ingredients.item_labels(
        _load_order_lines(spark, source_dir), _load_lookups(spark, source_dir)
    )


def ingredient_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """List each ordered pizza's final ingredients, with double portions marked."""
    return ingredients.ingredient_labels(
        _load_order_lines(spark, source_dir), _load_lookups(spark, source_dir)
    )


def ingredient_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum the portions of each topping used in delivered pizzas."""
    lines = _load_order_lines(spark, source_dir)
    runs = _load_runs(spark, source_dir)
    return ingredients.ingredient_usage(lines, runs, _load_lookups(spark, source_dir))


def line_ingredient_set(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the kitchen's pick list: each pizza's recipe and extra toppings, with the portions to use."""
    lines = cleaning.numbered_lines(read_source(spark, source_dir, "customer_orders"))
    return ingredients.line_ingredient_set(lines, _load_lookups(spark, source_dir))


def _load_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.clean_lines(read_source(spark, source_dir, "customer_orders"))


def _load_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.clean_runs(read_source(spark, source_dir, "runner_orders"))


def _load_lookups(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "lookups")
