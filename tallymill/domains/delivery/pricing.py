"""Revenue and cost calculations for the delivery business."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.domains.delivery.cleaning import is_delivered
from tallymill.domains.delivery.menu import pizzas, toppings
from tallymill.functions.nulls import not_null
from tallymill.functions.numbers import MONEY, zero_if_null
from tallymill.functions.text import decode, parse_distinct_codes
from tallymill.operators.broadcast import broadcast_if_small


@dataclass(frozen=True)
class PricingConfig:
    """Default prices for pizzas and extras, case-insensitive overrides by name, and the runner pay rate."""

    pizza_price: Decimal = Decimal(10)
    special_pizzas: Mapping[str, Decimal] = field(
        default_factory=lambda: {"Ember Classic": Decimal(12)}
    )
    extra_price: Decimal = Decimal(1)
    special_extras: Mapping[str, Decimal] = field(
        default_factory=lambda: {"Cheese": Decimal(2)}
    )
    pay_per_km: Decimal = Decimal("0.30")


DEFAULT_PRICING = PricingConfig()


def profit_report(
    lines: DataFrame,
    runs: DataFrame,
    lookups: DataFrame,
    tariff: PricingConfig = DEFAULT_PRICING,
) -> DataFrame:
    """Return one row with revenue from delivered pizzas, charges for extras, runner cost and net revenue.

    Charges and runs are unioned and aggregated by order instead of joined, so large orders cannot cause skew.
    """
    pizza_prices = pizzas(lookups).select(
        "pizza_id",
        _lookup_price("pizza_name", tariff.special_pizzas, tariff.pizza_price).alias(
            "revenue"
        ),
    )
    extra_prices = toppings(lookups).select(
        "code",
        _lookup_price("topping_name", tariff.special_extras, tariff.extra_price).alias(
            "charges"
        ),
    )
    line_revenue = lines.join(broadcast_if_small(pizza_prices), "pizza_id").select(
        "order_id", "revenue"
    )
    extras = lines.filter(F.col("extras") != "").select(
        "order_id", F.explode(parse_distinct_codes("extras")).alias("code")
    )
    extra_charges = extras.join(broadcast_if_small(extra_prices), "code").drop("code")
    delivered_runs = runs.filter(is_delivered()).select(
        "order_id", "distance", F.lit(True).alias("delivered")
    )

    per_order = (
        line_revenue.unionByName(extra_charges, allowMissingColumns=True)
        .unionByName(delivered_runs, allowMissingColumns=True)
        .groupBy("order_id")
        .agg(
            (F.bool_or("delivered") & not_null("order_id")).alias("delivered"),
            *[F.sum(name).alias(name) for name in ("revenue", "charges", "distance")],
        )
    )
    revenue = zero_if_null(F.sum(F.when(F.col("delivered"), F.col("revenue"))))
    charges = zero_if_null(F.sum(F.when(F.col("delivered"), F.col("charges"))))
    runner_cost = F.round(zero_if_null(F.sum("distance")) * tariff.pay_per_km, 2)
    metrics = {
        "revenue": revenue,
        "extras_delivered": charges,
        "extras_all": zero_if_null(F.sum("charges")),
        "revenue_with_extras": revenue + charges,
        "runner_cost": runner_cost,
        "net_revenue": revenue - runner_cost,
    }
    return per_order.agg(
        *[metric.cast(MONEY).alias(name) for name, metric in metrics.items()]
    )


def _lookup_price(
    name_col: str, overrides: Mapping[str, Decimal], default_price: Decimal
) -> Column:
    return decode(
        F.lower(name_col),
        {name.lower(): price for name, price in overrides.items()},
        default_price,
    ).cast("decimal(9,2)")
