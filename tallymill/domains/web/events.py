"""Clickstream event type codes and page lookups."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.nulls import not_null
from tallymill.sources.lookups import entries

# The codes in ``event_type``.
PAGE_VIEW = 1
CART_ADD = 2
PURCHASE = 3
AD_IMPRESSION = 4
AD_CLICK = 5

# Maps each count column to the event type it counts.
EVENT_COUNTERS = {
    "page_views": PAGE_VIEW,
    "cart_adds": CART_ADD,
    "purchases": PURCHASE,
    "impressions": AD_IMPRESSION,
    "ad_clicks": AD_CLICK,
}


def is_event(event_type: int) -> Column:
    return F.col("event_type") == event_type


def counter_conditions() -> dict[str, Column]:
    return {name: is_event(event_type) for name, event_type in EVENT_COUNTERS.items()}


def pages(lookups: DataFrame) -> DataFrame:
    return entries(lookups, "Page", page_id="id", page_name="title")


def get_product_pages(lookups: DataFrame) -> DataFrame:
    product_lookups = lookups.filter(not_null("product_id"))
    return entries(
        product_lookups,
        "Page",
        page_id="id",
        product_name="title",
        product_category="product_category",
    )
