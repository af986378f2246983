"""Site traffic metrics: visits, reach, top pages and purchase rates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.domains.web.events import (
    EVENT_COUNTERS,
    PAGE_VIEW,
    PURCHASE,
    counter_conditions,
    is_event,
    pages,
)
from tallymill.functions.dates import month_start
from tallymill.functions.nulls import not_null
from tallymill.functions.numbers import percent, ratio
from tallymill.functions.text import equals_ignore_case
from tallymill.operators.broadcast import broadcast_if_small
from tallymill.operators.ranking import top_k_per_group

# HyperLogLog sketches with 2**14 registers have a standard error of about 0.8%, and take at most 16 KB each.
SKETCH_PRECISION = 14


def site_overview(
    events: DataFrame, registrations: DataFrame, lookups: DataFrame
) -> DataFrame:
    """Return one row: users, cookies per user, visits, purchase rate, and checkout abandonment by event and visit."""
    user_stats = registrations.filter(not_null("customer_id")).agg(
        F.struct(
            F.count_distinct("customer_id").alias("user_count"),
            ratio(F.count("cookie_id"), F.count_distinct("customer_id"), 0).alias(
                "cookies_per_user"
            ),
        )
    )
    page_flags = pages(lookups).select(
        "page_id",
        equals_ignore_case("page_name", "Checkout").alias("checkout"),
        equals_ignore_case("page_name", "Confirmation").alias("confirmation"),
    )
    visits = (
        events.join(broadcast_if_small(page_flags), "page_id", "left")
        .groupBy("visit_id")
        .agg(
            F.count_if("checkout").alias("checkouts"),
            F.count_if("confirmation").alias("confirmations"),
            F.count_if(is_event(PURCHASE)).alias("purchases"),
        )
    )

    def count_visits_if(condition: Column) -> Column:
        return F.count(F.when(condition, F.col("visit_id")))

    has_purchase = F.col("purchases") > 0
    has_checkout = F.col("checkouts") > 0
    rates = visits.agg(
        F.count("visit_id").alias("visits"),
        percent(count_visits_if(has_purchase), F.count("visit_id"), 4)
        .cast("decimal(9,4)")
        .alias("purchase_percent"),
        percent(F.sum("checkouts") - F.sum("confirmations"), F.sum("checkouts")).alias(
            "abandon_by_event"
        ),
        percent(
            count_visits_if(has_checkout & ~has_purchase), count_visits_if(has_checkout)
        ).alias("abandon_by_visit"),
    )
    return rates.withColumn("users", user_stats.scalar()).select(
        "users.*", *rates.columns
    )


def monthly_traffic(events: DataFrame) -> DataFrame:
    """Return exact distinct visit counts and event counts by type for each month."""
    is_other_event = ~F.coalesce(
        F.col("event_type").isin(*EVENT_COUNTERS.values()), F.lit(False)
    )
    by_month = events.filter(not_null("event_time")).groupBy(
        month_start(F.col("event_time")).alias("month_start")
    )
    return by_month.agg(
        F.count_distinct("visit_id").alias("visits"),
        *[
            F.count_if(condition).alias(name)
            for name, condition in counter_conditions().items()
        ],
        F.count_if(is_other_event).alias("other_events"),
    )


def top_pages(events: DataFrame, lookups: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` pages by total events and by page views, excluding pages missing from ``lookups``."""
    counts = (
        events.filter(not_null("event_time"))
        .groupBy("page_id")
        .agg(
            F.count("*").alias("all_events"),
            F.count_if(is_event(PAGE_VIEW)).alias("views"),
        )
        .join(broadcast_if_small(pages(lookups)), "page_id")
        .unpivot(["page_id", "page_name"], ["all_events", "views"], "variant", "hits")
    )
    ranked_pages = top_k_per_group(
        counts.filter(F.col("hits") > 0), ["variant"], [F.desc("hits"), "page_id"], k
    )
    return ranked_pages.select("variant", "place", "page_id", "page_name", "hits")


def reach_sketches(events: DataFrame) -> DataFrame:
    """Compute event counts and HyperLogLog sketches of visits and cookies per month and page.

    Sketches from separate loads can be stored and merged by ``monthly_reach``, so an incremental refresh
    only has to read new events.
    """

    def build_sketch(column: str) -> Column:
        # Sketching a hash is faster than sketching a string, and counts the empty string as a distinct value.
        return F.hll_sketch_agg(
            F.when(not_null(column), F.xxhash64(column)), SKETCH_PRECISION
        )

    return (
        events.filter(not_null("event_time", "page_id"))
        .groupBy(month_start(F.col("event_time")).alias("month_start"), "page_id")
        .agg(
            F.count("*").alias("event_count"),
            build_sketch("visit_id").alias("visits"),
            build_sketch("cookie_id").alias("cookies"),
        )
    )


def monthly_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct visits and cookies per month and page, with subtotals for each and a grand total."""
    return sketches.cube("month_start", "page_id").agg(
        F.sum("event_count").alias("event_count"),
        F.hll_sketch_estimate(F.hll_union_agg("visits")).alias("approx_visits"),
        F.hll_sketch_estimate(F.hll_union_agg("cookies")).alias("approx_cookies"),
    )
