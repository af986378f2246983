"""Visit-level aggregation, campaign matching and ad uplift."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.domains.web.events import (
    CART_ADD,
    EVENT_COUNTERS,
    counter_conditions,
    is_event,
    get_product_pages,
)
from tallymill.functions.nulls import not_null
from tallymill.functions.numbers import WIDE_INTEGER, mean, percent
from tallymill.operators.broadcast import is_small
from tallymill.operators.funnel import (
    build_path_segments,
    summarize_sessions,
    concat_path_segments,
)
from tallymill.operators.skew import lookup_join
from tallymill.operators.temporal import match_interval
from tallymill.sources.lookups import entries
from tallymill.sources.scratch import materialize


def visit_counts(events: DataFrame, *also_by: str) -> DataFrame:
    """Return one row per visit with its ``start_time``, ``end_time`` and event counts by type."""
    visit_events = events.filter(not_null("visit_id"))
    return summarize_sessions(
        visit_events, ["visit_id", *also_by], "event_time", counter_conditions()
    )


def with_campaign(visits: DataFrame, lookups: DataFrame) -> DataFrame:
    """Add the campaign active at each visit's start time. If campaigns overlap, use the most recently started."""
    campaigns = entries(
        lookups,
        "Campaign",
        campaign_id="id",
        campaign_name="title",
        begins="start_date",
        ends="end_date",
    )
    priority_order = [F.desc("begins"), "campaign_name", "campaign_id"]
    return match_interval(
        visits, "start_time", campaigns, "begins", "ends", priority_order
    ).drop("begins", "ends")


def with_customer(df: DataFrame, registrations: DataFrame) -> DataFrame:
    """Add the smallest customer id registered to each row's cookie. ``df`` is evaluated only once."""
    cookie_customers = registrations.groupBy("cookie_id").agg(
        F.min("customer_id").alias("customer_id")
    )
    # Unless the lookup can be broadcast, the input is scanned for hot keys before the join, so materialize it.
    return lookup_join(
        df if is_small(cookie_customers) else materialize(df),
        cookie_customers,
        ["cookie_id"],
        "left",
    )


def build_customer_visits(events: DataFrame, registrations: DataFrame) -> DataFrame:
    """Return one row per visit with its start time, event counts and customer id (null for unregistered cookies).

    Cookies can be shared, so each visit is assigned the smallest customer id across its cookies.
    """
    return (
        _aggregate_by_visit_and_cookie(events, registrations)
        .groupBy("visit_id")
        .agg(*_visit_aggregates())
    )


def visit_summary(
    events: DataFrame, registrations: DataFrame, lookups: DataFrame
) -> DataFrame:
    """Return one row per visit: customer, start time, event counts, campaign and cart products in the order added."""
    cart_adds = events.filter(is_event(CART_ADD) & not_null("visit_id"))
    cart_segments = build_path_segments(
        cart_adds,
        "visit_id",
        "sequence_number",
        "page_id",
        get_product_pages(lookups),
        "product_name",
    )
    partial_summaries = _aggregate_by_visit_and_cookie(
        events, registrations
    ).unionByName(cart_segments, allowMissingColumns=True)
    visits = partial_summaries.groupBy("visit_id").agg(
        *_visit_aggregates(), concat_path_segments().alias("cart_products")
    )
    return with_campaign(visits, lookups).select(
        "visit_id",
        "customer_id",
        F.col("start_time").alias("visit_start_time"),
        "page_views",
        "cart_adds",
        "purchases",
        (F.col("purchases") > 0).alias("has_purchase"),
        "campaign_name",
        "impressions",
        "ad_clicks",
        "cart_products",
    )


def campaign_uplift(visits: DataFrame, lookups: DataFrame) -> DataFrame:
    """Compare purchase rates from ``visit_counts`` per campaign by ad exposure: clicked, impression only or none.

    ``uplift_points`` is a group's purchase rate minus that of the unexposed visits, in percentage points.
    """
    return _compare_exposures(with_campaign(visits, lookups), "visits")


def customer_uplift(
    events: DataFrame, registrations: DataFrame, lookups: DataFrame
) -> DataFrame:
    """Compute ``campaign_uplift`` over known customers, so an ad is also credited for purchases on other visits."""
    visits = build_customer_visits(events, registrations)
    campaign_visits = with_campaign(
        visits.filter(not_null("customer_id")), lookups
    ).filter(not_null("campaign_id"))
    by_customer = campaign_visits.groupBy("campaign_id", "campaign_name", "customer_id")
    return _compare_exposures(
        by_customer.agg(*[F.sum(name).alias(name) for name in EVENT_COUNTERS]),
        "customers",
    )


def _aggregate_by_visit_and_cookie(
    events: DataFrame, registrations: DataFrame
) -> DataFrame:
    """Count events per visit and cookie in a single scan, and add each cookie's customer id."""
    return with_customer(
        visit_counts(events, "cookie_id").drop("end_time"), registrations
    )


def _visit_aggregates() -> list[Column]:
    min_aggs = [F.min(name).alias(name) for name in ("customer_id", "start_time")]
    return min_aggs + [F.sum(name).alias(name) for name in EVENT_COUNTERS]


def _compare_exposures(event_counts: DataFrame, unit: str) -> DataFrame:
    """Compute purchase rates and uplift by campaign and exposure. ``unit`` is the input grain: visits or customers."""
    exposure = (
        F.when(F.col("ad_clicks") > 0, "clicked")
        .when(F.col("impressions") > 0, "shown")
        .otherwise("none")
    )
    converted_col = f"buying_{unit}"
    exposure_stats = (
        event_counts.groupBy("campaign_id", "campaign_name", exposure.alias("exposure"))
        .agg(
            F.count("*").alias(unit),
            F.count_if(F.col("purchases") > 0).alias(converted_col),
            percent(F.count_if(F.col("purchases") > 0), F.count("*")).alias(
                "purchase_percent"
            ),
            mean("page_views").alias("mean_views"),
            mean("cart_adds").alias("mean_cart_adds"),
        )
        .filter(not_null("campaign_id"))
    )

    def get_baseline(count_col: str) -> Column:
        unexposed_count = F.when(
            F.col("exposure") == "none", F.col(count_col).cast(WIDE_INTEGER)
        )
        return F.max(unexposed_count).over(Window.partitionBy("campaign_id"))

    # Use a common denominator so that the difference between the two rates is rounded only once.
    numerator = F.col(converted_col) * get_baseline(unit) - get_baseline(
        converted_col
    ) * F.col(unit)
    return exposure_stats.withColumn(
        "uplift_points", percent(numerator, F.col(unit) * get_baseline(unit))
    )
