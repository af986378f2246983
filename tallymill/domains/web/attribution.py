"""Multi-touch attribution of each sale to the buyer's preceding ad clicks, across visits and cookies.

Instead of joining sales to clicks, both are unioned into one timeline per buyer. Running totals then give each
sale's click history and each click's credit from later sales. The timeline is partitioned by hour to mitigate
skew, so a high-volume buyer, such as a shop's terminals, is spread over many tasks.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.domains.web.events import AD_CLICK, PURCHASE, is_event
from tallymill.domains.web.visits import with_campaign, with_customer
from tallymill.functions.nulls import not_null
from tallymill.functions.numbers import zero_if_null
from tallymill.operators.skew import lookup_join
from tallymill.sources.lookups import entries
from tallymill.sources.scratch import materialize

ATTRIBUTION_COLUMNS = (
    "clicks",
    "first_click_sales",
    "last_click_sales",
    "shared_sales",
)


def campaign_attribution(
    events: DataFrame, registrations: DataFrame, lookups: DataFrame
) -> DataFrame:
    """Return each campaign's click count and its sales under first-click, last-click and linear attribution.

    A visit with a purchase counts as one sale. Each anonymous visit is treated as a separate buyer. An extra row
    with a null campaign holds the unattributed sales, which have no preceding click.
    """
    timeline = materialize(
        _with_click_history(
            materialize(_build_buyer_timeline(events, registrations, lookups))
        )
    )
    sales = timeline.filter("sales > 0")
    null_campaign_id = F.lit(None).cast("bigint").alias("campaign_id")
    attribution_dfs = [
        entries(lookups, "Campaign", campaign_id="id", campaign_name="title"),
        sales.select("first.campaign_id", F.col("sales").alias("first_click_sales")),
        sales.select("last.campaign_id", F.col("sales").alias("last_click_sales")),
        sales.filter(F.col("first").isNull()).agg(
            null_campaign_id, F.sum("sales").cast("double").alias("shared_sales")
        ),
        _compute_linear_attribution(timeline),
    ]
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), attribution_dfs
    )
    totals = [zero_if_null(F.sum(name)).alias(name) for name in ATTRIBUTION_COLUMNS]
    return combined.groupBy("campaign_id").agg(
        F.max("campaign_name").alias("campaign_name"), *totals
    )


def _build_buyer_timeline(
    events: DataFrame, registrations: DataFrame, lookups: DataFrame
) -> DataFrame:
    """Count ``clicks`` and ``sales`` per ``buyer`` and ``time``. Clicks with the same timestamp share a campaign."""
    valid_events = events.filter(not_null("visit_id", "event_time"))
    event_time = F.col("event_time")
    cookie_aggs = F.min(F.when(is_event(PURCHASE), event_time)).alias(
        "time"
    ), F.bool_or(is_event(AD_CLICK)).alias("clicked")
    visit_cookies = with_customer(
        valid_events.groupBy("visit_id", "cookie_id").agg(*cookie_aggs), registrations
    )
    customer_id = F.min("customer_id")
    buyer = F.struct(
        customer_id.alias("customer_id"),
        F.when(customer_id.isNull(), F.col("visit_id")).alias("visit_id"),
    )
    visit_aggs = (
        buyer.alias("buyer"),
        F.min("time").alias("time"),
        F.bool_or("clicked").alias("clicked"),
    )
    visits = materialize(
        visit_cookies.groupBy("visit_id")
        .agg(*visit_aggs)
        .filter(not_null("time") | F.col("clicked"))
    )

    distinct_clicks = (
        valid_events.filter(is_event(AD_CLICK))
        .select("visit_id", event_time.alias("start_time"))
        .distinct()
    )
    campaign_clicks = with_campaign(distinct_clicks, lookups).filter(
        not_null("campaign_id")
    )
    clicks = lookup_join(
        campaign_clicks, visits.select("visit_id", "buyer"), ["visit_id"]
    )
    clicks_and_sales = clicks.select(
        "buyer", F.col("start_time").alias("time"), "campaign_id"
    ).unionByName(
        visits.filter(not_null("time")).select("buyer", "time"),
        allowMissingColumns=True,
    )
    hour_bucket = F.unix_date(F.col("time").cast("date")) * 24 + F.hour("time")
    return clicks_and_sales.groupBy("buyer", hour_bucket.alias("hour"), "time").agg(
        F.count("campaign_id").alias("clicks"),
        F.count_if(F.col("campaign_id").isNull()).alias("sales"),
        F.max("campaign_id").alias("campaign_id"),
    )


def _with_click_history(timeline: DataFrame) -> DataFrame:
    """Add the buyer's ``first`` and ``last`` click as of each row, and the per-click ``share`` of the row's sales."""
    click = F.when(F.col("clicks") > 0, F.struct("time", "campaign_id"))
    hourly_aggs = (
        F.sum("clicks").alias("earlier"),
        F.min(click).alias("first"),
        F.max(click).alias("last"),
    )
    prior_hours_window = (
        Window.partitionBy("buyer")
        .orderBy("hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cumulative_aggs = {
        "earlier": F.sum("earlier"),
        "first": F.min("first"),
        "last": F.max("last"),
    }
    hourly_clicks = timeline.groupBy("buyer", "hour").agg(*hourly_aggs)
    prior_clicks = hourly_clicks.withColumns(
        {name: agg.over(prior_hours_window) for name, agg in cumulative_aggs.items()}
    )

    running_window = Window.partitionBy("buyer", "hour").orderBy("time")
    return timeline.join(prior_clicks, ["buyer", "hour"]).withColumns(
        {
            "first": F.coalesce("first", F.min(click).over(running_window)),
            "last": F.coalesce(F.max(click).over(running_window), "last"),
            "share": F.try_divide(
                "sales",
                zero_if_null(F.col("earlier")) + F.sum("clicks").over(running_window),
            ),
        }
    )


def _compute_linear_attribution(timeline: DataFrame) -> DataFrame:
    """Credit each click with its share of the buyer's sales in the rest of its hour and in all later hours."""
    rest_of_hour_share = F.sum("share").over(
        Window.partitionBy("buyer", "hour").orderBy(F.desc("time"))
    )
    same_hour_credits = timeline.withColumn(
        "owed", F.col("clicks") * rest_of_hour_share
    )
    hourly_totals = same_hour_credits.groupBy("buyer", "hour", "campaign_id").agg(
        *[zero_if_null(F.sum(name)).alias(name) for name in ("clicks", "owed", "share")]
    )
    later_hours_window = (
        Window.partitionBy("buyer")
        .orderBy(F.desc("hour"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    credit = F.col("owed") + F.col("clicks") * zero_if_null(
        F.sum("share").over(later_hours_window)
    )
    return hourly_totals.select("campaign_id", "clicks", credit.alias("shared_sales"))
