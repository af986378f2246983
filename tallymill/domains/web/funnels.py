"""View-to-purchase conversion funnels. A purchase event has no product; it applies to the visit's whole cart."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.domains.web.events import (
    CART_ADD,
    PAGE_VIEW,
    PURCHASE,
    is_event,
    get_product_pages,
)
from tallymill.functions.nulls import not_null
from tallymill.functions.numbers import MONEY, WIDE_INTEGER, percent
from tallymill.functions.text import equals_ignore_case
from tallymill.operators.broadcast import broadcast_if_small
from tallymill.operators.funnel import (
    FUNNEL_COUNTS,
    compute_funnel_counts,
    aggregate_funnel_activity,
    count_completed_stages,
)
from tallymill.operators.ranking import top_k_per_group
from tallymill.sources.lookups import entries

FUNNEL_STAGES = ("visit", "product_view", "cart_add", "checkout", "purchase")


def aggregate_product_activity(events: DataFrame, lookups: DataFrame) -> DataFrame:
    """Aggregate views and cart adds on product pages, and purchases on any page, by visit and page."""
    product_pages = get_product_pages(lookups).select(
        "page_id", F.col("page_id").alias("product_page")
    )
    funnel_events = events.filter(
        F.col("event_type").isin(PAGE_VIEW, CART_ADD, PURCHASE)
    )
    enriched = funnel_events.join(
        broadcast_if_small(product_pages), "page_id", "left"
    ).withColumn("page_id", F.col("product_page"))
    return aggregate_funnel_activity(
        enriched,
        "visit_id",
        "page_id",
        is_event(PAGE_VIEW),
        is_event(CART_ADD),
        is_event(PURCHASE),
    )


def funnel_fallout(events: DataFrame, lookups: DataFrame) -> DataFrame:
    """Count the visits that reach each of the ``FUNNEL_STAGES`` via all earlier stages, and the drop-off at each."""
    pages = entries(
        lookups, "Page", page_id="id", product_id="product_id", title="title"
    )
    enriched = events.filter(not_null("visit_id")).join(
        broadcast_if_small(pages), "page_id", "left"
    )
    is_view = is_event(PAGE_VIEW)
    is_product = not_null("product_id")
    is_checkout = equals_ignore_case("title", "Checkout")
    conditions = (
        is_view & is_product,
        is_event(CART_ADD) & is_product,
        is_view & is_checkout,
        is_event(PURCHASE),
    )

    # A view of a checkout page that also shows a product can count toward either stage.
    matched_stage = F.coalesce(
        *[F.when(condition, stage) for stage, condition in enumerate(conditions, 1)]
    )
    stages = F.when(is_view & is_product & is_checkout, F.lit([1, 3])).otherwise(
        F.array(matched_stage)
    )
    stage_events = enriched.withColumn("stage", F.explode(stages))
    visits = count_completed_stages(
        stage_events, "visit_id", "sequence_number", "stage", len(conditions)
    )

    stage_counts = F.array(
        *[F.count_if(F.col("passed") >= stage) for stage in range(len(FUNNEL_STAGES))]
    ).alias("counts")
    stage_index = F.col("index")
    visit_count = F.col("visits")
    dropoff_count = visit_count - F.get("counts", stage_index + 1)
    return (
        visits.agg(stage_counts)
        .select("counts", F.posexplode("counts").alias("index", "visits"))
        .select(
            (stage_index + 1).alias("stage_no"),
            F.lit(list(FUNNEL_STAGES))[stage_index].alias("stage_name"),
            visit_count,
            dropoff_count.alias("fallen_out"),
            percent(dropoff_count, visit_count).alias("fallout_percent"),
            percent(visit_count, F.col("counts")[0]).alias("reach_percent"),
        )
    )


def with_product_names(counts: DataFrame, lookups: DataFrame) -> DataFrame:
    enriched = counts.join(broadcast_if_small(get_product_pages(lookups)), "page_id")
    return enriched.select("page_id", "product_name", *FUNNEL_COUNTS)


def product_funnel(events: DataFrame, lookups: DataFrame) -> DataFrame:
    """Count views, cart adds, and abandoned and purchased cart adds per product page."""
    return with_product_names(
        compute_funnel_counts(
            aggregate_product_activity(events, lookups), "visit_id", "page_id"
        ),
        lookups,
    )


def category_funnel(products: DataFrame, lookups: DataFrame) -> DataFrame:
    """Sum the product funnel counts by category, treating null as its own category."""
    categories = get_product_pages(lookups).select("page_id", "product_category")
    grouped = products.join(broadcast_if_small(categories), "page_id").groupBy(
        "product_category"
    )
    return grouped.agg(*[F.sum(name).alias(name) for name in FUNNEL_COUNTS])


def funnel_leaders(products: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` products by each funnel count, by fewest views, and by view-to-purchase percentage."""
    metrics = {name: F.col(name) for name in FUNNEL_COUNTS}
    metrics |= {
        "fewest_views": F.col("views"),
        "conversion": percent(F.col("purchased"), F.col("views")),
    }
    unpivoted = products.unpivot(
        ["page_id", "product_name"],
        [value.cast(MONEY).alias(name) for name, value in metrics.items()],
        "metric",
        "metric_value",
    )
    value = F.col("metric_value")
    sort_key = F.when(F.col("metric") == "fewest_views", value).otherwise(-value)
    top_products = top_k_per_group(
        unpivoted.filter(value.isNotNull()), ["metric"], [sort_key, "page_id"], k
    )
    return top_products.select("metric", "place", "page_id", "product_name", value)


def conversion_rates(products: DataFrame) -> DataFrame:
    """Return one row with the unweighted mean view-to-cart and cart-to-purchase rates across products."""

    def compute_mean_rate(numerator_col: str, denominator_col: str) -> Column:
        rate = F.try_divide(
            F.col(numerator_col).cast(WIDE_INTEGER),
            F.col(denominator_col).cast(WIDE_INTEGER),
        )
        # Repeating decimals such as 1/3 lose precision. Round to 16 places first so exact halves round correctly.
        return (F.avg(rate).cast("decimal(30,16)") * 100).cast(MONEY)

    return products.agg(
        compute_mean_rate("cart_adds", "views").alias("view_to_cart_percent"),
        compute_mean_rate("purchased", "cart_adds").alias("cart_to_purchase_percent"),
    )
