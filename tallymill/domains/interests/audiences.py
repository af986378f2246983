"""Build a monthly interest panel for members and non-members from first-party clickstream data.

An interest is a product that has a page. Each cookie's monthly interests are stored as a bitset of 64-bit words,
so a cookie shared by many customers fans out to them once per word and month rather than once per interest.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.dates import month_start
from tallymill.functions.nulls import not_null
from tallymill.functions.numbers import WIDE_INTEGER, percent, integer_divide, ratio
from tallymill.operators.skew import lookup_join, salted_join
from tallymill.sources.lookups import entries
from tallymill.sources.scratch import materialize

_METRIC_TYPE = "decimal(9,2)"
_WORD_BITS = 64


def panel_build(
    events: DataFrame, registrations: DataFrame, lookups: DataFrame
) -> DataFrame:
    """Compute the audience size (``customers``) and derived metrics per customer list, month and interest.

    A customer is in an interest's audience if any of their cookies has an event on one of its pages. ``composition``
    is the audience as a percentage of the list, and ``index_value`` divides that by its mean over non-empty lists.
    ``ranking`` and ``percentile_ranking`` use the rounded index within each list and month; ties share a rank.
    """
    customer_list = (
        F.when(F.count("join_date") > 0, "member")
        .otherwise("non_member")
        .alias("customer_list")
    )
    customers = materialize(
        registrations.filter(not_null("customer_id"))
        .groupBy("customer_id")
        .agg(customer_list)
    )
    cookies = registrations.filter(not_null("customer_id", "cookie_id")).select(
        "customer_id", "cookie_id"
    )
    customer_cookies = materialize(
        lookup_join(cookies, customers, ["customer_id"]).distinct()
    )
    list_sizes = dict(customers.groupBy("customer_list").count().collect())
    return _with_metrics(
        _compute_audience_sizes(events, customer_cookies, lookups), list_sizes
    )


def _compute_audience_sizes(
    events: DataFrame, customer_cookies: DataFrame, lookups: DataFrame
) -> DataFrame:
    pages = entries(
        lookups.filter(not_null("product_id")),
        "Page",
        page_id="id",
        interest_id="product_id",
    )
    interest_index = F.dense_rank().over(Window.orderBy("interest_id")) - 1
    bitmask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), interest_index % _WORD_BITS
    )
    page_bitmasks = materialize(
        pages.withColumns(
            {"word": integer_divide(interest_index, _WORD_BITS), "bit": bitmask}
        )
    )

    month = month_start(F.col("event_time")).alias("month_start")
    page_events = events.filter(not_null("cookie_id", "event_time")).select(
        "cookie_id", "page_id", month
    )
    by_cookie = lookup_join(page_events, page_bitmasks, ["page_id"]).groupBy(
        "cookie_id", "month_start", "word"
    )
    customer_cookie_bitsets = salted_join(
        customer_cookies, by_cookie.agg(F.bit_or("bit").alias("bits")), ["cookie_id"]
    )
    by_customer = customer_cookie_bitsets.groupBy(
        "customer_list", "customer_id", "month_start", "word"
    )
    customer_bitsets = by_customer.agg(F.bit_or("bits").alias("bits"))

    is_set = F.col("bits").bitwiseAND(F.col("bit")) != 0
    all_bitmasks = F.explode(
        F.array(
            *[
                F.shiftleft(F.lit(1).cast("bigint"), position)
                for position in range(_WORD_BITS)
            ]
        )
    )
    by_bit = (
        customer_bitsets.withColumn("bit", all_bitmasks)
        .filter(is_set)
        .groupBy("customer_list", "month_start", "word", "bit")
    )
    audience_sizes = by_bit.count().join(
        page_bitmasks.drop("page_id").distinct(), ["word", "bit"]
    )
    return audience_sizes.select(
        "customer_list", "month_start", "interest_id", F.col("count").alias("customers")
    )


def _with_metrics(audiences: DataFrame, list_sizes: dict[str, int]) -> DataFrame:
    is_member = F.col("customer_list") == "member"
    num_members = list_sizes.get("member", 1)
    num_non_members = list_sizes.get("non_member", 1)
    # Scale both lists' shares to a common denominator so that the index is rounded only once.
    scaled_share = F.col("customers").cast(WIDE_INTEGER) * F.when(
        is_member, num_non_members
    ).otherwise(num_members)
    index = ratio(
        scaled_share,
        F.sum(scaled_share).over(Window.partitionBy("month_start", "interest_id")),
        factor=len(list_sizes),
    )
    composition = percent(
        F.col("customers"), F.when(is_member, num_members).otherwise(num_non_members)
    )
    metrics = audiences.withColumns(
        {
            "composition": composition.cast(_METRIC_TYPE),
            "index_value": index.cast(_METRIC_TYPE),
        }
    )

    list_month_window = Window.partitionBy("customer_list", "month_start")
    ranked = metrics.withColumn(
        "ranking", F.rank().over(list_month_window.orderBy(F.desc("index_value")))
    )
    num_interests = F.count("*").over(list_month_window)
    return ranked.withColumn(
        "percentile_ranking",
        percent(num_interests - F.col("ranking"), num_interests).cast(_METRIC_TYPE),
    )
