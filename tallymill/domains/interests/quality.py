"""Data quality reports on panel completeness and the impact of dropping low-coverage interests.

``panel`` is the metrics table after ``with_months``; it may still contain rows with a null interest ID.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.domains.interests.migration import identified
from tallymill.functions.dates import month_start
from tallymill.functions.nulls import not_null
from tallymill.functions.numbers import zero_if_null, percent
from tallymill.operators import panel as panels
from tallymill.operators.columns import evaluate_once
from tallymill.operators.shares import cumulative_share
from tallymill.operators.skew import HotKeys, find_hot_keys, salted_join

MIN_MONTHS = 6


def prepare_interest_map(interest_map: DataFrame) -> DataFrame:
    """Rename the interest map's ``id`` column to match the panel's join key."""
    return interest_map.withColumnRenamed("id", "interest_id")


def find_hot_interests(panel: DataFrame) -> HotKeys:
    """Detect hot keys using only the ``interest_id`` column, which avoids parsing months."""
    return find_hot_keys(identified(panel), "interest_id")


def orphan_keys(panel: DataFrame, interest_map: DataFrame) -> DataFrame:
    """Return the interest IDs found in either the panel or the interest map, but not both."""
    return panels.find_unmatched_keys(
        panel,
        prepare_interest_map(interest_map),
        "interest_id",
        "not_in_map",
        "not_in_metrics",
    )


def coverage(panel: DataFrame, interest_map: DataFrame) -> DataFrame:
    """Return each mapped interest's record and month counts, and whether it appears in every month of the panel."""
    panel_months = identified(panel).agg(F.count_distinct("month_year")).scalar()
    coverage_counts = panels.coverage(
        panel, "interest_id", "month_year", F.count("*").alias("records")
    )
    return (
        coverage_counts.join(prepare_interest_map(interest_map), "interest_id")
        .select(
            "interest_id",
            "interest_name",
            "records",
            F.col("periods").cast("bigint").alias("month_count"),
        )
        .withColumn("panel_months", panel_months)
        .withColumn("in_every_month", F.col("month_count") == F.col("panel_months"))
    )


def detail(panel: DataFrame, interest_map: DataFrame) -> DataFrame:
    """Join metrics with a non-null month to interest metadata and flag rows that predate the interest's creation.

    Months are represented by their first day, so an interest created mid-month sets only
    ``before_creation``. ``before_creation_month`` flags rows from a month before the creation month.
    """
    metric_cols = ["composition", "index_value", "ranking", "percentile_ranking"]
    monthly_metrics = panel.select(
        "interest_id", F.col("month_year").alias("month_start"), *metric_cols
    )
    valid_metrics = evaluate_once(monthly_metrics, "month_start").filter(
        not_null("interest_id", "month_start")
    )
    joined = salted_join(
        valid_metrics,
        prepare_interest_map(interest_map),
        ["interest_id"],
        hot=find_hot_interests(panel),
    )
    month = F.col("month_start")
    created_at = F.col("created_at")
    return joined.withColumns(
        {
            "before_creation": F.coalesce(
                month.cast("timestamp_ntz") < created_at, F.lit(False)
            ),
            "before_creation_month": F.coalesce(
                month < month_start(created_at), F.lit(False)
            ),
        }
    )


def coverage_curve(panel: DataFrame, above_percent: Decimal = Decimal(90)) -> DataFrame:
    """Count interests by number of dated rows, keeping levels whose descending cumulative share exceeds ``above_percent``."""
    row_counts = (
        identified(panel)
        .groupBy("interest_id")
        .agg(F.count("month_year").alias("dated_rows"))
    )
    histogram = row_counts.groupBy("dated_rows").agg(F.count("*").alias("interests"))
    curve = histogram.withColumn(
        "cumulative_percent", cumulative_share("interests", F.desc("dated_rows"))
    )
    return curve.filter(F.col("cumulative_percent") > above_percent)


def removal_impact(panel: DataFrame, min_months: int = MIN_MONTHS) -> DataFrame:
    """Count each month's rows with a null interest ID, and the rows that ``min_months`` would keep or drop."""
    monthly_counts = panel.groupBy(
        "interest_id", F.col("month_year").alias("month_start")
    ).agg(F.count("*").alias("records"))
    month_count = F.count("month_start").over(Window.partitionBy("interest_id"))
    flagged_counts = monthly_counts.withColumn(
        "dense", F.when(not_null("interest_id"), month_count >= min_months)
    )

    def count_records_where(condition: Column) -> Column:
        return zero_if_null(F.sum(F.when(condition, F.col("records"))))

    retained_count = count_records_where(F.col("dense"))
    dropped_count = count_records_where(~F.col("dense"))
    return flagged_counts.groupBy("month_start").agg(
        F.sum("records").alias("records"),
        count_records_where(F.col("interest_id").isNull()).alias("without_id"),
        retained_count.alias("kept"),
        dropped_count.alias("dropped"),
        F.count_if("dense").alias("dense_interests"),
        percent(dropped_count, retained_count + dropped_count).alias("dropped_percent"),
    )
