"""Interest rankings. Ties are broken by the lowest interest ID unless a function documents that it keeps them.

Only top-k results are broadcast: at most ``k`` rows per side (top or bottom) or per month.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.domains.interests.quality import (
    MIN_MONTHS,
    prepare_interest_map,
    find_hot_interests,
)
from tallymill.functions.nulls import not_null
from tallymill.functions.numbers import to_hundredths, mean, ratio, sample_stddev
from tallymill.operators import panel as panels
from tallymill.operators.columns import evaluate_once
from tallymill.operators.ranking import top_k_overall, top_k_per_group, top_k_values
from tallymill.operators.skew import repeat_rows, salted_join


def composition_extremes(
    panel: DataFrame, k: int = 10, min_months: int = MIN_MONTHS
) -> DataFrame:
    """Rank interests meeting ``min_months`` by peak composition and return the top and bottom ``k``, with their peak months."""
    peak = F.col("peak_composition")
    peaks = _filter_by_coverage(
        panel, min_months, F.max("composition").alias("peak_composition")
    ).filter(peak.isNotNull())
    unpivoted_peaks = peaks.unpivot(
        peaks.columns, [(-peak).alias("top"), peak.alias("bottom")], "side", "order"
    )
    extremes = top_k_per_group(unpivoted_peaks, ["side"], ["order", "interest_id"], k)
    peak_rows = panel.join(F.broadcast(extremes), "interest_id").filter(
        F.col("composition") == peak
    )
    return peak_rows.select(
        "side", "place", "interest_id", F.col("month_year").alias("month_start"), peak
    ).distinct()


def best_average_rank(
    panel: DataFrame, interest_map: DataFrame, k: int = 5, min_months: int = MIN_MONTHS
) -> DataFrame:
    """Return the ``k`` mapped interests with the smallest mean ranking, among those meeting the coverage threshold."""
    mean_rankings = _filter_by_coverage(
        panel, min_months, mean("ranking").alias("mean_ranking")
    ).filter(not_null("mean_ranking"))
    top_interests = top_k_overall(
        mean_rankings.join(_names(interest_map), "interest_id"),
        ["mean_ranking", "interest_id"],
        k,
    )
    return top_interests.select("place", "interest_id", "interest_name", "mean_ranking")


def most_volatile(
    panel: DataFrame, interest_map: DataFrame, k: int = 5, min_months: int = MIN_MONTHS
) -> DataFrame:
    """Return the top ``k`` interests by standard deviation of percentile ranking, with their low and high months.

    Only mapped interests meeting the coverage threshold are ranked. If an interest's minimum or maximum
    occurs in several months, one row is returned per combination.
    """
    percentile = F.col("percentile_ranking")
    percentile_stats = _filter_by_coverage(
        panel,
        min_months,
        sample_stddev(percentile).alias("deviation"),
        F.min(percentile).alias("low_value"),
        F.max(percentile).alias("high_value"),
    ).filter(not_null("deviation"))
    top_interests = top_k_overall(
        percentile_stats.join(_names(interest_map), "interest_id"),
        [F.desc("deviation"), "interest_id"],
        k,
    )
    top_interest_metrics = panel.join(F.broadcast(top_interests), "interest_id")
    return (
        top_interest_metrics.groupBy(*top_interests.columns)
        .agg(
            panels.count_periods_where(
                percentile == F.col("low_value"), "month_year"
            ).alias("low_months"),
            panels.count_periods_where(
                percentile == F.col("high_value"), "month_year"
            ).alias("high_months"),
        )
        .withColumn("low_month", F.explode("low_months"))
        .withColumn("high_month", F.explode("high_months"))
        .select(
            "interest_id",
            "interest_name",
            "deviation",
            "low_month",
            "low_value",
            "high_month",
            "high_value",
        )
    )


def monthly_top_ten(
    panel: DataFrame, interest_map: DataFrame, k: int = 10
) -> DataFrame:
    """Return each month's top ``k`` ranks by average composition, including ties, with the mean of those rows.

    ``appearances`` counts an interest's result rows across all months. Ranks are computed from value
    counts, so a month with a large number of tied rows is never sorted in a single task.
    """
    metric_col = "average_composition"
    month_window = Window.partitionBy("month_start")
    month_mean = ratio(
        F.sum(F.col(metric_col) * F.col("holders")).over(month_window),
        F.sum("holders").over(month_window),
    )
    compositions = _get_named_compositions(panel, interest_map)
    top_values = top_k_values(compositions, "month_start", metric_col, k).withColumn(
        "month_mean", month_mean
    )

    top_interests = (
        _compute_average_compositions(panel)
        .join(F.broadcast(top_values), ["month_start", metric_col])
        .groupBy("month_start", "place", "interest_id", metric_col, "month_mean")
        .agg(F.count("*").alias("copies"))
        .join(_names(interest_map), "interest_id")
        .withColumn(
            "appearances", F.sum("copies").over(Window.partitionBy("interest_id"))
        )
    )
    return repeat_rows(top_interests, "copies").select(
        "month_start",
        "place",
        "interest_id",
        "interest_name",
        metric_col,
        "month_mean",
        "appearances",
    )


def rolling_leader(
    panel: DataFrame, interest_map: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Return each month's leader by average composition, with a three-month moving average and the previous two leaders.

    The date filter is applied last so that the first months in the range can look back to earlier leaders.
    """
    metric_col = "average_composition"
    label = F.concat("interest_name", F.lit(" : "), F.col(metric_col).cast("string"))
    compositions = _get_named_compositions(panel, interest_map)
    leaders = panels.rolling_leader(
        compositions, "month_start", "interest_id", metric_col, label, span=3
    )
    return leaders.filter(F.col("month_start").between(first_month, last_month)).select(
        "month_start",
        "interest_id",
        "interest_name",
        metric_col,
        "moving_average",
        F.col("back_1").alias("one_back"),
        F.col("back_2").alias("two_back"),
    )


def _names(interest_map: DataFrame) -> DataFrame:
    return prepare_interest_map(interest_map).select("interest_id", "interest_name")


def _filter_by_coverage(
    panel: DataFrame, min_months: int, *measures: Column
) -> DataFrame:
    return panels.filter_by_min_coverage(
        panel, "interest_id", "month_year", min_months, *measures
    )


def _get_named_compositions(panel: DataFrame, interest_map: DataFrame) -> DataFrame:
    return salted_join(
        _compute_average_compositions(panel),
        _names(interest_map),
        ["interest_id"],
        hot=find_hot_interests(panel),
    )


def _compute_average_compositions(panel: DataFrame) -> DataFrame:
    """Divide composition by index to get each interest's share of all clients' customers, dropping rows with nulls."""
    average_composition = ratio(
        to_hundredths(F.col("composition")), to_hundredths(F.col("index_value"))
    )
    compositions = panel.select(
        F.col("month_year").alias("month_start"),
        "interest_id",
        average_composition.alias("average_composition"),
    )
    return evaluate_once(compositions, "month_start", "average_composition").dropna()
