"""Operators for panel data, where the same entities are observed over multiple periods."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.nulls import not_null
from tallymill.functions.numbers import ratio
from tallymill.operators.ranking import top_k_per_group


def find_unmatched_keys(
    left_df: DataFrame, right_df: DataFrame, key: str, left_label: str, right_label: str
) -> DataFrame:
    """Return the non-null keys found on only one side, with their ``side`` label and its key count, ``side_total``.

    A single aggregation replaces two anti joins, and partially aggregates hot keys before the shuffle.
    """
    tagged_df = left_df.select(key, F.lit(True).alias("_left")).union(
        right_df.select(key, F.lit(False))
    )
    keys_df = (
        tagged_df.filter(not_null(key))
        .groupBy(key)
        .agg(F.max("_left").alias("_any"), F.min("_left").alias("_all"))
    )
    side = F.when(F.col("_all"), left_label).otherwise(right_label)
    unmatched_df = keys_df.filter(F.col("_any") == F.col("_all")).select(
        key, side.alias("side")
    )
    side_totals_df = unmatched_df.groupBy("side").agg(F.count("*").alias("side_total"))
    return unmatched_df.join(F.broadcast(side_totals_df), "side").select(
        key, "side", "side_total"
    )


def coverage(df: DataFrame, key: str, period_col: str, *aggs: Column) -> DataFrame:
    """Return one row per non-null key, with its count of distinct non-null ``periods`` and any extra aggregates.

    The calendar bounds each key's set of periods, and ``collect_set`` takes one shuffle where a distinct count takes two.
    """
    return (
        df.filter(not_null(key))
        .groupBy(key)
        .agg(F.size(F.collect_set(period_col)).alias("periods"), *aggs)
    )


def filter_by_min_coverage(
    df: DataFrame, key: str, period_col: str, min_periods: int, *aggs: Column
) -> DataFrame:
    """Return the keys that appear in at least ``min_periods`` periods, with any extra aggregates."""
    return (
        coverage(df, key, period_col, *aggs)
        .filter(F.col("periods") >= min_periods)
        .drop("periods")
    )


def count_periods_where(condition: Column, period_col: str) -> Column:
    """Return an aggregate expression that collects the distinct periods with a matching row, including a null period.

    With a condition such as "the value equals the group's maximum", this keeps the ties that ``max_by`` drops.
    """
    return F.collect_set(F.when(condition, F.struct(period_col)))[period_col]


def rolling_leader(
    df: DataFrame, period_col: str, key: str, value_col: str, label: Column, span: int
) -> DataFrame:
    """Compare each period's top row with the previous ``span - 1`` leaders, breaking ties by the smaller key.

    Adds the ``moving_average`` of their values, and the previous leaders' labels as ``back_1``, ``back_2``
    and so on. The unpartitioned window only processes the leaders, one row per period.
    """
    leaders_df = top_k_per_group(df, [period_col], [F.desc(value_col), key]).drop(
        "place"
    )
    period_window = Window.orderBy(period_col)
    rolling_window = period_window.rowsBetween(1 - span, Window.currentRow)
    return leaders_df.withColumns(
        {
            "moving_average": ratio(
                F.sum(value_col).over(rolling_window),
                F.count(value_col).over(rolling_window),
            ),
            **{
                f"back_{offset}": F.lag(label, offset).over(period_window)
                for offset in range(1, span)
            },
        }
    )
