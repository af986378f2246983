"""Batch forecasting for many short monthly time series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallymill.functions.numbers import zero_if_null
from tallymill.operators.ranking import top_k_per_group


def drift_forecast(
    series_df: DataFrame,
    key: str,
    month: str,
    value: str,
    horizon: int,
    lookbacks: Sequence[int] = (0, 3, 6, 12),
) -> DataFrame:
    """Forecast each series ``horizon`` months ahead by extrapolating its recent drift.

    ``series_df`` must have one row per key and month, without gaps. Every lookback (0 gives a flat forecast)
    is backtested from every past month with no look-ahead, and each series uses the one with the lowest
    error. Returns, per key and ``months_ahead``: the month, the ``forecast``, the selected ``lookback``
    and ``backtest_error``, the backtest RMSE at that horizon.
    """
    window = Window.partitionBy(key).orderBy(month)
    level = F.col(value).cast("double")
    drifts = [
        F.struct(
            F.lit(n).alias("lookback"),
            _mean_monthly_change(level, window, n).alias("pace"),
        )
        for n in lookbacks
    ]
    actuals = [
        F.struct(
            F.lit(n).alias("months_ahead"),
            F.lead(level, n).over(window).alias("actual"),
        )
        for n in range(1, horizon + 1)
    ]
    backtests_df = (
        series_df.withColumns(
            {"_paces": F.array(*drifts), "_outcomes": F.array(*actuals)}
        )
        .select("*", F.inline("_paces"))
        .select("*", F.inline("_outcomes"))
        .withColumn("forecast", level + F.col("pace") * F.col("months_ahead"))
    )
    forecasts_df = backtests_df.groupBy(key, "lookback", "months_ahead").agg(
        F.add_months(F.max(month), F.col("months_ahead")).alias(month),
        F.max_by("forecast", month).alias("forecast"),
        F.sqrt(F.avg(F.pow(F.col("forecast") - F.col("actual"), 2))).alias(
            "backtest_error"
        ),
    )
    scored_df = forecasts_df.withColumn(
        "_miss", F.avg("backtest_error").over(Window.partitionBy(key, "lookback"))
    )
    return top_k_per_group(scored_df, [key], ["_miss", "lookback"], ties="keep").drop(
        "_miss", "place"
    )


def _mean_monthly_change(level: Column, window: WindowSpec, lookback: int) -> Column:
    """Return the mean monthly change over the last ``lookback`` months, or over the full history if shorter."""
    frame = window.rowsBetween(-lookback, Window.currentRow)
    return zero_if_null(
        F.try_divide(level - F.first(level).over(frame), F.count(level).over(frame) - 1)
    )
