"""Storage demand. A customer gets one unit of storage for each unit of positive balance."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.domains.ledger.accounts import is_valid_transaction, signed_amount
from tallymill.functions.dates import month_start, month_starts
from tallymill.functions.nulls import not_null
from tallymill.functions.numbers import ratio
from tallymill.operators.balances import compute_monthly_totals, add_running_balance
from tallymill.operators.forecast import drift_forecast

# Half-width of the forecast interval, as a multiple of the backtest RMSE.
RANGE_WIDTH = 2


def storage_by_node(
    flows: DataFrame, allocations: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Aggregate customers, balances and storage units per region and node at each month end in the period.

    Balances are forward-filled through inactive months. Unallocated customers are grouped under a null node.
    """
    first_month = first_month.replace(day=1)
    last_month = last_month.replace(day=1)
    measures = {
        "customers": F.lit(1),
        "total_balance": F.col("balance"),
        "storage_units": _storage_units(),
    }
    intervals = _build_balance_intervals(flows, allocations, first_month, last_month)
    totals = compute_monthly_totals(
        intervals, ["region_id", "node_id"], "since", "until", last_month, **measures
    )
    month_end = F.last_day("month").alias("month_end")
    return totals.filter(F.col("customers") > 0).select(
        month_end, "region_id", "node_id", *measures
    )


def storage_by_policy(
    transactions: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Compute monthly storage demand based on customers' closing, mean and peak daily balances.

    Each end-of-day balance interval is exploded into one row per month it overlaps, which avoids
    generating rows for days without transactions.
    """
    period_end = F.last_day(F.lit(last_month))
    daily_groups = transactions.filter(
        is_valid_transaction() & (F.col("txn_date") <= period_end)
    ).groupBy(
        "customer_id",
        F.greatest("txn_date", month_start(F.lit(first_month))).alias("since"),
    )
    balances = add_running_balance(
        daily_groups.agg(F.sum(signed_amount()).alias("net")),
        "customer_id",
        "since",
        "net",
        "balance",
    )
    interval_end = F.date_sub(
        F.lead("since").over(Window.partitionBy("customer_id").orderBy("since")), 1
    )
    intervals = balances.withColumn(
        "until", F.coalesce(interval_end, period_end)
    ).withColumn("month_start", F.explode(month_starts(F.col("since"), F.col("until"))))
    month_end = F.last_day("month_start")
    units = _storage_units()
    overlap_days = (
        F.datediff(F.least("until", month_end), F.greatest("since", "month_start")) + 1
    )
    per_customer = intervals.groupBy("customer_id", "month_start").agg(
        F.max_by(units, "since").alias("closing"),
        F.sum(units * overlap_days).alias("unit_days"),
        F.max(units).alias("peak"),
    )
    return per_customer.groupBy("month_start").agg(
        F.count("*").alias("customers"),
        F.sum("closing").alias("closing_units"),
        ratio(F.sum("unit_days"), F.dayofmonth(month_end), 0).alias("mean_units"),
        F.sum("peak").alias("peak_units"),
    )


def storage_forecast(
    flows: DataFrame,
    allocations: DataFrame,
    horizon: int = 3,
    as_of: date | None = None,
) -> DataFrame:
    """Forecast each region's month-end storage demand for ``horizon`` months after the month of ``as_of``.

    All transactions through the end of that month are included. It defaults to the ledger's latest month,
    which a single mistyped year can shift, so the output reports the cutoff date in the ``as_of`` column.

    Demand is extrapolated from its trend over the last ``trend_months`` months, a lookback selected per
    region by backtesting. The forecast bounds scale with the backtest error and are null if the history
    is too short to estimate it. Unallocated customers are grouped under a null region.
    """
    forecast = F.col("forecast")
    margin = F.col("backtest_error") * RANGE_WIDTH
    first_month, last_month = _get_month_range(flows, as_of)
    intervals = _build_balance_intervals(flows, allocations, first_month, last_month)
    demand = compute_monthly_totals(
        intervals, ["region_id"], "since", "until", last_month, units=_storage_units()
    )
    return drift_forecast(demand, "region_id", "month", "units", horizon).select(
        "region_id",
        F.last_day("month").alias("month_end"),
        "months_ahead",
        _round_storage_units(forecast).alias("forecast_units"),
        _round_storage_units(forecast - margin).alias("low_units"),
        _round_storage_units(forecast + margin).alias("high_units"),
        F.col("lookback").alias("trend_months"),
        F.last_day(F.lit(last_month)).alias("as_of"),
    )


def _round_storage_units(estimate: Column) -> Column:
    return F.when(estimate < 0, 0).otherwise(F.round(estimate)).cast("bigint")


def _storage_units() -> Column:
    return F.greatest("balance", F.lit(0))


def _get_month_range(flows: DataFrame, as_of: date | None) -> tuple[date, date]:
    """Return the first and last month of the history, ending at the month of ``as_of`` if given."""
    first_month, last_month = flows.agg(
        F.min("month_start"), F.max("month_start")
    ).first()
    # An empty ledger has no demand in any month, so the fallback date is arbitrary.
    last_month = (as_of or last_month or date(1970, 1, 1)).replace(day=1)
    return min(first_month or last_month, last_month), last_month


def _build_balance_intervals(
    flows: DataFrame, allocations: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Build ``[since, until)`` intervals over which a customer's month-end ``balance`` and node are constant.

    A new interval starts only in a month with a transaction or an allocation boundary. Earlier months are clamped
    to ``first_month``. Both inputs are pre-aggregated by month, so shuffling by customer does not cause skew.
    """
    interval_start = F.greatest("month_start", F.lit(first_month)).alias("since")
    change_events = flows.select(
        "customer_id", interval_start, "net_amount"
    ).unionByName(
        _build_allocation_boundaries(allocations, first_month, last_month),
        allowMissingColumns=True,
    )
    customer_window = Window.partitionBy("customer_id").orderBy("since")
    unbounded_window = customer_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    intervals = change_events.filter(F.col("since") <= last_month).select(
        "since",
        F.lead("since").over(customer_window).alias("until"),
        F.sum("net_amount").over(customer_window).alias("balance"),
        F.collect_list("allocation").over(unbounded_window).alias("allocations"),
    )
    interval_start = F.col("since")
    active_allocation = F.array_min(
        F.filter(
            "allocations",
            lambda alloc: (alloc.since <= interval_start)
            & (interval_start < alloc.until),
        )
    )
    valid_intervals = intervals.filter(
        not_null("balance") & ~interval_start.eqNullSafe(F.col("until"))
    )
    return valid_intervals.select(
        "since", "until", "balance", F.inline(F.array(active_allocation.place))
    )


def _build_allocation_boundaries(
    allocations: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Emit start and end boundary rows for the months in which an allocation is active at month end.

    The start row holds the ``allocation``; the end row, dated the month after its last active month, holds null.
    The ``place`` struct sorts by priority: latest start date, then lowest region and node IDs.
    """
    interval_start = month_start(F.greatest("start_date", F.lit(first_month))).alias(
        "since"
    )
    interval_end = month_start(
        F.date_add(F.least("end_date", F.last_day(F.lit(last_month))), 1)
    ).alias("until")
    preferred_node = F.min(
        F.struct((-F.unix_date("start_date")).alias("age"), "region_id", "node_id")
    ).alias("place")
    valid_allocations = allocations.filter(
        not_null("customer_id", "region_id", "node_id", "start_date", "end_date")
    )
    intervals = (
        valid_allocations.filter(interval_start < interval_end)
        .groupBy("customer_id", interval_start, interval_end)
        .agg(preferred_node)
    )
    boundaries = F.create_map(
        "since", F.struct("place", "since", "until"), "until", F.lit(None)
    )
    return intervals.select(
        "customer_id", F.explode(boundaries).alias("since", "allocation")
    )
