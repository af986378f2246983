"""Delivery run metrics: speed, ratings, success rate and order-to-pickup wait time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.domains.delivery.cleaning import is_delivered
from tallymill.domains.delivery.orders import summarize_orders
from tallymill.functions.dates import (
    MICROSECONDS_PER_MINUTE,
    elapsed_microseconds,
    elapsed_minutes,
)
from tallymill.functions.nulls import not_null
from tallymill.functions.numbers import (
    WIDE_INTEGER,
    to_hundredths,
    mean,
    zero_if_null,
    percent,
    integer_divide,
    ratio,
)
from tallymill.operators.broadcast import is_small
from tallymill.operators.colocation import colocated_join
from tallymill.operators.columns import evaluate_once
from tallymill.operators.ranking import top_k_per_group
from tallymill.operators.skew import lookup_join, salted_join
from tallymill.sources.scratch import materialize

# Orders with up to this many distinct timestamps have all of them joined to each run as an array.
MAX_LISTED_TIMES = 64


def run_speed(runs: DataFrame) -> DataFrame:
    """Return the speed of each delivered run with a distance. Outliers are retained for investigation."""
    runs_with_distance = evaluate_once(runs.filter(is_delivered()), "distance").filter(
        not_null("distance")
    )
    return runs_with_distance.select(
        "runner_id", "order_id", "distance", "duration", _speed_kmh().alias("speed_kmh")
    )


def ratings(rated_runs: DataFrame) -> DataFrame:
    """Return the ratings table, with one row per rated delivery."""
    return rated_runs.select("order_id", "rating")


def order_report(lines: DataFrame, rated_runs: DataFrame) -> DataFrame:
    """Return the customer, runner, timings, speed and pizza count for each rated delivery with a matching order."""
    return _join_orders(rated_runs, lines).select(
        "customer_id",
        "order_id",
        "runner_id",
        "rating",
        "order_time",
        "pickup_time",
        _wait_minutes().alias("wait_minutes"),
        "duration",
        _speed_kmh().alias("speed_kmh"),
        F.col("lines").alias("pizzas"),
    )


def prep_by_size(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the mean wait time per order size, with each wait measured in whole minutes."""
    wait_times = _join_orders(runs.select("order_id", "pickup_time"), lines).withColumn(
        "wait", _wait_minutes()
    )
    return wait_times.groupBy("pizzas").agg(
        F.count("wait").alias("timed_runs"), mean("wait").alias("mean_minutes")
    )


def prep_time_model(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Fit a least-squares regression of wait time (fractional minutes) on order size and return it as one row."""
    wait_minutes = (
        elapsed_microseconds(F.col("order_time"), F.col("pickup_time"))
        / MICROSECONDS_PER_MINUTE
    )
    observations = _join_orders(
        runs.select("order_id", "pickup_time"), lines
    ).withColumn("wait", wait_minutes)
    sizes_vary = F.min("pizzas") < F.max("pizzas")
    waits_vary = F.min("wait") < F.max("wait")
    return observations.filter(not_null("wait")).agg(
        F.count("*").alias("observations"),
        F.when(sizes_vary, F.regr_intercept("wait", "pizzas")).alias("base_minutes"),
        F.when(sizes_vary, F.regr_slope("wait", "pizzas")).alias("minutes_per_pizza"),
        F.when(sizes_vary & waits_vary, F.regr_r2("wait", "pizzas")).alias("r_squared"),
    )


def runner_scorecard(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each runner's run and delivery counts, success rate, and mean wait weighted by pizza and by run.

    Order lines are pre-aggregated into an array of distinct timestamps per order, over which each run sums its
    wait times. Runs of orders that exceed ``MAX_LISTED_TIMES`` fall back to ``_sum_line_wait_minutes``.
    """
    runs_with_waits = colocated_join(lines, runs, _join_order_times).withColumn(
        "wait", _wait_minutes()
    )

    def accumulate_wait_minutes(acc: Column, entry: Column) -> Column:
        weighted_wait = entry["count"].cast(WIDE_INTEGER) * elapsed_minutes(
            entry["order_time"], F.col("pickup_time")
        )
        return (acc + weighted_wait).cast(WIDE_INTEGER)

    timed_line_count = F.when(not_null("wait"), F.col("lines").cast(WIDE_INTEGER))
    num_timestamps = F.array_size("times")
    total_wait = F.aggregate(
        "times", F.lit(0).cast(WIDE_INTEGER), accumulate_wait_minutes
    )
    runs_with_waits = runs_with_waits.withColumn(
        "minutes",
        F.when(num_timestamps > 1, total_wait).otherwise(
            timed_line_count * F.col("wait")
        ),
    )
    pickup_cols = ["order_id", "order_time", "pickup_time"]
    needs_fallback = not_null("wait") & (num_timestamps > MAX_LISTED_TIMES)
    partial_aggs = materialize(
        runs_with_waits.groupBy(
            "runner_id",
            *[F.when(needs_fallback, F.col(name)).alias(name) for name in pickup_cols]
        ).agg(
            F.count("*").alias("runs"),
            F.count_if("delivered").alias("deliveries"),
            F.count("wait").alias("run_waits"),
            F.sum("wait").alias("run_minutes"),
            F.sum(timed_line_count).alias("line_waits"),
            F.sum("minutes").alias("line_minutes"),
        )
    )
    fallback_pickups = partial_aggs.select(pickup_cols).filter(not_null(*pickup_cols))
    if not fallback_pickups.isEmpty():
        fallback_cols = {"line_waits": "all_lines", "line_minutes": "minutes"}
        exact_totals = {
            name: F.coalesce(F.col("runs") * F.col(per_run_col), name)
            for name, per_run_col in fallback_cols.items()
        }
        fallback_totals = _sum_line_wait_minutes(
            fallback_pickups, _count_lines_by_order_time(lines)
        )
        partial_aggs = salted_join(
            partial_aggs, fallback_totals, ["order_id", "pickup_time"], "left"
        ).withColumns(exact_totals)
    return partial_aggs.groupBy("runner_id").agg(
        F.sum("runs").alias("runs"),
        F.sum("deliveries").alias("deliveries"),
        percent(F.sum("deliveries"), F.sum("runs")).alias("success_percent"),
        ratio(F.sum("line_minutes"), F.sum("line_waits")).alias("wait_by_line"),
        ratio(F.sum("run_minutes"), F.sum("run_waits")).alias("wait_by_run"),
    )


def _count_lines_by_order_time(lines: DataFrame) -> DataFrame:
    return (
        lines.filter(not_null("order_id", "order_time"))
        .groupBy("order_id", "order_time")
        .count()
    )


def _join_order_times(lines: DataFrame, runs: DataFrame) -> DataFrame:
    earliest_times = top_k_per_group(
        _count_lines_by_order_time(lines),
        ["order_id"],
        ["order_time"],
        MAX_LISTED_TIMES + 1,
    )
    times_array = F.collect_list(F.struct("order_time", "count")).alias("times")
    order_aggs = F.min("order_time").alias("order_time"), F.sum("count").alias("lines")
    assigned_runs = runs.filter(not_null("runner_id", "order_id")).select(
        "order_id", "runner_id", "pickup_time", is_delivered().alias("delivered")
    )
    return salted_join(
        assigned_runs,
        earliest_times.groupBy("order_id").agg(*order_aggs, times_array),
        ["order_id"],
        "left",
    )


def _sum_line_wait_minutes(pickups: DataFrame, line_counts: DataFrame) -> DataFrame:
    """Return the line count (``all_lines``) and sum of whole-minute waits (``minutes``) per order and pickup time.

    Joining every pickup to every line would be quadratic for large orders. Instead, timestamps are grouped into
    one-minute buckets aligned to the pickup's second (its ``phase``; there are at most 60). A line's wait is the
    pickup's bucket index minus its own, less one if it falls strictly inside an earlier bucket. The sum then
    needs only two totals and one running count, over at most one row per bucket.
    """
    bucket_width = F.lit(MICROSECONDS_PER_MINUTE)
    pickup_offsets = pickups.withColumn(
        "offset", elapsed_microseconds(F.col("order_time"), F.col("pickup_time"))
    )
    pickup_offsets = pickup_offsets.withColumn("phase", F.pmod("offset", bucket_width))
    order_phases = pickup_offsets.groupBy("order_id").agg(
        F.min("order_time").alias("origin"), F.collect_set("phase").alias("phases")
    )
    offset = elapsed_microseconds(F.col("origin"), F.col("order_time")).alias("offset")
    line_offsets = lookup_join(
        line_counts if is_small(order_phases) else materialize(line_counts),
        order_phases,
        ["order_id"],
    ).select(
        "order_id",
        F.explode("phases").alias("phase"),
        offset,
        F.col("count").alias("lines"),
    )

    aligned_offset = F.col("offset") - F.col("phase")
    offset_in_bucket = F.pmod(aligned_offset, bucket_width)
    buckets = (
        line_offsets.unionByName(
            pickup_offsets.drop("order_time"), allowMissingColumns=True
        )
        .groupBy(
            "order_id",
            "phase",
            integer_divide(aligned_offset - offset_in_bucket, bucket_width).alias(
                "minute"
            ),
        )
        .agg(
            F.sum("lines").cast(WIDE_INTEGER).alias("lines"),
            F.sum(F.when(offset_in_bucket > 0, F.col("lines"))).alias("lines_inside"),
            F.max("pickup_time").alias("pickup_time"),
        )
    )
    phase_window = Window.partitionBy("order_id", "phase")
    preceding_window = phase_window.orderBy("minute").rowsBetween(
        Window.unboundedPreceding, -1
    )
    total_lines = F.sum("lines").over(phase_window)
    bucket_diff_sum = F.col("minute") * total_lines - F.sum(
        F.col("lines") * F.col("minute")
    ).over(phase_window)
    wait_minutes = bucket_diff_sum - zero_if_null(
        F.sum("lines_inside").over(preceding_window)
    )
    return buckets.select(
        "order_id",
        "pickup_time",
        total_lines.alias("all_lines"),
        wait_minutes.alias("minutes"),
    ).dropna()


def _join_orders(runs: DataFrame, lines: DataFrame) -> DataFrame:
    def join_order_summaries(runs: DataFrame, lines: DataFrame) -> DataFrame:
        return salted_join(
            runs.filter(not_null("order_id")), summarize_orders(lines), ["order_id"]
        )

    return colocated_join(runs, lines, join_order_summaries)


def _wait_minutes() -> Column:
    return elapsed_minutes(F.col("order_time"), F.col("pickup_time"))


def _speed_kmh() -> Column:
    return ratio(to_hundredths(F.col("distance")), F.col("duration") * 100, factor=60)
