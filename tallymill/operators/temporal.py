"""As-of joins and point-in-interval joins that avoid row fan-out."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.nulls import not_null
from tallymill.functions.numbers import integer_divide
from tallymill.operators.ranking import top_k_per_group
from tallymill.operators.running import add_running_totals
from tallymill.operators.skew import lookup_join, salted_join
from tallymill.sources.scratch import materialize

# Maximum number of intervals to send to every task as a single array.
FEW_INTERVALS = 256

# Sweep-line event types, ordered so that both interval endpoints are inclusive when times are equal.
_OPENS, _POINT, _CLOSES = range(3)


def find_nearest_to_anchor(
    facts_df: DataFrame, anchors_df: DataFrame, key: str, day: str, anchor: str
) -> DataFrame:
    """Return each key's facts from the last day before its anchor date and the first day on or after it.

    ``side`` is 'last_before' or 'first_after' respectively. All facts on those days are kept. ``anchors_df``
    has one row per key, and ``facts_df`` should already be aggregated by day.
    """
    side = F.when(F.col(day) < F.col(anchor), "last_before").otherwise("first_after")
    matched_df = facts_df.join(anchors_df, key).withColumn("side", side)
    return top_k_per_group(
        matched_df, [key, "side"], [F.abs(F.datediff(day, anchor))], ties="keep"
    ).drop("place")


def match_interval(
    points: DataFrame,
    time: str,
    intervals_df: DataFrame,
    start: str,
    end: str,
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add the columns of the interval containing each point, endpoints inclusive, or nulls if there is no match.

    If intervals overlap, the first in ``order_by`` order is used. A small set of intervals, of any length, is
    collected into an array and filtered for each point. Larger sets use a sweep line to build disjoint segments with
    one match each, so the cost per point does not depend on how many intervals contain it.
    """
    if len(intervals_df.select(F.lit(1)).take(FEW_INTERVALS + 1)) <= FEW_INTERVALS:
        ranked_df = intervals_df.coalesce(1).withColumn(
            "_rank", F.row_number().over(Window.orderBy(*order_by))
        )
        array_df = ranked_df.agg(
            F.sort_array(F.collect_list(F.struct("_rank", *intervals_df.columns)))
        )
        candidates = F.filter(
            "_intervals",
            lambda interval: F.col(time).between(interval[start], interval[end]),
        )
        matched_df = points.withColumn("_intervals", array_df.scalar()).withColumn(
            "_match", F.get(candidates, 0)
        )
    else:
        valid_df = intervals_df.filter(F.col(start) <= F.col(end)).withColumn(
            "_one", F.lit(1)
        )
        columns = F.col(start), F.col(end), "_so_far", F.struct(*intervals_df.columns)
        ranked_df = (
            add_running_totals(valid_df, "_one", order_by)
            .select(*columns)
            .toDF("start", "end", "rank", "_match")
        )
        materialized_df = materialize(points)
        best_matches_df = _find_best_intervals(
            materialized_df.select(F.col(time).alias("time")), materialize(ranked_df)
        )
        lookup_df = best_matches_df.select(
            F.col("time").cast(points.schema[time].dataType).alias(time), "_match"
        )
        matched_df = salted_join(
            materialized_df, materialize(lookup_df).hint("merge"), [time], "left"
        )
    return matched_df.select(
        *points.columns,
        *[F.col("_match")[name].alias(name) for name in intervals_df.columns]
    )


def _find_best_intervals(times_df: DataFrame, ranked_df: DataFrame) -> DataFrame:
    """Find the top-ranked interval, if any, per distinct time. A segment's ID is the count of preceding endpoints."""
    event_dfs = {
        _OPENS: ranked_df.select("start"),
        _POINT: times_df,
        _CLOSES: ranked_df.select("end"),
    }
    events_df = reduce(
        DataFrame.union,
        [
            df.toDF("time").withColumn("kind", F.lit(kind))
            for kind, df in event_dfs.items()
        ],
    )
    deduped_df = (
        events_df.filter(not_null("time"))
        .distinct()
        .withColumn("ends", (F.col("kind") != _POINT).cast("int"))
    )
    sweep_df = materialize(add_running_totals(deduped_df, "ends", ["time", "kind"]))

    def get_segments(kind: int, *names: str) -> DataFrame:
        return (
            sweep_df.filter(F.col("kind") == kind)
            .select("time", "_so_far")
            .toDF(*names)
        )

    starts_df = lookup_join(
        ranked_df.drop("_match"), get_segments(_OPENS, "start", "low"), ["start"]
    )
    ranges_df = lookup_join(starts_df, get_segments(_CLOSES, "end", "high"), ["end"])
    points_df = get_segments(_POINT, "time", "segment")
    n_segments = sweep_df.agg(F.max("_total")).first()[0] or 0
    min_ranks_df = materialize(
        _min_rank_per_segment(
            points_df.select("segment").distinct(), ranges_df, n_segments
        )
    )
    best_matches_df = materialize(
        lookup_join(min_ranks_df, ranked_df.select("rank", "_match"), ["rank"])
    )
    return lookup_join(points_df, best_matches_df, ["segment"])


def _min_rank_per_segment(
    segments_df: DataFrame, ranges_df: DataFrame, n_segments: int
) -> DataFrame:
    """Return the minimum ``rank`` among the ``[low, high)`` ranges that cover each ``segment``.

    As in a segment tree, a range uses at most two aligned blocks per power-of-two size, and a segment is in one per size.
    """
    block_sizes = F.explode(
        F.lit([1 << level for level in range(n_segments.bit_length() + 1)])
    )
    size = F.col("size")
    start = integer_divide(F.col("low") + size - 1, size)
    end = integer_divide(F.col("high"), size)
    edge_blocks = F.array_compact(
        F.array(F.when(start % 2 == 1, start), F.when(end % 2 == 1, end - 1))
    )
    blocks_df = (
        ranges_df.withColumn("size", block_sizes)
        .filter(start < end)
        .withColumn("block", F.explode(edge_blocks))
    )
    min_ranks_df = materialize(
        blocks_df.groupBy("size", "block").agg(F.min("rank").alias("rank"))
    )
    ancestors_df = segments_df.withColumn("size", block_sizes).withColumn(
        "block", integer_divide(F.col("segment"), size)
    )
    return (
        lookup_join(ancestors_df, min_ranks_df, ["size", "block"])
        .groupBy("segment")
        .agg(F.min("rank").alias("rank"))
    )
