"""Clickstream session summaries, session paths and the view, add-to-cart and purchase funnel."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.nulls import not_null
from tallymill.operators.broadcast import broadcast_if_small

FUNNEL_COUNTS = ("views", "cart_adds", "abandoned", "purchased")
STEPS_PER_SEGMENT = 4_096


def summarize_sessions(
    df: DataFrame, keys: Sequence[str], time: str, conditions: Mapping[str, Column]
) -> DataFrame:
    """Aggregate events to one row per session, with ``start_time``, ``end_time`` and an event count per condition."""
    return df.groupBy(*keys).agg(
        F.min(time).alias("start_time"),
        F.max(time).alias("end_time"),
        *[F.count_if(condition).alias(name) for name, condition in conditions.items()],
    )


def build_path_segments(
    df: DataFrame,
    session: str,
    seq_num: str,
    item: str,
    labels_df: DataFrame,
    label: str,
) -> DataFrame:
    """Build one path segment (``stretch``) per session and sequence number range, for ``concat_path_segments``.

    A path lists item labels joined by ', ', ordered by ``seq_num`` and then ``item``, with nulls first and
    duplicates kept. Items missing from ``labels_df`` are dropped. Duplicate steps are aggregated before the label
    join. Long sessions are sorted and formatted across many tasks, so only the finished text reaches a single task.
    """
    step_counts_df = df.groupBy(session, seq_num, item).agg(
        F.count("*").cast("int").alias("_copies")
    )
    steps = F.sort_array(F.collect_list(F.struct(seq_num, item, label, "_copies")))
    label_runs = F.transform(
        steps,
        lambda step: F.concat(
            F.repeat(F.concat(step[label], F.lit(", ")), step["_copies"] - 1),
            step[label],
        ),
    )
    labeled_df = step_counts_df.join(broadcast_if_small(labels_df), item)
    grouped = labeled_df.groupBy(
        session, F.floor(F.col(seq_num) / STEPS_PER_SEGMENT).alias("place")
    )
    segments_df = grouped.agg(F.array_join(label_runs, ", ").alias("text"))
    return segments_df.select(session, F.struct("place", "text").alias("stretch"))


def concat_path_segments() -> Column:
    """Return an aggregate that concatenates a session's ``build_path_segments`` output; null if there is none."""
    segments = F.sort_array(F.collect_list("stretch"))
    return F.when(F.size(segments) > 0, F.array_join(segments["text"], ", "))


def count_completed_stages(
    df: DataFrame, session: str, seq_num: str, stage: str, n_stages: int
) -> DataFrame:
    """Count the stages 1, 2, 3 ... that each session ``passed`` in order, at strictly increasing sequence numbers.

    Events with a null stage or sequence number only ensure that their session is in the output. Each sequence number
    range is reduced to a stage transition table, so the collected arrays stay small even for very long sessions.
    """
    step = F.when(
        not_null(seq_num, stage), F.struct(seq_num, (-F.col(stage)).alias("negated"))
    )
    segment_id = F.coalesce(
        F.floor(F.col(seq_num) / STEPS_PER_SEGMENT), F.lit(0)
    ).alias("place")
    # Break ties by descending stage so that steps with the same sequence number complete at most one stage.
    segments_df = df.groupBy(session, segment_id).agg(
        F.sort_array(F.collect_set(step))["negated"].alias("steps")
    )

    def advance(completed: Column, negated_stage: Column) -> Column:
        return F.when(-negated_stage == completed + 1, completed + 1).otherwise(
            completed
        )

    transitions = F.transform(
        F.sequence(F.lit(0), F.lit(n_stages)),
        lambda start: F.aggregate("steps", start, advance),
    )
    sorted_segments = F.sort_array(
        F.collect_list(F.struct("place", transitions.alias("leads_to")))
    )
    completed = F.aggregate(
        sorted_segments, F.lit(0), lambda acc, segment: segment["leads_to"][acc]
    )
    return segments_df.groupBy(session).agg(completed.alias("passed"))


def aggregate_funnel_activity(
    df: DataFrame,
    session: str,
    item: str,
    is_view: Column,
    is_add: Column,
    is_purchase: Column,
) -> DataFrame:
    """Aggregate events into ``views``, ``cart_adds`` and ``conversions`` per session and item.

    Views do not depend on their session and are grouped under a null session, so most events are
    aggregated before the shuffle. Conversions have no item and are grouped under a null item.
    """
    funnel_df = df.filter(
        not_null(session) & (is_purchase | ((is_view | is_add) & not_null(item)))
    )
    keys = F.when(is_add | is_purchase, F.col(session)).alias(session), F.when(
        is_view | is_add, F.col(item)
    ).alias(item)
    return funnel_df.groupBy(*keys).agg(
        F.count_if(is_view).alias("views"),
        F.count_if(is_add).alias("cart_adds"),
        F.count_if(is_purchase).alias("conversions"),
    )


def compute_funnel_counts(activity_df: DataFrame, session: str, item: str) -> DataFrame:
    """Compute funnel counts per item from the output of ``aggregate_funnel_activity``.

    A cart add counts once as purchased if its session converts at any time, and as abandoned otherwise. Each
    window partition holds one row per item, regardless of the session's event count.
    """
    is_converted = F.max("conversions").over(Window.partitionBy(session)) > 0
    attributed_df = activity_df.withColumn(
        "purchased", F.when(is_converted, F.col("cart_adds")).otherwise(0)
    )
    return (
        attributed_df.withColumn("abandoned", F.col("cart_adds") - F.col("purchased"))
        .filter(not_null(item))
        .groupBy(item)
        .agg(*[F.sum(name).alias(name) for name in FUNNEL_COUNTS])
    )
