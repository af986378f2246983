"""Distributed running totals for groups of any size. A plain window would sort each group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallymill.operators.broadcast import broadcast_if_small, is_small
from tallymill.operators.skew import PIECES_PER_PARTITION, get_shuffle_partitions
from tallymill.sources.scratch import materialize


def add_running_totals(
    df: DataFrame,
    measure: str,
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``_so_far``, the group's running total of ``measure`` including the current row, and the group's ``_total``.

    Unless the input is small, it is range partitioned at boundaries that Spark samples, giving evenly sized slices for
    any value distribution. Each slice is summed independently and offset by the preceding slices, so the boundaries
    only affect load balancing. Rows that tie in ``order_by`` stay in the same slice, in no particular order.
    """
    input_df = materialize(df)
    window = Window.partitionBy(*by)
    if is_small(input_df):
        totals = {
            "_so_far": _so_far(measure, window.orderBy(*order_by)),
            "_total": F.sum(measure).over(window),
        }
        return input_df.withColumns(totals)

    partitioned_df = input_df.repartitionByRange(
        get_shuffle_partitions(df) * PIECES_PER_PARTITION, *by, *order_by
    )
    # Materialize because Spark resamples range boundaries on every evaluation. The struct makes the join key null-safe.
    sliced_df = materialize(
        partitioned_df.withColumn(
            "_slice", F.struct(*by, F.spark_partition_id().alias("_number"))
        )
    )
    slices_window = Window.partitionBy(*[F.col("_slice")[name] for name in by])
    sums_df = sliced_df.groupBy("_slice").agg(F.sum(measure).alias("size"))
    offset = _so_far("size", slices_window.orderBy("_slice._number")) - F.col("size")
    offsets_df = materialize(
        sums_df.select(
            "_slice",
            offset.alias("_earlier"),
            F.sum("size").over(slices_window).alias("_total"),
        )
    )
    running_total = F.col("_earlier") + _so_far(
        measure, Window.partitionBy("_slice").orderBy(*order_by)
    )
    return sliced_df.join(broadcast_if_small(offsets_df), "_slice").select(
        *df.columns, running_total.alias("_so_far"), "_total"
    )


def _so_far(measure: str, ordered_window: WindowSpec) -> Column:
    return F.sum(measure).over(
        ordered_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
