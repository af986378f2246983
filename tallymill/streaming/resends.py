"""Stream deduplication that handles arbitrarily late duplicates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tallymill.functions.numbers import zero_if_null, integer_divide
from tallymill.sources.location import Location
from tallymill.sources.store import TableStore
from tallymill.streaming.arrivals import UNLIMITED_FILE_AGE
from tallymill.streaming.runner import process_available_batches

# Largest batch whose row hashes are broadcast. At this size the broadcast takes tens of MB.
MAX_BROADCAST_ROWS = 1_000_000


def deduplicate_stream(
    store: TableStore, name: str, df: DataFrame, time: str, is_valid: Column
) -> DataFrame:
    """Store the distinct rows of a stream that satisfy ``is_valid`` and return a stream of the stored rows.

    Duplicates are matched by null-safe equality on all columns. Invalid rows are quarantined in ``<name>_set_aside``.

    ``dropDuplicates`` would keep every row ever seen in streaming state and shuffle all copies of a row to
    one task. Instead, rows are written to a table partitioned by the week of ``time`` and sorted by ``time``,
    and each batch is compared only with its candidate duplicates. The returned stream starts after all
    batches are committed, so it never reads a file that a replay could overwrite.
    """
    with_week = df.filter(is_valid).withColumn(
        "week", zero_if_null(integer_divide(F.unix_date(F.col(time).cast("date")), 7))
    )
    stored_schema = with_week.withColumn("batch", F.lit(0).cast("bigint")).schema
    Location(store.spark, store.path(name)).create_folder()

    def write_new_rows(batch: DataFrame, batch_id: int) -> None:
        new_df = batch.distinct()
        if batch_id > 0:
            seen_df = find_duplicate_candidates(
                store.read(name, stored_schema).filter(F.col("batch") < batch_id),
                batch,
                time,
            )
            new_df = new_df.join(
                seen_df,
                [new_df[col].eqNullSafe(seen_df[col]) for col in batch.columns],
                "left_anti",
            )
        with_batch_id = new_df.withColumn("batch", F.lit(batch_id).cast("bigint"))
        store.write_partitions(name, with_batch_id, ["week", "batch"], sort_by=[time])

    process_available_batches(
        store, name, with_week, write_new_rows, set_aside=df.filter(~is_valid)
    )
    reader = store.spark.readStream.schema(stored_schema).option(
        "maxFileAge", UNLIMITED_FILE_AGE
    )
    return reader.parquet(store.path(name)).select(df.columns)


def find_duplicate_candidates(
    stored_df: DataFrame, batch: DataFrame, time: str
) -> DataFrame:
    """Prefilter the stored rows, before any shuffle, to a superset of those duplicated in the batch.

    Duplicates share a timestamp, so the scan is pruned to the batch's time range in each week. Unless the
    batch is too large to broadcast, the remaining rows are then semi-joined with the batch's row hashes.
    """
    time_col = F.col(time)
    bounds = [
        F.min(time_col).cast("string").alias("first"),
        F.max(time_col).cast("string").alias("last"),
    ]
    spans = (
        batch.groupBy("week", time_col.isNull().alias("untimed"))
        .agg(*bounds, F.count("*").alias("rows"))
        .collect()
    )
    time_type = batch.schema[time].dataType

    def is_in_span(span: Row) -> Column:
        start = F.lit(span.first).cast(time_type)
        end = F.lit(span.last).cast(time_type)
        return time_col.isNull() if span.untimed else time_col.between(start, end)

    candidates = stored_df.filter(
        F.col("week").isin([span.week for span in spans])
        & _any(list(map(is_in_span, spans)))
    )
    if sum(span.rows for span in spans) > MAX_BROADCAST_ROWS:
        return candidates
    hashes = batch.select(F.xxhash64(*batch.columns).alias("_hash"))
    return candidates.join(
        F.broadcast(hashes), F.xxhash64(*batch.columns) == F.col("_hash"), "left_semi"
    )


def _any(conditions: Sequence[Column]) -> Column:
    """Combine conditions into a balanced OR tree, so the expression stays shallow even with many weeks."""
    if len(conditions) <= 1:
        return conditions[0] if conditions else F.lit(False)
    return _any(conditions[::2]) | _any(conditions[1::2])
