"""Helpers for building document keys and joining per-document results back to the input rows.

Operators work on their own narrow intermediate tables, so their column names cannot collide with the caller's.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.operators.broadcast import is_small
from tallymill.operators.columns import column_named, unique_column_name
from tallymill.operators.skew import JoinType, find_hot_keys, salted_join
from tallymill.sources.scratch import materialize, temporary_tables

Store = Callable[[DataFrame], DataFrame]

KEY_TYPE = "struct<doc_id: bigint, digest: bigint>"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def doc_id() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit("")).alias(column)


def sanitize_text(column: str = "text") -> Column:
    """Like ``text_or_empty``, but replace invalid UTF-8, which Spark accepts and Arrow rejects, with U+FFFD."""
    return F.make_valid_utf8(text_or_empty(column)).alias(column)


def document_key(*extra_columns: Column) -> Column:
    """Build a composite key from the document id and a text digest, since ids may be null or duplicated.

    Key equality is null-safe, and keys sort by id with nulls first.
    """
    return F.struct(
        doc_id(), F.xxhash64(text_or_empty(), *extra_columns).alias("digest")
    ).alias("key")


def join_findings(
    documents: DataFrame, findings: DataFrame, key: Column | None = None
) -> tuple[DataFrame, Column]:
    """Left-join materialized findings, which must have at most one row per ``key``.

    Returns the joined DataFrame and a struct column of the findings, which is null for unmatched rows.
    """
    key_col = unique_column_name("key", documents)
    findings_col = unique_column_name("found", documents)
    fields = [column for column in findings.columns if column != "key"]
    lookup_df = findings.select(
        F.col("key").alias(key_col), F.struct(*fields).alias(findings_col)
    )
    keyed = documents.withColumn(key_col, document_key() if key is None else key)
    return join_by_key(keyed, lookup_df, key_col, "left"), F.col(findings_col)


def join_by_key(
    documents: DataFrame,
    lookup_df: DataFrame,
    key: str = "key",
    how: JoinType = "inner",
) -> DataFrame:
    """Use a broadcast join if the materialized ``lookup_df`` is small, and a salted join otherwise.

    Hot key detection checks ids first, so it only reads the text if an id is hot.
    """
    if is_small(lookup_df):
        return documents.join(F.broadcast(lookup_df), key, how)
    hot_keys = find_hot_keys(documents, f"{key}.doc_id") and find_hot_keys(
        documents, key
    )
    return salted_join(documents, lookup_df, [key], how, hot_keys)


def merge_columns(documents: DataFrame, **updates: Column) -> list[Column]:
    """Return the input columns, with each of ``updates`` replacing the column of the same name or appended if new."""
    columns = [
        (
            updates.pop(name.lower()).alias(name.lower())
            if name.lower() in updates
            else column_named(name)
        )
        for name in documents.columns
    ]
    return columns + [column.alias(name) for name, column in updates.items()]


def columns_with_text(documents: DataFrame, text: Column) -> list[Column]:
    """Return the input columns with ``text`` replaced. If present, ``n_chars`` is recomputed where the text changes."""
    dtypes = {name.lower(): dtype for name, dtype in documents.dtypes}
    if "n_chars" not in dtypes:
        return merge_columns(documents, text=text)
    length = F.when(text.eqNullSafe(F.col("text")), F.col("n_chars")).otherwise(
        F.length(text).cast(dtypes["n_chars"])
    )
    return merge_columns(documents, text=text, n_chars=length)


def store(rows: DataFrame, write: Store = materialize) -> DataFrame:
    """Materialize rows to a scratch table on shared storage, and let Spark clean up the upstream shuffle files.

    This limits a multi-step operator's shuffle disk usage to that of its largest step rather than the sum of all
    steps. If the session already configures shuffle cleanup, its setting is respected.
    """
    conf = rows.sparkSession.conf
    if conf.get(SHUFFLE_CLEANUP_SETTING, None) is not None:
        return write(rows)
    conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return write(rows)
    finally:
        conf.unset(SHUFFLE_CLEANUP_SETTING)


@contextmanager
def temporary_store() -> Iterator[Store]:
    """Yield a ``store`` function whose tables are deleted when the context exits and must not be read afterwards."""
    with temporary_tables() as write:
        yield partial(store, write=write)
