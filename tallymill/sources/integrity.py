"""Referential integrity checks. The sources enforce no constraints, and most joins silently drop orphaned rows."""

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.nulls import not_null
from tallymill.functions.numbers import zero_if_null


class ForeignKey(NamedTuple):
    """A column that references a column of a target table, optionally restricted to one lookup kind."""

    table: str
    column: str
    target_table: str
    target_column: str
    kind: str | None = None

    @property
    def target(self) -> str:
        return f"{self.kind or self.target_table}.{self.target_column}"


FOREIGN_KEYS = (
    ForeignKey("customer_orders", "customer_id", "registrations", "customer_id"),
    ForeignKey("customer_orders", "pizza_id", "lookups", "id", "Pizza"),
    ForeignKey("runner_orders", "order_id", "customer_orders", "order_id"),
    ForeignKey("customer_nodes", "region_id", "lookups", "id", "Region"),
    ForeignKey("customer_transactions", "customer_id", "customer_nodes", "customer_id"),
    ForeignKey("web_events", "cookie_id", "registrations", "cookie_id"),
    ForeignKey("web_events", "page_id", "lookups", "id", "Page"),
    ForeignKey("retail_sales", "prod_id", "lookups", "code", "Style"),
    ForeignKey("interest_metrics", "interest_id", "interest_map", "id"),
    ForeignKey("lookups", "parent_id", "lookups", "id"),
)


def audit_foreign_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count total rows, null-key rows, orphaned rows and distinct orphaned ids for each foreign key."""
    return reduce(
        DataFrame.unionByName,
        [_audit_foreign_key(foreign_key, tables) for foreign_key in FOREIGN_KEYS],
    )


def _audit_foreign_key(
    foreign_key: ForeignKey, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Audit one foreign key. Aggregating the union of both sides by id avoids join fan-out and hot-key skew."""
    target_df = tables[foreign_key.target_table]
    if foreign_key.kind:
        target_df = target_df.filter(F.col("kind") == foreign_key.kind)
    source_df = tables[foreign_key.table].select(
        F.col(foreign_key.column).alias("id"), F.lit(False).alias("is_target")
    )
    per_id_df = (
        source_df.union(target_df.select(foreign_key.target_column, F.lit(True)))
        .groupBy("id")
        .agg(
            F.count_if(~F.col("is_target")).alias("rows"),
            F.bool_or("is_target").alias("found"),
        )
    )
    is_orphan = not_null("id") & ~F.col("found")
    return per_id_df.agg(
        F.lit(foreign_key.table).alias("table_name"),
        F.lit(foreign_key.column).alias("column_name"),
        F.lit(foreign_key.target).alias("target"),
        zero_if_null(F.sum("rows")).alias("row_count"),
        zero_if_null(F.sum(F.when(F.col("id").isNull(), F.col("rows")))).alias(
            "null_rows"
        ),
        zero_if_null(F.sum(F.when(is_orphan, F.col("rows")))).alias("dangling_rows"),
        F.count_if(is_orphan).alias("dangling_ids"),
    )
