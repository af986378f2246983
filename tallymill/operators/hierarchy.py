"""Hierarchies stored as adjacency lists of ``id`` and ``parent_id``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.nulls import not_null
from tallymill.operators.broadcast import broadcast_if_small
from tallymill.sources.scratch import materialize


def flatten_hierarchy(
    leaves_df: DataFrame, ancestor_levels: Sequence[tuple[DataFrame, str]]
) -> DataFrame:
    """Join each leaf to its ancestors, dropping leaves with a skipped or missing level.

    Every level must have a ``parent_id``. ``ancestor_levels`` lists (DataFrame, id column name) pairs from
    the bottom up.
    """
    for level_df, id_col in ancestor_levels:
        leaves_df = leaves_df.withColumnRenamed("parent_id", id_col).join(
            broadcast_if_small(level_df), id_col
        )
    return leaves_df.drop("parent_id")


def build_ancestor_chains(nodes_df: DataFrame) -> DataFrame:
    """Build each node's ``chain``: its own id followed by its ancestors' ids, to any depth.

    A chain ends at a null parent, after the id of an unknown parent, or before an id that would form a cycle.
    Each iteration appends the chain of the last node (pointer jumping), so depth d takes log2(d) iterations.
    """
    parent = F.col("parent_id")
    chains_df = nodes_df.select(
        "id",
        F.array_distinct(F.array_compact(F.array("id", parent))).alias("chain"),
        F.when(parent != F.col("id"), parent).alias("tip"),
    )
    while not chains_df.filter(not_null("tip")).isEmpty():
        chains_df = materialize(_extend_chains(chains_df))
    return chains_df.drop("tip")


def _extend_chains(chains_df: DataFrame) -> DataFrame:
    """Extend each chain from its last node, ``tip``, which becomes null once the chain ends or reaches a cycle."""
    ancestors_df = chains_df.toDF("tip", "upper_chain", "upper_tip")
    extended_chain = F.coalesce(F.array_union("chain", "upper_chain"), "chain")
    can_extend = F.size(extended_chain) == F.size("chain") + F.size("upper_chain") - 1
    return chains_df.join(broadcast_if_small(ancestors_df), "tip", "left").select(
        "id",
        extended_chain.alias("chain"),
        F.when(can_extend, F.col("upper_tip")).alias("tip"),
    )
