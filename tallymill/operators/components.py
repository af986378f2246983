"""Connected components of arbitrarily large graphs, using iterative contraction."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.operators.skew import lookup_join
from tallymill.sources.scratch import materialize


def connected_components(
    edges: DataFrame, checkpoint: Callable[[DataFrame], DataFrame] = materialize
) -> DataFrame:
    """Return a materialized mapping from each ``node`` in the edge list (``a``, ``b``) to its ``component``.

    Each iteration relabels every node with the minimum of itself and its neighbors, then drops self-loops.
    Ordering by id collapses stars and cliques immediately but shortens a sorted path by only one node, so
    every third iteration orders by hash, which shrinks any graph by a constant fraction. Each iteration is
    materialized with ``checkpoint``, and a node's neighbors are never collected in one place.
    """
    edges = checkpoint(_deduplicate_edges(edges))
    mappings = []
    while not edges.isEmpty():
        sort_key = (
            F.xxhash64("choice", F.lit(len(mappings)))
            if len(mappings) % 3 == 2
            else F.col("choice")
        )
        pairs = [
            F.struct(F.col(src).alias("node"), F.col(dst).alias("choice"))
            for src in "ab"
            for dst in "ab"
        ]
        candidates_df = edges.select(F.inline(F.array(*pairs)))
        mappings.append(
            checkpoint(
                candidates_df.groupBy("node").agg(
                    F.min_by("choice", sort_key).alias("component")
                )
            )
        )
        edges = checkpoint(
            _deduplicate_edges(
                _relabel_nodes(
                    _relabel_nodes(edges, "a", mappings[-1]), "b", mappings[-1]
                )
            )
        )

    labels_df = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping_df in reversed(mappings):
        labels_df = checkpoint(_relabel_nodes(mapping_df, "component", labels_df))
    return labels_df


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    normalized_df = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return normalized_df.filter(F.col("a") != F.col("b")).distinct()


def _relabel_nodes(df: DataFrame, column: str, mapping_df: DataFrame) -> DataFrame:
    joined_df = lookup_join(
        df,
        mapping_df.select("node", "component").toDF(column, "target"),
        [column],
        "left",
    )
    return joined_df.withColumn(column, F.coalesce("target", column)).drop("target")
