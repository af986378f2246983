"""Identity resolution: group the cookies and customers that belong to the same person or household.

Two cookies are linked if they share a customer or a visit. Each customer and visit forms a star graph centered on
its smallest cookie id, so a widely shared id adds one edge per cookie rather than one per pair. Nearly all customers
and visits have a single cookie; these add no edges and are excluded from the graph.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.nulls import not_null
from tallymill.operators.broadcast import broadcast_if_small
from tallymill.operators.components import connected_components
from tallymill.operators.skew import lookup_join
from tallymill.sources.scratch import materialize


def identity_resolution(events: DataFrame, registrations: DataFrame) -> DataFrame:
    """Return one row per cookie with its identity, the connected component it belongs to.

    Each identity is keyed by its smallest cookie id and includes its smallest customer id and its customer, cookie
    and visit counts. Ids are matched exactly, null ids create no edges, and duplicate rows are ignored.
    """
    graphs = [
        _build_star_graph(registrations, "customer_id"),
        _build_star_graph(events, "visit_id"),
    ]
    nodes, edges = (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
        for dfs in zip(*graphs)
    )
    cookies = nodes.groupBy("cookie_id").agg(
        F.min("customer_id").alias("customer_id"),
        F.count("customer_id").alias("customers"),
        F.count("visit_id").alias("visits"),
    )
    components = connected_components(edges).withColumnRenamed("node", "cookie_id")
    joined = cookies.join(broadcast_if_small(components), "cookie_id", "left")
    labelled_cookies = materialize(
        joined.withColumn("component", F.coalesce("component", "cookie_id"))
    )
    identities = labelled_cookies.groupBy("component").agg(
        F.min("cookie_id").alias("identity_id"),
        F.min("customer_id").alias("customer_id"),
        F.sum("customers").alias("customers"),
        F.count("*").alias("cookies"),
        F.sum("visits").alias("visits"),
    )
    cookie_components = labelled_cookies.select("cookie_id", "component")
    return lookup_join(
        cookie_components, materialize(identities), ["component"], fact_count="cookies"
    ).drop("component")


def _build_star_graph(df: DataFrame, key_col: str) -> tuple[DataFrame, DataFrame]:
    """Return nodes (all cookies, plus each key once on its smallest cookie) and edges from there to its cookies."""
    pairs = materialize(
        df.filter(not_null("cookie_id")).select(key_col, "cookie_id").distinct()
    )
    key_aggs = F.min("cookie_id").alias("smallest"), F.count("*").alias("cookies")
    key_stats = materialize(
        pairs.filter(not_null(key_col)).groupBy(key_col).agg(*key_aggs)
    )
    multi_cookie_keys = materialize(key_stats.filter(F.col("cookies") > 1))
    edges = lookup_join(
        pairs.filter(not_null(key_col)),
        multi_cookie_keys,
        [key_col],
        fact_count="cookies",
    )
    center_nodes = key_stats.select(F.col("smallest").alias("cookie_id"), key_col)
    nodes = pairs.select("cookie_id").unionByName(
        center_nodes, allowMissingColumns=True
    )
    return nodes, edges.select(
        F.col("smallest").alias("a"), F.col("cookie_id").alias("b")
    )
