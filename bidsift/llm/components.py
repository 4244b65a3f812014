"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Adjacency lists are never collected. Each node's minimum neighbour is aggregated and joined back to the
edges, with salting for skewed nodes, so a single component can span any fraction of the graph.
"""

from pyspark.sql import DataFrame

from bidsift.functions.sql import aliased_columns
from bidsift.operators.lookup import Lookup, attach
from bidsift.sources.storage import checkpoint


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its `component`, identified by the smallest node in it.

    The smallest node of each component is omitted from the result.
    """
    non_loop_df = pairs_df.toDF("one", "other").filter("one <> other")
    edges_df = checkpoint(
        non_loop_df.selectExpr(
            "greatest(one, other) AS high", "least(one, other) AS low"
        ).distinct()
    )
    while not _is_star_forest(edges_df):
        edges_df = checkpoint(_small_star(checkpoint(_large_star(edges_df))))
    return edges_df.selectExpr("high AS node", "low AS component")


def _with_smallest_neighbour(edges_df: DataFrame, join_key: str) -> DataFrame:
    min_neighbour_df = (
        edges_df.groupBy("high")
        .agg(*aliased_columns(smallest="min(low)"))
        .withColumnRenamed("high", join_key)
    )
    return attach(
        edges_df, Lookup.stage(min_neighbour_df, join_key), spread_by="high, low"
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    return _with_smallest_neighbour(edges_df, "low").selectExpr(
        "high", "coalesce(smallest, low) AS low"
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined_df = _with_smallest_neighbour(edges_df, "high")
    return joined_df.selectExpr(
        "if(low = smallest, high, low) AS high", "smallest AS low"
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, high, true, low, false) AS (node, is_high)"
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        *aliased_columns(is_high="bool_or(is_high)", degree="count(*)")
    )
    return degrees_df.filter("is_high AND degree > 1").count() == 0
