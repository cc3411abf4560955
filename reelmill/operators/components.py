"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
In each iteration, every node is merged into its representative: the node with the smallest hash
among itself and its neighbours. On average the graph shrinks by a constant factor regardless of
its shape, so even a long chain needs only a logarithmic number of iterations.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from reelmill.operators.joins import join_skewed, join_summary
from reelmill.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edges ``(a, b)`` with its ``component``, a member node's id."""
    edges = materialize(edges.select("a", "b"))
    mappings = []
    while not mappings or not edges.isEmpty():
        leaders = materialize(_select_leaders(edges, seed=len(mappings)))
        edges = materialize(_contract(edges, leaders))
        mappings.append(leaders)

    # Compose the mappings in reverse, so each join is only as large as that iteration's graph.
    components = mappings.pop()
    for leaders in reversed(mappings):
        final_leaders = components.toDF("leader", "last_leader")
        joined = join_summary(
            leaders, final_leaders, ["leader"], "left", spread_by=["node"]
        )
        components = joined.select(
            "node", coalesce("last_leader", "leader").alias("leader")
        )
    return components.toDF("node", "component")


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def sort_key(node: str) -> Column:
        return struct(xxhash64(lit(seed), node).alias("hash"), col(node).alias("node"))

    candidates = edges.select(
        least(sort_key("a"), sort_key("b")).alias("lot"),
        explode(array("a", "b")).alias("node"),
    )
    return candidates.groupBy("node").agg(F.min("lot")["node"].alias("leader"))


def _contract(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    joined = edges
    for endpoint in ("a", "b"):
        joined = join_skewed(
            joined,
            leaders.toDF(endpoint, f"new_{endpoint}"),
            [endpoint],
            spread_by=["a", "b"],
        )
    return (
        joined.filter(col("new_a") != col("new_b"))
        .select(
            least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias("b")
        )
        .distinct()
    )
