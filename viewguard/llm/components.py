"""Connected components of an edge list, using only DataFrame operations."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    nullif,
    struct,
    xxhash64,
)

from viewguard.storage.scratch import materialize, materialize_with_count


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every endpoint in a (source, destination) edge list.

    Each iteration contracts the graph by relabelling every node with a leader, either itself or a
    neighbour, and dropping the resulting self-loops. The first follows edge direction, which
    resolves star graphs, the usual shape for aliases and duplicates. Later iterations pick the
    neighbour with the lowest hash, so even a chain converges in a logarithmic number of iterations.
    Each iteration is materialized in the shared checkpoint directory.

    A component is identified by one of its nodes. Self-loops and edges with a null endpoint are
    ignored.
    """
    edges_df, edge_count = _materialize_edges(edges_df.toDF("a", "b"))
    if not edge_count:
        return edges_df.toDF("node", "component").limit(0)
    leader_mappings = []
    while edge_count:
        leaders_df = materialize(
            _select_leaders(edges_df, len(leader_mappings)), "leaders"
        )
        leader_mappings.append(leaders_df)
        for endpoint, other_endpoint in ("ab", "ba"):
            joined_df = edges_df.join(leaders_df.toDF(endpoint, "leader"), endpoint)
            edges_df = joined_df.select(other_endpoint, col("leader").alias(endpoint))
        undirected_df = edges_df.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        )
        edges_df, edge_count = _materialize_edges(undirected_df.distinct())
    return reduce(_compose_leader_mappings, reversed(leader_mappings)).toDF(
        "node", "component"
    )


def _materialize_edges(edges_df: DataFrame) -> tuple[DataFrame, int]:
    return materialize_with_count(edges_df.filter(col("a") != col("b")), "edges")


def _select_leaders(edges_df: DataFrame, iteration: int) -> DataFrame:
    if iteration == 0:
        endpoints_df = edges_df.select(explode(array("a", "b")).alias("node"), "b")
        min_destination = F.min(nullif("b", "node"))
        return endpoints_df.groupBy("node").agg(
            coalesce(min_destination, "node").alias("leader")
        )
    ranked = [
        struct(
            xxhash64(lit(iteration), endpoint).alias("rank"),
            col(endpoint).alias("name"),
        )
        for endpoint in "ab"
    ]
    endpoints_df = edges_df.select(
        explode(array("a", "b")).alias("node"), least(*ranked).alias("best")
    )
    return endpoints_df.groupBy("node").agg(F.min("best")["name"].alias("leader"))


def _compose_leader_mappings(later: DataFrame, earlier: DataFrame) -> DataFrame:
    joined_df = earlier.join(later.toDF("leader", "final"), "leader", "left")
    return joined_df.select("node", coalesce("final", "leader").alias("leader"))
