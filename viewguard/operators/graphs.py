"""Iterative algorithms on a bipartite graph, represented as distinct (node, via) links.

Two nodes are neighbours if they link to the same *via*, such as two addresses sharing a device.
Neighbour pairs are never enumerated: values propagate from nodes to vias and back, with an
aggregation on each side, so a via with a million nodes costs a million rows. Iterations are
materialized in the shared checkpoint directory, which truncates lineage and limits recomputation
after an executor failure. Callers should also materialize the links, as they are read many times.

Advancing one hop per iteration would be slow on long chains. The shortest-path search therefore
adds shortcuts by path doubling, and core pruning removes whole cascades at once.
"""

from __future__ import annotations

import itertools
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    reverse,
    struct,
    when,
    xxhash64,
)

from viewguard.operators.joins import HotKeys, lookup_join
from viewguard.storage.scratch import (
    materialize,
    materialize_with_count,
    materialize_and_clean_up,
)

ITERATIONS_PER_CHECKPOINT = 3
ITERATIONS_PER_CASCADE_PRUNE = 8


def connected_components(links: DataFrame, node_col: str, via_col: str) -> DataFrame:
    """Return one row per node with its ``component``, identified by one of its member nodes.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into its
    lowest-hash neighbour, which shrinks any graph by a constant factor in expectation. Even a
    long chain takes only a logarithmic number of iterations, each smaller than the previous one.
    """
    members = links.select(node_col, via_col).toDF("a", "via")
    min_node_per_via = members.groupBy("via").agg(F.min("a").alias("b"))
    edges, num_edges = _materialize_edges(lookup_join(members, min_node_per_via, "via"))
    mappings = []
    while num_edges:
        representatives = _choose_representatives(edges, seed=len(mappings))
        mappings.append(representatives)
        contracted = edges
        for endpoint in ("a", "b"):
            joined = lookup_join(
                contracted,
                representatives.toDF(endpoint, "leader"),
                HotKeys(edges, endpoint),
            )
            contracted = joined.drop(endpoint).withColumnRenamed("leader", endpoint)
        edges, num_edges = _materialize_edges(contracted)

    nodes = links.select(
        col(node_col).alias("node"), col(node_col).alias("leader")
    ).distinct()
    return reduce(_resolve_representatives, reversed([nodes, *mappings])).toDF(
        node_col, "component"
    )


def _materialize_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    undirected = edges.filter(col("a") != col("b")).select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return materialize_with_count(undirected.distinct(), "component-edges")


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each node a ``leader``: the lowest-hash node among itself and its neighbours."""
    endpoints = [
        struct(xxhash64(lit(seed), endpoint).alias("rank"), col(endpoint).alias("node"))
        for endpoint in ("a", "b")
    ]
    return (
        edges.select(
            least(*endpoints).alias("best"), explode(array("a", "b")).alias("node")
        )
        .groupBy("node")
        .agg(F.min("best")["node"].alias("leader"))
    )


def _resolve_representatives(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Map the nodes of an earlier iteration to their final representatives."""
    joined = lookup_join(earlier, later.toDF("leader", "final"), "leader", "left")
    return joined.select("node", coalesce("final", "leader").alias("leader"))


def find_nearest_sources(
    links: DataFrame, node_col: str, via_col: str, sources: DataFrame
) -> DataFrame:
    """Compute multi-source shortest paths from ``sources``, iterating until convergence.

    Returns one row per reachable node, with its distance in ``hops`` and its nearest ``source``.
    Ties are broken by the smallest source.
    """
    search = partial(
        _compute_shortest_paths,
        links.select(node_col, via_col).toDF("node", "via"),
        sources.select(node_col),
    )
    return materialize_and_clean_up(links.sparkSession, search, "distances").toDF(
        node_col, "source", "hops"
    )


def _compute_shortest_paths(links: DataFrame, sources: DataFrame) -> DataFrame:
    links = materialize(_filter_shared_links(links, "via"), "shared-links")
    hot_nodes = HotKeys(links, "node")
    hot_vias = HotKeys(links, "via")
    longest_paths, num_paths = materialize_with_count(
        _build_chain_steps(links), "shortcuts"
    )
    shortcuts = [longest_paths]
    distances = sources.toDF("node").selectExpr(
        "node", "0 AS hops", "node AS source", "true AS fresh"
    )
    improved = True
    while improved:
        frontier = distances.filter("fresh").drop("fresh")
        vias = lookup_join(links, frontier, hot_nodes).groupBy("via")
        vias = vias.agg(F.min(struct("hops", "source")).alias("best")).select(
            "via", "best.*"
        )
        neighbours = lookup_join(links, vias, hot_vias, measure=True)
        shortcut_targets = reduce(DataFrame.union, shortcuts).join(frontier, "node")
        # Ties keep the existing path, because fresh = false sorts before true.
        best_paths = (
            distances.withColumn("fresh", lit(False))
            .union(neighbours.selectExpr("node", "hops + 1", "source", "true"))
            .union(
                shortcut_targets.selectExpr("target", "hops + length", "source", "true")
            )
            .groupBy("node")
            .agg(F.min(struct("hops", "source", "fresh")).alias("best"))
            .select("node", "best.*")
        )
        observation = Observation()
        distances = materialize(
            best_paths.observe(observation, count_if("fresh").alias("nodes")),
            "distances",
        )
        improved = observation.get["nodes"] > 0
        if num_paths and improved:
            longest_paths, num_paths = materialize_with_count(
                _double_paths(longest_paths, num_paths), "shortcuts"
            )
            shortcuts.append(longest_paths)
    return distances.select("node", "source", "hops")


def _filter_shared_links(links: DataFrame, side: str) -> DataFrame:
    """Keep links whose vertex in the ``side`` column has a degree greater than 1."""
    return lookup_join(
        links, links.groupBy(side).count().filter("count > 1"), side, "left_semi"
    )


def _build_chain_steps(links: DataFrame) -> DataFrame:
    """Build one-hop paths from ``node`` to a ``target`` that has exactly two chain neighbours.

    ``first`` is the path's first hop and ``onward`` is the target's other neighbour.
    """
    endpoints = array(F.min("node"), F.max("node")).alias("ends")
    via_endpoints = (
        _filter_shared_links(links, "node")
        .groupBy("via")
        .agg(endpoints, count("*").alias("nodes"))
    )
    pairs = via_endpoints.filter("nodes = 2").select("ends").distinct()
    directed_edges = pairs.select(explode(array("ends", reverse("ends"))).alias("step"))
    neighbours = array(F.min(col("step")[0]), F.max(col("step")[0])).alias("sides")
    return (
        directed_edges.groupBy(col("step")[1].alias("target"))
        .agg(neighbours, count("*").alias("neighbours"))
        .filter("neighbours = 2")
        .select("target", explode(array("sides", reverse("sides"))).alias("way"))
        .selectExpr("way[0] AS node", "target AS first", "target", "way[1] AS onward")
        .withColumn("length", lit(1))
    )


def _double_paths(paths: DataFrame, num_paths: int) -> DataFrame:
    """Double each path by joining it to its continuation.

    Doubling stops once the length reaches ``num_paths``, which only a cycle can exceed.
    """
    continuations = paths.toDF(
        "target", "onward", "next_target", "next_onward", "next_length"
    )
    joined = paths.filter(col("length") < num_paths).join(
        continuations, ["target", "onward"]
    )
    doubled = joined.select(
        "node", "first", "next_target", "next_onward", 2 * col("length")
    )
    return doubled.toDF(*paths.columns)


def propagate_scores(
    links: DataFrame,
    node_col: str,
    via_col: str,
    seeds: DataFrame,
    damping: float,
    passes: int,
) -> DataFrame:
    """Propagate scores from ``seeds``, whose score is fixed at 1; other nodes start at 0.

    Each iteration sets a via's score to the mean of its nodes, then each non-seed node's score to
    ``damping`` times the mean of its vias. Only nodes reached so far are tracked and returned.
    """
    via_degrees = links.groupBy(via_col).agg(count("*").alias("via_size"))
    node_attrs = (
        links.groupBy(node_col)
        .agg(count("*").alias("node_size"))
        .join(seeds.withColumn("seed", lit(True)), node_col, "left")
    )
    enriched = lookup_join(
        lookup_join(links, via_degrees, via_col), node_attrs, HotKeys(links, node_col)
    )
    enriched = materialize(enriched, "sized-links")

    hot_nodes = HotKeys(enriched, node_col)
    hot_vias = HotKeys(enriched, via_col)
    via_score = F.sum("score") / F.max("via_size")
    node_score = when(F.max("seed"), 1.0).otherwise(
        damping * F.sum("score") / F.max("node_size")
    )
    scores = (
        enriched.filter("seed").select(node_col, lit(1.0).alias("score")).distinct()
    )
    for iteration in range(passes):
        if iteration and iteration % ITERATIONS_PER_CHECKPOINT == 0:
            scores = materialize(scores, "scores")
        vias = (
            lookup_join(enriched, scores, hot_nodes)
            .groupBy(via_col)
            .agg(via_score.alias("score"))
        )
        scores = (
            lookup_join(enriched, vias, hot_vias)
            .groupBy(node_col)
            .agg(node_score.alias("score"))
        )
    return scores


def find_dense_core(links: DataFrame, min_links: dict[str, int]) -> DataFrame:
    """Return the bipartite core: the largest subgraph in which all vertices meet a minimum degree.

    ``min_links`` maps each of the two vertex columns to its minimum degree. Links of vertices
    below the minimum are pruned, alternating sides, until an iteration removes nothing.
    """
    return materialize_and_clean_up(
        links.sparkSession, partial(_prune_low_degree, links, min_links), "core"
    )


def _prune_low_degree(links: DataFrame, min_links: dict[str, int]) -> DataFrame:
    core, num_links = materialize_with_count(links, "core")
    hot_keys = {side: HotKeys(core, side) for side in min_links}
    for iteration in itertools.count(1):
        pruned = (
            _prune_cascades(core, min_links, hot_keys)
            if iteration % ITERATIONS_PER_CASCADE_PRUNE == 0
            else core
        )
        for side, min_degree in min_links.items():
            low_degree = (
                pruned.groupBy(side)
                .count()
                .filter(col("count") < min_degree)
                .select(side)
            )
            pruned = lookup_join(
                pruned, low_degree, hot_keys[side], "left_anti", measure=True
            )
        prev_num_links = num_links
        core, num_links = materialize_with_count(pruned, "core")
        if num_links in (0, prev_num_links):
            return core


def _prune_cascades(
    links: DataFrame, min_links: dict[str, int], hot_keys: dict[str, HotKeys]
) -> DataFrame:
    """Apply cascading removals in a single step.

    Among vertices at or below their minimum degree, a whole connected component can be pruned
    if any of its vertices is below the minimum.
    """
    critical_links = links
    for side, min_degree in min_links.items():
        slack = links.groupBy(side).agg(
            (count("*") - min_degree).alias(f"spare_{side}")
        )
        critical_links = lookup_join(
            critical_links,
            slack.filter(f"spare_{side} <= 0"),
            hot_keys[side],
            measure=True,
        )
    node_col, via_col = min_links
    critical_links = materialize(critical_links, "tight-links")
    components = materialize(
        connected_components(critical_links, node_col, via_col), "tight-components"
    )
    low_degree = critical_links.filter(f"spare_{node_col} < 0 OR spare_{via_col} < 0")
    components_to_prune = (
        components.join(low_degree, node_col, "left_semi")
        .select("component")
        .distinct()
    )
    nodes_to_prune = lookup_join(
        components, components_to_prune, "component", "left_semi"
    ).select(node_col)
    return materialize(
        lookup_join(
            links, nodes_to_prune, hot_keys[node_col], "left_anti", measure=True
        ),
        "core",
    )
