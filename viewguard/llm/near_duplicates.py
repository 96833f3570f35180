"""Near-duplicate detection using a self-join on the Jaccard similarity of word shingles.

1. Documents with identical shingle sets are deduplicated into one *node*, so exact duplicates add
   no further cost.
2. Nodes are grouped by the LSH forest subtrees in which their bottom-up search ends. A node that
   shares no subtree with another needs no comparisons.
3. The remaining nodes are partitioned into *blocks* of bounded size, co-locating likely matches.
   Two blocks that share a subtree form a *tile*, as does each block with itself, so a pair belongs
   to only one tile.
4. Each task searches the forest within a tile and verifies the candidates exactly. It emits a link
   count and one spanning edge per node, never the individual pairs.
5. The connected components of those edges are the clusters.

A group of m distinct near-duplicates would require O(m^2) tiles, so oversized groups are pruned.
When links are counted, comparisons are skipped within cliques (nodes proven to be pairwise
similar). When only clusters are needed, they are skipped between nodes known to be connected.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    shiftright,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from viewguard.llm.cliques import find_cliques
from viewguard.llm.components import connected_components
from viewguard.llm.forest import LSHForest
from viewguard.llm.frames import aggregate_for_skew_join
from viewguard.llm.tasks import map_texts
from viewguard.llm.text import SHINGLE_WORDS, shingle_sets
from viewguard.llm.tiles import verify_tiles
from viewguard.storage.scratch import materialize

BLOCK_SIZE = 1024
# Number of shingles per block slot; long texts occupy multiple slots.
SHINGLES_PER_PLACE = 2048
# A subtree or group that spans more blocks than this is considered oversized.
CROWD_BLOCKS = 8

_SKETCH = "fingerprint BINARY, shingles BIGINT, signature ARRAY<BIGINT>"

# Verifies tiles, given block assignments and rows of a ``node`` with the ``blocks`` to compare to.
_Comparer = Callable[[DataFrame, DataFrame], DataFrame]


def cluster_near_duplicates(
    docs: DataFrame,
    forest: LSHForest = LSHForest(),
    shingle_words: int = SHINGLE_WORDS,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return one row per ``doc_id`` with its cluster (``class_id``) and number of ``links``.

    Two documents are linked if the Jaccard similarity of their ``text`` shingles is at least
    ``forest.threshold``. A cluster is a connected component, identified by its smallest id.

    Null text is treated as empty, and a text without words is linked only to identical texts.
    Rows with a null id are skipped. Rows are deduplicated by id, keeping the text with the lowest
    hash. Other columns are ignored, and empty input produces empty output.
    """
    return _assign_clusters(docs, forest, shingle_words, block_size, count_links=True)


def drop_near_duplicates(
    docs: DataFrame,
    forest: LSHForest = LSHForest(),
    shingle_words: int = SHINGLE_WORDS,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Keep one row with the smallest id in each cluster, preserving all columns.

    See :func:`cluster_near_duplicates`. Rows with a null id are not clustered and are always kept.
    """
    clusters = _assign_clusters(
        docs, forest, shingle_words, block_size, count_links=False
    )
    duplicate_ids = clusters.filter(col("doc_id") != col("class_id")).select("doc_id")
    packed = docs.filter(col("doc_id").isNotNull()).select(
        "doc_id", xxhash64("text").alias("version"), struct("*").alias("row")
    )
    deduplicated = (
        _deduplicate_by_id(packed)
        .join(duplicate_ids, "doc_id", "left_anti")
        .select("row.*")
    )
    return deduplicated.union(docs.filter(col("doc_id").isNull()))


def _assign_clusters(
    docs: DataFrame,
    forest: LSHForest,
    shingle_words: int,
    block_size: int,
    count_links: bool,
) -> DataFrame:
    texts = docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64("text").alias("version"),
        "text",
    )
    sketches = materialize(_compute_sketches(texts, forest, shingle_words), "sketches")
    nodes = sketches.groupBy("fingerprint").agg(
        F.min("doc_id").alias("node"),
        count("*").alias("copies"),
        *(min_by(name, "doc_id").alias(name) for name in ("shingles", "signature")),
    )
    nodes = materialize(nodes, "shingle-sets")

    def compare(assignments: DataFrame, comparisons: DataFrame) -> DataFrame:
        tiles = _replicate_to_tiles(assignments, comparisons, texts)
        return materialize(verify_tiles(tiles, forest, shingle_words), "tile-links")

    assignments = _assign_blocks(_assign_groups(nodes, forest), block_size)
    if not count_links:
        linked = _find_components(assignments, compare, block_size)
    elif assignments.filter("crowded").isEmpty():
        linked = _count_links(assignments, compare)
    else:
        cliques = find_cliques(
            _get_oversized_group_texts(assignments, texts),
            forest.threshold,
            shingle_words,
        )
        linked = _count_links_with_cliques(assignments, cliques, compare, block_size)
    fingerprint_clusters = nodes.join(linked, "node", "left").select(
        "fingerprint",
        coalesce("class_id", "node").alias("class_id"),
        (coalesce("links", lit(0)) + col("copies") - 1).alias("links"),
    )
    return sketches.join(
        fingerprint_clusters.filter("links > 0"), "fingerprint", "left"
    ).select(
        "doc_id",
        coalesce("class_id", "doc_id").alias("class_id"),
        coalesce("links", lit(0)).alias("links"),
    )


def _deduplicate_by_id(df: DataFrame) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("version"))
    return df.withColumn("place", row_number).filter("place = 1").drop("place")


def _compute_sketches(
    texts: DataFrame, forest: LSHForest, shingle_words: int
) -> DataFrame:
    def sketch_chunk(chunk: list[str]) -> list[tuple]:
        return [
            (
                hashlib.sha256(
                    shingle_set if len(shingle_set) else text.encode()
                ).digest()[:16],
                len(shingle_set),
                forest.signature(shingle_set),
            )
            for text, shingle_set in zip(chunk, shingle_sets(chunk, shingle_words))
        ]

    sketched = texts.withColumn("sketch", map_texts("text", sketch_chunk, _SKETCH))
    return _deduplicate_by_id(sketched.select("doc_id", "version", "sketch.*"))


def _assign_groups(nodes: DataFrame, forest: LSHForest) -> DataFrame:
    """Return nodes that share a subtree, with their shared ``subtrees`` and group key (``home``).

    The key is the smallest node in any of those subtrees, which co-locates near-duplicates.
    """
    subtrees = [
        xxhash64(lit(tree), shiftright(col("signature")[tree], bits))
        for tree, bits in forest.dropped_bits.items()
    ]
    members = nodes.filter("shingles > 0").select(
        "node", explode(array(*subtrees)).alias("subtree")
    )
    subtree_stats = aggregate_for_skew_join(
        members, "subtree", F.min("node").alias("home"), count("*").alias("size")
    )
    return (
        members.join(subtree_stats.filter("size > 1"), "subtree")
        .groupBy("node")
        .agg(F.min("home").alias("home"), collect_list("subtree").alias("subtrees"))
        .join(nodes.select("node", "copies", "shingles"), "node")
    )


def _assign_blocks(grouped_nodes: DataFrame, block_size: int) -> DataFrame:
    """Assign each node a ``block``, hash-partitioning each group into as many blocks as it needs.

    ``part`` is the zero-based block index within a group, and ``crowded`` flags oversized groups.
    """
    grouped_nodes = materialize(grouped_nodes, "housed-sets")
    num_slots = F.sum(ceil(col("shingles") / SHINGLES_PER_PLACE))
    block_counts = aggregate_for_skew_join(
        grouped_nodes, "home", ceil(num_slots / block_size).alias("parts")
    )
    salt = pmod(xxhash64("node"), "parts")
    assignments = grouped_nodes.join(block_counts, "home").withColumns(
        {
            "part": salt,
            "block": xxhash64("home", salt),
            "crowded": col("parts") > CROWD_BLOCKS,
        }
    )
    return materialize(assignments.drop("parts"), "blocks")


def _map_subtrees_to_blocks(assignments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return a row per node and ``subtree``, and the sorted ``blocks`` of multi-block subtrees."""
    members = assignments.select("node", "block", explode("subtrees").alias("subtree"))
    subtree_blocks = aggregate_for_skew_join(
        members, "subtree", sort_array(collect_set("block")).alias("blocks")
    )
    return members, subtree_blocks.filter(size("blocks") > 1)


def _count_links(assignments: DataFrame, compare: _Comparer) -> DataFrame:
    """Count links by comparing each node against every block in its subtrees."""
    members, subtree_blocks = _map_subtrees_to_blocks(assignments)
    return _merge_tiles(compare(assignments, members.join(subtree_blocks, "subtree")))


def _get_oversized_group_texts(assignments: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the nodes and texts of oversized groups; one block per group votes on its centre."""
    members = assignments.filter("crowded").select(
        "node", col("home").alias("crowd"), (col("part") == 0).alias("voter")
    )
    joined = _deduplicate_by_id(texts.join(members, col("doc_id") == col("node")))
    return materialize(joined.select(*members.columns, "text"), "crowd-texts")


def _count_links_with_cliques(
    assignments: DataFrame, cliques: DataFrame, compare: _Comparer, block_size: int
) -> DataFrame:
    """Count links like :func:`_count_links`, but derive those within a clique from its size.

    Each clique gets dedicated blocks, compared only against the other blocks in their subtrees.
    """
    regrouped = assignments.join(cliques, "node", "left").withColumn(
        "home", coalesce("clique", "home")
    )
    assignments = _assign_blocks(regrouped, block_size)
    members = assignments.withColumn("subtree", explode("subtrees"))
    members = members.select(
        "node", "block", struct("subtree", "clique").alias("party")
    )
    clique_blocks = members.groupBy("party").agg(
        sort_array(collect_set("block")).alias("blocks")
    )
    subtree_cliques = collect_list(struct("party.clique", "blocks")).over(
        Window.partitionBy("party.subtree")
    )

    def is_outside_clique(other: Column) -> Column:
        return coalesce(other["clique"] != col("party.clique"), lit(True))

    target_blocks = sort_array(
        flatten(F.filter("present", is_outside_clique)["blocks"])
    ).alias("blocks")
    targets = materialize(
        clique_blocks.withColumn("present", subtree_cliques).select(
            "party", target_blocks
        ),
        "spans",
    )
    verified_links = compare(assignments, members.join(targets, "party"))

    clique_members = assignments.filter(col("clique").isNotNull())
    clique_stats = aggregate_for_skew_join(
        clique_members,
        "clique",
        F.min("node").alias("leader"),
        F.sum("copies").alias("size"),
    )
    clique_links = clique_members.join(clique_stats, "clique").select(
        "node", "leader", col("size") - col("copies")
    )
    return _merge_tiles(
        verified_links.union(
            materialize(clique_links.toDF(*verified_links.columns), "clique-links")
        )
    )


def _find_components(
    assignments: DataFrame, compare: _Comparer, block_size: int
) -> DataFrame:
    """Find the same clusters as :func:`_count_links` using only a subset of the links.

    Nodes in an oversized subtree are first compared against only its first block and their own,
    which merges most into one cluster. Only nodes outside it are then compared against all others.
    """
    members, subtree_blocks = _map_subtrees_to_blocks(assignments)
    subtree_blocks = materialize(subtree_blocks, "spans")
    is_oversized = size("blocks") > CROWD_BLOCKS
    first_block = col("blocks")[0]
    pruned_blocks = when(
        is_oversized & (col("block") != first_block), array(first_block, "block")
    )
    comparisons = members.join(subtree_blocks, "subtree").withColumn(
        "blocks", coalesce(pruned_blocks, "blocks")
    )
    tile_links = compare(assignments, comparisons)
    if not subtree_blocks.filter(is_oversized).isEmpty():
        oversized_members = members.join(
            subtree_blocks.filter(is_oversized), "subtree", "left_semi"
        )
        flagged = _flag_minority_members(oversized_members, _merge_tiles(tile_links))
        tile_links = tile_links.union(
            compare(*_plan_minority_comparisons(assignments, flagged, block_size))
        )
    return _merge_tiles(tile_links)


def _flag_minority_members(members: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return members of multi-cluster subtrees; ``outsider`` flags those not in the largest."""
    cluster_id = coalesce("class_id", "node").alias("class_id")
    members = members.join(clusters, "node", "left").select(
        "node", "subtree", cluster_id
    )
    members = materialize(members, "crowds")
    largest_cluster = max_by("class_id", struct("count", "class_id")).alias("largest")
    cluster_sizes = members.groupBy("subtree", "class_id").count()
    mixed_subtrees = aggregate_for_skew_join(
        cluster_sizes, "subtree", largest_cluster, count("*").alias("classes")
    ).filter("classes > 1")
    is_minority = col("class_id") != col("largest")
    return materialize(
        members.join(mixed_subtrees, "subtree").withColumn("outsider", is_minority),
        "crowds",
    )


def _plan_minority_comparisons(
    assignments: DataFrame, flagged: DataFrame, block_size: int
) -> tuple[DataFrame, DataFrame]:
    """Move the largest clusters to dedicated blocks so that minority nodes span only a few."""
    majority_group = F.max(when(~col("outsider"), xxhash64("class_id"))).alias(
        "own_home"
    )
    regrouped = assignments.join(flagged.groupBy("node").agg(majority_group), "node")
    assignments = _assign_blocks(
        regrouped.withColumn("home", coalesce("own_home", "home")), block_size
    )
    members = flagged.join(assignments.select("node", "block"), "node")
    minority_blocks = collect_set(when(col("outsider"), col("block"))).alias("some")
    subtree_blocks = aggregate_for_skew_join(
        members, "subtree", minority_blocks, collect_set("block").alias("all")
    )
    target_blocks = when(col("outsider"), col("all")).otherwise(col("some"))
    return assignments, members.join(subtree_blocks, "subtree").withColumn(
        "blocks", target_blocks
    )


def _replicate_to_tiles(
    assignments: DataFrame, comparisons: DataFrame, texts: DataFrame
) -> DataFrame:
    """Replicate each node's text once per block it is compared against, defaulting to its own."""
    target_blocks = array_distinct(flatten(collect_set("blocks"))).alias("blocks")
    targets = assignments.join(
        comparisons.groupBy("node").agg(target_blocks), "node", "left"
    )
    other_block = explode(coalesce("blocks", array("block"))).alias("other")
    return (
        _deduplicate_by_id(texts)
        .join(targets, col("doc_id") == col("node"))
        .select("node", "copies", "text", "block", other_block)
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .drop("other")
    )


def _merge_tiles(tile_links: DataFrame) -> DataFrame:
    """Return each linked ``node`` with its ``class_id`` and total ``links`` across all tiles."""
    components = materialize(
        connected_components(tile_links.select("node", "leader")), "components"
    )
    cluster_ids = aggregate_for_skew_join(
        components, "component", F.min("node").alias("class_id")
    )
    link_counts = tile_links.groupBy("node").agg(F.sum("links").alias("links"))
    return (
        components.join(cluster_ids, "component")
        .join(link_counts, "node")
        .drop("component")
    )
