"""Compare generic operators with brute force, using small blocks to exercise every boundary."""

import math
import random
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, groupby
from statistics import mean

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, least, lit, spark_partition_id

from tests.support import row_multiset, frame, collect_rows, session_setting
from viewguard.operators import graphs
from viewguard.operators.bloom import (
    WORDS_PER_PAGE,
    build_bloom_filter,
    probe_bloom_filter,
)
from viewguard.operators.joins import PrecountedHotKeys, HotKeys, lookup_join
from viewguard.operators.ordering import with_row_number, repeat_rows
from viewguard.operators.partitions import repartition_for_write
from viewguard.operators.quantiles import exact_percentiles
from viewguard.operators.runs import find_ascending_runs
from viewguard.operators.sessions import (
    events_to_spans,
    build_session_buckets,
    with_session,
)
from viewguard.operators.similarity import compute_band_keys, find_similar_sets
from viewguard.operators.throttle import throttle
from viewguard.operators.timelines import with_running_aggregates, with_trailing_sums
from viewguard.storage.scratch import materialize

TIMELINE_SCHEMA = "key INT, tick BIGINT, weight BIGINT"


@pytest.fixture(scope="module")
def timeline():
    """Return sorted rows on both sides of tick 0, with keys from very sparse to fully dense."""
    rng = random.Random(3)
    return [
        (key, tick, rng.randint(1, 4))
        for key, density in enumerate([0.004, 0.02, 0.1, 0.2, 0.3, 0.5, 0.8, 1.0])
        for tick in range(-300, 300)
        if rng.random() < density
    ]


@pytest.mark.parametrize(("reach", "block"), [(0, 3), (7, 7), (7, 20), (60, None)])
def test_trailing_sums(spark, timeline, reach, block):
    sums_df = with_trailing_sums(
        frame(spark, timeline, TIMELINE_SCHEMA),
        ["key"],
        {"sum": "weight"},
        reach,
        block,
    )
    assert sorted(collect_rows(sums_df.select("key", "tick", "sum"))) == [
        (
            key,
            tick,
            sum(w for k, t, w in timeline if k == key and tick - reach <= t <= tick),
        )
        for key, tick, _ in timeline
    ]


@pytest.mark.parametrize("include_current", [True, False])
def test_running_aggregates(spark, timeline, include_current):
    aggregates = {"sum": (F.sum, col("weight")), "last": (F.max, col("tick"))}
    result_df = with_running_aggregates(
        frame(spark, timeline, TIMELINE_SCHEMA),
        ["key"],
        aggregates,
        16,
        include_current,
    )
    expected = []
    for key, tick, weight in timeline:
        window = {
            t: w for k, t, w in timeline if k == key and t < tick + include_current
        }
        expected.append(
            (key, tick, weight, sum(window.values()) or None, max(window, default=None))
        )
    assert sorted(collect_rows(result_df)) == expected


@pytest.mark.parametrize("gap", [1, 6])
def test_sessionization(spark, timeline, gap):
    spans_df = events_to_spans(frame(spark, timeline, TIMELINE_SCHEMA), col("tick"))
    result_df = with_session(
        spans_df, build_session_buckets(spans_df, ["key"], gap), ["key"], gap
    )
    expected = []
    for key, tick, _ in timeline:
        same_session = (
            expected and expected[-1][0] == key and tick - expected[-1][1] <= gap
        )
        expected.append((key, tick, expected[-1][2] if same_session else tick))
    assert (
        sorted(collect_rows(result_df.select("key", "tick", "session_start")))
        == expected
    )


@pytest.mark.parametrize("wait", [1, 4, 11, 200])
@pytest.mark.parametrize("max_walk", [20, 600])
def test_throttle(spark, timeline, wait, max_walk):
    expected = []
    for key, tick, weight in timeline:
        if expected and expected[-1][0] == key and tick < expected[-1][1] + wait:
            expected[-1][2] += weight
        else:
            expected.append([key, tick, weight])
    actual = collect_rows(
        throttle(
            frame(spark, timeline, TIMELINE_SCHEMA), "key", "weight", wait, max_walk
        )
    )
    assert sorted(actual) == [tuple(row) for row in expected]


@pytest.mark.parametrize("min_length", [1, 4, 9])
def test_ascending_runs(spark, min_length):
    rng = random.Random(4)
    events = []
    for key in range(40):
        tick, value = -20, -5
        for _ in range(rng.choice([9, 150])):
            tick += rng.choice([0, 0, 1, 9]) * (key > 0)
            value += 1 if rng.random() < 0.8 else rng.randint(-6, 3)
            events += rng.choice([1, 2]) * [(key, tick, value)]

    expected = []
    indexed_events = enumerate(sorted(set(events)))
    for _, run in groupby(
        indexed_events, lambda pair: (pair[1][0], pair[1][2] - pair[0])
    ):
        run = [event for _, event in run]
        if len(run) >= min_length:
            expected.append((run[0][0], run[0][1], run[-1][1], run[0][2], run[-1][2]))
    df = frame(spark, events, "key INT, tick BIGINT, value INT")
    result_df = find_ascending_runs(df, "key", min_length, tick_block=8, value_block=4)
    assert row_multiset(result_df) == Counter(expected)


def test_exact_percentiles(spark, timeline):
    percentiles = {"low": 1, "median": 50, "high": 99, "top": 100}
    histogram_df = frame(spark, timeline, TIMELINE_SCHEMA)
    result_df = exact_percentiles(
        histogram_df, ["key"], "tick", "weight", percentiles, bucket_widths=(64, 8)
    )
    expected = []
    for key, rows in groupby(timeline, lambda row: row[0]):
        values = [tick for _, tick, weight in rows for _ in range(weight)]
        ranks = (
            math.ceil(Fraction(percentile * len(values), 100))
            for percentile in percentiles.values()
        )
        expected.append((key, *(values[rank - 1] for rank in ranks)))
    assert sorted(collect_rows(result_df)) == expected


def test_repeated_rows_are_sorted_and_numbered_without_gaps(spark):
    repeat_counts = {"a": 1, "b": 3, "c": 4, "d": 100, "e": 2}
    df = frame(spark, repeat_counts.items(), "name STRING, copies BIGINT")
    assert row_multiset(repeat_rows(df, "copies", chunk=3)) == {
        (k,): n for k, n in repeat_counts.items()
    }
    numbered_df = with_row_number(
        repeat_rows(df, "copies", [desc("name")], chunk=3), "no"
    )
    expected_names = sorted(Counter(repeat_counts).elements(), reverse=True)
    assert sorted(collect_rows(numbered_df)) == list(enumerate(expected_names, 1))


def test_repeat_rows_distributes_single_row_across_partitions(spark):
    repeated_df = repeat_rows(
        frame(spark, [("a", 800_000)], "name STRING, copies BIGINT"), "copies"
    )
    assert largest_partition_share(repeated_df) < 0.25


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_split_lookup_matches_plain_join_without_pre_shuffle_sort(spark, capsys, how):
    key_expr = (
        "CASE id % 6 WHEN 0 THEN 0 WHEN 1 THEN -1 WHEN 2 THEN NULL ELSE id END AS key"
    )
    df = spark.range(6000).selectExpr(key_expr, "id % 5 AS n")
    lookup_df = spark.range(3000).selectExpr("id AS key", "-id AS value")
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "4k"):
        joined_df = lookup_join(df, lookup_df, "key", how)
        joined_df.explain()
        assert row_multiset(joined_df) == row_multiset(df.join(lookup_df, "key", how))
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" in plan
    assert len(re.findall(r"Sort \[", plan)) == len(
        re.findall(r"Sort \[.*\n.*Exchange", plan)
    )


def test_hot_key_threshold_depends_on_shuffle_partition_count(spark):
    df = spark.range(40_000).selectExpr("IF(id < 39000, id DIV 30, id) AS key")
    assert HotKeys(df, "key").is_hot is None
    with session_setting(spark, "spark.sql.shuffle.partitions", "400"):
        is_hot = HotKeys(df, "key").is_hot
    assert df.filter(is_hot).count() == 39_000


def test_precounted_hot_keys_match_row_based_detection(spark):
    keys = [None] * 100 + ["hot"] * 11 + ["warm"] * 10 + [str(n) for n in range(199)]
    df = frame(spark, zip(keys), "key STRING")
    counts_df = frame(spark, Counter(keys).items(), "key STRING, size BIGINT")
    for hot_keys in (
        HotKeys(df, "key"),
        PrecountedHotKeys(df, "key", counts_df, "size"),
    ):
        assert row_multiset(df.filter(hot_keys.is_hot)) == {(None,): 100, ("hot",): 11}
    assert (
        PrecountedHotKeys(df.limit(0), "key", counts_df.limit(0), "size").is_hot is None
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, no_broadcast, how):
    keys = (
        ["hot"] * 300 + [None] * 200 + ["absent"] * 200 + [str(n) for n in range(300)]
    )
    df = frame(spark, [(key, n % 5) for n, key in enumerate(keys)], "key STRING, n INT")
    lookup_rows = [("hot", 1), ("hot", 2), (None, 3), ("7", 4), ("unused", 5)]
    lookup_df = frame(spark, lookup_rows, "key STRING, value INT")
    assert row_multiset(lookup_join(df, lookup_df, "key", how)) == row_multiset(
        df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("hot_key", ["0L", "NULL"])
def test_salted_lookup_reduces_partition_skew(spark, no_broadcast, hot_key):
    df = spark.range(60_000, numPartitions=40).selectExpr(
        f"IF(id % 3 = 0, {hot_key}, id) AS key"
    )
    lookup_df = spark.range(60_000).toDF("key")
    with session_setting(spark, "spark.sql.adaptive.enabled", "false"):
        assert largest_partition_share(df.join(lookup_df, "key", "left")) > 1 / 3
        assert largest_partition_share(lookup_join(df, lookup_df, "key", "left")) < 0.2


def test_duplicate_rows_in_one_partition_are_redistributed(spark, no_broadcast):
    df = spark.range(60_000, numPartitions=1).selectExpr("IF(id % 3 = 0, 0, id) AS key")
    lookup_df = spark.range(60_000, numPartitions=8).toDF("key")
    with session_setting(spark, "spark.sql.adaptive.enabled", "false"):
        assert largest_partition_share(lookup_join(df, lookup_df, "key")) < 0.2
        assert largest_partition_share(repartition_for_write(df, "key")) < 0.2


def test_salted_lookup_partitioning_is_independent_of_input_order(spark, no_broadcast):
    def get_partition_assignments(ids_df):
        df = ids_df.selectExpr("id % 2 AS key", "id % 500 AS value")
        joined_df = lookup_join(df, spark.range(2).toDF("key"), "key")
        return row_multiset(joined_df.select("value", spark_partition_id()))

    with session_setting(spark, "spark.sql.adaptive.enabled", "false"):
        assert get_partition_assignments(
            spark.range(0, 2000, 1, 1)
        ) == get_partition_assignments(spark.range(1999, -1, -1, 1))


def test_salted_lookup_is_deterministic_after_shuffle_output_loss(spark, no_broadcast):
    df = spark.range(6000).selectExpr("IF(id % 3 = 0, 0, id) AS key").repartition(5)
    joined_df = lookup_join(df, spark.range(3000).toDF("key"), "key")
    assignments_df = joined_df.select("key", spark_partition_id())
    with session_setting(spark, "spark.sql.adaptive.enabled", "false"):
        original_assignments = Counter(assignments_df.collect())
    spark._jsc.sc().env().mapOutputTracker().removeOutputsOnExecutor(
        spark.sparkContext.getConf().get("spark.executor.id")
    )
    assert Counter(assignments_df.collect()) == original_assignments


def test_lookup_join_avoids_shuffle_when_measured_aggregate_is_small(spark, capsys):
    df = spark.range(5_000_000).selectExpr("id % 10 AS key")
    joined_df = lookup_join(df, df.groupBy("key").count(), "key", measure=True)
    joined_df.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
    assert joined_df.filter("count = 500000").count() == 5_000_000


def test_repartition_for_write_splits_only_hot_keys(spark):
    df = spark.range(60_000, numPartitions=40).selectExpr(
        "IF(id % 3 = 0, 0, id % 100) AS key"
    )
    with session_setting(spark, "spark.sql.adaptive.enabled", "false"):
        repartitioned_df = repartition_for_write(df, "key")
        assert largest_partition_share(repartitioned_df) < 0.2
        assert (
            repartitioned_df.select("key", spark_partition_id()).distinct().count()
            < 100 + 8
        )


def largest_partition_share(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_bloom_filter_size_and_error_rates(spark):
    keys_df = spark.range(60_000).selectExpr(
        "concat('key ', id) AS key", "id < 20000 AS member"
    )
    pages_df = materialize(
        build_bloom_filter(keys_df.filter("member"), "key"), "filter"
    )
    confusion_matrix = row_multiset(
        probe_bloom_filter(keys_df, "key", pages_df, "maybe").select("member", "maybe")
    )
    assert pages_df.count() * (4 + 8 * WORDS_PER_PAGE) <= 2 * 20_000
    assert confusion_matrix[True, True] == 20_000
    assert confusion_matrix[False, False] >= 0.99 * 40_000


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(3, 4), Fraction(1)])
def test_similar_sets_match_brute_force_jaccard(spark, threshold):
    rng = random.Random(5)
    base_sets = [
        set(rng.sample(range(1, 500), size)) for size in (3, 4, 8, 12, 12, 40, 400)
    ]
    sets = {}
    for set_id in range(90):
        base_set, drop_rate = rng.choice(base_sets), rng.choice([0, 0, 0.1, 0.3])
        sets[set_id] = {0} | {
            element for element in base_set if rng.random() >= drop_rate
        }
    members = [
        (set_id, element) for set_id, elements in sets.items() for element in elements
    ]
    result_df = find_similar_sets(
        frame(spark, members * 2, "owner INT, element INT"), 5, threshold
    )
    assert sorted(collect_rows(result_df)) == [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(sets.items(), 2)
        if min(len(x), len(y)) >= 5 and Fraction(len(x & y), len(x | y)) >= threshold
    ]


def test_lsh_band_collisions_are_rare_for_small_catalog(spark):
    members_df = spark.range(8000 * 20).selectExpr(
        "id DIV 20 AS owner", "hash(id) % 50 AS element"
    )
    bucket_sizes_df = (
        compute_band_keys(members_df, Fraction(3, 4), 0.9999).groupBy("key").count()
    )
    assert (
        bucket_sizes_df.selectExpr("sum(count * (count - 1) / 2)").first()[0] < 100_000
    )


def test_sets_spanning_partitions_are_shuffled_before_band_expansion(spark, capsys):
    members_df = spark.range(40_000, numPartitions=20).selectExpr(
        "id % 2000 owner", "id element"
    )
    compute_band_keys(members_df, Fraction(3, 4), 0.9999).explain("formatted")
    [shuffle_input] = re.findall(
        r"Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert re.findall(r"(\w+)#", shuffle_input) == ["owner", "element"]


def test_similar_sets_are_matched_across_hot_and_regular_keys(spark, no_broadcast):
    sets = {0: range(110), 1: range(90), 2: range(110)}
    sets |= {
        set_id: range(set_id * 1000, set_id * 1000 + 10) for set_id in range(3, 292)
    }
    rows = [
        (set_id, element) for set_id, elements in sets.items() for element in elements
    ]
    members_df = frame(spark, rows, "owner INT, element INT")
    hot_keys_df = members_df.filter(HotKeys(members_df, "owner").is_hot).select("owner")
    assert row_multiset(hot_keys_df).keys() == {(0,), (2,)}
    result_df = find_similar_sets(members_df, 10, Fraction(3, 4))
    assert sorted(collect_rows(result_df)) == [
        (0, 1, 90, 9 / 11),
        (0, 2, 110, 1.0),
        (1, 2, 90, 9 / 11),
    ]


@pytest.fixture(scope="module")
def links():
    """Return (node, via) edges of a sparse random bipartite graph plus a star around one via."""
    rng = random.Random(6)
    sparse_edges = {(rng.randrange(80), rng.randrange(60)) for _ in range(95)}
    return sorted(sparse_edges | {(node, 999) for node in range(75, 130)})


def build_adjacency(edges):
    nodes_by_via = defaultdict(set)
    for node, via in edges:
        nodes_by_via[via].add(node)
    adjacency = defaultdict(set)
    for node, via in edges:
        adjacency[node] |= nodes_by_via[via]
    return adjacency


def shortest_distances(source, adjacency):
    distances, queue = {source: 0}, [source]
    for node in queue:
        for neighbour in adjacency[node] - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def test_connected_components_with_a_long_chain(spark, links):
    links = links + [
        (node, node + offset) for node in range(1000, 1400) for offset in (0, 1)
    ]
    nodes_by_component = defaultdict(set)
    edges_df = materialize(frame(spark, links, "node INT, via INT"), "links")
    for node, component in collect_rows(
        graphs.connected_components(edges_df, "node", "via")
    ):
        nodes_by_component[component].add(node)
    adjacency = build_adjacency(links)
    assert set().union(*nodes_by_component.values()) == adjacency.keys()
    for component, nodes in nodes_by_component.items():
        assert nodes == shortest_distances(component, adjacency).keys()


def test_nearest_sources(spark, links):
    adjacency = build_adjacency(links)
    sources = sorted(adjacency)[::9]
    candidates_by_node = defaultdict(list)
    for source in sources:
        for node, hops in shortest_distances(source, adjacency).items():
            candidates_by_node[node].append((hops, source))
    sources_df = frame(spark, zip(sources), "node INT")
    result_df = graphs.find_nearest_sources(
        frame(spark, links, "node INT, via INT"), "node", "via", sources_df
    )
    assert sorted(collect_rows(result_df.select("node", "hops", "source"))) == sorted(
        (node, *min(candidates)) for node, candidates in candidates_by_node.items()
    )


def test_nearest_sources_from_both_ends_of_long_chain(spark):
    chain_edges = [(node, node + offset) for node in range(601) for offset in (0, 1)]
    sources_df = frame(spark, [(0,), (600,)], "node INT")
    result_df = graphs.find_nearest_sources(
        frame(spark, chain_edges, "node INT, via INT"), "node", "via", sources_df
    )
    assert sorted(collect_rows(result_df.select("node", "hops", "source"))) == [
        (node, *min((node, 0), (600 - node, 600))) for node in range(601)
    ]


def test_nearest_sources_traverses_long_chain_into_large_component(spark):
    chain_df = spark.range(3000).selectExpr(
        "id AS node", "explode(array(id, id + 1)) AS via"
    )
    star_df = spark.range(3000, 213_000).selectExpr("id", "3000L")
    cycle_df = spark.range(-9, 0).selectExpr(
        "id", "explode(array(id, -1 - pmod(-id, 9)))"
    )
    sources_df = spark.range(1).toDF("node")
    result_df = graphs.find_nearest_sources(
        chain_df.union(star_df).union(cycle_df), "node", "via", sources_df
    )
    assert row_multiset(result_df.select(col("hops") == least("node", lit(3000)))) == {
        (True,): 213_000
    }


def test_propagate_scores(spark, links):
    seeds = sorted({node for node, _ in links})[::9]
    scores = {node: float(node in seeds) for node, _ in links}
    for _ in range(4):
        via_scores = {
            via: mean(scores[n] for n, v in links if v == via) for _, via in links
        }
        for node in scores.keys() - seeds:
            scores[node] = 0.5 * mean(via_scores[v] for n, v in links if n == node)
    result_df = graphs.propagate_scores(
        frame(spark, links, "node INT, via INT"),
        "node",
        "via",
        frame(spark, zip(seeds), "node INT"),
        damping=0.5,
        passes=4,
    )
    assert dict(collect_rows(result_df)) == pytest.approx(
        {n: s for n, s in scores.items() if s}
    )


def test_dense_core_iteratively_prunes_low_degree_nodes(spark):
    cycle_edges, tail_edges = [], []
    for start, size in [(0, 4), (100, 30)]:
        cycle_edges += [
            (start + n, start + (n + offset) % size, "x")
            for n in range(size)
            for offset in (0, 1)
        ]
        last_node = start + size - 1
        tail_edges += [
            (last_node + n + 1, last_node + n + offset, "x")
            for n in range(5)
            for offset in (0, 1)
        ]
    edges_df = frame(spark, cycle_edges + tail_edges, "a INT, b INT, note STRING")
    core_df = graphs.find_dense_core(edges_df, {"a": 2, "b": 2})
    assert row_multiset(core_df.select(edges_df.columns)) == Counter(cycle_edges)


def test_dense_core_prunes_long_chain_from_large_component(spark):
    chain_df = spark.range(3000).selectExpr(
        "id AS a", "explode(array(id, id + 1)) AS b"
    )
    biclique_df = spark.range(3000, 108_000).selectExpr(
        "id", "explode(array(3000L, 3001L))"
    )
    core_df = graphs.find_dense_core(chain_df.union(biclique_df), {"a": 2, "b": 2})
    assert collect_rows(core_df.agg(count("*"), F.min("a"))) == [(210_000, 3000)]
