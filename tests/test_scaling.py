import itertools
import math
import random
from collections import defaultdict
from fractions import Fraction
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from slowfleet.scaling import groups
from slowfleet.scaling.graphs import connected_components, compute_shortest_path_lengths
from slowfleet.scaling.joins import lookup_join
from slowfleet.scaling.running import (
    last_before,
    min_before,
    with_row_number,
    with_running_aggregates,
    sum_before,
)
from slowfleet.scaling.similarity import find_similar_sets
from slowfleet.scaling.staging import get_checkpoint_dir
from slowfleet.session import session_settings
from tests.support import create_df, collect_sorted_rows

DISABLE_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}


def create_skewed_df(spark, num_rows=30_000):
    """Create a DataFrame in which a third of the rows have key 0."""
    return spark.range(num_rows, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id", "md5(string(id)) AS text"
    )


def test_running_aggregates_match_sequential_reference(spark, any_group_size):
    rng = random.Random(4)
    keys = ["hot"] * 20 + [None, "a", *map(str, range(30))]
    rows = [
        (
            position,
            rng.choice(keys),
            rng.choice([None, None, None, rng.randrange(-50, 50)]),
        )
        for position in range(200)
    ]
    value_col = F.col("value")
    result_df = with_running_aggregates(
        create_df(spark, "place int, key string, value int", rows),
        ["key"],
        [F.desc("place")],
        {
            "total": sum_before(value_col),
            "least": min_before(value_col),
            "latest": last_before(value_col),
        },
        {"previous_total": last_before(F.col("total"))},
    )
    expected = []
    values_by_key = defaultdict(list)
    previous_totals = {}
    for position, key, value in reversed(rows):
        preceding = values_by_key[key]
        expected.append(
            (
                position,
                sum(preceding),
                min(preceding, default=None),
                preceding[-1] if preceding else None,
                previous_totals.get(key),
            )
        )
        previous_totals[key] = sum(preceding)
        preceding += [] if value is None else [value]
    assert (
        collect_sorted_rows(
            result_df, "place", "total", "least", "latest", "previous_total"
        )
        == expected[::-1]
    )


def test_row_numbering_splits_hot_key_across_partitions(spark):
    settings = {
        groups.MAX_GROUP_ROWS_CONF: 1000,
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, settings):
        numbered_df = with_row_number(
            create_skewed_df(spark), ["key"], ["id"], "number"
        ).withColumn("task", F.spark_partition_id())
        rows = numbered_df.filter("key = 0").collect()
    assert all(row.number == row.id // 3 + 1 for row in rows) and len(rows) == 10_000
    assert len({row.task for row in rows}) > 10


def test_lookup_join_allows_skew_join_optimization_against_aggregate(spark):
    skew_join_conf = {
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with session_settings(spark, DISABLE_AUTO_BROADCAST_CONF | skew_join_conf):
        skewed_df = create_skewed_df(spark)
        result_df = (
            lookup_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
            .groupBy("key", "text")
            .agg(F.max("count"))
        )
        assert len(result_df.collect()) == 30_000
        assert "skew=true" in result_df._jdf.queryExecution().executedPlan().toString()


def test_broadcasts_only_tables_within_size_limit(spark, monkeypatch, capsys):
    monkeypatch.setattr(groups, "MAX_BROADCAST_BYTES", 1000)
    with session_settings(spark, DISABLE_AUTO_BROADCAST_CONF):
        for num_rows, expect_broadcast in ((10, True), (1000, False)):
            lookup_join(
                create_skewed_df(spark),
                groups.broadcast_if_small(spark.range(num_rows)),
                ["id"],
            ).explain()
            assert ("BroadcastHashJoin" in capsys.readouterr().out) is expect_broadcast


def compute_depths(start, adjacency):
    depths, frontier = {start: 0}, [start]
    for node in frontier:
        for neighbour in adjacency[node] - depths.keys():
            depths[neighbour] = depths[node] + 1
            frontier.append(neighbour)
    return depths


def test_shortest_path_lengths_match_breadth_first_search(spark):
    rng = random.Random(6)
    graphs = {
        "chain": [(node, node + 1) for node in range(40)],
        "tangle": [(rng.randrange(30), rng.randrange(30)) for _ in range(45)] * 2,
        "loop": [(1, 1)],
    }
    expected = []
    for scope, edges in graphs.items():
        adjacency = defaultdict(set)
        for source, target in edges:
            adjacency[source].add(target)
        for source in list(adjacency):
            expected += [
                (scope, source, target, depth)
                for target, depth in compute_depths(source, adjacency).items()
                if depth
            ]
    rows = [(scope, *edge) for scope, edges in graphs.items() for edge in edges]
    assert collect_sorted_rows(
        compute_shortest_path_lengths(
            create_df(spark, "scope string, source int, target int", rows), ["scope"]
        )
    ) == sorted(expected)


@pytest.mark.parametrize("edges_per_slice", [40, 100_000])
def test_connected_components_match_breadth_first_search(spark, edges_per_slice):
    rng = random.Random(7)
    chain = [f"c{node}" for node in rng.sample(range(300), 300)]
    edges = [
        *itertools.pairwise(chain),
        *(("hub", f"s{leaf}") for leaf in range(200)),
        ("alone", "alone"),
    ]
    edges += [(f"r{rng.randrange(200)}", f"r{rng.randrange(200)}") for _ in range(110)]
    adjacency = defaultdict(set)
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    with session_settings(spark, {groups.MAX_GROUP_ROWS_CONF: edges_per_slice}):
        components_df = connected_components(
            create_df(spark, "a string, b string", edges)
        )
        actual = collect_sorted_rows(
            components_df.groupBy("component").agg(
                F.sort_array(F.collect_list("node")).alias("nodes")
            ),
            "nodes",
        )
    assert actual == sorted(
        {(tuple(sorted(compute_depths(node, adjacency))),) for node in adjacency}
    )


@pytest.mark.parametrize("threshold", [Fraction(3, 4), Fraction(1, 2)])
def test_similar_sets_match_all_pairs_jaccard_similarity(
    spark, any_group_size, threshold
):
    rng = random.Random(8)
    sets = {}
    for i in range(500):
        common_features = {
            f"f{int(rng.expovariate(0.2))}" for _ in range(rng.randrange(14))
        }
        sets[f"s{i}"] = common_features | {f"own{i}"} if i % 3 else common_features
    expected = {
        frozenset((a, b)): len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        for a, b in itertools.combinations(sets, 2)
        if sets[a] and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    }
    features_df = create_df(
        spark,
        "id string, features array<string>",
        [(set_id, sorted(features)) for set_id, features in sets.items()],
    )
    members_df, links_df = find_similar_sets(features_df, threshold)
    ids_by_class = dict(
        members_df.groupBy("class_id").agg(F.collect_list("id")).collect()
    )
    actual = {
        frozenset((a, b)): similarity
        for class_a, class_b, similarity in links_df.collect()
        for a in ids_by_class[class_a]
        for b in ids_by_class[class_b]
        if a != b
    }
    assert actual == expected and len(expected) > 20


def test_same_statement_across_sharded_tables_forms_one_equivalence_class(spark):
    sharded_df = spark.range(20_000).selectExpr(
        "string(id) AS id",
        "concat(split('a b c d e f g', ' '), array(string(id))) AS features",
    )
    members_df, links_df = find_similar_sets(sharded_df, Fraction(3, 4))
    assert (members_df.count(), links_df.count()) == (20_000, 1)


def test_checkpoint_dir_is_required_on_cluster():
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_spark)
