"""Tests that the distributed operators match plain Python reference implementations."""

import random
import statistics

import pytest
from pyspark.sql import functions as F

from platterlake.operators import graphs
from platterlake.operators.drives import prefilter_by_drives
from platterlake.operators.medians import aggregate_with_exact_median
from tests.comparison import assert_rows_equal


def test_find_roots_handles_long_chains_stars_and_cycles(spark):
    parents = {node: node - 1 for node in range(1, 300)} | {0: None, 999: None}
    parents |= dict.fromkeys(range(1000, 1400), 150)
    parents |= {
        2000: 2001,
        2001: 2000,
        3000: 3001,
        3001: 3002,
        3002: 3000,
        3003: 3002,
        3004: 3003,
    }

    def find_root_and_depth(node):
        for depth in range(len(parents)):
            if parents[node] is None:
                return node, depth
            node = parents[node]
        return None, None

    roots_df = graphs.find_roots(
        spark.createDataFrame(parents.items(), "node int, parent int")
    )
    assert_rows_equal(
        roots_df,
        [
            (node, parent, *find_root_and_depth(node))
            for node, parent in parents.items()
        ],
    )


@pytest.mark.parametrize("edges_per_task", [0, 40, 10_000])
def test_connected_components_are_independent_of_edges_per_task(spark, edges_per_task):
    rng = random.Random(5)
    edges = [(node, node + 1) for node in range(120)] + [
        (500, node) for node in range(501, 600)
    ]
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(110)
    ] + [(7000, 7000), (7001, None)]

    expected = []
    for a, b in edges:
        if b is not None and a != b:
            to_merge = [
                component for component in expected if a in component or b in component
            ]
            expected = [
                component for component in expected if component not in to_merge
            ] + [{a, b}.union(*to_merge)]

    labels_df = graphs.connected_components(
        spark.createDataFrame(edges, "a int, b int"), edges_per_task
    )
    actual = (
        labels_df.groupBy("component")
        .agg(F.sort_array(F.collect_list("node")))
        .collect()
    )
    assert sorted(nodes for _, nodes in actual) == sorted(map(sorted, expected))


def test_median_is_exact_across_group_sizes(spark):
    rng = random.Random(11)
    sizes = (*range(1, 9), 999, 2000, 150_000, 150_001)
    groups = {size: [rng.randrange(10**12) for _ in range(size)] for size in sizes}
    groups[-1] = [0] * 50_000 + [9] * 50_000
    pairs = [(key, value) for key, values in groups.items() for value in values]
    df = spark.createDataFrame(pairs, "key int, value long")
    expected = [
        (key, float(statistics.median(values))) for key, values in groups.items()
    ]
    assert_rows_equal(
        aggregate_with_exact_median(df, ["key"], "value"), expected, tolerance=0
    )


@pytest.mark.parametrize(("limit", "kept"), [(2, ["a", "b"]), (1, ["a", "b", "c"])])
def test_prefilter_applies_only_within_broadcast_limit(spark, limit, kept):
    raw_df, drives_df = (
        spark.createDataFrame(list(zip(serials)), "serial_number string")
        for serials in ("abc", "ab")
    )
    assert_rows_equal(
        prefilter_by_drives(raw_df, drives_df, limit), [(serial,) for serial in kept]
    )
