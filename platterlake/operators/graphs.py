"""Find the roots of parent chains and connected components, each in a logarithmic number of iterations.

Every iteration is written to shared storage. This keeps query plans short and limits recomputation after an
executor failure to one iteration. The joins run on materialized tables, so Spark knows their sizes and can
split partitions that are skewed by a high-degree node.
"""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platterlake.sources import storage

# Maximum number of edges to process with union-find in a single task.
EDGES_PER_TASK = 200_000


def find_roots(parents: DataFrame) -> DataFrame:
    """Find the root of each ``node`` by following ``parent`` links.

    ``parents`` has one row per node, parents included. The result adds ``root`` and ``depth``, both null for
    a node that is in a cycle or leads into one. Pointer jumping doubles the distance covered in each iteration.
    """
    spark = parents.sparkSession
    initial_paths = parents.select(
        "node",
        "parent",
        F.coalesce("parent", "node").alias("ancestor"),
        F.col("parent").isNotNull().cast("int").alias("depth"),
        F.col("parent").isNull().alias("rooted"),
    )
    with storage.scratch_folder(spark, "roots") as scratch_dir:
        paths = storage.materialize(initial_paths, f"{scratch_dir}/pass-0")
        unresolved_count, iteration = paths.where(~F.col("rooted")).count(), 0
        while unresolved_count:
            iteration += 1
            # Each iteration reads only the previous one, so alternating between two directories is enough.
            paths = storage.materialize(
                _jump_pointers(paths), f"{scratch_dir}/pass-{iteration % 2}"
            )
            previous_count, unresolved_count = (
                unresolved_count,
                paths.where(~F.col("rooted")).count(),
            )
            # Each iteration resolves at least the shortest acyclic path, so no progress means only cycles remain.
            if unresolved_count == previous_count:
                break
        root, depth = (
            F.when(F.col("rooted"), F.col(name)) for name in ("ancestor", "depth")
        )
        return storage.materialize(
            paths.select("node", "parent", root.alias("root"), depth.alias("depth"))
        )


def _jump_pointers(paths: DataFrame) -> DataFrame:
    """Extend each unresolved path by the path of its current ancestor."""
    ancestor_paths = paths.select(
        F.col("node").alias("ancestor"),
        F.col("ancestor").alias("next_ancestor"),
        F.col("depth").alias("next_depth"),
        F.col("rooted").alias("next_rooted"),
    )
    extended = (
        paths.where(~F.col("rooted"))
        .join(ancestor_paths, "ancestor")
        .select(
            "node",
            "parent",
            F.col("next_ancestor").alias("ancestor"),
            # Only a path around a cycle can overflow, and its depth is never reported.
            F.try_add("depth", "next_depth").alias("depth"),
            F.col("next_rooted").alias("rooted"),
        )
    )
    return paths.where("rooted").unionByName(extended)


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each node with its connected ``component``, given undirected edges between ``a`` and ``b``.

    Nodes that only have self-loops are excluded. Each iteration contracts every node into the neighbour with
    the smallest hash, which shrinks the graph by a constant fraction regardless of topology (Bögeholz, Brand and
    Todor, "In-database connected component analysis", 2020). Once the remaining edges fit in a single task,
    they are resolved with union-find.
    """
    spark = edges.sparkSession
    with storage.scratch_folder(spark, "components") as scratch_dir:
        edges = storage.materialize(_normalize_edges(edges), f"{scratch_dir}/edges-0")
        node_mappings = []
        while edges.count() > edges_per_task:
            iteration = len(node_mappings) + 1
            node_mapping = storage.materialize(
                _find_min_neighbours(edges, seed=iteration),
                f"{scratch_dir}/merges-{iteration}",
            )
            edges = storage.materialize(
                _contract_edges(edges, node_mapping), f"{scratch_dir}/edges-{iteration}"
            )
            node_mappings.append(node_mapping)

        node_type = edges.schema["a"].dataType.simpleString()
        labels = edges.coalesce(1).mapInPandas(
            _union_find, f"node {node_type}, component {node_type}"
        )
        for node_mapping in reversed(node_mappings):
            target_labels = labels.select(F.col("node").alias("into"), "component")
            labels = node_mapping.join(target_labels, "into", "left").select(
                "node", F.coalesce("component", "into").alias("component")
            )
        return storage.materialize(labels)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return ordered.where(F.col("a") != F.col("b")).distinct()


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    ranked_a, ranked_b = (
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("rank"), F.col(endpoint).alias("id")
        )
        for endpoint in "ab"
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(ranked_a, ranked_b).alias("least"),
    )
    return candidates.groupBy("node").agg(F.min("least")["id"].alias("into"))


def _contract_edges(edges: DataFrame, node_mapping: DataFrame) -> DataFrame:
    for endpoint in "ab":
        endpoint_mapping = node_mapping.select(F.col("node").alias(endpoint), "into")
        edges = (
            edges.join(endpoint_mapping, endpoint)
            .drop(endpoint)
            .withColumnRenamed("into", endpoint)
        )
    return _normalize_edges(edges)


def _union_find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    parent = {}

    def find(node):
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for batch in batches:
        for a, b in zip(batch["a"], batch["b"]):
            min_root, max_root = sorted((find(a), find(b)))
            parent[max_root] = min_root
    if parent:
        yield pd.DataFrame(
            {"node": list(parent), "component": [find(node) for node in list(parent)]}
        )
