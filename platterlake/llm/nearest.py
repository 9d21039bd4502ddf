"""Approximate maximum inner product search with a locality-sensitive hashing (LSH) forest.

Each tree hashes every vector to a key of random-hyperplane bits and sorts the keys, so those with a common prefix are
contiguous. The index is built once and stored as *leaves*, files that each cover a key range, and a query is routed
only to the leaves that contain its prefixes. It first descends each tree to its longest prefix matches. All trees then
ascend together (shortening the prefix) until any row that beats the current k-th best has probably been found.
See Bawa, Condie and Ganesan, "LSH forest: self-tuning indexes for similarity search", 2005, and for the stopping rule
Aumüller et al., "PUFFINN: parameterless and universally fast finding of nearest neighbors", 2019.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from platterlake.errors import InputError
from platterlake.llm import arrays
from platterlake.sources import storage
from platterlake.sources.files import FileSystemClient

# Approximate cap on the leaf count, since the leaf directory is sent to every task. Larger inputs get larger leaves.
MAX_LEAVES = 1 << 19

# Key layout, from high to low bits: vector dimension, tree index, hash. This lets all trees share one sorted array.
_LENGTH_BITS, _TREE_BITS, _HASH_BITS = 16, 7, 40
# Bits short of the target depth at which each ascent stops. The first pass is much cheaper, and it tightens the
# k-th score bound, which reduces the work of the second.
_ASCENT_LEVELS = (2, 0)
_MAX_SCORES_PER_BATCH = 1 << 21
_VISITS_SCHEMA = "leaf int, low bigint, high bigint, query_id bigint, embedding array<double>, bound double"
_RESULTS_SCHEMA = "query_id bigint, vec_id bigint, score double"


@dataclass(frozen=True)
class PrefixForestSearch:
    """Find the top ``k`` rows by inner product for each query.

    Rows and queries need ``vec_id`` and ``embedding`` columns. They are skipped if the ID is null, or the vector is
    null, empty, all zero, or has a null or non-finite component. Only vectors of the same dimension are compared, and
    a query never matches its own ID. Duplicate IDs are returned once, with their best score.

    Each true neighbour is found with probability at least ``recall``. The cost depends on the data: a query with
    close neighbours reads only a few leaves, while random vectors, or rows with norms far below the maximum, require
    scanning a large fraction of them. More ``trees`` reduce that fraction, but each tree stores every vector.
    """

    k: int = 20
    trees: int = 8
    recall: float = 0.93
    leaf_rows: int = 4096
    seed: int = 0

    def search(self, rows: DataFrame, queries: DataFrame) -> DataFrame:
        """Return ``query_id``, 1-based ``rank``, ``vec_id`` and exact ``score``. Ties go to the smaller ``vec_id``."""
        with storage.scratch_folder(rows.sparkSession, "forest") as scratch:
            forest = self._build(rows, f"{scratch}/leaves")
            query_state = storage.materialize(
                _init_query_state(queries), f"{scratch}/queries"
            )
            top_k = self._best(forest.candidates(query_state))
            for depth_offset in _ASCENT_LEVELS:
                top_k = storage.materialize(top_k, f"{scratch}/best-{depth_offset}")
                bounds = top_k.where(F.col("rank") == self.k).select(
                    "query_id", F.col("score").alias("bound")
                )
                depth = (
                    self._depth_for(
                        F.try_divide("bound", F.col("norm") * forest.longest)
                    )
                    + depth_offset
                )
                query_state = query_state.drop("bound").join(bounds, "query_id", "left")
                query_state = query_state.withColumns(
                    {"reached": F.least("reached", "depth"), "depth": depth}
                )
                query_state = storage.materialize(
                    query_state, f"{scratch}/queries-{depth_offset}"
                )
                candidates = forest.candidates(
                    query_state.where(F.col("depth") < F.col("reached"))
                )
                top_k = self._best(candidates.unionByName(top_k.drop("rank")))
            return storage.materialize(top_k)

    def exact(self, rows: DataFrame, queries: DataFrame) -> DataFrame:
        """Run a brute-force search with the same schema as ``search``, to measure its recall on sample queries."""
        with storage.scratch_folder(rows.sparkSession, "forest") as scratch:
            tree = replace(self, trees=1)._build(rows, f"{scratch}/leaves")
            full_scan_queries = _init_query_state(queries).withColumn(
                "depth", F.lit(0.0)
            )
            return storage.materialize(self._best(tree.candidates(full_scan_queries)))

    def _build(self, rows: DataFrame, folder: str) -> "_Forest":
        rows = _filter_valid_vectors(rows)
        row_count, max_norm, max_dim = rows.agg(
            F.count("*"), F.max("norm"), F.max(F.size("embedding"))
        ).first()
        if (max_dim or 0) >= 1 << _LENGTH_BITS or self.trees > 1 << _TREE_BITS:
            raise InputError(
                f"A forest takes {1 << _TREE_BITS} trees and under {1 << _LENGTH_BITS} components"
            )
        precision = (
            np.float32
            if rows.schema["embedding"].dataType.elementType == FloatType()
            else np.float64
        )
        forest = _Forest(self, max_norm or 1.0, precision, folder)

        # Duplicate vectors tie on score, so only the k + 1 with the smallest IDs can ever be returned.
        duplicate_rank = F.dense_rank().over(
            Window.partitionBy("embedding").orderBy("vec_id")
        )
        eligible_rows = (
            rows.select("vec_id", "embedding")
            .distinct()
            .withColumn("copy", duplicate_rank)
            .where(f"copy <= {self.k + 1}")
        )
        entries = eligible_rows.mapInArrow(
            forest.entries, "string bigint, vec_id bigint, vector binary"
        )
        leaf_rows = max(self.leaf_rows, row_count * self.trees // MAX_LEAVES)
        entries.orderBy("string", "vec_id").write.option(
            "maxRecordsPerFile", leaf_rows
        ).parquet(folder)

        leaves = (
            rows.sparkSession.read.schema("string bigint")
            .parquet(folder)
            .groupBy("_metadata.file_name")
        )
        directory = leaves.agg(
            F.min("string").alias("first"), F.max("string").alias("last")
        ).toArrow()
        return replace(
            forest,
            directory=directory.sort_by(
                [("first", "ascending"), ("last", "ascending")]
            ),
        )

    def _depth_for(self, cosine: Column) -> Column:
        """Return the mean prefix length at which a row at ``cosine`` collides in any tree with probability ``recall``."""
        bit_collision_prob = 1 - F.acos(F.least(cosine, F.lit(1 - 1e-9))) / math.pi
        depth = math.log(1 - (1 - self.recall) ** (1 / self.trees)) / F.log(
            bit_collision_prob
        )
        return F.when(
            cosine.between(-0.99, 1.01),
            F.least(depth, F.lit(_HASH_BITS - _ASCENT_LEVELS[0])),
        ).otherwise(0.0)

    def _best(self, candidates: DataFrame) -> DataFrame:
        deduplicated = (
            candidates.repartition("query_id")
            .groupBy("query_id", "vec_id")
            .agg(F.max("score").alias("score"))
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        return deduplicated.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).where(F.col("rank") <= self.k)


def recall(results: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbours present in ``results``, or 1 if ``exact`` is empty."""
    total = exact.count()
    return (
        exact.join(results, ["query_id", "vec_id"], "left_semi").count() / total
        if total
        else 1.0
    )


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    vectors = rows.select(F.col("vec_id").cast("bigint").alias("vec_id"), "embedding")
    # Spark orders NaN above all other numbers, so the infinity check below also rejects NaN.
    max_abs = F.greatest(F.array_max("embedding"), -F.array_min("embedding"))
    has_no_nulls = F.size(F.array_compact("embedding")) == F.size("embedding")
    squared_norm = F.aggregate(
        "embedding", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    valid_vectors = vectors.where(
        F.col("vec_id").isNotNull()
        & has_no_nulls
        & (max_abs > 0)
        & (max_abs < math.inf)
    )
    return valid_vectors.withColumn("norm", F.sqrt(squared_norm))


def _init_query_state(queries: DataFrame) -> DataFrame:
    """Initialise valid queries with a null target ``depth``, an infinite ``reached`` depth and a null score ``bound``."""
    null_double = F.lit(None).cast("double")
    return (
        _filter_valid_vectors(queries)
        .withColumnRenamed("vec_id", "query_id")
        .withColumns(
            {"depth": null_double, "reached": F.lit(math.inf), "bound": null_double}
        )
    )


def _group_by_dimension(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Split each batch by embedding dimension, yielding each group's rows and its embeddings as a matrix."""
    for batch in batches:
        dims = pc.list_value_length(batch["embedding"]).to_numpy()
        for dim in np.unique(dims):
            group = batch.filter(dims == dim)
            yield group, arrays.flatten_lists(group["embedding"])[0].astype(
                np.float64
            ).reshape(-1, dim)


@dataclass(frozen=True)
class _Forest:
    """LSH index stored in ``folder``. ``directory`` lists each leaf's ``file_name`` and ``first`` and ``last`` key."""

    settings: PrefixForestSearch
    longest: float
    precision: type
    folder: str
    directory: pa.Table | None = None

    def entries(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, vectors in _group_by_dimension(batches):
            # An extra coordinate gives every row unit norm, reducing maximum inner product search to cosine search.
            scaled = vectors / self.longest
            keys = self._strings(
                scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))
            )
            serialized = pa.array(
                [vector.tobytes() for vector in vectors.astype(self.precision)]
            )
            for tree_keys in keys.T:
                yield pa.record_batch(
                    {
                        "string": tree_keys,
                        "vec_id": rows["vec_id"],
                        "vector": serialized,
                    }
                )

    def visits(self, queries: DataFrame) -> DataFrame:
        """Return one row per query, ``leaf`` and key range (``low`` to ``high``) that has not been searched yet."""
        return queries.mapInArrow(self._route, _VISITS_SCHEMA)

    def candidates(self, queries: DataFrame) -> DataFrame:
        """Return each leaf visit's top rows that meet the query's ``bound``. Rebalancing splits skewed leaves."""
        by_leaf = (
            self.visits(queries)
            .hint("rebalance", "leaf")
            .sortWithinPartitions("leaf", "low", "high")
        )
        return by_leaf.mapInArrow(self._search_leaves, _RESULTS_SCHEMA)

    def _strings(self, vectors: np.ndarray, last_coordinate: np.ndarray) -> np.ndarray:
        dim = vectors.shape[1]
        num_trees = self.settings.trees
        hyperplanes = np.random.default_rng(self.settings.seed).standard_normal(
            (dim + 1, num_trees * _HASH_BITS)
        )
        bits = (np.column_stack([vectors, last_coordinate]) @ hyperplanes > 0).reshape(
            -1, num_trees, _HASH_BITS
        )
        return (
            bits @ (1 << np.arange(_HASH_BITS))
            | (dim << _TREE_BITS | np.arange(num_trees)) << _HASH_BITS
        )

    def _prefix_ranges(
        self, keys: np.ndarray, depth: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the min and max key sharing each key's prefix.

        The fractional part of ``depth`` is the fraction of trees that use one extra prefix bit.
        """
        num_trees = self.settings.trees
        suffix_bits = _HASH_BITS - np.fmin(
            depth[:, None] + np.arange(num_trees) / num_trees, _HASH_BITS
        ).astype(np.int64)
        return keys >> suffix_bits << suffix_bits, keys | (1 << suffix_bits) - 1

    def _route(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        min_keys, max_keys = (
            self.directory[name].to_numpy() for name in ("first", "last")
        )
        for queries, vectors in _group_by_dimension(batches):
            keys = self._strings(
                vectors / np.abs(vectors).max(axis=1, keepdims=True),
                np.zeros(len(vectors)),
            )
            depth, reached = (
                queries[name].to_numpy(zero_copy_only=False)
                for name in ("depth", "reached")
            )
            (low, high), (searched_low, searched_high) = (
                self._prefix_ranges(keys, d) for d in (depth, reached)
            )
            # Exclude the range already searched, if any, leaving one range on either side of it.
            has_searched = np.isfinite(reached)[:, None]
            low = np.hstack(
                [low, np.where(has_searched, searched_high, high) + 1]
            ).ravel()
            high = np.hstack(
                [np.where(has_searched, searched_low - 1, high), high]
            ).ravel()
            query_idx = np.arange(len(queries)).repeat(2 * self.settings.trees)
            is_descent = np.isnan(depth)[query_idx]
            first_leaf = np.searchsorted(max_keys, low)
            first_leaf[is_descent] = first_leaf[is_descent].clip(max=len(max_keys) - 1)
            leaf_counts = np.where(
                is_descent,
                first_leaf >= 0,
                np.searchsorted(min_keys, high, "right") - first_leaf,
            ) * (low <= high)
            for chunk in arrays.slices_by_size(
                leaf_counts * vectors.shape[1], _MAX_SCORES_PER_BATCH
            ):
                range_idx = np.arange(len(leaf_counts))[chunk].repeat(
                    leaf_counts[chunk]
                )
                yield pa.record_batch(
                    {
                        "leaf": arrays.concat_ranges(
                            first_leaf[chunk], leaf_counts[chunk]
                        ).astype(np.int32),
                        "low": low[range_idx],
                        "high": pa.array(high[range_idx], mask=is_descent[range_idx]),
                        "query_id": queries["query_id"].take(query_idx[range_idx]),
                        "embedding": queries["embedding"]
                        .take(query_idx[range_idx])
                        .cast(pa.list_(pa.float64())),
                        "bound": queries["bound"]
                        .take(query_idx[range_idx])
                        .fill_null(-math.inf),
                    }
                )

    def _search_leaves(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        fs = FileSystemClient()
        leaf_idx = None
        leaf = None
        for visits, vectors in _group_by_dimension(batches):
            for group in _equal_key_slices(visits["leaf"].to_numpy()):
                if leaf_idx != (leaf_idx := visits["leaf"][group.start].as_py()):
                    with fs.open(
                        {
                            "location": f"{self.folder}/{self.directory['file_name'][leaf_idx]}"
                        }
                    ) as file:
                        leaf = _Leaf(
                            pq.ParquetFile(file).read(use_threads=False),
                            self.precision,
                            self.settings.k,
                        )
                yield from leaf.search(visits[group], vectors[group])


def _equal_key_slices(*keys: np.ndarray) -> Iterator[slice]:
    """Return a slice for each run of consecutive rows that are equal in all ``keys``."""
    boundaries = [
        0,
        *(np.flatnonzero(np.any([np.diff(key) for key in keys], axis=0)) + 1).tolist(),
        len(keys[0]),
    ]
    return map(slice, boundaries, boundaries[1:])


class _Leaf:
    """A contiguous range of the sorted hash keys, with their IDs and vectors."""

    def __init__(self, entries: pa.Table, precision: type, k: int):
        self._strings = entries["string"].to_numpy()
        self._ids = entries["vec_id"].to_numpy()
        vectors = entries["vector"].to_pylist()
        self._values = np.frombuffer(b"".join(vectors), precision).astype(np.float64)
        self._bounds = (
            arrays.lengths_to_offsets([len(vector) for vector in vectors])
            // np.dtype(precision).itemsize
        )
        # ``_enough`` rows from one tree always contain ``k`` distinct IDs other than the query's, despite duplicates.
        distinct_count = sum(
            len(np.unique(self._ids[tree]))
            for tree in _equal_key_slices(self._strings >> _HASH_BITS)
        )
        self._enough = k + 1 + len(self._ids) - distinct_count

    def search(
        self, visits: pa.RecordBatch, queries: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        low = visits["low"].to_numpy()
        is_descent = visits["high"].is_null().to_numpy(zero_copy_only=False)
        start, end = self._between(
            low, pc.coalesce(visits["high"], visits["low"]).to_numpy()
        )
        start[is_descent], end[is_descent] = self._longest_matches(low[is_descent])
        query_ids = visits["query_id"].to_numpy()
        bounds = visits["bound"].to_numpy()
        results = []
        for group in _equal_key_slices(start, end):
            rows = slice(start[group.start], end[group.start])
            chunk_size = _MAX_SCORES_PER_BATCH // (rows.stop - rows.start + 1) + 1
            for chunk_start in range(
                group.start, group.stop if rows.stop > rows.start else 0, chunk_size
            ):
                chunk = slice(chunk_start, min(chunk_start + chunk_size, group.stop))
                results.append(
                    self._rank(rows, query_ids[chunk], queries[chunk], bounds[chunk])
                )
        if results:
            yield pa.record_batch(
                [np.concatenate(column) for column in zip(*results)],
                ["query_id", "vec_id", "score"],
            )

    def _between(
        self, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return np.searchsorted(self._strings, low), np.searchsorted(
            self._strings, high, "right"
        )

    def _longest_matches(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row range of each key's longest prefix with at least ``_enough`` rows, or else its whole tree."""
        suffix_bits = np.arange(_HASH_BITS + 1)[:, None]
        start, end = self._between(
            keys >> suffix_bits << suffix_bits, keys | (1 << suffix_bits) - 1
        )
        match_idx = (end - start < self._enough).sum(axis=0).clip(
            max=_HASH_BITS
        ), np.arange(len(keys))
        return start[match_idx], end[match_idx]

    def _rank(
        self,
        rows: slice,
        query_ids: np.ndarray,
        queries: np.ndarray,
        bounds: np.ndarray,
    ) -> list[np.ndarray]:
        ids = self._ids[rows]
        vectors = self._values[
            self._bounds[rows.start] : self._bounds[rows.stop]
        ].reshape(len(ids), -1)
        approx_scores = queries @ vectors.T
        tolerance = 1e-12 * np.abs(queries).sum(axis=1) * np.abs(vectors).max()
        needs_pruning = (approx_scores >= (bounds - tolerance)[:, None]).sum(
            axis=1
        ) > self._enough
        if needs_pruning.any():
            bounds = bounds.copy()
            bounds[needs_pruning] = np.partition(
                approx_scores[needs_pruning], -self._enough, axis=1
            )[:, -self._enough]
        query_idx, row_idx = np.nonzero(
            ~(approx_scores < (bounds - tolerance)[:, None])
            & (query_ids[:, None] != ids)
        )
        # Rescore with a fixed summation order, which a matrix product doesn't guarantee, so equal vectors tie exactly.
        scores = np.empty(len(row_idx))
        for chunk in arrays.slices_by_size(
            np.full(len(row_idx), vectors.shape[1]), _MAX_SCORES_PER_BATCH
        ):
            scores[chunk] = (queries[query_idx[chunk]] * vectors[row_idx[chunk]]).sum(
                axis=1
            )
        order = np.lexsort((ids[row_idx], -scores, query_idx))
        top_idx = order[
            np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < self._enough
        ]
        return [query_ids[query_idx[top_idx]], ids[row_idx[top_idx]], scores[top_idx]]
