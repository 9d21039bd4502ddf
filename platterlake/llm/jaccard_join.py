"""Link documents with similar word-shingle sets using a Chosen Path similarity join.

Each run buckets the sets by a token sampled from each with MinHash, then splits every oversized bucket again on a
new token. Two sets with similarity ``s`` sample the same token with probability ``s``, so they share a bucket after
the last split with probability ``s ** depth``. Runs are repeated until a pair at the threshold is found with the
target recall. Buckets that are still oversized are then split on their rarest shingles, which loses no links (see
``prefix_filter``). Candidate pairs within a bucket are verified exactly, so there are no false positives.
See Christiani, Pagh and Sivertsen, "Scalable and robust set similarity join", 2018.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from platterlake.llm import arrays
from platterlake.llm.frames import (
    semi_join_docs,
    select_id_and_text,
    prefilter_docs,
    get_shuffle_partitions,
    text_key,
    anti_join_docs,
)
from platterlake.llm.prefix_filter import split_oversized_buckets
from platterlake.operators.graphs import connected_components
from platterlake.sources import storage

# With only one split, any two documents that share a line would still be compared.
_FIRST_LEAF_DEPTH = 2
_BLOCK_SHINGLES = 1 << 20
_MATRIX_CELLS = 1 << 22
_CACHED_SHINGLES = 1 << 16

# Roles of a set in a large bucket. A pair need not be compared if both sets are passive, or both are inside the
# bucket's largest component. Blocks are numbered in this role order, so each role pairs with a contiguous block range.
_INSIDE, _ACTIVE, _PASSIVE, _INSIDE_AND_PASSIVE = _ROLES = range(4)
_FIRST_PARTNER_ROLE = [_ACTIVE, _INSIDE, _INSIDE, _ACTIVE]
_LAST_PARTNER_ROLE = [_PASSIVE, _INSIDE_AND_PASSIVE, _ACTIVE, _ACTIVE]


@dataclass(frozen=True)
class ChosenPathJoin:
    """Links documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is ASCII-lowercased and split into words on ASCII whitespace. A shingle is ``shingle_words`` consecutive
    words, or all the words of a shorter text, and is compared by its 64-bit hash. Texts that are null or have no
    words are never linked. ``recall`` is the minimum probability of finding any given link.

    Documents with identical sets are deduplicated before the join, regardless of how many there are. A bucket with
    more than ``bucket_size`` sets is split on sampled tokens up to ``depth`` times, and then on its rarest shingles.
    Near-duplicates, which cannot be split, are compared in tiles: pairs of blocks of about ``block_size`` sets each.
    Tasks return link counts and spanning edges, never all pairs. Each set is held entirely in memory, so a task
    needs about ten times the size of its longest text.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.999
    depth: int = 4
    bucket_size: int = 128
    block_size: int = 1024
    seed: int = 0

    @property
    def runs(self) -> int:
        miss_probability = 1 - self.threshold**self.depth
        return (
            math.ceil(math.log(1 - self.recall) / math.log(miss_probability))
            if miss_probability
            else 1
        )

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``text_key``, ``class_id`` and ``n_links`` for each row of ``docs``.

        A class is a connected component of linked documents, identified by its minimum ``doc_id``. ``n_links`` is
        the number of other rows a row is linked to, including exact copies and duplicate rows.
        """
        return self._classes(docs, self._all_links)

    def keep_one(self, docs: DataFrame) -> DataFrame:
        """Deduplicate ``docs``, keeping one row with the minimum ``doc_id`` per class and all its columns.

        The classes are the same as in ``classes``, but links are not counted, so sets that are already connected
        are not compared and the cost of a near-duplicate group is linear in its size. All rows without words are
        kept, as are distinct texts that share the minimum id.
        """
        classes = self._classes(docs, self._spanning_links)
        is_canonical = F.col("doc_id").eqNullSafe(F.col("class_id"))
        canonical_docs = anti_join_docs(docs, classes.where(~is_canonical))
        duplicate_keys = (
            classes.where(is_canonical & (F.col("n_links") > 0))
            .groupBy("doc_id", "text_key")
            .count()
            .where("count > 1")
        )
        if (duplicate_keys := storage.materialize(duplicate_keys)).isEmpty():
            return canonical_docs
        duplicate_rows = semi_join_docs(docs, duplicate_keys).select(
            F.struct("*").alias("doc"), "doc_id", text_key().alias("text_key")
        )
        return anti_join_docs(canonical_docs, duplicate_keys).union(
            duplicate_rows.dropDuplicates(["doc_id", "text_key"]).select("doc.*")
        )

    def _classes(
        self,
        docs: DataFrame,
        find_links: Callable[[DataFrame, DataFrame, str], DataFrame],
    ) -> DataFrame:
        texts = select_id_and_text(docs, text_key().alias("text_key"))
        with storage.scratch_folder(docs.sparkSession, "chosen-path") as scratch_dir:
            schema = "doc_id bigint, text_key bigint, set_id binary, size int, paths array<bigint>"
            sketches = storage.materialize(
                texts.mapInArrow(self._sketch, schema), f"{scratch_dir}/sketched"
            )
            sets = storage.materialize(
                _deduplicate_sets(sketches), f"{scratch_dir}/sets"
            )
            members = storage.materialize(
                _bucket_memberships(self._leaves(sets, texts, scratch_dir), sets),
                f"{scratch_dir}/members",
            )
            links = find_links(members, texts, scratch_dir)
            linked_sets = storage.materialize(
                _linked_sets(sets, links, scratch_dir), f"{scratch_dir}/linked"
            )
            return storage.materialize(
                sketches.join(linked_sets, "set_id", "left").select(
                    "doc_id",
                    "text_key",
                    F.coalesce("class_id", "doc_id").alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links"),
                )
            )

    def _shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text as a flat array with offsets."""
        words = arrays.split_words(pc.ascii_lower(texts))
        word_hashes = words.distinct_hashes()[words.codes]
        window_hashes = arrays.window_hashes(word_hashes, self.shingle_words)
        sets = []
        for start, end in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
            if end - start >= self.shingle_words:
                shingles = np.sort(window_hashes[start : end - self.shingle_words + 1])
                sets.append(shingles[np.append(True, shingles[1:] != shingles[:-1])])
            else:
                sets.append(
                    arrays.window_hashes(word_hashes[start:end], max(end - start, 1))
                )
        return np.concatenate(sets), arrays.lengths_to_offsets(
            [len(shingles) for shingles in sets]
        )

    def _sketch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the id and size of each document's shingle set, and its bucket path in every run."""
        for docs in arrays.split_batches(batches):
            shingles, offsets = self._shingle_sets(docs["text"])
            sizes = np.diff(offsets)
            paths = self._paths(shingles, np.unique(offsets))
            set_ids = [
                xxhash.xxh3_128_digest(part) if len(part) else None
                for part in np.split(shingles, offsets[1:-1])
            ]
            yield pa.record_batch(
                {
                    "doc_id": docs["doc_id"],
                    "text_key": docs["text_key"],
                    "set_id": pa.array(set_ids, pa.binary()),
                    "size": sizes.astype(np.int32),
                    "paths": arrays.to_list_array(
                        paths.ravel(),
                        arrays.lengths_to_offsets((sizes > 0) * paths.shape[1]),
                    ),
                }
            )

    def _paths(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the bucket for each set, run and depth: a hash of the tokens sampled from the set up to that depth."""
        multipliers = (
            np.random.default_rng(self.seed).integers(
                1 << 32, size=self.runs * self.depth, dtype=np.uint32
            )
            | 1
        )
        values = shingles.astype(np.uint32)
        minhashes = np.empty((len(multipliers), len(offsets) - 1), np.uint64)
        for rows in arrays.slices_by_size(np.diff(offsets), _CACHED_SHINGLES):
            chunk = values[offsets[rows.start] : offsets[rows.stop]]
            starts = offsets[rows] - offsets[rows.start]
            for i, multiplier in enumerate(multipliers):
                minhashes[i, rows] = np.minimum.reduceat(chunk * multiplier, starts)
        salted_hashes = arrays.mix64(
            minhashes | np.arange(len(multipliers), dtype=np.uint64)[:, None] << 32
        )
        buckets = salted_hashes.T.reshape(-1, self.runs, self.depth).cumsum(axis=2)[
            :, :, self._first_leaf_depth - 1 :
        ]
        return buckets.reshape(len(buckets), self.runs * buckets.shape[2]).view(
            np.int64
        )

    @property
    def _first_leaf_depth(self) -> int:
        return min(_FIRST_LEAF_DEPTH, self.depth)

    def _leaves(self, sets: DataFrame, texts: DataFrame, scratch_dir: str) -> DataFrame:
        """Return ``set_id``, ``bucket`` and ``is_passive`` for each set's leaf buckets, excluding singleton buckets."""
        num_steps = self.depth - self._first_leaf_depth + 1
        path = F.slice("paths", F.col("run") * num_steps + 1, num_steps)
        pending = sets.select(
            "set_id",
            "paths",
            F.explode(F.sequence(F.lit(0), F.lit(self.runs - 1))).alias("run"),
        )
        pending = pending.select("set_id", path.alias("path"))
        leaves = []
        is_oversized = F.col("sets") > self.bucket_size
        for step in range(num_steps):
            assignments = pending.select(
                "set_id", "path", F.col("path")[step].alias("leaf")
            )
            # Derive the bucket id from its members, so a bucket that forms in several runs is compared only once.
            buckets = assignments.groupBy("leaf").agg(
                F.count("*").alias("sets"),
                F.bit_xor(F.xxhash64("set_id")).alias("bucket"),
            )
            buckets = storage.materialize(
                buckets.where(F.col("sets") > 1), f"{scratch_dir}/shared-{step}"
            )
            assignments = storage.materialize(
                assignments.join(buckets, "leaf"), f"{scratch_dir}/placed-{step}"
            )
            leaves.append(
                assignments.where(~is_oversized).select(
                    "set_id", "bucket", F.lit(False).alias("is_passive")
                )
            )
            if buckets.where(is_oversized).isEmpty():
                return reduce(DataFrame.union, leaves)
            pending = assignments.where(is_oversized)

        pending_sets = sets.select("set_id", "doc_id", "text_key").join(
            pending, "set_id", "left_semi"
        )
        shingled = self._shingled(
            storage.materialize(pending_sets, f"{scratch_dir}/crowded"), texts
        )
        shingled = storage.materialize(shingled, f"{scratch_dir}/crowded-shingles")
        prefix_leaves = split_oversized_buckets(
            pending.select("set_id", "bucket").distinct(),
            shingled,
            self.threshold,
            scratch_dir,
        )
        return reduce(DataFrame.union, [*leaves, prefix_leaves])

    def _all_links(
        self, members: DataFrame, texts: DataFrame, scratch_dir: str
    ) -> DataFrame:
        """Find each link exactly once by comparing every pair of blocks in a bucket that could contain one."""
        role = F.when(_is_passive(), _PASSIVE).otherwise(_ACTIVE)
        large_buckets = storage.materialize(
            self._large_buckets(_explode_buckets(members), role), f"{scratch_dir}/large"
        )

        def assign_tiles(sets: DataFrame) -> DataFrame:
            sets = sets.join(large_buckets, "bucket", "left")
            is_small = F.col("starts").isNull()
            single_block_starts = F.lit(
                [int(i > _ACTIVE) for i in range(len(_ROLES) + 1)]
            )
            return _pair_blocks_by_role(
                sets,
                F.when(is_small, _ACTIVE).otherwise(role),
                F.coalesce("starts", single_block_starts),
            )

        return storage.materialize(
            self._compare_tiles(members, texts, assign_tiles), f"{scratch_dir}/found"
        )

    def _spanning_links(
        self, members: DataFrame, texts: DataFrame, scratch_dir: str
    ) -> DataFrame:
        """Find enough links to produce the same connected components as ``_all_links``.

        The first pass compares each block only with itself and the next block, which connects most near-duplicates
        of a text. The second pass compares the sets outside a bucket's largest component with all sets in the
        bucket. Two sets within that component need no direct link.
        """
        large_buckets = storage.materialize(
            self._large_buckets(_explode_buckets(members), F.lit(_ACTIVE)),
            f"{scratch_dir}/large",
        )
        num_blocks = F.coalesce(F.array_max("starts"), F.lit(1))

        def assign_adjacent_tiles(sets: DataFrame) -> DataFrame:
            sets = sets.join(large_buckets, "bucket", "left")
            block = _block_id(num_blocks)
            return _meeting(
                sets,
                block,
                F.greatest(block - 1, F.lit(0)),
                F.least(block + 1, num_blocks - 1),
            )

        links = storage.materialize(
            self._compare_tiles(members, texts, assign_adjacent_tiles),
            f"{scratch_dir}/found",
        )
        pending_buckets = large_buckets.where(num_blocks > 2)
        if pending_buckets.isEmpty():
            return links
        assignments = (
            _explode_buckets(members)
            .join(pending_buckets, "bucket", "left_semi")
            .join(_find_components(links), "set_id", "left")
        )
        assignments = assignments.withColumn(
            "component", F.coalesce("component", "set_id")
        ).drop("buckets")
        assignments = storage.materialize(assignments, f"{scratch_dir}/unfinished")
        disconnected_buckets = storage.materialize(
            _multi_component_buckets(assignments), f"{scratch_dir}/divided"
        )
        if disconnected_buckets.isEmpty():
            return links

        inside_role = F.when(_is_passive(), _INSIDE_AND_PASSIVE).otherwise(_INSIDE)
        role = (
            F.when(F.col("component") == F.col("largest"), inside_role)
            .when(_is_passive(), _PASSIVE)
            .otherwise(_ACTIVE)
        )
        block_layout = disconnected_buckets.join(
            self._large_buckets(assignments.join(disconnected_buckets, "bucket"), role),
            "bucket",
        )
        block_layout = storage.materialize(block_layout, f"{scratch_dir}/blocked")

        def assign_remaining_tiles(sets: DataFrame) -> DataFrame:
            return _pair_blocks_by_role(
                sets.join(block_layout, "bucket"), role, F.col("starts")
            )

        remaining_members = assignments.join(
            disconnected_buckets, "bucket", "left_semi"
        ).groupBy(assignments.drop("bucket").columns)
        remaining_members = storage.materialize(
            remaining_members.agg(F.collect_list("bucket").alias("buckets")),
            f"{scratch_dir}/again",
        )
        remaining_links = self._compare_tiles(
            remaining_members, texts, assign_remaining_tiles
        )
        return links.union(storage.materialize(remaining_links, f"{scratch_dir}/rest"))

    def _large_buckets(self, assignments: DataFrame, role: Column) -> DataFrame:
        """Return each multi-block ``bucket`` with ``starts``: the first block of each role, then the total block count."""

        def count_blocks(condition: Column) -> Column:
            num_sets = F.count_if(condition)
            num_shingles = F.sum(F.when(condition, F.col("size")))
            return F.ceil(
                F.greatest(num_sets / self.block_size, num_shingles / _BLOCK_SHINGLES)
            ).cast("int")

        starts = F.array(
            *accumulate(
                (count_blocks(role == role_id) for role_id in _ROLES), initial=F.lit(0)
            )
        )
        buckets = assignments.groupBy("bucket").agg(
            starts.alias("starts"), count_blocks(F.lit(True)).alias("blocks")
        )
        return buckets.where(F.col("blocks") > 1).drop("blocks")

    def _compare_tiles(
        self,
        members: DataFrame,
        texts: DataFrame,
        assign_tiles: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Return ``set_id``, ``links`` and ``root`` for each set and each assigned tile in which it has links."""
        tile_key = ["bucket", "low", "high"]
        tiles = assign_tiles(
            _explode_buckets(self._shingled(members.drop("size"), texts))
        )
        tiles = tiles.select(
            *tile_key, "block", "set_id", "copies", "buckets", "passive_in", "shingles"
        )

        def compare(tile: pa.Table) -> pa.Table:
            return _compare_tile(tile, self.threshold)

        partitioned = tiles.repartition(
            get_shuffle_partitions(members.sparkSession), *tile_key
        )
        return partitioned.groupBy(*tile_key).applyInArrow(
            compare, "set_id binary, root binary, links bigint"
        )

    def _shingled(self, sets: DataFrame, texts: DataFrame) -> DataFrame:
        """Return one row per set, with ``shingles`` replacing ``doc_id`` and ``text_key``. ``sets`` should be materialized."""
        passthrough_schema = sets.drop("doc_id", "text_key").schema
        texts = prefilter_docs(texts, sets)
        # A struct join key makes the join null-safe. Duplicate rows are dropped in the same shuffle as the join.
        join_key = F.struct("doc_id", "text_key").alias("row")
        distinct_texts = texts.select(join_key, "text").dropDuplicates(["row"])
        joined = distinct_texts.join(
            sets.select(join_key, *passthrough_schema.names), "row"
        ).select(*passthrough_schema.names, "text")
        return joined.mapInArrow(
            self._with_shingles,
            StructType([*passthrough_schema]).add("shingles", ArrayType(LongType())),
        )

    def _with_shingles(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches):
            shingles, offsets = self._shingle_sets(batch["text"])
            yield batch.drop_columns("text").append_column(
                "shingles", arrays.to_list_array(shingles.view(np.int64), offsets)
            )


def _deduplicate_sets(sketches: DataFrame) -> DataFrame:
    """Return one row per distinct set, with its number of ``copies`` and the key of its lowest-id document."""
    first_doc = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias(
        "first"
    )
    sets = (
        sketches.dropna(subset="set_id")
        .groupBy("set_id", "size", "paths")
        .agg(F.count("*").alias("copies"), first_doc)
    )
    return sets.select(
        "set_id", "copies", "first.doc_id", "first.text_key", "size", "paths"
    )


def _bucket_memberships(leaves: DataFrame, sets: DataFrame) -> DataFrame:
    """Return one row per bucketed set, listing all its ``buckets`` and those where it is passive (``passive_in``)."""
    buckets = leaves.groupBy("set_id").agg(
        F.collect_set("bucket").alias("buckets"),
        F.collect_set(F.when(F.col("is_passive"), F.col("bucket"))).alias("passive_in"),
    )
    return sets.select("set_id", "copies", "size", "doc_id", "text_key").join(
        buckets, "set_id"
    )


def _explode_buckets(members: DataFrame) -> DataFrame:
    return members.withColumn("bucket", F.explode("buckets"))


def _is_passive() -> Column:
    return F.array_contains("passive_in", F.col("bucket"))


def _multi_component_buckets(assignments: DataFrame) -> DataFrame:
    """Return each ``bucket`` that contains more than one component, with the id of the ``largest``."""
    component_sizes = assignments.groupBy("bucket", "component").count()
    largest = F.max(F.struct("count", "component"))["component"].alias("largest")
    return (
        component_sizes.groupBy("bucket")
        .agg(largest, F.count("*").alias("parts"))
        .where("parts > 1")
        .drop("parts")
    )


def _block_id(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("set_id"), num_blocks).cast("int")


def _pair_blocks_by_role(sets: DataFrame, role: Column, starts: Column) -> DataFrame:
    """Assign each set to a block of its role, then pair it with the blocks of its partner roles using ``_meeting``."""
    block = starts[role] + _block_id(starts[role + 1] - starts[role])
    first = starts[F.lit(_FIRST_PARTNER_ROLE)[role]]
    end = starts[F.lit(_LAST_PARTNER_ROLE)[role] + 1]
    return _meeting(sets.where(first < end), block, first, end - 1)


def _meeting(sets: DataFrame, block: Column, first: Column, last: Column) -> DataFrame:
    """Replicate each set to every tile (``low``, ``high``) that pairs its ``block`` with one from ``first`` to ``last``."""
    block_pairs = sets.withColumn("block", block).withColumn(
        "other", F.explode(F.sequence(first, last))
    )
    return block_pairs.withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
    )


def _find_components(links: DataFrame) -> DataFrame:
    edges = links.select(F.col("set_id").alias("a"), F.col("root").alias("b"))
    return connected_components(edges).toDF("set_id", "component")


def _linked_sets(sets: DataFrame, links: DataFrame, scratch_dir: str) -> DataFrame:
    """Return ``class_id`` and ``n_links`` for each set that has a duplicate or a link."""
    link_counts = links.groupBy("set_id").agg(F.sum("links").alias("links"))
    labelled = (
        sets.select("set_id", "copies", "doc_id")
        .join(link_counts.join(_find_components(links), "set_id"), "set_id", "left")
        .select(
            "set_id",
            "doc_id",
            F.coalesce("component", "set_id").alias("component"),
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        )
    )
    labelled = storage.materialize(
        labelled.where(F.col("n_links") > 0), f"{scratch_dir}/labelled"
    )
    class_ids = labelled.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    class_ids = storage.materialize(class_ids, f"{scratch_dir}/least")
    return labelled.join(class_ids, "component").select("set_id", "class_id", "n_links")


def _compare_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Compare every set in a tile's low block with every set in its high block."""
    tile = tile.sort_by("set_id")
    bucket = tile["bucket"][0].as_py()
    block = tile["block"].to_numpy()
    left, right = (
        np.flatnonzero(block == tile[side][0].as_py()) for side in ("low", "high")
    )

    shingles, offsets = arrays.flatten_lists(tile["shingles"])
    sizes = np.diff(offsets)
    overlap = _intersection_sizes(
        shingles, arrays.parent_indices(offsets), left, right, len(tile)
    )
    is_linked = (
        overlap / (sizes[left, None] + sizes[right] - overlap) >= threshold
    ) & (left[:, None] != right)
    if is_linked.any():
        # A pair can share several buckets. Count its link only in the lowest bucket where the sets are not both passive.
        def count_shared_buckets(col_name: str, predicate: np.ufunc) -> np.ndarray:
            buckets, offsets = arrays.flatten_lists(tile[col_name])
            mask = predicate(buckets, bucket)
            return _intersection_sizes(
                buckets[mask],
                arrays.parent_indices(offsets)[mask],
                left,
                right,
                len(tile),
            )

        is_linked &= (
            count_shared_buckets("buckets", np.less)
            == count_shared_buckets("passive_in", np.less)
        ) & (count_shared_buckets("passive_in", np.equal) == 0)

    adjacency = np.zeros((len(tile), len(tile)), bool)
    adjacency[np.ix_(left, right)] = is_linked
    adjacency |= adjacency.T
    rows = np.flatnonzero(adjacency.any(axis=1))
    link_counts = np.einsum("ij,j->i", adjacency, tile["copies"].to_numpy())
    set_ids = tile["set_id"]
    return pa.table(
        {
            "set_id": set_ids.take(rows),
            "root": set_ids.take(_component_roots(adjacency, rows)[rows]),
            "links": link_counts[rows],
        }
    )


def _intersection_sizes(
    values: np.ndarray,
    set_indices: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    sets: int,
) -> np.ndarray:
    """Compute the intersection size of each left set with every other right set by multiplying incidence matrices."""
    order = np.argsort(values)
    is_repeat = np.diff(values[order]) == 0
    equals_prev = np.append(False, is_repeat)[: len(order)]
    equals_next = np.append(is_repeat, False)[: len(order)]
    is_shared = equals_next | equals_prev
    col_indices = np.cumsum(~equals_prev[is_shared]) - 1
    set_indices = set_indices[order][is_shared]
    overlap = np.zeros((len(left), len(right)))
    chunk_width = max(_MATRIX_CELLS // sets, 1)
    for first_col in range(
        0, int(col_indices[-1]) + 1 if len(col_indices) else 0, chunk_width
    ):
        start, end = np.searchsorted(col_indices, [first_col, first_col + chunk_width])
        incidence = np.zeros((sets, col_indices[end - 1] - first_col + 1), np.float32)
        incidence[set_indices[start:end], col_indices[start:end] - first_col] = 1
        overlap += incidence[left] @ incidence[right].T
    return overlap


def _component_roots(neighbours: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Label each of ``rows`` with the first row of its connected component, using breadth-first search."""
    roots = np.full(len(neighbours), -1)
    for root in rows:
        frontier = [root] if roots[root] < 0 else []
        while len(frontier):
            roots[frontier] = root
            frontier = np.flatnonzero(neighbours[frontier].any(axis=0) & (roots < 0))
    return roots
