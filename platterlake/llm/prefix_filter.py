"""Prefix filtering for oversized buckets that token sampling cannot split because their sets share most shingles.

Pages built from one template keep sampling the same tokens even when they are below the similarity threshold. To
separate them, shingles are ordered globally, rarest first. For any matching pair, the first common shingle lies within
a short *prefix* of the larger set and an even shorter prefix of the smaller (Xiao, Wang, Lin and Yu, "Efficient
similarity joins for near duplicate detection", 2008). Template shingles sort last, so they produce no buckets.

A set is *passive* in a bucket if it can only be the larger set of a pair there. Two passive sets need not be compared.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platterlake.sources import storage

# Approximate cost of replicating a set to one more bucket, measured in pairwise comparisons.
_REPLICATION_COST = 128


def split_oversized_buckets(
    oversized: DataFrame, sets: DataFrame, threshold: float, scratch_dir: str
) -> DataFrame:
    """Reassign the sets in ``oversized`` buckets, returning ``set_id``, ``bucket`` and ``is_passive``.

    ``oversized`` has ``set_id`` and ``bucket``, and ``sets`` has one row per set with its ``shingles``. Sets that share
    no prefix shingle are dropped. True near-duplicates would be compared once per prefix shingle, so a bucket is left
    unsplit when that is cheaper. Either way, every matching pair from an input bucket still shares a bucket.
    """
    rare_buckets = storage.materialize(
        _bucket_by_rare_shingle(
            _prefix_shingles(sets, threshold, scratch_dir), scratch_dir
        ),
        f"{scratch_dir}/rare",
    )
    set_costs = rare_buckets.groupBy("set_id").agg(
        F.sum("work").alias("work"), F.min("is_passive").alias("is_passive")
    )
    set_buckets = (
        oversized.groupBy("set_id")
        .agg(F.collect_list("bucket").alias("buckets"))
        .join(set_costs, "set_id")
    )
    cost_per_bucket = (F.col("work") / F.size("buckets")).alias("work")
    unsplit = set_buckets.select(
        "set_id", F.explode("buckets").alias("bucket"), "is_passive", cost_per_bucket
    )
    unsplit = storage.materialize(unsplit, f"{scratch_dir}/whole")

    num_sets = F.count("*").cast("double")
    num_passive = F.count_if("is_passive").cast("double")
    is_split = (
        F.sum("work")
        < num_sets * (num_sets + _REPLICATION_COST) - num_passive * num_passive
    )
    decisions = storage.materialize(
        unsplit.groupBy("bucket").agg(is_split.alias("is_split")),
        f"{scratch_dir}/verdicts",
    )
    flagged = unsplit.join(decisions, "bucket")
    columns = ["set_id", "bucket", "is_passive"]
    split = rare_buckets.join(flagged.where("is_split"), "set_id", "left_semi")
    return (
        flagged.where(~F.col("is_split")).select(columns).union(split.select(columns))
    )


def _prefix_shingles(sets: DataFrame, threshold: float, scratch_dir: str) -> DataFrame:
    """Return ``set_id``, ``shingle`` and ``is_passive`` for each prefix shingle that also occurs in another set."""

    def prefix_length(min_overlap_ratio: float) -> Column:
        return F.col("size") - F.ceil(min_overlap_ratio * F.col("size") - 1e-6) + 1

    set_shingles = sets.select("set_id", F.size("shingles").alias("size"), "shingles")
    set_shingles = set_shingles.select(
        "set_id", "size", F.explode("shingles").alias("shingle")
    )
    shared = storage.materialize(
        set_shingles.groupBy("shingle").count().where("count > 1"),
        f"{scratch_dir}/shared-shingles",
    )
    ranked = (
        set_shingles.join(shared, "shingle")
        .groupBy("set_id", "size")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "shingle")))["shingle"].alias(
                "shingles"
            )
        )
    )
    # Shingles unique to a set are the rarest, so they occupy the first "own" positions of its prefix.
    ranked = ranked.withColumn("own", F.col("size") - F.size("shingles"))
    prefix = F.slice(
        "shingles",
        1,
        F.greatest(prefix_length(threshold) - F.col("own"), F.lit(0)).cast("int"),
    )
    exploded = ranked.select(
        "set_id", "size", "own", F.posexplode(prefix).alias("place", "shingle")
    )
    is_passive = F.col("own") + F.col("place") >= prefix_length(
        2 * threshold / (1 + threshold)
    )
    prefixes = exploded.select("set_id", "shingle", is_passive.alias("is_passive"))
    return storage.materialize(prefixes, f"{scratch_dir}/prefixes")


def _bucket_by_rare_shingle(prefixes: DataFrame, scratch_dir: str) -> DataFrame:
    """Assign a ``bucket`` per shingle, with each set's cost as ``work``. Identical buckets are deduplicated."""
    buckets = prefixes.groupBy("shingle").agg(
        F.count("*").alias("sets"),
        F.count_if(~F.col("is_passive")).alias("active"),
        F.bit_xor(F.xxhash64("set_id", "is_passive")).alias("bucket"),
    )
    buckets = storage.materialize(
        buckets.where("sets > 1 AND active > 0"), f"{scratch_dir}/rare-buckets"
    )
    cost = (
        F.when(F.col("is_passive"), F.col("active")).otherwise(F.col("sets"))
        + _REPLICATION_COST
    )
    return (
        prefixes.join(buckets, "shingle")
        .select("set_id", "bucket", "is_passive", cost.alias("work"))
        .distinct()
    )
