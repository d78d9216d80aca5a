"""Approximate set similarity join using MinHash locality-sensitive hashing (LSH)."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from tunetrail.operators.cooccurrence import count_frequent_pairs
from tunetrail.operators.joins import lookup, semi_join, repartition_by_key
from tunetrail.sources.scratch import materialize

# Target number of elements from one set that are hashed in the same task.
_SHARD_SIZE = 4096
# Bands hashed per aggregation row; kept small so that the aggregation stays in whole-stage codegen.
_BANDS_PER_ROW = 8


def compute_band_count(
    threshold: float, min_size: int, band_width: int, miss_rate: float
) -> int:
    """Return the number of LSH bands needed to keep the false negative probability below ``miss_rate``.

    The worst case is a pair of minimum-size sets whose similarity is exactly at the threshold.
    """
    union_size = 2 * min_size / (1 + threshold)
    collision_prob = math.prod(
        max(threshold * union_size - i, 0) / (union_size - i) for i in range(band_width)
    )
    if collision_prob == 0:
        raise ValueError(
            f"sets of {min_size} can reach {threshold} with fewer than {band_width} shared elements"
        )
    return (
        1
        if collision_prob >= 1
        else math.ceil(math.log(miss_rate) / math.log(1 - collision_prob))
    )


def find_similar_sets(
    memberships: DataFrame,
    owner_col: str,
    element_col: str,
    threshold: float,
    min_size: int,
    band_width: int = 3,
    miss_rate: float = 0.05,
) -> DataFrame:
    """Return pairs of owners ``a < b`` whose sets have a Jaccard ``similarity`` of at least ``threshold``.

    ``memberships`` must hold distinct rows. Candidates come from MinHash bands and are verified against the
    full sets, so ``shared`` and ``similarity`` are exact and the only possible errors are false negatives.
    """
    memberships = materialize(
        memberships.select(
            col(owner_col).alias("owner"), col(element_col).alias("element")
        )
    )
    set_sizes = memberships.groupBy("owner").agg(count("*").alias("size"))
    set_sizes = materialize(set_sizes.filter(col("size") >= min_size))

    num_bands = compute_band_count(threshold, min_size, band_width, miss_rate)
    buckets = materialize(
        _compute_lsh_buckets(
            lookup(memberships, set_sizes, "owner"), num_bands, band_width
        )
    )
    candidates = count_frequent_pairs(buckets, ["bucket"], "owner").select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    for side in "ab":
        candidates = lookup(candidates, set_sizes.toDF(side, f"{side}_size"), side)
    size_filtered = candidates.filter(
        least("a_size", "b_size") / greatest("a_size", "b_size") >= threshold
    )

    a_elements = lookup(size_filtered, memberships.toDF("a", "element"), "a")
    shared_elements = semi_join(
        a_elements, memberships.toDF("b", "element"), ["b", "element"]
    )
    overlaps = shared_elements.groupBy("a", "b", "a_size", "b_size").agg(
        count("*").alias("shared")
    )
    similarity = col("shared") / (col("a_size") + col("b_size") - col("shared"))
    return overlaps.filter(similarity >= threshold).select(
        "a", "b", "shared", similarity.alias("similarity")
    )


def _compute_lsh_buckets(
    memberships: DataFrame, num_bands: int, band_width: int
) -> DataFrame:
    """Return one LSH ``bucket`` per owner and band, skipping bands with an empty bin.

    Each band hashes the elements into ``band_width`` bins and takes the minimum hash of each bin. Two sets
    therefore share a bucket only if they share that many distinct elements, so a single element common
    to all sets cannot put them all in the same bucket.
    """
    shard = pmod(xxhash64("element"), ceil(col("size") / _SHARD_SIZE))
    hashed = memberships.select(
        "owner", xxhash64("element").alias("hash"), shard.alias("shard")
    )
    first_bands = explode(sequence(lit(0), lit(num_bands - 1), lit(_BANDS_PER_ROW)))
    band_hashes = {
        f"draw_{n}": xxhash64("hash", col("first_band") + n)
        for n in range(_BANDS_PER_ROW)
    }
    banded = (
        repartition_by_key(hashed, "owner", "shard")
        .withColumn("first_band", first_bands)
        .withColumns(band_hashes)
    )

    def compute_bucket(hash_col: str) -> Column:
        bin_idx = pmod(hash_col, lit(band_width))
        min_hashes = [
            F.min(when(bin_idx == n, col(hash_col))) for n in range(band_width)
        ]
        return when(
            size(array_compact(array(*min_hashes))) == band_width, xxhash64(*min_hashes)
        )

    signatures = banded.groupBy("owner", "first_band").agg(
        array(*map(compute_bucket, band_hashes)).alias("buckets")
    )
    return signatures.select("owner", explode("buckets").alias("bucket")).dropna()
