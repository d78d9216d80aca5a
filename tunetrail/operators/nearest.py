"""Exact top-k set similarity search that avoids shuffling every pair of overlapping sets.

Sets are partitioned into blocks of bounded size. Each pair of blocks is compared in one task, which counts overlaps
and emits only the local top k for each set. The global top k is then selected from those candidates.
"""

from __future__ import annotations

import math

from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tunetrail.operators import overlaps
from tunetrail.operators.joins import lookup
from tunetrail.operators.ranking import with_row_number, top_n_per_key
from tunetrail.sources.scratch import materialize, working_folder

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(overlaps)

_MEMBERS_PER_BLOCK = 3_000_000
_MIN_BLOCKS = 4
# Larger sets are split across multiple rows.
_ELEMENTS_PER_ROW = 4096


def find_nearest_sets(
    memberships: DataFrame, owner_col: str, element_col: str, size: int, min_shared: int
) -> DataFrame:
    """For each owner ``a``, return the exact top ``size`` owners ``b`` by Jaccard ``similarity``.

    ``memberships`` must hold distinct rows. Only pairs whose ``shared`` element count is at least
    ``min_shared`` are considered, and ties in ``rank`` are broken by the smallest ``b``.
    """
    with working_folder(memberships.sparkSession, "nearest") as folder:
        memberships = materialize(
            memberships.select(
                col(owner_col).alias("owner"), col(element_col).alias("element")
            ),
            folder,
        )
        set_sizes = (
            memberships.groupBy("owner")
            .agg(count("*").alias("size"))
            .filter(col("size") >= min_shared)
        )
        set_ids = with_row_number(set_sizes, ["owner"], "number")
        shard = pmod(xxhash64("element"), ceil(col("size") / _ELEMENTS_PER_ROW)).alias(
            "part"
        )
        shards = lookup(memberships, set_ids, "owner").groupBy("number", "size", shard)
        sets = materialize(
            shards.agg(collect_list("element").alias("elements")).drop("part"), folder
        )

        candidates = meetings(
            sets,
            max(_MIN_BLOCKS, math.ceil(memberships.count() / _MEMBERS_PER_BLOCK)),
            size,
            min_shared,
        )
        similarity = col("shared") / col("union")
        nearest = materialize(
            top_n_per_key(candidates, ["a"], [similarity.desc(), "b"], size, "rank")
        )

    for side in "ab":
        id_to_owner = set_ids.select(col("number").alias(side), "owner")
        nearest = (
            lookup(nearest, id_to_owner, side)
            .drop(side)
            .withColumnRenamed("owner", side)
        )
    return nearest.select("a", "b", "shared", similarity.alias("similarity"), "rank")


def meetings(sets: DataFrame, blocks: int, size: int, min_shared: int) -> DataFrame:
    """Return each set ``a``'s top matches ``b`` per block, with their intersection (``shared``) and ``union`` sizes."""

    def replicate_to_tiles(own_stride: int, other_stride: int) -> GroupedData:
        first_tile = (col("number") % blocks * own_stride).cast("int")
        tile = explode(
            sequence(
                first_tile, first_tile + (blocks - 1) * other_stride, lit(other_stride)
            )
        )
        replicated = sets.select(tile, "number", "size", "elements").toDF(
            "tile", "number", "size", "elements"
        )
        return replicated.repartitionById(blocks**2, "tile").groupBy("tile")

    def find_tile_matches(query_sets, candidate_sets):
        return overlaps.find_top_overlaps(query_sets, candidate_sets, size, min_shared)

    cogrouped = replicate_to_tiles(blocks, 1).cogroup(replicate_to_tiles(1, blocks))
    return cogrouped.applyInArrow(
        find_tile_matches, "a long, b long, shared long, union long"
    )
