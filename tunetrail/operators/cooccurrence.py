"""Exact co-occurrence counts for items within groups.

Pair generation is quadratic in the group size, so four optimizations reduce the work without
changing any count:

* Items below the minimum support are dropped first, and the rest are dictionary-encoded as
  64-bit codes.
* For frequent itemsets, groups with identical items are deduplicated, with their count as ``weight``.
* Prefix filtering: a pair that shares ``n`` groups shares at least one that is not among either item's
  ``n - 1`` largest. Items are therefore not paired in their largest groups; those are only probed for
  candidate pairs found elsewhere. A few very large groups generate no pairs at all.
* The remainder of each large group is split into tiles, and each pair of tiles is processed independently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_sort,
    bit_xor,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tunetrail.operators.joins import (
    anti_join,
    symmetrize_pairs,
    lookup,
    semi_join,
    repartition_by_key,
    union_by_name,
)
from tunetrail.operators.ranking import top_n_per_key
from tunetrail.sources.scratch import materialize, working_folder

TILE_SIZE = 512


def count_frequent_pairs(
    members: DataFrame,
    group_cols: Sequence[str],
    item_col: str,
    min_shared: int = 1,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return one row per unordered pair of items that co-occur in at least ``min_shared`` groups.

    ``members`` must contain distinct rows. The result has the two items ``a`` and ``b``, their individual
    group counts ``a_groups`` and ``b_groups``, and the co-occurrence count ``shared``.
    """
    item_codes, encoded = _encode_items(members, group_cols, item_col, min_shared)
    occurrences = _generate_pairs(
        encoded.withColumn("weight", lit(1)),
        [*group_cols, "weight"],
        min_shared,
        tile_size,
    )
    pairs = _materialize_frequent_itemsets(occurrences, ["item", "other"], min_shared)
    return _decode_items(pairs, item_codes, item="a", other="b")


def find_frequent_itemsets(
    members: DataFrame,
    group_cols: Sequence[str],
    item_col: str,
    min_shared: int,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return the sorted sets of two or three ``items`` that occur in at least ``min_shared`` groups.

    Triples are generated only from frequent pairs: within a group, the items that form a frequent pair with an
    anchor item make up a smaller projected group, and each pair in it forms a triple with the anchor.
    """
    item_codes, encoded = _encode_items(members, group_cols, item_col, min_shared)
    deduplicated = materialize(_merge_identical_groups(encoded, group_cols))
    group_cols = ["content", "weight"]
    with working_folder(members.sparkSession, "pairs") as scratch_dir:
        occurrences = materialize(
            _generate_pairs(deduplicated, group_cols, min_shared, tile_size),
            scratch_dir,
        )
        pairs = _materialize_frequent_itemsets(
            occurrences, ["item", "other"], min_shared
        )
        projected = semi_join(occurrences, pairs, ["item", "other"])
        projected = materialize(
            projected.select(
                *group_cols, col("item").alias("anchor"), col("other").alias("item")
            )
        )

    triple_occurrences = _generate_pairs(
        projected, group_cols, min_shared, tile_size, scope=["anchor"]
    )
    triples = _materialize_frequent_itemsets(
        triple_occurrences, ["anchor", "item", "other"], min_shared
    )

    decoded_pairs = _decode_items(pairs, item_codes, item="a", other="b")
    decoded_triples = _decode_items(
        triples, item_codes, anchor="a", item="b", other="c"
    )
    items = array_sort(array_compact(array("a", "b", "c")))
    return union_by_name([decoded_pairs, decoded_triples]).select(
        items.alias("items"), "shared"
    )


def _encode_items(
    members: DataFrame, group_cols: Sequence[str], item_col: str, min_shared: int
) -> tuple[DataFrame, DataFrame]:
    """Return a materialized code table for the frequent items, and the members with their code as ``item``."""
    frequent_items = (
        members.groupBy(item_col)
        .agg(count("*").alias("groups"))
        .filter(col("groups") >= min_shared)
    )
    item_codes = materialize(
        frequent_items.withColumn("code", monotonically_increasing_id())
    )
    encoded = lookup(members, item_codes, item_col).select(
        *group_cols, col("code").alias("item")
    )
    return item_codes.select("code", item_col, "groups"), materialize(encoded)


def _merge_identical_groups(members: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Deduplicate groups of two or more items by a 128-bit content hash, returning ``(content, weight, item)``."""
    hash_halves = (
        bit_xor(xxhash64(lit(half), "item")).alias(half) for half in ("high", "low")
    )
    fingerprints = (
        members.groupBy(*group_cols)
        .agg(count("*").alias("size"), *hash_halves)
        .filter(col("size") > 1)
    )
    distinct_groups = fingerprints.groupBy("high", "low").agg(
        count("*").alias("weight"), F.min(struct(*group_cols)).alias("first")
    )
    distinct_groups = materialize(
        distinct_groups.select(
            "first.*", "weight", monotonically_increasing_id().alias("content")
        )
    )
    return lookup(members, distinct_groups, group_cols).select(
        "content", "weight", "item"
    )


def _decode_items(
    df: DataFrame, item_codes: DataFrame, **output_cols: str
) -> DataFrame:
    for code_col, output_col in output_cols.items():
        df = lookup(
            df, item_codes.toDF(code_col, output_col, f"{output_col}_groups"), code_col
        ).drop(code_col)
    return df


def _materialize_frequent_itemsets(
    occurrences: DataFrame, item_cols: Sequence[str], min_shared: int
) -> DataFrame:
    """Count and materialize frequent itemsets, or Spark would estimate them as small as the item lists and might broadcast them."""
    itemset_counts = occurrences.groupBy(*item_cols).agg(
        F.sum("weight").alias("shared")
    )
    return materialize(itemset_counts.filter(col("shared") >= min_shared))


def _generate_pairs(
    members: DataFrame,
    group_cols: Sequence[str],
    min_shared: int,
    tile_size: int,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Generate rows ``(*scope, *group_cols, item, other)`` with ``item < other``, independently for each scope.

    A pair that shares at least ``min_shared`` groups has one row per shared group. Less frequent pairs may be omitted.
    ``group_cols`` must include the ``weight`` column.
    """
    keys = [*scope, *group_cols]
    group_sizes = members.groupBy(*keys).agg(count("*").alias("size"))
    large_groups = materialize(group_sizes.filter(col("size") > tile_size))
    if large_groups.isEmpty():
        return _pairs_within_lists(_collect_item_lists(members, keys), keys)

    large_group_members = materialize(lookup(members, large_groups, keys))
    largest_first = [desc("size"), *group_cols]
    largest_per_item = top_n_per_key(
        large_group_members, [*scope, "item"], largest_first, min_shared - 1, "place"
    )
    cumulative_weight = F.sum("weight").over(
        Window.partitionBy(*scope, "item").orderBy("place")
    )
    pruned_members = materialize(
        largest_per_item.withColumn("so_far", cumulative_weight).filter(
            col("so_far") < min_shared
        )
    )
    small_group_pairs = _pairs_within_lists(
        _collect_item_lists(anti_join(members, large_groups, keys), keys), keys
    )
    large_group_pairs = _tiled_pairs(
        anti_join(large_group_members, pruned_members, [*keys, "item"]), keys, tile_size
    )
    pairs = small_group_pairs.unionByName(large_group_pairs)
    if min_shared == 1:
        return pairs

    candidates = pairs.select(*scope, "item", "other").distinct()
    return pairs.unionByName(
        _recover_pruned_pairs(
            candidates, pruned_members, large_group_members, keys, scope
        )
    )


def _collect_item_lists(members: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect the sorted ``items`` for each key. The caller must limit each key to about one tile of items."""
    return (
        repartition_by_key(members, *keys)
        .groupBy(*keys)
        .agg(sort_array(collect_list("item")).alias("items"))
    )


def _pairs_within_lists(item_lists: DataFrame, keys: Sequence[str]) -> DataFrame:
    exploded = item_lists.select(
        *keys, "items", posexplode("items").alias("position", "item")
    )
    remaining_items = F.slice("items", col("position") + 2, size("items"))
    return exploded.select(*keys, "item", explode(remaining_items).alias("other"))


def _tiled_pairs(members: DataFrame, keys: Sequence[str], tile_size: int) -> DataFrame:
    tile_id = pmod(xxhash64("item"), ceil(col("size") / tile_size))
    tiles = _collect_item_lists(members.withColumn("tile", tile_id), [*keys, "tile"])
    lower_tile_ids = explode(sequence(lit(0), col("tile") - 1))
    upper_tiles = tiles.filter(col("tile") > 0).select(
        *keys,
        col("tile").alias("upper"),
        col("items").alias("others"),
        lower_tile_ids.alias("tile"),
    )
    cross_tile_pairs = (
        repartition_by_key(
            lookup(upper_tiles, tiles, [*keys, "tile"]), *keys, "tile", "upper"
        )
        .select(*keys, "others", explode("items").alias("item"))
        .select(*keys, "item", explode("others").alias("other"))
    )
    return _pairs_within_lists(tiles, keys).unionByName(
        _normalize_pair_order(cross_tile_pairs, keys)
    )


def _recover_pruned_pairs(
    candidates: DataFrame,
    pruned_members: DataFrame,
    large_group_members: DataFrame,
    keys: Sequence[str],
    scope: Sequence[str],
) -> DataFrame:
    """Return the occurrences of candidate pairs in groups where either item was pruned before pair generation."""
    probes = lookup(
        symmetrize_pairs(candidates, "item", "other"),
        pruned_members.select(*keys, "item"),
        [*scope, "item"],
    )
    matches = semi_join(
        probes, large_group_members.withColumnRenamed("item", "other"), [*keys, "other"]
    )
    return _normalize_pair_order(matches, keys).distinct()


def _normalize_pair_order(pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    return pairs.select(
        *keys,
        least("item", "other").alias("item"),
        greatest("item", "other").alias("other"),
    )
