"""Generate candidate pairs of similar sets with an LSH forest (Bawa, Condie and Ganesan) over MinHash signatures.

Each tree sorts the sets by a different arrangement of their signature values. The hash of the first four values is a
set's ``root`` (its LSH bucket), and sixteen more values of four bits each form its ``path``. For two sets with a
similarity of 0.75, the probability of sharing no root in any of the 32 trees is 5 in a million.
"""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_count,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    lead,
    least,
    length,
    lit,
    ltrim,
    pmod,
    posexplode,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from tunetrail.llm.batches import matrix_to_list_array
from tunetrail.llm.shingles import chain, mix64, compute_minhash_signatures
from tunetrail.operators.joins import lookup, union_by_name
from tunetrail.operators.ranking import top_n_per_key

TREES, ROOT_DEPTH = 32, 4
SIGNATURE_LENGTH = TREES * ROOT_DEPTH
# Maximum sets per leaf. A leaf holds the sets under the shortest path prefix that meets this limit.
LEAF_SIZE = 8
# A large near-duplicate cluster overflows its bucket in every tree, but a few trees are enough to connect it.
DENSE_TREES = 4

_DIGITS_PER_WORD = 16
_DIGIT_WORDS = SIGNATURE_LENGTH // _DIGITS_PER_WORD
_SORT_BATCH_SIZE = 1024


def compute_forest_keys(sets: list[np.ndarray]) -> dict[str, pa.Array]:
    """Compute each set's ``roots`` (one per tree) and ``digits`` (four bits per signature value, packed into longs)."""
    signatures = compute_minhash_signatures(sets, SIGNATURE_LENGTH).astype(np.uint64)
    bands = signatures.reshape(-1, TREES, ROOT_DEPTH)
    roots = chain([bands[:, :, depth] for depth in range(ROOT_DEPTH)]) + np.arange(
        TREES, dtype=np.uint64
    )
    digits = (mix64(signatures) & 15).astype(np.uint8)
    packed = np.ascontiguousarray(digits[:, ::2] << 4 | digits[:, 1::2])
    return {
        "roots": matrix_to_list_array(roots.view(np.int64)),
        "digits": matrix_to_list_array(packed.view(np.int64)),
    }


def estimate_similarity(digits: Column, other_digits: Column) -> Column:
    """Estimate Jaccard similarity from matching digits, corrected for collisions. The standard error is under 0.05."""

    def count_mismatches(word: int) -> Column:
        bits = digits[word].bitwiseXOR(other_digits[word])
        any_bit = reduce(
            lambda acc, shift: acc.bitwiseOR(shiftrightunsigned(bits, shift)),
            (1, 2, 3),
            bits,
        )
        return bit_count(any_bit.bitwiseAND(0x1111111111111111))

    return 1 - reduce(add, map(count_mismatches, range(_DIGIT_WORDS))) / (
        SIGNATURE_LENGTH * 15 / 16
    )


def build_forest(sketches: DataFrame) -> DataFrame:
    """Map ``(id, size, roots, digits)`` to ``(id, root, crowded, depth, neighbours)``, one row per set and shared root.

    A set's neighbours are the next set in tree order, all later sets in its leaf, and the smallest set in the
    bucket, which is the most likely match when the bucket results from a shared passage. A bucket is ``crowded`` if
    it spans more than one leaf, so not all of its pairs are neighbours. The largest buckets are salted so that they
    are sorted by multiple tasks.
    """
    # Take each tree's path from a different word of digits than the one holding its root's values.
    tree = col("tree")
    trees_per_word = _DIGITS_PER_WORD // ROOT_DEPTH
    path = col("digits")[
        ((tree / trees_per_word).cast("int") + 1 + tree % trees_per_word) % _DIGIT_WORDS
    ].alias("path")
    entries = sketches.select("*", posexplode("roots").alias("tree", "root")).select(
        "id", "size", "root", path
    )
    collisions = lookup(
        entries, entries.groupBy("root").count().filter(col("count") > 1), "root"
    )
    salt = pmod(xxhash64("id", "root"), ceil(col("count") / _SORT_BATCH_SIZE))
    path_window = Window.partitionBy("root", "part").orderBy(
        "path", xxhash64("id", "root"), "id"
    )

    def common_prefix_length(offset: int) -> Column:
        """Count the leading path digits shared with the set ``offset`` rows ahead, or -1 past the partition's end."""
        difference = col("path").bitwiseXOR(lead("path", offset).over(path_window))
        return coalesce(
            _DIGITS_PER_WORD - length(ltrim(F.hex(difference), lit("0"))), lit(-1)
        )

    leaf_depth = common_prefix_length(LEAF_SIZE) + 1
    leaf_neighbours = [
        when(
            common_prefix_length(offset) >= leaf_depth,
            lead("id", offset).over(path_window),
        )
        for offset in range(2, LEAF_SIZE)
    ]
    full_window = path_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    smallest_set_id = F.min(struct("size", "id")).over(full_window)["id"]
    neighbours = array_compact(
        array(lead("id").over(path_window), *leaf_neighbours, smallest_set_id)
    ).alias("neighbours")
    is_crowded = (col("count") > LEAF_SIZE).alias("crowded")
    return collisions.withColumn("part", salt).select(
        "id", "root", is_crowded, common_prefix_length(1).alias("depth"), neighbours
    )


def neighbour_pairs(forest: DataFrame) -> DataFrame:
    """Return distinct neighbour pairs ``a < b``. Of a set's crowded buckets, only the deepest matches are used."""
    deepest_first = [desc("depth"), xxhash64("id", "root")]
    top_crowded = top_n_per_key(
        forest.filter("crowded"), ["id"], deepest_first, DENSE_TREES, "rank"
    )
    entries = union_by_name([forest.filter(~col("crowded")), top_crowded])
    pairs = entries.select("id", explode("neighbours").alias("other")).filter(
        col("id") != col("other")
    )
    return pairs.select(
        least("id", "other").alias("a"), greatest("id", "other").alias("b")
    ).distinct()
