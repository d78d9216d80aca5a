"""Generate candidate pairs for an exact set similarity join across connected components.

Uses prefix and positional filtering (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection"). With
each set sorted rarest shingle first, the first shingle two sets share must leave enough shingles in both to reach the
required overlap. Common boilerplate sorts last, so it only produces pairs for documents that contain little else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    dense_rank,
    desc,
    explode,
    floor,
    greatest,
    least,
    size,
    struct,
)

from tunetrail.operators.joins import lookup
from tunetrail.operators.ranking import top_n_per_key


def compute_prefixes(shingle_sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Explode ``(id, component, shingles)`` into each ``shingle`` that could be the first one shared with a match.

    ``reach`` is the size of the largest set that could still meet the similarity threshold, given that first shingle.
    """
    shingles = shingle_sets.select(
        "id",
        "component",
        size("shingles").alias("size"),
        explode("shingles").alias("shingle"),
    )
    # Only shingles that occur in at least two components can contribute to a cross-component overlap.
    shingle_stats = shingles.groupBy("shingle").agg(
        count("*").alias("uses"),
        (F.min("component") < F.max("component")).alias("spans"),
    )
    shingles = lookup(shingles, shingle_stats.filter("spans").drop("spans"), "shingle")

    max_overlap = dense_rank().over(
        Window.partitionBy("id", "size").orderBy(desc("uses"), "shingle")
    )
    max_match_size = floor(
        max_overlap.cast("long") * (100 + threshold_pct) / threshold_pct
    ) - col("size")
    prefixes = shingles.withColumn("reach", max_match_size).filter(
        100 * col("reach") >= threshold_pct * col("size").cast("long")
    )
    return prefixes.drop("uses")


def filter_viable_prefixes(prefixes: DataFrame) -> DataFrame:
    """Keep prefix rows within their shingle's size bounds, and add its most frequent component as ``main``."""
    bounds = [F.min("size").alias("size"), F.max("reach").alias("reach")]
    per_component = prefixes.groupBy("shingle", "component").agg(
        count("*").alias("sets"), *bounds
    )
    per_shingle = per_component.groupBy("shingle").agg(
        F.max(struct("sets", "component"))["component"].alias("main"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
        count("*").alias("components"),
    )
    viable = lookup(
        prefixes, per_shingle.filter(col("components") > 1), "shingle"
    ).filter((col("reach") >= col("least_size")) & (col("size") <= col("most_reach")))
    return viable.select("shingle", "id", "component", "size", "reach", "main")


def select_central_candidates(viable: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` candidates per shingle with the least unique text, as they are the most likely to match."""
    return top_n_per_key(
        viable, ["shingle"], [col("size") - col("reach"), "id"], top_n, "rank"
    )


def generate_candidate_pairs(viable: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return cross-component pairs ``a < b``. If ``candidates`` holds every viable row, no true match is missed.

    Every such pair has a set outside the shingle's main component, so that component is never joined with itself.
    """
    non_main = viable.filter(col("component") != col("main")).select(
        "shingle", struct("*").alias("other")
    )
    pairs = lookup(candidates, non_main, "shingle").filter(
        (col("component") != col("other.component"))
        & (col("size") <= col("other.reach"))
        & (col("other.size") <= col("reach"))
    )
    return pairs.select(
        least("id", "other.id").alias("a"), greatest("id", "other.id").alias("b")
    ).distinct()
