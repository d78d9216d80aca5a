"""Cluster near-duplicate documents by the Jaccard similarity of their word shingle sets.

1. Compute a fingerprint and a MinHash signature for each text in one pass, and deduplicate identical sets.
2. Generate a bounded number of candidate neighbours per set with an LSH forest.
3. Verify candidates against the full sets. A few pairs per set are checked first to connect large clusters; after
   that, only pairs that would still merge two components remain.
4. Where a bucket was too large to emit every pair and still spans several components, run an exact similarity join
   to find the remaining edges, so the neighbour limit does not reduce recall.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    size,
    struct,
    to_json,
    xxhash64,
)

from tunetrail.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    apply_text_udf,
    to_struct_array,
    with_struct_fields,
)
from tunetrail.llm.corpus import join_metadata
from tunetrail.llm.lsh_forest import (
    estimate_similarity,
    compute_forest_keys,
    build_forest,
    neighbour_pairs,
)
from tunetrail.llm.prefix_filter import (
    filter_viable_prefixes,
    select_central_candidates,
    generate_candidate_pairs,
    compute_prefixes,
)
from tunetrail.llm.shingles import compute_fingerprints, compute_shingle_sets
from tunetrail.operators.graphs import find_connected_components
from tunetrail.operators.joins import lookup, semi_join
from tunetrail.operators.ranking import first_per_key
from tunetrail.sources.scratch import materialize, working_folder

_SKETCH_SCHEMA = "size long, fingerprint binary, roots array<long>, digits array<long>"
# Prune pairs whose estimated similarity is more than this margin (about six standard errors) below the threshold.
_ESTIMATE_MARGIN = 0.25
# Up to this many pairs, verifying all of them is cheaper than another selection round.
_FEW_PAIRS = 5000


def group_near_duplicates(
    docs: DataFrame, percent: int = 75, width: int = 5
) -> DataFrame:
    """Find connected components of documents whose shingle sets have a Jaccard similarity of at least ``percent``.

    Returns for each input row: ``doc_id``; ``n_shingles``; ``component_id``, the minimum id in the component; and
    ``kept``, whether that is the row's own id. A shingle is ``width`` words, split on ASCII whitespace with A-Z
    lowercased, and is compared by its 64-bit hash. A shorter text forms a single shingle. The LSH forest is tuned for
    thresholds of 75 and above.

    Rows with no words or a null id never match. Rows that share an id are treated as one document with the union of
    their edges. Other columns are ignored.
    """
    texts = docs.select(col("doc_id").alias("id"), "text")
    with working_folder(docs.sparkSession, "near-duplicates") as folder:
        sketches = with_struct_fields(
            texts,
            apply_text_udf(partial(_compute_sketches, width), _SKETCH_SCHEMA, "text"),
        ).drop("text")
        sketches = materialize(sketches, folder)
        valid_sketches = sketches.filter((col("size") > 0) & col("id").isNotNull())
        duplicate_sets = materialize(_find_duplicate_sets(valid_sketches), folder)
        unique_sketches = _deduplicate_sketches(valid_sketches, duplicate_sets, folder)

        forest = materialize(build_forest(unique_sketches), folder)
        signatures = materialize(
            semi_join(
                unique_sketches.drop("roots"), forest.select("id").distinct(), "id"
            ),
            folder,
        )
        candidates = materialize(
            _filter_candidate_pairs(neighbour_pairs(forest), signatures, percent),
            folder,
        )
        crowded_members = forest.filter("crowded").select("id", "root")
        candidate_ids = (
            candidates.select(explode(array("a", "b")).alias("id"))
            .union(crowded_members.select("id"))
            .distinct()
        )
        sets = materialize(
            _compute_distinct_shingle_sets(
                join_metadata(texts, candidate_ids, "id", "left_semi", folder), width
            ),
            folder,
        )

        components = _ConnectedComponents(sets, percent, folder)
        components.add(
            duplicate_sets.select(col("id").alias("a"), col("first").alias("b"))
        )
        components.confirm(candidates)
        unresolved = materialize(
            _find_mixed_bucket_members(
                components.label(crowded_members, "id", "component")
            ),
            folder,
        )
        if not unresolved.isEmpty():
            prefixes = materialize(
                compute_prefixes(
                    join_metadata(sets, unresolved, "id", "inner", folder), percent
                ),
                folder,
            )
            viable = materialize(filter_viable_prefixes(prefixes), folder)
            components.confirm(
                _filter_candidate_pairs(
                    generate_candidate_pairs(viable, select_central_candidates(viable)),
                    signatures,
                    percent,
                )
            )
            relabelled = components.label(
                viable.drop("component", "main"), "id", "component"
            )
            viable = materialize(filter_viable_prefixes(relabelled), folder)
            components.confirm(
                _filter_candidate_pairs(
                    generate_candidate_pairs(viable, viable), signatures, percent
                )
            )

        labelled = components.label(sketches.select("id", "size"), "id", "component_id")
        is_canonical = col("id").eqNullSafe(col("component_id")).alias("kept")
        return materialize(
            labelled.select(
                col("id").alias("doc_id"),
                col("size").alias("n_shingles"),
                "component_id",
                is_canonical,
            )
        )


def drop_near_duplicates(
    docs: DataFrame, percent: int = 75, width: int = 5
) -> DataFrame:
    """Keep the document with the minimum id in each near-duplicate group, preserving all columns.

    If several rows share that id, keep the one whose text sorts last. All rows with a null id are kept.
    """
    groups = group_near_duplicates(docs, percent, width).dropna(subset="doc_id")
    id_counts = groups.groupBy("doc_id", "kept").count()
    duplicate_ids = materialize(id_counts.filter(~col("kept") | (col("count") > 1)))
    unique_docs = join_metadata(
        docs, duplicate_ids.select("doc_id"), "doc_id", "left_anti"
    )
    if duplicate_ids.filter("kept").isEmpty():
        return unique_docs.to(docs.schema)
    repeated_id_docs = join_metadata(
        docs, duplicate_ids.filter("kept").select("doc_id"), "doc_id", "left_semi"
    )
    row_structs = repeated_id_docs.select("doc_id", struct("*").alias("row"))
    deduplicated = first_per_key(
        row_structs, ["doc_id"], [desc("row.text"), to_json("row")]
    ).select("row.*")
    return unique_docs.unionByName(deduplicated).to(docs.schema)


def _compute_sketches(width: int, texts: pa.Array) -> pa.StructArray:
    sets = compute_shingle_sets(texts, width)
    return to_struct_array(
        size=np.array([len(s) for s in sets]),
        fingerprint=compute_fingerprints(sets),
        **compute_forest_keys(sets),
    )


def _compute_distinct_shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    def shingle_batch(texts: pa.Array) -> pa.StructArray:
        sets = compute_shingle_sets(texts, width)
        shingles = to_list_array(
            np.concatenate(sets).view(np.int64),
            sizes_to_offsets([len(s) for s in sets]),
        )
        return to_struct_array(
            fingerprint=compute_fingerprints(sets), shingles=shingles
        )

    shingled = with_struct_fields(
        texts,
        apply_text_udf(
            shingle_batch, "fingerprint binary, shingles array<long>", "text"
        ),
    )
    return shingled.dropDuplicates(["id", "fingerprint"]).select("id", "shingles")


def _find_duplicate_sets(sketches: DataFrame) -> DataFrame:
    """Return ``(fingerprint, id, first)`` for rows with identical shingle sets, where ``first`` is their minimum id."""
    set_counts = sketches.groupBy("fingerprint").agg(
        F.min("id").alias("first"), count("*").alias("rows")
    )
    return lookup(
        sketches.select("fingerprint", "id"),
        set_counts.filter(col("rows") > 1).drop("rows"),
        "fingerprint",
    )


def _deduplicate_sketches(
    sketches: DataFrame, copies: DataFrame, folder: str
) -> DataFrame:
    canonical_ids = copies.select("fingerprint", "first").distinct()
    joined = join_metadata(sketches, canonical_ids, "fingerprint", "left", folder)
    canonical_sketches = materialize(
        joined.filter(col("id") == col("first")).dropDuplicates(["fingerprint"]), folder
    )
    return (
        joined.filter(col("first").isNull())
        .unionByName(canonical_sketches)
        .drop("fingerprint", "first")
    )


def _join_pair_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Join the matching ``sets`` row to each side of a pair, as the struct columns ``of_a`` and ``of_b``."""
    for side in "ab":
        pairs = lookup(
            pairs,
            sets.select(col("id").alias(side), struct("*").alias(f"of_{side}")),
            side,
        )
    return pairs


def _filter_candidate_pairs(
    pairs: DataFrame, signatures: DataFrame, percent: int
) -> DataFrame:
    """Prune pairs by set size ratio and signature similarity, and add the similarity ``estimate``."""
    sizes = col("of_a.size"), col("of_b.size")
    size_filtered = _join_pair_sets(pairs, signatures).filter(
        100 * least(*sizes) >= percent * greatest(*sizes)
    )
    estimate = estimate_similarity(col("of_a.digits"), col("of_b.digits")).alias(
        "estimate"
    )
    return size_filtered.select("a", "b", estimate).filter(
        col("estimate") >= percent / 100 - _ESTIMATE_MARGIN
    )


def _find_mixed_bucket_members(bucket_members: DataFrame) -> DataFrame:
    """Return ``(id, component)`` for the sets in crowded buckets that span more than one component."""
    mixed_buckets = (
        bucket_members.groupBy("root")
        .agg((F.min("component") < F.max("component")).alias("mixed"))
        .filter("mixed")
    )
    return (
        semi_join(bucket_members, mixed_buckets, "root")
        .select("id", "component")
        .distinct()
    )


class _ConnectedComponents:
    """Incremental connected components, materialized as a map from each linked ``node`` to its component's min id."""

    def __init__(self, sets: DataFrame, percent: int, folder: str):
        self._sets = sets
        self._percent = percent
        self._folder = folder
        self._least = sets.select(
            col("id").alias("node"), col("id").alias("root")
        ).limit(0)

    def label(self, df: DataFrame, id_col: str, name: str) -> DataFrame:
        """Add a column called ``name`` with the component of the id in ``id_col``."""
        return _map_to_component(df, self._least, id_col, name)

    def add(self, edges: DataFrame) -> None:
        """Merge components ``a`` and ``b`` for each edge."""
        merged = find_connected_components(edges)
        remapped = _map_to_component(self._least, merged, "root", "new_root").select(
            "node", col("new_root").alias("root")
        )
        self._least = materialize(remapped.unionByName(merged), self._folder)

    def confirm(self, pairs: DataFrame) -> None:
        """Verify candidate pairs and add the matches as edges, skipping pairs that are already in one component.

        Each round verifies a few pairs per component. Once a round no longer eliminates many other pairs, all
        remaining pairs are verified at once.
        """
        prev_n_pairs = math.inf
        while True:
            labelled = self.label(
                self.label(pairs.select("a", "b", "estimate"), "a", "from"), "b", "to"
            )
            pairs = materialize(labelled.filter(col("from") != col("to")), self._folder)
            n_pairs = pairs.count()
            if not _FEW_PAIRS < n_pairs < 0.75 * prev_n_pairs:
                break
            selected = materialize(self._most_promising(pairs), self._folder)
            self.add(self._links_among(selected))
            pairs = pairs.join(selected, ["a", "b"], "left_anti")
            prev_n_pairs = n_pairs
        if n_pairs:
            self.add(self._links_among(pairs))

    def _most_promising(self, pairs: DataFrame) -> DataFrame:
        """Select two likely matches per component: one to the lowest component id and one at random.

        The first keeps paths between ids short, and the second connects almost all of a large cluster. If no
        estimate reaches the threshold, fall back to the pair with the highest estimate.
        """
        endpoints = pairs.select(
            struct("*").alias("pair"), explode(array("from", "to")).alias("component")
        )
        shortfall = greatest(
            self._percent / 100 - col("pair.estimate"), lit(0.0)
        ).alias("doubt")
        tiebreakers = least("pair.from", "pair.to"), xxhash64("component", "pair")
        best_pairs = array(
            *(
                F.min(struct(shortfall, key.alias("order"), "pair"))["pair"]
                for key in tiebreakers
            )
        )
        return (
            endpoints.groupBy("component")
            .agg(best_pairs.alias("picks"))
            .select(inline("picks"))
            .distinct()
        )

    def _links_among(self, pairs: DataFrame) -> DataFrame:
        ids = pairs.select(explode(array("a", "b")).alias("id")).distinct()
        pair_sets = _join_pair_sets(
            pairs, join_metadata(self._sets, ids, "id", "left_semi", self._folder)
        )
        # Jaccard test 100 * overlap >= percent * (total - overlap), rearranged so the intersection appears only once.
        overlap = size(array_intersect("of_a.shingles", "of_b.shingles")).cast("long")
        total = size("of_a.shingles").cast("long") + size("of_b.shingles")
        matches = pair_sets.filter(
            (100 + self._percent) * overlap >= self._percent * total
        )
        return matches.select(col("from").alias("a"), col("to").alias("b"))


def _map_to_component(
    df: DataFrame, component_map: DataFrame, id_col: str, name: str
) -> DataFrame:
    renamed = component_map.select(col("node").alias(id_col), col("root").alias(name))
    return lookup(df, renamed, id_col, "left").withColumn(name, coalesce(name, id_col))
