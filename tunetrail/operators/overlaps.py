"""Top-k overlap search between two blocks of sets within a single task.

An inverted index maps each element to a posting list of sets, ordered by ascending set size. A query set with
frequent elements scans only a prefix of each list, and scans deeper only while an unseen set could still enter
its top k.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_INITIAL_DEPTH = 32
_PAIRS_PER_BATCH = 1_000_000


def find_top_overlaps(
    query_sets: pa.Table, candidate_sets: pa.Table, size: int, min_shared: int
) -> pa.Table:
    """Return the ``size`` most similar candidates for each query set, as ``a``, ``b``, ``shared`` and ``union``."""
    results = [np.empty((4, 0), np.int64)]
    vocabulary = pc.unique(pc.list_flatten(candidate_sets["elements"]))
    a_ids, a_sizes, a_set_idx, a_codes = _build_postings(query_sets, vocabulary)
    b_ids, b_sizes, b_set_idx, b_codes = _build_postings(candidate_sets, vocabulary)
    num_candidates = len(b_ids)
    a_counts = np.bincount(a_set_idx, minlength=len(a_ids))
    index = np.sort(b_codes * num_candidates + b_set_idx)
    list_lengths = np.bincount(b_codes)
    postings = index % num_candidates
    list_starts = np.cumsum(list_lengths) - list_lengths
    a_starts = np.cumsum(a_counts) - a_counts

    def search_batch(queries: np.ndarray, depths: np.ndarray) -> np.ndarray:
        """Record the top matches of queries resolved at these depths, and return those that need a deeper scan."""
        elements = a_codes[_concat_ranges(a_starts[queries], a_counts[queries])]
        query_idx = np.repeat(np.arange(len(queries)), a_counts[queries])
        query_sizes = a_sizes[queries]
        scan_lengths = np.minimum(list_lengths[elements], depths[query_idx])
        pair_keys = (
            np.repeat(query_idx * num_candidates, scan_lengths)
            + postings[_concat_ranges(list_starts[elements], scan_lengths)]
        )
        pairs, shared = np.unique(pair_keys, return_counts=True)

        is_truncated = scan_lengths < list_lengths[elements]
        num_truncated = np.bincount(query_idx[is_truncated], minlength=len(queries))
        elements, first_unread = (
            elements[is_truncated],
            postings[(list_starts[elements] + scan_lengths)[is_truncated]],
        )
        may_qualify = shared + num_truncated[pairs // num_candidates] >= min_shared
        (a, b), shared = (
            np.divmod(pairs[may_qualify], num_candidates),
            shared[may_qualify],
        )
        pair_idx = np.repeat(np.arange(len(a)), num_truncated[a])
        list_idx = _concat_ranges(
            (np.cumsum(num_truncated) - num_truncated)[a], num_truncated[a]
        )
        probes = elements[list_idx] * num_candidates + b[pair_idx]
        hits = (b[pair_idx] >= first_unread[list_idx]) & (
            index.take(np.searchsorted(index, probes), mode="clip") == probes
        )
        shared = shared + np.bincount(pair_idx[hits], minlength=len(a))

        is_valid = (shared >= min_shared) & (a_ids[queries[a]] != b_ids[b])
        a = a[is_valid]
        b = b[is_valid]
        shared = shared[is_valid]
        union = query_sizes[a] + b_sizes[b] - shared
        order = np.lexsort((b_ids[b], -shared / union, a))
        rank = np.arange(len(a)) - np.searchsorted(a, a)
        top_k = order[rank < size]
        kth = order[rank == size - 1]

        # An unseen set can only share elements with truncated lists, and sorts no earlier than min_unread by (size, ID).
        kth_score = np.zeros(len(queries))
        kth_id = np.zeros_like(queries)
        min_unread = np.full(len(queries), num_candidates - 1)
        kth_score[a[kth]], kth_id[a[kth]] = shared[kth] / union[kth], b_ids[b[kth]]
        np.minimum.at(min_unread, query_idx[is_truncated], first_unread)
        upper_bound = num_truncated / (
            query_sizes + np.maximum(b_sizes[min_unread], num_truncated) - num_truncated
        )
        may_win_tie = (upper_bound == kth_score) & (
            (b_sizes[min_unread] < num_truncated) | (b_ids[min_unread] < kth_id)
        )
        is_unresolved = (num_truncated >= max(min_shared, 1)) & (
            (upper_bound > kth_score) | may_win_tie
        )
        top_k = top_k[~is_unresolved[a[top_k]]]
        results.append(
            np.stack(
                [a_ids[queries[a[top_k]]], b_ids[b[top_k]], shared[top_k], union[top_k]]
            )
        )
        return queries[is_unresolved]

    pending = np.flatnonzero(a_counts)
    depth = max(_INITIAL_DEPTH, size + 1)
    a_list_lengths = list_lengths[a_codes]
    while len(pending):
        # Every candidate found must be probed in each truncated list, which can cost more than a full scan.
        full_scan_cost = np.bincount(a_set_idx, a_list_lengths)
        prefix_scan_cost = np.bincount(a_set_idx, np.minimum(a_list_lengths, depth)) * (
            2 + np.bincount(a_set_idx, a_list_lengths > depth)
        )
        depths = np.where(prefix_scan_cost < full_scan_cost, depth, num_candidates)
        batch_ids = (
            np.cumsum(np.minimum(prefix_scan_cost, full_scan_cost)[pending])
            // _PAIRS_PER_BATCH
        )
        batches = np.split(pending, np.flatnonzero(np.diff(batch_ids)) + 1)
        pending = np.concatenate(
            [search_batch(queries, depths[queries]) for queries in batches]
        )
        depth = 8 * depth
    return pa.table(list(np.hstack(results)), names=["a", "b", "shared", "union"])


def _build_postings(sets: pa.Table, vocabulary: pa.Array) -> tuple[np.ndarray, ...]:
    """Return set IDs and sizes, ordered by size, plus the set index and code of each element in ``vocabulary``."""
    sets = sets.sort_by([("size", "ascending"), ("number", "ascending")])
    set_ids = sets["number"].to_numpy()
    sizes = sets["size"].to_numpy()
    is_first_row = np.diff(set_ids, prepend=0) != 0
    set_idx = np.repeat(
        np.cumsum(is_first_row) - 1, pc.list_value_length(sets["elements"]).to_numpy()
    )
    codes = (
        pc.index_in(pc.list_flatten(sets["elements"]), vocabulary)
        .fill_null(-1)
        .to_numpy()
    )
    return (
        set_ids[is_first_row],
        sizes[is_first_row],
        set_idx[codes >= 0],
        codes[codes >= 0].astype(np.int64),
    )


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )
