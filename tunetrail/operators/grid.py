"""2D edge partitioning for joining node values to edges without shuffling one value per edge."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, sequence

_CELL = "_cell"

# Maximum number of source values, and of per-target partial sums, held by one task.
_NODES_PER_BLOCK = 2_000_000


def join_edge_values(
    edges: DataFrame, node_values: DataFrame, source: str, target: str, node_count: int
) -> DataFrame:
    """Join each edge to the ``node_values`` of its ``source``, in preparation for an aggregation by ``target``.

    Node IDs must be consecutive integers and are assigned to blocks by modulo. Each task handles the edges from one
    block to another, so a node's value and its partial sum are each shuffled once per block, regardless of its
    degree. Iterations within one query plan that use the same edges reuse a single shuffle of them.
    """
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(
        2, round(math.sqrt(parallelism)), math.ceil(node_count / _NODES_PER_BLOCK)
    )
    first_cell = (col(source) % num_blocks * num_blocks).cast("int")
    cell_edges = edges.dropna(subset=[source, target]).withColumn(
        _CELL, first_cell + (col(target) % num_blocks).cast("int")
    )
    cell_values = node_values.withColumn(
        _CELL, explode(sequence(first_cell, first_cell + num_blocks - 1))
    )
    cell_edges, cell_values = (
        df.repartitionById(num_blocks**2, _CELL) for df in (cell_edges, cell_values)
    )
    return cell_edges.join(cell_values.hint("shuffle_hash"), [_CELL, source]).drop(
        _CELL
    )
