"""Iterative graph algorithms implemented with joins and aggregations."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    countDistinct,
    desc,
    greatest,
    least,
    lit,
    posexplode,
    when,
)

from tunetrail.operators.grid import join_edge_values
from tunetrail.operators.joins import anti_join, lookup, semi_join, union_by_name
from tunetrail.operators.ranking import first_per_key, with_row_number
from tunetrail.sources.scratch import materialize, create_scratch_folder

# Virtual node representing all dangling nodes (no outgoing edges) in PageRank; real node IDs start at 1.
_SINK_NODE = 0
_STEPS_PER_CHECKPOINT = 5


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the undirected edges ``(a, b)`` to ``root``, the smallest node in its component.

    Root nodes have no row of their own. Implements the alternating star algorithm of Kiveris et al.,
    "Connected Components in MapReduce and Beyond". Each iteration shortens paths by a constant factor
    and never adds edges, and no task has to hold a node's adjacency list in memory.
    """
    folder = create_scratch_folder(edges.sparkSession, "components")
    oriented_edges = edges.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    links = materialize(
        oriented_edges.filter(col("node") != col("root")).distinct(), folder
    )
    while not _is_star_forest(links):
        links = materialize(_small_star(_large_star(links)), folder)
    return links


def _min_neighbours(links: DataFrame, key: str) -> DataFrame:
    return (
        links.groupBy("node")
        .agg(F.min("root").alias("least"))
        .withColumnRenamed("node", key)
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Replace the smaller endpoint of each link with that endpoint's minimum neighbour."""
    joined = lookup(links, _min_neighbours(links, "root"), "root", "left")
    return joined.select("node", coalesce("least", "root").alias("root"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and all its smaller neighbours to its minimum neighbour."""
    child = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    joined = lookup(links, _min_neighbours(links, "node"), "node")
    return joined.select(child.alias("node"), col("least").alias("root")).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node that points to a root appears in exactly one link."""
    endpoints = links.select(posexplode(array("node", "root")).alias("side", "name"))
    degrees = endpoints.groupBy("name").agg(
        F.min("side").alias("side"), F.count("*").alias("links")
    )
    return degrees.filter((col("side") == 0) & (col("links") > 1)).isEmpty()


def page_rank(edges: DataFrame, steps: int, damping: float = 0.85) -> DataFrame:
    """Compute weighted PageRank over ``(source, target, weight)`` edges.

    Returns ``node``, ``in_weight`` and ``rank``. Ranks are initialized uniformly, and dangling nodes
    distribute their rank uniformly to all nodes. Dangling nodes are lumped into one sink node (Ipsen and
    Selee, "PageRank Computation, with Special Attention to Dangling Nodes"), so each iteration is one join
    and one aggregation and needs no global sum from the previous iteration.
    """
    folder = create_scratch_folder(edges.sparkSession, "page-rank")
    edges = materialize(edges, folder)
    outgoing = edges.select(
        col("source").alias("name"), col("weight").alias("out_weight")
    )
    incoming = edges.select(
        col("target").alias("name"), col("weight").alias("in_weight")
    )
    totals = [
        coalesce(F.sum(weight), lit(0)).alias(weight)
        for weight in ("in_weight", "out_weight")
    ]
    nodes = with_row_number(
        union_by_name([outgoing, incoming]).groupBy("name").agg(*totals),
        ["name"],
        "node",
    )
    node_count = nodes.count()
    transitions = materialize(
        _build_transition_weights(edges, nodes, node_count, folder), folder
    )

    is_sink = col("node") == _SINK_NODE
    contribution = col("share") * (
        damping * col("rank") + when(is_sink, 1 - damping).otherwise(0)
    )
    ranks = transitions.filter(is_sink).select(
        col("target").alias("node"), col("share").alias("rank")
    )
    for step in range(1, steps + 1):
        messages = join_edge_values(transitions, ranks, "node", "target", node_count)
        ranks = messages.groupBy(col("target").alias("node")).agg(
            F.sum(contribution).alias("rank")
        )
        if step % _STEPS_PER_CHECKPOINT == 0:
            ranks = materialize(ranks, folder)
    return nodes.join(ranks, "node").select(
        col("name").alias("node"), "in_weight", "rank"
    )


def _build_transition_weights(
    edges: DataFrame, nodes: DataFrame, node_count: int, folder: str
) -> DataFrame:
    """Return the ``share`` of each ``node``'s rank that goes to each ``target``, including the sink node."""
    out_edges = lookup(edges.withColumnRenamed("source", "name"), nodes, "name").select(
        "node",
        col("target").alias("name"),
        (col("weight") / col("out_weight")).alias("share"),
    )
    edge_shares = lookup(
        out_edges, nodes.select("name", col("node").alias("target")), "name"
    ).drop("name")
    sink = lit(_SINK_NODE).alias("node")
    uniform_shares = nodes.select(
        sink, col("node").alias("target"), lit(1 / max(node_count, 1)).alias("share")
    )
    shares = materialize(edge_shares, folder).unionByName(uniform_shares)

    dangling_nodes = nodes.filter(col("out_weight") == 0).select(
        col("node").alias("target")
    )
    sink_self_loop = edges.sparkSession.range(1).select(sink, lit(0.0).alias("share"))
    sink_inflows = union_by_name(
        [semi_join(shares, dangling_nodes, "target"), sink_self_loop]
    ).groupBy("node")
    return shares.unionByName(
        sink_inflows.agg(lit(_SINK_NODE).alias("target"), F.sum("share").alias("share"))
    )


def propagate_labels(memberships: DataFrame, seeds: DataFrame) -> DataFrame:
    """Assign each unlabelled node the most common label among its neighbours, breadth-first.

    ``memberships`` holds distinct ``(group, node)`` rows, and nodes that share a group are neighbours.
    ``seeds`` holds distinct ``(node, label)`` rows. Returns every unseeded node with its ``label``, the
    iteration that assigned it (``wave``) and the label's ``votes``, all null if the node is unreachable.

    A node is labelled as soon as one neighbour is, so only the frontier from the previous iteration can vote.
    Each group therefore contributes to only one iteration, and no up-front self-join of its members is needed.
    """
    spark = memberships.sparkSession
    folder = create_scratch_folder(spark, "labels")
    memberships = materialize(memberships, folder)
    unseeded = materialize(
        anti_join(memberships, seeds.select("node").distinct(), "node"), folder
    )

    labels_path = f"{folder}/waves"
    unlabelled, frontier = unseeded, seeds
    for iteration in count(1):
        votes = lookup(memberships, frontier, "node").select(
            "group", col("node").alias("voter"), "label"
        )
        vote_counts = (
            lookup(unlabelled, votes, "group")
            .groupBy("node", "label")
            .agg(countDistinct("voter").alias("votes"))
        )
        top_labels = first_per_key(
            vote_counts, ["node"], [desc("votes"), "label"]
        ).withColumn("wave", lit(iteration))
        frontier = materialize(top_labels, labels_path)
        labelled = spark.read.schema(top_labels.schema).parquet(
            labels_path, recursiveFileLookup=True
        )
        if frontier.isEmpty():
            return unseeded.select("node").distinct().join(labelled, "node", "left")
        unlabelled = anti_join(unseeded, labelled, "node")
