"""Algorithms for undirected graphs stored as edge lists with same-typed ``src`` and ``dst`` columns.

Every step aggregates map-side before its shuffle, so the edges of a high-degree node never end up
in a single task. Each step's result is materialized to shared scratch storage.
"""

import sys
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    lit,
    min_by,
    stack,
    struct,
    xxhash64,
)

from tillwatch.frames import union_all
from tillwatch.session import rows_per_task
from tillwatch.storage.scratch import materialize

# Pickle this module by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EDGE_COLUMNS = ("src", "dst")

# If distances do not converge within this many rounds, solve a reduced graph first.
PLAIN_ROUNDS = 6


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    return edges.select(stack(lit(2), "src", "dst", "dst", "src").alias("src", "dst"))


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component label, if it has one."""
    label_lookup = labels.toDF("_node", "_label")
    return (
        df.join(label_lookup, col(column) == col("_node"), "left")
        .withColumn(column, coalesce("_label", column))
        .drop("_node", "_label")
    )


def find_local_components(
    size: int, src_ids: np.ndarray, dst_ids: np.ndarray
) -> np.ndarray:
    """Map nodes 0 to ``size - 1`` of one task's edges to the lowest node ID in their component."""
    parents = np.arange(size)
    while len(src_ids):
        np.minimum.at(
            parents, np.maximum(src_ids, dst_ids), np.minimum(src_ids, dst_ids)
        )
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        unmerged = parents[src_ids] != parents[dst_ids]
        src_ids = parents[src_ids[unmerged]]
        dst_ids = parents[dst_ids[unmerged]]
    return parents


def _chunk_batches(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[pa.Table]:
    """Regroup a task's record batches into tables of at most ``limit`` rows."""
    buffer, row_count = [], 0
    for batch in batches:
        while row_count + len(batch) >= limit:
            yield pa.Table.from_batches([*buffer, batch[: limit - row_count]])
            buffer, row_count, batch = [], 0, batch[limit - row_count :]
        buffer.append(batch)
        row_count += len(batch)
    if row_count:
        yield pa.Table.from_batches(buffer)


def _find_local_roots(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    for edges in _chunk_batches(batches, limit):
        endpoints = pa.concat_arrays([*edges["src"].chunks, *edges["dst"].chunks])
        rank_order = np.argsort(np.concatenate([edges["src_rank"], edges["dst_rank"]]))
        encoded = endpoints.take(rank_order).dictionary_encode()
        node_ids = np.empty(len(endpoints), np.int64)
        node_ids[rank_order] = encoded.indices.to_numpy()
        nodes = encoded.dictionary
        roots = find_local_components(len(nodes), *node_ids.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "root": nodes.take(roots)})


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component``, identified by an arbitrary member node.

    Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020). Edges are processed in
    chunks of bounded size. Each node merges into the node with the lowest hash that it can reach
    within a chunk, with a new hash seed per iteration. The graph shrinks by at least a constant
    fraction per iteration until no edges remain, so even a long chain converges in a logarithmic
    number of iterations. A high-degree node emits one row per chunk. ``edges`` is read twice.
    """
    limit = rows_per_task(edges.sparkSession)
    node_type = edges.schema["src"].dataType.simpleString()
    merges, edge_count = [], edges.count()
    while edge_count or not merges:
        seed = lit(len(merges))
        merged = (
            edges.coalesce(max(ceil(edge_count / limit), 1))
            .select(
                *EDGE_COLUMNS,
                *[xxhash64(name, seed).alias(f"{name}_rank") for name in EDGE_COLUMNS],
            )
            .mapInArrow(
                partial(_find_local_roots, limit=limit),
                f"node {node_type}, root {node_type}",
            )
            .groupBy("node")
            .agg(
                min_by("root", xxhash64("root", seed)).alias("component"),
                collect_set("root").alias("roots"),
            )
        )
        merged = materialize(merged, "merges")
        merges.append(merged.drop("roots"))
        contracted = merged.select(
            col("component").alias("src"), explode("roots").alias("dst")
        )
        edges = materialize(contracted.filter("src != dst").distinct(), "edges")
        edge_count = edges.count()

    labels = merges.pop()
    for merged in reversed(merges):
        labels = materialize(_relabel(merged, "component", labels), "components")
    return labels


def _walks_to_junctions(arcs: DataFrame, sources: DataFrame) -> DataFrame:
    """Extend each arc to the next junction (source, branch node or leaf), summing ``length``.

    Uses pointer jumping, so unfinished walks double in each iteration. Walks on a cycle with no
    junction are dropped once their hop count exceeds the number of arcs.
    """
    chain_nodes = arcs.groupBy("dst").count().filter("count = 2")
    chain_nodes = chain_nodes.join(sources.toDF("dst"), "dst", "anti")
    walks = arcs.join(materialize(chain_nodes, "passages"), "dst", "left").selectExpr(
        "src",
        "dst AS second",
        "src AS before_last",
        "dst",
        "length",
        "count IS NULL AS ended",
    )
    walks = materialize(walks, "walks")
    for _ in range(arcs.count().bit_length()):
        if (unfinished := walks.filter("NOT ended")).isEmpty():
            break
        extended = (
            unfinished.alias("a")
            .join(walks.alias("b"), expr("a.dst = b.src AND a.before_last != b.second"))
            .selectExpr(
                "a.src",
                "a.second",
                "b.before_last",
                "b.dst",
                "a.length + b.length",
                "b.ended",
            )
        )
        walks = materialize(walks.filter("ended").union(extended), "walks")
    return walks.filter("ended").select("src", "dst", "length")


def _select_nearest_source(candidates: DataFrame) -> DataFrame:
    nearest = F.min(struct(*candidates.drop("node").columns))
    return (
        candidates.groupBy("node").agg(nearest.alias("best")).select("node", "best.*")
    )


def _spread(
    distances: DataFrame, walks: DataFrame, rounds: Iterable
) -> tuple[DataFrame, bool]:
    """Relax distances along walks, writing only improvements. Return ``(distances, converged)``."""
    layers = [distances]
    for _ in rounds:
        candidates = walks.join(layers[-1], col("dst") == col("node"))
        combined = union_all(layers).withColumn("fresh", lit(False))
        combined = combined.union(
            candidates.selectExpr("src", "distance + length", "source", "true")
        )
        frontier = materialize(
            _select_nearest_source(combined).filter("fresh").drop("fresh"), "frontier"
        )
        if frontier.isEmpty():
            return _select_nearest_source(union_all(layers)), True
        if len(layers) > PLAIN_ROUNDS:
            layers = [
                materialize(_select_nearest_source(union_all(layers)), "distances")
            ]
        layers.append(frontier)
    return _select_nearest_source(union_all(layers)), False


def _prune_dead_ends(junction_arcs: DataFrame, sources: DataFrame) -> DataFrame:
    """Keep the shortest arc between each pair of junctions and drop leaves that are not sources."""
    shortest = (
        junction_arcs.filter("src != dst")
        .groupBy(*EDGE_COLUMNS)
        .agg(F.min("length").alias("length"))
    )
    shortest = materialize(shortest, "bridges")
    leaves = shortest.groupBy("dst").count().filter("count = 1").select("dst")
    leaves = materialize(leaves.join(sources.toDF("dst"), "dst", "anti"), "dead-ends")
    pruned = shortest.join(leaves, "dst", "anti").join(
        leaves.toDF("src"), "src", "anti"
    )
    return materialize(pruned, "arcs")


def _compute_distances(arcs: DataFrame, start: DataFrame, max_depth: int) -> DataFrame:
    sources = start.select("node")
    walks = _walks_to_junctions(arcs, sources)
    distances, converged = _spread(start, walks, range(PLAIN_ROUNDS))
    if converged:
        return distances
    junction_arcs = walks.join(walks.selectExpr("dst AS src").distinct(), "src", "semi")
    if (
        max_depth
        and (pruned := _prune_dead_ends(junction_arcs, sources)).count()
        < junction_arcs.count()
    ):
        distances = _select_nearest_source(
            distances.union(_compute_distances(pruned, start, max_depth - 1))
        )
    return _spread(materialize(distances, "distances"), walks, count())[0]


def nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable ``node`` with its nearest ``source`` and the ``distance`` to it.

    Ties go to the smallest source. ``sources`` must have one column of distinct nodes. Chains are
    contracted in a number of steps logarithmic in their length, then distances propagate between
    junctions. If convergence is slow, leaves are pruned, which turns branches into chains, and the
    reduced graph is solved first. After that, only branch nodes on cycles can cost a round each.
    """
    start = sources.toDF("node").selectExpr("node", "0 AS distance", "node AS source")
    arcs = (
        _symmetrise_edges(edges)
        .filter("src != dst")
        .distinct()
        .withColumn("length", lit(1))
    )
    arcs = materialize(arcs, "arcs")
    return _compute_distances(
        arcs, materialize(start, "distances"), arcs.count().bit_length()
    )


def propagate_bipartite(
    edges: DataFrame, start: DataFrame, steps: int, damping: float
) -> tuple[DataFrame, DataFrame]:
    """Run personalised PageRank on a bipartite graph of ``src`` and ``dst`` nodes.

    ``edges`` must be distinct and have a ``weight``; they are read in every iteration. ``start``
    holds the initial ``score`` of a subset of ``src`` nodes, keyed by ``node``. Returns the scores
    of all ``src`` nodes and all ``dst`` nodes after ``steps`` iterations (must be at least one).

    The result is a weighted sum of the scores propagated from ``start`` at each step. These
    alternate between the two sides, so each iteration follows the edges in one direction only.
    """
    strengths = edges.groupBy(col("src").alias("node")).agg(
        F.sum("weight").alias("strength")
    )
    scores_by_step = [
        materialize(strengths.join(start, "node", "left").fillna(0.0, "score"), "wave")
    ]
    for step in range(steps):
        from_column = EDGE_COLUMNS[step % 2]
        to_column = EDGE_COLUMNS[1 - step % 2]
        scores = (
            edges.join(scores_by_step[-1], col(from_column) == col("node"))
            .groupBy(col(to_column).alias("node"))
            .agg(
                F.sum("weight").alias("strength"),
                F.sum(col("score") * col("weight") / col("strength")).alias("score"),
            )
        )
        scores_by_step.append(materialize(scores, "wave"))

    step_weights = [(1 - damping) * damping**step for step in range(steps)] + [
        damping**steps
    ]
    weighted_scores = [
        scores.select("node", (col("score") * weight).alias("score"))
        for scores, weight in zip(scores_by_step, step_weights, strict=True)
    ]
    src_scores, dst_scores = (
        union_all(weighted_scores[side::2])
        .groupBy("node")
        .agg(F.sum("score").alias("score"))
        for side in (0, 1)
    )
    return src_scores, dst_scores
