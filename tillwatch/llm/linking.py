"""Link similar members of candidate groups without materialising all pairs in a group.

Groups are compared in tiles of bounded size, and each tile returns only a spanning forest of its
edges. The connected components are the same as if every similar pair had been returned.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillwatch.llm.batches import as_bytes
from tillwatch.llm.sieve import apply_bloom_filter
from tillwatch.operators.graph import connected_components
from tillwatch.storage.scratch import materialize

# Takes a tile's payloads and returns a predicate comparing one member with an array of candidates.
ComparatorFactory = Callable[
    [tuple[bytes, ...]], Callable[[int, np.ndarray], np.ndarray]
]
LINKS_PER_BATCH = 65_536


def with_components(df: DataFrame, edges: DataFrame, key: str) -> DataFrame:
    """Add ``component_id`` (the component's minimum ``key``) and ``kept`` (true for that key)."""
    components = connected_components(edges)
    min_ids = components.groupBy("component").agg(F.min("node").alias("component_id"))
    labelled = components.join(materialize(min_ids, "smallest"), "component")
    return (
        df.join(labelled.select(col("node").alias(key), "component_id"), key, "left")
        .withColumn("component_id", coalesce("component_id", key))
        .withColumn("kept", col(key).eqNullSafe(col("component_id")))
    )


def _find_spanning_links(size: int, is_similar: Callable) -> Iterator[tuple[int, int]]:
    """Yield a spanning forest by breadth-first search, comparing only with unvisited members."""
    unvisited = np.arange(size)
    while len(unvisited) > 1:
        component, unvisited = [unvisited[0]], unvisited[1:]
        for member in component:
            is_match = is_similar(member, unvisited)
            component.extend(unvisited[is_match])
            if not len(unvisited := unvisited[~is_match]):
                break
        yield from ((component[0], member) for member in component[1:])


def _search_tiles(
    batches: Iterator[pa.RecordBatch], compare: ComparatorFactory
) -> Iterator[pa.RecordBatch]:
    def iter_edges() -> Iterator[tuple[int, int]]:
        rows = (
            row
            for batch in batches
            for row in zip(
                *(batch[name].to_numpy() for name in ("tile", "id")), as_bytes(batch[2])
            )
        )
        for _, tile in groupby(rows, itemgetter(0)):
            _, ids, payloads = zip(*tile, strict=True)
            yield from (
                (ids[a], ids[b])
                for a, b in _find_spanning_links(len(ids), compare(payloads))
            )

    for edge_batch in batched(iter_edges(), LINKS_PER_BATCH):
        src, dst = np.array(edge_batch, np.int64).T
        yield pa.record_batch({"src": src, "dst": dst})


def _link_tiles(
    placed: DataFrame, payloads: DataFrame, compare: ComparatorFactory
) -> DataFrame:
    """Find edges in each ``tile`` of each ``group``, deduplicating tiles with the same members."""
    tiles = materialize(
        placed.groupBy("group", "tile")
        .agg(sort_array(collect_list("id")).alias("ids"))
        .filter(F.size("ids") > 1)
        .select("ids")
        .distinct()
        .select(xxhash64("ids").alias("tile"), explode("ids").alias("id")),
        "tiles",
    )
    edges = (
        tiles.join(apply_bloom_filter(payloads, tiles, "id"), "id")
        .select("tile", "id", "payload")
        .repartition("tile")
        .sortWithinPartitions("tile", "id")
        .mapInArrow(partial(_search_tiles, compare=compare), "src long, dst long")
    )
    return materialize(edges.distinct(), "links")


def _block_index(n_blocks: Column | str, seed: int) -> Column:
    return pmod(xxhash64("id", lit(seed)), n_blocks)


def _build_remaining_tiles(
    members: DataFrame, edges: DataFrame, capacity: int
) -> DataFrame:
    """Build tiles covering all pairs in a group except those within its largest known component.

    Members outside that component are hashed into the first ``loose`` blocks. Each of those blocks
    is paired with itself and with every later block.
    """
    members = materialize(with_components(members, edges, "id"), "crowded-members")
    component_weights = members.groupBy("group", "component_id").agg(
        F.sum("weight").alias("weight")
    )
    layout = component_weights.groupBy("group").agg(
        F.max(struct("weight", "component_id")).component_id.alias("largest"),
        ceil((F.sum("weight") - F.max("weight")) / capacity).alias("loose"),
        ceil(F.max("weight") / capacity).alias("settled"),
    )
    in_largest = col("component_id") == col("largest")
    block_id = when(in_largest, col("loose") + _block_index("settled", 2)).otherwise(
        _block_index("loose", 2)
    )
    n_paired_blocks = col("loose") + when(in_largest, 0).otherwise(col("settled"))
    return (
        members.join(materialize(layout.filter("loose > 0"), "layout"), "group")
        .withColumn("other", explode(sequence(lit(0), n_paired_blocks - 1)))
        .select("group", "id", sort_array(array(block_id, "other")).alias("tile"))
    )


def link_within_groups(
    members: DataFrame, payloads: DataFrame, compare: ComparatorFactory, capacity: int
) -> DataFrame:
    """Return edges (``src``, ``dst``) that connect all similar members of each group.

    ``members`` has ``group``, ``id`` and a positive ``weight``. ``payloads`` has ``id`` and the
    ``payload`` passed to ``compare``. Both DataFrames are read more than once.

    A group whose total weight exceeds ``capacity`` is first hash-partitioned into blocks of about
    that weight with two independent seeds, which connects a large cluster of duplicates at linear
    cost. Only members left outside the largest component are then compared with all the others.
    """
    block_counts = members.groupBy("group").agg(
        ceil(F.sum("weight") / capacity).alias("blocks")
    )
    oversized_groups = materialize(block_counts.filter("blocks > 1"), "crowded-groups")

    block_ids = array(
        _block_index("blocks", 0), col("blocks") + _block_index("blocks", 1)
    )
    tiles = when(col("blocks").isNull(), array(lit(0))).otherwise(block_ids)
    sized_members = members.join(oversized_groups, "group", "left")
    edges = _link_tiles(
        sized_members.withColumn("tile", explode(tiles)), payloads, compare
    )
    if oversized_groups.isEmpty():
        return edges
    oversized_members = members.join(oversized_groups, "group", "semi")
    return edges.union(
        _link_tiles(
            _build_remaining_tiles(oversized_members, edges, capacity),
            payloads,
            compare,
        )
    )
