"""Group near-duplicate embeddings with a product-quantised index and an exact cosine rerank.

Nearby inverted lists form a region, and each vector is shuffled once to every region it probes.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_union,
    ceil,
    col,
    count,
    count_if,
    desc,
    exists,
    explode,
    first,
    floor,
    forall,
    greatest,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from tillwatch.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
)
from tillwatch.llm.linking import with_components
from tillwatch.llm.quantisation import ROWS_PER_BATCH, Quantiser, exact_margin
from tillwatch.operators.graph import find_local_components
from tillwatch.storage.scratch import materialize, scratch_scope

CELL_KEY = ["label", "dimensions", "region"]
# Per vector and tile: its link count and the root of its local connected component.
SEARCH_RESULT_SCHEMA = "id long, found long, reaches long"
# Allows for rounding error in the single-precision distance tables.
LOOKUP_TABLE_TOLERANCE = 2e-3
PAIRS_PER_STEP = 1 << 20


@dataclass(frozen=True)
class _VectorIndex:
    """A quantiser, the ``dimensions`` that it was fitted on, and the size of its regions."""

    quantiser: Quantiser
    dimensions: int
    lists_per_region: int


def _to_matrix(list_array: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    return pc.list_flatten(list_array).to_numpy().reshape(-1, width)


def _normalize_vectors(
    vectors: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    """L2-normalise vectors in double precision, rescaling first so squaring cannot overflow."""
    scaled = _to_matrix(vectors, dimensions).astype(np.float64)
    scaled /= np.abs(scaled).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _select_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Select one valid vector per id, with a 128-bit fingerprint of the vector and its label."""
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = exists("embedding", lambda value: value != 0)
    hashes = [xxhash64(lit(seed), "vector") for seed in range(2)]
    return (
        embeddings.select(col("vec_id").cast("long"), "label", "embedding")
        .dropna()
        .filter(is_finite & is_nonzero)
        .groupBy("vec_id")
        .agg(F.max(struct("label", "embedding")).alias("vector"))
        .select("vec_id", "vector", struct(*hashes).alias("fingerprint"))
    )


def _fit_index(
    vectors: DataFrame,
    sample_rows: int,
    tile_rows: int,
    threshold: float,
    recall: float,
) -> _VectorIndex | None:
    """Fit an index sized for the largest (label, dimensions) group; return None for empty input."""
    group_sizes = vectors.groupBy("label", "dimensions").count()
    largest = group_sizes.orderBy(desc("count"), "dimensions").first()
    if largest is None:
        return None
    same_dim_vectors = vectors.filter(col("dimensions") == largest.dimensions)
    sample_key = shiftrightunsigned(xxhash64("id"), 1) / float(2**63)
    sample = (
        same_dim_vectors.filter(sample_key <= sample_rows / same_dim_vectors.count())
        .orderBy(sample_key)
        .limit(sample_rows)
    )
    unit_vectors = _normalize_vectors(
        sample.select("embedding").toArrow()["embedding"], largest.dimensions
    )
    n_lists = max(min(isqrt(largest["count"]), len(unit_vectors) // 8), 1)
    lists_per_region = max(tile_rows * n_lists // (2 * largest["count"]), 1)
    quantiser = Quantiser.fit(unit_vectors, n_lists, threshold, recall)
    return _VectorIndex(quantiser, largest.dimensions, lists_per_region)


def _encode_vectors(
    batches: Iterator[pa.RecordBatch], index: _VectorIndex, threshold: float
) -> Iterator[pa.RecordBatch]:
    # The margin was not calibrated for other dimensionalities, so those use the safe exact margin.
    fallback_quantiser = replace(index.quantiser, margin=exact_margin(threshold))
    chunks = (
        b[i : i + ROWS_PER_BATCH]
        for b in batches
        for i in range(0, len(b), ROWS_PER_BATCH)
    )
    for chunk in chunks:
        for dimensions in chunk["dimensions"].unique().to_pylist():
            quantiser = (
                index.quantiser
                if dimensions == index.dimensions
                else fallback_quantiser
            )
            rows = chunk.filter(pc.equal(chunk["dimensions"], dimensions))
            unit_vectors = _normalize_vectors(rows["embedding"], dimensions)
            assigned_lists, probe_mask = quantiser.route(unit_vectors)
            codes, errors = quantiser.encode(unit_vectors, assigned_lists)
            code_offsets = np.arange(len(rows) + 1) * codes.shape[1]
            probed_lists = probe_mask.nonzero()[1].astype(np.int32)
            yield (
                rows.append_column("home", pa.array(assigned_lists, pa.int32()))
                .append_column(
                    "probes",
                    pa.ListArray.from_arrays(
                        lengths_to_offsets(probe_mask.sum(1)), probed_lists
                    ),
                )
                .append_column("codes", to_binary_array(codes.ravel(), code_offsets))
                .append_column("error", pa.array(errors))
            )


def _assign_tiles(
    encoded: DataFrame, lists_per_region: int, tile_rows: int
) -> DataFrame:
    """Assign each vector to its probed regions as a query, and to its own region as a member.

    Skewed regions are split into a grid of tiles, one per pair of query block and member block.
    """

    def get_region(list_id: Column) -> Column:
        return floor(list_id / lists_per_region)

    regions = array_distinct(transform("probes", get_region))
    assignments = encoded.withColumn("region", explode(regions))
    is_own_region = col("region") == get_region(col("home"))
    grids = assignments.groupBy(*CELL_KEY).agg(
        ceil(count("*") / tile_rows).alias("rows"),
        ceil(greatest(count_if(is_own_region), lit(1)) / tile_rows).alias("columns"),
    )
    row, column = (
        pmod(xxhash64("id", lit(axis)), axis) for axis in ("rows", "columns")
    )
    width = col("columns")
    query_tiles = sequence(row * width, (row + 1) * width - 1)
    member_tiles = sequence(column, col("rows") * width - 1, width)
    tiles = when(is_own_region, array_union(query_tiles, member_tiles)).otherwise(
        query_tiles
    )
    is_member = is_own_region & (col("tile") % width == column)
    return (
        assignments.join(
            materialize(grids.filter("rows > 1"), "grids"), CELL_KEY, "left"
        )
        .fillna(1, ["rows", "columns"])
        .withColumn("tile", explode(tiles))
        .withColumns(
            {"is_query": floor(col("tile") / width) == row, "is_member": is_member}
        )
        .drop("rows", "columns")
    )


def _find_linked_pairs(
    tile: pa.Table, probe_mask: np.ndarray, quantiser: Quantiser, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of linked (member, query) pairs for each inverted list, as tile row indices.

    A member is pruned before reranking only if its code is too distant even after allowing for
    quantisation error, so quantisation causes no false negatives.
    """
    unit_vectors = _normalize_vectors(tile["embedding"], tile["dimensions"][0].as_py())
    codes = get_bytes_and_offsets(tile["codes"].combine_chunks())[0].reshape(
        len(tile), -1
    )
    max_distances = (
        np.sqrt(2 - 2 * threshold) + tile["error"].to_numpy() + LOOKUP_TABLE_TOLERANCE
    )
    assigned_lists, is_member, is_query = (
        tile[c].to_numpy() for c in ("home", "is_member", "is_query")
    )
    for list_id in np.unique(assigned_lists[is_member]):
        members = np.flatnonzero(is_member & (assigned_lists == list_id))
        queries = np.flatnonzero(is_query & probe_mask[:, list_id])
        for query_batch in np.array_split(
            queries, len(members) * len(queries) // PAIRS_PER_STEP + 1
        ):
            distances = quantiser.distances(
                unit_vectors[query_batch], list_id, codes[members]
            )
            is_near = distances <= max_distances[members, None]
            candidate_members = members[is_near.any(axis=1)]
            candidate_queries = query_batch[is_near.any(axis=0)]
            member, query = np.nonzero(
                unit_vectors[candidate_members] @ unit_vectors[candidate_queries].T
                >= threshold
            )
            yield candidate_members[member], candidate_queries[query]


def _search_tile(tile: pa.Table, quantiser: Quantiser, threshold: float) -> pa.Table:
    """Compute link counts and local connected components for one tile.

    A pair counts for its query, and also for its member if that does not probe the query's list.
    """
    ids, assigned_lists, copies = (
        tile[name].to_numpy() for name in ("id", "home", "copies")
    )
    probes = tile["probes"].combine_chunks()
    probe_mask = np.zeros((len(tile), len(quantiser.centroids)), bool)
    probe_mask[
        probes.value_parent_indices().to_numpy(), probes.flatten().to_numpy()
    ] = True
    link_counts = np.zeros(len(tile))
    roots = np.arange(len(tile))
    for member, query in _find_linked_pairs(tile, probe_mask, quantiser, threshold):
        link_counts += np.bincount(query, copies[member], len(tile))
        link_counts += np.bincount(
            member,
            copies[query] * ~probe_mask[member, assigned_lists[query]],
            len(tile),
        )
        roots = find_local_components(len(tile), roots[member], roots[query])[roots]
    results = pa.table(
        {"id": ids, "found": link_counts.astype(np.int64), "reaches": ids[roots]}
    )
    return results.filter((link_counts > 0) | (ids[roots] != ids))


def _search_index(
    vectors: DataFrame, index: _VectorIndex | None, threshold: float, tile_rows: int
) -> DataFrame:
    if index is None:
        return vectors.sparkSession.createDataFrame([], SEARCH_RESULT_SCHEMA)
    input_schema = ", ".join(f"{name} {dtype}" for name, dtype in vectors.dtypes)
    encoded = vectors.mapInArrow(
        partial(_encode_vectors, index=index, threshold=threshold),
        f"{input_schema}, home int, probes array<int>, codes binary, error float",
    )
    return (
        _assign_tiles(materialize(encoded, "index"), index.lists_per_region, tile_rows)
        .groupBy(*CELL_KEY, "tile")
        .applyInArrow(
            lambda tile: _search_tile(tile, index.quantiser, threshold),
            SEARCH_RESULT_SCHEMA,
        )
    )


def find_embedding_duplicate_groups(
    embeddings: DataFrame,
    threshold: float = 0.93,
    recall: float = 0.999,
    sample_rows: int = 32_768,
    tile_rows: int = 4096,
) -> DataFrame:
    """Return each row's ``vec_id``, ``n_links``, ``component_id`` and ``kept`` flag.

    Two ``embedding`` vectors with the same ``label`` and length are linked if the search finds
    them with a double-precision cosine similarity of at least ``threshold``. Each connected
    component is identified by its smallest id, and that vector is kept. The index is fitted on at
    most ``sample_rows`` vectors, which also caps its list count at an eighth of that, but it
    indexes every vector. With a ``recall`` of 1 it probes every list that could contain a
    neighbour, so the result is exact. Otherwise it probes enough lists to reach that recall for
    neighbours exactly at the threshold, along directions in which the data varies. Identical
    vectors are searched once, and each task holds about ``tile_rows`` queries and members.

    A row is kept with no links if its id, label or vector is null, or its vector is empty, zero or
    has a null or non-finite element. Rows that share an id are deduplicated to their greatest valid
    vector, and all get its result. Other columns are ignored, and empty input gives empty output.
    """
    if not -1 < threshold < 1:
        raise ValueError("the threshold must lie strictly between -1 and 1")
    with scratch_scope(embeddings.sparkSession) as persist_result:
        valid_vectors = materialize(_select_valid_vectors(embeddings), "usable")
        deduplicated = valid_vectors.groupBy("fingerprint").agg(
            F.min("vec_id").alias("id"),
            count("*").alias("copies"),
            first("vector").alias("v"),
        )
        deduplicated = materialize(deduplicated, "originals")
        vectors = deduplicated.select(
            "id", "copies", "v.*", size("v.embedding").alias("dimensions")
        )
        index = _fit_index(vectors, sample_rows, tile_rows, threshold, recall)
        search_results = materialize(
            _search_index(vectors, index, threshold, tile_rows), "findings"
        )

        canonical_ids = materialize(
            valid_vectors.join(deduplicated, "fingerprint").select("vec_id", "id"),
            "copies",
        )
        edges = canonical_ids.union(search_results.select("id", "reaches")).toDF(
            "src", "dst"
        )
        # Subtract each vector's self-match.
        degrees = search_results.groupBy("id").agg(
            (F.sum("found") - 1).alias("n_links")
        )
        degrees = canonical_ids.join(materialize(degrees, "degrees"), "id").drop("id")
        vertices = embeddings.select(col("vec_id").cast("long")).join(
            degrees, "vec_id", "left"
        )
        return persist_result(
            with_components(
                vertices.fillna(0, "n_links"), edges.filter("src != dst"), "vec_id"
            )
        )
