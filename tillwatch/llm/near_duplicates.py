"""Group near-duplicate texts with a multi-index Hamming join of b-bit MinHash signatures.

Signatures are split into chunks. If the Hamming distance between two signatures is less than twice
the number of chunks, some chunk has at most one mismatch (Norouzi, Punjani and Fleet, CVPR 2012).
Each chunk is indexed once per possible mismatch position, so every pair within that radius shares
a join key. These pairs form candidate groups, whose edges are verified on the full shingle sets.

Two filters prune pages that only share a template, and neither causes false negatives: members of
oversized buckets are regrouped by their rare shingles, and each pair must pass a similarity bound
computed from its set sketches.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    min_by,
    overlay,
    sequence,
    struct,
    substr,
    substring,
    xxhash64,
)
from xxhash import xxh3_128_digest

from tillwatch.llm.batches import (
    as_bytes,
    lengths_to_offsets,
    extend_hashes,
    concat_ranges,
    row_sums,
    split_batches,
    hash_words,
)
from tillwatch.llm.columns import select_id_and_text, sanitized_text
from tillwatch.llm.linking import ComparatorFactory, link_within_groups, with_components
from tillwatch.llm.rare_shingles import group_by_rare_shingles
from tillwatch.llm.set_outlines import may_reach, build_sketch
from tillwatch.llm.sieve import apply_bloom_filter
from tillwatch.operators.graph import connected_components
from tillwatch.storage.scratch import materialize, scratch_scope

SKETCH_SCHEMA = pa.schema(
    {"n_shingles": pa.int64(), "fingerprint": pa.binary(), "signature": pa.binary()}
)
SHINGLES_PER_STEP = 512


@dataclass(frozen=True)
class HammingIndex:
    """Settings for signatures (``chunks * chunk_length`` 8-bit MinHash values) and tile sizes.

    With the defaults, a pair with a similarity of exactly 0.8 falls outside the radius with a
    probability of about 0.00001, which drops quickly as similarity rises. Lower thresholds need
    shorter chunks. A bucket with more than ``crowded_bucket`` signatures may be split further.
    """

    chunks: int = 32
    chunk_length: int = 6
    crowded_bucket: int = 64
    signatures_per_block: int = 4096
    shingles_per_block: int = 1_000_000

    @property
    def length(self) -> int:
        """The number of MinHash values in a signature, at one byte each."""
        return self.chunks * self.chunk_length

    @property
    def radius(self) -> int:
        """The maximum Hamming distance at which all signature pairs are found."""
        return 2 * self.chunks - 1


def hash_shingles(text: bytes, shingle_words: int) -> np.ndarray:
    """Return sorted, distinct 64-bit shingle hashes. A text with too few words is one shingle."""
    words = hash_words(text)
    width = max(min(shingle_words, len(words)), 1)
    columns = [
        words[offset : len(words) - width + 1 + offset] for offset in range(width)
    ]
    return np.unique_counts(reduce(extend_hashes, columns)).values


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], shingle_words: int, length: int
) -> Iterator[pa.RecordBatch]:
    multipliers = (
        np.random.default_rng(0).integers(1 << 32, size=length, dtype=np.uint32) | 1
    )
    positions = np.arange(length, dtype=np.uint64)

    def sketch_text(text: bytes) -> tuple[int, bytes | None, bytes | None]:
        shingles = hash_shingles(text, shingle_words)
        if not len(shingles):
            return 0, None, None
        odd_hashes = shingles.astype(np.uint32) | 1
        chunks = np.split(
            odd_hashes, range(SHINGLES_PER_STEP, len(odd_hashes), SHINGLES_PER_STEP)
        )
        min_hashes = reduce(
            np.minimum, (np.outer(chunk, multipliers).min(axis=0) for chunk in chunks)
        )
        signature = extend_hashes(min_hashes.astype(np.uint64), positions).astype(
            np.uint8
        )
        return (
            len(shingles),
            xxh3_128_digest(shingles),
            signature.tobytes() + build_sketch(shingles),
        )

    for batch in split_batches(batches):
        sketches = pa.array(
            map(sketch_text, as_bytes(batch["text"])), pa.struct(SKETCH_SCHEMA)
        )
        yield pa.RecordBatch.from_struct_array(sketches).append_column(
            "doc_id", batch["doc_id"]
        )


def _list_shingles(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        shingle_sets = [hash_shingles(text, width) for text in as_bytes(batch["text"])]
        hashes = np.concatenate(shingle_sets).view(np.int64)
        shingles = pa.ListArray.from_arrays(
            lengths_to_offsets(list(map(len, shingle_sets))), hashes
        )
        yield pa.record_batch(
            {"id": batch["id"], "bucket": batch["bucket"], "shingles": shingles}
        )


def _split_by_rare_shingles(
    oversized_members: DataFrame, texts: DataFrame, shingle_words: int, share: Fraction
) -> DataFrame:
    member_texts = apply_bloom_filter(texts, oversized_members, "id").join(
        oversized_members, "id"
    )
    shingle_sets = member_texts.mapInArrow(
        partial(_list_shingles, width=shingle_words),
        "id long, bucket long, shingles array<long>",
    )
    return group_by_rare_shingles(
        materialize(shingle_sets.distinct(), "crowd-shingles"), share
    )


def _make_hamming_comparator(
    signatures: tuple[bytes, ...], index: HammingIndex, refine: ComparatorFactory | None
) -> Callable:
    minhash_bytes = b"".join(signature[: index.length] for signature in signatures)
    signature_matrix = np.frombuffer(minhash_bytes, np.uint8).reshape(-1, index.length)
    pair_filter = refine and refine(
        tuple(signature[index.length :] for signature in signatures)
    )

    def is_similar(query: int, candidates: np.ndarray) -> np.ndarray:
        mismatches = (
            signature_matrix.take(candidates, axis=0) != signature_matrix[query]
        )
        is_match = (
            mismatches.view(np.uint8).sum(axis=1, dtype=np.uint16) <= index.radius
        )
        if pair_filter:
            is_match[is_match] = pair_filter(query, candidates[is_match])
        return is_match

    return is_similar


def _make_jaccard_comparator(
    texts: tuple[bytes, ...], shingle_words: int, share: Fraction
) -> Callable:
    """Build an exact Jaccard comparator from each set's delta against the tile's majority set.

    Two sets have the same symmetric difference as their deltas, and near duplicates have small
    deltas.
    """
    shingle_sets = [hash_shingles(text, shingle_words) for text in texts]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    vocab, doc_freqs = np.unique_counts(np.concatenate(shingle_sets))
    majority = vocab[2 * doc_freqs > len(shingle_sets)]
    deltas = [
        np.setxor1d(shingles, majority, assume_unique=True) for shingles in shingle_sets
    ]
    counts = np.array([len(delta) for delta in deltas])
    codes = vocab.searchsorted(np.concatenate(deltas))
    offsets = lengths_to_offsets(counts)
    marked_by = np.full(len(vocab), -1)

    def is_similar(query: int, candidates: np.ndarray) -> np.ndarray:
        marked_by[codes[offsets[query] : offsets[query + 1]]] = query
        is_shared = (
            marked_by[codes[concat_ranges(offsets[candidates], counts[candidates])]]
            == query
        )
        sym_diff = (
            counts[query]
            + counts[candidates]
            - 2 * row_sums(is_shared, lengths_to_offsets(counts[candidates]))
        )
        intersection = (sizes[query] + sizes[candidates] - sym_diff) // 2
        return (
            intersection * share.denominator
            >= (intersection + sym_diff) * share.numerator
        )

    return is_similar


def hamming_join(
    signatures: DataFrame,
    index: HammingIndex,
    split: Callable[[DataFrame], DataFrame] | None = None,
    refine: ComparatorFactory | None = None,
) -> DataFrame:
    """Return edges connecting all ``id`` pairs whose ``signature`` values are within the radius.

    Callers that need only some of those pairs can prune the search. ``split`` receives the ids in
    oversized buckets, each with its largest ``bucket``, and assigns a ``group`` to each subset that
    must still be compared. ``refine`` filters pairs using the bytes appended to their signatures.
    """
    position = col("place")
    mask_offset = position % index.chunk_length
    chunk = substr("signature", position - mask_offset + 1, lit(index.chunk_length))
    join_key = xxhash64(position, overlay(chunk, lit(b"\x00"), mask_offset + 1))
    # Each signature explodes into many keys, so repartition first instead of relying on input size.
    n_partitions = int(signatures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = (
        signatures.select(
            "id", substring("signature", 1, index.length).alias("signature")
        )
        .repartition(n_partitions, "id")
        .withColumn("place", explode(sequence(lit(0), lit(index.length - 1))))
        .select(join_key.alias("group"), "id")
    )
    shared_keys = materialize(
        keys.groupBy("group").count().filter("count > 1"), "shared-keys"
    )
    members = materialize(
        apply_bloom_filter(keys, shared_keys, "group").join(shared_keys, "group"),
        "bucket-members",
    )
    is_oversized = col("count") > index.crowded_bucket
    if split and not shared_keys.filter(is_oversized).isEmpty():
        largest_bucket = F.max(struct("count", "group")).group.alias("bucket")
        oversized_members = materialize(
            members.filter(is_oversized).groupBy("id").agg(largest_bucket), "crowd"
        )
        unsplit_members = members.join(
            members.join(oversized_members, "id", "anti"), "group", "semi"
        )
        members = materialize(
            unsplit_members.drop("count").union(split(oversized_members)),
            "bucket-members",
        )
    return link_within_groups(
        members.select("group", "id", lit(1).alias("weight")),
        signatures.select("id", col("signature").alias("payload")),
        partial(_make_hamming_comparator, index=index, refine=refine),
        index.signatures_per_block,
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    index: HammingIndex = HammingIndex(),
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    Texts are split on ASCII whitespace, with A to Z lowercased. Documents are linked if the Jaccard
    similarity of their shingle sets is at least ``threshold``. Each component is labelled with its
    minimum id, and that document is kept. Identical sets are deduplicated before the search.

    Null, empty and blank texts have no shingles and never match; long texts are not truncated. Rows
    sharing an id are treated as one document, which can match on any of their texts. Rows with a
    null id never match and are kept. Other columns are ignored, and empty input returns an empty
    DataFrame.
    """
    texts = select_id_and_text(documents)
    with scratch_scope(documents.sparkSession) as persist_result:
        sketches = texts.mapInArrow(
            partial(
                _compute_sketches, shingle_words=shingle_words, length=index.length
            ),
            "n_shingles long, fingerprint binary, signature binary, doc_id long",
        )
        sketches = materialize(sketches, "sketches")
        valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        unique_sketches = valid_sketches.groupBy(*SKETCH_SCHEMA.names).agg(
            F.min("doc_id").alias("id")
        )
        unique_sketches = materialize(unique_sketches, "originals")
        exact_matches = valid_sketches.join(unique_sketches, "fingerprint").select(
            "id", "doc_id"
        )

        min_jaccard = Fraction(threshold).limit_denominator()

        def split_buckets(members: DataFrame) -> DataFrame:
            return _split_by_rare_shingles(
                members, texts.toDF("id", "text"), shingle_words, min_jaccard
            )

        candidate_edges = hamming_join(
            unique_sketches,
            index,
            split_buckets,
            partial(may_reach, threshold=min_jaccard),
        )
        candidate_groups = connected_components(candidate_edges).toDF("id", "group")
        candidates = candidate_groups.join(
            unique_sketches.selectExpr("id", "n_shingles AS weight"), "id"
        )
        verified_edges = link_within_groups(
            materialize(candidates, "neighbours"),
            texts.toDF("id", "payload"),
            partial(
                _make_jaccard_comparator, shingle_words=shingle_words, share=min_jaccard
            ),
            index.shingles_per_block,
        )
        edges = verified_edges.union(
            materialize(exact_matches.filter("doc_id != id"), "copies")
        )
        return persist_result(
            with_components(sketches.select("doc_id", "n_shingles"), edges, "doc_id")
        )


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Return the minimum-id row of each group from ``find_near_duplicate_groups``, unchanged.

    Different texts sharing an id are evaluated separately, and rows with the same id and text are
    deduplicated. All rows with a null id are kept.
    """
    rows = documents.select(col("doc_id").cast("long"), struct("*").alias("row"))
    duplicate_ids = (
        rows.groupBy("doc_id").count().filter("count > 1 AND doc_id IS NOT NULL")
    )
    duplicate_ids = materialize(duplicate_ids, "repeated-ids")
    if duplicate_ids.isEmpty():
        ids_to_drop = (
            find_near_duplicate_groups(documents, **options)
            .filter("NOT kept")
            .select("doc_id")
        )
        return rows.join(materialize(ids_to_drop, "dropped"), "doc_id", "anti").select(
            "row.*"
        )

    rekeyed = rows.join(duplicate_ids, "doc_id", "semi").withColumn(
        "node", xxhash64("doc_id", sanitized_text("row.text"))
    )
    nodes = rows.join(duplicate_ids, "doc_id", "anti").withColumn("node", col("doc_id"))
    nodes = nodes.union(
        materialize(rekeyed.dropDuplicates(["doc_id", "node"]), "renamed")
    )
    groups = find_near_duplicate_groups(
        nodes.selectExpr("node AS doc_id", "row.text"), **options
    )
    canonical_nodes = (
        nodes.join(groups.withColumnRenamed("doc_id", "node"), "node")
        .groupBy("component_id")
        .agg(min_by("node", struct("doc_id", "node")).alias("node"))
    )
    deduplicated = nodes.join(materialize(canonical_nodes, "firsts"), "node", "semi")
    return deduplicated.select("row.*").union(
        rows.filter("doc_id IS NULL").select("row.*")
    )
