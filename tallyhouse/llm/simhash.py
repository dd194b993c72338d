"""Near-duplicate detection using SimHash with pigeonhole blocking (Manku, Jain and Das Sarma, 2007).

When split into blocks of bits, fingerprints that differ in at most d bits agree on all but at most d blocks.
Distinct fingerprints are bucketed on every such combination of blocks, and the Hamming distance is
verified within each bucket. Larger corpora use more blocks, so that unrelated fingerprints rarely collide.

Oversized buckets are never truncated or collected whole: the bits on which their members still vary are split
into blocks again until all buckets are small. Each bucket emits a spanning forest rather than all of its edges.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import ascii_lower, deduplicate_by_doc_id
from tallyhouse.llm.ragged import get_list_lengths, lengths_to_offsets
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import join_lookup, union_all
from tallyhouse.sources.scratch import write_scratch_and_count, write_scratch_table

FINGERPRINT_BITS = 64
MAX_HAMMING_DISTANCE = 8
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_rows: int = 1024,
) -> DataFrame:
    """Return one row per ``doc_id`` with its ``fingerprint`` and ``component_id``.

    Fingerprints are connected if they differ in at most ``max_distance`` bits, and ``component_id`` is the
    smallest id in the connected component. ``bucket_rows`` affects performance but not the result.

    Texts that are null or have no words get fingerprint 0, which is matched like any other. Rows with a null
    id are dropped, and the rest are deduplicated by id. Other columns are ignored.
    """
    fingerprints_df = write_scratch_table(
        compute_fingerprints(documents, shingle_words)
    )
    nodes_df, num_nodes = write_scratch_and_count(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    components_df = connected_components(
        find_spanning_edges(nodes_df, num_nodes, max_distance, bucket_rows)
    )
    labelled_df = nodes_df.join(components_df, "node", "left").selectExpr(
        "fingerprint", "coalesce(component, node) AS component_id"
    )
    return join_lookup(fingerprints_df, labelled_df, "fingerprint")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep one row per near-duplicate group: the document with the smallest id, with all of its columns."""
    groups_df = find_near_duplicate_groups(documents, shingle_words, max_distance)
    canonical_ids_df = groups_df.filter("doc_id = component_id").select("doc_id")
    deduplicated_df = documents.groupBy("doc_id").agg(
        F.max_by(F.struct("*"), F.struct("text")).alias("row")
    )
    return deduplicated_df.join(canonical_ids_df, "doc_id", "semi").select("row.*")


def compute_fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each ``doc_id`` with its SimHash ``fingerprint``.

    A bit is set if it is set in the XXH64 hash of more than half of the text's shingles. Words are split on
    ASCII whitespace, with A-Z lowercased. Repeated shingles count each time, and a text with fewer than
    ``shingle_words`` words is treated as a single shingle.
    """
    words = F.regexp_extract_all(ascii_lower(F.col("text")), F.lit(WORD_PATTERN), 0)
    starts = F.expr(f"sequence(0, greatest(size(words) - {shingle_words}, 0))")
    shingle_sql = ", ".join(
        f"get(words, start + {offset})" for offset in range(shingle_words)
    )
    hashes_df = (
        deduplicate_by_doc_id(documents)
        .select("doc_id", words.alias("words"))
        .withColumn("start", F.explode(starts))
        .selectExpr(
            "doc_id",
            f"IF(size(words) > 0, xxhash64(concat_ws(' ', {shingle_sql})), 0L) AS hash",
        )
    )
    # Each sum packs two bit counters into the 32-bit halves of a long. No text has enough words to overflow one.
    half_bits = FINGERPRINT_BITS // 2
    bit_sums = [
        F.expr(
            f"sum(shiftrightunsigned(hash, {bit}) & {1 << half_bits | 1}L) AS ones_{bit}"
        )
        for bit in range(half_bits)
    ]
    counts_df = hashes_df.groupBy("doc_id").agg(
        F.count("*").alias("shingles"), *bit_sums
    )
    majority_bits = (
        f"IF(2 * (shiftright(ones_{bit % half_bits}, {bit - bit % half_bits}) & {(1 << half_bits) - 1}L) > shingles,"
        f" shiftleft(1L, {bit}), 0L)"
        for bit in range(FINGERPRINT_BITS)
    )
    return counts_df.selectExpr(
        "doc_id",
        f"aggregate(array({', '.join(majority_bits)}), 0L, (a, b) -> a | b) AS fingerprint",
    )


def build_block_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Build bit masks such that any two fingerprints within ``max_distance`` are equal under at least one.

    Blocks are added until each mask has enough bits to distinguish ``num_fingerprints`` random fingerprints.
    """
    num_blocks = max_distance + 1
    while (
        num_blocks - max_distance
    ) * FINGERPRINT_BITS // num_blocks < num_fingerprints.bit_length():
        num_blocks += 1
    block_masks = [
        sum(1 << bit for bit in range(block, FINGERPRINT_BITS, num_blocks))
        for block in range(num_blocks)
    ]
    unsigned_masks = [
        sum(combination)
        for combination in combinations(block_masks, num_blocks - max_distance)
    ]
    return [
        mask - (mask >> FINGERPRINT_BITS - 1 << FINGERPRINT_BITS)
        for mask in unsigned_masks
    ]


def find_spanning_edges(
    nodes_df: DataFrame, num_nodes: int, max_distance: int, bucket_rows: int
) -> DataFrame:
    """Return edges that connect all near duplicates among ``num_nodes`` rows of ``node`` and unique ``fingerprint``."""
    if not 0 <= max_distance <= MAX_HAMMING_DISTANCE or bucket_rows < 1 << max_distance:
        raise ValueError(
            f"need a distance from 0 to {MAX_HAMMING_DISTANCE}, and buckets of at least 2 ** distance rows"
        )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_find_bucket_edges(batch["members"], max_distance) for batch in batches)

    masks_sql = ", ".join(
        f"{mask}L" for mask in build_block_masks(num_nodes, max_distance)
    )
    pending_df = nodes_df.selectExpr(
        "node", "fingerprint", "0L AS bucket", f"array({masks_sql}) AS masks"
    )
    edge_dfs = []
    while True:
        members_df = pending_df.selectExpr(
            "node",
            "fingerprint",
            "explode(transform(masks, mask -> xxhash64(bucket, mask, fingerprint & mask))) AS bucket",
        )
        bucket_stats_df = members_df.groupBy("bucket").agg(
            F.count("*").alias("size"),
            F.expr("bit_or(fingerprint) ^ bit_and(fingerprint) AS varying"),
        )
        candidates_df = write_scratch_table(
            join_lookup(
                members_df, bucket_stats_df.filter("size > 1"), "bucket", "inner"
            )
        )
        small_buckets = candidates_df.filter(f"size <= {bucket_rows}").groupBy("bucket")
        buckets_df = small_buckets.agg(
            F.collect_list(F.struct("node", "fingerprint")).alias("members")
        )
        # A retried task may choose a different forest. Materialise the edges to avoid mixing output from two attempts.
        edge_dfs.append(
            write_scratch_table(buckets_df.mapInArrow(find_edges, "a long, b long"))
        )
        pending_df = candidates_df.filter(f"size > {bucket_rows}").withColumn(
            "masks", _split_varying_bits(max_distance + 1)
        )
        if pending_df.isEmpty():
            return union_all(edge_dfs)


def _split_varying_bits(num_blocks: int) -> Column:
    """Assign the set bits of ``varying`` to masks round-robin. An oversized bucket has enough bits for every mask."""
    in_block = f"bit_get(varying, bit) = 1 AND bit_count(shiftrightunsigned(varying, bit)) % {num_blocks} = block"
    mask_sql = f"aggregate(sequence(0, {FINGERPRINT_BITS - 1}), 0L, (mask, bit) -> IF({in_block}, mask | shiftleft(1L, bit), mask))"
    return F.expr(f"transform(sequence(0, {num_blocks - 1}), block -> {mask_sql})")


def _find_bucket_edges(buckets: pa.Array, max_distance: int) -> pa.RecordBatch:
    """Compare all pairs within each bucket and return an edge from each non-root node to its union-find root."""
    members = buckets.flatten()
    sizes = get_list_lengths(buckets)
    fingerprints = members.field("fingerprint").to_numpy().view(np.uint64)
    nodes, node_indices = np.unique(
        members.field("node").to_numpy(), return_inverse=True
    )
    bucket_ends = np.repeat(lengths_to_offsets(sizes)[1:], sizes)
    roots = np.arange(len(nodes))
    positions = np.arange(len(members))
    for offset in range(1, sizes.max(initial=0)):
        positions = positions[positions + offset < bucket_ends[positions]]
        matches = positions[
            np.bitwise_count(fingerprints[positions] ^ fingerprints[positions + offset])
            <= max_distance
        ]
        roots = _union_components(
            roots, node_indices[matches], node_indices[matches + offset]
        )
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.record_batch({"a": nodes[roots[non_roots]], "b": nodes[non_roots]})


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union the components of each ``left`` and ``right`` pair, and return the root of every node."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        roots[np.maximum(left, right)] = np.minimum(left, right)
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
