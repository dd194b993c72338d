"""Exact substring deduplication using suffix arrays (based on Lee et al., 2022).

Column-wise construction (see ``bwt``) rewrites its files once per column, so it needs short strings and
collections that fit in one task. The corpus is partitioned into such collections without missing any duplicate:

1. Identical windows have identical anchors (see ``anchors``), so a window with a unique anchor cannot be a
   duplicate. All other windows are candidates, and windows with the same anchor are assigned to the same bucket.
2. Candidates are shuffled to their buckets as passages. Identical passages are deduplicated to the earliest, so
   one with a million copies arrives once. Oversized buckets are split by longer anchors, which separate the
   many contexts of a common phrase. Buckets that are still oversized are split by individual window.
3. Each task splits its passages into short reads, one per anchor run, and again deduplicates them to the
   earliest. Distinct reads that share an anchor are indexed. Suffixes that share a full window are adjacent
   in the index, and the earliest of them is that window's first occurrence.
4. Every candidate that is not a first occurrence is a duplicate.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from tallyhouse.llm.anchors import find_anchor_runs
from tallyhouse.llm.bwt import sort_suffixes
from tallyhouse.llm.corpus import (
    has_duplicate_ids,
    deduplicate_by_doc_id,
    text_or_empty,
)
from tallyhouse.llm.ragged import (
    iter_bounded_slices,
    changes,
    unflatten_bytes,
    unflatten_lists,
    flatten_bytes,
    get_list_lengths,
    lengths_to_offsets,
    lengths_to_row_indices,
    ranges,
    compute_run_lengths,
)
from tallyhouse.llm.spans import bind_once, merge_spans, spans_or_empty, span, without
from tallyhouse.llm.tasks import (
    MAX_BATCH_BYTES,
    map_texts,
    materialize,
    rebatch_by_text_size,
)
from tallyhouse.operators.joins import flag_matches, union_all
from tallyhouse.sources.scratch import observe_row_count, get_scratch_dir

# Anchors with at most this many runs are bucketed by text region, which keeps copied passages intact.
FREQUENT_ANCHOR_THRESHOLD = 32
PASSAGE_STRIDE_BYTES = 4096
MAX_WINDOWS_PER_READ = 66
MAX_COLLECTION_BYTES = 2 << 20
# Splitting a bucket of this size or smaller costs more than the skew it removes.
SMALL_BUCKET_BYTES = 64 << 10
LONG_ANCHOR_LENGTH_RATIO = 0.75

RANGES_SCHEMA = "doc_id long, start int, stop int"
CORPUS_SORT_KEYS = [("doc_id", "ascending"), ("start", "ascending")]


def find_repeated_spans(
    documents: DataFrame,
    length: int = 100,
    bucket_bytes: int = 4 << 20,
    work_dir: str | None = None,
) -> DataFrame:
    """Return ``doc_id`` and the UTF-8 byte ``spans`` covered by ``length``-byte substrings that also occur earlier.

    "Earlier" means in a document with a smaller id, or at a lower offset in the same document. Matches may overlap
    but never cross documents. Spans are maximal and sorted. Documents without spans may be omitted.

    A bucket is split if it exceeds ``bucket_bytes`` or the average partition size; neither affects the result. Tasks
    write temporary files to ``work_dir`` (default: the shared scratch directory), which pyarrow must be able to open.
    """
    if length < 1:
        raise ValueError("length must be at least 1")
    texts = deduplicate_by_doc_id(documents)
    candidates = materialize(_find_candidate_ranges(texts, length))
    passages = _split_oversized_buckets(
        _extract_passages(texts, candidates, length), length, bucket_bytes
    )
    first_occurrences = _find_first_occurrences(
        passages, length, work_dir or get_scratch_dir(documents.sparkSession)
    )

    def collect_ranges(df: DataFrame, alias: str) -> DataFrame:
        return df.groupBy("doc_id").agg(
            F.collect_list(F.struct("start", "stop")).alias(alias)
        )

    joined = collect_ranges(candidates, "candidates").join(
        collect_ranges(first_occurrences, "firsts"), "doc_id", "left"
    )
    repeated_starts = without(F.col("candidates"), spans_or_empty(F.col("firsts")))
    byte_spans = F.transform(
        repeated_starts,
        lambda starts: span(starts["start"], starts["stop"] + length - 1),
    )
    return materialize(joined.select("doc_id", merge_spans(byte_spans).alias("spans")))


def mark_repeats(
    documents: DataFrame, length: int = 100, **options: int | str
) -> DataFrame:
    """Add a ``spans`` column computed by ``find_repeated_spans``, replacing any existing column of that name.

    Null texts (treated as empty) and rows with a null id get no spans. Rows that share an id count as one
    document, so they are not duplicates of each other. If their texts differ, the lexicographically greatest
    represents the document and the others get no spans. Empty input produces empty output.
    """
    spans_df = find_repeated_spans(documents, length, **options)
    spans = F.col("spans")
    if has_duplicate_ids(documents):
        digest = F.sha2(text_or_empty(), 256)
        with_digest = spans_df.join(
            deduplicate_by_doc_id(documents).select("doc_id", digest.alias("digest")),
            "doc_id",
        )
        spans_df = with_digest.select(
            "doc_id", F.struct("digest", "spans").alias("spans")
        )
        spans = F.when(spans["digest"] == digest, spans["spans"])
    return (
        documents.drop("spans")
        .join(spans_df, "doc_id", "left")
        .withColumn("spans", spans_or_empty(spans))
    )


def remove_repeats(documents: DataFrame, length: int = 100) -> DataFrame:
    """Remove repeated spans from ``text`` and recompute ``n_chars`` if that column exists.

    A character partially covered by a span is removed entirely, so texts remain valid UTF-8. Documents that
    become empty are dropped. Documents without repeats, including null and empty ones, are unchanged.
    """
    marked = mark_repeats(
        documents.select(
            "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("row")
        ),
        length,
    )
    pieces = F.transform(_slice_outside_spans(F.col("spans")), _trim_partial_characters)
    cleaned = marked.select(
        "row",
        "text",
        F.explode(F.array(F.when(F.size("spans") > 0, _concat_pieces(pieces)))).alias(
            "kept"
        ),
    )
    row = F.col("row").withField("text", F.coalesce("kept", "text"))
    if "n_chars" in documents.columns:
        char_count = F.length("kept").cast(documents.schema["n_chars"].dataType)
        row = row.withField("n_chars", F.coalesce(char_count, "row.n_chars"))
    return (
        cleaned.filter("kept IS DISTINCT FROM ''")
        .select(row.alias("row"))
        .select("row.*")
    )


def remove_span_bytes(spans: Column) -> Column:
    """Return the raw bytes of ``text`` outside ``spans``, without adjusting for character boundaries."""
    return _concat_pieces(_slice_outside_spans(spans)).cast("binary")


def _slice_outside_spans(spans: Column) -> Column:
    def slice_gaps(data: Column) -> Column:
        gaps = without(F.array(span(F.lit(0), F.length(data))), spans)
        return F.transform(
            gaps,
            lambda gap: F.substring(data, gap["start"] + 1, gap["stop"] - gap["start"]),
        )

    return bind_once(text_or_empty().cast("binary"), slice_gaps)


def _trim_partial_characters(piece: Column) -> Column:
    """Strip incomplete UTF-8 sequences from both ends of ``piece``."""
    partial_char_pattern = r"^[\x80-\xBF]+|(?:[\xC0-\xFF]|[\xE0-\xFF][\x80-\xBF]|[\xF0-\xFF][\x80-\xBF]{2})\z"
    trimmed = F.encode(
        F.regexp_replace(F.decode(piece, "ISO-8859-1"), partial_char_pattern, ""),
        "ISO-8859-1",
    )
    return F.when(F.is_valid_utf8(piece.cast("string")), piece).otherwise(trimmed)


def _concat_pieces(pieces: Column) -> Column:
    return F.array_join(pieces.cast("array<string>"), "")


def _find_candidate_ranges(texts: DataFrame, length: int) -> DataFrame:
    """Return the ranges of window start offsets whose anchors occur more than once, each with its ``bucket``."""

    def find_salted_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            runs = find_anchor_runs(batch["text"], length)
            salted = runs.append_column(
                "salt", pa.array(_salt_frequent_anchors(runs["anchor"].to_numpy()))
            )
            yield salted.set_column(0, "doc_id", batch["doc_id"].take(runs["row"]))

    anchor_window = Window.partitionBy("anchor", "salt")
    # Salts depend on row order, so sort to keep them deterministic across task retries.
    all_runs = texts.sortWithinPartitions("doc_id").mapInArrow(
        find_salted_runs, f"{RANGES_SCHEMA}, anchor long, salt int"
    )
    counted_runs = all_runs.withColumns(
        {
            "runs": F.count("*").over(anchor_window),
            "stretch": F.min(
                F.expr(f"xxhash64(doc_id, start div {PASSAGE_STRIDE_BYTES})")
            ).over(anchor_window),
        }
    )
    bucket = F.expr(
        f"IF(salt > 0 OR runs > {FREQUENT_ANCHOR_THRESHOLD}, anchor, stretch) AS bucket"
    )
    candidate_runs = counted_runs.filter("salt > 0 OR runs > 1").select(
        "doc_id", F.struct("start", "stop", bucket).alias("run")
    )
    # A document's runs are scattered across partitions here, so map-side aggregation would not help.
    runs_by_doc = (
        candidate_runs.repartition("doc_id")
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list("run")).alias("runs"))
    )
    return runs_by_doc.mapInArrow(
        lambda batches: map(_merge_adjacent_runs, batches),
        f"{RANGES_SCHEMA}, bucket long",
    )


def _salt_frequent_anchors(anchors: np.ndarray) -> np.ndarray:
    """Return a salt for each run to reduce skew on frequent anchors.

    Enough runs keep salt 0 for their count to exceed the threshold. A nonzero salt already implies a frequent anchor.
    """
    sort_order = np.argsort(anchors, kind="stable")
    ordinals = np.empty(len(anchors), np.int32)
    ordinals[sort_order] = ranges(0, compute_run_lengths(changes(anchors[sort_order])))
    return np.where(ordinals > FREQUENT_ANCHOR_THRESHOLD, ordinals, 0)


def _merge_adjacent_runs(documents: pa.RecordBatch) -> pa.RecordBatch:
    """Flatten each document's sorted runs into ranges, merging adjacent runs in the same bucket."""
    doc_id = np.repeat(
        documents["doc_id"].to_numpy(), get_list_lengths(documents["runs"])
    )
    start, stop, bucket = (
        field.to_numpy() for field in documents["runs"].flatten().flatten()
    )
    is_range_start = changes(doc_id) | changes(bucket) | (start != np.roll(stop, 1))
    is_range_end = np.roll(is_range_start, -1)
    return pa.record_batch(
        {
            "doc_id": doc_id[is_range_start],
            "start": start[is_range_start],
            "stop": stop[is_range_end],
            "bucket": bucket[is_range_start],
        }
    )


def _extract_passages(
    texts: DataFrame, candidates: DataFrame, length: int
) -> DataFrame:
    """Extract the candidate ranges as passages of bounded length. Each window belongs to exactly one passage."""
    ranges_by_doc = candidates.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "stop", "bucket")).alias("ranges")
    )
    passage_expr = f"substring(data, at + 1, least({PASSAGE_STRIDE_BYTES}, stop - at) + {length - 1})"
    return (
        texts.selectExpr("doc_id", "binary(text) AS data")
        .join(ranges_by_doc, "doc_id")
        .selectExpr("doc_id", "data", "inline(ranges)")
        .withColumn(
            "at", F.expr(f"explode(sequence(start, stop - 1, {PASSAGE_STRIDE_BYTES}))")
        )
        .selectExpr("bucket", f"{passage_expr} AS data", "doc_id", "at AS start")
    )


def _deduplicate_passages(passages: DataFrame) -> DataFrame:
    earliest = passages.groupBy("bucket", "data").agg(
        F.min(F.struct("doc_id", "start")).alias("origin")
    )
    return earliest.select("bucket", "data", "origin.*")


def _split_oversized_buckets(
    passages: DataFrame, length: int, bucket_bytes: int
) -> DataFrame:
    """Deduplicate passages to the earliest and split oversized buckets. Identical windows still share a bucket."""
    observation = Observation()
    passages = materialize(
        _deduplicate_passages(passages).observe(
            observation, F.sum(F.length("data")).alias("bytes")
        )
    )
    avg_partition_bytes = (
        observation.get.get("bytes") or 0
    ) // _get_shuffle_partitions(passages)
    max_bytes = min(bucket_bytes, max(avg_partition_bytes, SMALL_BUCKET_BYTES))
    within_limit_dfs = []
    for rebucket in (_rebucket_by_longer_anchors, _rebucket_by_window):
        bucket_sizes = passages.groupBy("bucket").agg(
            F.sum(F.length("data")).alias("bytes")
        )
        oversized, get_oversized_count = observe_row_count(
            bucket_sizes.filter(F.col("bytes") > max_bytes)
        )
        flagged = flag_matches(passages, materialize(oversized), "bucket", "is_large")
        if get_oversized_count() == 0:
            break
        within_limit_dfs.append(flagged.filter("NOT is_large").drop("is_large"))
        passages = materialize(
            _deduplicate_passages(rebucket(flagged.filter("is_large"), length))
        )
    return union_all([*within_limit_dfs, passages])


def _rebucket_by_longer_anchors(passages: DataFrame, length: int) -> DataFrame:
    def find_runs(data: pa.Array) -> pa.Array:
        runs = find_anchor_runs(data, length, LONG_ANCHOR_LENGTH_RATIO)
        counts = np.bincount(runs["row"].to_numpy(), minlength=len(data))
        return unflatten_lists(
            runs.drop_columns("row").to_struct_array(), lengths_to_offsets(counts)
        )

    runs = map_texts(
        F.col("data"), find_runs, "array<struct<start: int, stop: int, anchor: long>>"
    )
    return passages.withColumn("run", F.explode(runs)).selectExpr(
        "xxhash64(bucket, run.anchor) AS bucket",
        f"substring(data, run.start + 1, run.stop - run.start + {length - 1}) AS data",
        "doc_id",
        "start + run.start AS start",
    )


def _rebucket_by_window(passages: DataFrame, length: int) -> DataFrame:
    return (
        passages.withColumn(
            "at", F.expr(f"explode(sequence(0, length(data) - {length}))")
        )
        .selectExpr(
            f"substring(data, at + 1, {length}) AS data",
            "doc_id",
            "start + at AS start",
        )
        .withColumn("bucket", F.xxhash64("data"))
    )


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _find_first_occurrences(
    passages: DataFrame, length: int, work_dir: str
) -> DataFrame:
    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_group(batches, "bucket", MAX_BATCH_BYTES // 4):
            reads = _extract_distinct_reads(batch, length).sort_by("anchor")
            reads_per_anchor = compute_run_lengths(changes(reads["anchor"].to_numpy()))
            has_unique_anchor = np.repeat(reads_per_anchor == 1, reads_per_anchor)
            yield reads.filter(has_unique_anchor).select(["doc_id", "start", "stop"])
            if not has_unique_anchor.all():
                for collection in _rebatch_by_group(
                    [reads.filter(~has_unique_anchor)], "anchor", MAX_COLLECTION_BYTES
                ):
                    yield _find_first_occurrences_in_collection(
                        collection, length, work_dir
                    )

    partitioned = passages.repartition(
        _get_shuffle_partitions(passages), "bucket"
    ).sortWithinPartitions("bucket")
    return partitioned.mapInArrow(index_partition, RANGES_SCHEMA)


def _rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by ``key`` without splitting groups.

    Each batch holds at most ``max_bytes`` of ``data``, or a single larger group.
    """
    pending = None
    for batch in batches:
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        group_offsets = lengths_to_offsets(
            compute_run_lengths(changes(rows[key].to_numpy()))
        )
        group_slices = iter_bounded_slices(
            np.diff(flatten_bytes(rows["data"])[1][group_offsets]), max_bytes
        )
        *complete, pending = [
            rows[group_offsets[groups.start] : group_offsets[groups.stop]]
            for groups in group_slices
        ]
        yield from complete
    if pending is not None:
        yield pending


def _extract_distinct_reads(passages: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Extract the bytes of each anchor run as a read, keeping only the first occurrence of each.

    Long runs, which come from periodic text, are split into several reads.
    """
    passages = passages.sort_by(CORPUS_SORT_KEYS)
    data, offsets = flatten_bytes(passages["data"])
    row, start, stop, anchor = (
        column.to_numpy()
        for column in find_anchor_runs(passages["data"], length).columns
    )
    reads_per_run = -((start - stop) // MAX_WINDOWS_PER_READ)
    run_indices = lengths_to_row_indices(reads_per_run)
    row = row[run_indices]
    start = start[run_indices] + MAX_WINDOWS_PER_READ * ranges(0, reads_per_run)
    window_counts = np.minimum(stop[run_indices] - start, MAX_WINDOWS_PER_READ)
    read_lengths = window_counts + length - 1
    read_data = unflatten_bytes(
        data[ranges(offsets[row] + start, read_lengths)],
        lengths_to_offsets(read_lengths),
    )
    doc_offsets = passages["start"].to_numpy()[row] + start
    reads = {
        "doc_id": passages["doc_id"].take(row),
        "start": doc_offsets.astype(np.int32),
        "stop": (doc_offsets + window_counts).astype(np.int32),
        "anchor": anchor[run_indices],
        "data": read_data,
    }
    return pa.record_batch(reads).take(
        np.unique(read_data.dictionary_encode().indices, return_index=True)[1]
    )


def _find_first_occurrences_in_collection(
    collection: pa.RecordBatch, length: int, work_dir: str
) -> pa.RecordBatch:
    """Return the ranges of windows that are first occurrences within the collection."""
    reads = collection.sort_by(CORPUS_SORT_KEYS)
    suffixes = sort_suffixes(reads["data"], length, work_dir)
    offsets = flatten_bytes(reads["data"])[1]
    window_counts = np.diff(offsets) - length + 1
    group_ids = np.cumsum(suffixes.common < length)[
        suffixes.rows[ranges(offsets[:-1], window_counts)]
    ]
    window_indices = np.arange(len(group_ids))
    first_index_by_group = np.full(len(suffixes.common) + 1, len(group_ids))
    np.minimum.at(first_index_by_group, group_ids, window_indices)
    is_first = first_index_by_group[group_ids] == window_indices

    read_indices = lengths_to_row_indices(window_counts)
    is_range_start = changes(read_indices) | changes(is_first)
    start = ranges(reads["start"].to_numpy(), window_counts)[is_range_start].astype(
        np.int32
    )
    stop = start + compute_run_lengths(is_range_start).astype(np.int32)
    return pa.record_batch(
        {
            "doc_id": reads["doc_id"].take(read_indices[is_range_start]),
            "start": start,
            "stop": stop,
        }
    ).filter(is_first[is_range_start])
