"""Detect benchmark contamination with a prefix-filtered set similarity join (based on Xiao et al., 2008).

Each window of a benchmark item is a set of positional word shingles, ordered by ascending corpus frequency.
If a match may miss m of a window's shingles, it must contain one of the m + 1 rarest, so only that prefix
is joined with the documents. Each joined shingle determines a candidate position for the window. Length and
positional filters prune most candidates, and the rest are verified word by word.

A benchmark within the size threshold is broadcast (see ``prefix_index``). The corpus is then scanned twice, to
count shingles and to match, and is never shuffled. Larger benchmarks run the same steps as shuffle joins.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import ascii_lower, text_or_empty
from tallyhouse.llm.prefix_index import SHINGLE_WORDS, PrefixIndex, BenchmarkWindows
from tallyhouse.llm.spans import SPANS_TYPE, merge_spans, spans_or_empty, span
from tallyhouse.llm.tasks import map_texts, cache_per_worker, aggregate_slot_counts
from tallyhouse.operators.joins import join_lookup
from tallyhouse.sources.scratch import write_scratch_table

OVERLAP_TYPE = f"struct<n_words: long, spans: {SPANS_TYPE}, items: array<string>>"
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def mark_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    min_containment: float = 1.0,
    broadcast_bytes: int = 2 << 20,
) -> DataFrame:
    """Add an ``overlap`` struct: ``n_words``, the word ``spans`` matching benchmark windows, and their sorted ``items``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Words are runs of ASCII letters, digits and any
    non-ASCII characters, with A-Z lowercased. A window is ``window_words`` consecutive words of an item, or the
    whole item if it is shorter. A window matches where at least ``min_containment`` of its shingles appear at
    the same relative positions; 1 requires an exact match.

    Null texts and texts without words have a word count of 0 and no matches. Items without words or without an
    id are ignored. Each row, including duplicates, is evaluated independently and keeps its other columns; an
    existing ``overlap`` column is replaced. Either input may be empty.
    """
    if window_words < 1 or not 0 < min_containment <= 1:
        raise ValueError(
            "need windows of at least one word, and a containment above 0 and up to 1"
        )
    items = (
        benchmark.selectExpr("string(item_id) AS item_id", "text").dropna().distinct()
    )
    benchmark_bytes = (
        items.agg(
            F.expr("sum(1L + octet_length(item_id) + octet_length(text))")
        ).first()[0]
        or 0
    )
    if benchmark_bytes <= broadcast_bytes:
        return documents.withColumn(
            "overlap",
            _compute_overlap_broadcast(documents, items, window_words, min_containment),
        )
    digest = F.unhex(F.sha2(text_or_empty(), 256)).alias("digest")
    texts = write_scratch_table(
        documents.select(digest, "text")
        .dropDuplicates(["digest"])
        .select("digest", _extract_words())
    )
    overlap_df = _compute_overlap_shuffle(texts, items, window_words, min_containment)
    joined_df = join_lookup(
        documents.select(digest, F.struct("*").alias("row")), overlap_df, "digest"
    )
    return joined_df.select(
        F.col("row").withField("overlap", F.col("overlap")).alias("row")
    ).select("row.*")


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Drop rows whose text contains a benchmark window, preserving all columns."""
    marked_df = mark_overlap(
        documents.select("text", F.struct("*").alias("row")), benchmark, window_words
    )
    return marked_df.filter("size(overlap.spans) = 0").select("row.*")


def _compute_overlap_broadcast(
    documents: DataFrame, items: DataFrame, window_words: int, min_containment: float
) -> Column:
    spark = documents.sparkSession
    items_table = items.toArrow()
    get_windows = cache_per_worker(spark, BenchmarkWindows, items_table, window_words)
    num_shingles = len(BenchmarkWindows(items_table, window_words).keys)
    frequencies = aggregate_slot_counts(
        documents,
        text_or_empty(),
        num_shingles,
        lambda texts: [(get_windows().shingle(texts).shingles, 1)],
    )
    get_index = cache_per_worker(
        spark, PrefixIndex, items_table, window_words, frequencies, min_containment
    )
    return map_texts(
        F.col("text"), lambda texts: get_index().overlap(texts), OVERLAP_TYPE
    )


def _compute_overlap_shuffle(
    texts: DataFrame, items: DataFrame, window_words: int, min_containment: float
) -> DataFrame:
    """Compute ``overlap`` for each distinct text from its ``digest`` and ``words`` columns."""
    windows = write_scratch_table(
        items.select("item_id", _extract_words())
        .withColumn(
            "start",
            F.expr(
                f"explode(sequence(1, greatest(size(words) - {window_words - 1}, 1)))"
            ),
        )
        .selectExpr("item_id", f"slice(words, start, {window_words}) AS window")
        .filter("size(window) > 0")
        .distinct()
    )
    distinct_windows = windows.selectExpr(
        "window", f"least(size(window), {SHINGLE_WORDS}) AS width"
    ).distinct()
    widths = [
        width for (width,) in distinct_windows.select("width").distinct().collect()
    ]
    postings = _explode_shingles(
        texts.withColumn("width", F.explode(F.lit(widths or [SHINGLE_WORDS]))), "words"
    ).selectExpr("digest", "size(words) AS n_words", "position AS place", "shingle")

    min_matches = F.greatest(
        F.ceil(F.round(min_containment * F.expr("size(window) - width + 1"), 9)),
        F.lit(1),
    )
    by_frequency = Window.partitionBy("window").orderBy("count", "shingle", "position")
    prefixes = (
        join_lookup(
            _explode_shingles(distinct_windows, "window"),
            postings.groupBy("shingle").count(),
            "shingle",
        )
        .withColumn("rank", F.row_number().over(by_frequency))
        .filter(F.col("rank") <= F.expr("size(window) - width + 2") - min_matches)
    )
    candidates = (
        join_lookup(postings, prefixes, "shingle", "inner")
        .filter("place - position BETWEEN 0 AND n_words - size(window)")
        .selectExpr("digest", "window", "width", "place - position AS start")
    )
    match_predicate = "at -> slice(window, at, width) = slice(words, start + at, width)"
    num_matches = F.expr(
        f"size(filter(sequence(1, size(window) - width + 1), {match_predicate}))"
    )
    verified = join_lookup(candidates, texts, "digest", "inner").filter(
        num_matches >= min_matches
    )
    hits = write_scratch_table(verified.select("digest", "window", "start"))

    hit_spans = F.collect_set(span(F.col("start"), F.expr("start + size(window)")))
    spans = hits.groupBy("digest").agg(merge_spans(hit_spans).alias("spans"))
    matched_items = join_lookup(
        hits.select("digest", "window").distinct(), windows, "window", "inner"
    )
    item_ids = matched_items.groupBy("digest").agg(
        F.sort_array(F.collect_set("item_id")).alias("items")
    )
    overlap = F.struct(
        F.size("words"), spans_or_empty(F.col("spans")), F.coalesce("items", F.array())
    ).cast(OVERLAP_TYPE)
    return (
        texts.join(spans, "digest", "left")
        .join(item_ids, "digest", "left")
        .select("digest", overlap.alias("overlap"))
    )


def _extract_words() -> Column:
    return F.regexp_extract_all(
        ascii_lower(text_or_empty()), F.lit(WORD_PATTERN), 0
    ).alias("words")


def _explode_shingles(df: DataFrame, words_col: str) -> DataFrame:
    """Return one row per ``width`` consecutive words, with their ``position`` and ``shingle`` hash."""
    word_exprs = (
        f"IF({offset} < width, {words_col}[position + {offset}], NULL)"
        for offset in range(SHINGLE_WORDS)
    )
    return (
        df.filter(f"size({words_col}) >= width")
        .withColumn(
            "position", F.expr(f"explode(sequence(0, size({words_col}) - width))")
        )
        .withColumn("shingle", F.expr(f"xxhash64({', '.join(word_exprs)})"))
    )
