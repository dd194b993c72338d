"""Detect licence notices in documents, using only built-in Spark functions.

A notice is a tiny part of a document, so whole-document Jaccard similarity is uninformative. Texts are instead
split into short overlapping windows of word shingles, and templates into chunks of half that length. MinHash
LSH retrieves candidate templates that have a chunk similar to some window. Candidates are verified by exact
shingle containment in the text around that window, so LSH false positives cost time but never cause a false match.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import text_or_empty
from tallyhouse.sources.scratch import write_scratch_table

# (licence identifier, standard notice text) pairs for common licences.
STANDARD_NOTICES = (
    ("All-Rights-Reserved", "All rights reserved"),
    ("AGPL-3.0", "under the GNU Affero General Public License, version 3"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    (
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ),
    ("BSD", "SPDX-License-Identifier: BSD"),
    ("CC-BY-4.0", "CC BY 4.0"),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International License"),
    ("CC-BY-NC-4.0", "CC BY-NC 4.0"),
    (
        "CC-BY-NC-4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    ("CC-BY-NC-ND-4.0", "CC BY-NC-ND 4.0"),
    ("CC-BY-NC-SA-4.0", "CC BY-NC-SA 4.0"),
    ("CC-BY-ND-4.0", "CC BY-ND 4.0"),
    ("CC-BY-SA-4.0", "CC BY-SA 4.0"),
    (
        "CC-BY-SA-4.0",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("GPL-2.0", "GNU General Public License, version 2"),
    ("GPL-2.0", "SPDX-License-Identifier: GPL-2.0"),
    ("GPL-3.0", "GNU General Public License, version 3"),
    ("GPL-3.0", "SPDX-License-Identifier: GPL-3.0"),
    ("GPL", "under the terms of the GNU General Public License"),
    ("LGPL", "the GNU Lesser General Public License"),
    ("MIT", "under the MIT License"),
    ("MIT", "SPDX-License-Identifier: MIT"),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ),
    ("MPL-2.0", "subject to the terms of the Mozilla Public License, v. 2.0"),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

WORD_PATTERN = r"[\p{L}\p{N}]+"
MAX_BROADCAST_KEYS = 1_000_000


@dataclass(frozen=True)
class LshConfig:
    """Match threshold and MinHash LSH settings. The band count is derived from the allowed false negative rate."""

    min_containment: float = 0.8
    shingle_words: int = 3
    # Windows start every ``stride`` shingles and are twice that long. Template chunks have ``stride`` shingles.
    stride: int = 3
    rows_per_band: int = 1
    max_miss: float = 1e-4

    def __post_init__(self):
        sizes = (self.shingle_words, self.stride, self.rows_per_band)
        if not (
            0 < self.min_containment <= 1 and 0 < self.max_miss < 1 and min(sizes) >= 1
        ):
            raise ValueError(f"out of range: {self}")

    def bands(self, num_shingles: int) -> int:
        """Return the band count that keeps the false negative rate within ``max_miss`` for a template of this size.

        Every shingle shared by the text and the template belongs to a window and a chunk, and is the MinHash
        of both with probability at least 1 / (size of their union). A match shares at least ``min_containment``
        of the template's shingles, and each of those has that probability in every row of every band.
        """
        union_size = 2 * self.stride + min(self.stride, num_shingles) - 1
        min_shared = math.ceil(round(self.min_containment * num_shingles, 9))
        return math.ceil(
            math.log(self.max_miss)
            / (min_shared * math.log1p(-(union_size**-self.rows_per_band)))
        )


def create_standard_templates(spark: SparkSession) -> DataFrame:
    """Return STANDARD_NOTICES as a DataFrame with ``license`` and ``text`` columns."""
    notices = [
        F.struct(F.lit(name).alias("license"), F.lit(text).alias("text"))
        for name, text in STANDARD_NOTICES
    ]
    return spark.range(0, 1, 1, 1).select(F.inline(F.array(*notices)))


def find_licenses(
    documents: DataFrame, templates: DataFrame, config: LshConfig = LshConfig()
) -> DataFrame:
    """Return one row per document and detected licence, with ``doc_id``, ``license`` and ``containment``.

    ``templates`` must have ``license`` and ``text`` columns; a licence may have several templates. Words are
    lowercased runs of letters and digits. Containment is the fraction of a template's distinct shingles that
    occur within one template length of a candidate window. The highest containment per licence is reported.

    Null and empty texts never match. Templates with a null text or licence, or shorter than one shingle, are
    ignored. Duplicate rows count once, other columns are ignored, and empty inputs produce no rows.
    """
    prepared_templates = write_scratch_table(_prepare_templates(templates, config))
    min_shingles, num_chunks = prepared_templates.selectExpr(
        "min(size(shingles))", f"sum(size(shingles) div {config.stride} + 1)"
    ).first()
    num_bands = config.bands(min_shingles) if min_shingles else 1
    template_keys = _compute_template_keys(prepared_templates, config, num_bands)
    window_keys = _compute_window_keys(documents, config, num_bands)
    if (num_chunks or 0) * num_bands <= MAX_BROADCAST_KEYS:
        candidate_windows = window_keys.join(F.broadcast(template_keys), "key")
    else:
        candidate_positions = (
            window_keys.drop("words").join(template_keys, "key").drop("key").distinct()
        )
        candidate_windows = candidate_positions.join(
            _extract_words(documents), "doc_id"
        )
    context_words = F.expr(
        f"slice(words, greatest(start - length, 0) + 1, least(start, length) + {2 * config.stride} + length)"
    )
    candidates = candidate_windows.select(
        "doc_id", "template", context_words.alias("words")
    ).distinct()
    num_shared = F.size(F.array_intersect("shingles", _build_shingles(config)))
    return (
        candidates.join(prepared_templates, "template")
        .groupBy("doc_id", "license")
        .agg(F.max(num_shared / F.size("shingles")).alias("containment"))
        .filter(F.col("containment") >= config.min_containment)
    )


def _extract_words(rows: DataFrame, key: str = "doc_id") -> DataFrame:
    words = F.regexp_extract_all(F.lower(text_or_empty()), F.lit(WORD_PATTERN), 0)
    # The optimiser never inlines generator output, so explode stops downstream filters from re-tokenising the text.
    return rows.select(key, F.explode(F.array(words)).alias("words"))


def _build_shingles(config: LshConfig) -> Column:
    """Build shingles from the ``words`` column, which must be long enough for at least one shingle."""
    size = config.shingle_words
    return F.expr(
        f"transform(sequence(1, size(words) - {size - 1}), at -> array_join(slice(words, at, {size}), ' '))"
    )


def _prepare_templates(templates: DataFrame, config: LshConfig) -> DataFrame:
    valid_df = _extract_words(templates, "license").filter(
        f"license IS NOT NULL AND size(words) >= {config.shingle_words}"
    )
    return valid_df.distinct().select(
        F.xxhash64("license", "words").alias("template"),
        "license",
        F.size("words").alias("length"),
        F.array_distinct(_build_shingles(config)).alias("shingles"),
    )


def _compute_template_keys(
    prepared_templates: DataFrame, config: LshConfig, num_bands: int
) -> DataFrame:
    chunks = prepared_templates.withColumn(
        "start", F.expr(f"explode(sequence(0, size(shingles) - 1, {config.stride}))")
    )
    hash_exprs = [
        f"xxhash64(split(shingles[least(start + {i}, size(shingles) - 1)], ' '))"
        for i in range(config.stride)
    ]
    return _compute_band_keys(
        chunks, ["template", "length"], hash_exprs, config, num_bands
    )


def _compute_window_keys(
    documents: DataFrame, config: LshConfig, num_bands: int
) -> DataFrame:
    words_df = (
        _extract_words(documents)
        .withColumn("last", F.size("words") - config.shingle_words)
        .filter("last >= 0")
    )
    windows = words_df.withColumn(
        "start", F.expr(f"explode(sequence(0, last, {config.stride}))")
    )

    def build_hash_expr(shingle_index: int) -> str:
        word_exprs = (
            f"words[least(start + {shingle_index}, last) + {offset}]"
            for offset in range(config.shingle_words)
        )
        return f"xxhash64({', '.join(word_exprs)})"

    hash_exprs = [build_hash_expr(i) for i in range(2 * config.stride)]
    return _compute_band_keys(
        windows, ["doc_id", "words", "start"], hash_exprs, config, num_bands
    )


def _compute_band_keys(
    df: DataFrame,
    keep_cols: list[str],
    hash_exprs: list[str],
    config: LshConfig,
    num_bands: int,
) -> DataFrame:
    """Return one row per shingle set and LSH band, with the band's MinHash values hashed into the join ``key``."""
    hash_cols = [f"member_{i}" for i in range(len(hash_exprs))]
    hashed_df = df.selectExpr(
        *keep_cols,
        *(f"{expr} AS {col_name}" for expr, col_name in zip(hash_exprs, hash_cols)),
    )
    seeds = F.array(*(F.xxhash64(F.lit(band)) for band in range(num_bands)))

    def build_minhash_expr(band_row: int) -> str:
        permuted = [
            f"xxhash64({col_name} ^ seed ^ xxhash64({band_row}L))"
            for col_name in hash_cols
        ]
        return f"least({', '.join(permuted)})" if len(permuted) > 1 else permuted[0]

    minhash_exprs = ", ".join(
        build_minhash_expr(band_row) for band_row in range(config.rows_per_band)
    )
    return hashed_df.withColumn("seed", F.explode(seeds)).selectExpr(
        *keep_cols, f"xxhash64({minhash_exprs}) AS key"
    )
