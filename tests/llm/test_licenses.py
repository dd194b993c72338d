import random
import re

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import jobs, licenses
from tallyhouse.llm.licenses import (
    STANDARD_NOTICES,
    LshConfig,
    find_licenses,
    create_standard_templates,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_texts,
    with_conflicting_columns,
)
from tests.support.data import assert_same_rows, sample_dir, to_tuples


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return set(zip(words, words[1:], words[2:]))


def brute_force_containment(texts, templates):
    max_containment = {}
    for doc_id, text in texts.items():
        doc_shingles = shingles(text)
        for name, template in templates:
            containment = len(shingles(template) & doc_shingles) / len(
                shingles(template)
            )
            if containment >= 0.8:
                max_containment[doc_id, name] = max(
                    containment, max_containment.get((doc_id, name), 0)
                )
    return [(*key, containment) for key, containment in max_containment.items()]


def test_job_matches_brute_force_on_sample_data(spark):
    corpus_dir = sample_dir("sf0.01")
    expected = {
        (doc_id, name)
        for doc_id, name, _ in brute_force_containment(
            read_texts(corpus_dir), STANDARD_NOTICES
        )
    }
    result = to_tuples(jobs.license_scan(spark, corpus_dir), "doc_id licenses")
    assert len(result) == len(read_texts(corpus_dir)) and len(expected) > 10
    assert {
        (doc_id, name) for doc_id, names in result if names for name in names.split(",")
    } == expected


@pytest.mark.parametrize("broadcast_limit", [licenses.MAX_BROADCAST_KEYS, 0])
def test_finds_notices_at_any_offset_and_with_edits(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(licenses, "MAX_BROADCAST_KEYS", broadcast_limit)
    rng = random.Random(1)
    templates = [("short", "All rights reserved"), ("long", generate_text(rng, 60))]
    texts = [
        *EDGE_CASE_TEXTS,
        "ALL RIGHTS, RESERVED!",
        "all rights",
        generate_text(rng, 20_000) + " All rights reserved",
    ]
    for offset in range(40):
        words = templates[offset % 2][1].split()
        for _ in range(offset % 7 if offset % 2 else 0):
            words[rng.randrange(len(words))] = "edited"
        texts.append(
            " ".join(
                [generate_text(rng, offset), *words, generate_text(rng, offset % 5)]
            )
        )
    templates_df = spark.createDataFrame(
        [*templates, *templates, ("none", None), (None, "a b c"), ("tiny", "MIT")],
        "license string, text string",
    )
    corpus_df = documents(spark, texts)
    expected = brute_force_containment(dict(enumerate(texts)), templates)
    assert 25 < len(expected) < 42 and any(
        containment < 1 for *_, containment in expected
    )
    assert_same_rows(
        find_licenses(
            with_conflicting_columns(corpus_df.union(corpus_df)), templates_df
        ),
        expected,
    )


def test_distinguishes_similar_licenses(spark):
    texts = [
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY 4.0.",
        "under the GNU General Public License, version 2",
    ]
    matches_df = find_licenses(
        documents(spark, texts), create_standard_templates(spark)
    )
    assert_same_rows(
        matches_df,
        [(0, "CC-BY-NC-4.0", 1.0), (1, "CC-BY-4.0", 1.0), (2, "GPL-2.0", 1.0)],
    )
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop",
        matches_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_stricter_lsh_config_requires_more_bands():
    assert (
        LshConfig(max_miss=1e-8).bands(1)
        > LshConfig().bands(1)
        > LshConfig().bands(50)
        >= 1
    )
    assert LshConfig(rows_per_band=2).bands(50) > LshConfig().bands(50)
    assert (1 - 1 / (2 * LshConfig().stride)) ** LshConfig().bands(
        1
    ) <= LshConfig().max_miss


def test_empty_templates_return_no_matches(spark):
    assert find_licenses(
        documents(spark, ["All rights reserved"]),
        create_standard_templates(spark).where(F.lit(False)),
    ).isEmpty()
