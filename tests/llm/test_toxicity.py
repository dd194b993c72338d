"""Tests for toxicity scoring and deobfuscation. The insults and their obfuscated spellings are synthetic test data."""

import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import jobs
from tallyhouse.llm.characters import advance_states, surprise
from tallyhouse.llm.corpus import is_in_fold, read_table
from tallyhouse.llm.deobfuscation import (
    DROPPED_CODE_POINT,
    find_best_paths,
    build_lattice,
    deobfuscate_texts,
)
from tallyhouse.llm.ragged import flatten_code_points
from tallyhouse.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support.data import sample_dir, to_tuples

INSULTS = ["idiot", "stupid", "loser", "moron", "trash"]
OBFUSCATION_CASES = {
    "1d10t": "idiot",
    "$tup!d": "stupid",
    "L0S3R!": "loser!",
    "m*r*n": "moron",
    "tr@$h,": "trash,",
    "i d i o t": "idiot",
    "s.t.u.p.i.d": "stupid",
    "l-o-s-e-r.": "loser.",
    "moooooronnn": "moron",
    "t r 4 $ h": "trash",
    "stuuuup1d": "stupid",
    "id​iot": "idiot",
}


def generate_labelled_texts(count):
    rng = random.Random(16)
    labels = [int(i % 5 == 0) for i in range(count)]
    return [
        " ".join(
            [
                generate_text(rng, rng.randint(5, 150)),
                *rng.choices(INSULTS, k=rng.randint(2, 4) * label),
            ]
        )
        for label in labels
    ], labels


def obfuscate_text(rng, text):
    """Obfuscate every word of four or more letters with leetspeak, separators or a repeated letter."""
    leetspeak = str.maketrans("aeios", "4310$")

    def obfuscate_word(match):
        word, pos = match[0], rng.randrange(len(match[0]))
        elongated = word[:pos] + word[pos] * rng.randint(2, 4) + word[pos:]
        return rng.choice(
            [word.translate(leetspeak), rng.choice(" .-").join(word), elongated]
        )

    return re.sub(r"[^\W\d_]{4,}", obfuscate_word, text or "")


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = generate_labelled_texts(600)
    return train_toxicity(
        documents(spark, texts),
        spark.createDataFrame(list(enumerate(labels)), "doc_id long, toxic int"),
    )


def test_restores_obfuscated_words(model):
    texts = [f"the {obfuscated} and" for obfuscated in OBFUSCATION_CASES]
    assert deobfuscate_texts(pa.array(texts), model.characters).to_pylist() == [
        f"the {plain} and" for plain in OBFUSCATION_CASES.values()
    ]


def test_restores_word_boundaries_in_letter_spaced_text(model):
    spaced = pa.array([" ".join("stupididiotloser")])
    assert deobfuscate_texts(spaced, model.characters).to_pylist() == [
        "stupid idiot loser"
    ]


def test_restores_word_boundaries_at_any_offset_in_long_letter_spaced_text(model):
    passages = [
        ["stupid"] * prefix_words + ["idiot", "loser"] * 20 for prefix_words in range(6)
    ]
    spaced = pa.array([" ".join("".join(words)) for words in passages])
    assert deobfuscate_texts(spaced, model.characters).to_pylist() == [
        " ".join(words) for words in passages
    ]


def test_long_tokens_match_full_lattice_decoding(model):
    rng = random.Random(20)
    fragments = [*INSULTS, "1d10t", "$tup!d", "m*r*n", "l0s3r", "tr4sh", "a", "-", "1"]
    tokens = ["".join(rng.choices(fragments, k=rng.randint(1, 80))) for _ in range(200)]
    code_points, offsets = flatten_code_points(pa.array(tokens))
    lattice = build_lattice(code_points, offsets)
    decoded = lattice.written[
        find_best_paths(lattice, offsets[:-1], np.diff(offsets), model.characters)
    ]
    expected = [
        "".join(map(chr, token[token != DROPPED_CODE_POINT]))
        for token in np.split(decoded, offsets[1:-1])
    ]
    assert deobfuscate_texts(pa.array(tokens), model.characters).to_pylist() == expected


def test_plain_text_is_unchanged(model):
    text = generate_text(random.Random(17), 500).lower() + " (1984) costs $15.00 !!!"
    assert deobfuscate_texts(pa.array([text]), model.characters).to_pylist() == [text]


def test_decoding_finds_minimum_cost_path(model):
    code_points, offsets = flatten_code_points(
        pa.array(["1d10t", "s t h", "an1n6", "thhe!", "m*r1n", "a"])
    )
    lattice = build_lattice(code_points, offsets)

    def compute_path_cost(path):
        state = np.zeros(1, np.uint64)
        total = sum(lattice.costs[candidate] for candidate in path)
        for symbol in [
            *(
                lattice.symbols[candidate]
                for candidate in path
                if lattice.written[candidate] != DROPPED_CODE_POINT
            ),
            0,
        ]:
            total += surprise(model.characters, state, np.array([symbol], np.uint64))[0]
            state = advance_states(state, np.array([symbol], np.uint64))
        return total

    best_paths = find_best_paths(
        lattice, offsets[:-1], np.diff(offsets), model.characters
    )
    for start, stop in itertools.pairwise(offsets):
        paths = itertools.product(
            *(range(*lattice.offsets[pos : pos + 2]) for pos in range(start, stop))
        )
        assert compute_path_cost(best_paths[start:stop]) == pytest.approx(
            min(map(compute_path_cost, paths))
        )


def test_detects_obfuscated_insults_anywhere_in_text(spark, model):
    rng = random.Random(18)
    toxic = [
        f"{generate_text(rng, 60)} {obfuscated} the {obfuscated} and {obfuscated}"
        for obfuscated in OBFUSCATION_CASES
    ]
    toxic.append(generate_text(rng, 20_000) + " 1d10t and l0s3r" * 5)
    clean = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, word_count) for word_count in (3, 60, 20_000)),
    ]
    scores = [
        score
        for _, score in sorted(
            to_tuples(
                score_toxicity(documents(spark, toxic + clean), model), "doc_id score"
            )
        )
    ]
    assert (
        min(scores[: len(toxic)]) > 0.5
        and 0 <= min(scores)
        and max(scores[len(toxic) :]) < jobs.TOXICITY_THRESHOLD
    )


def test_high_recall_and_low_false_positive_rate_on_holdout(spark):
    corpus_dir = sample_dir("sf0.1")
    predictions_df = (
        jobs.toxicity_scores(spark, corpus_dir)
        .filter("held_out")
        .join(read_table(spark, corpus_dir, "labels"), "doc_id")
    )
    flag_rate_by_label = dict(
        predictions_df.groupBy("toxic").agg(F.avg("predicted")).collect()
    )
    assert flag_rate_by_label[1] > 0.9 and flag_rate_by_label[0] < 0.01


def test_high_recall_and_low_false_positive_rate_on_obfuscated_holdout(spark):
    corpus_df, labels_df = (
        read_table(spark, sample_dir("sf0.1"), name) for name in ("documents", "labels")
    )
    is_holdout = is_in_fold(*jobs.TOXICITY_HOLDOUT)
    rng = random.Random(19)
    holdout_rows = sorted(
        to_tuples(
            corpus_df.join(labels_df.filter(is_holdout), "doc_id"), "doc_id toxic text"
        )
    )
    rows = [(label, obfuscate_text(rng, text)) for _, label, text in holdout_rows]
    obfuscated_df = spark.createDataFrame(rows, "toxic int, text string")
    scored_df = score_toxicity(
        obfuscated_df, train_toxicity(corpus_df, labels_df.filter(~is_holdout))
    )
    flag_rate_by_label = dict(
        scored_df.groupBy("toxic")
        .agg(F.avg((F.col("score") >= jobs.TOXICITY_THRESHOLD).cast("int")))
        .collect()
    )
    assert flag_rate_by_label[1] > 0.85 and flag_rate_by_label[0] < 0.02


def test_holdout_labels_do_not_leak_into_scores(spark, tmp_path):
    texts, labels = generate_labelled_texts(120)
    baseline = jobs.toxicity_scores(
        spark,
        write_corpus(
            tmp_path / "a",
            texts,
            labels=[(doc_id, 1, label) for doc_id, label in enumerate(labels)],
        ),
    ).collect()
    flipped_labels = [
        (row.doc_id, 0, labels[row.doc_id] ^ row.held_out) for row in baseline
    ]
    assert (
        jobs.toxicity_scores(
            spark, write_corpus(tmp_path / "b", texts, labels=flipped_labels)
        ).collect()
        == baseline
    )


def test_drop_toxic_preserves_non_toxic_rows_and_schema(spark, model):
    corpus_df = with_conflicting_columns(
        documents(spark, ["stupid idiot loser", "the ending", None])
    )
    filtered_df = drop_toxic(corpus_df.union(corpus_df), model, jobs.TOXICITY_THRESHOLD)
    assert filtered_df.dtypes == corpus_df.dtypes and sorted(
        to_tuples(filtered_df, "doc_id score")
    ) == sorted([(1, "extra"), (2, "extra")] * 2)
    single_class_model = train_toxicity(
        corpus_df, spark.createDataFrame([(0, 1)], "doc_id long, toxic int")
    )
    assert (
        drop_toxic(corpus_df, single_class_model, jobs.TOXICITY_THRESHOLD).count() == 3
    )
