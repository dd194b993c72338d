"""Text quality classifier trained with non-negative positive-unlabelled (PU) learning (Kiryo et al., 2017).

There are no labelled negatives. The unlabelled corpus is a mixture of good and bad text, so its loss as negatives,
minus the contribution of the positives, is an unbiased estimate of the loss on bad text. That estimate is clamped
at zero, since a negative value indicates overfitting. The class prior is also estimated (Garg et al., 2021).

Each text is reduced to a few binned signals (its levels). Texts with equal levels have equal loss, so one aggregation
over the corpus gives the exact risk for any weights, in a table whose size is bounded by the level combinations.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.logistic import fit_logistic, sigmoid
from tallyhouse.llm.ragged import changes, count_per_row, lengths_to_row_indices
from tallyhouse.llm.tasks import map_texts
from tallyhouse.llm.words import contains_pattern, tokenize_on_whitespace
from tallyhouse.operators.joins import flag_matches

# Bin edges for each signal. All signals except the last are fractions of the text's tokens.
SIGNAL_BIN_EDGES = {
    "in capitals": (0.05, 0.15, 0.4),
    "with symbols": (0.02, 0.08, 0.2, 0.4),
    "with digits": (0.05, 0.25),
    "without letters": (0.05, 0.15, 0.3),
    "ending a sentence": (0.005, 0.25, 0.5),
    "equal to the one before": (0.05, 0.15, 0.3, 0.6),
    "repeating an earlier pair": (0.15, 0.4, 0.7),
    "tokens": (8, 40, 400),
}
L2_PENALTY = 1.0
GRADIENT_STEPS = 1500


@dataclass(frozen=True)
class QualityModel:
    """The class prior (fraction of good text) and the weights: an intercept, then one per signal bin edge."""

    prior: float
    weights: tuple[float, ...]


def add_signal_levels(documents: DataFrame) -> DataFrame:
    """Add or replace ``levels``, the bin index of each signal in ``SIGNAL_BIN_EDGES`` over the whole text.

    Null and empty texts get level 0 for every signal. All rows are processed, including duplicates.
    """
    return documents.withColumn(
        "levels", map_texts(F.col("text"), _compute_signal_levels, "array<tinyint>")
    )


def train_quality_model(
    levels_df: DataFrame, trusted_df: DataFrame, prior: float | None = None
) -> QualityModel:
    """Train a PU classifier on the output of ``add_signal_levels``.

    All rows are used as unlabelled examples, and those whose ``doc_id`` is in ``trusted_df`` also as positives.
    The trusted texts must be a representative sample of the good ones. ``prior``, the fraction of good texts in
    the corpus, is estimated unless given. With no trusted texts, including on empty inputs, every text scores 0.5.
    """
    flagged_df = flag_matches(
        levels_df.select("doc_id", "levels"), trusted_df, "doc_id", "is_trusted"
    )
    in_first_fold = F.xxhash64("doc_id") < 0
    counts_df = flagged_df.groupBy("levels").agg(
        *(
            F.count_if(fold & subset)
            for subset in (F.col("is_trusted"), F.lit(True))
            for fold in (in_first_fold, ~in_first_fold)
        )
    )
    levels, *counts = counts_df.orderBy("levels").toArrow().columns
    features = _thermometer_encode(
        levels.combine_chunks().flatten().to_numpy().reshape(-1, len(SIGNAL_BIN_EDGES))
    )
    positives, unlabelled = np.array(
        [column.to_numpy() for column in counts], float
    ).reshape(2, 2, -1)
    if not positives.any():
        return QualityModel(0.5, (0.0,) * features.shape[1])
    prior = estimate_prior(features, positives, unlabelled) if prior is None else prior
    return QualityModel(
        prior,
        tuple(
            minimise_risk(
                features, positives.sum(axis=0), unlabelled.sum(axis=0), prior
            ).tolist()
        ),
    )


def quality_score(model: QualityModel) -> Column:
    """Return a quality score from 0 to 1 based on ``levels``. A score of 0.5 or more predicts good text."""
    margin, offset = F.lit(model.weights[0]), 1
    for signal_index, edges in enumerate(SIGNAL_BIN_EDGES.values()):
        level_weights = np.cumsum([0.0, *model.weights[offset : offset + len(edges)]])
        margin = margin + F.lit(level_weights.tolist())[F.col("levels")[signal_index]]
        offset = offset + len(edges)
    return 1 / (1 + F.exp(-margin))


def estimate_prior(
    features: np.ndarray, positives: np.ndarray, unlabelled: np.ndarray
) -> float:
    """Estimate the fraction of good text from the counts of each cell (level combination) in two folds.

    A positive-versus-unlabelled classifier trained on one fold ranks the cells of the other. The top cells
    contain almost only good text, so their ratio of unlabelled to positive mass estimates the prior. The
    cut-off is chosen to minimise an upper confidence bound on that ratio.
    """
    if not positives.any(axis=1).all():
        return 1.0
    scored_folds = []
    for holdout_fold, train_fold in ((0, 1), (1, 0)):
        balanced_unlabelled = (
            unlabelled[train_fold]
            * positives[train_fold].sum()
            / unlabelled[train_fold].sum()
        )
        margins = features @ fit_logistic(
            features, positives[train_fold], balanced_unlabelled, L2_PENALTY
        )
        scored_folds.append(
            np.column_stack(
                [-margins, positives[holdout_fold], unlabelled[holdout_fold]]
            )
        )
    cells = np.concatenate(scored_folds)
    cumulative_mass = np.cumsum(
        cells[np.argsort(cells[:, 0], kind="stable"), 1:], axis=0
    ) / [positives.sum(), unlabelled.sum()]
    positive_mass, unlabelled_mass = cumulative_mass[cumulative_mass[:, 0] > 0].T
    error_bound = (
        1 / math.sqrt(positives.sum()) + 1 / math.sqrt(unlabelled.sum()) + 0.01
    )
    best_cutoff = np.argmin((unlabelled_mass + error_bound) / positive_mass)
    return float(min(unlabelled_mass[best_cutoff] / positive_mass[best_cutoff], 1))


def minimise_risk(
    features: np.ndarray, positives: np.ndarray, unlabelled: np.ndarray, prior: float
) -> np.ndarray:
    """Return the weights that minimise the non-negative PU risk under the sigmoid loss, using full-batch Adam.

    The risk is ``prior * R(positives as good) + max(0, R(unlabelled as bad) - prior * R(positives as bad))``.
    While the term inside ``max`` is negative, each step does gradient ascent on it instead of descent on the total.
    """
    positive_mass = prior * positives / positives.sum()
    negative_mass = unlabelled / unlabelled.sum() - positive_mass
    weight_decay = np.append(
        0, np.full(features.shape[1] - 1, 0.1 * L2_PENALTY / positives.sum() + 1e-4)
    )
    weights, first_moment, second_moment = np.zeros((3, features.shape[1]))
    best_weights, best_risk = weights, math.inf
    for step in range(1, GRADIENT_STEPS + 1):
        probs = sigmoid(features @ weights)
        negative_risk = negative_mass @ probs
        risk = (
            positive_mass @ (1 - probs)
            + max(negative_risk, 0)
            + weight_decay @ weights**2 / 2
        )
        if risk < best_risk:
            best_weights, best_risk = weights, risk
        margin_gradient = (
            (negative_mass - positive_mass if negative_risk >= 0 else -negative_mass)
            * probs
            * (1 - probs)
        )
        gradient = features.T @ margin_gradient + weight_decay * weights
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.999 * second_moment + 0.001 * gradient**2
        learning_rate = (
            0.1
            * (1 - step / GRADIENT_STEPS)
            * math.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        weights = weights - learning_rate * first_moment / (
            np.sqrt(second_moment) + 1e-12
        )
    return best_weights


def _compute_signal_levels(texts: pa.Array) -> pa.Array:
    tokens = tokenize_on_whitespace(texts)
    token_counts = np.diff(tokens.offsets)
    rows = lengths_to_row_indices(token_counts)
    word_ids = (
        pc.utf8_lower(tokens.distinct)
        .dictionary_encode()
        .indices.to_numpy()[tokens.numbers]
    )
    radix = len(tokens.distinct) + 1
    bigram_keys = np.sort(
        (rows * radix + word_ids) * radix
        + np.where(changes(rows), radix - 1, np.roll(word_ids, 1))
    )

    def token_fraction(mask: np.ndarray) -> np.ndarray:
        return count_per_row(mask, tokens.offsets) / np.maximum(token_counts, 1)

    def fraction_matching(pattern: str) -> np.ndarray:
        return token_fraction(
            contains_pattern(tokens.distinct, pattern)[tokens.numbers]
        )

    signals = {
        "in capitals": fraction_matching(r"^[^\p{Ll}]*\p{Lu}\p{Lu}[^\p{Ll}]*$"),
        "with symbols": fraction_matching(r"[\pS#%&*@\\_{}]|[!?]{2}"),
        "with digits": fraction_matching(r"\pN"),
        "without letters": fraction_matching(r"^\PL*$"),
        "ending a sentence": fraction_matching(r"[.!?。]$"),
        "equal to the one before": token_fraction(~changes(word_ids) & ~changes(rows)),
        "repeating an earlier pair": token_fraction(~changes(bigram_keys)),
        "tokens": token_counts,
    }
    levels = np.column_stack(
        [np.digitize(signals[name], edges) for name, edges in SIGNAL_BIN_EDGES.items()]
    )
    return pa.FixedSizeListArray.from_arrays(
        levels.astype(np.int8).ravel(), len(SIGNAL_BIN_EDGES)
    )


def _thermometer_encode(levels: np.ndarray) -> np.ndarray:
    """Encode each row of levels as an intercept plus one indicator per bin edge, set if the signal reaches it."""
    indicators = [
        levels[:, [signal_index]] > np.arange(len(edges))
        for signal_index, edges in enumerate(SIGNAL_BIN_EDGES.values())
    ]
    return np.column_stack([np.ones(len(levels)), *indicators])
