"""A character-level language model of words, trained on a whole corpus.

The model is an interpolated 5-gram. Counts are hashed into a fixed-size table, so the model stays small
enough to broadcast regardless of the corpus and its writing systems.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.corpus import text_or_empty
from tallyhouse.llm.ragged import flatten_code_points, ranges
from tallyhouse.llm.tasks import aggregate_slot_counts
from tallyhouse.llm.words import tokenize_words

# A state packs the last CONTEXT_LENGTH characters of the current word, 16 bits each. It is 0 between words.
CONTEXT_LENGTH = 4
WORD_END = 0
TABLE_BITS = 21
UNSEEN_PROBABILITY = 1e-3
# The weight of the lower-order estimate, as a pseudo-count.
SMOOTHING = 4.0
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def count_char_ngrams(documents: DataFrame) -> np.ndarray:
    """Build the hashed n-gram count table from all words in the corpus. Null texts are ignored."""
    return aggregate_slot_counts(
        documents, text_or_empty(), 1 << TABLE_BITS, _iter_ngram_counts
    ).astype(np.float32)


def surprise(table: np.ndarray, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Return the negative log probability of each symbol given its state. WORD_END between words scores 0."""
    probability = np.full(len(states), UNSEEN_PROBABILITY, np.float32)
    for context_slots, ngram_slots in _iter_hash_slots(states, symbols):
        context_counts = table[context_slots]
        probability = (
            np.minimum(table[ngram_slots], context_counts) + SMOOTHING * probability
        ) / (context_counts + SMOOTHING)
    return np.where((states | symbols) == 0, 0, -np.log(np.maximum(probability, 1e-30)))


def advance_states(states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Return the next state after consuming each symbol."""
    return np.where(symbols == WORD_END, 0, states << 16 | symbols & 0xFFFF)


def _iter_ngram_counts(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    words = tokenize_words(texts)
    code_points, offsets = flatten_code_points(words.distinct)
    symbols = np.insert(code_points, offsets[1:], WORD_END).astype(np.uint64)
    sizes = np.diff(offsets) + 1
    position_in_word = ranges(0, sizes)
    states = np.zeros(len(symbols), np.uint64)
    for lag in range(CONTEXT_LENGTH):
        states |= (
            np.where(position_in_word > lag, np.roll(symbols, lag + 1) & 0xFFFF, 0)
            << 16 * lag
        )
    occurrences = np.repeat(np.bincount(words.numbers, minlength=len(sizes)), sizes)
    for context_slots, ngram_slots in _iter_hash_slots(states, symbols):
        yield context_slots, occurrences
        yield ngram_slots, occurrences


def _iter_hash_slots(
    states: np.ndarray, symbols: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the table slots of the contexts and their n-grams, for each context length from 0 to CONTEXT_LENGTH."""
    for length in range(CONTEXT_LENGTH + 1):
        context_hash = (
            (states & (1 << 16 * length) - 1) * _HASH_MULTIPLIER + length + 1
        ) * _HASH_MULTIPLIER
        ngram_hash = (context_hash ^ context_hash >> 32 ^ symbols) * _HASH_MULTIPLIER
        yield (context_hash >> 64 - TABLE_BITS).view(np.int64), (
            ngram_hash >> 64 - TABLE_BITS
        ).view(np.int64)
