"""Normalise leetspeak, spaced-out letters and repeated characters with a noisy channel model.

Each character of a token can be kept, replaced by a letter it resembles, or dropped if it repeats the previous
character or only separates letters. These candidates form a lattice. Viterbi decoding finds the path that
minimises channel cost plus surprisal under a character language model. All tokens in a batch are decoded
together, one lattice column at a time, without beam pruning.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession

from tallyhouse.llm.characters import CONTEXT_LENGTH, WORD_END, advance_states, surprise
from tallyhouse.llm.ragged import (
    iter_bounded_slices,
    changes,
    count_per_row,
    unflatten_code_points,
    unflatten_lists,
    flatten_code_points,
    lengths_to_offsets,
    ranges,
    compute_run_lengths,
)
from tallyhouse.llm.tasks import map_texts, cache_per_worker
from tallyhouse.llm.words import Tokens, contains_pattern, tokenize_on_whitespace

# Maps each leetspeak digit or symbol to the letters it can represent.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "li",
    "+": "t",
    "(": "c",
    "€": "e",
    "*": "aeiou",
}
# Characters inserted between letters: space, punctuation, the soft hyphen and zero-width characters.
SEPARATORS = " .-_*~/\xad\u200b\u200c\u200d"
SINGLE_CHARACTER_PATTERN = r"^\pP?[\pL\pN@$!|+€]\pP{0,3}$"
MIN_SPACED_RUN_LENGTH = 3

# Channel costs, as negative log probabilities.
LETTER_COST = 2.5
PUNCTUATION_COST = 0.5
STRAY_SYMBOL_COST = 7.0
# In spaced-out text, about one space in seven is a real word boundary.
WORD_GAP_COST = 2.0
DROP_IN_RUN_COST = 0.3
DROP_ISOLATED_COST = 7.0

MAX_BATCH_CHARACTERS = 1 << 18
DROPPED_CODE_POINT = 0xFFFFFFFF


@dataclass(frozen=True)
class Lattice:
    """Decoding candidates per character. Those of character i span ``offsets[i]`` to ``offsets[i + 1]``."""

    offsets: np.ndarray
    # Each candidate's output code point (or DROPPED_CODE_POINT) and its language model symbol.
    written: np.ndarray
    symbols: np.ndarray
    costs: np.ndarray


def deobfuscate_column(
    spark: SparkSession, text: Column, ngram_table: np.ndarray
) -> Column:
    """Apply ``deobfuscate_texts`` to a column, using a table from ``characters.count_char_ngrams``.

    Nulls become empty strings.
    """
    get_model = cache_per_worker(spark, np.asarray, ngram_table)
    return map_texts(
        text, lambda texts: deobfuscate_texts(texts, get_model()), "string"
    )


def deobfuscate_texts(texts: pa.Array, ngram_table: np.ndarray) -> pa.Array:
    """Return the most likely plain spelling of each non-null text, lowercased and with whitespace collapsed."""
    tokens = _join_spaced_letters(tokenize_on_whitespace(texts))
    code_points, offsets = flatten_code_points(pc.utf8_lower(tokens.distinct))
    decoded = code_points.copy()
    for batch in iter_bounded_slices(np.diff(offsets), MAX_BATCH_CHARACTERS):
        bounds = offsets[batch.start : batch.stop + 1]
        decoded[bounds[0] : bounds[-1]] = _decode_tokens(
            code_points[bounds[0] : bounds[-1]], bounds - bounds[0], ngram_table
        )
    keep_mask = decoded != DROPPED_CODE_POINT
    decoded_tokens = unflatten_code_points(
        decoded[keep_mask],
        lengths_to_offsets(np.diff(offsets) - count_per_row(~keep_mask, offsets)),
    )
    return pc.binary_join(
        unflatten_lists(decoded_tokens.take(tokens.numbers), tokens.offsets), " "
    )


def build_lattice(code_points: np.ndarray, offsets: np.ndarray) -> Lattice:
    """Build the candidate lattice for a batch of tokens. Tokens without letters can only decode to themselves."""
    alphabet = np.flatnonzero(np.bincount(code_points))
    is_letter = np.isin(
        code_points,
        [
            code_point
            for code_point in alphabet
            if regex.match(r"[\pL\pM]", chr(code_point))
        ],
    )
    token_lengths = np.diff(offsets)
    cumulative_letters = lengths_to_offsets(is_letter)
    letters_before = cumulative_letters[:-1] - np.repeat(
        cumulative_letters[offsets[:-1]], token_lengths
    )
    letters_after = (
        np.repeat(cumulative_letters[offsets[1:]], token_lengths)
        - cumulative_letters[1:]
    )
    in_word = is_letter | (letters_before + letters_after > 0)
    position = ranges(0, token_lengths)
    chars_after = np.repeat(token_lengths, token_lengths) - position - 1

    is_digit = (ord("0") <= code_points) & (code_points <= ord("9"))
    is_stray_symbol = is_digit | (letters_before > 0) & (letters_after > 0)
    identity_costs = np.select(
        [is_letter, code_points == ord(" "), is_stray_symbol],
        [0, WORD_GAP_COST, STRAY_SYMBOL_COST],
        PUNCTUATION_COST,
    )
    candidates = [
        (
            np.arange(len(code_points)),
            code_points,
            np.where(is_letter, code_points, WORD_END),
            identity_costs,
        )
    ]

    non_letter_indices = np.flatnonzero(in_word & ~is_letter)
    for glyph, replacements in HOMOGLYPHS.items():
        indices = non_letter_indices[code_points[non_letter_indices] == ord(glyph)]
        if not glyph.isdigit() and glyph not in "@$€":
            # Treat punctuation after the last letter as literal punctuation.
            indices = indices[letters_after[indices] > 0]
        candidates += [
            np.broadcast_arrays(indices, ord(letter), ord(letter), LETTER_COST)
            for letter in replacements
        ]

    is_run_start = changes(code_points) | (position == 0)
    run_lengths = compute_run_lengths(is_run_start)
    is_separator = np.isin(code_points, list(map(ord, SEPARATORS)))
    is_inner_separator = (
        is_separator
        & (position > 0)
        & (chars_after > 0)
        & (letters_after + np.roll(is_digit, -1) > 0)
    )
    single_before = (position == 1) | np.roll(is_separator, 2)
    single_after = (chars_after == 1) | ~np.roll(is_letter, -2)
    is_likely_obfuscated = (
        np.repeat(run_lengths, run_lengths) > 2
    ) | is_inner_separator & single_before & single_after
    is_repeat = ~is_run_start & (is_letter | is_stray_symbol)
    indices = np.flatnonzero(in_word & (is_repeat | is_inner_separator))
    candidates.append(
        np.broadcast_arrays(
            indices,
            DROPPED_CODE_POINT,
            WORD_END,
            np.where(
                is_likely_obfuscated[indices], DROP_IN_RUN_COST, DROP_ISOLATED_COST
            ),
        )
    )

    char_indices, outputs, symbols, costs = map(np.concatenate, zip(*candidates))
    order = np.argsort(char_indices, kind="stable")
    counts = np.bincount(char_indices, minlength=len(code_points))
    return Lattice(
        lengths_to_offsets(counts),
        outputs[order],
        symbols[order].astype(np.uint64),
        costs[order],
    )


def find_best_paths(
    lattice: Lattice, starts: np.ndarray, lengths: np.ndarray, ngram_table: np.ndarray
) -> np.ndarray:
    """Viterbi-decode the given runs and return the best candidate index per character, concatenated in run order."""
    run_ids = np.arange(len(starts))
    states = np.zeros(len(run_ids), np.uint64)
    costs = np.zeros(len(run_ids))
    backpointers = []
    for step in range(lengths.max(initial=0)):
        # Extend each path of each unfinished run with every candidate for its next character.
        active_paths = np.flatnonzero(lengths[run_ids] > step)
        char_indices = starts[run_ids[active_paths]] + step
        num_candidates = (
            lattice.offsets[char_indices + 1] - lattice.offsets[char_indices]
        )
        parents = np.repeat(active_paths, num_candidates)
        candidates = ranges(lattice.offsets[char_indices], num_candidates)
        run_ids = run_ids[parents]
        states = states[parents]
        symbols = lattice.symbols[candidates]
        has_output = lattice.written[candidates] != DROPPED_CODE_POINT
        costs = (
            costs[parents]
            + lattice.costs[candidates]
            + has_output * surprise(ngram_table, states, symbols)
        )
        states = np.where(has_output, advance_states(states, symbols), states)
        is_final = lengths[run_ids] == step + 1
        costs[is_final] += surprise(
            ngram_table, states[is_final], np.zeros_like(states[is_final])
        )
        states[is_final] = 0
        # Keep the lowest-cost path per run and state; no other can be part of the optimal path.
        order = np.lexsort((costs, states, run_ids))
        best = order[changes(run_ids[order]) | changes(states[order])]
        run_ids = run_ids[best]
        states = states[best]
        costs = costs[best]
        backpointers.append(
            (run_ids, parents[best], candidates[best], np.flatnonzero(is_final[best]))
        )

    offsets = lengths_to_offsets(lengths)
    best_candidates = np.empty(offsets[-1], np.int64)
    paths = np.zeros(0, np.int64)
    for step, (run_ids, parents, candidates, finished_paths) in reversed(
        list(enumerate(backpointers))
    ):
        paths = np.append(paths, finished_paths)
        best_candidates[offsets[run_ids[paths]] + step] = candidates[paths]
        paths = parents[paths]
    return best_candidates


def _decode_tokens(
    code_points: np.ndarray, offsets: np.ndarray, ngram_table: np.ndarray
) -> np.ndarray:
    """Return the output code point for each character, following the best path through each whole token."""
    lattice = build_lattice(code_points, offsets)
    starts, lengths = _find_ambiguous_runs(lattice, offsets)
    decoded = code_points.copy()
    decoded[ranges(starts, lengths)] = lattice.written[
        find_best_paths(lattice, starts, lengths, ngram_table)
    ]
    return decoded


def _find_ambiguous_runs(
    lattice: Lattice, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of the runs that need Viterbi decoding. Run length is unbounded.

    All paths converge to one state after CONTEXT_LENGTH unambiguous characters. A run with that much context,
    or a token boundary, on each side therefore has the same best path in isolation as within its token.
    """
    ambiguous_indices = np.flatnonzero(np.diff(lattice.offsets) > 1)
    token_indices = np.searchsorted(offsets, ambiguous_indices, "right") - 1
    is_run_start = changes(token_indices) | (
        np.diff(ambiguous_indices, prepend=0) > CONTEXT_LENGTH
    )
    is_run_end = np.roll(is_run_start, -1)
    starts = np.maximum(
        ambiguous_indices[is_run_start] - CONTEXT_LENGTH,
        offsets[token_indices[is_run_start]],
    )
    stops = np.minimum(
        ambiguous_indices[is_run_end] + 1 + CONTEXT_LENGTH,
        offsets[token_indices[is_run_end] + 1],
    )
    return starts, stops - starts


def _join_spaced_letters(tokens: Tokens) -> Tokens:
    """Merge each run of at least MIN_SPACED_RUN_LENGTH single-character tokens so its spaces can be dropped."""
    is_single = contains_pattern(tokens.distinct, SINGLE_CHARACTER_PATTERN)[
        tokens.numbers
    ]
    is_run_start = np.append(changes(is_single), True)
    is_run_start[tokens.offsets] = True
    bounds = np.flatnonzero(is_run_start)
    is_spaced = is_single[bounds[:-1]] & (np.diff(bounds) >= MIN_SPACED_RUN_LENGTH)
    starts = bounds[:-1][is_spaced]
    lengths = np.diff(bounds)[is_spaced]
    run_tokens = tokens.distinct.take(tokens.numbers[ranges(starts, lengths)])
    merged_tokens = pc.binary_join(
        unflatten_lists(run_tokens, lengths_to_offsets(lengths)),
        pa.scalar(" ", run_tokens.type),
    )
    token_ids = tokens.numbers.copy()
    token_ids[starts] = len(tokens.distinct) + np.arange(len(starts))
    removed_indices = ranges(starts + 1, lengths - 1)
    offsets = tokens.offsets - np.searchsorted(removed_indices, tokens.offsets)
    return Tokens(
        pa.concat_arrays([tokens.distinct, merged_tokens]),
        np.delete(token_ids, removed_indices),
        offsets,
    )
