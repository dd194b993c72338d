"""Task-local tokenization with dictionary encoding, so expensive steps can run once per distinct token."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.ragged import (
    count_per_row,
    unflatten_lists,
    get_list_lengths,
    lengths_to_offsets,
)


@dataclass(frozen=True)
class Tokens:
    """Dictionary-encoded tokens of a batch: ``numbers`` indexes into ``distinct``, and ``offsets`` delimits the texts."""

    distinct: pa.Array
    numbers: np.ndarray
    offsets: np.ndarray


def tokenize_on_whitespace(texts: pa.Array) -> Tokens:
    """Split non-null texts on whitespace."""
    return _dictionary_encode_tokens(pc.utf8_split_whitespace(texts))


def tokenize_words(texts: pa.Array) -> Tokens:
    """Split non-null texts into lowercase runs of letters."""
    tokens = tokenize_on_whitespace(texts)
    words = _dictionary_encode_tokens(
        pc.split_pattern_regex(pc.utf8_lower(tokens.distinct), r"[^\pL\pM]+")
    )
    word_ids_per_token = unflatten_lists(words.numbers, words.offsets).take(
        tokens.numbers
    )
    return Tokens(
        words.distinct,
        word_ids_per_token.values.to_numpy(),
        word_ids_per_token.offsets.to_numpy()[tokens.offsets],
    )


def contains_pattern(strings: pa.Array, pattern: str) -> np.ndarray:
    """Return a boolean mask of the strings that contain a match for the regex. Strings must be non-null."""
    return pc.match_substring_regex(strings, pattern).to_numpy(zero_copy_only=False)


def _dictionary_encode_tokens(token_lists: pa.Array) -> Tokens:
    encoded = token_lists.flatten().dictionary_encode()
    indices = encoded.indices.to_numpy()
    is_nonempty = indices != pc.index(encoded.dictionary, "").as_py()
    lengths = get_list_lengths(token_lists)
    return Tokens(
        encoded.dictionary,
        indices[is_nonempty],
        lengths_to_offsets(
            lengths - count_per_row(~is_nonempty, lengths_to_offsets(lengths))
        ),
    )
