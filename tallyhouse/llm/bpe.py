"""Byte-level BPE implemented as longest-match search with backtracking, instead of pair merging.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible, that
is, the pair's concatenated bytes encode to the same two tokens (Berglund and van der Merwe, 2023). An
Aho-Corasick automaton over the vocabulary, with bytes decoded as Latin-1, finds the longest token at every
position. The encoder accepts that token if it is compatible with the previous one, and otherwise tries
shorter tokens or backtracks. Dead-end positions are never revisited, so the running time is linear in the
length of a piece, even for very long pieces.
"""

import base64
import re
from collections.abc import Callable, Iterable, Sequence
from functools import lru_cache
from itertools import chain

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.chunks import SPLIT_PATTERN, ChunkEncoder
from tallyhouse.llm.ragged import (
    unflatten_bytes,
    flatten_bytes,
    get_list_lengths,
    lengths_to_offsets,
)
from tallyhouse.llm.tasks import map_token_ids, map_texts, cache_per_worker

NO_TOKEN = -1
MAX_CACHED_PAIRS = 1 << 18

PIECE_REGEX = regex.compile(SPLIT_PATTERN)
# Letters and digits added after Unicode 16.0, which tiktoken still treats as symbols.
NEWER_UNICODE_REGEX = re.compile(
    r"[\u0558\u058B-\u058C\u088F\u0C5C\u0CDC\u208F\u209D-\u209F\uA7CE-\uA7CF\uA7D2\uA7D4\uA7DD\uA7E2\uA7F1"
    r"\uAB6C-\uAB6D\U000107BB-\U000107BF\U00010940-\U00010959\U00010EC5-\U00010EC7\U00010ED9-\U00010EEE\U00011B0A"
    r"\U00011DB0-\U00011DDB\U00011DE0-\U00011DE9\U00011DF1\U0001246F\U00012475-\U0001247F\U00012550-\U00012686"
    r"\U00016EA0-\U00016EB8\U00016EBB-\U00016ED3\U00016FF2-\U00016FF6\U000187F8-\U000187FF\U00018CD6-\U00018CDA"
    r"\U00018D09-\U00018D20\U00018D80-\U00018DF2\U00018E00-\U00019191\U000191A0-\U000191D2\U0001B123-\U0001B128"
    r"\U0001B168\U0001D6A6\U0001DF1F-\U0001DF24\U0001DF2B-\U0001DF81\U0001DF90-\U0001DF96\U0001DFCD-\U0001DFFF"
    r"\U0001E6C0-\U0001E6DE\U0001E6E0-\U0001E6E2\U0001E6E4-\U0001E6E5\U0001E6E7-\U0001E6ED\U0001E6F0-\U0001E6F4"
    r"\U0001E6FE-\U0001E6FF\U0002B73A-\U0002B73F\U0002B81E\U0002CEA2-\U0002CEAD\U000323B0-\U00033479"
    r"\U0003D000-\U0003FC3F]"
)


def read_ranks(path: str) -> list[bytes]:
    """Read the tokens of a ``.tiktoken`` file, indexed by rank. Missing ranks map to empty bytes."""
    with open(path, "rb") as lines:
        tokens = {
            int(rank): base64.b64decode(token)
            for token, rank in filter(None, map(bytes.split, lines))
        }
    if len({token for token in tokens.values() if len(token) == 1}) < 256:
        raise ValueError(f"{path} lacks tokens for single bytes")
    return [tokens.get(rank, b"") for rank in range(max(tokens) + 1)]


def encode_documents(documents: DataFrame, tokens: Sequence[bytes]) -> DataFrame:
    """Add an ``ids`` column with the full text encoded using the ranked ``tokens``, without special tokens.

    Null and empty texts produce no ids. Rows are encoded independently and are not deduplicated. Other
    columns are preserved, except that an existing ``ids`` column is replaced.
    """
    get_encoder = cache_per_worker(documents.sparkSession, text_encoder, list(tokens))
    return documents.withColumn(
        "ids",
        map_texts(
            F.col("text"), lambda texts: get_encoder().encode(texts), "array<int>"
        ),
    )


def decode_ids(spark: SparkSession, ids: Column, tokens: Sequence[bytes]) -> Column:
    """Decode an array of token ids to bytes. Nulls decode to empty bytes, and an unknown id raises an error."""
    return map_token_ids(ids, make_decoder(spark, tokens), "binary")


def make_decoder(
    spark: SparkSession, tokens: Sequence[bytes]
) -> Callable[[pa.Array], pa.Array]:
    """Return the executor-side function behind ``decode_ids``, which maps lists of token ids to bytes."""
    get_vocabulary = cache_per_worker(spark, pa.array, list(tokens), pa.large_binary())

    def decode(id_lists: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(
            get_vocabulary().take(id_lists.flatten()).fill_null(b"")
        )
        return unflatten_bytes(
            data, offsets[lengths_to_offsets(get_list_lengths(id_lists))]
        )

    return decode


class BacktrackingEncoder:
    """BPE encoder for individual pieces, given as Latin-1 strings. The vocabulary must be in rank order."""

    def __init__(self, tokens: Sequence[bytes]):
        self._texts = [token.decode("latin-1") for token in tokens]
        self._ranks = {text: rank for rank, text in enumerate(self._texts) if text}
        self._lengths = [len(text) for text in self._texts]
        # For each token: its longest proper prefix token, and the pair of tokens it is merged from.
        self._shorter = [NO_TOKEN] * len(tokens)
        self._halves: dict[int, tuple[int, int] | None] = {}
        self._automaton = ahocorasick.Automaton()
        for text in sorted(self._ranks, key=len):
            self._learn(text)
        self._automaton.make_automaton()
        self.compatible = lru_cache(MAX_CACHED_PAIRS)(self._stay_apart)

    def encode(self, piece: str) -> list[int]:
        """Return the token ids of a non-empty piece. A piece found in the vocabulary encodes to that single token."""
        if piece in self._ranks:
            return [self._ranks[piece]]
        # Matches are ordered by end position, so the last match for each start position is the longest.
        longest_match = {
            end_index - offset: token
            for end_index, (offset, token) in self._automaton.iter(piece)
        }
        lengths = self._lengths
        longest_prefix = self._shorter
        is_compatible = self.compatible
        ids: list[int] = []
        dead_ends = set()
        position, token = 0, longest_match[0]
        while True:
            if token == NO_TOKEN:
                dead_ends.add(position)
                token = ids.pop()
                position -= lengths[token]
            elif (end := position + lengths[token]) not in dead_ends and (
                not ids or is_compatible(ids[-1], token)
            ):
                ids.append(token)
                if end == len(piece):
                    return ids
                position, token = end, longest_match[end]
                continue
            token = longest_prefix[token]

    def _learn(self, text: str) -> None:
        """Register a token unless it is unreachable by merging. All shorter tokens must be processed first."""
        token = self._ranks[text]
        prefixes = [self._ranks.get(text[:end]) for end in range(len(text) - 1, 0, -1)]
        prefixes = [prefix for prefix in prefixes if prefix in self._halves]
        splits = (
            (prefix, self._ranks.get(text[self._lengths[prefix] :]))
            for prefix in prefixes
        )
        merge_pair = next(
            (
                pair
                for pair in splits
                if pair[1] in self._halves and self._form_apart(*pair)
            ),
            None,
        )
        if merge_pair and any(
            self._halves[part] and part > token for part in merge_pair
        ):
            raise ValueError(
                f"token {token} is ranked before a token that it is merged from"
            )
        if merge_pair or len(text) == 1:
            self._halves[token] = merge_pair
            self._shorter[token] = prefixes[0] if prefixes else NO_TOKEN
            self._automaton.add_word(text, (len(text) - 1, token))

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether the concatenated bytes of two tokens encode to the same two tokens."""
        return self._texts[left] + self._texts[
            right
        ] not in self._ranks and self._form_apart(left, right)

    def _form_apart(self, left: int, right: int) -> bool:
        """Return whether two adjacent tokens can both be formed before any merge crosses their boundary.

        Merges next to the boundary are undone in reverse order. For equal ranks, the left merge applies first.
        """
        while self._halves[left] or self._halves[right]:
            if self._halves[right] and (right >= left or not self._halves[left]):
                rank_limit = right + 1
                right = self._halves[right][0]
            else:
                rank_limit, left = left, self._halves[left][1]
            if (
                self._ranks.get(self._texts[left] + self._texts[right], rank_limit)
                < rank_limit
            ):
                return False
        return True


def split_pieces(text: str) -> list[str]:
    """Pre-tokenise ``text`` with SPLIT_PATTERN, using the Unicode 16.0 definitions of letters and digits."""
    if text.isascii() or not NEWER_UNICODE_REGEX.search(text):
        return PIECE_REGEX.findall(text)
    return [
        text[match.start() : match.end()]
        for match in PIECE_REGEX.finditer(NEWER_UNICODE_REGEX.sub("?", text))
    ]


def text_encoder(tokens: Sequence[bytes]) -> ChunkEncoder:
    """Build an encoder for full texts that encodes each piece from ``split_pieces`` independently."""
    encode_piece = BacktrackingEncoder(tokens).encode

    def encode(texts: list[str]) -> Iterable[int]:
        pieces = (
            piece.encode().decode("latin-1")
            for text in texts
            for piece in split_pieces(text)
        )
        return chain.from_iterable(map(encode_piece, pieces))

    return ChunkEncoder(encode, [len(token) for token in tokens])
