"""Byte-level BPE vocabulary that encodes by dynamic programming over byte prefixes.

A token sequence is a valid BPE encoding if and only if every adjacent pair re-encodes to the same
two tokens (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).
Each byte prefix therefore has exactly one valid last token: the token ending there that is compatible
with the last token of the preceding prefix. This last-token table represents the encoding of every
prefix, and appending bytes never changes its existing entries.
"""

import base64
import re
import sys
from array import array
from collections.abc import Iterable, Sequence
from functools import cache, cached_property, lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Pretokenization regex template, with placeholders for letters (L), numbers (N) and whitespace (S).
SPLIT_PATTERN = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)

# The characters with Unicode's White_Space property.
WHITE_SPACE = r"\t-\r\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

# Size of the piece and token-pair LRU caches, which use about 100 MB per worker.
CACHE_ENTRIES = 1 << 18
MAX_CACHED_PIECE_CHARS = 64

_NON_BMP_CHAR = re.compile("[\U00010000-\U0010ffff]")
_NO_MERGE_RANK = 1 << 31


def pretokenize(text: str) -> list[str]:
    """Split text into pieces to encode separately. Non-BMP character classes are slow, so are used only if needed."""
    return _split_pattern(
        sys.maxunicode if _NON_BMP_CHAR.search(text) else 0xFFFF
    ).findall(text)


class Vocabulary:
    """BPE tokens ordered by rank. A token's id is its rank, and lower ranks are merged first."""

    def __init__(self, tokens: Sequence[bytes]):
        self.tokens = list(tokens)
        token_to_id = {token: rank for rank, token in enumerate(self.tokens)}
        if len(token_to_id) < len(self.tokens) or any(
            bytes([byte]) not in token_to_id for byte in range(256)
        ):
            raise ValueError(
                "A vocabulary needs distinct tokens, with one for every byte"
            )
        self._merged: dict[tuple[int, int], int] = {}
        self._halves: dict[int, tuple[int, int]] = {}
        self._matcher = ahocorasick.Automaton()
        for rank, token in enumerate(self.tokens):
            self._matcher.add_word(token.decode("latin-1"), (rank, len(token)))
            if len(token) != 1:
                self._halves[rank] = self._last_merge(token, rank, token_to_id)
                self._merged[self._halves[rank]] = rank
        self._matcher.make_automaton()

    @classmethod
    def from_ranks(cls, lines: Iterable[str]) -> "Vocabulary":
        """Parse `<base64 token> <rank>` lines. Ranks must be contiguous and start at 0."""
        ranked_tokens = sorted(
            (int(rank), token)
            for token, rank in map(str.split, filter(str.strip, lines))
        )
        if [rank for rank, _ in ranked_tokens] != list(range(len(ranked_tokens))):
            raise ValueError("Ranks must run from 0 without gaps")
        return cls([base64.b64decode(token) for _, token in ranked_tokens])

    def encode(self, text: str) -> np.ndarray:
        pieces = pretokenize(text)
        all_cacheable = max(map(len, pieces), default=0) <= MAX_CACHED_PIECE_CHARS
        return np.frombuffer(
            b"".join(map(self._cached_ids if all_cacheable else self._any_ids, pieces)),
            np.int32,
        )

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))

    def last_tokens(self, piece: bytes, known: Iterable[int] = ()) -> list[int]:
        """Return the last token of each prefix of `piece`, resuming after the precomputed entries in `known`."""
        table = list(known)
        may_follow = self._cached_may_follow
        search_start = max(0, len(table) - self._longest)
        # Matches are ordered by end position, longest first. The first compatible match is the next entry.
        for end, (token, length) in self._matcher.iter(
            piece.decode("latin-1"), search_start
        ):
            if end == len(table) and (
                length > end or may_follow(table[end - length], token)
            ):
                table.append(token)
        return table

    def ids_from(self, table: Sequence[int]) -> list[int]:
        """Backtrack through a last-token table to get token ids. Tables of consecutive pieces may be concatenated."""
        ids, end = [], len(table)
        while end > 0:
            ids.append(table[end - 1])
            end -= len(self.tokens[ids[-1]])
        return ids[::-1]

    def may_follow(self, left: int, right: int) -> bool:
        """Return whether the concatenated bytes of two tokens re-encode to the same pair.

        Undoes the merges at the token boundary in reverse order, checking for a pair spanning the
        boundary that would have merged earlier. Rank ties go to the leftmost pair.
        """
        rank_limit = _NO_MERGE_RANK
        while self._merged.get((left, right), _NO_MERGE_RANK) >= rank_limit:
            if left in self._halves and (left > right or right not in self._halves):
                rank_limit, left = left, self._halves[left][1]
            elif right in self._halves:
                rank_limit = right + 1
                right = self._halves[right][0]
            else:
                return True
        return False

    def _last_merge(
        self, token: bytes, rank: int, token_to_id: dict[bytes, int]
    ) -> tuple[int, int]:
        for split_index in range(1, len(token)):
            pair = token[:split_index], token[split_index:]
            if all(
                len(part) == 1 or token_to_id.get(part, rank) < rank for part in pair
            ):
                if self.may_follow(token_to_id[pair[0]], token_to_id[pair[1]]):
                    return token_to_id[pair[0]], token_to_id[pair[1]]
        raise ValueError(f"No merge of earlier tokens gives {token!r}")

    def _packed_ids(self, piece: str) -> bytes:
        return array("i", self.ids_from(self.last_tokens(piece.encode()))).tobytes()

    def _any_ids(self, piece: str) -> bytes:
        return (
            self._cached_ids(piece)
            if len(piece) <= MAX_CACHED_PIECE_CHARS
            else self._packed_ids(piece)
        )

    @cached_property
    def _longest(self) -> int:
        return max(map(len, self.tokens))

    @cached_property
    def _cached_ids(self):
        return lru_cache(CACHE_ENTRIES)(self._packed_ids)

    @cached_property
    def _cached_may_follow(self):
        return lru_cache(CACHE_ENTRIES)(self.may_follow)

    def __getstate__(self) -> dict:
        return {
            name: value
            for name, value in vars(self).items()
            if not name.startswith("_cached")
        }


@cache
def _split_pattern(last_code_point: int) -> re.Pattern:
    """Compile the pretokenization regex, using Arrow's Unicode version to classify letters and numbers."""
    code_points = np.concatenate(
        [np.arange(0xD800), np.arange(0xE000, last_code_point + 1)]
    ).astype(np.uint32)
    characters = pa.array(code_points.view("U1"))

    def format_ranges(mask: pa.Array) -> str:
        selected = code_points[mask.to_numpy(zero_copy_only=False)]
        runs = np.split(selected, np.flatnonzero(np.diff(selected) > 1) + 1)
        return "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs)

    letters = format_ranges(pc.utf8_is_alpha(characters))
    numbers = format_ranges(pc.utf8_is_numeric(characters))
    return re.compile(SPLIT_PATTERN.format(L=letters, N=numbers, S=WHITE_SPACE))
