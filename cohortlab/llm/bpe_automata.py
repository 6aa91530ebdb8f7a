"""A byte-level BPE tokenizer as two automata: a pre-tokenizer and a token counter.

A token sequence is the BPE encoding of its bytes if and only if no merge would apply across any
adjacent pair (Berglund, Martens and van der Merwe, 2024). The merge automaton tracks all such
sequences at once. Exactly one ends at each byte, so counting never has to replay the merges.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

# Sentinels for a special token, end of text and end of piece. These bytes never occur in UTF-8.
SPECIAL, TEXT_END, PIECE_END = 0xFD, 0xFE, 0xFF
SPECIAL_MARK, TEXT_END_MARK = bytes([SPECIAL, TEXT_END]).decode(
    errors="surrogateescape"
)
_LEFT, _RIGHT = 0, 1

# The byte-level pre-tokenizer regex, written over character classes: x for a letter not used in
# contractions, 0 for a number, a line feed for whitespace, $ for a sentinel and ! for the rest.
_PIECE_PATTERN = re.compile(
    r"\$|'(?:[stmd]|[rv]e|ll)| ?[a-z]+| ?0+| ?[!']+|\s+(?![^\s$])|\s+"
)
_LITERAL_CHARS = b" 'stmdrvel"
_PLAIN_LETTER = re.compile("(?<!')(?<!'.)[a-z]")

Merges = dict[bytes, tuple[bytes, bytes, int]]


class PieceAutomaton:
    """Reads character classes and emits 1 at the start of each piece, with a one-character delay.

    A state is an abbreviated form of the current piece, followed by the pending character.
    """

    start = "$"

    def __init__(self):
        self._splitter = ByteLevel(add_prefix_space=False)
        self._kinds = np.zeros(0x110000, np.uint8)
        self._kinds[[*_LITERAL_CHARS]] = [*_LITERAL_CHARS]
        self._kinds[[ord(SPECIAL_MARK), ord(TEXT_END_MARK)]] = ord("$")

    def kinds(self, text: str) -> np.ndarray:
        """Return each character's class, cached from ``tokenizers`` to match its Unicode version."""
        code_points = np.array([text]).view(np.uint32)
        if (char_classes := self._kinds.take(code_points)).all():
            return char_classes
        for code in np.unique(code_points[char_classes == 0]).tolist():
            matches = (
                c
                for c in "x0!"
                if len(self._splitter.pre_tokenize_str(c + chr(code))) == 1
            )
            self._kinds[code] = ord(next(matches, "\n"))
        return self._kinds.take(code_points)

    def step(self, state: str, char_class: int) -> tuple[str, int]:
        text = state + chr(char_class)
        pending_pos = len(state) - 1
        piece_start = max(
            m.start() for m in _PIECE_PATTERN.finditer(text) if m.start() <= pending_pos
        )
        abbreviated = (
            state[piece_start : piece_start + 2] + state[piece_start + 2 :][-1:]
        )
        return _PLAIN_LETTER.sub("x", abbreviated + chr(char_class)), int(
            piece_start == pending_pos
        )


class MergeAutomaton:
    """Reads the bytes of each piece and emits the number of newly committed tokens.

    A state holds the last token if the piece ended here, the uncommitted count through that token,
    and the longer candidate tokens. Candidates are grouped as ``(prefix, mask, prior_count)``, where
    ``mask`` has one bit per token that starts with ``prefix``, in sorted order.
    """

    start = (b"", 0, ())

    def __init__(self, merges: Merges):
        self._merges = merges
        self._tokens = sorted([*merges, *(bytes([byte]) for byte in range(SPECIAL))])
        self._grown_from = defaultdict(list)
        self._joining = defaultdict(list)
        for token, (left, right, _) in merges.items():
            self._grown_from[left].append(token)
            self._joining[left + right[:1]].append(token)
        self._openers: dict[tuple[bytes, int], int] = {}

    def step(self, state: tuple, byte: int) -> tuple[tuple, int]:
        last_token, count, candidates = state
        if byte >= SPECIAL:
            return self.start, count + (byte == SPECIAL)
        symbol = bytes([byte])
        extended = [
            (prefix + symbol, self._narrow(prefix, mask, symbol), n)
            for prefix, mask, n in candidates
        ]
        pending = []
        for prefix, mask, prior_count in [
            *extended,
            (symbol, self._followers(last_token, symbol), count),
        ]:
            if mask & 1 and (prefix is symbol or prefix in self._merges):
                last_token, count, mask = prefix, prior_count + 1, mask - 1
            if mask:
                pending.append((prefix, mask, prior_count))
        committed = min([count, *(prior_count for *_, prior_count in pending)])
        candidates = tuple(
            (prefix, mask, prior_count - committed)
            for prefix, mask, prior_count in pending
        )
        return (last_token, count - committed, candidates), committed

    def _narrow(self, prefix: bytes, mask: int, symbol: bytes) -> int:
        """Narrow a bitmask of tokens starting with ``prefix`` to those continuing with ``symbol``."""
        base = bisect_left(self._tokens, prefix)
        low = bisect_left(self._tokens, prefix + symbol, base)
        high = bisect_left(self._tokens, prefix + symbol + b"\xff", low)
        return mask >> (low - base) & (1 << (high - low)) - 1

    def _followers(self, token: bytes, symbol: bytes) -> int:
        """Return a bitmask of tokens starting with ``symbol`` that no merge would join to ``token``."""
        mask = self._narrow(b"", -1, symbol)
        for suffix, rank_limit in _iter_boundary_tokens(self._merges, token, _RIGHT):
            for merged_token in self._joining.get(suffix + symbol, ()):
                _, prefix, rank = self._merges[merged_token]
                if rank < rank_limit:
                    mask &= ~self._opening_with(prefix, rank)
        return mask

    def _opening_with(self, prefix: bytes, rank: int) -> int:
        """Return a bitmask of tokens whose first subtoken is still ``prefix`` at merge ``rank``."""
        if (prefix, rank) not in self._openers:
            mask = 1 << bisect_left(self._tokens, prefix) - bisect_left(
                self._tokens, prefix[:1]
            )
            for token in self._grown_from.get(prefix, ()):
                if self._merges[token][2] >= rank:
                    mask |= self._opening_with(token, 0)
            self._openers[prefix, rank] = mask
        return self._openers[prefix, rank]


def get_reachable_merges(pairs: Iterable[tuple[bytes, bytes]]) -> Merges:
    """Map each token to its ``(left, right, rank)``, dropping merges that no input can trigger."""
    ranks = {pair: rank for rank, pair in enumerate(pairs)}
    merges = {}
    applied_ranks = {}
    unresolved_pairs = []

    def all_reachable(*tokens: bytes) -> bool:
        return all(
            token in merges or len(token) == 1 and token[0] < SPECIAL
            for token in tokens
        )

    for left, right in sorted(ranks, key=ranks.get):
        conflicts = (
            (rank := applied_ranks.get((suffix, prefix), math.inf)) < left_limit
            and rank <= right_limit
            for suffix, left_limit in _iter_boundary_tokens(merges, left, _RIGHT)
            for prefix, right_limit in _iter_boundary_tokens(merges, right, _LEFT)
        )
        if not all_reachable(left, right):
            unresolved_pairs.append((left, right))
        elif not any(conflicts):
            applied_ranks[left, right] = ranks[left, right]
            merges[left + right] = (left, right, ranks[left, right])
    if any(all_reachable(*pair) for pair in unresolved_pairs):
        raise ValueError("a merge ranks ahead of one that makes its parts")
    return merges


def _iter_boundary_tokens(
    merges: Merges, token: bytes, side: int
) -> Iterator[tuple[bytes, float]]:
    """Yield each subtoken along one side of a token's merge tree, with the rank that consumes it."""
    rank_limit = math.inf
    while token in merges:
        yield token, rank_limit
        token, rank_limit = merges[token][side], merges[token][2]
    yield token, rank_limit
