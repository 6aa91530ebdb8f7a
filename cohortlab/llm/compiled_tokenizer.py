"""A tokenizer file compiled into transducers that emit counts, for use inside tasks.

No token is ever produced. Texts are read end to end, in windows that bound the memory, and the
transducers' states are carried from one window to the next.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cohortlab.llm.bpe_automata import (
    PIECE_END,
    SPECIAL_MARK,
    TEXT_END,
    TEXT_END_MARK,
    MergeAutomaton,
    Merges,
    PieceAutomaton,
    get_reachable_merges,
)
from cohortlab.llm.transducer import MAX_STATES, Transducer
from cohortlab.llm.words import encode_utf8

WINDOW_CHARS = 2**18

# The bytes that a byte-level vocabulary spells as themselves; the others follow from U+0100 on.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# Settings of a vocabulary file that the automata do not follow.
_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


class Vocabulary(NamedTuple):
    """The merges of a byte-level BPE tokenizer, and the strings that are one token anywhere."""

    merges: Merges
    specials: Sequence[str]

    @classmethod
    def parse(cls, definition: str) -> Vocabulary:
        """From the text of a ``tokenizers`` file; any other kind of tokenizer is an error."""
        file = json.loads(definition)
        model = file["model"]
        splitter = file["pre_tokenizer"] or {}
        added = file["added_tokens"]
        hidden = sorted(set(range(256)).difference(_VISIBLE_BYTES))
        unhide = dict(enumerate(hidden, 0x100))
        if (
            (model["type"], splitter.get("type")) != ("BPE", "ByteLevel")
            or file["normalizer"]
            or splitter["add_prefix_space"]
            or not splitter.get("use_regex", True)
            or any(map(model.get, _MODEL_OPTIONS))
            or any(token[option] for token in added for option in _TOKEN_OPTIONS)
            or len({token["normalized"] for token in added}) > 1
            or any(
                chr(code) not in model["vocab"] for code in [*_VISIBLE_BYTES, *unhide]
            )
        ):
            raise ValueError("only a plain byte-level BPE tokenizer can be compiled")
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        spelled = (
            tuple(s.translate(unhide).encode("latin-1") for s in pair) for pair in pairs
        )
        return cls(get_reachable_merges(spelled), [token["content"] for token in added])


class RunResult(NamedTuple):
    """The tokens emitted up to each end of a text and in all, and the state that is reached."""

    at_ends: np.ndarray
    total: int
    exit: tuple


class CompiledTokenizer:
    """The two transducers of a vocabulary; a state is a pair of theirs."""

    start = (PieceAutomaton.start, MergeAutomaton.start)

    def __init__(
        self,
        vocabulary: Vocabulary,
        window: int = WINDOW_CHARS,
        max_states: int = MAX_STATES,
    ):
        self._window = window
        self._pieces = PieceAutomaton()
        merges = MergeAutomaton(vocabulary.merges)
        self._splitter = Transducer(self._pieces.start, self._pieces.step, max_states)
        self._counter = Transducer(merges.start, merges.step, max_states)
        longest_first = sorted(vocabulary.specials, key=len, reverse=True)
        self._specials = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")

    def count(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens in each text; 0 for null."""
        return np.diff(self.run(self.as_stream(texts), self.start).at_ends)

    def as_stream(self, texts: pa.Array) -> str:
        """The texts end to end, with marks around each and in place of the special strings."""
        decoded = (text.decode(errors="replace") for text in encode_utf8(texts))
        return self._specials.sub(
            SPECIAL_MARK, TEXT_END_MARK.join(["", *decoded, TEXT_END_MARK])
        )

    def run(self, stream: str, entry: tuple) -> RunResult:
        """Read a stretch of a stream up to its last character, with which the next one opens."""
        (piece, token), so_far, at_ends = entry, np.int64(0), [np.empty(0, np.int64)]
        for start in range(0, len(stream) - 1, self._window):
            # The splitter is one character ahead, and has read the window's first already.
            chars = stream[start : start + self._window + 1]
            n_pieces, piece = self._splitter.run(self._pieces.kinds(chars[1:]), piece)
            data = np.frombuffer(chars[:-1].encode(errors="surrogateescape"), np.uint8)
            cuts = np.flatnonzero(data & 0xC0 != 0x80)[
                np.diff(n_pieces, prepend=np.int32(0)) > 0
            ]
            symbols = np.insert(data, cuts, PIECE_END)
            n_tokens, token = self._counter.run(symbols, token)
            at_ends.append(so_far + n_tokens[symbols == TEXT_END])
            so_far += n_tokens[-1]
        return RunResult(np.concatenate(at_ends), int(so_far), (piece, token))
