"""Executor-side helpers to split texts into overlapping hashed-word passages and compare them."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from cohortlab.llm.words import (
    PUNCTUATION_TABLE,
    RaggedArray,
    hash_ngrams,
    hash_words,
    ranges,
)

PASSAGE_WORDS = 32
MARGIN_WORDS = 16
N_TERMS = 2**18
_PADDING = PASSAGE_WORDS + MARGIN_WORDS

# Matches a character from a script written without spaces, or a kana prolonged sound mark.
UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Bopomofo}\p{Yi}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}"
    r"\p{Tibetan}\p{Tai_Le}\p{New_Tai_Lue}\p{Tai_Tham}\p{Tai_Viet}\p{Javanese}\p{Balinese}"
    r"\p{Buginese}\x{30FC}\x{FF70}]"
)

Splitter = Callable[[pa.Array], RaggedArray]


def plain_words(texts: pa.Array) -> RaggedArray:
    """Return the word hashes of each text, ignoring case and ASCII punctuation."""
    return hash_words(pc.utf8_lower(texts), PUNCTUATION_TABLE)


def fine_words(texts: pa.Array) -> RaggedArray:
    """Tokenize like ``plain_words``, but also split on non-ASCII punctuation and separators.

    Each character that matches ``UNSPACED_SCRIPT_PATTERN`` becomes a separate word.
    """
    normalized = pc.replace_substring_regex(texts, r"[^\P{P}[:ascii:]]|[^\P{Z} ]", " ")
    return plain_words(
        pc.replace_substring_regex(normalized, UNSPACED_SCRIPT_PATTERN, r" \0 ")
    )


def to_term_ids(hashes: np.ndarray) -> np.ndarray:
    """Bucket word hashes into ``N_TERMS`` term ids, where 0 represents padding."""
    return (hashes & np.uint64(N_TERMS - 1)).astype(np.int32)


@dataclass(frozen=True)
class Passages:
    """Windows of ``PASSAGE_WORDS`` words over a batch of texts.

    ``starts`` holds each passage's offset into the padded ``words``, and ``owners`` holds the index
    of its source text.
    """

    words: RaggedArray
    starts: np.ndarray
    owners: np.ndarray

    @classmethod
    def cut(
        cls, texts: pa.Array, stride: int = PASSAGE_WORDS, split: Splitter = plain_words
    ) -> Passages:
        """Split texts into passages that cover every word.

        The last passage is aligned to the end of its text, and short texts are padded.
        """
        words = split(texts)
        padded = words.padded(MARGIN_WORDS, _PADDING)
        last_starts = np.maximum(words.sizes - PASSAGE_WORDS, 0)
        counts = (-(-last_starts // stride) + 1) * (words.sizes > 0)
        text_idx = np.repeat(np.arange(len(texts)), counts)
        word_offsets = np.minimum(ranges(0, counts) * stride, last_starts[text_idx])
        return cls(
            padded, padded.offsets[text_idx] + MARGIN_WORDS + word_offsets, text_idx
        )

    @property
    def positions(self) -> np.ndarray:
        """The word offset of each passage within its source text."""
        return self.starts - self.words.offsets[self.owners] - MARGIN_WORDS

    def split(self, max_size: int) -> list[Passages]:
        """Split the passages into evenly sized groups of at most ``max_size``, preserving order."""
        n_groups = -(-len(self.starts) // max_size)
        groups = (
            np.array_split(np.arange(len(self.starts)), n_groups) if n_groups else []
        )
        return [
            Passages(self.words, self.starts[group], self.owners[group])
            for group in groups
        ]

    def tiling(self) -> Passages:
        """Keep passages at multiples of ``PASSAGE_WORDS``, plus the first and last of each text."""
        is_boundary = np.diff(self.owners, prepend=-1, append=-1) != 0
        mask = (
            (self.positions % PASSAGE_WORDS == 0) | is_boundary[:-1] | is_boundary[1:]
        )
        return Passages(self.words, self.starts[mask], self.owners[mask])

    def terms(self) -> np.ndarray:
        """Return one row of term ids per passage."""
        return sliding_window_view(to_term_ids(self.words.values), PASSAGE_WORDS)[
            self.starts
        ]

    def read(self, indices: np.ndarray, margin: int = 0) -> np.ndarray:
        """Return the selected passages' word hashes, with ``margin`` words of context on each side.

        ``margin`` must not exceed ``MARGIN_WORDS``.
        """
        windows = sliding_window_view(self.words.values, PASSAGE_WORDS + 2 * margin)
        return windows[self.starts[indices] - margin]

    def has_nearby(self, index: int, phrase: np.ndarray, radius: int) -> bool:
        """Check whether ``phrase`` is non-empty and occurs within ``radius`` words of a passage."""
        text_start, text_end = self.words.offsets[
            self.owners[index] : self.owners[index] + 2
        ]
        start = self.starts[index] - radius
        stop = self.starts[index] + PASSAGE_WORDS + radius
        context = self.words.values[max(text_start, start) : min(text_end, stop)]
        return len(phrase) > 0 and phrase.tobytes() in context.tobytes()


class NGramIndex:
    """An inverted index from each ``width``-word n-gram to the ``pieces`` that contain it."""

    def __init__(self, pieces: Passages, width: int):
        offsets = pieces.starts[:, None] + np.arange(PASSAGE_WORDS - width + 1)
        is_unpadded = pieces.words.values[offsets + width - 1] != 0
        ngrams = hash_ngrams(pieces.words.values, width)[offsets[is_unpadded]]
        self._width = width
        self._runs, ngram_idx = np.unique(ngrams, return_inverse=True)
        membership = np.zeros((len(self._runs), len(offsets)), bool)
        membership[ngram_idx, np.nonzero(is_unpadded)[0]] = True
        self._holders = np.packbits(membership, axis=1)
        self._maybe_held = np.zeros(N_TERMS, bool)
        self._maybe_held[to_term_ids(ngrams)] = True

    def shared(self, passages: Passages) -> np.ndarray:
        """Return a packed bitmap per passage, marking the pieces that share an n-gram with it."""
        ngrams = hash_ngrams(passages.words.values, self._width)
        offsets = np.flatnonzero(self._maybe_held[to_term_ids(ngrams)])
        ngram_idx = np.searchsorted(self._runs[:-1], ngrams[offsets])
        is_match = self._runs[ngram_idx] == ngrams[offsets]
        first = np.searchsorted(
            passages.starts, offsets[is_match] + self._width - PASSAGE_WORDS
        )
        counts = np.searchsorted(passages.starts, offsets[is_match], "right") - first
        bitmaps = np.zeros((len(passages.starts), self._holders.shape[1]), np.uint8)
        np.bitwise_or.at(
            bitmaps,
            ranges(first, counts),
            self._holders[np.repeat(ngram_idx[is_match], counts)],
        )
        return bitmaps


def weighted_lcs(
    left: np.ndarray, weights: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the maximum weight of a common subsequence of ``left`` and ``right``, row by row.

    ``weights`` applies to the words of ``left``. With weights of 1, the result is the length of the
    longest common subsequence.
    """
    scores = np.zeros((right.shape[1] + 1, len(right)), weights.dtype)
    columns = np.ascontiguousarray(right.T)
    for word, weight in zip(left.T, weights.T):
        np.maximum(scores[1:], scores[:-1] + weight * (columns == word), out=scores[1:])
        np.maximum.accumulate(scores, axis=0, out=scores)
    return scores[-1]
