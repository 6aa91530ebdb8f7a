"""Whole texts as flat arrays of 64-bit word hashes, for use inside tasks."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cohortlab.llm.memory import release_freed_memory

SLICE_BYTES = 2**20
SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], dtype=np.uint64)


def build_translation_table(separators: Iterable[int]) -> bytes:
    """A translation that lower-cases A-Z and turns every separator into a space."""
    blank = set(separators)
    return bytes(SPACE if byte in blank else byte for byte in range(256)).lower()


WHITESPACE_TABLE = build_translation_table(string.whitespace.encode())
PUNCTUATION_TABLE = build_translation_table(
    byte for byte in range(128) if not chr(byte).isalnum()
)


@dataclass(frozen=True)
class RaggedArray:
    """One list per text, end to end: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> RaggedArray:
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The list that each value belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes)

    def reduce(self, amounts: np.ndarray, operation: np.ufunc = np.add) -> np.ndarray:
        """Fold one amount per value into one per list; 0 for an empty list."""
        filled = self.sizes > 0
        folded = operation.reduceat(amounts, self.offsets[:-1][filled])
        result = np.zeros((len(filled), *folded.shape[1:]), folded.dtype)
        result[filled] = folded
        return result

    def where(self, keep: np.ndarray) -> RaggedArray:
        return RaggedArray.of_sizes(self.values[keep], self.reduce(keep))

    def padded(self, before: int, after: int) -> RaggedArray:
        """The same lists with zeros around each."""
        ends = [
            np.repeat(self.offsets[:-1], before),
            np.repeat(self.offsets[1:], after),
        ]
        values = np.insert(self.values, np.concatenate(ends), 0)
        return RaggedArray.of_sizes(values, self.sizes + before + after)

    def sorted(self) -> RaggedArray:
        values = self.values.copy()
        for start, end in pairwise(self.offsets.tolist()):
            values[start:end].sort()
        return RaggedArray(values, self.offsets)

    def run_starts(self) -> np.ndarray:
        """Whether each value opens its list or differs from the one before it."""
        opens = np.ones(len(self.values), dtype=bool)
        opens[1:] = self.values[1:] != self.values[:-1]
        opens[self.offsets[:-1][self.sizes > 0]] = True
        return opens

    def distinct(self) -> RaggedArray:
        """Each list as a sorted set."""
        ordered = self.sorted()
        return ordered.where(ordered.run_starts())

    def to_arrow(self) -> pa.Array:
        """The lists of hashes as ``array<bigint>``."""
        return pa.ListArray.from_arrays(
            self.offsets.astype(np.int32), self.values.view(np.int64)
        )


def ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` with ``size`` numbers for each pair, end to end."""
    return np.arange(sizes.sum()) + np.repeat(
        starts - (np.cumsum(sizes) - sizes), sizes
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers one to one, with the finaliser of SplitMix64."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def salted_hash(values: np.ndarray, salt: np.ndarray | int) -> np.ndarray:
    """An independent hash of ``values`` for every ``salt``."""
    return mix64(values + np.atleast_1d(salt).astype(np.uint64) * _HASH_MULTIPLIER)


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """The bytes of each text; none for null."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def iter_text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Runs of whole texts with about ``max_bytes`` each, which bound a task's working memory."""
    sizes = np.asarray(pc.binary_length(texts).fill_null(0), dtype=np.int64)
    part = (np.cumsum(sizes) - sizes) // max_bytes
    cuts = [*np.flatnonzero(np.diff(part, prepend=-1)).tolist(), len(texts)]
    return (slice(start, end) for start, end in pairwise(cuts))


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose ``text`` has about ``max_bytes``."""
    for batch in batches:
        for part in iter_text_slices(batch["text"], max_bytes):
            yield batch[part]
        release_freed_memory()


def hash_words(texts: pa.Array, table: bytes = WHITESPACE_TABLE) -> RaggedArray:
    """The hash of every word, in order. Words are what ``table`` leaves between spaces."""
    raw = encode_utf8(texts)
    data = b" ".join([b"", *(text.translate(table) for text in raw), b" " * 8])
    inside = np.frombuffer(data, np.uint8) != SPACE
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts = edges[::2] + 1
    lengths = edges[1::2] - edges[::2]

    # Overlapping views read eight bytes of every word at once; longer words add further chunks.
    chunk_at = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    hashes = mix64(chunk_at[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long = np.flatnonzero(lengths > 8)
    extra = (lengths[long] - 1) // 8
    word = np.repeat(long, extra)
    skipped = 8 * ranges(1, extra)
    chunks = (
        chunk_at[starts[word] + skipped]
        & _LOW_BYTE_MASKS[np.minimum(lengths[word] - skipped, 8)]
    )
    np.add.at(hashes, word, salted_hash(chunks, skipped))

    text_starts = np.cumsum([0, *(len(text) + 1 for text in raw)])
    return RaggedArray(
        salted_hash(hashes, lengths), np.searchsorted(starts, text_starts)
    )


def hash_ngrams(values: np.ndarray, width: int) -> np.ndarray:
    """The hash of the ``width`` values that start at each position."""
    n_runs = max(0, len(values) - width + 1)
    hashes = values[:n_runs].copy()
    for step in range(1, width):
        hashes *= _HASH_MULTIPLIER
        hashes += values[step : step + n_runs]
    return salted_hash(hashes, width)


def shingles(words: RaggedArray, width: int) -> RaggedArray:
    """Each text's runs of ``width`` words, with repeats. A shorter text is a single shingle."""
    padded = words.padded(0, width - 1)
    sizes = np.maximum(words.sizes - width + 1, words.sizes > 0)
    starts = ranges(padded.offsets[:-1], sizes)
    return RaggedArray.of_sizes(hash_ngrams(padded.values, width)[starts], sizes)
