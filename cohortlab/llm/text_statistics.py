"""Language-agnostic statistics for distinguishing prose from boilerplate, spam and noise."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from cohortlab.llm.batches import to_list_array, per_text
from cohortlab.llm.words import RaggedArray, hash_words, shingles, encode_utf8

_BYTE_CLASSES = {
    "upper_case": string.ascii_uppercase,
    "digit": string.digits,
    "white_space": string.whitespace,
    "line_break": "\n",
    "punctuation": ".,;:'\"-()",
    "exclamation": "!?",
    "markup": "|<>{}[]=/\\_",
    "symbol": "#$%&*+@^`~",
}
# A combined class lets the model generalize from one kind of noise to the others.
_BYTE_CLASSES["noise"] = "".join(
    map(_BYTE_CLASSES.get, ["exclamation", "markup", "symbol"])
)
_BYTE_CLASS_MATRIX = np.array(
    [
        [chr(byte) in members for members in _BYTE_CLASSES.values()]
        for byte in range(256)
    ],
    float,
)

STATISTICS = (
    "log_words",
    "log_word_length",
    *(f"{name}_share" for name in _BYTE_CLASSES),
    "top_word_share",
    "stutter_share",
    "repeated_word_share",
    "repeated_pair_share",
    "repeated_phrase_share",
    "repeated_line_share",
)


def text_statistics(text: Column | str = "text") -> Column:
    """Return the ``STATISTICS`` of the full text as an array, all 0 for null or empty text.

    Ratios are square-root transformed to spread out the small values that most texts have.
    """
    return per_text(_compute_statistics, "array<float>", text)


def _compute_statistics(texts: pa.Array) -> pa.Array:
    utf8_texts = encode_utf8(texts)
    words = hash_words(texts)
    histograms = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), None, 256) for text in utf8_texts]
    )
    n_bytes = histograms.sum(axis=1)
    n_words = np.maximum(words.sizes, 1)
    ratios = [
        histograms @ _BYTE_CLASS_MATRIX / np.maximum(n_bytes, 1)[:, None],
        _count_top_word_repeats(words) / n_words,
        words.reduce(~words.run_starts()) / n_words,
        _duplicate_ratio(words),
        _duplicate_ratio(shingles(words, 2)),
        _duplicate_ratio(shingles(words, 5)),
        [_duplicate_line_ratio(text) for text in utf8_texts],
    ]
    log_lengths = [np.log1p(words.sizes), np.log1p(n_bytes / n_words)]
    return to_list_array(
        np.column_stack([*log_lengths, *map(np.sqrt, ratios)]).astype(np.float32)
    )


def _count_top_word_repeats(words: RaggedArray) -> np.ndarray:
    """Count the occurrences of each text's most frequent word, excluding the first."""
    sorted_words = words.sorted()
    is_run_start = sorted_words.run_starts()
    repeats = np.diff(np.flatnonzero(is_run_start), append=len(is_run_start)) - 1
    return sorted_words.where(is_run_start).reduce(repeats, np.maximum)


def _duplicate_ratio(items: RaggedArray) -> np.ndarray:
    return items.reduce(~items.sorted().run_starts()) / np.maximum(items.sizes, 1)


def _duplicate_line_ratio(text: bytes) -> float:
    lines = text.splitlines()
    return (sum(map(len, lines)) - sum(map(len, set(lines)))) / max(len(text), 1)
