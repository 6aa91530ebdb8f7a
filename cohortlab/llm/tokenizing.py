"""Encode text as little-endian uint32 token ids using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from cohortlab.llm.memory import release_freed_memory

ID_TYPE = np.dtype("<u4")
_WORDS_PER_CALL = 512
_DELIMITER = "`"
_EMPTY_BINARY = pa.scalar(b"", pa.large_binary())

# A plain word is Latin-1 letters plus any trailing punctuation; each part is cached separately.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PUNCTUATION = string.punctuation
_PLAIN_WORD_PATTERN = f"^[{_LETTERS}]+[[:punct:]]*$"


class TextEncoder:
    """Encodes whole texts, without truncation, padding or added special tokens."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the packed token ids of each text, or empty bytes for null."""
        encode = self._tokenizer.encode
        ids = (
            encode(text or "", add_special_tokens=False).ids
            for text in texts.to_pylist()
        )
        return [np.array(text_ids, ID_TYPE).tobytes() for text_ids in ids]


class WordEncoder(TextEncoder):
    """Produces the same ids as ``TextEncoder`` much faster by encoding each distinct word once.

    Requires a tokenizer that ignores case and whitespace and splits letters from punctuation. When
    the cache exceeds ``max_words``, its newer half is evicted, as frequent words are seen first.
    """

    def __init__(self, definition: str, max_words: int = 400_000):
        super().__init__(definition)
        self._max_words = max_words
        self._known = pa.array([], pa.string())
        self._known_ids = pa.array([], _EMPTY_BINARY.type)
        self._divider_ids = self._tokenizer.encode(
            _DELIMITER, add_special_tokens=False
        ).ids

    def encode(self, texts: pa.Array) -> list[bytes]:
        words = pc.ascii_split_whitespace(texts.fill_null("").cast(pa.string()))
        dict_encoded = words.flatten().dictionary_encode()
        distinct = dict_encoded.dictionary
        is_plain = pc.match_substring_regex(
            dict_encoded.dictionary, _PLAIN_WORD_PATTERN
        )
        stems = pc.if_else(
            is_plain, pc.utf8_lower(pc.ascii_rtrim(distinct, _PUNCTUATION)), distinct
        )
        suffixes = pc.if_else(is_plain, pc.utf8_ltrim(distinct, _LETTERS), "")
        ids = self._look_up(pa.concat_arrays([stems, suffixes]))
        ids_by_word = pc.binary_join_element_wise(
            ids[: len(stems)], ids[len(stems) :], _EMPTY_BINARY
        )
        ids_by_text = pa.ListArray.from_arrays(
            words.offsets, ids_by_word.take(dict_encoded.indices)
        )
        return pc.binary_join(ids_by_text, _EMPTY_BINARY).to_pylist()

    def _look_up(self, words: pa.Array) -> pa.Array:
        n_cached = (
            len(self._known)
            if len(self._known) <= self._max_words
            else self._max_words // 2
        )
        dict_encoded = pa.concat_arrays(
            [self._known[:n_cached], words]
        ).dictionary_encode()
        self._known = dict_encoded.dictionary
        starts = range(n_cached, len(self._known), _WORDS_PER_CALL)
        new_ids = (
            self._encode_words(self._known.slice(start, _WORDS_PER_CALL))
            for start in starts
        )
        self._known_ids = pa.concat_arrays([self._known_ids[:n_cached], *new_ids])
        return self._known_ids.take(dict_encoded.indices[n_cached:])

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words as one delimited string, or individually if any yields a delimiter id."""
        joined = f" {_DELIMITER} ".join(["", *words.to_pylist(), ""])
        (encoding,) = self._tokenizer.encode_batch_fast(
            [joined], add_special_tokens=False
        )
        ids = np.array(encoding.ids, ID_TYPE)
        delimiter_indices = np.flatnonzero(np.isin(ids, self._divider_ids))
        if len(delimiter_indices) != len(words) + 1:
            return pa.array(super().encode(words), _EMPTY_BINARY.type)
        offsets = (
            delimiter_indices - np.arange(len(delimiter_indices))
        ) * ID_TYPE.itemsize
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.delete(ids, delimiter_indices)),
        ]
        return pa.Array.from_buffers(_EMPTY_BINARY.type, len(words), buffers)


class BroadcastTokenizer:
    """Broadcasts a vocabulary file read on the driver, so executors need no access to the file.

    Set ``by_word`` only if the vocabulary meets the requirements of ``WordEncoder``.
    """

    def __init__(self, spark: SparkSession, path: str, by_word: bool = False):
        self._state = spark.sparkContext.broadcast(
            {"definition": Path(path).read_text("utf-8")}
        )
        self._encoder_type = WordEncoder if by_word else TextEncoder

    def encode(self, texts: pa.Array) -> list[bytes]:
        # Workers reuse broadcast values across tasks, so cache the encoder there.
        state = self._state.value
        if "encoder" not in state:
            state["encoder"] = self._encoder_type(state["definition"])
        # Vocabulary parsing and earlier calls allocate far more memory than they retain.
        release_freed_memory()
        return state["encoder"].encode(texts)
