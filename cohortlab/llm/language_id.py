"""Language identification with a byte-level convolutional network."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    broadcast,
    ceil,
    col,
    least,
    lit,
    struct,
    xxhash64,
)

from cohortlab.llm.batches import per_text
from cohortlab.llm.byte_network import Adam, ByteNetwork, NetworkShape
from cohortlab.llm.words import (
    SPACE,
    RaggedArray,
    build_translation_table,
    ranges,
    encode_utf8,
)
from cohortlab.sources.scratch import materialize
from cohortlab.sources.small import collect_at_most, create_small_df

UNDETERMINED = "und"
MAX_LANGUAGES = 2000
_NON_LETTER_DELIMITERS = build_translation_table(
    byte for byte in range(128) if not chr(byte).isalpha()
)


@dataclass(frozen=True)
class TrainingOptions:
    """Sampling and optimizer settings for training the language identifier.

    Training uses at most ``max_documents`` distinct, untruncated texts. The limit is split equally
    across languages so that rare ones stay represented. Each of the ``steps`` uses ``batch_size``
    windows, which executors sample from random offsets in those texts.
    """

    max_documents: int = 8000
    steps: int = 600
    batch_size: int = 64
    learning_rate: float = 0.02
    seed: int = 0


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained network and the language label of each output class."""

    languages: Sequence[str]
    network: ByteNetwork | None

    def predict(self, text: Column | str = "text") -> Column:
        """Predict the language of the full text as ``struct<lang, score>``, without a shuffle.

        Window probabilities are averaged, weighted by letter count, so ``score`` approximates the
        fraction of the text written in ``lang``. Ties are broken by language name. The result is
        ``und`` with score 0 if the text is null or has no letters, or if the model is untrained.
        The prediction does not depend on other columns or rows.
        """
        if self.network is None:
            return struct(lit(UNDETERMINED).alias("lang"), lit(0.0).alias("score"))
        return per_text(self._predict, "struct<lang: string, score: double>", text)

    def _predict(self, texts: pa.Array) -> pa.Array:
        shape = self.network.shape
        all_windows, starts, lengths = _build_byte_windows(texts, shape)
        counts = -(-lengths // shape.window)
        offsets = np.repeat(starts, counts) + ranges(0, counts) * shape.window
        windows = RaggedArray.of_sizes(all_windows[offsets], counts)
        letter_counts = (windows.values[:, : shape.window] != SPACE).sum(
            axis=1, keepdims=True
        )
        votes = windows.reduce(
            letter_counts * self.network.probabilities(windows.values)
        )

        has_letter = np.asarray(
            pc.match_substring_regex(texts, r"\pL").fill_null(False)
        )
        lang = np.where(
            has_letter, np.array(self.languages, object)[votes.argmax(1)], UNDETERMINED
        )
        score = has_letter * votes.max(axis=1) / np.maximum(votes.sum(axis=1), 1e-9)
        return pa.StructArray.from_arrays(
            [pa.array(lang, pa.string()), score], ["lang", "score"]
        )


def train_language_identifier(
    labelled_df: DataFrame,
    shape: NetworkShape = NetworkShape(),
    options: TrainingOptions = TrainingOptions(),
) -> LanguageIdentifier:
    """Train a model to predict ``lang`` from ``text``, skipping rows with no label or no letters.

    Sampling depends only on the distinct texts, so partitioning, duplicate rows and extra columns
    do not affect the model. Empty input returns an untrained identifier.
    """
    sample = sample_windows(labelled_df, shape, options).sort_by("lang")
    if not len(sample):
        return LanguageIdentifier([], None)
    windows = np.frombuffer(b"".join(sample["windows"].to_pylist()), np.uint8).reshape(
        -1, shape.span
    )
    sizes = np.asarray(pc.binary_length(sample["windows"])) // shape.span
    labels = np.repeat(sample["lang"], sizes)
    languages, offsets, counts = np.unique(
        labels, return_index=True, return_counts=True
    )
    rng = np.random.default_rng(options.seed)
    network = ByteNetwork(shape, len(languages), rng)
    optimizer = Adam(network.weights)
    for step in range(options.steps):
        classes = rng.integers(len(languages), size=options.batch_size)
        batch = windows[offsets[classes] + rng.integers(counts[classes])]
        # Truncate about half of the windows to simulate short texts.
        ends = rng.integers(max(shape.widths), 2 * shape.span, (options.batch_size, 1))
        batch[np.arange(shape.span) >= ends] = SPACE
        learning_rate = options.learning_rate * (1 - step / options.steps)
        optimizer.step(network.gradients(batch, classes), learning_rate)
    return LanguageIdentifier(languages.tolist(), network)


def sample_windows(
    labelled_df: DataFrame, shape: NetworkShape, options: TrainingOptions
) -> pa.Table:
    """Return each sampled text's ``lang`` and its concatenated ``windows`` from random offsets."""
    valid_df = labelled_df.select(
        col("lang").cast("string"), col("text").cast("string")
    )
    valid_df = valid_df.where(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    distinct_counts_df = valid_df.groupBy("lang").agg(approx_count_distinct("text"))
    lang_counts = collect_at_most(distinct_counts_df, MAX_LANGUAGES, "languages")
    counts_df = create_small_df(
        labelled_df.sparkSession, lang_counts, "lang string, n_texts bigint"
    )
    fraction = 1 / max(1, len(lang_counts))
    quota = fraction * options.max_documents
    n_windows = fraction * options.steps * options.batch_size

    def sample_batch(texts: pa.Array, counts: pa.Array, seeds: pa.Array) -> pa.Array:
        samples = []
        for row, (count, seed) in enumerate(zip(counts.to_pylist(), seeds.to_pylist())):
            all_windows, _, (length,) = _build_byte_windows(texts.slice(row, 1), shape)
            rng = np.random.default_rng([options.seed, abs(seed)])
            starts = rng.integers(max(length - shape.window // 2, 1), size=count)
            samples.append(all_windows[starts].tobytes())
        return pa.array(samples, pa.binary())

    # The scaled hash approximates a text's rank within its language.
    rank = (xxhash64("text") / 2.0**64 + 0.5) * col("n_texts")
    sampled_df = (
        valid_df.join(broadcast(counts_df), "lang").where(rank <= quota).distinct()
    )
    windows_per_doc = ceil(n_windows / least("n_texts", lit(quota)))
    windows = arrow_udf(sample_batch, "binary")(
        "text", windows_per_doc, xxhash64("text")
    )
    windows_df = materialize(
        sampled_df.select(rank.alias("place"), "lang", windows.alias("windows"))
    )
    return (
        windows_df.orderBy("place", "lang")
        .limit(options.max_documents)
        .drop("place")
        .toArrow()
    )


def filter_identified_documents(
    docs: DataFrame, identifier: LanguageIdentifier, min_score: float = 0.5
) -> DataFrame:
    """Drop documents that have no letters or whose top language scores below ``min_score``.

    With an untrained identifier, only documents without letters are dropped.
    """
    if identifier.network is None:
        return docs.where(col("text").rlike(r"\p{L}"))
    prediction = identifier.predict()
    return docs.where(
        (prediction["lang"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


def _build_byte_windows(
    texts: pa.Array, shape: NetworkShape
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sliding byte windows over the lower-cased texts, and each text's offset and length."""
    encoded = [b" " + text for text in encode_utf8(pc.utf8_lower(texts))]
    data = (b" " * shape.span).join([*encoded, b""]).translate(_NON_LETTER_DELIMITERS)
    lengths = np.array([len(text) for text in encoded])
    starts = np.cumsum(lengths + shape.span) - (lengths + shape.span)
    return (
        sliding_window_view(np.frombuffer(data, np.uint8), shape.span),
        starts,
        lengths,
    )
