"""Text classification with pretrained models."""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    flatten,
    get,
    length,
    lit,
    pmod,
    transform,
    when,
)

from cohortlab.functions.numbers import format_two_decimals
from cohortlab.functions.text import relabel, tokenize
from cohortlab.operators.joins import (
    get_broadcast_limit,
    lookup_join,
    estimate_table_bytes,
)
from cohortlab.operators.terms import explode_tokens
from cohortlab.sources.files import count_matches
from cohortlab.sources.small import typed_literal
from cohortlab.sources.tables import read_table

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

POSITIVE, NEGATIVE = "POSITIVE", "NEGATIVE"
NETWORK_FILE = "model.onnx"
TOKENIZER_FILE = "tokenizer.json"
CONFIG_FILE = "config.json"
MAX_MODEL_BYTES = 768 * 2**20
MAX_INLINE_BYTES = 2 * 2**20
_FILE_COLUMNS = {
    NETWORK_FILE: "model_onnx",
    TOKENIZER_FILE: "tokenizer_json",
    CONFIG_FILE: "config_json",
}


class Classifier(Protocol):
    """Interface for pretrained models used by the labelling job."""

    def classify(self, texts: DataFrame, id_column: str) -> DataFrame:
        """Add the most likely ``model_label`` for each ``text``, and that label's ``score``."""


@dataclass(frozen=True)
class TermWeightClassifier:
    """A linear sentiment model that sums token weights from a ``(term, weight)`` table.

    A small model is inlined as a literal to avoid a shuffle. A large one is joined to the exploded
    tokens. In both cases weights are summed in ascending order, so the floating-point result is
    identical regardless of word order.
    """

    weights: DataFrame

    def classify(self, texts: DataFrame, id_column: str) -> DataFrame:
        """Label a text positive if the sum of its token weights exceeds 0."""
        finite_weights = self.weights.where("abs(weight) < double('inf')")
        if estimate_table_bytes(finite_weights) <= min(
            MAX_INLINE_BYTES, get_broadcast_limit(texts.sparkSession)
        ):
            weighted_df = texts.withColumn(
                "weights", _inline_weight_lookup(finite_weights)
            )
        else:
            tokens = lookup_join(
                explode_tokens(texts, id_column),
                finite_weights,
                ["term"],
                "left",
                [id_column],
            )
            weights_by_text = tokens.groupBy(id_column).agg(
                collect_list("weight").alias("weights")
            )
            weighted_df = texts.join(weights_by_text, id_column)
        margin = expr(
            "aggregate(sort_array(weights), 0D, (total, weight) -> total + weight)"
        )
        return weighted_df.withColumn("margin", margin).select(
            *texts.columns,
            when(col("margin") > 0, POSITIVE).otherwise(NEGATIVE).alias("model_label"),
            expr("1 / (1 + exp(-abs(margin))) as score"),
        )


def _inline_weight_lookup(weights: DataFrame) -> Column:
    """Look up token weights in a literal hash table, because Spark map lookups are linear scans."""
    entries = weights.select(F.hash("term"), "term", "weight").collect()
    buckets = [[] for _ in range(len(entries) + 1)]
    for term_hash, term, weight in entries:
        buckets[term_hash % len(buckets)].append({"term": term, "weight": weight})
    hash_table = typed_literal(
        buckets, "array<array<struct<term: string, weight: double>>>"
    )

    def lookup_weights(term: Column) -> Column:
        bucket = get(hash_table, pmod(F.hash(term), lit(len(buckets))))
        return F.filter(bucket, lambda entry: entry["term"] == term)["weight"]

    return flatten(transform(tokenize(), lookup_weights))


class TransformerClassifier:
    """A sequence classifier exported to ONNX, with its tokenizer and config.

    A text longer than ``window_tokens``, by default the config's ``max_position_embeddings``, is
    split into consecutive windows instead of being truncated. Their logits are averaged, weighted
    by window length. Executors need onnxruntime and tokenizers.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        windows_per_run: int = 32,
        window_tokens: int = 0,
    ):
        """Load the three model files from ``path``, a directory or a single-row Parquet table."""
        files_df = _read_model_files(spark, path)
        n_files, total_bytes = files_df.agg(count("*"), F.sum("length")).collect()[0]
        if n_files != len(_FILE_COLUMNS):
            raise ValueError(f"{path} must hold exactly one model")
        if total_bytes > MAX_MODEL_BYTES:
            raise ValueError(
                f"the model has {total_bytes:,} bytes, too many to broadcast; "
                "supply a Classifier that loads it on the executors"
            )
        files = {
            name: bytes(data)
            for name, data in files_df.select("name", "content").collect()
        }
        config = json.loads(files[CONFIG_FILE])
        self._window_tokens = window_tokens or config.get("max_position_embeddings")
        if not self._window_tokens:
            raise ValueError(
                "the model's config gives no input length; pass window_tokens"
            )
        self._files = spark.sparkContext.broadcast(files)
        self._windows_per_run = windows_per_run

    def classify(self, texts: DataFrame, id_column: str) -> DataFrame:
        """Run inference on each partition without a shuffle, loading the model once per task."""
        broadcast_files = self._files
        window_args = (self._window_tokens, self._windows_per_run)

        def classify_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            model = _OnnxModel(broadcast_files.value, *window_args)
            for batch in batches:
                labels, scores = model.label(batch["text"].fill_null("").to_pylist())
                labelled_batch = batch.append_column(
                    "model_label", pa.array(labels, batch["text"].type)
                )
                yield labelled_batch.append_column("score", pa.array(scores))

        schema = f"{texts.schema.toDDL()}, model_label string, score double"
        return texts.mapInArrow(classify_batches, schema)


class _OnnxModel:
    """A per-task tokenizer and ONNX inference session."""

    def __init__(
        self, files: Mapping[str, bytes], window_tokens: int, windows_per_run: int
    ):
        import onnxruntime
        from tokenizers import Tokenizer

        config = json.loads(files[CONFIG_FILE])
        self._labels = [
            config["id2label"][str(i)] for i in range(len(config["id2label"]))
        ]
        self._pad_id = config.get("pad_token_id") or 0
        self._windows_per_run = windows_per_run
        self._tokenizer = Tokenizer.from_buffer(files[TOKENIZER_FILE])
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._window_length = window_tokens - self._tokenizer.num_special_tokens_to_add(
            False
        )
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        self._session = onnxruntime.InferenceSession(
            files[NETWORK_FILE], options, providers=["CPUExecutionProvider"]
        )

    def label(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        windows = [
            (row, ids) for row, text in enumerate(texts) for ids in self._windows(text)
        ]
        windows.sort(key=lambda window: len(window[1]))
        logits, lengths = np.zeros((len(texts), len(self._labels))), np.zeros(
            (len(texts), 1)
        )
        for start in range(0, len(windows), self._windows_per_run):
            row_indices, ids = zip(*windows[start : start + self._windows_per_run])
            weights = np.array([[max(1, len(window))] for window in ids])
            np.add.at(logits, list(row_indices), weights * self._run(ids))
            np.add.at(lengths, list(row_indices), weights)
        logits /= lengths
        scores = 1 / np.exp(logits - logits.max(axis=1, keepdims=True)).sum(axis=1)
        return [self._labels[label_id] for label_id in logits.argmax(axis=1)], scores

    def _windows(self, text: str) -> list[list[int]]:
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        encoding.truncate(self._window_length)
        processed = self._tokenizer.post_process(encoding)
        return [window.ids for window in (processed, *processed.overflowing)]

    def _run(self, windows: tuple[list[int], ...]) -> np.ndarray:
        ids = np.full(
            (len(windows), max(1, *map(len, windows))), self._pad_id, dtype=np.int64
        )
        mask = np.zeros_like(ids)
        for row, window in enumerate(windows):
            ids[row, : len(window)], mask[row, : len(window)] = window, 1
        tensors = {
            "input_ids": ids,
            "attention_mask": mask,
            "token_type_ids": np.zeros_like(ids),
        }
        inputs = {spec.name: tensors[spec.name] for spec in self._session.get_inputs()}
        return self._session.run(None, inputs)[0]


def load_classifier(
    spark: SparkSession, path: str, window_tokens: int = 0
) -> Classifier:
    """Load the model at ``path``, either an ONNX export or a Parquet table of term weights."""
    if _is_onnx_export(spark, path) or "model_onnx" in spark.read.parquet(path).columns:
        return TransformerClassifier(spark, path, window_tokens=window_tokens)
    return TermWeightClassifier(read_table(spark, path, "model_weights"))


def _is_onnx_export(spark: SparkSession, path: str) -> bool:
    return count_matches(spark, f"{path}/{NETWORK_FILE}") > 0


def _read_model_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``name``, ``length`` and ``content`` of each file in a model export."""
    if _is_onnx_export(spark, path):
        files_df = spark.read.format("binaryFile").load(
            [f"{path}/{name}" for name in _FILE_COLUMNS]
        )
        return files_df.selectExpr("_metadata.file_name as name", "length", "content")
    stack_args = ", ".join(
        f"'{name}', binary({column})" for name, column in _FILE_COLUMNS.items()
    )
    models = read_table(spark, path, "transformer_model")
    files_df = models.selectExpr(
        f"stack({len(_FILE_COLUMNS)}, {stack_args}) as (name, content)"
    )
    return files_df.withColumn("length", length("content"))


def relabel_predictions(
    labelled_df: DataFrame, match: str, display_label: str, default_label: str
) -> DataFrame:
    """Add ``prediction``, the display label for ``model_label``, and a two-decimal confidence."""
    return labelled_df.withColumns(
        {
            "prediction": relabel(
                col("model_label"), match, display_label, default_label
            ),
            "confidence": format_two_decimals(col("score")).cast("double"),
        }
    )
