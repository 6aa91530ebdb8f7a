"""Test pretrained classifiers using synthetic messages and models."""

from __future__ import annotations

import json
import math
import random
from itertools import permutations
from pathlib import Path

import numpy as np
import pytest

from cohortlab.jobs.text import label_messages
from cohortlab.operators import pretrained
from cohortlab.plans.text import pretrained_labelling
from cohortlab.plans.text_sql import PRETRAINED_LABELLING
from tests import onnx_model
from tests.support import (
    assert_matches_sql,
    assert_rows,
    create_df,
    settings,
    write_rows,
)

WINDOW = onnx_model.MAX_LENGTH - 2


@pytest.fixture
def exported(tmp_path):
    pytest.importorskip("onnxruntime")
    pytest.importorskip("tokenizers")
    return onnx_model.export_model(tmp_path / "model")


def generate_messages() -> list[tuple]:
    rng = random.Random(0)
    words = ["good", "bad", "dull", "fine", "unheard"]
    texts = [
        None,
        *(" ".join(rng.choices(words, k=length)) for length in [*range(20), 500]),
    ]
    return [(key, text, None) for key, text in enumerate(texts)]


def expected_label(text: str | None, window_size: int = WINDOW) -> tuple[str, float]:
    words = (text or "").split()
    windows = [
        words[i : i + window_size] for i in range(0, len(words), window_size)
    ] or [[]]
    lengths = [len(window) + 2 for window in windows]
    exp_logits = np.exp(
        np.average([onnx_model.logits(window) for window in windows], 0, lengths)
    )
    return onnx_model.LABELS[exp_logits.argmax()], float(
        exp_logits.max() / exp_logits.sum()
    )


@pytest.mark.parametrize("batch", [1, 7])
def test_transformer_classifies_without_truncation_at_any_batch_size(
    spark, exported, batch
):
    messages = generate_messages()
    classifier = pretrained.TransformerClassifier(
        spark, exported, windows_per_run=batch
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch}):
        labelled_df = classifier.classify(
            create_df(spark, "messages", messages), "message_id"
        )
        expected = [(*message, *expected_label(message[1])) for message in messages]
        assert_rows(labelled_df, expected, tolerance=1e-5)


def test_label_messages_detects_onnx_export(spark, exported, tmp_path):
    input_path = write_rows(tmp_path / "in", "messages", generate_messages())
    for row in label_messages(
        spark, input_path, exported, str(tmp_path / "out")
    ).collect():
        label, score = expected_label(row.text)
        assert row.prediction == ("Spam" if label == "POSITIVE" else "Not Spam")
        assert f"{row.confidence:.2f}" == f"{score:.2f}"


def test_rejects_model_too_large_to_broadcast(spark, exported, monkeypatch):
    monkeypatch.setattr(pretrained, "MAX_MODEL_BYTES", 100)
    with pytest.raises(ValueError, match="too many to broadcast"):
        pretrained.TransformerClassifier(spark, exported)


@pytest.mark.usefixtures("tight_limits")
def test_join_fallback_for_large_weight_table_matches_sql(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(pretrained, "MAX_INLINE_BYTES", 1)
    assert_matches_sql(
        pretrained_labelling(spark, awkward_dir), awkward_dir, PRETRAINED_LABELLING
    )


def test_scores_are_independent_of_word_order_and_model_size(spark, monkeypatch):
    weights = {"aa": -0.1, "bb": -0.2, "cc": 0.30000000000000004}
    model = pretrained.TermWeightClassifier(
        create_df(spark, "model_weights", weights.items())
    )
    messages = [
        (key, " ".join(words), None) for key, words in enumerate(permutations(weights))
    ]
    results = model.classify(
        create_df(spark, "messages", messages), "message_id"
    ).collect()
    monkeypatch.setattr(pretrained, "MAX_INLINE_BYTES", 1)
    results += model.classify(
        create_df(spark, "messages", messages), "message_id"
    ).collect()
    assert [row[3:] for row in results] == [("NEGATIVE", 0.5)] * 12


def test_very_long_term_does_not_break_weight_lookup(spark):
    weights_df = create_df(
        spark, "model_weights", [("good", 1.0), ("x" * 60_000, -1.0)]
    )
    messages_df = create_df(
        spark, "messages", [(1, "good good", None), (2, "x" * 60_000, None)]
    )
    labelled_df = pretrained.TermWeightClassifier(weights_df).classify(
        messages_df, "message_id"
    )
    expected = [
        ("POSITIVE", 1 / (1 + math.exp(-2))),
        ("NEGATIVE", 1 / (1 + math.exp(-1))),
    ]
    assert_rows(labelled_df.select("model_label", "score"), expected)


def test_window_size_uses_model_config_unless_overridden(spark, exported, tmp_path):
    model_dir = Path(exported)
    config = json.loads((model_dir / "config.json").read_text()) | {
        "max_position_embeddings": 2000
    }
    files = [
        (model_dir / "model.onnx").read_bytes(),
        (model_dir / "tokenizer.json").read_text(),
    ]
    model_path = write_rows(
        tmp_path / "row", "transformer_model", [("m", *files, json.dumps(config))]
    )
    text = "good " * 600 + "bad dull " * 300
    input_path = write_rows(tmp_path / "in", "messages", [(1, text, None)])
    for override, window in ((0, 1998), (102, 100)):
        labelled_df = label_messages(
            spark, input_path, model_path, str(tmp_path / "out"), window_tokens=override
        )
        assert_rows(
            labelled_df.select("model_label", "score"),
            [expected_label(text, window)],
            1e-4,
        )


def test_label_mapping_is_configurable(spark, tmp_path):
    input_path = write_rows(
        tmp_path / "in", "messages", [(1, "Bad BAD", None), (2, "fine", None)]
    )
    weights_path = write_rows(
        tmp_path / "weights", "model_weights", [("bad", -0.5), ("fine", 900.0)]
    )
    assert_rows(
        label_messages(
            spark, input_path, weights_path, str(tmp_path), "NEGATIVE", "upset", "calm"
        ),
        [
            (1, "Bad BAD", "NEGATIVE", 1 / (1 + math.exp(-1)), "upset", 0.73),
            (2, "fine", "POSITIVE", 1.0, "calm", 1.0),
        ],
    )


def test_label_messages_accepts_custom_classifier(spark, tmp_path):
    class AlwaysPositive:
        def classify(self, df, id_column):
            return df.selectExpr("*", "'POSITIVE' as model_label", "0.625D as score")

    input_path = write_rows(tmp_path / "in", "messages", [(1, None, None)])
    labelled_df = label_messages(
        spark, input_path, AlwaysPositive(), str(tmp_path / "out")
    )
    assert_rows(labelled_df.select("prediction", "confidence"), [("Spam", 0.62)])
