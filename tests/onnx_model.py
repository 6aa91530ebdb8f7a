"""A synthetic single-layer attention classifier with random weights, for use in tests.

The model is serialized directly to ONNX protobuf fields, so tests need only ONNX Runtime.
"""

from __future__ import annotations

import json
from pathlib import Path

import numpy as np

VOCABULARY = ["[PAD]", "[UNK]", "[CLS]", "[SEP]", "good", "bad", "dull", "fine"]
LABELS = ["NEGATIVE", "POSITIVE"]
MAX_LENGTH = 8
_FLOAT, _INT64 = 1, 7

_RANDOM = np.random.default_rng(5)
EMBEDDING = _RANDOM.normal(size=(len(VOCABULARY), 4)).astype("<f4")
HEAD = _RANDOM.normal(size=(4, len(LABELS))).astype("<f4")


def logits(words: list[str]) -> np.ndarray:
    """Compute the model's expected logits for one window of words."""
    tokens = [
        word if word in VOCABULARY else "[UNK]" for word in ["[CLS]", *words, "[SEP]"]
    ]
    embeddings = EMBEDDING[[VOCABULARY.index(token) for token in tokens]]
    attention = np.exp(embeddings @ embeddings[0])
    return attention / attention.sum() @ embeddings @ HEAD


def export_model(model_dir: Path) -> str:
    from tokenizers import Tokenizer, models, pre_tokenizers, processors

    token_to_id = {token: token_id for token_id, token in enumerate(VOCABULARY)}
    tokenizer = Tokenizer(models.WordPiece(token_to_id, unk_token="[UNK]"))
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    tokenizer.post_processor = processors.TemplateProcessing(
        single="[CLS] $A [SEP]", special_tokens=[("[CLS]", 2), ("[SEP]", 3)]
    )
    tokenizer.enable_truncation(MAX_LENGTH)
    config = {
        "id2label": dict(enumerate(LABELS)),
        "max_position_embeddings": MAX_LENGTH,
    }
    model_dir.mkdir()
    tokenizer.save(str(model_dir / "tokenizer.json"))
    (model_dir / "config.json").write_text(json.dumps(config))
    (model_dir / "model.onnx").write_bytes(_encode_model())
    return str(model_dir)


def _encode_model() -> bytes:
    graph = _encode_message(
        _encode_node("Gather", ["embedding", "input_ids"], "vectors"),
        _encode_node("Gather", ["penalties", "attention_mask"], "penalty"),
        _encode_node("MatMul", ["vectors", "query"], "affinity"),
        _encode_node("Add", ["affinity", "penalty"], "masked"),
        _encode_node("Softmax", ["masked"], "attention"),
        _encode_node("Unsqueeze", ["attention", "axis"], "weights"),
        _encode_node("MatMul", ["weights", "vectors"], "mixed"),
        _encode_node("Squeeze", ["mixed", "axis"], "summary"),
        _encode_node("MatMul", ["summary", "head"], "logits"),
        (2, "attention"),
        _encode_initializer("embedding", _FLOAT, EMBEDDING),
        _encode_initializer("query", _FLOAT, EMBEDDING[VOCABULARY.index("[CLS]")]),
        _encode_initializer("head", _FLOAT, HEAD),
        _encode_initializer("penalties", _FLOAT, np.array([-1e9, 0], "<f4")),
        _encode_initializer("axis", _INT64, np.array([1], "<i8")),
        (11, _encode_value_info("input_ids", _INT64)),
        (11, _encode_value_info("attention_mask", _INT64)),
        (12, _encode_value_info("logits", _FLOAT)),
    )
    return _encode_message((1, 8), (7, graph), (8, _encode_message((2, 13))))


def _encode_node(op_type: str, inputs: list[str], output: str) -> tuple:
    return 1, _encode_message(
        *((1, name) for name in inputs), (2, output), (4, op_type)
    )


def _encode_initializer(name: str, element_type: int, values: np.ndarray) -> tuple:
    dims = ((1, size) for size in values.shape)
    return 5, _encode_message(
        *dims, (2, element_type), (8, name), (9, values.tobytes())
    )


def _encode_value_info(name: str, element_type: int) -> bytes:
    return _encode_message(
        (1, name), (2, _encode_message((1, _encode_message((1, element_type)))))
    )


def _encode_message(*fields: tuple) -> bytes:
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += _encode_varint(field_number << 3) + _encode_varint(value)
        else:
            payload = value.encode() if isinstance(value, str) else value
            encoded += (
                _encode_varint(field_number << 3 | 2)
                + _encode_varint(len(payload))
                + payload
            )
    return encoded


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
