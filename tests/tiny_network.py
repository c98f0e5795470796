"""A stub ONNX model for tests: one embedding layer with weights from a sentiment lexicon."""

from collections.abc import Mapping

import numpy as np
from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers

from rentlens.files import Folder

# Element types of ONNX tensors.
FLOAT, INT64 = 1, 7


def write_network(folder: Folder, polarities: Mapping[str, int]) -> None:
    """Write a tokenizer and a model that predicts 2 + the sum of word polarities, clamped to 0..4."""
    vocabulary = {word: index for index, word in enumerate(["[UNK]", *polarities])}
    tokenizer = Tokenizer(models.WordLevel(vocabulary, "[UNK]"))
    letters_only = normalizers.Replace(Regex("[^A-Za-z]+"), " ")
    tokenizer.normalizer = normalizers.Sequence([letters_only, normalizers.Lowercase()])
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    folder.write_text("tokenizer.json", tokenizer.to_str())

    class_offsets = np.arange(-2, 3)
    initializers = {
        "embeddings": np.outer([0, *polarities.values()], class_offsets).astype(
            np.float32
        ),
        "bias": (-class_offsets * class_offsets / 2).astype(np.float32),
        "token_axis": np.array([1], dtype=np.int64),
    }
    graph = [
        (1, _make_node("Gather", ["embeddings", "input_ids"], "embedded")),
        (1, _make_node("ReduceSum", ["embedded", "token_axis"], "summed")),
        (1, _make_node("Squeeze", ["summed", "token_axis"], "pooled")),
        (1, _make_node("Add", ["pooled", "bias"], "logits")),
        (2, "stand_in"),
        *((5, _make_tensor(name, values)) for name, values in initializers.items()),
        (11, _make_value_info("input_ids", INT64)),
        (11, _make_value_info("attention_mask", INT64)),
        (12, _make_value_info("logits", FLOAT)),
    ]
    ir_version, operator_set = (1, 8), (8, [(2, 13)])
    folder.write_bytes(
        "model.onnx", _encode_message([ir_version, (7, graph), operator_set])
    )


def _make_node(op_type: str, inputs: list[str], output: str) -> list:
    return [*((1, name) for name in inputs), (2, output), (4, op_type)]


def _make_tensor(name: str, values: np.ndarray) -> list:
    elem_type = INT64 if values.dtype == np.int64 else FLOAT
    return [
        *((1, dim) for dim in values.shape),
        (2, elem_type),
        (8, name),
        (9, values.tobytes()),
    ]


def _make_value_info(name: str, elem_type: int) -> list:
    return [(1, name), (2, [(1, [(1, elem_type)])])]


def _encode_message(fields: list) -> bytes:
    """Serialize (field number, value) pairs to protobuf, as the onnx package is not installed."""
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += _encode_varint(field_number << 3) + _encode_varint(value)
            continue
        payload = _encode_message(value) if isinstance(value, list) else value
        payload = payload.encode() if isinstance(payload, str) else payload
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
