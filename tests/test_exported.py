"""Test inference with a network exported to ONNX."""

import numpy as np
import pytest

from pixelfold.plans import inference
from pixelfold.queries import LIST_ROOT
from pixelfold.sources import exported
from pixelfold.sources.tables import read_tables
from pixelfold.sources.weights import load_network
from tests import brute_force
from tests.brute_force import predict_test_list, make_scorer
from tests.compare import assert_same_rows, collect_rows

pytest.importorskip("onnxruntime")

HEAD_WEIGHTS = np.random.default_rng(5).normal(size=(3, 5)).astype(np.float32)


def encode_protobuf(*fields):
    """Encode (field number, value) pairs as a protobuf message."""

    def encode_varint(value):
        return (
            bytes([value])
            if value < 128
            else bytes([value % 128 + 128]) + encode_varint(value // 128)
        )

    def encode_field(field_number, value):
        if isinstance(value, int):
            return encode_varint(8 * field_number) + encode_varint(value)
        return encode_varint(8 * field_number + 2) + encode_varint(len(value)) + value

    return b"".join(encode_field(*field) for field in fields)


@pytest.fixture
def model_file(tmp_path):
    """Write an ONNX model that multiplies the channel means by ``HEAD_WEIGHTS`` and return its path."""
    ops = [
        (b"GlobalAveragePool", [b"tensor"], b"pooled"),
        (b"Flatten", [b"pooled"], b"flat"),
    ]
    ops.append((b"MatMul", [b"flat", b"head"], b"logits"))
    nodes = [
        (1, encode_protobuf(*((1, name) for name in inputs), (2, output), (4, op_type)))
        for op_type, inputs, output in ops
    ]
    head_tensor = encode_protobuf(
        (1, 3), (1, 5), (2, 1), (8, b"head"), (9, HEAD_WEIGHTS.tobytes())
    )
    float_type = encode_protobuf((1, encode_protobuf((1, 1))))
    io_fields = (11, encode_protobuf((1, b"tensor"), (2, float_type))), (
        12,
        encode_protobuf((1, b"logits"), (2, float_type)),
    )
    graph = encode_protobuf(*nodes, (2, b"colours"), (5, head_tensor), *io_fields)
    (tmp_path / "colours.onnx").write_bytes(
        encode_protobuf((1, 8), (7, graph), (8, encode_protobuf((2, 13))))
    )
    return tmp_path / "colours.onnx"


def colour_scores(picture):
    return brute_force.sigmoid(
        brute_force.normalise(brute_force.resize(picture, 33)).mean(axis=(1, 2))
        @ HEAD_WEIGHTS
    )


def test_exported_network_predicts_standalone_and_in_ensemble(
    spark, odd_dir, results, model_file
):
    file_list_df, files_df = read_tables(spark, odd_dir, "test_list", "image_files")
    weights_df, class_names_df = read_tables(
        spark, odd_dir, "model_weights", "class_names"
    )
    network = exported.load_exported_network(
        spark, model_file, "colours", input_size=33
    )
    standalone_df = inference.predict_list(
        file_list_df, files_df, network, class_names_df, results, LIST_ROOT
    )
    assert_same_rows(
        collect_rows(standalone_df), predict_test_list(odd_dir, colour_scores), 1e-5
    )

    def average_scores(picture):
        views = (
            picture,
            np.fliplr(picture),
            np.flipud(picture),
            picture.transpose(1, 0, 2),
        )
        return np.mean(
            [
                scorer(view)
                for view in views
                for scorer in (colour_scores, make_scorer(odd_dir, "alder_net"))
            ],
            0,
        )

    members = [network, load_network(weights_df, "alder_net", 0)]
    ensemble_df = inference.predict_with_ensemble(
        file_list_df, files_df, members, class_names_df, results, LIST_ROOT
    )
    assert_same_rows(
        collect_rows(ensemble_df), predict_test_list(odd_dir, average_scores), 1e-5
    )


def test_rejects_class_count_mismatch_and_oversized_model(
    spark, model_file, monkeypatch
):
    with pytest.raises(ValueError, match="instead of 4 logits"):
        exported.load_exported_network(spark, model_file, "colours", classes=4)
    monkeypatch.setattr(exported, "MAX_MODEL_BYTES", 10)
    with pytest.raises(ValueError, match="larger"):
        exported.load_exported_network(spark, model_file, "colours")
