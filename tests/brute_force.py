"""Naive reference implementations of the library's computations. They share no code with the library."""

import math
import posixpath
import struct
import zlib
from fractions import Fraction
from functools import cache
from statistics import fmean

import numpy as np
import pyarrow.parquet as pq

SIGNATURE = b"\x89PNG\r\n\x1a\n"
SAMPLES_PER_PIXEL = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}


@cache
def table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def _predict_filter_byte(kind, left, above, upper_left):
    paeth = min(
        (left, above, upper_left),
        key=lambda value: abs(left + above - upper_left - value),
    )
    return (0, left, above, (left + above) // 2, paeth)[kind]


def _get_neighbour_bytes(row, above, i, channels):
    return (
        (row[i - channels] if i >= channels else 0),
        above[i],
        (above[i - channels] if i >= channels else 0),
    )


def encode_png(
    levels, colour=2, filters=(0,), palette=None, depth=8, interlace=0, chunk_bytes=97
):
    def encode_chunk(kind, body):
        return (
            struct.pack(">I", len(body))
            + kind
            + body
            + struct.pack(">I", zlib.crc32(kind + body))
        )

    height, width, channels = levels.shape
    raw, above = bytearray(), [0] * (width * channels)
    for y, row in enumerate(levels.reshape(height, -1).tolist()):
        kind = filters[y % len(filters)]
        raw.append(kind)
        raw.extend(
            (
                row[i]
                - _predict_filter_byte(
                    kind, *_get_neighbour_bytes(row, above, i, channels)
                )
            )
            % 256
            for i in range(len(row))
        )
        above = row
    data = zlib.compress(raw)
    chunks = [
        encode_chunk(
            b"IHDR",
            struct.pack(">IIBBBBB", width, height, depth, colour, 0, 0, interlace),
        )
    ]
    if palette is not None:
        chunks.append(encode_chunk(b"PLTE", palette.tobytes()))
    chunks += [
        encode_chunk(b"IDAT", data[i : i + chunk_bytes])
        for i in range(0, len(data), chunk_bytes)
    ]
    return SIGNATURE + b"".join(chunks) + encode_chunk(b"IEND", b"")


def decode_png(content):
    """Return the image and its number of complete scanlines, or None if the file is unreadable."""
    if not content or len(content) < 33 or not content.startswith(SIGNATURE):
        return None
    width, height, _, colour = struct.unpack(">IIBB", content[16:26])
    chunk_data = {b"IDAT": b"", b"PLTE": b""}
    remaining = content[8:]
    while len(remaining) >= 8:
        length = int.from_bytes(remaining[:4])
        chunk_data[remaining[4:8]] = (
            chunk_data.get(remaining[4:8], b"") + remaining[8 : 8 + length]
        )
        remaining = remaining[12 + length :]
    raw = zlib.decompressobj().decompress(chunk_data[b"IDAT"])
    channels = SAMPLES_PER_PIXEL[colour]
    stride = width * channels + 1
    picture = np.zeros((height, width, 3), np.uint8)
    above = [0] * stride
    for y in range(len(raw) // stride):
        kind, *row = raw[y * stride : (y + 1) * stride]
        for i in range(len(row)):
            row[i] = (
                row[i]
                + _predict_filter_byte(
                    kind, *_get_neighbour_bytes(row, above, i, channels)
                )
            ) % 256
        pixels = [row[x * channels : (x + 1) * channels] for x in range(width)]
        if colour == 3:
            picture[y] = [
                list(chunk_data[b"PLTE"][3 * index : 3 * index + 3])
                for (index,) in pixels
            ]
        else:
            picture[y] = [
                pixel[:3] if channels >= 3 else pixel[:1] * 3 for pixel in pixels
            ]
        above = row
    return picture, len(raw) // stride


@cache
def decoded_files(data_dir):
    return {
        row["file_path"]: decode_png(row["content"])
        for row in table(data_dir, "image_files")
    }


@cache
def pictures(data_dir):
    return {
        path: decoded[0] for path, decoded in decoded_files(data_dir).items() if decoded
    }


def get_file_status(data_dir, path):
    return (
        "ok"
        if path in pictures(data_dir)
        else "unreadable" if path in decoded_files(data_dir) else "missing"
    )


def get_test_list_paths(data_dir):
    return {
        row["list_row"]: (
            None
            if None in row.values()
            else posixpath.join("/DATA", row["folder"], row["file_name"])
        )
        for row in table(data_dir, "test_list")
    }


def load_manifest_samples(data_dir):
    """(row_id, image_id, label) of the rows with an image and a class, by row_id."""
    rows = table(data_dir, "train_manifest")
    return sorted(
        tuple(row.values())
        for row in rows
        if row["image_id"] and row["label"] in range(5)
    )


def load_image_samples(data_dir):
    """Return (row_id, label, image) for samples with a readable file, sorted by row_id."""
    images = pictures(data_dir)
    samples = load_manifest_samples(data_dir)
    with_paths = (
        (row_id, label, posixpath.join("/DATA/train_images", name))
        for row_id, name, label in samples
    )
    return [
        (row_id, label, images[path])
        for row_id, label, path in with_paths
        if path in images
    ]


@cache
def pooled_features(data_dir):
    pooled = {}
    for row in table(data_dir, "feature_maps"):
        values = np.array(row["activations"] or [], float)
        height = row["height"] or 0
        width = row["width"] or 0
        if (
            height > 0
            and width > 0
            and len(values) == 16 * height * width
            and np.isfinite(values).all()
        ):
            pooled[row["image_id"]] = values.reshape(16, -1).mean(axis=1)
    return pooled


def load_feature_samples(data_dir):
    """Return row IDs, labels and features (plus a bias term) for samples with a valid feature map, in row_id order."""
    pooled = pooled_features(data_dir)
    rows = [
        (row_id, label, [*pooled[name], 1])
        for row_id, name, label in load_manifest_samples(data_dir)
        if name in pooled
    ]
    return tuple(map(np.array, zip(*rows)))


@cache
def _resize_weights(side, size):
    """Return each output pixel's interpolation weights over the source pixels, in units of 1 / (2 * size)."""
    weights = np.zeros((size, side), np.int64)
    for index in range(size):
        position = min(
            max((index + Fraction(1, 2)) * side / size - Fraction(1, 2), 0), side - 1
        )
        for source in {math.floor(position), math.ceil(position)}:
            weights[index, source] = (1 - abs(position - source)) * 2 * size
    return weights


def resize(picture, size):
    y_weights, x_weights = (_resize_weights(side, size) for side in picture.shape[:2])
    interpolated = np.stack(
        [y_weights @ channel @ x_weights.T for channel in np.moveaxis(picture, 2, 0)],
        axis=2,
    )
    return ((2 * interpolated + 4 * size * size) // (8 * size * size)).astype(np.uint8)


def warp(picture, angle, zoom, dx, dy):
    """Apply an affine warp and return unrounded pixel values.

    Coordinates are complex numbers with y pointing up, so rotation is a multiplication.
    """
    height, width, _ = picture.shape

    def reflect_index(index, side):
        while side > 1 and not 0 <= index < side:
            index = -index if index < 0 else 2 * (side - 1) - index
        return index if side > 1 else 0

    centre = complex((width - 1) / 2, -(height - 1) / 2)
    shift = complex(dx * width, -dy * height)
    scaled_rotation = zoom * complex(
        math.cos(math.radians(angle)), math.sin(math.radians(angle))
    )
    warped = np.zeros(picture.shape)
    for y, x in np.ndindex(height, width):
        source = (
            (complex(x, -y) - shift - centre) / scaled_rotation + centre
        ).conjugate()
        for row in (math.floor(source.imag), math.floor(source.imag) + 1):
            for column in (math.floor(source.real), math.floor(source.real) + 1):
                weight = (1 - abs(source.imag - row)) * (1 - abs(source.real - column))
                warped[y, x] += (
                    weight
                    * picture[reflect_index(row, height), reflect_index(column, width)]
                )
    return warped


def grey(picture):
    red, green, blue = np.moveaxis(picture.astype(int), 2, 0)
    return ((299 * red + 587 * green + 114 * blue + 500) // 1000).astype(np.uint8)[
        ..., None
    ]


def normalise(picture):
    if picture.shape[2] == 1:
        return picture[None, :, :, 0] / 255
    channel_stats = (0.485, 0.229), (0.456, 0.224), (0.406, 0.225)
    return np.stack(
        [
            (picture[..., i] / 255 - mean) / std
            for i, (mean, std) in enumerate(channel_stats)
        ]
    )


def network(data_dir, model, fold=0):
    return next(
        row
        for row in table(data_dir, "model_weights")
        if (row["model"], row["fold"]) == (model, fold)
    )


def features(weights, picture):
    tensor = normalise(resize(picture, weights["input_size"]))
    patches = [
        channel[y::2, x::2].ravel()
        for channel in tensor
        for y in (0, 1)
        for x in (0, 1)
    ]
    pre_activations = np.reshape(weights["stem"], (16, -1)) @ patches + np.reshape(
        weights["stem_bias"], (16, 1)
    )
    return np.maximum(pre_activations, 0).mean(axis=1)


def extract_patches(picture):
    """Return a matrix with one column of 12 normalised values per 2x2 patch."""
    return np.array(
        [
            channel[y::2, x::2].ravel()
            for channel in normalise(picture)
            for y in (0, 1)
            for x in (0, 1)
        ]
    )


def flatten_weights(checkpoint):
    return np.concatenate(
        [checkpoint[name] for name in ("stem", "stem_bias", "head", "head_bias")]
    )


def forward(weights, patches):
    """Run a forward pass on one image's patches, using weights from ``flatten_weights``.

    Return the head weights, stem activations, pooled features and logits.
    """
    stem = weights[:192]
    stem_bias = weights[192:208]
    head = weights[208:288].reshape(5, 16)
    head_bias = weights[288:]
    activations = np.maximum(stem.reshape(16, 12) @ patches + stem_bias[:, None], 0)
    pooled = activations.mean(axis=1)
    return head, activations, pooled, head @ pooled + head_bias


def loss_and_gradient(weights, patches, label, loss_fn):
    head, activations, pooled, values = forward(weights, patches)
    loss_value, logit_grad = loss_fn(values, label)
    stem_grad = (logit_grad @ head)[:, None] * (activations > 0) / patches.shape[1]
    return loss_value, np.concatenate(
        [
            (stem_grad @ patches.T).ravel(),
            stem_grad.sum(axis=1),
            np.outer(logit_grad, pooled).ravel(),
            logit_grad,
        ]
    )


def get_lr_and_loss(epoch):
    """Return the epoch's momentum SGD learning rate and a function computing the loss and its logit gradient."""

    def loss_fn(values, label):
        target = np.eye(5)[label] if epoch < 5 else np.eye(5)[label] / 2 + 0.1
        probs = softmax(values)
        return -target @ np.log(probs), probs - target

    return 1e-6 + 0.000299 * (1 + math.cos(math.pi * epoch / 10)) / 2, loss_fn


def backbone_features(weights, picture):
    values = normalise(
        resize(grey(picture) if weights.get("stem") else picture, weights["input_size"])
    )
    if weights.get("stem"):
        values = np.stack(
            [
                weight * values[0] + bias
                for weight, bias in zip(weights["stem"], weights["stem_bias"])
            ]
        )
    for layer in weights["layers"]:
        kernel, stride, padding = layer["kernel"], layer["stride"], layer["padding"]
        padded = np.pad(values, ((0, 0), (padding, padding), (padding, padding)))
        offsets = range(0, padded.shape[1] - kernel + 1, stride)
        windows = [
            [padded[:, y : y + kernel, x : x + kernel].ravel() for x in offsets]
            for y in offsets
        ]
        conv_output = (
            windows @ np.reshape(layer["weights"], (layer["channels"], -1)).T
            + layer["bias"]
        )
        values = np.maximum(
            np.moveaxis(conv_output, 2, 0) + (values if layer["skip"] else 0), 0
        )
    return values.mean(axis=(1, 2))


def head_logits(weights, pooled):
    return np.reshape(weights["head"], (5, -1)) @ pooled + weights["head_bias"]


def logits(weights, picture):
    return head_logits(
        weights,
        (backbone_features if weights.get("layers") else features)(weights, picture),
    )


def sigmoid(values):
    return 1 / (1 + np.exp(-np.asarray(values)))


def softmax(values):
    weights = np.exp(values - np.max(values, axis=-1, keepdims=True))
    return weights / weights.sum(axis=-1, keepdims=True)


def loss(name, values, label, smoothing=0.4):
    p = softmax(np.asarray(values))
    other_probs = np.delete(p, label)
    return {
        "CE": -math.log(p[label]),
        "Label": -(1 - smoothing) * math.log(p[label])
        - smoothing / 4 * np.log(other_probs).sum(),
        "SCE": -math.log(p[label])
        + math.log(10000) * np.maximum(other_probs, 1e-7).sum(),
        "BTLL": ((1 + 1e-10) ** 0.8 - p[label] ** 0.8) / 0.8
        + ((p**1.8).sum() - 1) / 1.8,
    }[name]


def class_names(data_dir):
    return {row["label"]: row["class_name"] for row in table(data_dir, "class_names")}


def predict_path(data_dir, path, scorer):
    """Return the status, scores, predicted class and class name for an image path."""
    status = get_file_status(data_dir, path)
    if status != "ok":
        return status, None, None, None
    scores = scorer(pictures(data_dir)[path])
    return (
        status,
        scores.tolist(),
        int(scores.argmax()),
        class_names(data_dir).get(scores.argmax()),
    )


def make_scorer(data_dir, model, fold=0):
    weights = network(data_dir, model, fold)
    return lambda picture: sigmoid(logits(weights, picture))


def predict_test_list(data_dir, scorer):
    paths = sorted(get_test_list_paths(data_dir).items())
    return [
        (list_row, path, *predict_path(data_dir, path, scorer))
        for list_row, path in paths
    ]


def macro_f1(labels, predictions):
    labels, predictions = list(labels), list(predictions)
    true_positives = [
        label for label, predicted in zip(labels, predictions) if label == predicted
    ]
    return fmean(
        2 * true_positives.count(k) / (labels.count(k) + predictions.count(k))
        for k in {*labels, *predictions}
    )


def folds(labels, count=5):
    """Return the stratified fold assignment for each label, in input order."""
    classes = list(dict.fromkeys(labels))
    sorted_labels = sorted(labels, key=classes.index)
    class_folds = {
        k: iter(
            sorted(i % count for i, label in enumerate(sorted_labels) if label == k)
        )
        for k in classes
    }
    return [next(class_folds[label]) for label in labels]


def is_stratified(rows):
    counts = np.zeros((5, 5), int)
    for row in rows:
        counts[row.label, row.fold] += 1
    return np.ptp(counts, axis=1).max() <= 1 and np.ptp(counts.sum(axis=0)) <= 1


def looks_uniform(values, low, high):
    """Check that all values are in [low, high] and their mean is within five standard errors of the midpoint."""
    std_error = (high - low) / math.sqrt(12 * len(values))
    return (
        low <= min(values)
        and max(values) <= high
        and abs(fmean(values) - (low + high) / 2) <= 5 * std_error
    )
