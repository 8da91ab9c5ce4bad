"""The classifier: a stem over 2x2 patches, global average pooling and a linear head."""

import hashlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field, replace
from typing import Protocol

import numpy as np

from pixelfold.extensions import Transform
from pixelfold.kernels import pixels
from pixelfold.kernels.lazy import resolve_requests

PATCH_PIXELS = 4

# Approximate number of patches the stem processes per chunk, so that its activations fit in the CPU cache.
STEM_PATCHES = 2**11


def append_bias_input(values: np.ndarray) -> np.ndarray:
    """Append a constant input of 1 for the bias column."""
    return np.concatenate([values, np.ones((*values.shape[:-1], 1))], axis=-1)


def extract_patches(images: np.ndarray) -> np.ndarray:
    """Normalise a batch of square images and split each into 2x2 patches, ordered by channel, row and column."""
    batch_size, side, _, channels = images.shape
    indices = (
        np.arange(side * side * channels)
        .reshape(side // 2, 2, side // 2, 2, channels)
        .transpose(0, 2, 4, 1, 3)
    )
    indices = np.pad(indices.reshape(-1, channels * PATCH_PIXELS), ((0, 0), (0, 1)))
    # The lookup table holds 256 normalised values per channel, then a final segment for the constant bias input.
    intensities = np.broadcast_to(np.arange(256)[:, None], (1, 256, channels))
    lookup_table = np.append(pixels.tensor(intensities), np.ones(256))
    offsets = (indices % channels * 256).astype(np.uint16)
    offsets[:, -1] = channels * 256
    inputs = np.empty((batch_size, *indices.shape))
    flat_images = images.reshape(batch_size, side * side * channels)
    for chunk in _chunks(inputs):
        lookup_table.take(
            flat_images[chunk][:, indices] + offsets, out=inputs[chunk], mode="clip"
        )
    return inputs


def _chunks(inputs: np.ndarray) -> Iterator[slice]:
    chunk_size = max(1, STEM_PATCHES // inputs.shape[1])
    return (
        slice(start, start + chunk_size) for start in range(0, len(inputs), chunk_size)
    )


def resize_and_stack(images: Iterable[np.ndarray], size: int, grey: bool) -> np.ndarray:
    """Resize RGB images of any size to a network's input size and stack them into a batch."""
    return np.array(
        resolve_requests(pixels.begin_resize(image, size, grey) for image in images)
    )


class Classifier(Protocol):
    """The model interface required by the scoring jobs."""

    model: str
    fold: int
    input_size: int
    grey: bool
    classes: int
    digest: str

    def inputs(self, images: Iterable[np.ndarray]) -> np.ndarray: ...

    def logits(self, inputs: np.ndarray) -> np.ndarray: ...


@dataclass(frozen=True, eq=False)
class Network:
    """The model for one fold. Both matrices end in a bias column. An ``input_size`` of 0 means a head-only model.

    User-defined ``transforms`` are applied to every image after resizing and before normalisation.
    """

    model: str
    fold: int
    input_size: int
    stem: np.ndarray
    head: np.ndarray
    transforms: tuple[Transform, ...] = field(default=(), kw_only=True)

    @property
    def grey(self) -> bool:
        return self.stem.shape[1] == PATCH_PIXELS + 1

    @property
    def classes(self) -> int:
        return len(self.head)

    @property
    def digest(self) -> str:
        """A hash of the network's configuration and parameters, independent of its name."""
        config = "".join(
            f"{value} " for value in (self.input_size, self.classes, *self.transforms)
        )
        return hashlib.sha256(config.encode() + self.parameters.tobytes()).hexdigest()

    def prepare(self, batch: np.ndarray) -> np.ndarray:
        """Transform and normalise a batch of images that are already at the input size."""
        return self.normalised(self.transformed(batch))

    def transformed(self, batch: np.ndarray) -> np.ndarray:
        for transform in self.transforms:
            batch = resize_and_stack(map(transform, batch), self.input_size, self.grey)
        return batch

    def normalised(self, batch: np.ndarray) -> np.ndarray:
        return extract_patches(batch)

    def inputs(self, images: Iterable[np.ndarray]) -> np.ndarray:
        return self.prepare(resize_and_stack(images, self.input_size, self.grey))

    def features(self, inputs: np.ndarray) -> np.ndarray:
        """Return the pooled stem outputs. A head-only model's inputs are already features and pass through."""
        if not self.input_size:
            return inputs
        features = np.empty((len(inputs), len(self.stem)))
        pooling = np.full(inputs.shape[1], 1 / inputs.shape[1])
        for chunk in _chunks(inputs):
            activations = inputs[chunk] @ self.stem.T
            features[chunk] = pooling @ np.maximum(activations, 0, out=activations)
        return features

    def forward(self, inputs: np.ndarray) -> tuple[np.ndarray, list]:
        """Return the features and a cache holding each feature's Jacobian with respect to its stem row.

        The Jacobian is the mean patch, counting patches that do not activate the feature as zero. The feature is the
        dot product of that mean and the stem row, so one pass over the patches is enough.
        """
        if not self.input_size:
            return inputs, []
        patch_sums = np.empty((len(inputs), *self.stem.T.shape))
        for chunk in _chunks(inputs):
            np.matmul(
                inputs[chunk].swapaxes(1, 2),
                (inputs[chunk] @ self.stem.T > 0).astype(float),
                out=patch_sums[chunk],
            )
        jacobian = patch_sums.swapaxes(1, 2) * (1 / inputs.shape[1])
        return np.einsum("nfj,fj->nf", jacobian, self.stem), [jacobian]

    def head_logits(self, features: np.ndarray) -> np.ndarray:
        # Unlike matmul, einsum's rounding does not depend on row position, so identical files get identical logits.
        return (
            np.einsum("...f,cf->...c", features, self.head[:, :-1]) + self.head[:, -1]
        )

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        return self.head_logits(self.features(inputs))

    @property
    def parameters(self) -> np.ndarray:
        return np.concatenate([self.head.ravel(), self.stem.ravel()])

    def with_parameters(self, parameters: Sequence[float]) -> "Network":
        head, stem = np.split(np.asarray(parameters, float), [self.head.size])
        return replace(
            self, head=head.reshape(self.head.shape), stem=stem.reshape(self.stem.shape)
        )

    def _identity(self) -> dict:
        transform_fields = (
            {"transforms": list(map(str, self.transforms))} if self.transforms else {}
        )
        return {
            "model": self.model,
            "fold": self.fold,
            "input_size": self.input_size,
            **transform_fields,
        }

    def record(self) -> dict:
        """Serialise the network as a row of a weights table."""
        matrices = {
            "stem": self.stem[:, :-1],
            "stem_bias": self.stem[:, -1],
            "head": self.head[:, :-1],
            "head_bias": self.head[:, -1],
        }
        return self._identity() | {
            name: values.ravel().tolist() for name, values in matrices.items()
        }


def input_signature(network: Classifier) -> tuple:
    """Return a preprocessing key. Networks with equal keys produce the same inputs from the same images."""
    optional_attrs = (
        getattr(network, name, ()) for name in ("transforms", "input_windows")
    )
    return type(network).__name__, network.input_size, network.grey, *optional_attrs


def make_member_logits_fn(
    members: Sequence[Sequence[Classifier]],
) -> Callable[..., list[np.ndarray]]:
    """Build a function that maps one image batch per member to that member's (network, image, class) logits.

    All batches must be the same size. Each member preprocesses its images once per input signature, and all members
    share the decoding passes over a lazy image.
    """
    input_keys = [
        [(index, input_signature(network)) for network in member]
        for index, member in enumerate(members)
    ]
    preprocessors = {
        key: network
        for keys, member in zip(input_keys, members)
        for key, network in zip(keys, member)
    }
    resize_specs = [
        (index, network.input_size, network.grey)
        for (index, _), network in preprocessors.items()
    ]

    def compute_logits(*batches):
        resized = resolve_requests(
            pixels.begin_resize(views[index], *spec)
            for views in zip(*batches)
            for index, *spec in resize_specs
        )
        inputs = {
            key: preprocessors[key].inputs(resized[offset :: len(resize_specs)])
            for offset, key in enumerate(preprocessors)
        }
        member_pairs = map(zip, input_keys, members)
        return [
            np.array([network.logits(inputs[key]) for key, network in pairs])
            for pairs in member_pairs
        ]

    return compute_logits


def make_shared_input_logits_fn(
    networks: Sequence[Classifier],
) -> Callable[[Sequence[np.ndarray]], np.ndarray]:
    """Wrap ``make_member_logits_fn`` for networks that all score the same images."""
    logits_fn = make_member_logits_fn([networks])
    return lambda images: logits_fn(images)[0]
