"""SentencePiece tokenization implemented as a cascade of weighted finite-state transducers.

    input  o  normaliser  o  (pieces | byte fallback)*  o  merge filter

The normaliser is deterministic, so composing it with an input yields a single string. Composing that with the closure
of the pieces gives an acyclic lattice, whose shortest path in the tropical semiring (min, +) is the encoding.

Unigram models weight each piece by its negated score and need no filter. BPE scores are merge ranks, so their sum is
meaningless. However, a sequence is a valid BPE encoding if and only if every adjacent pair is (Berglund et al. 2024).
The filter's state is therefore the previous piece, and its arc weights are zero for valid pairs and infinite otherwise.
"""

import re
import struct
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from io import StringIO
from itertools import count, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceNormalizer

from pixelfold.llm.lists import RaggedArray, sizes_to_offsets
from pixelfold.llm.tokens import WordCache, pretokenize

SPACE_MARKER = "▁"
UNKNOWN_SURFACE = " ⁇ "

# Sentinel one past the largest Unicode code point. It terminates each input and matches no arc.
END_OF_TEXT = 0x110000
CHAR_BITS = 21

# Model type and piece type enums from the model file, and the unigram penalty for a fallback arc.
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
FALLBACK_PENALTY = 10.0

PAIR_CACHE_SIZE = 2**17

# Layers with fewer arcs than this, such as the tail of a very long word, are relaxed faster in a scalar loop.
WIDE_LAYER_ARCS = 32

# A lattice uses about 150 bytes per character, so long texts are composed in windows of this many characters.
WINDOW = 2**17

# Matches a space not preceded by another space or the space marker's last byte, or the end of the text.
WORD_BOUNDARY_PATTERN = re.compile(rb"(?<![ \x81]) |\Z")


@dataclass(frozen=True)
class SentencePieceModel:
    """Parsed contents of a model file. The per-piece lists are indexed by piece id."""

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    merges: bool
    rewrites: list[tuple[str, str]]
    adds_prefix: bool
    squeezes_spaces: bool


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the (field number, value) pairs of a serialised protobuf message."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        value = 0
        for shift in count(0, 7):
            value |= (message[pos] & 0x7F) << shift
            pos += 1
            if message[pos - 1] < 0x80:
                return value

    while pos < len(message):
        field, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            pos += size
            yield field, message[pos - size : pos]


def parse_model(model_proto: bytes) -> SentencePieceModel:
    """Read a unigram or BPE model. Those with user-defined pieces or spaces as suffixes are refused."""
    fields = list(_fields(model_proto))
    entries = [dict(_fields(value)) for field, value in fields if field == 1]
    trainer, normaliser = (
        dict(_fields(dict(fields).get(field, b""))) for field in (2, 3)
    )
    kinds = [entry.get(3, NORMAL) for entry in entries]
    model_type = trainer.get(3, UNIGRAM)
    marks_spaces_as_prefix = normaliser.get(5, True) and not trainer.get(24)
    if (
        model_type not in (UNIGRAM, BPE)
        or set(kinds) - {NORMAL, UNKNOWN, CONTROL, BYTE}
        or not marks_spaces_as_prefix
    ):
        raise ValueError(
            "only unigram and BPE models with prefixed spaces and no user-defined pieces are supported"
        )
    return SentencePieceModel(
        pieces=[entry[1].decode() for entry in entries],
        scores=[struct.unpack("<f", entry.get(2, bytes(4)))[0] for entry in entries],
        kinds=kinds,
        merges=model_type == BPE,
        rewrites=(
            SentencePieceNormalizer(model_proto=model_proto).decompile()
            if normaliser.get(2)
            else []
        ),
        adds_prefix=bool(normaliser.get(3, True)),
        squeezes_spaces=bool(normaliser.get(4, True)),
    )


def _to_code_points(texts: list[str]) -> RaggedArray:
    """Convert each text to a linear acceptor: its code points followed by ``END_OF_TEXT``."""
    offsets = sizes_to_offsets([len(text) for text in texts])
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4").astype(
        np.int64
    )
    return RaggedArray(
        np.insert(code_points, offsets[1:], END_OF_TEXT),
        offsets + np.arange(len(offsets)),
    )


def _to_marked_code_points(texts: list[str]) -> RaggedArray:
    return _to_code_points([text.replace(" ", SPACE_MARKER) for text in texts])


class CharacterTrie:
    """A trie that acts as a deterministic transducer from strings to their labels."""

    def __init__(self, entries: Iterable[tuple[int, str]]):
        arcs, final_labels, self.longest = {}, {}, 1
        for label, text in entries:
            state = 0
            for character in text:
                state = arcs.setdefault(
                    state << CHAR_BITS | ord(character), len(arcs) + 1
                )
            final_labels[state], self.longest = label, max(self.longest, len(text))
        self._arcs = pd.Index(np.fromiter(arcs, np.int64))
        self._labels = np.full(len(arcs) + 1, -1, np.int32)
        self._labels[list(final_labels)] = list(final_labels.values())

    def compose(
        self, code_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and label of every match, shortest first."""
        starts = np.arange(len(code_points))
        states = np.zeros(len(code_points), np.int64)
        matches = []
        for length in count(1):
            states = (
                self._arcs.get_indexer(
                    states << CHAR_BITS | code_points[starts + (length - 1)]
                )
                + 1
            )
            active = np.flatnonzero(states)
            starts, states = starts[active], states[active]
            labels = self._labels[states]
            accepted = np.flatnonzero(labels >= 0)
            matches.append(
                (starts[accepted], starts[accepted] + length, labels[accepted])
            )
            if not len(starts):
                return tuple(map(np.concatenate, zip(*matches, strict=True)))


class Normaliser:
    """Applies the model's rewrite rules by leftmost-longest match, then its whitespace settings."""

    def __init__(self, model: SentencePieceModel):
        self._model = model
        self._rules = CharacterTrie(
            (label, source) for label, (source, _) in enumerate(model.rewrites)
        )

    def _rewrite(self, text: str) -> str:
        rewritten, cursor = StringIO(), 0
        for offset in range(0, len(text), WINDOW):
            chunk = text[offset : offset + WINDOW + self._rules.longest]
            starts, ends, labels = self._rules.compose(_to_code_points([chunk]).values)
            for match in np.lexsort((-ends, starts)).tolist():
                if cursor - offset <= starts[match] < WINDOW:
                    rewritten.write(
                        text[cursor : offset + starts[match]]
                        + self._model.rewrites[labels[match]][1]
                    )
                    cursor = offset + ends[match]
        return rewritten.getvalue() + text[cursor:]

    def __call__(self, texts: pa.Array) -> pa.Array:
        prefixes = pc.if_else(pc.equal(texts, ""), "", " " * self._model.adds_prefix)
        texts = (
            pa.array(map(self._rewrite, texts.to_pylist()))
            if self._model.rewrites
            else texts.cast(pa.string())
        )
        if not self._model.squeezes_spaces:
            return pc.binary_join_element_wise(prefixes, texts, "")
        collapsed = pc.utf8_ltrim(pc.replace_substring_regex(texts, "  +", " "), " ")
        return pc.utf8_rtrim(
            pc.binary_join_element_wise(prefixes, collapsed, ""), " " + SPACE_MARKER
        )


class MergeFilter:
    """A transducer that accepts only valid BPE encodings. Arc weights are computed lazily."""

    def __init__(self, model: SentencePieceModel):
        self._spellings = [
            piece if model.kinds[label] == NORMAL else ""
            for label, piece in enumerate(model.pieces)
        ]
        self._scores = dict(zip(self._spellings, model.scores, strict=True))
        self.weight = lru_cache(PAIR_CACHE_SIZE)(self._pair_weight)

    def _pair_weight(self, previous: int, piece: int) -> float:
        expected = [
            piece_text
            for label in (previous, piece)
            if (piece_text := self._spellings[label])
        ]
        symbols = list("".join(expected))
        no_merge_score = -np.inf
        while len(symbols) > 1:
            scores = [
                self._scores.get(left + right, no_merge_score)
                for left, right in pairwise(symbols)
            ]
            if (best_score := max(scores)) == no_merge_score:
                break
            pos = scores.index(best_score)
            symbols[pos] += symbols.pop(pos + 1)
        return 0.0 if symbols == expected else np.inf

    def weights(self, previous: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        codes, pairs = pd.factorize(previous * len(self._spellings) + pieces)
        previous, pieces = np.divmod(pairs, len(self._spellings))
        return np.fromiter(
            map(self.weight, previous.tolist(), pieces.tolist()), float, len(pairs)
        )[codes]


class PieceTransducer:
    """Encodes and decodes batches of texts using the compiled transducer cascade and its inverse."""

    def __init__(self, model: SentencePieceModel):
        normal_pieces = [
            (label, piece)
            for label, piece in enumerate(model.pieces)
            if model.kinds[label] == NORMAL
        ]
        self._normaliser = Normaliser(model)
        self._lexicon = CharacterTrie(normal_pieces)
        self._filter = MergeFilter(model) if model.merges else None

        # Arcs for out-of-vocabulary characters are labelled with the unknown id until byte fallback is applied.
        self._unknown = model.kinds.index(UNKNOWN)
        self._weights = (
            np.ones(len(model.pieces)) if model.merges else -np.array(model.scores)
        )
        self._weights[self._unknown] = (
            max(self._weights[label] for label, _ in normal_pieces) + FALLBACK_PENALTY
        )
        self._lengths = np.where(
            np.equal(model.kinds, NORMAL), list(map(len, model.pieces)), 1
        )
        byte_pieces = sorted(
            (piece, label)
            for label, piece in enumerate(model.pieces)
            if model.kinds[label] == BYTE
        )
        self._byte_ids = np.array([label for _, label in byte_pieces], np.int32)

        # If no piece crosses a word boundary, all paths converge at each one and words can be encoded independently.
        separable = not any(
            SPACE_MARKER in piece.lstrip(SPACE_MARKER) for _, piece in normal_pieces
        )
        self._words = (
            WordCache(self._shortest_paths)
            if separable and SPACE_MARKER in model.pieces
            else None
        )

        self._surfaces = RaggedArray.of(
            list(map(_piece_to_bytes, model.pieces, model.kinds)), np.uint8
        )
        drops_prefix = model.adds_prefix or model.squeezes_spaces
        self._opens_with_prefix = np.array(
            [drops_prefix and piece.startswith(SPACE_MARKER) for piece in model.pieces]
        )
        self._squeezed = np.array(
            [model.squeezes_spaces and piece == SPACE_MARKER for piece in model.pieces]
        )

    def _lattice(
        self, code_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the starts, ends and labels of all piece and fallback arcs. States are positions in the input."""
        starts, ends, labels = self._lexicon.compose(code_points)
        needs_fallback = code_points != END_OF_TEXT
        needs_fallback[starts[ends - starts == 1]] = False
        gaps = np.flatnonzero(needs_fallback)
        fallbacks = np.full(len(gaps), self._unknown, np.int32)
        return (
            np.concatenate([starts, gaps]),
            np.concatenate([ends, gaps + 1]),
            np.concatenate([labels, fallbacks]),
        )

    def _blank_states(self, n_states: int) -> tuple[np.ndarray, np.ndarray]:
        """Initialise each state's distance and backpointer (the label of its best incoming arc)."""
        return np.full(n_states, np.inf), np.full(n_states, self._unknown)

    def _search(
        self,
        arcs: Iterable,
        distances: np.ndarray,
        backptrs: np.ndarray,
        overlap: int = 0,
    ) -> np.ndarray:
        """Relax the arcs in place. The search restarts at states that no arc spans, since all paths converge there.

        Arcs from earlier windows extend up to position ``overlap``. Returns, for each state, the furthest position
        reached by an arc that starts before it.
        """
        (starts, ends, labels), positions = arcs, np.arange(len(distances))
        max_ends = np.full(len(positions), overlap)
        np.maximum.at(max_ends, starts + 1, ends)
        furthest = np.maximum.accumulate(max_ends)
        depths = positions - np.maximum.accumulate(
            np.where(furthest <= positions, positions, -1)
        )
        arc_depths = depths.astype(np.min_scalar_type(depths.max(initial=0)))[starts]
        order = np.argsort(arc_depths, kind="stable")
        self._relax(
            distances,
            backptrs,
            sizes_to_offsets(np.bincount(arc_depths)),
            starts[order],
            ends[order],
            labels[order],
        )
        return furthest

    def _relax(
        self,
        distances: np.ndarray,
        backptrs: np.ndarray,
        layer_offsets: np.ndarray,
        *arcs: np.ndarray,
    ) -> None:
        """Find the best incoming arc for each state, breaking ties in favour of the earliest.

        ``layer_offsets`` groups the arcs into topological layers, within which end states are unique. A prefix has
        only one BPE encoding, so each position is reached in a single filter state: the label of its best arc.
        """
        n_relaxed = 0
        for depth, (low, high) in enumerate(pairwise(layer_offsets)):
            if depth and high - low < WIDE_LAYER_ARCS:
                break
            (starts, ends, labels), n_relaxed = (
                column[low:high] for column in arcs
            ), high
            cost = self._weights[labels] + (distances[starts] if depth else 0)
            improved = np.flatnonzero(cost < distances[ends])
            if self._filter:
                improved = improved[
                    self._filter.weights(backptrs[starts[improved]], labels[improved])
                    == 0
                ]
            distances[ends[improved]], backptrs[ends[improved]] = (
                cost[improved],
                labels[improved],
            )
        distances, backptrs, weights = map(
            memoryview, (distances, backptrs, self._weights)
        )
        for start, end, label in zip(
            *(memoryview(column[n_relaxed:]) for column in arcs), strict=True
        ):
            cost = distances[start] + weights[label]
            if cost < distances[end] and not (
                self._filter and self._filter.weight(backptrs[start], label)
            ):
                distances[end], backptrs[end] = cost, label

    def _shortest_paths(self, texts: list[str]) -> RaggedArray:
        """Return the labels on each text's shortest path."""
        inputs = _to_marked_code_points(texts)
        distances, backptrs = self._blank_states(len(inputs.values))
        overlaps = self._search(
            self._lattice(inputs.values), distances, backptrs
        ) - np.arange(len(backptrs))
        on_path = np.zeros(len(backptrs), bool)
        states = np.flatnonzero(overlaps[1:] == 0) + 1
        while len(states):
            on_path[states] = True
            states = states - self._lengths[backptrs[states]]
            states = states[overlaps[states] > 0]
        paths = RaggedArray(backptrs.astype(np.int32), inputs.bounds).keep(on_path)
        return self._spell_unknown(paths, inputs.values[np.flatnonzero(on_path) - 1])

    def _best_arcs(self, text: str) -> np.ndarray:
        """Return the label of the best arc ending at each character, building the lattice one window at a time."""
        best_labels = np.empty(len(text), np.min_scalar_type(len(self._weights)))
        carry, overlap = self._blank_states(1), 0
        for offset in range(0, len(text), WINDOW):
            size = min(WINDOW, len(text) - offset)
            code_points = _to_marked_code_points(
                [text[offset : offset + size + self._lexicon.longest]]
            ).values
            arcs, (distances, backptrs) = self._lattice(
                code_points
            ), self._blank_states(len(code_points))
            distances[: overlap + 1], backptrs[: overlap + 1] = carry
            overlap = (
                self._search(
                    [col[arcs[0] < size] for col in arcs], distances, backptrs, overlap
                )[size]
                - size
            )
            best_labels[offset : offset + size] = backptrs[1 : size + 1]
            carry = (
                distances[size : size + overlap + 1],
                backptrs[size : size + overlap + 1],
            )
        return best_labels

    def _long_path(self, text: str) -> Iterator[np.ndarray]:
        """Yield the labels on a single text's shortest path, one window at a time."""
        best_labels = self._best_arcs(text)
        on_path = np.zeros(len(text), bool)
        pos = len(text) - 1
        labels, lengths, on_path_view = map(
            memoryview, (best_labels, self._lengths, on_path)
        )
        while pos >= 0:
            on_path_view[pos] = True
            pos -= lengths[labels[pos]]
        last_id = None
        for window in (
            slice(offset, offset + WINDOW) for offset in range(0, len(text), WINDOW)
        ):
            if len(ends := np.flatnonzero(on_path[window])):
                path = RaggedArray(
                    best_labels[window][ends].astype(np.int32),
                    sizes_to_offsets([len(ends)]),
                )
                ids = self._spell_unknown(
                    path, _to_marked_code_points([text[window]]).values[ends]
                ).values
                yield ids[1:] if ids[0] == last_id == self._unknown else ids
                last_id = ids[-1]

    def _spell_unknown(
        self, paths: RaggedArray, last_code_points: np.ndarray
    ) -> RaggedArray:
        """Expand fallback arcs to UTF-8 byte ids. Without byte pieces, collapse each run of them to one unknown id."""
        is_unknown = paths.values == self._unknown
        if not len(self._byte_ids):
            follows_unknown = np.append(False, is_unknown)
            follows_unknown[paths.bounds] = False
            return paths.keep(~(is_unknown & follows_unknown[:-1]))
        code_points = last_code_points[is_unknown]
        widths = np.ones(len(is_unknown), np.int64)
        widths[is_unknown] = 1 + np.searchsorted(
            [0x80, 0x800, 0x10000], code_points, side="right"
        )
        utf8_bytes = code_points.astype("<u4").tobytes().decode("utf-32-le").encode()
        ids = np.repeat(paths.values, widths)
        ids[ids == self._unknown] = self._byte_ids[np.frombuffer(utf8_bytes, np.uint8)]
        return RaggedArray(ids, sizes_to_offsets(widths)[paths.bounds])

    def _encode_short(self, normalised: pa.Array) -> RaggedArray:
        if self._words is None:
            return self._shortest_paths(normalised.to_pylist())
        words, text_offsets = pretokenize(RaggedArray.from_arrow(normalised))
        return self._words(words).merged(text_offsets)

    def _encode_long(self, normalised: pa.Scalar) -> Iterator[np.ndarray]:
        """Yield the token ids of a single text, chunked at word boundaries where possible."""
        content = memoryview(normalised.as_buffer()).cast("B")
        start = 0
        while start < len(content):
            end = (
                WORD_BOUNDARY_PATTERN.search(content, start + WINDOW).start()
                if self._words
                else len(content)
            )
            chunk = str(content[start:end], "utf-8")
            start = end
            if len(chunk) > 2 * WINDOW:
                yield from self._long_path(chunk)
            else:
                yield self._encode_short(pa.array([chunk])).values

    def encode(self, texts: pa.Array) -> RaggedArray:
        normalised = self._normaliser(texts)
        is_long = pc.binary_length(normalised).to_numpy() > 2 * WINDOW
        if not is_long.any():
            return self._encode_short(normalised)
        short_ids = self._encode_short(pc.if_else(is_long, "", normalised))
        buffer = bytearray()
        offsets = [0]
        for row, (start, end) in enumerate(pairwise(short_ids.bounds)):
            for ids in (
                self._encode_long(normalised[row])
                if is_long[row]
                else [short_ids.values[start:end]]
            ):
                buffer += ids.tobytes()
            offsets.append(len(buffer) // 4)
        return RaggedArray(np.frombuffer(buffer, np.int32), np.array(offsets))

    def decode(self, ids: RaggedArray) -> pa.Array:
        buffer, sizes, skips = (
            bytearray(),
            np.zeros(ids.n_rows, np.int64),
            np.zeros(ids.n_rows, np.int64),
        )
        for offset in range(0, len(ids.values), WINDOW):
            tokens = ids.values[offset : offset + WINDOW]
            tokens = np.where(
                (tokens >= 0) & (tokens < self._surfaces.n_rows), tokens, self._unknown
            )
            chunk = RaggedArray(
                tokens, (ids.bounds - offset).clip(0, len(tokens))
            ).keep((self._surfaces.sizes > 0)[tokens])
            if (is_space := self._squeezed[chunk.values]).any():
                # Models that collapse whitespace drop standalone space markers at the start of a text.
                n_non_space = sizes_to_offsets(~is_space)
                chunk = chunk.keep(
                    n_non_space[1:]
                    > np.repeat(
                        n_non_space[chunk.bounds[:-1]] - (sizes > 0), chunk.sizes
                    )
                )
            new_rows = np.flatnonzero((sizes == 0) & (chunk.sizes > 0))
            skips[new_rows] = self._opens_with_prefix[
                chunk.values[chunk.bounds[new_rows]]
            ]
            decoded = self._surfaces.take(chunk.values).merged(chunk.bounds)
            buffer += decoded.values.tobytes()
            sizes += decoded.sizes
        view, ends = memoryview(buffer), sizes.cumsum()
        return pa.array(
            [
                _decode_utf8(view[start:end])
                for start, end in zip(ends - sizes + skips, ends)
            ],
            pa.string(),
        )


def _piece_to_bytes(piece: str, kind: int) -> bytes:
    if kind == BYTE:
        return bytes([int(piece[1:-1], 16)])
    return (
        {UNKNOWN: UNKNOWN_SURFACE, CONTROL: ""}
        .get(kind, piece)
        .replace(SPACE_MARKER, " ")
        .encode()
    )


def _decode_utf8(data: memoryview) -> str:
    """Decode UTF-8, replacing each invalid byte with one U+FFFD."""
    try:
        return str(data, "utf-8")
    except UnicodeDecodeError:
        return re.sub("[\udc80-\udcff]", "�", str(data, "utf-8", "surrogateescape"))
