"""A SentencePiece model as a weighted finite-state transducer from characters to piece ids.

The transducer is the closure of a trie of the pieces. The normalizer is composed into its input labels, and byte
fallback adds an arc for every out-of-vocabulary character. Composing a text with it gives a lattice of all its
segmentations, and the encoding is the shortest path through that lattice in the tropical semiring.

For a unigram model, an arc's weight is its piece's negated score. Those weights would not reproduce a BPE model.
However, a segmentation is the BPE encoding if and only if BPE leaves every pair of adjacent pieces unchanged (Berglund
and van der Merwe, "Formalizing BPE tokenization", 2023). For BPE, an arc therefore has zero weight after a compatible
piece and infinite weight after any other, and the only finite path is the encoding.
"""

from collections.abc import Callable
from functools import cache
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tilltrail.llm.arrays import (
    run_start_mask,
    dense_ranks,
    iter_lockstep,
    lengths_to_offsets,
    concat_ranges,
    sequence_sums,
)
from tilltrail.llm.batches import get_byte_buffers, split_at_offsets, to_list_array

SPACE_MARK = "▁"

_PieceType = ModelProto.SentencePiece.Type
_NUM_CODE_POINTS = 0x110000
_NONE = -1
# SentencePiece scores an out-of-vocabulary character this far below the lowest-scoring piece.
_FALLBACK_PENALTY = 10.0
# Longer lattice segments, such as a run of one character, are too rare to benefit from vectorization.
_MAX_LOCKSTEP_ITERATIONS = 100


class _VectorizedLookup:
    """An integer-to-integer mapping that looks up an array of keys at once."""

    def __init__(self, mapping: dict[int, int]):
        self._keys, self._values = np.array(
            sorted({np.iinfo(np.int64).max: _NONE, **mapping}.items())
        ).T.copy()

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self._keys, keys)
        return np.where(self._keys[indices] == keys, self._values[indices], _NONE)


class _Lattice(NamedTuple):
    """Arcs spanning the characters ``first`` to ``last``, sorted by ``last``. Fallback arcs have no piece."""

    first: np.ndarray
    last: np.ndarray
    piece: np.ndarray


class _MergeConstraint:
    """Checks which pieces can be adjacent in a BPE encoding, using each piece's merge sequence in isolation."""

    def __init__(self, ids: dict[str, int], scores: np.ndarray):
        self._size = len(scores)
        self._scores = np.append(scores, -np.inf)
        splits = (
            (piece[:i], piece[i:], id_)
            for piece, id_ in ids.items()
            for i in range(1, len(piece))
        )
        self._joined = _VectorizedLookup(
            {
                ids[a] * self._size + ids[b]: id_
                for a, b, id_ in splits
                if a in ids and b in ids
            }
        )
        # Indexed by piece and merge step: the score of the next merge, and the leftmost and rightmost parts.
        self._next = np.full((self._size, max(map(len, ids))), -np.inf, np.float32)
        self._left, self._right = np.zeros((2, *self._next.shape), np.int32)
        self.reachable: dict[str, int] = {}
        score_by_piece = {piece: float(scores[id_]) for piece, id_ in ids.items()}
        for piece, id_ in ids.items():
            parts = list(piece)
            for step in range(len(piece)):
                self._left[id_, step], self._right[id_, step] = (
                    ids[parts[0]],
                    ids[parts[-1]],
                )
                merge_scores = [
                    score_by_piece.get(a + b, -np.inf) for a, b in pairwise(parts)
                ]
                if max(merge_scores, default=-np.inf) == -np.inf:
                    break
                best_idx = merge_scores.index(max(merge_scores))
                self._next[id_, step] = merge_scores[best_idx]
                parts[best_idx : best_idx + 2] = [parts[best_idx] + parts[best_idx + 1]]
            if len(parts) == 1:
                self.reachable[piece] = id_

    def allows(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges, by highest score and then leftmost, and check that none crosses the boundary."""
        pair_idx, unique_idx = dense_ranks(left.astype(np.int64) * self._size + right)
        left, right = left[unique_idx], right[unique_idx]
        allowed = np.ones(len(unique_idx), bool)
        active_pairs = np.arange(len(unique_idx))
        left_step, right_step = np.zeros((2, len(unique_idx)), np.int64)
        while len(active_pairs):
            left_idx = (left[active_pairs], left_step)
            right_idx = (right[active_pairs], right_step)
            left_score = self._next[left_idx]
            right_score = self._next[right_idx]
            boundary_key = (
                self._right[left_idx].astype(np.int64) * self._size
                + self._left[right_idx]
            )
            boundary_score = self._scores[self._joined[boundary_key]]
            crosses_boundary = (boundary_score > left_score) & (
                boundary_score >= right_score
            )
            allowed[active_pairs[crosses_boundary]] = False
            is_active = ~crosses_boundary & (
                np.maximum(left_score, right_score) > -np.inf
            )
            active_pairs = active_pairs[is_active]
            advance_left = (left_score >= right_score)[is_active]
            left_step = left_step[is_active] + advance_left
            right_step = right_step[is_active] + ~advance_left
        return allowed[pair_idx]


class PieceTransducer:
    """A compiled unigram or BPE model with byte fallback, whose normalizer only escapes spaces."""

    def __init__(self, model: ModelProto):
        _check_supported(model)
        scores = np.array([piece.score for piece in model.pieces], np.float32)
        ids = {
            piece.piece: id_
            for id_, piece in enumerate(model.pieces)
            if piece.type == _PieceType.NORMAL
        }
        self._prefix = " " if model.normalizer_spec.add_dummy_prefix else ""
        self._constraint = None
        self._weights = np.append(
            -scores, _FALLBACK_PENALTY - scores[list(ids.values())].min()
        )
        if model.trainer_spec.model_type == TrainerSpec.BPE:
            self._constraint = _MergeConstraint(ids, scores)
            ids = self._constraint.reachable
            self._weights = np.zeros_like(self._weights)

        arcs: dict[int, int] = {}
        piece_by_state: dict[int, int] = {}
        for piece, id_ in ids.items():
            state = 0
            for character in piece:
                state = arcs.setdefault(
                    state * _NUM_CODE_POINTS + ord(character), len(arcs) + 1
                )
            piece_by_state[state] = id_
        self._piece_at = np.array(
            [piece_by_state.get(state, _NONE) for state in range(len(arcs) + 1)]
        )
        # The normalizer replaces spaces with SPACE_MARK, so every arc on SPACE_MARK gets a parallel arc on a space.
        space_delta = ord(" ") - ord(SPACE_MARK)
        space_arcs = {
            key + space_delta: state
            for key, state in arcs.items()
            if key % _NUM_CODE_POINTS == ord(SPACE_MARK)
        }
        self._arcs = _VectorizedLookup(arcs | space_arcs)

        all_ids = {piece.piece: id_ for id_, piece in enumerate(model.pieces)}
        self._byte_ids = np.array([all_ids[f"<0x{value:02X}>"] for value in range(256)])
        self._surfaces = pa.array(
            [_surface_form(piece, model) for piece in model.pieces], pa.large_binary()
        )
        self._begins_with_mark = np.array(
            [piece.piece.startswith(SPACE_MARK) for piece in model.pieces]
        )

    @classmethod
    def load(cls, path: str) -> "PieceTransducer":
        """Load and compile a model file."""
        return cls(ModelProto.FromString(Path(path).read_bytes()))

    def words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Add the dummy prefix and split texts before each run of spaces. No piece spans these boundaries."""
        prefixed = pc.binary_replace_slice(texts, 0, 0, self._prefix)
        data, offsets = get_byte_buffers(
            pc.if_else(pc.equal(pc.binary_length(texts), 0), texts, prefixed)
        )
        prev_byte = np.roll(data, 1)
        is_word_start = np.append(
            (data == ord(" "))
            & (prev_byte != ord(" "))
            & (prev_byte != SPACE_MARK.encode()[-1]),
            True,
        )
        is_word_start[offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        return split_at_offsets(data, word_offsets), np.diff(
            np.searchsorted(word_offsets, offsets)
        )

    def encode_words(self, words: pa.Array) -> pa.Array:
        """Encode each non-empty word as a list of piece ids."""
        data, offsets = get_byte_buffers(words)
        code_points = np.frombuffer(
            data.tobytes().decode().encode("utf-32-le"), "<u4"
        ).astype(np.int64)
        byte_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        bounds = np.searchsorted(byte_offsets, offsets)
        first, _, piece = self._shortest_paths(self._compose(code_points, bounds))

        id_counts = np.where(
            piece == _NONE, byte_offsets[first + 1] - byte_offsets[first], 1
        )
        ids = np.repeat(piece, id_counts)
        ids[ids == _NONE] = self._byte_ids[
            data[
                concat_ranges(
                    byte_offsets[first[piece == _NONE]], id_counts[piece == _NONE]
                )
            ]
        ]
        return to_list_array(
            ids.astype(np.int32),
            sequence_sums(id_counts, np.diff(np.searchsorted(first, bounds))),
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode lists of piece ids into texts. Invalid UTF-8 bytes are replaced with U+FFFD."""
        counts = ids.value_lengths().fill_null(0).to_numpy()
        flat_ids = ids.flatten().fill_null(_NONE).to_numpy()
        in_vocab = (flat_ids >= 0) & (flat_ids < len(self._surfaces))
        flat_ids = flat_ids[in_vocab]
        counts = sequence_sums(in_vocab, counts)
        data, piece_offsets = get_byte_buffers(self._surfaces.take(flat_ids))
        offsets = piece_offsets[lengths_to_offsets(counts)]
        first_nonempty = np.searchsorted(piece_offsets, offsets[:-1], "right") - 1
        starts = (
            offsets[:-1]
            + len(self._prefix)
            * np.append(self._begins_with_mark[flat_ids], False)[first_nonempty]
        )
        texts = (
            data[start:end].tobytes().decode(errors="replace")
            for start, end in zip(starts, offsets[1:])
        )
        return pa.array(texts, pa.string(), size=len(ids))

    def _compose(self, code_points: np.ndarray, bounds: np.ndarray) -> _Lattice:
        """Build the lattice by traversing the trie from every character at once, stopping at word boundaries."""
        word_end = np.repeat(bounds[1:], np.diff(bounds))
        first = last = np.arange(len(code_points))
        states, arc_batches = np.zeros_like(first), []
        while len(first):
            states = self._arcs[states * _NUM_CODE_POINTS + code_points[last]]
            piece = np.where(states == _NONE, _NONE, self._piece_at[states])
            emit_idx = np.flatnonzero((piece != _NONE) | (first == last))
            arc_batches.append(
                [column[emit_idx].astype(np.int32) for column in (first, last, piece)]
            )
            active_idx = np.flatnonzero((states != _NONE) & (last + 1 < word_end[last]))
            first, last, states = (
                first[active_idx],
                last[active_idx] + 1,
                states[active_idx],
            )
        arcs = _Lattice(*map(np.concatenate, zip(*reversed(arc_batches))))
        order = np.argsort(arcs.last, kind="stable")
        return _Lattice(*(column[order] for column in arcs))

    def _shortest_paths(self, lattice: _Lattice) -> _Lattice:
        """Run a Viterbi search: relax the arcs character by character, then backtrack along the best ones.

        The lattice splits into independent segments at positions that no arc spans, and these are searched in lockstep.
        One path per character is enough even under the BPE constraint, since a prefix has only one encoding.
        """
        in_degree = np.bincount(lattice.last)
        bounds = np.flatnonzero(
            lengths_to_offsets(np.bincount(lattice.first) - in_degree) == 0
        )
        arc_offsets = lengths_to_offsets(in_degree)
        # The extra last element is a sentinel for the empty path at the start of a word.
        distance = np.zeros(bounds[-1] + 1)
        best_arc = np.full(bounds[-1] + 1, _NONE)
        prev_position = np.arange(bounds[-1]) - 1
        prev_position[bounds[:-1]] = _NONE
        piece_by_arc = np.append(lattice.piece, _NONE)
        starts, lengths = bounds[:-1], np.diff(bounds)
        is_short = lengths <= _MAX_LOCKSTEP_ITERATIONS
        for positions in iter_lockstep(starts[is_short], lengths[is_short]):
            counts = in_degree[positions]
            arcs = concat_ranges(arc_offsets[positions], counts)
            source = prev_position[lattice.first[arcs]]
            path_cost = distance[source] + self._arc_weights(
                piece_by_arc[best_arc[source]], lattice.piece[arcs]
            )
            distance[positions] = np.minimum.reduceat(
                path_cost, lengths_to_offsets(counts)[:-1]
            )
            min_cost_arcs = arcs[path_cost == np.repeat(distance[positions], counts)]
            best_arc[positions] = min_cost_arcs[
                run_start_mask(lattice.last[min_cost_arcs])
            ]

        on_path = np.zeros(len(lattice.piece), bool)
        arcs = best_arc[bounds[1:][is_short] - 1]
        while len(arcs):
            on_path[arcs] = True
            arcs = best_arc[prev_position[lattice.first[arcs]]]
            arcs = arcs[arcs != _NONE]
        get_arc_weight = cache(
            lambda *pair: self._arc_weights(*np.array(pair)[:, None]).item()
        )
        for start, length in zip(starts[~is_short], lengths[~is_short]):
            arc_slice = slice(arc_offsets[start], arc_offsets[start + length])
            segment = _Lattice(
                lattice.first[arc_slice] - start,
                lattice.last[arc_slice] - start,
                lattice.piece[arc_slice],
            )
            on_path[arc_slice][_shortest_path(segment, get_arc_weight)] = True
        return _Lattice(*(column[on_path] for column in lattice))

    def _arc_weights(self, prev_piece: np.ndarray, piece: np.ndarray) -> np.ndarray:
        weights = self._weights[piece]
        if self._constraint:
            pair_idx = np.flatnonzero((prev_piece != _NONE) & (piece != _NONE))
            weights[
                pair_idx[
                    ~self._constraint.allows(prev_piece[pair_idx], piece[pair_idx])
                ]
            ] = np.inf
        return weights


def _shortest_path(
    segment: _Lattice, get_arc_weight: Callable[[int, int], float]
) -> list[int]:
    """Run a non-vectorized Viterbi search over a single lattice segment."""
    best = [(0.0, _NONE, _NONE)] + [(np.inf, _NONE, _NONE)] * (
        segment.last[-1] + 1
    )  # (distance, arc, piece)
    for arc, (first, last, piece) in enumerate(zip(*map(memoryview, segment))):
        distance, _, prev_piece = best[first]
        distance += get_arc_weight(prev_piece, piece)
        if distance < best[last + 1][0]:
            best[last + 1] = distance, arc, piece
    path = [best[-1][1]]
    while first := segment.first[path[-1]]:
        path.append(best[first][1])
    return path


def _surface_form(piece: ModelProto.SentencePiece, model: ModelProto) -> bytes:
    if piece.type == _PieceType.BYTE:
        return bytes([int(piece.piece[1:-1], 16)])
    special_forms = {
        _PieceType.CONTROL: "",
        _PieceType.UNKNOWN: model.trainer_spec.unk_surface,
    }
    return special_forms.get(piece.type, piece.piece.replace(SPACE_MARK, " ")).encode()


def _check_supported(model: ModelProto) -> None:
    trainer = model.trainer_spec
    normalizer = model.normalizer_spec
    normal_pieces = {
        piece.piece for piece in model.pieces if piece.type == _PieceType.NORMAL
    }
    unsupported = {
        "a type other than unigram or BPE": trainer.model_type
        not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE),
        "no byte fallback": not trainer.byte_fallback,
        "a normaliser that rewrites characters": normalizer.precompiled_charsmap,
        "a normaliser that drops blanks or leaves them unmarked": (
            normalizer.remove_extra_whitespaces or not normalizer.escape_whitespaces
        ),
        "user-defined or unused pieces": {piece.type for piece in model.pieces}
        & {_PieceType.USER_DEFINED, _PieceType.UNUSED},
        "pieces that span words": any(
            SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in normal_pieces
        ),
        "pieces with characters that are no piece": not normal_pieces.issuperset(
            "".join(normal_pieces)
        ),
    }
    for feature, present in unsupported.items():
        if present:
            raise ValueError(f"Cannot compile a SentencePiece model with {feature}")
