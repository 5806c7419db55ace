"""SentencePiece tokenisation as a best-path (Viterbi) problem over the max-plus semiring.

A path segments a normalised text into pieces. For a unigram model, its weight is the sum of the piece scores. A BPE
model has no such scores, but its encoding is the unique path in which every adjacent pair of pieces is unchanged when
re-encoded in isolation (Berglund and van der Merwe, 2023). Those transitions have weight 0 and all others negative
infinity, so one search handles both model types. The SentencePiece library provides the normaliser and vocabulary,
and determines which pieces may be adjacent.
"""

from collections.abc import Callable
from functools import cache, partial
from math import inf

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from lauter.llm.batches import Words, as_list, memoized

SPACE = "▁"

_LOG_ZERO = -inf

# A unigram model scores an unknown character as its lowest piece score minus this penalty.
UNKNOWN_PENALTY = 10.0

# Maximum cached entries per piece (weights by previous piece) and per state (transitions by character).
_CACHE_SIZE = 512

# The serialised message "normalizer_spec { add_dummy_prefix: false remove_extra_whitespaces: false }". Appending it to
# a model proto overrides those two fields.
_PRESERVE_WHITESPACE_PROTO = b"\x1a\x04\x18\x00\x20\x00"

# The start and end offsets of a piece in a text. The span is empty where no piece is possible.
Span = tuple[int, int]


def normal_piece_ids(model: SentencePieceProcessor) -> dict[str, int]:
    """Map each piece to its id, excluding control, unknown, byte and unused pieces."""
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    piece_ids = [
        i
        for i in range(model.get_piece_size())
        if not any(check(i) for check in special_checks)
    ]
    return dict(zip(model.id_to_piece(piece_ids), piece_ids))


class _LazyTable(dict):
    """A dict that computes missing values on lookup and caches up to ``_CACHE_SIZE`` of them."""

    __slots__ = ["function"]

    def __init__(self, function: Callable[[str], object]):
        self.function = function

    def __missing__(self, key: str) -> object:
        value = self.function(key)
        if len(self) < _CACHE_SIZE:
            self[key] = value
        return value


# A lattice edge: the piece, its negated length, and its weights keyed by the previous piece.
Step = tuple[str, int, _LazyTable]


class Lattice:
    """The lattice of segmentations that a model allows for any normalised text.

    Pieces are matched by a lazily built automaton. Its state is the longest suffix of the input so far that could be
    the prefix of a piece. Each character yields the next state's transitions and the steps that end at that character.
    """

    def __init__(self, model_proto: bytes):
        self.model = SentencePieceProcessor(
            model_proto=model_proto + _PRESERVE_WHITESPACE_PROTO
        )
        self.ids = normal_piece_ids(self.model)
        scores = {
            piece: self.model.get_score(piece_id)
            for piece, piece_id in self.ids.items()
        }
        self.is_bpe = all(
            score.is_integer() for score in scores.values()
        )  # BPE scores are merge ranks.
        self.unknown_score = (
            0.0 if self.is_bpe else min(scores.values()) - UNKNOWN_PENALTY
        )
        self.scores = {"": 0.0} | (
            dict.fromkeys(scores, 0.0) if self.is_bpe else scores
        )
        self.byte_ids = self.model.piece_to_id(
            [f"<0x{value:02X}>" for value in range(256)]
        )
        self.has_byte_fallback = self.model.is_byte(self.byte_ids[0])
        self.longest = max(map(len, self.ids))
        self.prefixes = {
            piece[:length] for piece in self.ids for length in range(2, len(piece) + 1)
        }
        self._state, self._step = cache(self._state), cache(self._step)
        self.first_moves, _ = self._state("")
        self.inside_a_piece = np.zeros((256, 256), bool)
        self.inside_a_piece[
            *zip(
                *{
                    pair
                    for data in map(str.encode, self.ids)
                    for pair in zip(data, data[1:])
                }
            )
        ] = True
        self.encode_words = memoized(
            lambda words: pa.array(
                map(self.best_ids, as_list(words)), pa.list_(pa.int32())
            )
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's best-path piece ids, encoding each distinct substring between split points only once."""
        words = Words.cut(texts, lambda data, _: self._cuts(data))
        return words.concatenate(self.encode_words(words.distinct))

    def best_ids(self, text: str) -> list[int]:
        """Return the best-path piece ids for one text, using a forward pass followed by a backtrace."""
        _, last_pieces = self._forward(text, "")
        vocab, ids, end = self.ids, [], len(text)
        while end:
            piece = last_pieces[end]
            end -= len(piece)
            if piece in vocab:
                ids.append(vocab[piece])
            else:
                ids += reversed(self._ids_of(piece))
        return ids[::-1]

    def states(self, text: str, boundary: int) -> list[Span]:
        """Return the possible path states at ``boundary``: the spans of pieces covering the preceding character."""
        offset = max(0, boundary - self.longest)
        transitions = self.first_moves
        spans = []
        for end, character in enumerate(
            text[offset : boundary + self.longest], offset + 1
        ):
            transitions, steps = transitions[character]
            spans += [
                (end + neg_length, end)
                for _, neg_length, _ in steps
                if end + neg_length < boundary <= end
            ]
        return spans or [(0, 0)]

    def transfer(self, text: str, start: int, stop: int) -> np.ndarray:
        """Return the best-path weights from each state at ``start`` to each at ``stop``, up to an additive constant.

        All paths pass through every split point, so the text between the first and last only contributes that constant.
        """
        entries = self.states(text, start)
        exits = self.states(text, stop)
        data = np.frombuffer(text.encode(), np.uint8)
        split_points = start + np.flatnonzero(
            self._cuts(data)[_is_char_start(data)][start:stop]
        )
        if not len(split_points):
            return self._matrix(text, entries, exits)
        first_split = [(split_points[0], split_points[0])]
        last_split = [(split_points[-1], split_points[-1])]
        return self._matrix(text, entries, first_split) + self._matrix(
            text, last_split, exits
        )

    def _matrix(self, text: str, entries: list[Span], exits: list[Span]) -> np.ndarray:
        weights = np.full((len(entries), len(exits)), _LOG_ZERO)
        for i, (entry_start, offset) in enumerate(entries):
            best_weights, last_pieces = self._forward(
                text[offset : max(exits)[0]], text[entry_start:offset]
            )
            for j, (start, end) in enumerate(exits):
                weights[i, j] = best_weights[start - offset] + self._weight(
                    text[start:end], last_pieces[start - offset]
                )
        return weights

    def _forward(self, text: str, prev_piece: str) -> tuple[list[float], list[str]]:
        """Return the weight and last piece of the best path to each position, continuing from ``prev_piece``."""
        best_weights = [0.0]
        last_pieces = [prev_piece]
        transitions = self.first_moves
        for character in text:
            transitions, steps = transitions[character]
            max_weight, best_piece = _LOG_ZERO, ""
            for piece, neg_length, weight_by_prev in steps:
                weight = (
                    best_weights[neg_length] + weight_by_prev[last_pieces[neg_length]]
                )
                if weight > max_weight:
                    max_weight, best_piece = weight, piece
                    if weight == 0.0:  # 0 is the maximum possible path weight.
                        break
            best_weights.append(max_weight)
            last_pieces.append(best_piece)
        return best_weights, last_pieces

    def _state(self, state: str) -> tuple[_LazyTable, list[Step]]:
        """Return a state's transitions and steps: its in-vocabulary suffixes and last character, even if unknown."""
        suffixes = [state[start:] for start in range(len(state))]
        steps = [
            self._step(suffix)
            for suffix in suffixes
            if suffix in self.ids or len(suffix) == 1
        ]
        return _LazyTable(partial(self._move, state)), steps

    def _move(self, state: str, character: str) -> tuple[_LazyTable, list[Step]]:
        while state and state + character not in self.prefixes:
            state = state[1:]
        return self._state(state + character)

    def _step(self, piece: str) -> Step:
        return piece, -len(piece), _LazyTable(partial(self._weight, piece))

    def _weight(self, piece: str, prev_piece: str) -> float:
        may_merge = self.is_bpe and (prev_piece in self.ids or piece in self.ids)
        if may_merge and self.model.encode(prev_piece + piece) != self._ids_of(
            prev_piece
        ) + self._ids_of(piece):
            return _LOG_ZERO
        return self.scores.get(piece, self.unknown_score)

    def _ids_of(self, piece: str) -> list[int]:
        if piece in self.ids:
            return [self.ids[piece]]
        if self.has_byte_fallback:
            return [self.byte_ids[value] for value in piece.encode()]
        return [self.model.unk_id()] * len(piece)

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of split points: the first byte of each character that no piece joins to the previous one."""
        return _is_char_start(data) & ~self.inside_a_piece[np.roll(data, 1), data]


def _is_char_start(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 != 0x80
