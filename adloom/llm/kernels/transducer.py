"""Byte-pair encoding (BPE) as a finite-state transducer.

A token sequence is a valid BPE encoding if and only if each adjacent token pair is the BPE encoding of its own
bytes (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). The transducer therefore tracks
hypotheses about token boundaries and prunes those with incompatible adjacent tokens. It is determinised lazily
by subset construction: each arc is built the first time the input needs it.
"""

from __future__ import annotations

import marshal
from array import array
from collections.abc import Mapping

import numpy as np
import pandas as pd
import pyarrow as pa

from adloom.llm.kernels.arrays import (
    get_binary_buffers,
    expand_ranges,
    list_array,
    lengths_to_offsets,
)

Tokens = tuple[int, ...]
# Active hypotheses, oldest first. Each holds its pending (not yet emitted) tokens and the prefix of its next token.
Hypotheses = tuple[tuple[Tokens, bytes], ...]

_START_STATE: Hypotheses = (((), b""),)
_END_SYMBOL = 256
_NUM_SYMBOLS = 257
# An arc is packed into one integer. From high to low bits: target state, output offset, output length.
_TARGET_SHIFT = 40
_OUTPUT_SHIFT = 12
_OUTPUT_MASK = (1 << 28) - 1
_LENGTH_MASK = (1 << 12) - 1
# Below this many active pieces, a vectorised step is slower than encoding each piece separately.
_MIN_LANES = 128


def compile_merges(ranks: Mapping[bytes, int]) -> dict[int, tuple[int, int]]:
    """Map each multi-byte token to the pair of earlier tokens that merge to form it."""
    if any(bytes([code]) not in ranks for code in range(256)):
        raise ValueError("a byte-level vocabulary needs a token for every byte")
    merges = {}
    for token, rank in ranks.items():
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            min_rank, i = min(
                (ranks.get(a + b, rank), i)
                for i, (a, b) in enumerate(zip(parts, parts[1:]))
            )
            if min_rank >= rank:
                raise ValueError(f"token {rank} is not a merge of two earlier tokens")
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        if len(parts) == 2:
            merges[rank] = ranks[parts[0]], ranks[parts[1]]
    return merges


def _serialize_state(hypotheses: Hypotheses) -> bytes:
    """Serialize a state to a third of its size as tuples. Marshal version 2 gives a canonical encoding."""
    return marshal.dumps(hypotheses, 2)


class Transducer:
    """A BPE encoder that reads bytes and emits each token as soon as all hypotheses agree on it.

    The required lookahead depends only on the vocabulary. The arc cache is cleared and rebuilt when it
    exceeds ``max_arcs`` entries, which bounds memory without affecting the output.
    """

    def __init__(
        self,
        ranks: Mapping[bytes, int],
        merges: Mapping[int, tuple[int, int]],
        max_arcs: int = 650_000,
    ):
        self._ranks = ranks
        self._merges = merges
        self._max_arcs = max_arcs
        self._merged = {pair: token for token, pair in merges.items()}
        self._unfinished = {
            token[:end] for token in ranks for end in range(1, len(token))
        }
        self._states: list[bytes] = []
        self._forget_all_but([])

    def encode(self, pieces: pa.BinaryArray) -> pa.ListArray:
        """Encode each piece as token IDs. Pieces advance in lockstep, so each step looks up an arc only once."""
        data, offsets = get_binary_buffers(pieces)
        symbols = np.insert(data.astype(np.int16), offsets[1:], _END_SYMBOL)
        lanes = np.arange(len(pieces))
        positions, states, piece_id_chunks, token_chunks = (
            offsets[:-1] + lanes,
            np.zeros_like(lanes),
            [lanes[:0]],
            [np.zeros(0, np.int32)],
        )
        while len(lanes) >= _MIN_LANES:
            if len(self._arcs) > self._max_arcs:
                states = np.array(self._forget_all_but(states.tolist()))
            current_symbols = symbols[positions]
            key_indices, keys = pd.factorize(states * _NUM_SYMBOLS + current_symbols)
            arcs = np.array(
                [self._arcs.get(key) or self._add_arc(key) for key in keys.tolist()]
            )[key_indices]
            emitting = np.flatnonzero(arcs & _LENGTH_MASK)
            starts = arcs[emitting] >> _OUTPUT_SHIFT & _OUTPUT_MASK
            lengths = arcs[emitting] & _LENGTH_MASK
            piece_id_chunks.append(np.repeat(lanes[emitting], lengths))
            token_chunks.append(
                np.frombuffer(self._outputs, np.int32)[expand_ranges(starts, lengths)]
            )
            is_active = current_symbols != _END_SYMBOL
            lanes, positions, states = (
                lanes[is_active],
                positions[is_active] + 1,
                arcs[is_active] >> _TARGET_SHIFT,
            )
        for lane, start, serialized_state in zip(
            lanes, positions, [self._states[state] for state in states]
        ):
            token_chunks.append(
                self._follow(
                    memoryview(symbols[start : offsets[lane + 1] + lane + 1]),
                    serialized_state,
                )
            )
            piece_id_chunks.append(np.full(len(token_chunks[-1]), lane))
        piece_ids = np.concatenate(piece_id_chunks)
        tokens_by_piece = np.concatenate(token_chunks)[
            np.argsort(piece_ids, kind="stable")
        ]
        return list_array(
            tokens_by_piece,
            lengths_to_offsets(np.bincount(piece_ids, minlength=len(pieces))),
        )

    def _follow(self, symbols: memoryview, serialized_state: bytes) -> np.ndarray:
        tokens = array("i")
        state = self._number(serialized_state)
        for symbol in symbols:
            if len(self._arcs) > self._max_arcs:
                (state,) = self._forget_all_but([state])
            arc = self._arcs.get(key := state * _NUM_SYMBOLS + symbol) or self._add_arc(
                key
            )
            state = arc >> _TARGET_SHIFT
            start = arc >> _OUTPUT_SHIFT & _OUTPUT_MASK
            tokens += self._outputs[start : start + (arc & _LENGTH_MASK)]
        return np.frombuffer(tokens, np.int32)

    def _forget_all_but(self, states: list[int]) -> list[int]:
        retained_states = [self._states[state] for state in states]
        self._states, self._numbers, self._arcs, self._outputs = [], {}, {}, array("i")
        self._number(_serialize_state(_START_STATE))
        return [self._number(serialized_state) for serialized_state in retained_states]

    def _number(self, serialized_state: bytes) -> int:
        state_id = self._numbers.setdefault(serialized_state, len(self._states))
        if state_id == len(self._states):
            self._states.append(serialized_state)
        return state_id

    def _add_arc(self, key: int) -> int:
        state, symbol = divmod(key, _NUM_SYMBOLS)
        hypotheses = marshal.loads(self._states[state])
        emitted, target = (
            (hypotheses[-1][0], _START_STATE)
            if symbol == _END_SYMBOL
            else self._advance(hypotheses, bytes([symbol]))
        )
        arc = (
            self._number(_serialize_state(target)) << _TARGET_SHIFT
            | len(self._outputs) << _OUTPUT_SHIFT
            | len(emitted)
        )
        self._outputs.extend(emitted)
        self._arcs[key] = arc
        return arc

    def _advance(
        self, hypotheses: Hypotheses, byte: bytes
    ) -> tuple[Tokens, Hypotheses]:
        """Extend each hypothesis by one byte and return the tokens to emit and the next state.

        Exactly one hypothesis can complete a token at this byte, and it starts a new hypothesis.
        """
        active, completed = [], None
        for pending, prefix in hypotheses:
            prefix += byte
            if prefix in self._unfinished:
                active.append((pending, prefix))
            if completed is None and (token := self._ranks.get(prefix)) is not None:
                if not pending or self._may_follow(pending[-1], token):
                    completed = (*pending, token)
        common_len = len(completed)
        for pending, _ in active:
            while pending[:common_len] != completed[:common_len]:
                common_len -= 1
        active.append((completed, b""))
        return completed[:common_len], tuple(
            [(pending[common_len:], prefix) for pending, prefix in active]
            if common_len
            else active
        )

    def _may_follow(self, left: int, right: int) -> bool:
        """Return whether two tokens can be adjacent, meaning no BPE merge would cross their boundary.

        Undo their merges in reverse order. At each step, the pair at the boundary must not merge before
        the merge just undone. Rank ties are resolved in favour of the leftmost merge.
        """
        if (left, right) in self._merged:
            return False
        merges = self._merges
        while left in merges or right in merges:
            if right not in merges or (left in merges and left > right):
                rank_limit, left = left, merges[left][1]
            else:
                rank_limit, right = right + 1, merges[right][0]
            if self._merged.get((left, right), rank_limit) < rank_limit:
                return False
        return True
