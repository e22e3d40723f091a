"""A static range asymmetric numeral system (rANS) codec with interleaved lanes.

Token ``i`` of a block belongs to lane ``i % lanes``. Each lane has a 64-bit state, and all share
one stream of 32-bit words, so each step encodes one token per lane in a few array operations.
A checkpoint stores the lane states and stream position at the start of a segment, along with
the segment's checksum. Each segment can therefore be decoded and verified independently.
"""

import zlib
from functools import cached_property
from typing import NamedTuple, TypedDict

import numpy as np

from tillstream.llm.tokens import TOKEN_ID_DTYPE

SCALE_BITS = 20
MAX_LANES = 1024
SEGMENT_STEPS = 512

_WORD_BITS = 32
_STATE_LOWER_BOUND = 1 << 31


class CorruptBlockError(ValueError):
    """Raised when a block is truncated or fails checksum verification."""


class Checkpoint(TypedDict):
    position: int
    states: bytes
    n_tokens: int
    crc32: int


class Block(NamedTuple):
    checkpoints: list[Checkpoint]
    words: bytes


class FrequencyTable:
    """Token frequencies scaled to ``2 ** SCALE_BITS`` slots, shared by all blocks in a store."""

    def __init__(self, frequencies: np.ndarray):
        self.frequencies = frequencies.astype(np.int64)
        self.starts = np.cumsum(self.frequencies) - self.frequencies

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "FrequencyTable":
        """Allocate slots in proportion to ``counts``, with at least one per observed token."""
        is_present = counts > 0
        spare_slots = (1 << SCALE_BITS) - int(is_present.sum())
        if spare_slots < 0:
            raise ValueError(f"at most {1 << SCALE_BITS} distinct tokens can be coded")
        frequencies = is_present + (counts / max(counts.sum(), 1) * spare_slots).astype(
            np.int64
        )
        frequencies[counts.argmax()] += (1 << SCALE_BITS) - frequencies.sum()
        return cls(frequencies)

    @cached_property
    def token_of_slot(self) -> np.ndarray:
        size = len(self.frequencies)
        return np.repeat(
            np.arange(size, dtype=np.min_scalar_type(size)), self.frequencies
        )


def encode_block(ids: np.ndarray, table: FrequencyTable) -> Block:
    """Encode ``ids`` in reverse so that they decode in their original order."""
    lanes = min(MAX_LANES, len(ids) // SEGMENT_STEPS + 1)
    segment_size = lanes * SEGMENT_STEPS
    states = np.full(lanes, _STATE_LOWER_BOUND, "<i8")
    emitted, n_words, snapshots = [], 0, []
    for start in reversed(range(0, len(ids), lanes)):
        tokens = ids[start : start + lanes].astype(np.intp)
        state = states[: len(tokens)]
        frequency = table.frequencies[tokens]
        renorm_lanes = np.flatnonzero(state >> (63 - SCALE_BITS) >= frequency)
        emitted.append(state[renorm_lanes].astype("<u4").tobytes())
        n_words += len(renorm_lanes)
        state[renorm_lanes] >>= _WORD_BITS
        quotient, remainder = np.divmod(state, frequency)
        state[:] = (quotient << SCALE_BITS) + remainder + table.starts[tokens]
        if start % segment_size == 0:
            snapshots.append(
                (n_words, states.tobytes(), ids[start : start + segment_size])
            )
    checkpoints = [
        Checkpoint(
            position=n_words - n_remaining,
            states=state_bytes,
            n_tokens=len(segment),
            crc32=checksum(segment),
        )
        for n_remaining, state_bytes, segment in reversed(snapshots)
    ]
    return Block(checkpoints, b"".join(reversed(emitted)))


def decode_segment(
    checkpoint: Checkpoint, words: bytes, table: FrequencyTable
) -> np.ndarray:
    """Decode the token ids of the segment starting at ``checkpoint`` and verify their checksum."""
    stream = np.frombuffer(words, "<u4", len(words) // 4)
    position = checkpoint["position"]
    states = np.frombuffer(checkpoint["states"], "<i8").copy()
    ids = np.empty(checkpoint["n_tokens"], TOKEN_ID_DTYPE)
    for start in range(0, len(ids), len(states)):
        state = states[: len(ids) - start]
        slot = state & ((1 << SCALE_BITS) - 1)
        tokens = table.token_of_slot[slot].astype(np.intp)
        ids[start : start + len(state)] = tokens
        state[:] = (
            table.frequencies[tokens] * (state >> SCALE_BITS)
            + slot
            - table.starts[tokens]
        )
        renorm_lanes = np.flatnonzero(state < _STATE_LOWER_BOUND)
        if position + len(renorm_lanes) > len(stream):
            raise CorruptBlockError("the block ends too early")
        state[renorm_lanes] = (
            state[renorm_lanes] << _WORD_BITS
            | stream[position : position + len(renorm_lanes)]
        )
        position += len(renorm_lanes)
    if checksum(ids) != checkpoint["crc32"]:
        raise CorruptBlockError("a segment doesn't match its checksum")
    return ids


def decode_block(block: Block, table: FrequencyTable) -> np.ndarray:
    return np.concatenate(
        [
            decode_segment(checkpoint, block.words, table)
            for checkpoint in block.checkpoints
        ]
    )


def checksum(ids: np.ndarray) -> int:
    return zlib.crc32(np.ascontiguousarray(ids, TOKEN_ID_DTYPE))
