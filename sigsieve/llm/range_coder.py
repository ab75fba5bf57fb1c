"""Block format for token archives: ids are range-coded with an adaptive mixture of order-0 to order-2 context models.

A block is split into equal-length lanes, each with its own range coder. All lanes advance in lockstep and update one
shared model, so each step takes only a few vectorised operations. The model is reset for every block and uses only
integer arithmetic, so each block can be decoded independently on any machine.

Layout (little-endian): the CRC-32 of the rest of the block; the magic bytes `CMR1`; the id count, the alphabet size and
the CRC-32 of the ids as 32-bit integers; each lane's code word count (16 bits); the 32-bit code words, lane by lane.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np

from sigsieve.llm.arrays import lengths_to_offsets

MAX_ALPHABET_SIZE = 1 << 19

_MAGIC = b"CMR1"
_HEADER = struct.Struct("<4sIII")
_IDS_PER_LANE = 512
_STEPS_PER_COPY = 32
_COUNT_BITS, _WEIGHT_BITS = 20, 8
_TOTAL_BITS = _COUNT_BITS + _WEIGHT_BITS
_ORDER2_BITS = 18
_CONFIDENCE_BITS = 4
_MAX_CONFIDENCE = (1 << _CONFIDENCE_BITS) - 1
# Pseudocounts for orders 1, 2 and 0, which set the weights in mixer contexts not seen recently. One id counts as 256.
_PRIOR_CREDIT = np.array([[64], [64], [896]])
# The coder's range is 62 bits wide. It is renormalised, emitting a code word, whenever it drops below 30 bits.
_WORD_BITS, _LOW_BITS = 32, 30
_FULL = 1 << (_WORD_BITS + _LOW_BITS)
_NARROW = 1 << _LOW_BITS
_SPARE_BITS = _WORD_BITS - _LOW_BITS


class DamagedBlockError(ValueError):
    """A block doesn't match its checksums."""


class _ContextMixingModel:
    """Adaptive probability model for each lane's next id, with probabilities scaled by 2 ** `_TOTAL_BITS`.

    Order 0 uses the id frequencies seen so far. Orders 1 and 2 each predict a single id from the previous one or two,
    with a confidence counter that rises on a hit and falls on a miss until the prediction is replaced. The three
    orders are mixed with weights learned by online expectation maximisation, separately for each mixer context: the
    pair of confidences and whether the two predictions agree.
    """

    def __init__(self, alphabet_size: int, n_lanes: int):
        self._alphabet, self._step = alphabet_size, 0
        self._counts = np.zeros(alphabet_size, np.int64)
        self._uncounted = []
        self._set_order0(np.ones(alphabet_size, np.int64))
        self._table = np.zeros(alphabet_size + (1 << _ORDER2_BITS), np.int32)
        self._slots = np.zeros((2, n_lanes), np.intp)
        self._last = np.zeros(n_lanes, np.uint32)
        self._credit = np.zeros((3, 2 << 2 * _CONFIDENCE_BITS), np.int64)
        self._set_weights()
        self._predict()

    def _set_order0(self, counts: np.ndarray) -> None:
        self._shares = (
            1 + counts * ((1 << _COUNT_BITS) - self._alphabet) // counts.sum()
        )
        self._cumulative, self._id_at = (
            lengths_to_offsets(self._shares).astype(np.int32),
            None,
        )

    def _set_weights(self) -> None:
        weight_budget = (1 << _WEIGHT_BITS) - 3
        smoothed_counts = self._credit + _PRIOR_CREDIT
        self._weights = (
            1 + smoothed_counts[:2] * weight_budget // smoothed_counts.sum(0)
        ).astype(np.int32)

    def _predict(self) -> None:
        entries = self._table.take(self._slots)
        self._guesses, self._trust = (
            entries >> _CONFIDENCE_BITS,
            entries & _MAX_CONFIDENCE,
        )
        predictions_agree = self._guesses[0] == self._guesses[1]
        self._situation = (
            (self._trust[0] << _CONFIDENCE_BITS | self._trust[1]) << 1
            | predictions_agree
        ).astype(np.intp)
        weights = self._weights.take(self._situation, axis=1)
        self._order0_weight = (1 << _WEIGHT_BITS) - weights[0] - weights[1]
        self._bonus = weights << _COUNT_BITS

    def find(self, targets: np.ndarray) -> np.ndarray:
        """Return the ids whose cumulative probability intervals contain `targets`."""
        if self._id_at is None:
            self._id_at = np.repeat(
                np.arange(self._alphabet, dtype=np.min_scalar_type(self._alphabet)),
                self._shares,
            )
        offsets = targets - self._order0_weight * self._cumulative.take(self._guesses)
        order2_first_mask = _sign_mask(self._guesses[1] - self._guesses[0])
        offsets[0] -= self._bonus[1] & order2_first_mask
        offsets[1] -= self._bonus[0] & ~order2_first_mask
        bonus_below = np.minimum(offsets & ~_sign_mask(offsets), self._bonus)
        return self._id_at.take(
            (targets - bonus_below[0] - bonus_below[1]) // self._order0_weight
        ).astype(np.int32)

    def advance(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the interval start and width for each of `ids`, and update the model with them."""
        delta = self._guesses - ids
        hit_mask = _sign_mask(np.abs(delta) - 1)
        bonus_below = self._bonus & _sign_mask(delta)
        hit_bonus = self._bonus & hit_mask
        self._slots, previous_slots = np.empty_like(self._slots), self._slots
        self._slots[0] = ids
        order0_start = self._cumulative.take(self._slots[0])
        start = self._order0_weight * order0_start + bonus_below[0] + bonus_below[1]
        order0_width = self._order0_weight * (
            self._cumulative[1:].take(self._slots[0]) - order0_start
        )
        width = order0_width + hit_bonus[0] + hit_bonus[1]

        confidence = self._trust + (hit_mask & 4) - 1
        retained_entries = self._guesses << _CONFIDENCE_BITS | np.minimum(
            confidence, _MAX_CONFIDENCE
        )
        self._table.put(
            previous_slots,
            retained_entries
            ^ (retained_entries ^ ids << _CONFIDENCE_BITS) & _sign_mask(confidence),
        )
        context_hash = (
            self._last * np.uint32(0x85EBCA6B) + ids.view(np.uint32)
        ) * np.uint32(0x9E3779B1)
        self._slots[1], self._last = (
            context_hash >> 32 - _ORDER2_BITS
        ) + self._alphabet, ids.view(np.uint32)

        # Update weights and frequencies often at first, then less often as they converge.
        self._step += 1
        self._uncounted.append(ids)
        if self._step < 16 or self._step % 16 == 0:
            self._credit -= self._credit >> 2
            for expected_counts, component_width in zip(
                self._credit, (*hit_bonus, order0_width), strict=True
            ):
                responsibility = (component_width.astype(np.int64) << 8) // width
                expected_counts += np.bincount(
                    self._situation, responsibility, len(expected_counts)
                ).astype(np.int64)
            self._set_weights()
        if self._step.bit_count() == 1 or self._step % 128 == 0:
            self._counts += np.bincount(
                np.concatenate(self._uncounted), minlength=self._alphabet
            )
            self._uncounted = []
            self._set_order0(self._counts)
        self._predict()
        return start, width


def _sign_mask(values: np.ndarray) -> np.ndarray:
    """Return all ones where a 32-bit value is negative, else zero. Masking is several times faster than `np.where`."""
    return values >> 31


def _lane_shape(n_ids: int) -> tuple[int, int]:
    n_lanes = max(1, -(-n_ids // _IDS_PER_LANE))
    return n_lanes, -(-n_ids // n_lanes)


def _iter_lane_columns(ids: np.ndarray) -> Iterator[np.ndarray]:
    """Yield one array per step, holding the next id of every lane. The last lane is zero-padded."""
    n_lanes, n_steps = _lane_shape(len(ids))
    full_lanes, last_lane = np.split(ids, [(n_lanes - 1) * n_steps])
    full_lanes = full_lanes.reshape(n_lanes - 1, n_steps)
    last_lane = np.pad(last_lane, (0, n_steps - len(last_lane)))
    for start in range(0, n_steps, _STEPS_PER_COPY):
        chunk = slice(start, start + _STEPS_PER_COPY)
        yield from np.ascontiguousarray(
            np.vstack([full_lanes[:, chunk], last_lane[chunk]]).T, np.int32
        )


def ids_checksum(ids: np.ndarray) -> int:
    """Return the CRC-32 of `ids` serialised as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(ids, "<u4"))


def encode_block(ids: np.ndarray) -> bytes:
    """Encode any number of ids, each from 0 to `MAX_ALPHABET_SIZE` - 1, as a single block."""
    alphabet_size = int(ids.max(initial=0)) + 1
    if alphabet_size > MAX_ALPHABET_SIZE or ids.min(initial=0) < 0:
        raise ValueError(f"ids must lie between 0 and {MAX_ALPHABET_SIZE - 1}")
    n_lanes, _ = _lane_shape(len(ids))
    model = _ContextMixingModel(alphabet_size, n_lanes)
    low = np.zeros(n_lanes, np.int64)
    range_size = np.full(n_lanes, _FULL)
    n_words = np.zeros(n_lanes, np.uint16)
    emitted = []
    for column in _iter_lane_columns(ids):
        start, width = model.advance(column)
        range_size >>= _TOTAL_BITS
        low += range_size * start
        range_size *= width
        renorm_lanes = np.flatnonzero(range_size < _NARROW)
        bits = low[renorm_lanes]
        word_index = n_words[renorm_lanes]
        emitted.append((renorm_lanes.astype(np.int32), word_index, bits >> _LOW_BITS))
        low[renorm_lanes], n_words[renorm_lanes] = (
            bits & _NARROW - 1
        ) << _WORD_BITS, word_index + 1
        range_size[renorm_lanes] <<= _WORD_BITS
    emitted.append((np.arange(n_lanes), n_words, low >> _LOW_BITS))
    emitted.append(
        (np.arange(n_lanes), n_words + 1, (low & _NARROW - 1) << _SPARE_BITS)
    )

    offsets = lengths_to_offsets(n_words + 2)
    words = np.empty(offsets[-1], np.int64)
    for lane, word_index, word in emitted:
        words[offsets[lane] + word_index] = word
    # Propagate carries into the preceding word. A carry never crosses a lane boundary.
    while (carries := words >> _WORD_BITS).any():
        words &= (1 << _WORD_BITS) - 1
        words[:-1] += carries[1:]

    header = _HEADER.pack(_MAGIC, len(ids), alphabet_size, ids_checksum(ids))
    body = (
        header
        + np.diff(offsets).astype("<u2").tobytes()
        + words.astype("<u4").tobytes()
    )
    return zlib.crc32(body).to_bytes(4, "little") + body


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block into its ids. Raises `DamagedBlockError` if the bytes or the decoded ids fail their checksum."""
    body = memoryview(block)[4:]
    if body[:4] != _MAGIC or zlib.crc32(body) != int.from_bytes(block[:4], "little"):
        raise DamagedBlockError("a block's bytes don't match their checksum")
    _, n_ids, alphabet_size, checksum = _HEADER.unpack_from(body)
    n_lanes, n_steps = _lane_shape(n_ids)
    read_offsets = lengths_to_offsets(
        np.frombuffer(body, "<u2", n_lanes, _HEADER.size)
    )[:-1]
    words = np.frombuffer(body, "<u4", offset=_HEADER.size + 2 * n_lanes)
    code = (
        words[read_offsets].astype(np.int64) << _LOW_BITS
        | words[read_offsets + 1] >> _SPARE_BITS
    )
    refill_words = (words[1:-1] & (1 << _SPARE_BITS) - 1) << _LOW_BITS | words[
        2:
    ] >> _SPARE_BITS

    model = _ContextMixingModel(alphabet_size, n_lanes)
    range_size = np.full(n_lanes, _FULL)
    columns = np.empty((n_steps, n_lanes), np.int32)
    for column in columns:
        range_size >>= _TOTAL_BITS
        column[:] = model.find((code // range_size).astype(np.int32))
        start, width = model.advance(column)
        code -= range_size * start
        range_size *= width
        renorm_lanes = np.flatnonzero(range_size < _NARROW)
        code[renorm_lanes] = (
            code[renorm_lanes] << _WORD_BITS | refill_words[read_offsets[renorm_lanes]]
        )
        range_size[renorm_lanes] <<= _WORD_BITS
        read_offsets[renorm_lanes] += 1

    ids = columns.T.ravel()[:n_ids].view(np.uint32)
    if ids_checksum(ids) != checksum:
        raise DamagedBlockError("a block's ids don't match their checksum")
    return ids
