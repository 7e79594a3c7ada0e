"""An adaptive context-mixing range coder for one block of token ids.

The block is split into lanes of equal length, each with its own coder, so that one NumPy operation advances all lanes
by one id. The lanes share one model, which is reset for every block and updated after every step. All arithmetic
uses integers, so encoded blocks are portable across machines.

Block layout (little-endian): the header (`HEADER_FORMAT`); the sorted distinct ids as deflated 32-bit deltas; each
lane's digit count (16 bits); the digits (32 bits), concatenated by lane; and the CRC-32 of all preceding bytes.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

from barlake.functions.kernels import register_pickle_by_value
from barlake.llm.text import lengths_to_offsets

register_pickle_by_value(__name__)

MAGIC = b"CMR1"
# Magic bytes, id count, CRC-32 of the ids, and size in bytes of the compressed list of distinct ids.
HEADER_FORMAT = "<4sIII"
HEADER_BYTES = struct.calcsize(HEADER_FORMAT)

LANE_LENGTH = 512
MAX_DISTINCT_IDS = (1 << 20) - 1
WEIGHT_PRECISION_BITS = 7
ORDER_2_CONTEXTS = 1 << 18
DIGIT_BITS = 32
DIGIT_MASK = (1 << DIGIT_BITS) - 1
MIN_RANGE = 1 << 30


class CorruptBlockError(ValueError):
    """Raised when a block has an invalid format or a checksum mismatch."""


def checksum(ids: np.ndarray) -> int:
    """Return the CRC-32 of the ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(ids, "<u4"))


def encode_block(ids: np.ndarray) -> bytes:
    """Encode one or more ids as a self-contained block."""
    is_used = np.bincount(ids) > 0
    alphabet = np.flatnonzero(is_used)
    if not 0 < len(alphabet) <= MAX_DISTINCT_IDS:
        raise ValueError(f"a block holds 1 to {MAX_DISTINCT_IDS} distinct ids")
    n_lanes, n_steps = _lane_shape(len(ids))
    symbols = np.zeros(n_lanes * n_steps, np.int32)
    symbols[: len(ids)] = (np.cumsum(is_used, dtype=np.int32) - 1)[ids]
    lengths, digits = _encode_lanes(
        np.ascontiguousarray(symbols.reshape(n_lanes, n_steps).T), len(alphabet)
    )
    compressed_alphabet = zlib.compress(
        np.diff(alphabet, prepend=0).astype("<u4").tobytes()
    )
    header = struct.pack(
        HEADER_FORMAT, MAGIC, len(ids), checksum(ids), len(compressed_alphabet)
    )
    body = b"".join(
        [
            header,
            compressed_alphabet,
            lengths.astype("<u2").tobytes(),
            digits.astype("<u4").tobytes(),
        ]
    )
    return body + _pack_crc32(body)


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block into ids. Raises `CorruptBlockError` if the magic bytes or either checksum don't match."""
    body, body_crc = block[:-4], block[-4:]
    if not body.startswith(MAGIC) or body_crc != _pack_crc32(body):
        raise CorruptBlockError("the block's bytes don't match its magic or checksum")
    _, n_ids, expected_crc, alphabet_bytes = struct.unpack_from(HEADER_FORMAT, body)
    lanes_offset = HEADER_BYTES + alphabet_bytes
    alphabet = np.cumsum(
        np.frombuffer(zlib.decompress(body[HEADER_BYTES:lanes_offset]), "<u4"),
        dtype=np.uint32,
    )
    n_lanes, n_steps = _lane_shape(n_ids)
    lengths = np.frombuffer(body, "<u2", n_lanes, lanes_offset)
    digits = np.frombuffer(body, "<u4", offset=lanes_offset + lengths.nbytes).astype(
        np.int64
    )
    ids = alphabet[
        _decode_lanes(lengths, digits, n_steps, len(alphabet)).T.ravel()[:n_ids]
    ]
    if checksum(ids) != expected_crc:
        raise CorruptBlockError("the decoded ids don't match their checksum")
    return ids


def _pack_crc32(body: bytes) -> bytes:
    return struct.pack("<I", zlib.crc32(body))


class _ContextPredictor:
    """Stores each context's predicted next symbol and a confidence from 0 to 3, packed into one integer."""

    def __init__(self, n_contexts: int) -> None:
        self.table = np.zeros(n_contexts, np.int32)

    def look_up(self, contexts: np.ndarray) -> None:
        """Set each lane's `symbol` and `confidence`."""
        self.contexts = contexts
        self.entries = self.table.take(contexts)
        self.symbol, self.confidence = self.entries >> 2, self.entries & 3

    def learn(self, symbols: np.ndarray, is_hit: np.ndarray) -> None:
        """Increment confidence on a hit and decrement it on a miss, replacing the symbol if confidence is already 0.

        When lanes share a context, the last lane's update takes precedence.
        """
        delta = np.minimum(2 * is_hit.view(np.int8) - 1, 3 - self.confidence)
        entries = self.entries + delta
        self.table[self.contexts] = entries + (self.confidence + delta < 0) * (
            (symbols << 2) - entries
        )


class _MixtureModel:
    """P(x) = w0 * frequency(x) + w1 * [x = order-1 prediction] + w2 * [x = order-2 prediction], scaled to 2 ** `bits`.

    There is one set of weights per state: the two confidences, and whether the predictions agree. The weights track
    how often each order was the highest correct one in that state. A prediction's probability mass is placed at the
    start of its symbol's interval.
    """

    def __init__(self, n_symbols: int, n_lanes: int) -> None:
        self.slot_bits = n_symbols.bit_length() + 3
        self.bits = self.slot_bits + WEIGHT_PRECISION_BITS
        self.order_1 = _ContextPredictor(n_symbols)
        self.order_2 = _ContextPredictor(ORDER_2_CONTEXTS)
        self.symbol_counts = np.ones(n_symbols, np.int64)
        self.wins = np.tile([8, 1, 1], (32, 1))
        self.last = self.before_last = np.zeros(n_lanes, np.int64)
        self.uncounted: list[tuple[np.ndarray, np.ndarray]] = []
        self.n_steps = 0
        self._reweigh()

    def predict(self) -> None:
        """Compute each lane's next-symbol distribution."""
        order_1, order_2 = self.order_1, self.order_2
        order_1.look_up(self.last)
        order_2.look_up(
            (self.before_last * 40_503 + self.last) & (ORDER_2_CONTEXTS - 1)
        )
        self.state = (
            8 * order_2.confidence
            + 2 * order_1.confidence
            + (order_1.symbol == order_2.symbol)
        ).astype(np.int64)
        self.weight_0, self.share_1, self.share_2 = (
            by_state.take(self.state) for by_state in self.weights
        )

    def symbols_at(self, points: np.ndarray) -> np.ndarray:
        """Return the symbols whose cumulative frequency intervals contain `points`."""
        if self.slot_symbols is None:
            self.slot_symbols = np.repeat(
                np.arange(len(self.slots), dtype=np.int32), self.slots
            )
        pred_1 = self.order_1.symbol
        pred_2 = self.order_2.symbol
        offset_1 = (
            points
            - self.weight_0 * self.first_slots.take(pred_1)
            - self.share_2 * (pred_2 < pred_1)
        )
        offset_2 = (
            points
            - self.weight_0 * self.first_slots.take(pred_2)
            - self.share_1 * (pred_1 <= pred_2)
        )
        pred_mass = np.minimum(np.maximum(offset_1, 0), self.share_1) + np.minimum(
            np.maximum(offset_2, 0), self.share_2
        )
        return self.slot_symbols.take((points - pred_mass) // self.weight_0)

    def observe(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and size of each symbol's current interval, then update the model with the symbols."""
        order_1 = self.order_1
        order_2 = self.order_2
        indices = symbols.astype(np.int64)
        hit_1 = order_1.symbol == symbols
        hit_2 = order_2.symbol == symbols
        pred_mass_below = self.share_1 * (order_1.symbol < symbols) + self.share_2 * (
            order_2.symbol < symbols
        )
        start = self.weight_0 * self.first_slots.take(indices) + pred_mass_below
        size = (
            self.weight_0 * self.slots.take(indices)
            + self.share_1 * hit_1
            + self.share_2 * hit_2
        )

        order_1.learn(symbols, hit_1)
        order_2.learn(symbols, hit_2)
        self.before_last, self.last = self.last, indices
        self.uncounted.append(
            (indices, 3 * self.state + ((hit_1 | hit_2).view(np.int8) + hit_2))
        )
        self.n_steps += 1
        if self.n_steps.bit_count() == 1 or self.n_steps % 64 == 0:
            self._reweigh()
        return start, size

    def _reweigh(self) -> None:
        """Recompute the order-0 frequencies and weights. Runs at power-of-two steps at first, then every 64 steps."""
        if self.uncounted:
            symbols, win_indices = map(np.concatenate, zip(*self.uncounted))
            self.symbol_counts += np.bincount(
                symbols, minlength=len(self.symbol_counts)
            )
            self.wins += np.bincount(win_indices, minlength=self.wins.size).reshape(
                self.wins.shape
            )
            self.uncounted = []
        spare_slots = (1 << self.slot_bits) - len(self.symbol_counts)
        self.slots = (
            1 + self.symbol_counts * spare_slots // self.symbol_counts.sum()
        ).astype(np.int32)
        self.first_slots = lengths_to_offsets(self.slots).astype(np.int32)
        self.slot_symbols = None
        total_weight = 1 << WEIGHT_PRECISION_BITS
        _, weight_1, weight_2 = (
            self.wins.T * (total_weight - 1) // self.wins.sum(axis=1)
        ).astype(np.int32)
        self.weights = (
            total_weight - weight_1 - weight_2,
            weight_1 << self.slot_bits,
            weight_2 << self.slot_bits,
        )


def _lane_shape(n_ids: int) -> tuple[int, int]:
    """Return the number of lanes and their length. The last lanes are padded."""
    n_lanes = -(-n_ids // LANE_LENGTH)
    return n_lanes, -(-n_ids // n_lanes)


def _encode_lanes(
    symbol_matrix: np.ndarray, n_symbols: int
) -> tuple[np.ndarray, np.ndarray]:
    """Encode `symbol_matrix`, of shape (n_steps, n_lanes). Return each lane's digit count and all digits."""
    n_steps, n_lanes = symbol_matrix.shape
    model = _MixtureModel(n_symbols, n_lanes)
    low = np.zeros(n_lanes, np.int64)
    width = np.full(n_lanes, MIN_RANGE << DIGIT_BITS)
    # On renormalisation, a lane flushes its accumulated `low` to the current digit. Carries are propagated at the end.
    sums = np.zeros((n_steps + 2) * n_lanes, np.int64)
    write_pos = np.arange(n_lanes, 2 * n_lanes)
    for symbols in symbol_matrix:
        model.predict()
        start, size = model.observe(symbols)
        unit = width >> model.bits
        low += unit * start
        width = unit * size
        renorm_lanes = np.flatnonzero(width < MIN_RANGE)
        sums[write_pos[renorm_lanes]] = low[renorm_lanes]
        low[renorm_lanes] = 0
        width[renorm_lanes] <<= DIGIT_BITS
        write_pos[renorm_lanes] += n_lanes
    sums[write_pos] = low

    lengths = write_pos // n_lanes + 1
    sums = sums.reshape(-1, n_lanes)[: lengths.max()]
    for digit in range(len(sums) - 1, 0, -1):
        sums[digit - 1] += sums[digit] >> DIGIT_BITS
    return lengths, sums.T[np.arange(len(sums)) < lengths[:, None]] & DIGIT_MASK


def _decode_lanes(
    lengths: np.ndarray, digits: np.ndarray, n_steps: int, n_symbols: int
) -> np.ndarray:
    model = _MixtureModel(n_symbols, len(lengths))
    read_pos = lengths_to_offsets(lengths)[:-1] + 2
    code_offset = digits[read_pos - 2] << DIGIT_BITS | digits[read_pos - 1]
    width = np.full(len(lengths), MIN_RANGE << DIGIT_BITS)
    symbol_matrix = np.empty((n_steps, len(lengths)), np.int32)
    for step in range(n_steps):
        model.predict()
        unit = width >> model.bits
        symbol_matrix[step] = model.symbols_at((code_offset // unit).astype(np.int32))
        start, size = model.observe(symbol_matrix[step])
        code_offset -= unit * start
        width = unit * size
        renorm_lanes = np.flatnonzero(width < MIN_RANGE)
        code_offset[renorm_lanes] = (
            code_offset[renorm_lanes] << DIGIT_BITS | digits[read_pos[renorm_lanes]]
        )
        width[renorm_lanes] <<= DIGIT_BITS
        read_pos[renorm_lanes] += 1
    return symbol_matrix
