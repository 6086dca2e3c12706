"""An adaptive context-mixing range coder for one block of token ids.

The probability of an id is a weighted sum of three predictions: its frequency so far (order 0),
whether it usually follows the previous id (order 1), and whether it usually follows the previous
two ids (order 2). The weights are learned from each order's hit rate. The decoder rebuilds the same
model from the ids it has decoded, so no table is stored, and the model resets for every block. All
arithmetic is exact, so results are identical on every machine.

A block is split into lanes of consecutive ids. Lanes share the model and advance in lockstep, each
with its own interval, so one vectorized NumPy operation codes an id in thousands of lanes.
"""

import struct
import zlib

import numpy as np

# Ids must be below this limit so that each has a nonzero order-0 frequency.
ID_LIMIT = 1 << 19

_MAX_LANES = 4096
_MIN_LANE_LENGTH = 256
_WEIGHT_BITS = 8
_PAIR_BITS = 20
_PAIR_MULTIPLIER = 0x9E3779B1

# A table entry packs a predicted symbol above three confidence bits. The two confidences and
# whether the predictions agree select a mixing context, each with its own weights.
_MAX_CONFIDENCE = 7
_NUM_CONTEXTS = 128

# An interval starts 62 bits wide and is renormalized by a 32-bit word when it drops below 30 bits.
_FULL_RANGE = 1 << 62
_MIN_RANGE = 1 << 30

# Header fields: the number of ids and the size in bytes of the compressed alphabet.
_HEADER_FORMAT = "<QI"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)


class _ContextMixingModel:
    """The mixed next-symbol distribution for every lane, with frequencies summing to ``2**bits``.

    Predicted symbols, confidences and probability masses have one row for order 1 and one for
    order 2. For speed, conditionals multiply by a mask and lookups wrap instead of checking bounds.
    """

    def __init__(self, num_symbols: int, num_lanes: int):
        self._order0_bits = min(num_symbols.bit_length() + 4, ID_LIMIT.bit_length())
        self.bits = self._order0_bits + _WEIGHT_BITS
        self._counts = np.ones(num_symbols, np.int64)
        self._successes = np.ones((_NUM_CONTEXTS, 3), np.int64)

        # One table holds an order-1 prediction per symbol, then an order-2 one per pair hash.
        self._table = np.zeros(num_symbols + (1 << _PAIR_BITS), np.int32)
        self._contexts = np.repeat([[0], [num_symbols]], num_lanes, axis=1)
        self._misses = []
        self._outcomes = []
        self._steps = 0
        self._rescale()
        self._predict()

    def symbol_at(self, cum_freq: np.ndarray) -> np.ndarray:
        """Return the symbol whose interval contains each lane's cumulative frequency.

        Subtracting the mass of the higher-order predictions reduces this to an order-0 lookup.
        """
        (order1_pred, order2_pred), (order1_mass, order2_mass) = (
            self._guesses,
            self._masses,
        )
        mass_below = cum_freq - self._weight * self._starts.take(
            self._guesses, mode="wrap"
        )
        mass_below[0] -= order2_mass * (order2_pred < order1_pred)
        mass_below[1] -= order1_mass * (order1_pred <= order2_pred)
        mass_below = np.minimum(np.maximum(mass_below, 0), self._masses)

        # Float64 division is faster and gives the exact integer quotient for 32-bit operands.
        order0_cum_freq = (cum_freq - mass_below[0] - mass_below[1]) / self._weight
        return self._owners.take(order0_cum_freq.astype(np.int32), mode="wrap")

    def advance(self, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the interval start and size for each lane's symbol, and update the model."""
        index = symbol.astype(np.int64)
        hits = self._guesses == symbol
        mass_below = self._masses * (self._guesses < symbol)
        hit_mass = self._masses * hits
        start = (
            self._weight * self._starts.take(index, mode="wrap")
            + mass_below[0]
            + mass_below[1]
        )
        size = (
            self._weight * self._sizes.take(index, mode="wrap")
            + hit_mass[0]
            + hit_mass[1]
        )
        self._revise_guesses(symbol, hits)
        self._tally(symbol, hits)

        pair_hash = (self._contexts[0] * _PAIR_MULTIPLIER >> 12) + index
        self._contexts[0] = index
        self._contexts[1] = (pair_hash & ((1 << _PAIR_BITS) - 1)) + len(self._counts)
        self._predict()
        return start, size

    def _revise_guesses(self, symbol: np.ndarray, hits: np.ndarray) -> None:
        """Raise confidence on a hit, lower it on a miss, and replace predictions that reach zero."""
        delta = (hits & (self._confidence < _MAX_CONFIDENCE)).view(np.int8) - (
            ~hits
        ).view(np.int8)
        keep_entry = hits | (self._confidence > 1)
        new_entry = symbol << 3 | 1
        updated_entries = new_entry + (self._entries + delta - new_entry) * keep_entry
        self._table[self._contexts.ravel()] = updated_entries.ravel()

    def _tally(self, symbol: np.ndarray, hits: np.ndarray) -> None:
        """Count the highest order that predicted correctly, and symbols missed by both orders."""
        order1_hit, order2_hit = hits.view(np.int8)
        best_order = np.maximum(order1_hit, order2_hit + order2_hit)
        self._outcomes.append(self._situation * np.int16(3) + best_order)
        self._misses.append(symbol.compress(best_order == 0))
        self._steps += 1
        if 3 * len(self._outcomes) >= self._steps:
            self._counts += np.bincount(
                np.concatenate(self._misses), minlength=len(self._counts)
            )
            outcomes = np.bincount(
                np.concatenate(self._outcomes), minlength=self._successes.size
            )
            self._successes += outcomes.reshape(self._successes.shape)
            self._misses, self._outcomes = [], []
            self._rescale()

    def _predict(self) -> None:
        self._entries = self._table.take(self._contexts, mode="wrap")
        self._guesses = self._entries >> 3
        self._confidence = self._entries.astype(np.int8) & _MAX_CONFIDENCE
        orders_agree = (self._guesses[0] == self._guesses[1]).view(np.int8)
        self._situation = (
            self._confidence[0] + 8 * self._confidence[1] + 64 * orders_agree
        )
        mixture = self._mixture.take(self._situation, axis=1, mode="wrap")
        self._weight, self._masses = mixture[0], mixture[1:]

    def _rescale(self) -> None:
        """Rebuild the frequency and weight tables. Called less often as the counts stabilize."""
        self._sizes = _normalize_counts(self._counts, 1 << self._order0_bits)
        self._starts = np.cumsum(self._sizes, dtype=np.int32) - self._sizes
        self._owners = np.repeat(
            np.arange(len(self._sizes), dtype=np.int32), self._sizes
        )
        self._mixture = _normalize_counts(self._successes.T, 1 << _WEIGHT_BITS).copy()
        self._mixture[1:] <<= self._order0_bits


def _normalize_counts(counts: np.ndarray, total: int) -> np.ndarray:
    """Scale counts along the first axis to positive integers that sum to ``total``."""
    cum_counts = np.cumsum(counts, axis=0)
    scaled_cum_counts = cum_counts * (total - len(counts)) // cum_counts[-1]
    return (np.diff(scaled_cum_counts, axis=0, prepend=0) + 1).astype(np.int32)


def _lane_shape(num_ids: int) -> tuple[int, int]:
    """Return the number of lanes and the lane length for ``num_ids`` ids."""
    num_lanes = min(-(-num_ids // _MIN_LANE_LENGTH), _MAX_LANES)
    return num_lanes, -(-num_ids // num_lanes)


def encode(ids: np.ndarray) -> bytes:
    """Compress one or more ids from 0 up to ``ID_LIMIT``."""
    if not len(ids) or ids.min() < 0 or ids.max() >= ID_LIMIT:
        raise ValueError(f"A block must hold one or more ids from 0 to {ID_LIMIT - 1}")
    present = np.zeros(ids.max() + 1, bool)
    present[ids] = True
    num_lanes, num_steps = _lane_shape(len(ids))
    symbols = np.zeros(num_lanes * num_steps, np.int32)
    symbols[: len(ids)] = (np.cumsum(present, dtype=np.int32) - 1)[ids]

    model = _ContextMixingModel(int(present.sum()), num_lanes)
    low = np.zeros(num_lanes, np.int64)
    width = np.full(num_lanes, _FULL_RANGE)
    renormalizations = []
    for symbol in np.ascontiguousarray(symbols.reshape(num_lanes, num_steps).T):
        start, size = model.advance(symbol)
        unit = width >> model.bits
        low += unit * start
        width = unit * size
        renorm_lanes = np.flatnonzero(width < _MIN_RANGE)
        renormalizations.append((renorm_lanes, low[renorm_lanes]))
        low[renorm_lanes] = 0
        width[renorm_lanes] <<= 32

    # Sum the parts of each lower bound in reverse order to propagate carries.
    words = []
    for renorm_lanes, high_part in reversed(renormalizations):
        words.append(low[renorm_lanes].astype("<u4"))
        low[renorm_lanes] = high_part + (low[renorm_lanes] >> 32)
    alphabet = zlib.compress(np.packbits(present))
    header = struct.pack(_HEADER_FORMAT, len(ids), len(alphabet))
    return b"".join([header, alphabet, low.astype("<i8"), *words[::-1]])


def decode(block: bytes) -> np.ndarray:
    """Decompress a block produced by :func:`encode` into its token ids."""
    num_ids, alphabet_size = struct.unpack_from(_HEADER_FORMAT, block)
    payload_start = _HEADER_BYTES + alphabet_size
    present = np.unpackbits(
        np.frombuffer(zlib.decompress(block[_HEADER_BYTES:payload_start]), np.uint8)
    )
    alphabet = np.flatnonzero(present).astype("<u4")
    num_lanes, num_steps = _lane_shape(num_ids)
    offset = np.frombuffer(block, "<i8", num_lanes, payload_start).astype(np.int64)
    words = np.frombuffer(block, "<u4", offset=payload_start + offset.nbytes)

    model = _ContextMixingModel(len(alphabet), num_lanes)
    width = np.full(num_lanes, _FULL_RANGE)
    ids = np.empty((num_steps, num_lanes), alphabet.dtype)
    for step in range(num_steps):
        unit = width >> model.bits
        symbol = model.symbol_at((offset // unit).astype(np.int32))
        start, size = model.advance(symbol)
        offset -= unit * start
        width = unit * size
        renorm_lanes = np.flatnonzero(width < _MIN_RANGE)
        offset[renorm_lanes] = offset[renorm_lanes] << 32 | words[: len(renorm_lanes)]
        words = words[len(renorm_lanes) :]
        width[renorm_lanes] <<= 32
        ids[step] = alphabet.take(symbol)
    return ids.T.ravel()[:num_ids]
