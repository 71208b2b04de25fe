"""Static range asymmetric numeral system (rANS) for token ids, many lanes at a time.

A frequency table is shared by many blocks. A block deals its ids to 1,024
interleaved coders ("lanes") that NumPy steps together; its checkpoint, the
lanes' final states, lets it be decoded without any other block.
"""

from __future__ import annotations

import numpy as np

LANES = 1024
#: Frequencies of a table add up to 2^18, so that each of up to that many ids can have one.
BITS = 18
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)
_SCALE = np.uint64(BITS)
_MASK = np.uint64((1 << BITS) - 1)


def frequency_table(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids in order and their frequencies, at least 1 each."""
    symbols, counts = np.unique(ids, return_counts=True)
    if len(symbols) > 1 << BITS:
        raise ValueError("too many different ids for one table")
    spare = (1 << BITS) - len(symbols)
    scaled = 1 + counts * spare // max(counts.sum(), 1)
    if len(symbols):
        scaled[np.argmax(scaled)] += (1 << BITS) - scaled.sum()
    return symbols.astype(np.uint32), scaled.astype(np.uint32)


def encode_block(ids: np.ndarray, symbols: np.ndarray, frequencies: np.ndarray) -> tuple[bytes, bytes]:
    """The block's checkpoint and its words."""
    place = np.searchsorted(symbols, ids)
    ends = np.cumsum(frequencies, dtype=np.uint64)
    share = frequencies.astype(np.uint64)[place]
    start = (ends - frequencies)[place]
    states = np.full(LANES, _LOW, np.uint64)
    words: list[np.ndarray] = []
    for at in range((len(ids) - 1) // LANES * LANES, -1, -LANES):
        f, s = share[at : at + LANES], start[at : at + LANES]
        x = states[: len(f)]
        full = x >= (_LOW >> _SCALE << _WORD) * f
        words.append(x[full].astype(np.uint32))
        x[full] >>= _WORD
        x[:] = (x // f << _SCALE) + x % f + s
    return states.tobytes(), np.concatenate(words[::-1]).tobytes() if words else b""


def decode_block(n: int, checkpoint: bytes, words: bytes, symbols: np.ndarray, frequencies: np.ndarray) -> np.ndarray:
    """The block's ``n`` ids."""
    which = np.repeat(np.arange(len(symbols)), frequencies)
    share = frequencies.astype(np.uint64)
    start = np.cumsum(frequencies, dtype=np.uint64) - share
    states, stream = np.frombuffer(checkpoint, np.uint64).copy(), np.frombuffer(words, np.uint32)
    out, used = np.empty(n, np.uint32), 0
    for at in range(0, n, LANES):
        x = states[: min(LANES, n - at)]
        slot = x & _MASK
        found = which[slot]
        out[at : at + len(x)] = symbols[found]
        x[:] = share[found] * (x >> _SCALE) + slot - start[found]
        low = np.flatnonzero(x < _LOW)
        x[low] = (x[low] << _WORD) | stream[used : used + len(low)]
        used += len(low)
    return out
