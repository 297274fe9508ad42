"""Hashes of any ranges of a text, all from one pass over its characters.

A prefix sum of character codes times powers of an odd base gives the hash of a range
in constant time, so thousands of overlapping shingles, segments or sentence runs
cost a few array operations.  Equal ranges have equal 64-bit hashes wherever they
stand; different ones collide with a chance of about 2^-64 a pair.
"""

import numpy as np

BASE = 0x9E3779B97F4A7C15


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values; equal values stay equal."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def mix_codes(values: np.ndarray) -> np.ndarray:
    """Hashes of characters or bytes given by their numbers."""
    return mix((values.astype(np.uint64) + np.uint64(1)) * np.uint64(BASE))


class _Powers:
    """Powers of the base and of its inverse, as far as the longest text so far."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def reach(self, size: int) -> None:
        if size > len(self.up):
            size = 1 << size.bit_length()
            inverse = pow(BASE, -1, 1 << 64)
            self.up, self.down = (
                np.multiply.accumulate(np.r_[np.uint64(1), np.full(size - 1, b, np.uint64)]) for b in (BASE, inverse))


_powers = _Powers()
_BYTE_CODES = mix_codes(np.arange(256))


class RangeHashes:
    """Hashes of ranges of a text, given as bytes or as an array of character numbers."""

    def __init__(self, text: bytes | np.ndarray):
        codes = _BYTE_CODES[np.frombuffer(text, np.uint8)] if isinstance(text, bytes) else mix_codes(text)
        _powers.reach(len(codes) + 1)
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * _powers.up[:len(codes)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One unsigned 64-bit hash for each range [start, end)."""
        sums = (self.sums[ends] - self.sums[starts]) * _powers.down[starts]
        return mix(sums + (ends - starts).astype(np.uint64) * np.uint64(BASE))
