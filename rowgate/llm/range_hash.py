"""64-bit hashes of many ranges of a byte string at once."""

from __future__ import annotations

import numpy as np

_RANDOM = np.random.default_rng(20_240_601)
_BYTE = _RANDOM.integers(1, 2 ** 64, 256, np.uint64, endpoint=False)
_BASE = 0x9E3779B97F4A7C15
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit numbers under which each input bit affects all output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _grown(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse up to at least ``n``."""
    while len(_powers[0]) < n:
        m = len(_powers[0])
        for k, base in enumerate((_BASE, pow(_BASE, -1, 2 ** 64))):
            _powers[k] = np.concatenate([_powers[k], _powers[k] * np.uint64(pow(base, m, 2 ** 64))])
    return _powers


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of ``data[start:end]`` for each range, equal for equal bytes wherever they stand."""
    powers, inverse = _grown(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * powers[:len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverse[starts])
