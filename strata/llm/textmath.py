"""Array arithmetic on the words of one text, shared by the text operators.

Words are runs of bytes other than space and the controls 0x09-0x0D. All
functions work on whole texts with numpy, so a text costs a fixed number of
array passes and no Python loop over its words.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
#: A random 64-bit value per byte value, the same in every process.
_BYTE_VALUES = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, dtype=np.uint64)
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

_tables = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _powers(kind: str, n: int) -> np.ndarray:
    """The first ``n`` powers of the hash base ("up") or its inverse ("down"), modulo 2**64."""
    table = _tables[kind]
    if len(table) < n:
        factors = np.full(max(n, 2 * len(table), 1 << 14), _BASE if kind == "up" else _INVERSE, np.uint64)
        factors[0] = 1
        table = _tables[kind] = np.cumprod(factors, dtype=np.uint64)
    return table[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def _prefix(values: np.ndarray) -> np.ndarray:
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers("up", len(values)), dtype=np.uint64, out=out[1:])
    return out


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``values[start:end]`` for every span, independent of where it stands."""
    sums = _prefix(values)
    return mix((sums[ends] - sums[starts]) * _powers("down", len(values) + 1)[starts] + (ends - starts).astype(np.uint64))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` consecutive entries; empty when there are fewer."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    starts = np.arange(n)
    return span_hashes(hashes, starts, starts + size)


def byte_array(text: str | None) -> np.ndarray:
    """UTF-8 bytes of a text; none for NULL. Lone surrogates are replaced."""
    return np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets where words start and end."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~_IS_SPACE[data]
    steps = np.diff(inside)
    return np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)


def word_hashes(text: str | None, fold_case: bool = True) -> np.ndarray:
    """One hash per word, A-Z lower-cased first if ``fold_case``."""
    data = byte_array(text)
    starts, ends = word_spans(data)
    return span_hashes(_BYTE_VALUES[_FOLD[data] if fold_case else data], starts, ends)


def hashes_of(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash per byte span of ``data``, case kept."""
    return span_hashes(_BYTE_VALUES[data], starts, ends)
