"""Words and word windows of text batches as numpy arrays.

Words are runs of bytes other than ASCII white space, as ``bytes.split`` cuts them; in
UTF-8 no byte of another character can look like white space. Each word becomes a 64-bit
hash, and a window of words a hash of those, so that equal windows can be found by sorting
numbers. Two different windows share a hash with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

_STEP = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.default_rng(7).integers(1, 2**64, 256, dtype=np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers; different numbers stay different."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class _Powers:
    """Powers of the base and of its inverse modulo 2**64, as far as needed so far."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, _STEP + 1)
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


def prefix_sums(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Sums of byte codes times rising powers, and the powers that undo a start position:
    ``(sums[b] - sums[a]) * undo[a]`` depends only on the bytes from a to b."""
    up, down = _POWERS.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[np.frombuffer(data, np.uint8)] * up[:-1], out=sums[1:])
    return sums, down


def word_hashes(joined: bytes) -> np.ndarray:
    """A hash for each word of a text in which one space follows every word."""
    found, start = [], 0
    while start < len(joined):
        end = joined.rfind(b" ", start, start + _STEP) + 1 or joined.index(b" ", start) + 1
        part = joined[start:end]
        sums, undo = prefix_sums(part)
        ends = np.flatnonzero(np.frombuffer(part, np.uint8) == 32)
        starts = np.concatenate([[0], ends[:-1] + 1])
        found.append(mixed((sums[ends] - sums[starts]) * undo[starts]))
        start = end
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words; none if there are fewer."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = words[:n].copy()
    for i in range(1, size):
        total *= np.uint64(_BASE)
        total += words[i:i + n]
    return mixed(total)


def run_hashes(items: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash for each run of 64-bit numbers from a start up to, not including, its end."""
    up, undo = _POWERS.upto(len(items) + 1)
    sums = np.zeros(len(items) + 1, np.uint64)
    np.cumsum(mixed(items) * up[:-1], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * undo[starts])


def utf8(texts: pa.Array) -> Iterator[bytes]:
    """The texts as bytes, null as empty, without decoding them."""
    for value in texts.cast(pa.binary()):
        yield value.as_py() or b""


def shingle_sets(texts: Sequence[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct word windows of each text, A-Z lower-cased, one text after the other,
    and how many each text has. A text of fewer words is one window; without words, none."""
    split = [t.lower().split() for t in texts]
    words = word_hashes(b"".join([b" ".join(w) + b" " for w in split if w]))
    sets, counts, start = [], np.zeros(len(split), np.int64), 0
    for i, n in enumerate(map(len, split)):
        if n:
            own = words[start:start + n]
            found = np.unique(window_hashes(own, size)) if n >= size else window_hashes(own, n) ^ np.uint64(n)
            counts[i] = len(found)
            sets.append(found)
            start += n
    return np.concatenate(sets) if sets else np.zeros(0, np.uint64), counts
