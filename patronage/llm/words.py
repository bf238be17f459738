"""Word hashes of whole texts, computed on arrays instead of word by word.

A :class:`Words` cuts a list of texts into words by a table of byte classes and
gives each word a 64-bit hash. The hash of a word is a difference of two prefix
sums over the bytes, so the cost is a few array passes over the text.
"""

from __future__ import annotations

import numpy as np

_MULTIPLIER = 0x9E3779B97F4A7C15
#: Bytes hashed at once: small enough for the arrays to stay in the CPU cache.
_PIECE = 1 << 16
_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, dtype=np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


_POWERS = _powers(_MULTIPLIER, _PIECE)
_INVERSES = _powers(pow(_MULTIPLIER, -1, 2**64), _PIECE)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any part of them is a hash."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(29))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def byte_class(separators: bytes, lower: bool) -> tuple[np.ndarray, np.ndarray]:
    """(is a word byte, value in hashes) for each byte; ``lower`` folds A-Z to a-z."""
    inside = np.ones(256, dtype=bool)
    inside[list(separators)] = False
    values = _BYTE_VALUES.copy()
    if lower:
        values[65:91] = values[97:123]
    return inside, values


#: Words are runs of anything but blanks: space, tab, line ends.
BLANKS = b" \t\n\x0b\x0c\r"
SPACED = byte_class(BLANKS, lower=False)
SPACED_LOWER = byte_class(BLANKS, lower=True)
#: Words are runs of ASCII letters, digits and anything beyond ASCII.
ALPHANUMERIC = byte_class(
    bytes(c for c in range(128) if not chr(c).isalnum()), lower=True)


class Words:
    """The words of a list of texts (bytes, or ``None`` for no text).

    ``hashes``, ``starts`` and ``ends`` (byte positions in ``data``) have an
    entry per word; ``bounds[i]:bounds[i + 1]`` are the words of text ``i``,
    which begins at byte ``offsets[i]``.
    """

    def __init__(self, texts: list[bytes | None], kind: tuple[np.ndarray, np.ndarray]):
        inside, values = kind
        texts = [text or b"" for text in texts]
        self.data = np.frombuffer(b"\n".join([b"", *texts, b""]), dtype=np.uint8)
        lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
        self.offsets = np.concatenate(([0], np.cumsum(lengths))) + 1
        member = inside[self.data]
        edges = np.flatnonzero(member[1:] != member[:-1]) + 1
        self.starts, self.ends = edges[::2], edges[1::2]
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.hashes = mix(self._hash(values))

    def _hash(self, values: np.ndarray) -> np.ndarray:
        out = np.empty(len(self.starts), dtype=np.uint64)
        first = 0
        while first < len(out):
            low = self.starts[first]
            last = int(np.searchsorted(self.ends, low + _PIECE - 1, "right"))
            if last <= first:  # one word longer than a piece
                out[first] = self._hash_long(values, low, self.ends[first])
                first += 1
                continue
            size = self.ends[last - 1] - low
            sums = np.zeros(size + 1, dtype=np.uint64)
            np.cumsum(values[self.data[low:low + size]] * _POWERS[:size], out=sums[1:])
            begin = self.starts[first:last] - low
            out[first:last] = (sums[self.ends[first:last] - low] - sums[begin]) * _INVERSES[begin]
            first = last
        return out

    def _hash_long(self, values: np.ndarray, low: int, high: int) -> np.uint64:
        total = 0
        for k, at in enumerate(range(low, high, _PIECE)):
            part = values[self.data[at:min(at + _PIECE, high)]]
            part_sum = int((part * _POWERS[:len(part)]).sum(dtype=np.uint64))
            total += part_sum * pow(_MULTIPLIER, _PIECE * k, 2**64)
        return np.uint64(total % 2**64)

    def windows(self, size: int) -> np.ndarray:
        """A hash for each run of ``size`` words that starts at a word.

        Entry ``i`` covers words ``i`` to ``i + size - 1``. Runs that leave
        their text are included: callers take only those that lie inside.
        """
        count = max(0, len(self.hashes) - size + 1)
        total = np.zeros(count, dtype=np.uint64)
        for k in range(size):
            total = total * np.uint64(_MULTIPLIER) + self.hashes[k:k + count]
        return mix(total)


def hash_words(words: list[bytes], kind: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Hashes of single words, equal to those in a :class:`Words` of the same kind."""
    return Words([b" ".join(words)], kind).hashes if words else np.empty(0, dtype=np.uint64)
