"""64-bit fingerprints of words and of word sequences, the same on every machine."""

from __future__ import annotations

import numpy as np

_FACTOR = 0x9E3779B97F4A7C15
# The factor is odd, so it has an inverse modulo 2**64.
_INVERSE = pow(_FACTOR, -1, 1 << 64)
# Long texts are read in parts of about so many bytes, to bound the memory.
PART_BYTES = 1 << 20
_SPACES = np.isin(np.arange(256), [32, *range(9, 14)])


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits (the finalizer of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_FACTOR))


class _Powers:
    """Powers of the factor and of its inverse, as many as any text has needed."""

    def __init__(self) -> None:
        self._up = self._down = np.ones(1, dtype=np.uint64)

    def of(self, count: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self._up) < count:
            size = 1 << count.bit_length()
            up, down = np.full(size, _FACTOR, np.uint64), np.full(size, _INVERSE, np.uint64)
            up[0] = down[0] = 1
            self._up, self._down = np.multiply.accumulate(up), np.multiply.accumulate(down)
        return self._up[:count], self._down[:count]


_POWERS = _Powers()


class SequenceHashes:
    """Fingerprints of any run of values, each from two running sums."""

    def __init__(self, values: np.ndarray) -> None:
        powers, self._inverses = _POWERS.of(len(values) + 1)
        self._sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * powers[:-1], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Fingerprints of the values from each start up to each end."""
        runs = (self._sums[ends] - self._sums[starts]) * self._inverses[starts]
        return mix(runs + (ends - starts).astype(np.uint64))


def word_edges(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of a text starts and ends, in bytes; spaces and characters 9 to 13 part words."""
    letters = np.zeros(len(text) + 2, dtype=bool)
    letters[1:-1] = ~_SPACES[np.frombuffer(text, dtype=np.uint8)]
    edges = np.flatnonzero(letters[1:] != letters[:-1])
    return edges[::2], edges[1::2]


def word_hashes(text: bytes) -> np.ndarray:
    """The fingerprint of every word of a text, in order."""
    found, at = [], 0
    while at < len(text):
        # A part ends at a space, so no word is cut.
        end = text.find(b" ", at + PART_BYTES) if len(text) - at > PART_BYTES else -1
        part = text[at : end if end > 0 else len(text)]
        found.append(SequenceHashes(_BYTE_VALUES[np.frombuffer(part, dtype=np.uint8)]).of(*word_edges(part)))
        at += len(part)
    return np.concatenate(found) if found else np.zeros(0, dtype=np.uint64)
