"""Words of UTF-8 texts as 64-bit codes, for whole batches of documents at once.

A word's code depends on its bytes only, so every task on every machine gives
the same word the same code.  Codes are polynomial hashes modulo 2**64, taken
as differences of one running sum over the batch; that makes codes of words,
of word prefixes and of k-word grams cheap to read off in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

MASK = (1 << 64) - 1
BYTE_BASE, WORD_BASE = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F
CHUNK_BYTES = 1 << 18


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit code (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Powers:
    """Powers of an odd base modulo 2**64 and of its inverse, grown on demand."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up), 1 << 16)
            for name, base in (("up", self.base), ("down", self.inverse)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))
        return self.up, self.down


BYTE_POWERS, WORD_POWERS = Powers(BYTE_BASE), Powers(WORD_BASE)


def byte_codes(word_bytes: Sequence[int], fold_case: bool) -> np.ndarray:
    """Code per byte value, 0 for bytes that separate words; A-Z as a-z if folded."""
    codes = np.zeros(256, np.uint64)
    own = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
    codes[list(word_bytes)] = own[list(word_bytes)]
    if fold_case:
        codes[65:91] = codes[97:123]
    return codes


# Words between white space, and lower-cased words of digits, a-z and non-ASCII characters.
SPACED = byte_codes([b for b in range(256) if not (b == 32 or 9 <= b <= 13)], False)
PLAIN = byte_codes([*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)], True)


@dataclass
class Words:
    """Words of several documents in a row; document i has words first[i]:first[i + 1]."""

    codes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    sums: np.ndarray

    def prefix_codes(self, n_bytes: int) -> np.ndarray:
        """Code of each word's first ``n_bytes`` bytes (the word if shorter)."""
        ends = np.minimum(self.starts + n_bytes, self.ends)
        return mix((self.sums[ends] - self.sums[self.starts]) * BYTE_POWERS.down[self.starts] + np.uint64(n_bytes))

    def room(self) -> np.ndarray:
        """For each word, the number of words from it to its document's end."""
        return np.repeat(self.first[1:], np.diff(self.first)) - np.arange(len(self.codes))


def words_of(texts: Sequence[bytes], table: np.ndarray) -> Words:
    """The words of a few documents under a byte table such as ``SPACED``."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    values = table[data]
    inside = np.zeros(len(data) + 1, np.int8)
    inside[1:] = values != 0
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[0::2], edges[1::2]
    up, down = BYTE_POWERS.upto(len(data) + 1)
    values *= up[: len(data)]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values, out=sums[1:])
    codes = mix((sums[ends] - sums[starts]) * down[starts])
    text_ends = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return Words(codes, np.searchsorted(starts, text_ends), starts, ends, sums)


def grams(codes: np.ndarray, k: int) -> np.ndarray:
    """Code of the ``k`` words from each position; ``len(codes) - k + 1`` of them."""
    if len(codes) < k:
        return np.zeros(0, np.uint64)
    up, down = WORD_POWERS.upto(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * up[: len(codes)], out=sums[1:])
    return mix((sums[k:] - sums[:-k]) * down[: len(codes) - k + 1] + np.uint64(k))


def chunks(texts: Sequence[bytes | None], limit: int = CHUNK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """(index of the first, texts) for runs of texts of about ``limit`` bytes, so arrays stay small.

    A null text counts as empty.  One long text is never split.
    """
    first, run, size = 0, [], 0
    for i, text in enumerate(texts):
        text = text or b""
        if run and size + len(text) > limit:
            yield first, run
            first, run, size = i, [], 0
        run.append(text)
        size += len(text) + 1
    if run:
        yield first, run
