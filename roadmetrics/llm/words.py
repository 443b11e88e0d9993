"""Word and shingle hashes for whole batches of texts.

A batch of texts is one array of bytes. Words are runs of word bytes, and the
hash of a word is a difference of prefix sums over that array, so splitting,
lower-casing and hashing cost a few numpy passes and no Python step for each
word. Hashes depend on nothing but the text, so all executors agree on them.
Two different words share a 64-bit hash with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

WIDTH = 5
"""Words in a shingle."""

BATCH_BYTES = 500_000
"""Texts are hashed in slices of about this size, or one text if it is longer."""

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_STEPS = np.array([pow(0xC2B2AE3D27D4EB4F, k + 1, 1 << 64) for k in range(64)], np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint64)
_CODES = mix(_LOWER + np.uint64(1))

SPACED = np.array([b != 0x20 and not 0x09 <= b <= 0x0D for b in range(256)])
"""Words lie between white space: space and tab to carriage return."""

ALPHANUMERIC = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])
"""Words are runs of ASCII letters, digits and characters outside ASCII."""


class _Powers:
    """Powers of the base and of its inverse, as many as the longest slice needed."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def of(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * BATCH_BYTES)
            self.up, self.down = (np.cumprod(np.r_[np.uint64(1), np.full(size - 1, b, np.uint64)]) for b in (_BASE, _INVERSE))
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


def utf8(text: str | None) -> bytes:
    """UTF-8 bytes of a text; null is empty, lone surrogates become '?'."""
    return text.encode("utf-8", "replace") if isinstance(text, str) else b""


def word_hashes(texts: Sequence[str | None], kind: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts, end to end, and each text's number of words.

    ``kind`` says which bytes are word bytes; A-Z count as a-z.
    """
    hashes, _, _, counts = _hashed(texts, kind, ())
    return hashes, counts


def stem_hashes(texts: Sequence[str | None], kind: np.ndarray, lengths: Sequence[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words and of their first bytes, the text of each, and each text's number of words.

    ``lengths`` are the numbers of first bytes; a word gives those shorter than itself.
    """
    hashes, stems, places, counts = _hashed(texts, kind, lengths)
    owner = np.repeat(np.arange(len(counts)), counts)
    return np.concatenate([hashes, *stems]), np.concatenate([owner, *(owner[p] for p in places)]), counts


def _hashed(texts: Sequence[str | None], kind: np.ndarray, lengths: Sequence[int]) -> tuple[np.ndarray, list, list, np.ndarray]:
    data = [utf8(t) for t in texts]
    codes = np.frombuffer(b" ".join(data) + b" ", np.uint8)
    turns = np.flatnonzero(np.diff(kind[codes], prepend=False))
    starts, ends = turns[::2], turns[1::2]
    up, down = _POWERS.of(len(codes))
    sums = np.cumsum(_CODES[codes] * up)
    before = np.where(starts > 0, sums[starts - 1], np.uint64(0))
    hashes = mix((sums[ends - 1] - before) * down[starts])
    stems, places = [], []
    for length in lengths:
        long = np.flatnonzero(ends - starts > length)
        places.append(long)
        stems.append(mix((sums[starts[long] + length - 1] - before[long]) * down[starts[long]] + np.uint64(length)))
    limits = np.cumsum([len(d) + 1 for d in data])
    return hashes, stems, places, np.diff(np.searchsorted(starts, limits), prepend=0)


class Lookup:
    """Places of hashes in a fixed ascending array, -1 for others."""

    def __init__(self, values: np.ndarray):
        self.values = values
        self.marked = np.zeros(1 << 20, bool)  # most hashes that are not there stop here
        self.marked[(values >> np.uint64(44)).astype(np.int64)] = True

    def of(self, hashes: np.ndarray) -> np.ndarray:
        out = np.full(len(hashes), -1)
        near = np.flatnonzero(self.marked[(hashes >> np.uint64(44)).astype(np.int64)])
        if len(near):
            at = np.minimum(np.searchsorted(self.values, hashes[near]), len(self.values) - 1)
            same = self.values[at] == hashes[near]
            out[near[same]] = at[same]
        return out


def slices(texts: Sequence[str | None]) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring texts of about BATCH_BYTES characters."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text) if isinstance(text, str) else 0
        if size >= BATCH_BYTES:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def shingles(words: np.ndarray, counts: np.ndarray, width: int = WIDTH) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of runs of ``width`` words in text order, and each text's number of them.

    A text of fewer words, but not none, has its whole word sequence as its
    one shingle; a text without words has none.
    """
    full = np.maximum(counts - width + 1, 0)
    ends = np.cumsum(counts)
    total = np.zeros(len(words), np.uint64)
    for k in range(min(width, len(words))):
        total[: len(words) - k] += words[k:] * _STEPS[k]
    for i in np.flatnonzero((counts > 0) & (counts < width)):
        own = words[ends[i] - counts[i] : ends[i]]
        total[ends[i] - counts[i]] = (own * _STEPS[: len(own)]).sum(dtype=np.uint64) + np.uint64(counts[i])
        full[i] = 1
    at = np.cumsum(full)
    keep = np.arange(at[-1] if len(at) else 0) + np.repeat(ends - counts - (at - full), full)
    return mix(total[keep]), full


def distinct(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct hashes in ascending order, and their number."""
    hashes, ends = hashes.copy(), np.cumsum(counts)
    for a, b in zip((ends - counts).tolist(), ends.tolist()):
        hashes[a:b].sort()
    owner = np.repeat(np.arange(len(counts)), counts)
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.bincount(owner[new], minlength=len(counts))


def shingle_sets(texts: Sequence[str | None], width: int = WIDTH) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word shingles of each text, end to end, and the size of each set."""
    return distinct(*shingles(*word_hashes(texts, SPACED), width))
