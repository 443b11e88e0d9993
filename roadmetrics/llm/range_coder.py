"""Adaptive context-mixing range coder for token ids.

Ids are coded in blocks that know nothing of each other and carry a checksum.
Within a block three models predict the next id: its frequency so far (order
0), the id that last followed the one before (order 1) and the id that last
followed the two before (order 2). Their mixture, weighted by how often each
was right lately, is the distribution that the range coder narrows by.

All blocks of a call advance together, one id at a step: the lines of each loop
work on one array element for each block. Only what a step needs from the one
before stands in a loop; the encoder knows all ids, so it computes the rest for
many steps at once.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np

BLOCK = 4096
"""Ids in a block, at most."""

_SCALE = 13  # bits of the order-0 frequencies
_WEIGHTS = 8  # bits of the mixture's weights
_REFRESH = 512  # steps between updates of the order-0 frequencies
_CONTEXTS = 2048  # order-2 contexts, by hash
_RIGHT = 64000  # how often a guess is right: always
_U = np.uint64
_SHARES, _WORD, _FULL = _U(_SCALE + _WEIGHTS), _U(32), _U(1 << 32)


class _Mixture:
    """The models of many blocks.

    An id is a place in ``spans``, which holds the sorted alphabets of all
    blocks end to end, each with one more place for its end. Pairs of rows are
    the models of order 1 and 2.
    """

    def __init__(self, sizes: np.ndarray):
        if sizes.max(initial=0) > 1 << _SCALE - 1:
            raise ValueError("a block has too many different ids")
        lanes = np.arange(len(sizes), dtype=np.int32)
        self.ends = np.cumsum(sizes + 1)
        self.first = self.ends - sizes - 1
        self.lane = np.repeat(lanes, sizes + 1)
        self.rank = (np.arange(len(self.lane)) - self.first[self.lane]).astype(np.int32)
        self.room = ((1 << _SCALE) - sizes)[self.lane]
        self.counts = (self.rank < sizes[self.lane]).astype(np.int64)
        self.start = self.first.astype(np.int32)
        # The id that followed last: each id of order 1, then each context of order 2.
        self.next = np.concatenate([self.start[self.lane], np.repeat(self.start, _CONTEXTS)])
        self.contexts = lanes * _CONTEXTS + len(self.lane)
        self.right = np.zeros((2, len(sizes)), np.int32)
        self.refresh()

    def marks(self, ids: np.ndarray) -> np.ndarray:
        """A hash of each id; the last axis is the blocks."""
        return _marks(ids - self.start[: ids.shape[-1]])

    def count(self, ids: np.ndarray) -> None:
        self.counts += 16 * np.bincount(ids.ravel(), minlength=len(self.counts))

    def refresh(self) -> None:
        """Frequencies from the counts so far: each id of the alphabet keeps one unit or more."""
        sums = np.cumsum(self.counts) - self.counts
        total = np.maximum(sums[self.ends - 1] - sums[self.first], 1)
        below = ((sums - sums[self.first][self.lane]) * self.room // total[self.lane] + self.rank).astype(np.int32)
        units = np.diff(below, append=np.int32(0))
        units[self.ends - 1] = 0
        self.spans = below << 15 | units  # both in one number, which takes one look-up

    def shares(self, ids: np.ndarray, guesses: np.ndarray, hits: np.ndarray, weight0: np.ndarray, masses: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the share of each id starts in the distribution of 2 ** 22 parts, and its size."""
        under, own, spans = (guesses < ids) * masses, hits * masses, self.spans.take(ids)
        return (spans >> 15) * weight0 + under[0] + under[1], (spans & 32767) * weight0 + own[0] + own[1]


def _marks(ranks: np.ndarray) -> np.ndarray:
    """A hash of each place in an alphabet."""
    return ranks * np.int32(40503) >> 4 & _CONTEXTS - 1


def _weights(right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weight of order 0, and the parts of the distribution that both guesses get."""
    weights = (right >> 9) + 1
    return (1 << _WEIGHTS) - weights[0] - weights[1], weights << _SCALE


def _stretches(lengths: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Steps from and to which the same blocks, the longest, go on, and their number."""
    cuts = np.unique(np.r_[0, np.arange(0, lengths.max(initial=0), _REFRESH), lengths])
    for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        yield a, b, int(np.count_nonzero(lengths > a))


def _alphabet(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different ids in order, and the place of each id among them."""
    top = int(ids.max(initial=0))
    if top >= 1 << 17:
        return np.unique(ids, return_inverse=True)
    used, place = np.zeros(top + 1, bool), np.empty(top + 1, np.int32)
    used[ids] = True
    alphabet = np.flatnonzero(used)
    place[alphabet] = np.arange(len(alphabet))
    return alphabet, place[ids]


def encode_blocks(blocks: list[np.ndarray]) -> list[bytes]:
    """Code each block of non-negative ids below 2**31 by itself."""
    order = np.argsort([-len(b) for b in blocks], kind="stable")
    lengths = np.array([len(blocks[i]) for i in order], np.int64)
    found = [_alphabet(blocks[i]) for i in order]
    model = _Mixture(np.array([len(alphabet) for alphabet, _ in found], np.int64))
    # Two steps before the first stand for the ids before a block.
    places = np.tile(model.start[:, None], int(lengths.max(initial=0)) + 2)
    for lane, (_, own) in enumerate(found):
        places[lane, 2 : 2 + lengths[lane]] += own.astype(np.int32)
    places = places.T.copy()
    width, at = np.full(len(blocks), ~_U(0)), np.zeros(len(blocks), np.int64)
    room = len(places) * 3 // 4 + 4  # an id takes 22 bits at most
    words = np.zeros(len(blocks) * room, _U)
    for a, b, live in _stretches(lengths):
        if a and a % _REFRESH == 0:
            model.refresh()
        ids, marks = places[a + 2 : b + 2, :live], model.marks(places[a : b + 1, :live])
        known = np.stack([places[a + 1 : b + 1, :live], (marks[:-1] >> 1 ^ marks[1:]) + model.contexts[:live]], 1)
        known = known.astype(np.int64)
        guesses = np.empty(known.shape, np.int32)
        for own, k, (k1, k2), guess in zip(ids, known, known, guesses):
            model.next.take(k, out=guess, mode="clip")
            model.next[k1] = own
            model.next[k2] = own
        hits = guesses == ids[:, None]
        right, now = hits * np.int32(_RIGHT), model.right[:, :live]
        for r in right:
            change = (r - now) >> 5
            r[:] = now
            now += change
        guesses, hits, right = (x.swapaxes(0, 1) for x in (guesses, hits, right))
        start, size = model.shares(ids, guesses, hits, *_weights(right))
        unit, full, w = np.empty(size.shape, _U), np.empty(size.shape, bool), width[:live]
        for s, u, f in zip(size.astype(_U), unit, full):
            np.right_shift(w, _SHARES, out=u)
            np.multiply(u, s, out=w)
            np.less(w, _FULL, out=f)
            w <<= f * _WORD
        # Each step adds to the two words that are open at its time.
        unit *= start.astype(_U)
        passed = np.cumsum(full, axis=0, dtype=np.int32)
        open_word = (passed - full + at[:live] + np.arange(live) * room).ravel()
        np.add.at(words, open_word, (unit >> _WORD).ravel())
        np.add.at(words, open_word + 1, (unit & (_FULL - _U(1))).ravel())
        at[:live] += passed[-1]
        model.count(ids)
    over = words >> _WORD
    words &= _FULL - _U(1)
    words[:-1] += over[1:]
    carry = np.flatnonzero(words >= _FULL)
    while len(carry):
        words[carry] -= _FULL
        carry -= 1
        words[carry] += _U(1)
        carry = carry[words[carry] >= _FULL]
    out = [b""] * len(blocks)
    for lane, i in enumerate(order):
        steps = np.diff(found[lane][0], prepend=0).astype("<u4")
        alphabet = zlib.compress(steps.view(np.uint8).reshape(-1, 4).T.tobytes(), 1)  # lowest bytes first, as most others are 0
        head = np.array([len(blocks[i]), zlib.crc32(blocks[i].astype("<u4").tobytes()), len(alphabet)], "<u4").tobytes()
        out[i] = head + alphabet + words[lane * room : lane * room + at[lane] + 2].astype("<u4").tobytes()
    return out


def decode_blocks(coded: list[bytes]) -> list[np.ndarray]:
    """The ids of each coded block; a block that doesn't match its checksum raises an error."""
    heads = np.array([np.frombuffer(c[:12], "<u4") for c in coded], np.int64).reshape(-1, 3)
    order = np.argsort(-heads[:, 0], kind="stable")
    lengths = heads[order, 0]
    steps = [np.frombuffer(zlib.decompress(coded[i][12 : 12 + heads[i, 2]]), np.uint8).reshape(4, -1).T.copy().view("<u4").ravel() for i in order]
    alphabets = [np.cumsum(x, dtype=np.int32) for x in steps]
    data = [np.frombuffer(coded[i][12 + heads[i, 2] :], "<u4") for i in order]
    words = np.concatenate([*data, np.zeros(1, "<u4")]).astype(_U)
    at = np.cumsum([0, *map(len, data)])[:-1].astype(np.int64)
    model = _Mixture(np.array([len(a) for a in alphabets], np.int64))
    width, code = np.full(len(coded), ~_U(0)), words.take(at, mode="clip") << _WORD | words.take(at + 1, mode="clip")
    at += 2
    places = np.tile(model.start, (int(lengths.max(initial=0)) + 2, 1))
    ranks = model.rank.astype(np.uint16)  # small tables stay in the processor's caches
    for a, b, live in _stretches(lengths):
        if a % _REFRESH == 0:
            if a:
                model.refresh()
            slots = np.repeat(ranks[: model.ends[live - 1]], model.spans[: model.ends[live - 1]] & 32767)
        w, c, now, offset = width[:live], code[:live], model.right[:, :live], np.arange(live, dtype=np.int32) << _SCALE
        known, first, contexts = np.empty((2, live), np.int64), model.start[:live], model.contexts[:live]
        last, mark = model.marks(places[a : a + 2, :live])
        for before, ids in zip(places[a + 1 : b + 1, :live], places[a + 2 : b + 2, :live]):
            known[0] = before
            np.add(last >> 1 ^ mark, contexts, out=known[1])
            guesses = model.next.take(known)
            weight0, masses = _weights(now)
            w >>= _SHARES
            part = np.minimum(c // w, _U((1 << _SCALE + _WEIGHTS) - 1)).astype(np.int32)
            # Without the masses of both guesses, which lie where the shares of their ids start, order 0 is left.
            at1, at2 = (model.spans.take(guesses) >> 15) * weight0
            at2 += (guesses[0] < guesses[1]) * masses[0]
            part = np.maximum(np.minimum(part, at2), part - masses[1])
            part = np.maximum(np.minimum(part, at1), part - masses[0])
            part //= weight0
            np.minimum(part, (1 << _SCALE) - 1, out=part)  # damaged blocks stay within their own tables, too
            part += offset
            rank = slots.take(part).astype(np.int32)
            np.add(rank, first, out=ids)
            last, mark = mark, _marks(rank)
            hits = guesses == ids
            start, size = model.shares(ids, guesses, hits, weight0, masses)
            c -= w * start.astype(_U)
            w *= size.astype(_U)
            model.next[known[0]] = ids
            model.next[known[1]] = ids
            now += (hits * np.int32(_RIGHT) - now) >> 5
            out = np.flatnonzero(w < _FULL)
            w[out] <<= _WORD
            c[out] = c[out] << _WORD | words.take(at[out], mode="clip")
            at[out] += 1
        model.count(places[a + 2 : b + 2, :live])
    result = [np.empty(0, np.int32)] * len(coded)
    places = places[2:].T - model.start[:, None]
    for lane, i in enumerate(order):
        ids = alphabets[lane][places[lane, : lengths[lane]]] if lengths[lane] else result[i]
        if zlib.crc32(ids.astype("<u4").tobytes()) != heads[i, 1]:
            raise ValueError("a block of token ids doesn't match its checksum")
        result[i] = ids
    return result
