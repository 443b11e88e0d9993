"""PartEnum signatures for sets of hashed features and a Jaccard threshold.

Sets fall into bands by size. Two sets of Jaccard similarity t or more whose
larger one lies in a band of largest size r differ in at most
k = 2r(1-t)/(1+t) elements. The feature domain is dealt into a few more than
k partitions; k differences can't touch all of them, so the two sets are equal
in at least one partition, and the hash of that part is a signature that both
have. A set joins its own band and every larger one in which a partner may
lie.

A part that is empty in both sets is equal too, but says nothing. A set with
more non-empty partitions than it can have differences to any partner needs no
such signature: any partner equals it in a non-empty partition. The few other
sets also give the signatures of their empty partitions, so no pair is lost.
"""

from __future__ import annotations

import numpy as np

from roadmetrics.llm.words import mix

GROWTH = 1.6
SPARE = 6


class Bands:
    """Size bands and their partition counts for a threshold of ``percent``."""

    def __init__(self, percent: int, largest: int):
        if not 1 <= percent <= 100:
            raise ValueError("percent must lie between 1 and 100")
        self.percent = percent
        first, last = [1], []
        while first[-1] <= largest * 100 // percent:
            last.append(max(first[-1], int(first[-1] * GROWTH)))
            first.append(last[-1] + 1)
        self.first = np.array(first[:-1], np.int64)
        self.last = np.array(last, np.int64)
        self.differences = self.most_differences(self.last, self.last)
        self.parts = np.where(self.differences > 0, (self.differences * 27) // 25 + SPARE, 0)

    def most_differences(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Elements that lie in one set only, at most, for similar sets of these sizes."""
        return (a + b) * (100 - self.percent) // (100 + self.percent)


def signatures(shingles: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Signatures of each set, the index of the set each belongs to, its band and spare.

    ``shingles`` holds the sets end to end. The spare says how many of a set's
    signatures in a band can be left out without losing a partner, if all sets
    leave out those of the largest groups first: a similar pair shares more
    signatures than either has to spare, so both keep the rarest of these.
    Bands in which similar sets are equal give none: equal sets are found by
    comparing whole sets.
    """
    if not len(shingles):
        return _none()
    bands = Bands(percent, int(sizes.max()))
    spread = mix(shingles ^ np.uint64(0x5851F42D4C957F2D))
    high = spread >> np.uint64(32)
    own = np.searchsorted(bands.last, sizes)
    out, sets, joined, spares = [], [], [], []
    for step in range(len(bands.first)):
        band = own + step
        inside = (sizes > 0) & (band < len(bands.first))
        band = np.minimum(band, len(bands.first) - 1)
        inside &= (sizes * 100 >= percent * bands.first[band]) | (step == 0)
        if step and not inside.any():
            break
        parts = np.where(inside, bands.parts[band], 0)
        if not parts.any():
            continue
        slots = np.cumsum(parts)
        chosen = np.repeat(parts > 0, sizes)
        slot = ((high[chosen] * np.repeat(parts, np.where(parts > 0, sizes, 0)).astype(np.uint64)) >> np.uint64(32)).astype(np.int64)
        slot += np.repeat(slots - parts, np.where(parts > 0, sizes, 0))
        content = np.zeros(slots[-1], np.uint64)
        np.add.at(content, slot, spread[chosen])
        filled = np.bincount(slot, minlength=slots[-1]) > 0
        owner = np.repeat(np.arange(len(sizes)), parts)
        partner = np.minimum(bands.last[band], sizes * 100 // percent)
        spare = np.bincount(owner[filled], minlength=len(sizes)) - bands.most_differences(sizes, partner) - 1
        keep = filled | (spare < 0)[owner]
        place = np.arange(slots[-1]) - np.repeat(slots - parts, parts) + (band[owner] << 40)
        out.append(mix(content[keep] + mix(place[keep].astype(np.uint64) + np.uint64(1))))
        sets.append(owner[keep])
        joined.append(band[owner[keep]])
        spares.append(np.maximum(spare, 0)[owner[keep]])
    return tuple(map(np.concatenate, (out, sets, joined, spares))) if out else _none()


def _none() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    return np.empty(0, np.uint64), *(np.empty(0, np.int64) for _ in range(3))
