"""Token ids of many texts at once, encoded by the tokenizers library.

Texts hold the same words again and again. So a batch of texts is cut into words
by array operations, its different words are found by Arrow, and only those not
met before go to the library's model, many in one call. The ids of a text are
those of its words, end to end.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from tokenizers.pre_tokenizers import Split

from roadmetrics.llm.bpe import Tokenizer, byte_characters

_LETTER, _NUMBER, _OTHER, _SPACE, _END = range(5)
_PORTION = 10_000  # new words in a call of the library

# Beyond these bounds, only the words of the present texts are remembered.
_CACHE_WORDS = 400_000
_CACHE_IDS = 4_000_000


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """The kind of each character."""
    kinds, every = np.full(0x110000, _OTHER, np.uint8), "".join(map(chr, range(0x110000)))
    for kind, name in ((_LETTER, "L"), (_NUMBER, "N"), (_SPACE, "White_Space")):
        for run in regex.finditer(rf"\p{{{name}}}+", every):
            kinds[run.start() : run.end()] = kind
    return kinds


def word_starts(codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where words start, as ``bpe.WORDS`` splits texts; the character at each of ``ends`` closes a text.

    ``codes`` are the code points of all texts. Each closing character is a word of its own.
    """
    kinds = _kinds().take(codes)
    kinds[ends] = _END
    start = np.ones(len(codes), bool)
    np.not_equal(kinds[1:], kinds[:-1], out=start[1:])
    # The last white space before a word stands apart from the rest; a plain space belongs to the word.
    follows = (kinds[:-1] == _SPACE) & (kinds[1:] < _SPACE)
    start[:-1] |= follows
    start[1:] &= ~(follows & (codes[:-1] == 32))
    start[ends] = True
    start[ends[:-1] + 1] = True
    quotes = np.flatnonzero(codes == ord("'"))
    quotes = quotes[start[quotes] & (kinds[quotes] != _END)]
    one, two = codes[quotes + 1], codes[np.minimum(quotes + 2, len(codes) - 1)]
    short = np.isin(one, [ord(c) for c in "stmd"])
    long = np.logical_or.reduce([(one == ord(a)) & (two == ord(b)) for a, b in ("re", "ve", "ll")])
    start[quotes[short | long] + 1] = False
    start[quotes[short] + 2] = True
    start[quotes[long] + 3] = True
    return np.flatnonzero(start)


class BatchEncoder:
    """A byte-level vocabulary file, with the ids of words met before."""

    def __init__(self, path: str):
        own = Tokenizer(path)
        self.special, self.split = own.special, own.split
        model = tokenizers.Tokenizer.from_file(path).model
        self.library = tokenizers.Tokenizer(model)
        self.library.pre_tokenizer = Split("\n", "removed")  # no byte has this letter
        self.letters = np.zeros(256, "<u4")
        for letter, byte in byte_characters().items():
            self.letters[byte] = ord(letter)
        self.sizes = np.zeros(max(own.ids) + 1, np.int64)
        self.sizes[own.ids] = [len(label) for label in own.labels]
        self.words = pa.array([], pa.large_string())
        self.ids, self.first, self.count = np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.int64)

    def encode(self, texts: list[str], end: int | None = None) -> list[np.ndarray]:
        """Token ids of whole texts, each followed by ``end``, if given; special strings in them become their ids."""
        if not texts:
            return []
        # Each piece of text is closed by a character that stands for one id or none.
        pieces, closing, last = [], [], []
        for text in texts:
            if self.split and any(s in text for s in self.special):
                *parts, text = self.split.split(text)
                pieces += parts[::2]
                closing += [self.special[s] for s in parts[1::2]]
            pieces.append(text)
            closing.append(-1 if end is None else end)
            last.append(len(pieces) - 1)
        joined = "\0".join(pieces) + "\0"
        data = np.frombuffer(joined.encode(), np.uint8)
        codes = data if len(data) == len(joined) else np.frombuffer(joined.encode("utf-32-le"), "<u4")
        ends = np.cumsum([len(p) + 1 for p in pieces]) - 1
        starts = word_starts(codes, ends)
        places = starts if codes is data else np.flatnonzero((data & 0xC0) != 0x80)[starts]
        words = pa.Array.from_buffers(pa.large_string(), len(places), [None, pa.py_buffer(np.append(places, len(data))), pa.py_buffer(data)]).dictionary_encode()
        number = self._numbers(words.dictionary)[words.indices.to_numpy()]
        first, count = self.first[number], self.count[number]
        closes = np.searchsorted(starts, ends)
        first[closes] = len(self.ids) + np.arange(len(ends))
        count[closes] = np.array(closing) >= 0
        stops = np.cumsum(count)
        places = np.repeat(first - stops + count, count)
        places += np.arange(len(places))
        ids = np.append(self.ids, np.array(closing, np.int32))[places]
        return np.split(ids, stops[closes[last]][:-1])

    def _numbers(self, words: pa.Array) -> np.ndarray:
        """The number of each different word, whose ids are then known."""
        numbers = pc.fill_null(pc.index_in(words, self.words), -1).to_numpy(zero_copy_only=False).astype(np.int64)
        if len(self.words) > _CACHE_WORDS or len(self.ids) > _CACHE_IDS:
            kept = np.flatnonzero(numbers >= 0)
            old = numbers[kept]
            numbers[kept] = np.arange(len(kept))
            first, self.count = self.first[old], self.count[old]
            self.first = np.cumsum(self.count) - self.count
            self.ids = self.ids[np.repeat(first - self.first, self.count) + np.arange(self.count.sum())]
            self.words = words.take(pa.array(kept))
        new = np.flatnonzero(numbers < 0)
        if len(new):
            numbers[new] = np.arange(len(new)) + len(self.words)
            unknown = words.take(pa.array(new))
            found = [self._encode(unknown[a : a + _PORTION]) for a in range(0, len(new), _PORTION)]
            count = np.concatenate([c for _, c in found])
            self.first = np.append(self.first, len(self.ids) + np.cumsum(count) - count)
            self.count = np.append(self.count, count)
            self.ids = np.concatenate([self.ids, *(ids for ids, _ in found)])
            self.words = pa.concat_arrays([self.words, unknown])
        return numbers

    def _encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of new words, end to end, and how many each has."""
        _, offsets, data = words.buffers()
        offsets = np.frombuffer(offsets, np.int64)[words.offset : words.offset + len(words) + 1]
        letters = self.letters[np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]]
        ends = offsets[1:] - offsets[0]
        text = np.insert(letters, ends, ord("\n")).tobytes().decode("utf-32-le")
        ids = np.array(self.library.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.int32)
        reached = np.cumsum(self.sizes[ids])
        if reached[-1] != ends[-1]:
            raise ValueError("the vocabulary lacks a byte of the text")
        return ids, np.diff(np.searchsorted(reached, ends) + 1, prepend=0)
