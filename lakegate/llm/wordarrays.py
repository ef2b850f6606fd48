"""The words of many texts as arrays, so that whole blocks of texts are handled at once.

A word is a run of bytes other than the six ASCII white-space characters
(space, tab, line feed, vertical tab, form feed, carriage return), unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


@dataclass
class WordArrays:
    data: np.ndarray  #: bytes of all texts, one after the other
    offsets: np.ndarray  #: where each text begins in ``data``, and the end of the last
    start: np.ndarray  #: first byte of each word
    end: np.ndarray  #: byte after each word
    first: np.ndarray  #: index of each text's first word, and the number of words

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def row(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def passage(self, first: int, count: int) -> str:
        """The text from a word on that holds ``count`` words."""
        return self.data[self.start[first] : self.end[first + count - 1]].tobytes().decode()

    def _letters(self) -> tuple[np.ndarray, np.ndarray]:
        """The places in ``data`` of all words' bytes, and where each word begins among them, with the end of the last."""
        length = self.end - self.start
        begins = np.concatenate(([0], np.cumsum(length)))
        return np.repeat(self.start - begins[:-1], length) + np.arange(begins[-1]), begins

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word: a sum of its bytes times a pseudo-random factor for each position."""
        length = self.end - self.start
        if not len(length):
            return np.zeros(0, np.uint64)
        kept, begins = self._letters()
        place = kept - np.repeat(self.start, length)
        factors = mixed(np.arange(1, length.max() + 1, dtype=np.uint64))
        products = (self.data[kept].astype(np.uint64) + np.uint64(1)) * factors[place]
        return mixed(np.add.reduceat(products, begins[:-1]))

    def numbers(self) -> np.ndarray:
        """A number for each word, from 0; the same for equal words only."""
        kept, begins = self._letters()
        buffers = [None, pa.py_buffer(begins.astype(np.int64)), pa.py_buffer(self.data[kept])]
        words = pa.Array.from_buffers(pa.large_binary(), len(self.start), buffers)
        return words.dictionary_encode().indices.to_numpy()


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values (the finalizer of the SplitMix generator)."""
    x = x + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column without nulls, and the texts' offsets in them."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    body = texts.buffers()[2]
    data = np.frombuffer(body, np.uint8)[offsets[0] : offsets[-1]] if body is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def word_arrays(texts: pa.Array) -> WordArrays:
    data, offsets = text_bytes(texts)
    inside = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], inside[:-1])) if len(data) else inside
    after = np.concatenate((inside[1:], [False])) if len(data) else inside
    start = np.flatnonzero(inside & (~before | edge[:-1]))
    end = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return WordArrays(data, offsets, start, end, np.searchsorted(start, offsets))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` consecutive word hashes, by its first word; shorter tails have none."""
    if len(words) < size:
        return np.zeros(0, np.uint64)
    total, have, block, width, power = None, 0, words, 1, 0x9FB21C651E98DF25
    rest = size
    while True:  # blocks of doubling width; those in the binary form of ``size`` are joined
        if rest & 1:
            count = len(words) - have - width + 1
            part = block[have : have + count]
            total = part if total is None else total[:count] * np.uint64(power) + part
            have += width
        rest >>= 1
        if not rest:
            return mixed(total[: len(words) - size + 1])
        block = block[:-width] * np.uint64(power) + block[width:]
        width, power = 2 * width, power * power % 2**64
