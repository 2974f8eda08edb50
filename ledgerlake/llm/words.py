"""Words of whole Arrow text columns as 64-bit hashes, computed with numpy.

Separators are single ASCII bytes, so words are cut on the UTF-8 bytes
directly: no text is decoded and no word becomes a Python object.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are taken in blocks of about this many bytes, so temporary arrays stay small; a longer text is one block.
BLOCK_BYTES = 2 << 20


class Alphabet(NamedTuple):
    """What each of the 256 bytes is to a word."""

    folded: np.ndarray  # the byte with A-Z lower-cased
    kind: np.ndarray  # 0 separates words; a change of kind also ends a word


def alphabet(*kinds: str, others: int) -> Alphabet:
    """Bytes in the first string get kind 0, those in the next kind 1, and so on; all others get ``others``."""
    folded, kind = np.arange(256, dtype=np.uint8), np.full(256, others, dtype=np.uint8)
    folded[65:91] += 32
    for k, characters in enumerate(kinds):
        kind[[ord(c) for c in characters]] = k
    return Alphabet(folded, kind)


_LETTERS = "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
_REST = "".join(c for c in map(chr, range(128)) if c not in _LETTERS)
# Words are runs of anything but white space: [^\x20\x09-\x0D]+
SPACED = alphabet(" \t\n\v\f\r", others=1)
# Words are runs of digits, letters and non-ASCII characters: [^\x00-\x2F\x3A-\x60\x7B-\x7F]+ after lower-casing A-Z
ALPHANUMERIC = alphabet(_REST, others=1)
# As before, and runs of punctuation are words of their own
PUNCTUATED = alphabet(" \t\n\v\f\r", "".join(c for c in _REST if c not in " \t\n\v\f\r"), others=2)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers (in place)."""
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


_OF_BYTE = mix(np.arange(1, 257, dtype=np.uint64))
_OF_PLACE = mix(np.arange(1000, 1000 + 4096, dtype=np.uint64)) | np.uint64(1)


def _places(n: int) -> np.ndarray:
    global _OF_PLACE
    if n > len(_OF_PLACE):
        _OF_PLACE = mix(np.arange(1000, 1000 + 2 * n, dtype=np.uint64)) | np.uint64(1)
    return _OF_PLACE


class Words(NamedTuple):
    """The words of some consecutive texts."""

    first: int  # row of the first text
    data: np.ndarray  # the texts' bytes
    texts: np.ndarray  # where each text begins in data, and the end
    rows: np.ndarray  # index of each text's first word, and the number of words
    starts: np.ndarray  # where each word begins in data
    ends: np.ndarray  # where it ends (exclusive)
    hashes: np.ndarray  # uint64


def word_blocks(column: pa.Array, letters: Alphabet = SPACED) -> Iterator[Words]:
    """The words of every text in ``column``, block by block; a null text has none."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(at, at[first] + BLOCK_BYTES, side="right")) - 1)
        yield _words(first, data[at[first] : at[last]], at[first : last + 1] - at[first], letters)
        first = last


def _words(first: int, data: np.ndarray, texts: np.ndarray, letters: Alphabet) -> Words:
    kind = letters.kind[data]
    edge = np.ones(len(data) + 1, dtype=bool)
    edge[1:-1] = kind[1:] != kind[:-1]
    edge[texts] = True
    inside = kind != 0
    begins, stops = inside & edge[:-1], inside & edge[1:]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    if len(starts):
        length = ends - starts
        before = np.concatenate(([0], np.cumsum(length)[:-1]))
        place = np.arange(int(length.sum())) - np.repeat(before, length)
        value = _OF_BYTE[letters.folded[data[inside]]] * _places(int(length.max()))[place]
        hashes = mix(np.add.reduceat(value, before) + length.astype(np.uint64))
    else:
        hashes = np.zeros(0, dtype=np.uint64)
    return Words(first, data, texts, np.searchsorted(starts, texts), starts, ends, hashes)


_OF_TURN = mix(np.arange(77, 77 + 64, dtype=np.uint64)) | np.uint64(1)


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` words, texts' borders ignored; one entry for each first word with n - 1 after it."""
    count = max(0, len(hashes) - n + 1)
    total = np.full(count, n, dtype=np.uint64)
    for k in range(n):
        total += hashes[k : k + count] * _OF_TURN[k % 64]
    return mix(total)
