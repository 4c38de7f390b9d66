"""Words of many texts at once, found on the UTF-8 bytes of an Arrow column.

Separators are ASCII characters, so a word is a run of bytes and whole columns
can be split with a few numpy passes, without a Python object for each word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 4 << 20

#: Bytes of words that end at ASCII white space.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

#: Bytes of words made of ASCII letters and digits and of all characters beyond ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

#: Bytes with A-Z lower-cased.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


class Words(NamedTuple):
    """The words of some texts, one after another."""

    bytes: np.ndarray  # of all words, without separators
    offsets: np.ndarray  # of each word in ``bytes``, and the end
    first: np.ndarray  # number of words before each text, and of all words

    def array(self) -> pa.Array:
        return pa.LargeStringArray.from_buffers(
            len(self.offsets) - 1, pa.py_buffer(self.offsets), pa.py_buffer(self.bytes))

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of ``texts`` and the offset of each text, and the end; a null text is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def runs(data: np.ndarray, offsets: np.ndarray, kept: np.ndarray, starts: np.ndarray) -> Words:
    """Words that consist of the ``kept`` bytes and begin where ``starts`` is true."""
    at = np.flatnonzero(starts)
    before = np.cumsum(kept)
    ends = before[-1:] if len(before) else np.zeros(1, np.int64)
    return Words(data[kept], np.concatenate([before[at] - 1, ends]).astype(np.int64), np.searchsorted(at, offsets))


def split_words(texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE, lower: bool = False) -> Words:
    """Maximal runs of ``word_bytes`` in each text, with A-Z lower-cased if asked for."""
    data, offsets = utf8(texts)
    if lower:
        data = LOWER[data]
    kept = word_bytes[data]
    starts = kept.copy()
    starts[1:] &= ~kept[:-1]
    begins = offsets[:-1][np.diff(offsets) > 0]
    starts[begins] = kept[begins]
    return runs(data, offsets, kept, starts)


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word."""
    coded = words.array().dictionary_encode()
    distinct = np.fromiter((xxhash.xxh64_intdigest(w) for w in coded.dictionary.to_pylist()),
                           np.uint64, len(coded.dictionary))
    return distinct[coded.indices.to_numpy()]


def byte_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """``texts`` cut between rows into slices of about ``size`` bytes; a longer text is alone or last."""
    before = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    cuts = np.flatnonzero(np.diff(before // size)) + 1
    for start, end in zip([0, *cuts], [*cuts, len(texts)]):
        yield texts.slice(start, end - start)


def in_slices(one: Callable[[pa.Array], pa.Array], size: int = SLICE_BYTES):
    """An Arrow function over batches of any size that calls ``one`` on slices of bounded size."""

    def over(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.concat_arrays([one(part) for part in byte_slices(texts, size)])

    return over
