"""Token ids of large texts by encoding each distinct piece of text once.

A tokenizer first cuts a text where the kind of character changes and then
encodes each part on its own. Cutting there beforehand leaves the tokens as
they are, and as most pieces recur, few have to be encoded.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from .words import LOWER, Words, runs, utf8

SPACE, LETTER, DIGIT, SIGN, QUOTE, WIDE = range(6)

KIND = np.full(256, SIGN, np.uint8)
KIND[[0x20, *range(0x09, 0x0E)]] = SPACE
KIND[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = LETTER
KIND[0x30:0x3A] = DIGIT
KIND[0x27] = QUOTE
KIND[0x80:] = WIDE

#: Neighbouring kinds between which every split pattern of the supported tokenizers cuts. A quote stays
#: with what follows (contractions), and characters beyond ASCII with their neighbours: they may be of any kind.
CUTS = np.zeros((6, 6), bool)
for _pair in ((LETTER, DIGIT), (LETTER, SIGN), (LETTER, QUOTE), (DIGIT, LETTER), (DIGIT, SIGN), (DIGIT, QUOTE),
              (SIGN, LETTER), (SIGN, DIGIT)):
    CUTS[_pair] = True
CUTS[LETTER:, SPACE] = True

#: Last bytes of white space beyond ASCII (U+0085, U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F,
#: U+3000) and the bytes before them. A cut after such a character could split a run of white space.
WIDE_SPACE_LAST = np.isin(np.arange(256), [*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF])
WIDE_SPACE_BEFORE = np.isin(np.arange(256), [0xC2, 0x80, 0x81, 0x9A])


def token_pieces(texts: pa.Array, special: Sequence[str] = (), spaceless: bool = False) -> Words:
    """Pieces of ``texts`` that can be encoded one by one.

    White space goes with the piece after it. With ``spaceless``, for
    tokenizers that lower-case texts and drop white space, it is left out and
    A-Z are lower-cased. A text that holds a ``special`` string is one piece.
    """
    data, offsets = utf8(texts)
    kind = KIND[data]
    starts = np.zeros(len(data), bool)
    starts[1:] = CUTS.ravel()[kind[:-1] * 6 + kind[1:]]
    wide = np.flatnonzero(starts[1:] & (kind[:-1] == WIDE)) + 1
    starts[wide[WIDE_SPACE_LAST[data[wide - 1]] & WIDE_SPACE_BEFORE[data[wide - 2]]]] = False
    kept = np.ones(len(data), bool)
    whole = np.zeros(len(texts), bool)
    for mark in special:
        whole |= pc.fill_null(pc.match_substring(texts, mark), False).to_numpy(zero_copy_only=False)
    whole = np.repeat(whole, np.diff(offsets))
    if spaceless:
        kept = (kind != SPACE) | whole
        starts[1:] |= kind[:-1] == SPACE
        data = np.where(whole, data, LOWER[data])
    starts &= ~whole
    starts[offsets[:-1][np.diff(offsets) > 0]] = True
    if spaceless:  # a text may begin with white space; its first word has a start of its own
        starts &= kept
    return runs(data, offsets, kept, starts)


class PieceEncoder:
    """Ids of text pieces, kept between batches for up to ``most`` distinct pieces.

    A piece is known by its 64-bit hash, in sorted arrays: a million of them
    take some 40 MB, a fifth of what a dict would.
    """

    def __init__(self, encode: Callable[[list[str]], list[Sequence[int]]], most: int = 1_000_000):
        self.encode, self.most = encode, most
        self.forget()

    def forget(self) -> None:
        self.hashes, self.numbers = np.empty(0, np.uint64), np.empty(0, np.int32)
        self.ids, self.ends = np.empty(0, np.int32), np.zeros(1, np.int64)

    def look_up(self, pieces: pa.Array) -> np.ndarray:
        """The number of each piece, for :meth:`lengths` and :meth:`tokens` until the next call."""
        coded = pieces.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, distinct), np.uint64, len(distinct))
        if len(self.hashes) + len(distinct) > self.most:
            self.forget()
        at = np.searchsorted(self.hashes, hashes)
        new = np.flatnonzero((at == len(self.hashes)) | (np.append(self.hashes, np.uint64(0))[at] != hashes))
        if len(new):
            found = self.encode([distinct[k] for k in new.tolist()])
            numbers = np.arange(len(self.hashes), len(self.hashes) + len(new), dtype=np.int32)
            order = np.argsort(hashes[new])
            at = np.searchsorted(self.hashes, hashes[new][order])
            self.hashes = np.insert(self.hashes, at, hashes[new][order])
            self.numbers = np.insert(self.numbers, at, numbers[order])
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])
            ids = np.fromiter(chain.from_iterable(found), np.int32, int(sizes.sum()))
            self.ids = np.concatenate([self.ids, ids])
        return self.numbers[np.searchsorted(self.hashes, hashes)][coded.indices.to_numpy()]

    def lengths(self, numbers: np.ndarray) -> np.ndarray:
        return self.ends[numbers + 1] - self.ends[numbers]

    def tokens(self, numbers: np.ndarray) -> np.ndarray:
        """The ids of the pieces, one after another."""
        sizes = self.lengths(numbers)
        before = np.cumsum(sizes) - sizes
        return self.ids[np.repeat(self.ends[numbers] - before, sizes) + np.arange(sizes.sum())]


def sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of ``values`` from each entry of ``first`` to the next."""
    total = np.concatenate([[0], np.cumsum(values)])
    return total[first[1:]] - total[first[:-1]]


class Vocabulary:
    """A tokenizer file: ``.json`` for the library tokenizers, ``.model`` for sentencepiece.

    Texts are encoded piece by piece where the tokenizer's own split pattern is
    one that :func:`token_pieces` knows, else as they are.
    """

    def __init__(self, path: str):
        self.special: tuple[str, ...] = ()
        self.cuts = self.spaceless = False
        if path.endswith(".model"):
            import sentencepiece

            self.model = sentencepiece.SentencePieceProcessor(model_file=path)
            encode = self._sentencepiece
        else:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a worker on each core
            from tokenizers import Tokenizer

            self.model = Tokenizer.from_file(path)
            self.special = tuple(t.content for t in self.model.get_added_tokens_decoder().values())
            settings = json.loads(self.model.to_str())
            first, change = settings["pre_tokenizer"] or {}, settings["normalizer"]
            byte_level = first.get("type") == "ByteLevel" and first["use_regex"] and not first["add_prefix_space"]
            parts = [x["type"] for x in (change or {}).get("normalizers", ())]
            self.spaceless = (parts == ["NFC", "Replace", "Lowercase"]
                              and first.get("pretokenizers", [{}])[0].get("behavior") == "Removed")
            self.cuts = byte_level and not change or self.spaceless
            encode = self._tokenizers
        self.pieces = PieceEncoder(encode, *[] if self.cuts else [0])

    def _tokenizers(self, texts: list[str]) -> list[Sequence[int]]:
        return [e.ids for e in self.model.encode_batch_fast(texts, add_special_tokens=False)]

    def _sentencepiece(self, texts: list[str]) -> list[Sequence[int]]:
        return self.model.encode(texts, num_threads=1)

    def look_up(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the pieces of all texts, and the number of pieces before each text."""
        if not self.cuts:
            return self.pieces.look_up(pc.fill_null(texts, "")), np.arange(len(texts) + 1)
        words = token_pieces(texts, self.special, self.spaceless)
        return self.pieces.look_up(words.array()), words.first


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    """The tokenizer at ``path``, loaded once in each Python worker."""
    return Vocabulary(path)
