"""Exact token ids of many texts, with each distinct word encoded once.

Vocabularies of merges never join a letter or mark to white space after it, so
a text can be cut before white space and its parts encoded apart.  Parts are
found and numbered with whole-array operations, and a worker remembers the ids
of those it has met.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd

from crashcast.llm import hashing

PASS_BYTES = 1_000_000
#: Parts that a worker remembers, about, by the hashes of their bytes.
REMEMBERED = 1_500_000

Encode = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]


def before_white_space(data: np.ndarray) -> np.ndarray:
    """Where ASCII white space follows a character that is surely no white space, in any alphabet."""
    at = np.flatnonzero(hashing.SPACE[data])
    one, two, three = (np.where(at >= n, data[at - n], 0x20) for n in (1, 2, 3))
    # White space beyond ASCII begins with the bytes C2, E1, E2 or E3.
    return at[np.where(one < 0x80, ~hashing.SPACE[one], (two >= 0xC3) | (three >= 0xE4))]


def before_spaces(data: np.ndarray) -> np.ndarray:
    """Where a run of plain spaces begins; the character that stands for a space in pieces counts as one."""
    at = np.flatnonzero(data == 0x20)
    one, two = (np.where(at >= n, data[at - n], 0x20) for n in (1, 2))
    return at[(one != 0x20) & ~((one == 0x81) & (two == 0x96))]


def passes(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    """Ranges of ``texts`` to encode at a time: few distinct words for many, and bounded memory."""
    return hashing.passes(texts, PASS_BYTES)


class WordCache:
    """Encodes texts with ``encode``, which gets distinct parts and returns all their ids and how many each has."""

    def __init__(self, cuts: Callable[[np.ndarray], np.ndarray], encode: Encode):
        self.cuts, self.encode_parts, self.remembered = cuts, encode, REMEMBERED
        self.key, self.number = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.first, self.size = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after another, and how many each text has."""
        length = np.fromiter(map(len, texts), np.int64, len(texts))
        data = np.frombuffer(b"".join(texts), np.uint8)
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
        cut = np.zeros(len(data) + 1, bool)
        cut[self.cuts(data)] = cut[(np.cumsum(length) - length)[length > 0]] = cut[-1] = True
        edge = np.flatnonzero(cut)
        parts, key = pd.factorize(hashing.range_hash(hashing.running_hash(data), edge[:-1], edge[1:]))
        at = np.searchsorted(self.key, key)
        near = np.minimum(at, len(self.key) - 1)
        known = self.key[near] == key if len(self.key) else np.zeros(len(key), bool)
        number = np.where(known, self.number[near] if len(self.key) else 0, 0)
        ids, first, size, new = self.ids, self.first, self.size, np.flatnonzero(~known)
        if len(new):
            place = np.zeros(len(key), np.int64)
            place[parts[::-1]] = np.arange(len(parts))[::-1]
            joined = data.tobytes()
            spans = zip(edge[place[new]].tolist(), edge[place[new] + 1].tolist(), strict=True)
            more, sizes = self.encode_parts([joined[i:j].decode("utf-8", "surrogatepass") for i, j in spans])
            number[new] = len(size) + np.arange(len(new))
            first = np.concatenate([first, len(ids) + np.cumsum(sizes) - sizes])
            ids, size = np.concatenate([ids, more]), np.concatenate([size, sizes])
            if len(self.key) < self.remembered:  # frequent parts come early, so later ones can be forgotten again
                order = new[np.argsort(key[new])]
                self.number = np.insert(self.number, at[order], number[order])
                self.key = np.insert(self.key, at[order], key[order])
                self.ids, self.first, self.size = ids, first, size
        number = number[parts]
        upto = np.concatenate([[0], np.cumsum(size[number])])
        end = upto[np.searchsorted(edge, np.cumsum(length))]
        return ids[hashing.spread(first[number], size[number])], np.diff(end, prepend=0)


class ByteLevelEncoder(WordCache):
    """A byte-level vocabulary file of the tokenizers library; special tokens are never added."""

    def __init__(self, vocabulary: bytes, plain_specials: bool):
        """With ``plain_specials``, the names of special tokens are ordinary text where a text holds them."""
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_buffer(vocabulary)
        self.tokenizer.encode_special_tokens = plain_specials
        names = self.tokenizer.get_vocab()
        self.token_bytes = [b""] * (max(names.values()) + 1)
        spelt = {char: byte for byte, char in enumerate(byte_letters())}
        for name, i in names.items():
            self.token_bytes[i] = bytes(spelt[c] for c in name) if all(c in spelt for c in name) else name.encode()
        self.lengths = np.fromiter(map(len, self.token_bytes), np.int64, len(self.token_bytes))
        super().__init__(before_white_space, self._encode_parts)

    def _encode_parts(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # Parts that begin with white space and end without can be encoded as one text, which is faster.
        joins = np.fromiter((p[0] in " \t\n\v\f\r" and not p[-1].isspace() for p in parts), bool, len(parts))
        whole = "".join(p for p, j in zip(parts, joins, strict=True) if j)
        found = self.tokenizer.encode_batch_fast([whole, *(p for p, j in zip(parts, joins, strict=True) if not j)], add_special_tokens=False)
        together, *alone = (np.array(e.ids, np.int32) for e in found)
        ends = np.cumsum([len(p.encode("utf-8", "surrogatepass")) for p, j in zip(parts, joins, strict=True) if j])
        size = np.zeros(len(parts), np.int64)
        size[joins] = np.diff(np.searchsorted(np.cumsum(self.lengths[together]), ends, "right"), prepend=0)
        size[~joins] = [len(a) for a in alone]
        ids = np.zeros(size.sum(), np.int32)
        first = np.cumsum(size) - size
        ids[hashing.spread(first[joins], size[joins])] = together
        ids[hashing.spread(first[~joins], size[~joins])] = np.concatenate([*alone, np.zeros(0, np.int32)])
        return ids, size


def byte_letters() -> list[str]:
    """How byte-level vocabularies spell each byte: printable ones as themselves, the others from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class PieceEncoder(WordCache):
    """A SentencePiece model with byte fallback; texts must begin with the space that the model would add."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_proto=model)
        name = self.processor.id_to_piece
        self.token_bytes = [
            bytes([int(name(i)[3:5], 16)]) if self.processor.is_byte(i) else name(i).replace("▁", " ").encode()
            for i in range(self.processor.get_piece_size())
        ]
        self.lengths = np.fromiter(map(len, self.token_bytes), np.int64, len(self.token_bytes))
        self.space = self.processor.piece_to_id("▁")
        super().__init__(before_spaces, self._encode_parts)

    def _encode_parts(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = self.processor.encode([p[1:] for p in parts], num_threads=1)
        ids = [found or [self.space] for found in ids]
        size = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter((i for found in ids for i in found), np.int32, int(size.sum())), size
