"""N-best encoding of text into the pieces of a SentencePiece model, and exact decoding.

A segmentation scores the sum of its pieces' log-probabilities.  A forward
Viterbi pass gives the best score of every prefix; used as the estimate of what
lies ahead, it is exact for a search from the end backwards, so the search
pops complete segmentations best first.  Pieces of the models in use never
join letters with other characters, so a text falls into units, such as a word
with the space before it, that are segmented once and looked up from then on.
"""

from __future__ import annotations

import heapq
import math
import os
import re
from array import array
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashcast.llm.hashing import range_hash, running_hash, spread
from crashcast.llm.staging import add_fields, other_columns, one_per_worker, prepare_workers
from crashcast.sources.tables import read_table

MODEL = "piece_bpe_32k.model"
N_BEST = 3
#: Units remembered by a worker before it starts afresh.
REMEMBERED = 200_000
#: Units of up to SHORT bytes are segmented TOGETHER at a time, longer ones singly.
SHORT, TOGETHER = 64, 1024

#: Ways to cut text into units, finest first; the first that leaves all pieces whole is used.
UNITS = (r" *[^\W\d_]+| *(?:(?! )[\W\d_])+| +", r" *[^ ]+| +")

RESULT = (
    "score double, pieces array<int>, "
    "others array<struct<score: double, edits: array<struct<at: int, remove: int, pieces: array<int>>>>>"
)


def read_model(folder: str | None = None, name: str = MODEL) -> bytes:
    """A model file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


class PieceTable:
    """Finds pieces by the hash of their bytes, for whole arrays of hashes at once."""

    def __init__(self, pieces: dict[bytes, tuple[int, float]]):
        data = np.frombuffer(b"".join(pieces), np.uint8)
        size = np.fromiter(map(len, pieces), np.int64, len(pieces))
        end = np.cumsum(size)
        self.key = np.append(range_hash(running_hash(data), end - size, end), np.uint64(0))
        self.id = np.array([i for i, _ in pieces.values()] + [-1], np.int32)
        self.score = np.array([s for _, s in pieces.values()] + [-np.inf])
        self.lengths = sorted(set(size.tolist()) | {1})
        # Pieces that share a slot of the first table go to the second, and so on.
        self.slots, rest = [], np.arange(len(pieces))
        while len(rest):
            slots = np.full(1 << 18, -1, np.int32)
            at = self._slot(self.key[rest], len(self.slots))
            slots[at] = rest
            self.slots.append(slots)
            rest = rest[slots[at] != rest]

    @staticmethod
    def _slot(key: np.ndarray, table: int) -> np.ndarray:
        return (key >> np.uint64(46 - 12 * table % 46)) & np.uint64((1 << 18) - 1)

    def find(self, key: np.ndarray) -> np.ndarray:
        """The row of each key's piece, or -1."""
        found = np.full(key.shape, -1, np.int32)
        for i, slots in enumerate(self.slots):
            row = slots[self._slot(key, i)]
            np.copyto(found, row, where=self.key[row] == key)
        return found


class Segmenter:
    """Segments texts with one model and remembers the units it has met."""

    def __init__(self, pieces: dict[str, tuple[int, float]], byte_ids: list[int], n_best: int = N_BEST):
        """``pieces`` maps text, with plain spaces, to id and log-probability; ``byte_ids`` stand for single bytes."""
        self.pieces = {t.encode("utf-8"): x for t, x in pieces.items()}
        self.byte_ids, self.n_best = np.array(byte_ids, np.int32), n_best
        self.byte_score = min((s for _, s in pieces.values()), default=0.0) - 1
        self.units = next(p for p in map(re.compile, UNITS) if all(p.fullmatch(t) for t in pieces)).findall
        self.text = {i: t for t, (i, _) in self.pieces.items()} | {i: bytes([b]) for b, i in enumerate(byte_ids)}
        self.table = PieceTable(self.pieces)
        self.forget()

    @staticmethod
    def from_model(model: bytes, n_best: int = N_BEST) -> Segmenter:
        """Reads a unigram model, or a merge-based one, whose ranks are then taken as Zipf probabilities."""
        from sentencepiece import SentencePieceProcessor

        sp = SentencePieceProcessor(model_proto=model)
        usable = [
            (sp.id_to_piece(i).replace("▁", " "), i, sp.get_score(i))
            for i in range(sp.get_piece_size())
            if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i))
        ]
        usable = [x for x in usable if " " not in x[0][1:] or not x[0].strip(" ")]
        if all(s == round(s) for _, _, s in usable):
            norm = math.log(math.log(len(usable) + 1) + 0.577)
            # Runs of spaces have no rank of their own in such files; they count as the rarest pieces.
            usable = [(t, i, -math.log(1 - max(s, -len(usable))) - norm) for t, i, s in usable]
        return Segmenter({t: (i, s) for t, i, s in usable}, [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)], n_best)

    def forget(self) -> None:
        self.number: dict[str, int] = {}
        self.others: dict[int, list[tuple[float, tuple[int, ...]]]] = {}
        self.ids, self.first, self.size = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.score, self.gap, self.names = np.zeros(0), np.zeros(0), []

    def n_best_of(self, unit: str) -> list[tuple[float, tuple[int, ...]]]:
        """The best segmentations of one unit, best first, by the search from the end.

        What lies ahead is known exactly, so each open path stands for a
        segmentation with just the score that it promises.  No more paths than
        are still wanted need to stay open, and the search takes steps in
        proportion to the unit's length.
        """
        raw = unit.encode("utf-8", "surrogatepass")
        n, get = len(raw), self.pieces.get
        spelt, start = bytearray(n + 1), 0
        for char in unit:  # characters that are no piece are spelt byte by byte
            stop = start + len(char.encode("utf-8", "surrogatepass"))
            if raw[start:stop] not in self.pieces:
                spelt[start + 1 : stop + 1] = b"\1" * (stop - start)
            start = stop
        best = array("d", [0.0]) * (n + 1)

        def into(end: int) -> Iterator[tuple[int, float, int]]:
            for length in self.table.lengths:
                piece = get(raw[end - length : end]) if length <= end else None
                if piece:
                    yield end - length, piece[1], piece[0]
            if spelt[end]:
                yield end - 1, self.byte_score, int(self.byte_ids[raw[end - 1]])

        for end in range(1, n + 1):
            best[end] = max((best[i] + score for i, score, _ in into(end)), default=-math.inf)
        found: list[tuple[float, tuple[int, ...]]] = []
        order = count()
        paths = [(-best[n], next(order), n, 0.0, None)]
        while paths and len(found) < self.n_best:
            _, _, at, behind, path = paths.pop(0)
            if at == 0:
                ids = []
                while path:
                    ids.append(path[0])
                    path = path[1]
                found.append((behind, tuple(ids)))
                continue
            more = [(-(best[i] + score + behind), next(order), i, score + behind, (piece, path)) for i, score, piece in into(at)]
            paths = sorted(p for p in paths + more if p[0] < math.inf)[: self.n_best - len(found)]
        return found

    def _viterbi(self, units: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Best segmentations of many short units at once: ids, their number, scores, and what the second best costs.

        Another segmentation has some piece that the best lacks, so the second
        best is the best one through any such piece: the best score before it,
        its own, and the best after it.
        """
        n, size = len(units), np.fromiter(map(len, units), np.int64, len(units))
        width = int(size.max())
        data = np.frombuffer(b"".join(u.ljust(width, b"\0") for u in units), np.uint8)
        running, at = running_hash(data), np.arange(len(data))
        inside = (np.arange(width) < size[:, None]).ravel()
        starts = (data & 0xC0) != 0x80
        piece, spelt = {}, starts.copy()
        for length in self.table.lengths:
            if length <= width:
                row = np.full(len(data), -1, np.int32)
                ok = np.flatnonzero(starts & inside & (at % width + length <= np.repeat(size, width)))
                row[ok] = self.table.find(range_hash(running, at[ok], at[ok] + length))
                piece[length] = row
                char = np.where(data < 0x80, 1, np.where(data < 0xE0, 2, np.where(data < 0xF0, 3, 4)))
                spelt &= (char != length) | (row < 0)
        spelt = spelt[np.maximum.accumulate(np.where(starts, at, 0))] & inside
        one = np.where(spelt, self.byte_score, self.table.score[piece[1]])
        own = {k: np.ascontiguousarray((one if k == 1 else self.table.score[r]).reshape(n, width).T) for k, r in piece.items()}
        before, last = np.full((width + 1, n), -np.inf), np.zeros((width + 1, n), np.int64)
        after = np.full((width + 1, n), -np.inf)
        before[0], after[size, np.arange(n)] = 0, 0
        for end in range(1, width + 1):
            for length, score in own.items():
                if length <= end:
                    new = before[end - length] + score[end - length]
                    better = new > before[end]
                    before[end][better], last[end][better] = new[better], length
        for start in range(width - 1, -1, -1):
            for length, score in own.items():
                if start + length <= width:
                    np.maximum(after[start], after[start + length] + score[start], out=after[start])
        # Walk back along the best path; its pieces are then taken out of the running for the second best.
        rows, pos, ids, unit = np.arange(n), size.copy(), [], []
        through = {k: before[: width + 1 - k] + s[: width + 1 - k] + after[k:] for k, s in own.items()}
        while len(rows):
            length = last[pos, rows]
            pos = pos - length
            flat, chosen = rows * width + pos, np.zeros(len(rows), np.int32)
            for k, row in piece.items():
                this = length == k
                chosen[this] = self.table.id[row[flat[this]]]
                through[k][pos[this], rows[this]] = -np.inf
            byte = (length == 1) & spelt[flat]
            chosen[byte] = self.byte_ids[data[flat[byte]]]
            ids.append(chosen)
            unit.append(rows)
            rows, pos = rows[pos > 0], pos[pos > 0]
        ids, unit = np.concatenate(ids)[::-1], np.concatenate(unit)[::-1]
        second = np.max([t.max(0) for t in through.values()], axis=0)
        score = before[size, np.arange(n)]
        return ids[np.argsort(unit, kind="stable")], np.bincount(unit, minlength=n), score, score - second

    def _learn(self, units: list[str]) -> None:
        """Segments units that have not been met."""
        raw = [u.encode("utf-8", "surrogatepass") for u in units]
        order = sorted(range(len(raw)), key=lambda i: len(raw[i]))
        short = [i for i in order if len(raw[i]) <= SHORT]
        parts = [self._viterbi([raw[i] for i in short[k : k + TOGETHER]]) for k in range(0, len(short), TOGETHER)]
        for k, i in enumerate(order[len(short) :], len(self.names) + len(short)):
            (score, ids), *others = self.n_best_of(units[i])
            self.others[k] = [(0.0, None), *((score - s, x) for s, x in others)]
            gap = score - others[0][0] if others else np.inf
            parts.append((np.array(ids, np.int32), np.array([len(ids)]), np.array([score]), np.array([gap])))
        for i in order:
            self.number[units[i]] = len(self.names)
            self.names.append(units[i])
        ids, size, score, gap = (np.concatenate(x) for x in zip(*parts, strict=True))
        self.first = np.concatenate([self.first, len(self.ids) + np.cumsum(size) - size])
        self.ids, self.size = np.concatenate([self.ids, ids]), np.concatenate([self.size, size])
        self.score, self.gap = np.concatenate([self.score, score]), np.concatenate([self.gap, gap])

    def _ways(self, k: int) -> list[tuple[float, tuple[int, ...] | None]]:
        """What unit k's segmentations cost beyond the best, which is None."""
        if k not in self.others:
            best = tuple(self.ids[self.first[k] : self.first[k] + self.size[k]].tolist())
            rest = [(float(self.score[k]) - s, x) for s, x in self.n_best_of(self.names[k]) if x != best]
            self.others[k] = [(0.0, None), *rest[: self.n_best - 1]]
        return self.others[k]

    def encode(self, texts: list[str]) -> Iterator[tuple[float, np.ndarray, list[dict]]]:
        """For each text the best score and ids, and the next best as edits of the best.

        A text's n best segmentations differ from the best only in the n - 1
        units whose second choice costs least.
        """
        for start in range(0, len(texts), 500):
            if len(self.names) > REMEMBERED:
                self.forget()
            cut = [self.units(" " + t) for t in texts[start : start + 500]]
            new = list({u for units in cut for u in units if u not in self.number})
            if new:
                self._learn(new)
            for units in cut:
                yield self._encode(np.fromiter(map(self.number.__getitem__, units), np.int64, len(units)))

    def _encode(self, units: np.ndarray) -> tuple[float, np.ndarray, list[dict]]:
        size, score = self.size[units], float(self.score[units].sum())
        ids = self.ids[spread(self.first[units], size)]
        start = np.cumsum(size) - size
        choices: list[tuple[float, list]] = [(0.0, [])]
        for k in sorted(np.argsort(self.gap[units], kind="stable")[: self.n_best - 1]):
            both = (
                (cost + more, edits if way is None else [*edits, (int(start[k]), int(size[k]), way)])
                for cost, edits in choices
                for more, way in self._ways(int(units[k]))
            )
            choices = heapq.nsmallest(self.n_best, both, key=lambda x: x[0])
        others = [
            {"score": score - cost, "edits": [{"at": a, "remove": n, "pieces": list(w)} for a, n, w in edits]}
            for cost, edits in choices[1:]
        ]
        return score, ids, others

    def decode(self, ids: list[int] | np.ndarray) -> str:
        """The text that was encoded, character by character."""
        return b"".join(map(self.text.__getitem__, ids)).decode("utf-8", "surrogatepass")[1:]


def apply_edits(pieces: list[int], edits: list[dict]) -> list[int]:
    """Another segmentation, spelt out from the best one and its edits."""
    out = list(pieces)
    for edit in sorted(edits, key=lambda e: -e["at"]):
        out[edit["at"] : edit["at"] + edit["remove"]] = edit["pieces"]
    return out


@one_per_worker
def _segmenter(model: bytes, n_best: int) -> Segmenter:
    return Segmenter.from_model(model, n_best)


def encode_pieces(docs: DataFrame, model: bytes, n_best: int = N_BEST) -> DataFrame:
    """Adds ``score``, ``pieces`` and ``others`` (the next best segmentations), replacing columns of these names.

    An empty text is encoded as its leading space; a null text has nulls.
    Repeated rows are encoded each; of segmentations that score the same, any
    may come first.
    """
    prepare_workers(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)  # one model file, of fixed size

    @F.pandas_udf(RESULT)
    def encode(column: pd.Series) -> pd.DataFrame:
        encoded = _segmenter(shared.value, n_best).encode([t for t in column if isinstance(t, str)])
        rows = [next(encoded) if isinstance(t, str) else (None, None, None) for t in column]
        return pd.DataFrame(rows, columns=["score", "pieces", "others"])

    return add_fields(docs, encode(F.col("text")), "score", "pieces", "others")


def decode_pieces(encoded: DataFrame, model: bytes) -> DataFrame:
    """Adds ``text`` again from ``pieces``; null for null."""
    prepare_workers(encoded.sparkSession)
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def decode(column: pd.Series) -> pd.Series:
        segmenter = _segmenter(shared.value, 1)
        return pd.Series([None if ids is None else segmenter.decode(ids) for ids in column], dtype=object)

    kept = other_columns(encoded, "text")
    return encoded.select(*kept, decode(F.col("pieces")).alias("text"))


def run_encode_pieces(spark: SparkSession, base: str) -> DataFrame:
    """The best segmentations of all stored documents."""
    docs = read_table(spark, base, "documents")
    return encode_pieces(docs, read_model()).select("doc_id", "score", "pieces", "others")
