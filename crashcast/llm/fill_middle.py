"""Rearranges documents so that a model learns to fill in a missing middle.

A document is a piece table: descriptors of spans in two buffers that never
change, its text and the sentinels.  Cutting splits descriptors, an arrangement
puts them in another order with sentinels between, and the inverse order
restores the text.  Text is copied once, when the result is written out, and
checksums are taken along the descriptors without a copy.

The cuts and the form of a document follow from its id alone, so a rerun or
another cluster gives the same result.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashcast.llm.staging import add_fields, prepare_workers
from crashcast.sources.tables import read_table

SENTINELS = b"<P><S><M>"
PREFIX, SUFFIX, MIDDLE = ((1, at, at + 3) for at in (0, 3, 6))
#: Percentage of documents that are rearranged, and of those, how many begin with the suffix.
REARRANGED, SUFFIX_FIRST = 90, 20

LETTER = np.zeros(256, bool)
LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True

Piece = tuple[int, int, int]


@dataclass
class PieceTable:
    """Pieces (buffer, start, end) in order; buffer 0 is the text, buffer 1 the sentinels."""

    text: bytes
    pieces: list[Piece]

    @staticmethod
    def of(text: bytes) -> PieceTable:
        return PieceTable(text, [(0, 0, len(text))])

    def split(self, *places: int) -> PieceTable:
        """Cuts pieces of the text at these places in it, given in ascending order; every cut adds a piece."""
        pieces, rest = [], list(places)
        for buffer, start, end in self.pieces:
            while rest and buffer == 0 and start <= rest[0] <= end:
                pieces.append((0, start, rest[0]))
                start = rest.pop(0)
            pieces.append((buffer, start, end))
        return PieceTable(self.text, pieces)

    def arrange(self, *order: int | Piece) -> PieceTable:
        """The pieces with these numbers, and other pieces given whole, in this order."""
        return PieceTable(self.text, [self.pieces[x] if isinstance(x, int) else x for x in order])

    def spans(self) -> list[memoryview]:
        buffers = memoryview(self.text), memoryview(SENTINELS)
        return [buffers[b][start:end] for b, start, end in self.pieces]

    def write(self) -> bytes:
        return b"".join(self.spans())

    def sha256(self) -> str:
        found = hashlib.sha256()
        for span in self.spans():
            found.update(span)
        return found.hexdigest()


def unit_starts(text: bytes) -> np.ndarray:
    """Where units start: runs of the letters A-Z and a-z, and all other characters singly."""
    data = np.frombuffer(text, np.uint8)
    letter = LETTER[data]
    inside = letter & np.concatenate([[False], letter[:-1]])[: len(letter)]
    return np.flatnonzero(~inside & ((data & 0xC0) != 0x80))


def has_sentinel(text: bytes) -> bool:
    return any(SENTINELS[i : i + 3] in text for i in (0, 3, 6))


def rearrange(doc_id: int | None, text: bytes, seed: int = 1) -> tuple[int, str, PieceTable, PieceTable | None]:
    """Number of units, form, result, and the text cut in three (None if its form is ``plain``)."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    starts, whole = unit_starts(text), PieceTable.of(text)
    n = len(starts)
    if not n or h[2] % 100 >= REARRANGED or has_sentinel(text):
        return n, "plain", whole, None
    edges = [int(starts[k]) if k < n else len(text) for k in sorted((h[0] % (n + 1), h[1] % (n + 1)))]
    cut = whole.split(*edges)
    if h[3] % 100 < SUFFIX_FIRST:
        return n, "spm", cut.arrange(SUFFIX, 2, PREFIX, 0, MIDDLE, 1), cut
    return n, "psm", cut.arrange(PREFIX, 0, SUFFIX, 2, MIDDLE, 1), cut


def restore(output: bytes, form: str) -> PieceTable:
    """The text behind a result, as pieces of the result; needs nothing but the result and its form."""
    whole = PieceTable.of(output)
    if form == "plain":
        return whole
    second = output.index(b"<P>" if form == "spm" else b"<S>", 3)
    third = output.index(b"<M>", second)
    cut = whole.split(3, second, second + 3, third, third + 3)
    return cut.arrange(3, 5, 1) if form == "spm" else cut.arrange(1, 5, 3)


def _characters(span: memoryview) -> int:
    return int(((np.frombuffer(span, np.uint8) & 0xC0) != 0x80).sum())


def fill_in_middle(docs: DataFrame, seed: int = 1) -> DataFrame:
    """Adds n (units), form, prefix_chars, middle_chars, output and output_sha256, replacing such columns.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or
    ``plain``: left as it is, which also holds for texts that are null, empty or
    contain a sentinel.  A null text gives an empty output.  Rows that repeat
    an id are cut alike; a null id is an id of its own.
    """
    prepare_workers(docs.sparkSession)
    added = "n long, form string, prefix_chars long, middle_chars long, output string, output_sha256 string"
    names = [field.split()[0] for field in added.split(", ")]

    @F.pandas_udf(added)
    def apply(doc_id: pd.Series, text: pd.Series) -> pd.DataFrame:
        rows = []
        for i, t in zip(doc_id, text, strict=True):
            raw = t.encode("utf-8", "surrogatepass") if isinstance(t, str) else b""
            n, form, result, cut = rearrange(None if i is None else int(i), raw, seed)
            sizes = [_characters(s) for s in cut.spans()[:2]] if cut else [None, None]
            rows.append((n, form, *sizes, result.write().decode("utf-8", "surrogatepass"), result.sha256()))
        out = pd.DataFrame(rows, columns=names)
        return out.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    # As text, ids keep every digit where some are null.
    return add_fields(docs, apply(F.col("doc_id").cast("string"), F.col("text")), *names)


def restore_texts(arranged: DataFrame) -> DataFrame:
    """Adds ``restored``, the text behind ``output`` and ``form``, and restored_sha256; null for null."""
    prepare_workers(arranged.sparkSession)

    @F.pandas_udf("restored string, restored_sha256 string")
    def apply(output: pd.Series, form: pd.Series) -> pd.DataFrame:
        tables = [restore(o.encode("utf-8", "surrogatepass"), f) if isinstance(o, str) else None for o, f in zip(output, form, strict=True)]
        rows = [(t.write().decode("utf-8", "surrogatepass"), t.sha256()) if t else (None, None) for t in tables]
        return pd.DataFrame(rows, columns=["restored", "restored_sha256"])

    return add_fields(arranged, apply(F.col("output"), F.col("form")), "restored", "restored_sha256")


def run_fill_in_middle(spark: SparkSession, base: str) -> DataFrame:
    """Rearranges all stored documents and restores them again, with checksums of both."""
    arranged = fill_in_middle(read_table(spark, base, "documents").select("doc_id", "text"))
    return restore_texts(arranged).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"
    )
