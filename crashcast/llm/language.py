"""Language identification by cross-parsing.

For each language a suffix automaton holds all substrings of a labelled text
sample.  A document is cut greedily into the longest phrases that occur in the
sample; the language that needs the fewest phrases, normalised by the size of
its sample, wins.  The automata of all languages lie in one transition table,
and many pieces of text walk through it at once, one symbol per step.
"""

from __future__ import annotations

import math
from array import array
from collections import Counter
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashcast.llm.staging import add_fields, other_columns, one_per_worker, prepare_workers
from crashcast.sources.tables import read_table

#: The sample to learn from: documents per language, and characters taken from each.
SAMPLE_DOCS, SAMPLE_CHARS = 250, 250
#: Symbols: the commonest letters of the samples, any other letter, a gap, and padding.
OTHER, GAP, PAD, SYMBOLS = 61, 62, 63, 64
#: Texts are walked in parallel pieces of this many symbols; parsing starts anew at each.
PIECE = 512
PASS_CHARS = 500_000
NEW_PHRASE = 1 << 30

UNKNOWN = "und"


@lru_cache(1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def _points(texts: list[str]) -> np.ndarray:
    return np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)


def suffix_automaton(symbols: list[int]) -> np.ndarray:
    """Transitions (state x symbol) of the automaton that accepts every substring of ``symbols``.

    State 0 is the start; nothing leads back to it, so 0 also stands for no transition.
    """
    none = array("i", bytes(4 * SYMBOLS))
    moves, link, length, last = none[:], [-1], [0], 0
    for c in symbols:
        new = len(link)
        moves.extend(none)
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and not moves[p * SYMBOLS + c]:
            moves[p * SYMBOLS + c] = new
            p = link[p]
        if p >= 0:
            q = moves[p * SYMBOLS + c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                copy = len(link)
                moves.extend(moves[q * SYMBOLS : (q + 1) * SYMBOLS])
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and moves[p * SYMBOLS + c] == q:
                    moves[p * SYMBOLS + c] = copy
                    p = link[p]
                link[q] = link[new] = copy
        last = new
    return np.frombuffer(moves, np.int32).reshape(-1, SYMBOLS)


class Parser:
    """Counts the phrases of texts against the samples of all languages."""

    def __init__(self, samples: tuple[tuple[str, str], ...]):
        self.languages = [name for name, _ in samples]
        common = Counter(c for _, text in samples for c in text.lower() if c.isalpha()).most_common(OTHER)
        self.symbol = np.where(_letters(), OTHER, GAP).astype(np.uint8)
        for i, (c, _) in enumerate(common):
            self.symbol[ord(c)] = i
        sampled = [self._symbols(_points([text.lower()]))[0] for _, text in samples]
        self.bits = [math.log2(len(symbols) + 2) for symbols in sampled]
        # The tables are most of a worker's memory, so they are filled in place; n symbols make up to 2 n + 1 states.
        table = np.empty((sum(2 * len(symbols) + 2 for symbols in sampled), SYMBOLS), np.int32)
        self.start, offset = [], 0
        for symbols in sampled:
            moves = suffix_automaton(symbols.tolist())
            # One more state follows a symbol that the sample lacks: whatever comes next is a new phrase.
            end = offset + len(moves)
            begin = np.where(moves[0] > 0, moves[0] + offset, end) * SYMBOLS + NEW_PHRASE
            table[offset:end] = (moves + offset) * SYMBOLS
            np.copyto(table[offset:end], begin, where=moves == 0)
            table[end] = begin
            self.start.append(offset * SYMBOLS)
            offset = end + 1
        table[:offset, PAD] = np.arange(offset) * SYMBOLS
        self.table = table[:offset].ravel()

    def _symbols(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Symbols with runs of gaps shortened to one, and which of the points they stand for."""
        symbols = self.symbol[points]
        keep = np.ones(len(symbols), bool)
        keep[1:] = (symbols[1:] != GAP) | (symbols[:-1] != GAP)
        return symbols[keep], keep

    def phrases(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Phrase counts (text x language), and whether each text has a letter."""
        points = _points(texts)
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        symbols, keep = self._symbols(points)
        ends = np.concatenate([[0], np.cumsum(keep)])[np.concatenate([[0], np.cumsum(lengths)])]
        sizes = np.diff(ends)
        letters = np.diff(np.concatenate([[0], np.cumsum(symbols != GAP)])[ends]) > 0
        pieces = -(-sizes // PIECE)
        first = np.concatenate([[0], np.cumsum(pieces)])
        lanes = np.full(first[-1] * PIECE, PAD, np.uint8)
        lanes[np.arange(len(symbols)) + np.repeat(first[:-1] * PIECE - ends[:-1], sizes)] = symbols
        steps = np.ascontiguousarray(lanes.reshape(-1, PIECE).T).astype(np.int32)
        state = np.repeat(np.array(self.start, np.int32)[:, None], first[-1], 1)
        count = np.zeros_like(state)
        for step in steps:
            state &= NEW_PHRASE - 1
            state += step
            state = self.table[state]
            count += state >> 30
        whole = np.concatenate([np.zeros((len(self.start), 1), np.int64), np.cumsum(count, 1, np.int64)], 1)[:, first]
        return np.diff(whole, axis=1).T + 1, letters

    def identify(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The language of each text, and by what share it needs fewer phrases than the next best."""
        names, scores = [], []
        texts = [(t or "").lower() for t in texts]
        start = 0
        while start < len(texts):
            end, size = start, 0
            while end < len(texts) and (end == start or size + len(texts[end]) <= PASS_CHARS):
                size += len(texts[end])
                end += 1
            counts, letters = self.phrases(texts[start:end])
            cost = counts * np.array(self.bits)
            order = np.argsort(cost, axis=1, kind="stable")
            best = np.take_along_axis(cost, order, 1)
            margin = 1 - best[:, 0] / best[:, 1] if len(self.languages) > 1 else np.ones(end - start)
            for i in range(end - start):
                names.append(self.languages[order[i, 0]] if letters[i] else UNKNOWN)
                scores.append(float(margin[i]) if letters[i] else 0.0)
            start = end
        return names, scores


@one_per_worker
def _parser(samples: tuple[tuple[str, str], ...]) -> Parser:
    return Parser(samples)


def learn(labelled: DataFrame, docs: int = SAMPLE_DOCS, chars: int = SAMPLE_CHARS) -> tuple[tuple[str, str], ...]:
    """A bounded sample of text per language, from a random choice of ``labelled`` (doc_id, text, lang) rows.

    Rows without a label or text are passed over.
    """
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    places = F.greatest(F.length("text") - chars, F.lit(0)) + 1  # texts may open with a line in another language
    start = (F.pmod(F.xxhash64("doc_id", F.lit("start")), places) + 1).cast("int")
    order = F.struct(F.xxhash64("doc_id").alias("h"), F.col("text").substr(start, F.lit(chars)).alias("text"))
    parts = F.pmod(F.xxhash64("doc_id"), F.lit(docs))
    # One document for each of a fixed number of hash classes: nothing is gathered beyond the sample.
    chosen = labelled.groupBy("lang", parts.alias("part")).agg(F.min(order).alias("x"))
    texts: dict[str, list[str]] = {}
    for row in sorted(chosen.select("lang", "part", "x.text").collect()):
        texts.setdefault(row["lang"], []).append(row["text"])
    return tuple((lang, "\n".join(t)) for lang, t in sorted(texts.items()))


def language_of(samples: tuple[tuple[str, str], ...], text: str = "text") -> Column:
    """A struct ``(lang_pred, score)`` for each text.

    ``und`` with score 0 stands for a null text, one without a letter, and any text when nothing was learnt.
    """

    @F.pandas_udf("lang_pred string, score double")
    def identify(column: pd.Series) -> pd.DataFrame:
        if not samples:
            return pd.DataFrame({"lang_pred": [UNKNOWN] * len(column), "score": 0.0})
        names, scores = _parser(samples).identify([t if isinstance(t, str) else None for t in column])
        return pd.DataFrame({"lang_pred": names, "score": scores})

    # So marked, it is computed once even where the result is filtered by it.
    return identify.asNondeterministic()(F.col(text))


def held_out() -> Column:
    """The quarter of documents, by a checksum of the id, that is never learnt from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def identify_languages(docs: DataFrame) -> DataFrame:
    """Adds ``held_out``, ``lang_pred`` and ``score``, replacing columns of these names.

    Learns from the labelled documents that are not held out.
    """
    prepare_workers(docs.sparkSession)
    samples = learn(docs.where(~held_out()))
    marked = docs.select(*other_columns(docs, "held_out"), held_out().alias("held_out"))
    return add_fields(marked, language_of(samples), "lang_pred", "score")


def run_identify_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every stored document."""
    docs = read_table(spark, base, "documents")
    return identify_languages(docs).select("doc_id", "held_out", "lang_pred", "score")
