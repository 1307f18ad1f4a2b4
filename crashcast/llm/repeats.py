"""Removal of long byte strings that occur more than once in a corpus.

Every string of ``length`` bytes holds an anchor: the shorter string in it with
the least hash.  Equal strings have equal anchors in the same place, so only
texts around equal anchors need comparing.  The text around an anchor is
compared with others by a Burrows-Wheeler transform that is built column by
column from the right: in each round every text gets one more symbol, the order
of all texts is updated by it, and so are the lengths of the prefixes that
neighbours in that order have in common.  A common prefix of ``length`` bytes
is a repeated string.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashcast.llm import hashing
from crashcast.llm.staging import Staging, prepare_workers
from crashcast.sources.tables import read_table

LENGTH = 200
#: Bytes of an anchor.
ANCHOR = 80
#: An anchor with more different surroundings than this is handled string by string.
CROWDED = 5_000
#: Texts around anchors that are compared in one pass.
TOGETHER = 20_000

PLACE_BITS = 28
PAD = 256


def anchored(texts: list[bytes], length: int = LENGTH, anchor: int = ANCHOR) -> pd.DataFrame:
    """Runs of neighbouring strings that share an anchor.

    One row per run: the text's index, where the first string starts, how many
    there are, where the anchor is within the run, and hashes of the anchor
    and of all bytes that the run's strings cover.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    size = np.fromiter(map(len, texts), np.int64, len(texts))
    ends = np.cumsum(size)
    strings = np.maximum(size - length + 1, 0)
    start = hashing.spread(ends - size, strings)
    if not len(start):
        return pd.DataFrame({k: np.zeros(0, np.int64) for k in ("text", "start", "n", "at", "anchor", "around")})
    running = hashing.running_hash(data)
    first = np.arange(len(data) - anchor + 1)
    every = hashing.range_hash(running, first, first + anchor)
    # The place in the low bits makes the leftmost of equal hashes the least.
    least = (every >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS)) | first.astype(np.uint64)
    width, span = length - anchor + 1, 1
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    rest = width - span
    least = np.minimum(least[: len(least) - rest], least[rest:]) if rest else least
    place = (least[start] & np.uint64(2**PLACE_BITS - 1)).astype(np.int64)
    owner = np.repeat(np.arange(len(texts)), strings)
    new = np.flatnonzero(np.concatenate([[True], (place[1:] != place[:-1]) | (owner[1:] != owner[:-1])]))
    n, begin, owner, place = np.diff(np.append(new, len(start))), start[new], owner[new], place[new]
    around = hashing.range_hash(running, begin, begin + n + length - 1)
    return pd.DataFrame(
        {
            "text": owner,
            "start": begin - (ends - size)[owner],
            "n": n,
            "at": place - begin,
            "anchor": every[place].view(np.int64),
            "around": around.view(np.int64),
        }
    )


def repeated_starts(group: np.ndarray, at: np.ndarray, n: np.ndarray, texts: list[bytes], length: int = LENGTH) -> np.ndarray:
    """For texts around anchors, which of their first ``n`` strings another text of the same group has too.

    Groups are ascending numbers; ``at`` is where the anchor starts.  Returns a
    table of text by string.  Equal strings have their anchor in the same
    place, so texts are lined up by it and compared column by column.
    """
    m, left = len(texts), int(at.max())
    width = left + max(len(t) - int(a) for t, a in zip(texts, at, strict=True))
    columns = np.full((m, width), PAD, np.int64)
    for i, text in enumerate(texts):
        shift = left - at[i]
        columns[i, shift : shift + len(text)] = np.frombuffer(text, np.uint8)
    columns = np.ascontiguousarray(columns.T)
    found = np.zeros((m, int(n.max())), bool)
    group = np.unique(group, return_inverse=True)[1] * (PAD + 1)
    order = np.arange(m)
    common = np.zeros(m + 1, np.int64)  # with the one before; no one stands before the first or after the last
    for column in range(width - 1, -1, -1):
        symbol = group[order] + columns[column, order]
        moved = np.argsort(symbol, kind="stable")
        symbol = symbol[moved]
        # Neighbours now stood apart before: what they share is the least along the way.
        low, high = moved[:-1] + 1, moved[1:] + 1
        same = np.flatnonzero(symbol[1:] == symbol[:-1])
        shared = common[moved[1:]]
        apart = same[high[same] - low[same] > 1]
        if len(apart):
            apart = apart[np.argsort(low[apart], kind="stable")]
            shared[apart] = np.minimum.reduceat(common, np.stack([low[apart], high[apart]], 1).ravel())[::2]
        common[:] = 0
        common[same + 1] = shared[same] + 1
        order = order[moved]
        string = column - (left - at[order])
        long = (common[:-1] >= length) | (common[1:] >= length)
        hit = long & (string >= 0) & (string < n[order])
        found[order[hit], string[hit]] = True
    return found


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of True."""
    edge = np.diff(np.concatenate([[0], flags.astype(np.int8), [0]]))
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)


def _neighbours(rows: DataFrame) -> DataFrame:
    """Rows whose anchor occurs again, with whether their surroundings do (``same``) and are new in their order (``new``)."""
    near = Window.partitionBy("anchor").orderBy("around", "key", "start")
    before, after = F.lag("around").over(near), F.lead("around").over(near)
    rows = rows.withColumns({"before": before, "after": after}).where("before IS NOT NULL OR after IS NOT NULL")
    same = F.coalesce(F.col("before") == F.col("around"), F.lit(False)) | F.coalesce(
        F.col("after") == F.col("around"), F.lit(False)
    )
    new = F.coalesce(F.col("before") != F.col("around"), F.lit(True))
    return rows.withColumns({"same": same, "new": new}).drop("before", "after")


def repeated_spans(docs: DataFrame, stage: Staging, length: int = LENGTH) -> DataFrame:
    """``(key, start, stop)``: bytes covered by strings that occur again, for texts by their key (key, text)."""

    def anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            raw = [t.encode("utf-8", "surrogatepass") if isinstance(t, str) else b"" for t in batch["text"]]
            key = batch["key"].to_numpy()
            for a, b in hashing.passes(raw):
                found = anchored(raw[a:b], length)
                found.insert(0, "key", key[a:b][found.pop("text").to_numpy()])
                yield found

    schema = "key long, start int, n int, at int, anchor long, around long"
    long = docs.where(F.octet_length("text") >= length)
    near = stage.put("near", _neighbours(long.mapInPandas(anchors, schema)))
    sure = near.where("same").select("key", "start", (F.col("start") + F.col("n") + length - 1).alias("stop"))

    mixed = near.where("new").groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    wanted = near.where("new").join(mixed, "anchor").groupBy(F.col("key").alias("own")).agg(
        F.collect_set(F.struct("start", "n", "at", "anchor", (F.col("kinds") > CROWDED).alias("crowded"))).alias("runs")
    )

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for key, text, runs in zip(batch["key"], batch["text"], batch["runs"], strict=True):
                raw = text.encode("utf-8", "surrogatepass")
                running = None
                for run in runs:
                    start, n = run["start"], run["n"]
                    if not run["crowded"]:
                        part = raw[start : start + n + length - 1]
                        out.append((key, start, n, run["at"], run["anchor"], 0, part))
                        continue
                    if running is None:
                        running = hashing.running_hash(np.frombuffer(raw, np.uint8))
                    each = np.arange(start, start + n)
                    whole = hashing.range_hash(running, each, each + length).view(np.int64)
                    half = hashing.range_hash(running, each, each + length // 2).view(np.int64)
                    out += [(key, s, 1, 0, w, h, None) for s, w, h in zip(each.tolist(), whole.tolist(), half.tolist(), strict=True)]
            yield pd.DataFrame(out, columns=["key", "start", "n", "at", "anchor", "around", "part"])

    texts = long.join(wanted, long["key"] == wanted["own"]).select("key", "text", "runs")
    parts = texts.mapInPandas(cut, schema + ", part binary").dropDuplicates(["key", "start", "anchor"])
    parts = stage.put("parts", parts)
    crowded = _neighbours(parts.where("part IS NULL").drop("part")).where("same")
    crowded = crowded.select("key", "start", (F.col("start") + length).alias("stop"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch], ignore_index=True)
            whole = int(np.searchsorted(held["anchor"], held["anchor"].iloc[-1])) if len(held) else 0
            if whole >= TOGETHER:
                yield spans(held[:whole])
                held = held[whole:].reset_index(drop=True)
        if held is not None and len(held):
            yield spans(held)

    def spans(rows: pd.DataFrame) -> pd.DataFrame:
        anchor, at, n = (rows[c].to_numpy() for c in ("anchor", "at", "n"))
        found, out = repeated_starts(anchor, at, n, rows["part"].tolist(), length), []
        for i in np.flatnonzero(found.any(1)):
            first, last = _runs(found[i])
            start = int(rows["start"].iloc[i])
            out += [(rows["key"].iloc[i], start + a, start + b + length - 1) for a, b in zip(first, last, strict=True)]
        return pd.DataFrame(out, columns=["key", "start", "stop"])

    dealt = parts.where("part IS NOT NULL").select("key", "start", "n", "at", "anchor", "part")
    dealt = dealt.repartition("anchor").sortWithinPartitions("anchor")
    compared = dealt.mapInPandas(compare, "key long, start int, stop int")
    return sure.union(crowded).union(compared).distinct()


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """What is left of each text without the bytes that some repeated string of ``length`` bytes covers.

    Takes (doc_id, text) and returns doc_id, n_bytes, n_removed, n_spans (runs
    of removed bytes), kept_sha256 and kept, the bytes that are left.  Strings
    may overlap, and copies within one text count.  A null text counts as
    empty; repeated rows are copies of each other.  Other columns are not read.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    stage = Staging(spark, "repeats")
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("key"))
    found = repeated_spans(docs.select("key", "text"), stage, length)
    found = found.groupBy("key").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    found = stage.put("spans", found)

    def strip(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc_id, text, spans in zip(batch["doc_id"], batch["text"], batch["spans"], strict=True):
                raw, at, kept, runs = text.encode("utf-8", "surrogatepass"), 0, [], 0
                for start, stop in sorted((s["start"], s["stop"]) for s in (spans if spans is not None else ())):
                    if start > at or not runs:
                        kept.append(raw[at:start])
                        runs += 1
                    at = max(at, stop)
                left = b"".join([*kept, raw[at:]])
                out.append((doc_id, len(raw), len(raw) - len(left), runs, hashlib.sha256(left).hexdigest(), left))
            yield pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    return docs.join(found, "key", "left").select("doc_id", "text", "spans").mapInPandas(strip, schema)


def run_remove_repeats(spark: SparkSession, base: str) -> DataFrame:
    """How much of each stored document is repeated text, and a digest of the rest."""
    return remove_repeats(read_table(spark, base, "documents")).drop("kept")
