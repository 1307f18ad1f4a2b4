"""How the tokens of two vocabularies line up in the same texts.

Both encode a text with one space before it.  Where a token of each ends at the
same byte, the text is cut into groups; within a group, tokens that share a
byte are linked.  All of this is done on whole Arrow tables of many documents:
lists are flattened with the index of their document, running sums of token
lengths give the ends, and a hash join on document and end finds the common
ones.  Each task counts in how many of its documents a pair of ids is linked,
and Spark adds the counts up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashcast.llm import hashing, word_cache
from crashcast.llm.packed_ids import read_vocabulary
from crashcast.llm.pieces import read_model
from crashcast.llm.staging import Staging, forget_models, one_per_worker, prepare_workers
from crashcast.sources.tables import read_table

#: A pair is frequent if it makes up more than 1 / FREQUENT of all counts, so there are fewer than that.
FREQUENT = 500_000
#: A pair of ids (a, b) is written as one number, a * PAIR + b.
PAIR = 1 << 32
#: Parts of texts that each of a worker's two encoders remembers.
REMEMBERED = 400_000
#: Aligned documents that are linked at a time.
ROWS = 200
#: Distinct pairs that a task holds before it hands them on.
HELD_PAIRS = 300_000

ALIGNED = "doc_id long, a array<int>, b array<int>, a_sizes array<int>, b_sizes array<int>"


@one_per_worker
def _encoders(vocabulary: bytes, model: bytes) -> tuple[word_cache.ByteLevelEncoder, word_cache.PieceEncoder]:
    both = word_cache.ByteLevelEncoder(vocabulary, plain_specials=True), word_cache.PieceEncoder(model)
    for encoder in both:
        encoder.remembered = REMEMBERED
    return both


def _whole(encoder: word_cache.WordCache, ids: np.ndarray, size: np.ndarray, texts: list[bytes]) -> np.ndarray:
    """Which texts equal the joined bytes of their tokens."""
    joined = memoryview(pa.array(encoder.token_bytes, pa.binary()).take(pa.array(ids)).buffers()[2] or b"").cast("B")
    end = np.cumsum(np.append(0, encoder.lengths[ids]))[np.append(0, np.cumsum(size))].tolist()
    return np.array([joined[i:j] == t for i, j, t in zip(end, end[1:], texts)], bool)


def _lists(flat: np.ndarray, size: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(size)), pa.int32()), pa.array(flat, pa.int32()))


def group_sizes(a_length: pa.ListArray, b_length: pa.ListArray) -> tuple[pa.ListArray, pa.ListArray]:
    """For each document, how many tokens of either kind every group has, from the byte lengths of its tokens."""

    def ends(lengths: pa.ListArray, name: str) -> pa.Table:
        flat, doc = pc.list_flatten(lengths), pc.list_parent_indices(lengths)
        upto = pc.cumulative_sum(pc.cast(flat, pa.int64())).to_numpy()
        offset = lengths.offsets.to_numpy()
        before = np.append(0, upto)[offset[:-1]]  # the sum begins anew in each document
        end = upto - before[doc.to_numpy()]
        return pa.table({"doc": doc, "end": end, name: np.arange(len(flat))})

    both = ends(a_length, "a").join(ends(b_length, "b"), ["doc", "end"], join_type="inner", use_threads=False)
    both = both.sort_by("a")
    groups = np.bincount(both["doc"].to_numpy(), minlength=len(a_length))
    return tuple(_lists(np.diff(both[side].to_numpy(), prepend=-1), groups) for side in ("a", "b"))


def align_tokens(docs: DataFrame, vocabulary: bytes, model: bytes) -> DataFrame:
    """``(doc_id, a, b, a_sizes, b_sizes)``: the ids of both, and how many of either each group has.

    A null or empty text has no tokens, nor has one whose bytes either
    vocabulary cannot give back.  Repeated rows are returned each.  Other
    columns are not read.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    shared = spark.sparkContext.broadcast((vocabulary, model))  # two vocabulary files, of fixed size

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders = _encoders(*shared.value)
        for batch in batches:
            texts = [b" " + t.encode("utf-8", "surrogatepass") if t else b"" for t in batch.column("text").to_pylist()]
            for i, j in hashing.passes(texts):
                some, found, whole = texts[i:j], [], np.ones(j - i, bool)
                for encoder in encoders:
                    ids, size = encoder.encode(some)
                    found.append((ids, size))
                    whole &= _whole(encoder, ids, size, some)
                found = [(ids[np.repeat(whole, size)], size * whole) for ids, size in found]
                lengths = [_lists(e.lengths[ids], size) for e, (ids, size) in zip(encoders, found, strict=True)]
                columns = [batch.column("doc_id")[i:j], *(_lists(*x) for x in found), *group_sizes(*lengths)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "a", "b", "a_sizes", "b_sizes"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, ALIGNED)


def _ids(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return pc.list_flatten(batch.column(name)).to_numpy().astype(np.int64)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Smaller batches, in a worker that no longer holds the encoders."""
    forget_models()
    return (batch.slice(i, ROWS) for batch in batches for i in range(0, len(batch), ROWS))


def links(batch: pa.RecordBatch, a_length: np.ndarray, b_length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row of the document and pair of ids for all linked tokens of aligned documents.

    Between two neighbouring ends of tokens lies exactly one pair that overlaps.
    """
    a, b = _ids(batch, "a"), _ids(batch, "b")
    if not len(a):
        return a, b
    # Both kinds cover the same bytes, so running sums over the whole batch agree where documents end.
    a_end, b_end = np.cumsum(a_length[a]), np.cumsum(b_length[b])
    own = b_end[a_end[np.searchsorted(a_end, b_end)] != b_end]
    end = np.insert(a_end, np.searchsorted(a_end, own), own)
    at = np.searchsorted(a_end, end)
    return pc.list_parent_indices(batch.column("a")).to_numpy()[at], a[at] * PAIR + b[np.searchsorted(b_end, end)]


def count_links(aligned: DataFrame, a_length: np.ndarray, b_length: np.ndarray) -> DataFrame:
    """``(pair, n)``: in how many documents the tokens of each pair are linked."""
    added = lambda table: table.group_by("pair", use_threads=False).aggregate([("n", "sum")]).rename_columns(["pair", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = pa.table({"pair": pa.array([], pa.int64()), "n": pa.array([], pa.int64())})
        for batch in _read(batches):
            doc, pair = links(batch, a_length, b_length)
            once = pa.table({"doc": doc, "pair": pair}).group_by(["doc", "pair"], use_threads=False).aggregate([])
            once = once.group_by("pair", use_threads=False).aggregate([("doc", "count")]).rename_columns(["pair", "n"])
            held = added(pa.concat_tables([held, once]))
            if len(held) > HELD_PAIRS:
                yield from held.to_batches()
                held = held.slice(0, 0)
        yield from held.to_batches()

    return aligned.select("a", "b").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def _with_best(counts: DataFrame) -> DataFrame:
    """Marks the pairs whose count is the highest of their first id, ties included."""
    first = F.shiftright("pair", 32)
    most = counts.groupBy(first.alias("a")).agg(F.max("n").alias("most"))  # one row per id of a vocabulary
    return counts.join(most, first == most["a"]).select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def group_texts(batch: pa.RecordBatch, words: pa.Array, split: int) -> tuple[memoryview, list[int]]:
    """``a1,a2|b1;a3|b2;`` for all documents in one buffer, and where each document starts.

    ``words`` spells every id, once as the last of its group and once before
    it; those of the second kind start at ``split``.
    """
    group = [_ids(batch, name) for name in ("a_sizes", "b_sizes")]
    upto = [np.cumsum(g) for g in group]
    # A token comes after those of the other kind in earlier groups, and the second kind after the first.
    before = upto[1] - group[1], upto[0]
    order = np.zeros(sum(len(pc.list_flatten(batch.column(name))) for name in ("a", "b")), np.int64)
    for side, name in enumerate(("a", "b")):
        word = _ids(batch, name) * 2 + side * split
        word[upto[side] - 1] += 1
        order[np.arange(len(word)) + np.repeat(before[side], group[side])] = word
    text = words.take(pa.array(order))
    tokens = sum(np.diff(batch.column(name).offsets.to_numpy()) for name in ("a", "b"))
    starts = np.frombuffer(text.buffers()[1], np.int64)[np.append(0, np.cumsum(tokens))] if len(text) else 0 * np.append(0, tokens)
    return memoryview(text.buffers()[2] or b""), starts.tolist()


def summarise(aligned: DataFrame, a_length: np.ndarray, b_length: np.ndarray, stage: Staging) -> DataFrame:
    """One row per aligned document: sizes, a checksum of its groups, and how common its links are.

    n_best counts the links whose pair is linked in as many documents as any
    other pair of the same first id; count_sum adds up those numbers.
    """
    counts = stage.put("counts", count_links(aligned, a_length, b_length))
    counts = stage.put("marked", _with_best(counts))
    total = counts.agg(F.sum("n")).first()[0] or 0
    frequent = counts.where(F.col("n") * FREQUENT > total).toPandas().sort_values("pair")
    known = frequent["pair"].to_numpy(np.int64), frequent["n"].to_numpy(np.int64), frequent["best"].to_numpy(bool)
    shared = stage.spark.sparkContext.broadcast(known)  # under FREQUENT rows
    spelt = (",|", len(a_length)), (",;", len(b_length))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, n, best = shared.value
        words = pa.array([f"{i}{mark}" for marks, size in spelt for i in range(size) for mark in marks], pa.large_string())
        for batch in _read(batches):
            size, (doc, pair) = len(batch), links(batch, a_length, b_length)
            code, distinct = pd.factorize(pair)
            at = np.minimum(np.searchsorted(pairs, distinct), max(len(pairs) - 1, 0))
            met = pairs[at] == distinct if len(pairs) else np.zeros(len(distinct), bool)
            count, top = (x[at] * met if len(pairs) else np.zeros(len(distinct), np.int64) for x in (n, best))
            rare = ~met[code]
            text, start = group_texts(batch, words, 2 * len(a_length))
            checksums = [hashlib.sha256(text[i : j - 1]).hexdigest() if j > i else "" for i, j in zip(start, start[1:])]
            sums = np.append(0, np.cumsum(count[code]))[np.append(0, np.cumsum(np.bincount(doc, minlength=size)))]
            columns = {
                "doc_id": batch.column("doc_id"),
                "n_a": pc.list_value_length(batch.column("a")),
                "n_b": pc.list_value_length(batch.column("b")),
                "n_groups": pc.list_value_length(batch.column("a_sizes")),
                "n_links": np.bincount(doc, minlength=size),
                "n_best": np.bincount(doc[top[code] > 0], minlength=size),
                "count_sum": np.diff(sums),
                "groups_sha256": checksums,
                "rare": pa.ListArray.from_arrays(
                    pa.array(np.append(0, np.cumsum(np.bincount(doc[rare], minlength=size))), pa.int32()), pa.array(pair[rare])
                ),
            }
            yield pa.table(columns).cast(schema).combine_chunks().to_batches()[0]

    numbers = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    schema = pa.schema([*((name, pa.int64()) for name in numbers), ("groups_sha256", pa.string()), ("rare", pa.list_(pa.int64()))])
    found = aligned.mapInArrow(describe, f"{' long, '.join(numbers)} long, groups_sha256 string, rare array<long>")
    found = stage.put("described", found.withColumn("row", F.monotonically_increasing_id()))
    rare = found.select("row", F.explode("rare").alias("pair")).groupBy("row", "pair").count().join(counts, "pair")
    rare = rare.groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("count")).otherwise(0)).alias("more_best"), F.sum(F.col("count") * F.col("n")).alias("more")
    )
    return found.join(rare, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more", F.lit(0))).alias("count_sum"),
        "groups_sha256",
    )


def summarise_alignment(docs: DataFrame, vocabulary: bytes, model: bytes) -> DataFrame:
    """Aligns ``docs`` (doc_id, text) and describes each row; see align_tokens and summarise."""
    stage = Staging(docs.sparkSession, "alignment")
    aligned = stage.put("aligned", align_tokens(docs, vocabulary, model))
    a, b = _encoders(vocabulary, model)
    return summarise(aligned, a.lengths, b.lengths, stage)


def run_align_tokens(spark: SparkSession, base: str) -> DataFrame:
    """How the tokens of all stored documents line up between a byte-level and a piece vocabulary."""
    return summarise_alignment(read_table(spark, base, "documents"), read_vocabulary(), read_model())
