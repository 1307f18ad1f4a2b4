"""Token ids of a corpus in compact files, as patched frame-of-reference blocks.

A file is one segment: whole documents in order of doc_id, each ending with a
stop id.  Its ids are cut into blocks of 256.  A block stores its minimum and,
bit by bit, what lies above it, in a width that nine in ten ids fit; the others
are kept in full in a list of exceptions.  Where each block starts is indexed,
so that a reader can unpack any part of a file.

Spark's own writer commits the files, hence a lost executor leaves no partial
ones, and they can lie wherever Spark can write.

Layout, little-endian: the numbers of HEADER; doc_id, whether it is null, and
ids of each document; start of each block and of what follows the last; blocks.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashcast.llm import word_cache
from crashcast.llm.staging import Staging, one_per_worker, prepare_workers
from crashcast.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.json"
BLOCK = 256
#: Share of a block's ids that its width has room for.
FITTING = 0.9
#: A segment is closed once it has so many ids.
SEGMENT_IDS = 4_000_000
HEADER = np.dtype([("magic", "S4"), ("version", "<u4"), ("part", "<i8"), ("number", "<i8"), ("documents", "<i8"), ("ids", "<i8")])
DOCUMENT = np.dtype([("doc_id", "<i8"), ("null", "<i8"), ("ids", "<i8")])
BLOCK_HEAD = np.dtype([("least", "<u4"), ("width", "u1"), ("exceptions", "u1")])


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packs ids below 2 ** 32; returns where blocks start, with the end of the last, and their bytes."""
    if not len(ids):
        return np.zeros(1, np.int64), np.zeros(0, np.uint8)
    blocks = np.append(ids, ids[-1:].repeat(-len(ids) % BLOCK)).astype(np.uint32).reshape(-1, BLOCK)
    least = blocks.min(1)
    above = blocks - least[:, None]
    rank = int(BLOCK * FITTING)
    width = np.frexp(np.partition(above, rank, axis=1)[:, rank].astype(np.float64))[1].astype(np.int64)
    row, place = np.nonzero(above >= (1 << width)[:, None])
    exceptions = np.bincount(row, minlength=len(blocks))
    start = np.concatenate([[0], np.cumsum(BLOCK_HEAD.itemsize + BLOCK // 8 * width + 5 * exceptions)])
    out = np.zeros(start[-1], np.uint8)

    def put(at: np.ndarray, values: np.ndarray) -> None:
        if len(at):
            raw = np.ascontiguousarray(values).view(np.uint8).reshape(len(at), -1)
            out[at[:, None] + np.arange(raw.shape[1])] = raw

    head = np.zeros(len(blocks), BLOCK_HEAD)
    head["least"], head["width"], head["exceptions"] = least, width, exceptions
    put(start[:-1], head)
    for w in np.unique(width):
        own = np.flatnonzero(width == w)
        for bit in range(w):
            plane = np.packbits((above[own] >> np.uint32(bit)) & np.uint32(1), axis=1)
            put(start[own] + BLOCK_HEAD.itemsize + BLOCK // 8 * bit, plane)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(exceptions) - exceptions, exceptions)
    first = (start[:-1] + BLOCK_HEAD.itemsize + BLOCK // 8 * width)[row]
    put(first + nth, place.astype(np.uint8))
    put(first + exceptions[row] + 4 * nth, above[row, place].astype("<u4"))
    return start, out


def unpack(start: np.ndarray, packed: np.ndarray, n: int) -> np.ndarray:
    """The first ``n`` ids of the blocks that start at ``start``; see pack."""
    take = lambda at, size: packed[at[:, None] + np.arange(size)]
    head = take(start[:-1], BLOCK_HEAD.itemsize).reshape(-1).view(BLOCK_HEAD)
    width, exceptions = head["width"].astype(np.int64), head["exceptions"].astype(np.int64)
    above = np.zeros((len(head), BLOCK), np.uint32)
    for w in np.unique(width):
        own = np.flatnonzero(width == w)
        for bit in range(w):
            plane = take(start[own] + BLOCK_HEAD.itemsize + BLOCK // 8 * bit, BLOCK // 8)
            above[own] |= np.unpackbits(plane, axis=1).astype(np.uint32) << np.uint32(bit)
    row = np.repeat(np.arange(len(head)), exceptions)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(exceptions) - exceptions, exceptions)
    first = (start[:-1] + BLOCK_HEAD.itemsize + BLOCK // 8 * width)[row]
    above[row, packed[first + nth]] = take(first + exceptions[row] + 4 * nth, 4).reshape(-1).view("<u4")
    return (above + head["least"][:, None]).reshape(-1)[:n]


def write_segment(part: int, number: int, documents: np.ndarray, ids: np.ndarray) -> bytes:
    """The bytes of a file with these documents, the ``number``-th of partition ``part``."""
    start, packed = pack(ids)
    header = np.array([(b"PIDS", 1, part, number, len(documents), len(ids))], HEADER)
    return b"".join(x.tobytes() for x in (header, documents, start.astype("<i8"), packed))


def read_segment(data: bytes) -> tuple[np.void, np.ndarray, np.ndarray]:
    """Header, documents and ids of a file."""
    header = np.frombuffer(data, HEADER, 1)[0]
    if header["magic"] != b"PIDS" or header["version"] != 1:
        raise ValueError("not a file of packed token ids")
    documents = np.frombuffer(data, DOCUMENT, header["documents"], HEADER.itemsize)
    at = HEADER.itemsize + documents.nbytes
    start = np.frombuffer(data, "<i8", -(-header["ids"] // BLOCK) + 1, at)
    return header, documents, unpack(start, np.frombuffer(data, np.uint8, start[-1], at + start.nbytes), header["ids"])


def read_vocabulary(folder: str | None = None, name: str = VOCABULARY) -> bytes:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


@one_per_worker
def _encoder(vocabulary: bytes) -> word_cache.ByteLevelEncoder:
    return word_cache.ByteLevelEncoder(vocabulary, plain_specials=False)


def write_ids(docs: DataFrame, vocabulary: bytes, path: str, stop: int = 0) -> None:
    """Encodes ``docs`` (doc_id, text) and writes their ids to new files under ``path``, in order of doc_id.

    A null text counts as empty, and an empty one has only the stop id.  A null
    doc_id comes first; rows that repeat a doc_id are written each.  Other
    columns are not read.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    shared = spark.sparkContext.broadcast(vocabulary)  # one vocabulary file, of fixed size

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, number = _encoder(shared.value), TaskContext.get().partitionId(), 0
        documents, ids, held = [], [], 0

        def segment() -> pa.RecordBatch:
            data = write_segment(part, number, np.concatenate(documents), np.concatenate(ids))
            return pa.RecordBatch.from_arrays([pa.array([data], pa.binary())], ["segment"])

        for batch in batches:
            texts = [(t or "").encode("utf-8", "surrogatepass") for t in batch.column("text").to_pylist()]
            doc_id = batch.column("doc_id")
            for a, b in word_cache.passes(texts):
                found, size = encoder.encode(texts[a:b])
                own = np.zeros(b - a, DOCUMENT)
                own["doc_id"], own["null"] = doc_id[a:b].fill_null(0), doc_id[a:b].is_null().to_numpy(zero_copy_only=False)
                own["ids"] = size + 1
                documents.append(own)
                ids.append(np.insert(found, np.cumsum(size), stop))
                held += len(ids[-1])
                if held >= SEGMENT_IDS:
                    yield segment()
                    documents, ids, held, number = [], [], 0, number + 1
        if documents:
            yield segment()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    # The text writer copies the bytes of a column as they are; one more byte ends each file.
    files = ordered.mapInArrow(encode, "segment binary").select(F.col("segment").cast("string"))
    files.write.option("maxRecordsPerFile", 1).text(path)


def _segments(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, ids)`` of all documents in the files under ``path``, stop ids included."""
    prepare_workers(spark)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for content in (c for batch in batches for c in batch.column(0)):
            _, documents, ids = read_segment(content.as_py())
            for a in range(0, len(documents), 1000):
                some = documents[a : a + 1000]
                ends = np.concatenate([[0], np.cumsum(some["ids"])])
                first = documents["ids"][:a].sum()
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids[first : first + ends[-1]].astype(np.int32)))
                doc_id = pa.array(some["doc_id"], mask=some["null"] == 1)
                yield pa.RecordBatch.from_arrays([doc_id, lists], ["doc_id", "ids"])

    return _segments(spark, path).mapInArrow(read, "doc_id long, ids array<int>")


def list_documents(spark: SparkSession, path: str) -> DataFrame:
    """Where each document lies in the files under ``path``: doc_id, start, n_tokens and ids_crc32.

    ``start`` counts the ids of all documents before it, over all files; the
    checksum is taken from the unpacked ids, as 32-bit numbers.
    """
    prepare_workers(spark)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        for content in (c for batch in batches for c in batch.column(0)):
            header, documents, ids = read_segment(content.as_py())
            raw, end = memoryview(ids.astype("<u4").tobytes()), np.cumsum(documents["ids"])
            spans = zip((4 * (end - documents["ids"])).tolist(), (4 * end).tolist(), strict=True)
            columns = {
                "part": pa.array(np.full(len(end), header["part"])),
                "number": pa.array(np.full(len(end), header["number"])),
                "doc_id": pa.array(documents["doc_id"], mask=documents["null"] == 1),
                "before": pa.array(end - documents["ids"]),
                "n_tokens": pa.array(documents["ids"]),
                "ids_crc32": pa.array([zlib.crc32(raw[i:j]) for i, j in spans], pa.int64()),
            }
            yield pa.RecordBatch.from_pydict(columns)

    schema = "part long, number long, doc_id long, before long, n_tokens long, ids_crc32 long"
    found = Staging(spark, "packed-ids").put("documents", _segments(spark, path).mapInArrow(read, schema))
    sizes = found.groupBy("part", "number").agg(F.sum("n_tokens").alias("n"))  # one row per file
    earlier = F.sum("n").over(Window.orderBy("part", "number")) - F.col("n")
    starts = sizes.select("part", "number", earlier.alias("earlier"))
    return found.join(starts, ["part", "number"]).select(
        "doc_id", (F.col("earlier") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"
    )


def run_pack_ids(spark: SparkSession, base: str) -> DataFrame:
    """Packs all stored documents into files, and lists the documents that the files hold."""
    path = Staging(spark, "token-files").path("ids")
    write_ids(read_table(spark, base, "documents"), read_vocabulary(), path)
    return list_documents(spark, path)
