"""Documents whose sets of word shingles overlap, by a sparse product of documents and shingles.

Two sets can only be similar if they share one of the first few shingles of
each, in any fixed order; how many is given by the size of the set.  So only
these columns of the document-by-shingle matrix are multiplied.  The order puts
frequent shingles last, which keeps columns short.  Each column first links its
documents with one of them; what these links leave apart is then paired across
groups, within the bounds that sizes and places in the order set, and counted
exactly.  No link is lost and no group is spelt out in pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashcast.llm.components import components
from crashcast.llm.shingles import shingle_sets
from crashcast.llm.staging import Staging, forget_models, other_columns, prepare_workers
from crashcast.sources.tables import read_table

#: Similarity from which documents link, in percent.
PERCENT = 75
#: A shingle is frequent if it makes up more than 1 / FREQUENT of all, so there are fewer than that.
FREQUENT = 2_000_000
#: More documents than this with one shingle in their heads are a crowd.
CROWD = 8
#: 64-bit numbers in the outline of a set.
OUTLINE = 16
#: Crowds that a document remembers, so that two documents which share many in a row are paired only once.
REMEMBERED = 8


def _texts(column: pd.Series) -> list[str | None]:
    return [t if isinstance(t, str) else None for t in column]


def _key(shingles: np.ndarray) -> int:
    """One number for a set of shingles."""
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - 2**63


def _frequent_shingles(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that many documents have, ascending, and their rank by frequency.

    The order they give need not be exact, only the same everywhere, so
    shingles that occur once in a batch are left out of the count.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        forget_models()
        for batch in batches:
            sets = [s for s in shingle_sets(_texts(batch["text"])) if len(s)]
            if sets:
                every = np.concatenate(sets)
                every.sort()
                del sets
                first = np.flatnonzero(np.concatenate([[True], every[1:] != every[:-1]]))
                n = np.diff(np.append(first, len(every)))
                total = pd.DataFrame({"shingle": [None], "n": [len(every)]}).astype({"shingle": "Int64"})
                yield total
                yield pd.DataFrame({"shingle": every[first[n > 1]].view(np.int64), "n": n[n > 1]})

    counts = docs.select("text").mapInPandas(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    stage = Staging(docs.sparkSession, "shingle-counts")
    counts = stage.put("counts", counts)
    total = counts.where("shingle IS NULL").agg(F.max("n")).first()[0] or 0
    found = counts.where(F.col("shingle").isNotNull() & (F.col("n") * FREQUENT > total) & (F.col("n") > 2)).toPandas()
    stage.drop("counts")
    found = found.astype("int64").sort_values(["n", "shingle"], ignore_index=True)
    shingle = found["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(shingle)
    return shingle[order], order


def _near_enough(shared: Column, x_left: Column, y_left: Column, x_size: Column, y_size: Column, percent: int) -> Column:
    """Whether two documents can be similar that share at most ``shared`` of the shingles in their heads.

    Shingles stand in the same order everywhere.  The head that ends first in
    that order has met all that the other shares up to there, so what else they
    share lies in what that document has left after its head.
    """
    return (shared + F.greatest(x_left, y_left)) * (100 + percent) >= (x_size + y_size) * percent


def _possible(x: str, y: str, percent: int) -> Column:
    """Whether two documents can be similar if the shingle at hand is the first they share, by size and place."""
    left = F.least(F.expr(f"{x}.n - {x}.place"), F.expr(f"{y}.n - {y}.place"))
    return left * (100 + percent) >= (F.col(f"{x}.n") + F.col(f"{y}.n")) * percent


def _outline(shingles: np.ndarray) -> np.ndarray:
    """Whether an odd number of a set's shingles falls into each of 64 * OUTLINE equal ranges, as bits.

    A shingle that only one of two sets has turns one bit, so outlines differ in no more bits than sets in shingles.
    """
    odd = np.bincount((shingles >> np.uint64(32)) * np.uint64(64 * OUTLINE) >> np.uint64(32), minlength=64 * OUTLINE) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def _like_outlines(percent: int) -> Column:
    """Whether the outlines of documents x and y leave room for so many shared shingles that the two are similar."""
    apart = sum(F.bit_count(F.col("x.outline")[i].bitwiseXOR(F.col("y.outline")[i])) for i in range(OUTLINE))
    return apart * (100 + percent) <= (F.col("x.n") + F.col("y.n")) * (100 - percent)


def _worth_counting(pairs: DataFrame, keys: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) that can be similar by their outlines, which are far smaller than their sets."""
    found = pairs.join(keys.alias("x"), F.col("a") == F.col("x.key")).join(keys.alias("y"), F.col("b") == F.col("y.key"))
    return found.where(_like_outlines(percent)).select("a", "b")


def _packed(shingles: np.ndarray) -> bytes:
    """The upper 48 bits of each shingle, which still tell those of two documents apart."""
    return (shingles >> np.uint64(16)).view(np.uint16).reshape(-1, 4)[:, :3].tobytes()


def _numbers(packed: bytes) -> np.ndarray:
    """The numbers behind _packed, in the same order."""
    parts = np.frombuffer(packed, np.uint16).reshape(-1, 3).astype(np.uint64)
    return parts[:, 0] | parts[:, 1] << np.uint64(16) | parts[:, 2] << np.uint64(32)


def _pairs_across(member: DataFrame, keys: DataFrame, percent: int) -> DataFrame:
    """Documents (a, b) of different groups that share a shingle in their heads, and what bounds their similarity.

    A pair comes once for each shingle that few documents have, and about once for all that many have.
    """
    sides = [F.col(f"{side}.{name}") for name in ("rest", "n") for side in "xy"]

    def paired(member: DataFrame, crowded: bool, possible: Column) -> DataFrame:
        """Documents of different groups that share a shingle at hand, where sizes and ``possible`` allow similarity."""
        pairs = member.alias("x").join(
            member.alias("y"),
            (F.col("x.shingle") == F.col("y.shingle"))
            & (F.col("x.key") < F.col("y.key"))
            & (F.col("x.group") != F.col("y.group"))
            & (F.least("x.n", "y.n") * 100 >= F.greatest("x.n", "y.n") * percent)
            & possible,
        )
        in_crowds = F.least("x.in_crowds", "y.in_crowds").alias("in_crowds")
        ends = F.col("x.key").alias("a"), F.col("y.key").alias("b")
        # Both sides need the same columns, so that they are shuffled once for both.
        return pairs.select(*ends, F.lit(crowded).alias("crowded"), in_crowds, *[side.alias(f"side_{i}") for i, side in enumerate(sides)])

    # Documents that share a passage with many others are paired there only if crowds alone could make them similar,
    # and their outlines too; all other similar pairs also share some shingle that few have, and meet there.
    # At the first crowd that two documents share, all others that they share are still to come; only there must they meet.
    last = Window.partitionBy("key").orderBy("place").rowsBetween(-REMEMBERED, -1)
    crowd = member.where("crowded").withColumn("met", F.collect_list("shingle").over(last))
    crowd = crowd.join(keys.select("key", "outline"), "key")
    room = {name: _near_enough(F.least(f"x.{name}", f"y.{name}"), *sides, percent) for name in ("crossing", "crowds_left")}
    few = paired(member.where("NOT crowded"), False, room["crossing"])
    return few.union(paired(crowd, True, room["crowds_left"] & _like_outlines(percent) & ~F.arrays_overlap("x.met", "y.met")))


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose sets are similar enough, counted exactly."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(len(batch), bool)
            for i in range(len(batch)):
                x, y = (_numbers(batch.column(c)[i].as_buffer()) for c in ("x", "y"))
                at = np.minimum(np.searchsorted(y, x), len(y) - 1)
                both = int((y[at] == x).sum())
                keep[i] = 100 * both >= percent * (len(x) + len(y) - both)
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    first = sets.select(F.col("key").alias("a"), F.col("shingles").alias("x"))
    second = sets.select(F.col("key").alias("b"), F.col("shingles").alias("y"))
    return pairs.join(first, "a").join(second, "b").select("a", "b", "x", "y").mapInArrow(count, "a long, b long")


def link_documents(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for each row of ``docs`` (doc_id, text).

    component_id is the smallest doc_id reachable by links.  A text with fewer
    than five words has its word sequence as its one shingle; a null text or
    one without words has none and links with nothing.  Equal sets link.
    Repeated rows are returned each.  Other columns are not read.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    stage = Staging(spark, "jaccard")
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("row"))
    frequent = spark.sparkContext.broadcast(_frequent_shingles(docs))

    def head(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, rank = frequent.value
        for batch in batches:
            keys, sizes, heads, outlines = [], [], [], []
            for s in shingle_sets(_texts(batch["text"])):
                keys.append(_key(s) if len(s) else None)
                sizes.append(len(s))
                outlines.append(_outline(s))
                if len(known) and len(s):
                    at = np.minimum(np.searchsorted(known, s), len(known) - 1)
                    common = known[at] == s
                    s = np.concatenate([s[~common], s[common][np.argsort(rank[at[common]])]])
                # Similar sets share at least percent % of the larger, so one shingle outside its last ones.
                heads.append(s[: len(s) - -(-percent * len(s) // 100) + 1].view(np.int64))
            found = {"key": pd.array(keys, "Int64"), "n": sizes, "head": heads, "outline": outlines}
            yield pd.DataFrame({"doc_id": batch["doc_id"], "row": batch["row"], **found})

    schema = "doc_id long, row long, key long, n long, head array<long>, outline array<long>"
    rows = stage.put("rows", docs.mapInPandas(head, schema))
    numbered = stage.put("numbered", rows.select("doc_id", "key", "n"))
    firsts = F.min("doc_id").alias("id"), F.min("row").alias("row"), *[F.first(c).alias(c) for c in ("n", "head", "outline")]
    sets = stage.put_in_turns("sets", lambda now: rows.where("key IS NOT NULL").where(now("key")).groupBy("key").agg(*firsts))
    stage.drop("rows")
    keys = stage.put("keys", sets.select("key", "id", "row", "n", "outline"))
    size = F.size("head").alias("head")
    column = Window.partitionBy("shingle").orderBy("key")

    def shared_columns(now: Callable[[str], Column]) -> DataFrame:
        """Places of documents in columns that more than one of them stands in."""
        found = sets.select("key", F.col("n").cast("int"), size, F.posexplode("head").alias("place", "shingle"))
        found = found.where(now("shingle")).withColumns({"before": F.lag("key").over(column), "after": F.lead("key").over(column)})
        return found.where("before IS NOT NULL OR after IS NOT NULL").drop("before", "after")

    columns = stage.put_in_turns("columns", shared_columns)
    stage.drop("sets")

    def shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [s for s in shingle_sets(_texts(batch["text"])) if len(s)]
            yield pd.DataFrame({"key": [_key(s) for s in found], "shingles": [_packed(s) for s in found]})

    # In each column the document that shares most columns is the hub, as the original of many variants does;
    # every document is compared with the hub that it has most columns in common with.
    column = Window.partitionBy("shingle").orderBy(F.desc("shared"), "key")
    hubs = columns.withColumn("shared", F.count("*").over(Window.partitionBy("key")).cast("int"))
    hubs = hubs.withColumn("hub", F.first(F.struct("key", "n", "place")).over(column)).alias("own")
    hubs = hubs.where("hub.key <> own.key").where(_possible("hub", "own", percent))
    hubs = hubs.groupBy("own.key", F.col("hub.key").alias("hub")).count()
    hubs = hubs.groupBy("key").agg(F.max(F.struct("count", "hub"))["hub"].alias("hub"))
    hubs = stage.put("hubs", hubs.select(F.least("key", "hub").alias("a"), F.greatest("key", "hub").alias("b")).distinct())

    def whole(pairs: DataFrame, name: str) -> DataFrame:
        """All shingles of the documents in ``pairs``, from one copy of each text."""
        paired = pairs.select(F.col("a").alias("key")).union(pairs.select("b")).distinct()
        wanted = stage.put(f"{name}-rows", keys.join(paired, "key", "left_semi").select("row"))

        def sets_of(now: Callable[[str], Column]) -> DataFrame:
            texts = docs.select("row", "text").where(now("row")).join(wanted.where(now("row")), "row", "left_semi")
            return texts.dropDuplicates(["row"]).select("text").mapInPandas(shingles, "key long, shingles binary")

        found = stage.put_in_turns(name, sets_of)
        stage.drop(f"{name}-rows")
        return found

    near = stage.put("like-hubs", _worth_counting(hubs, keys.select("key", "n", "outline"), percent))
    links = stage.put("near-hubs", _similar(near, whole(near, "hub-sets"), percent))
    stage.drop("hub-sets")
    groups = components(links, stage, "hub-links").withColumnRenamed("id", "key")
    member = columns.join(groups, "key", "left").withColumn("group", F.coalesce("component_id", "key"))
    member = stage.put("members", member.drop("component_id"))
    stage.drop("columns")
    apart = member.groupBy("shingle").agg(
        F.min("group").alias("low"), F.max("group").alias("high"), (F.count("*") > CROWD).alias("crowded")
    )
    member = member.join(apart.where("low <> high").select("shingle", "crowded"), "shingle")
    counts = {
        "crossing": F.count("*").over(Window.partitionBy("key")),
        "in_crowds": F.count_if("crowded").over(Window.partitionBy("key")),
        "crowds_left": F.count_if("crowded").over(Window.partitionBy("key").orderBy(F.desc("place"))),
    }
    member = member.withColumns({name: n.cast("int") for name, n in counts.items()})
    member = stage.put("crossing", member.withColumn("rest", F.col("n") - F.col("head")).drop("head"))
    stage.drop("members")
    across = _pairs_across(member, keys, percent)
    both = F.count_if(~F.col("crowded")) + F.first("in_crowds")
    across = across.groupBy("a", "b").agg(both.alias("both"), *[F.first(f"side_{i}").alias(f"side_{i}") for i in range(4)])
    across = across.where(_near_enough(F.col("both"), *[F.col(f"side_{i}") for i in range(4)], percent)).select("a", "b")
    across = across.join(hubs, ["a", "b"], "left_anti")
    across = stage.put("across", _worth_counting(across, keys.select("key", "n", "outline"), percent))
    links = links.union(stage.put("near-others", _similar(across, whole(across, "other-sets"), percent)))
    groups = components(links, stage, "all")

    groups = keys.select("key", "id").join(groups.withColumnRenamed("id", "key"), "key", "left")
    groups = stage.put("groups", groups.select("key", "id", F.coalesce("component_id", "key").alias("group")))
    least = groups.groupBy("group").agg(F.min("id").alias("component_id"))
    groups = stage.put("result", groups.join(least, "group").select("key", "component_id"))
    stage.drop("other-sets", "crossing")
    return numbered.join(groups, "key", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def drop_similar(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Keeps the document with the smallest doc_id of each group, with all its columns."""
    dropped = link_documents(docs, percent).where("doc_id <> component_id").select(F.col("doc_id").alias("__dropped"))
    return docs.join(dropped, docs["doc_id"] == dropped["__dropped"], "left_anti").select(*other_columns(docs))


def run_link_documents(spark: SparkSession, base: str) -> DataFrame:
    """Groups of similar documents among all that are stored."""
    return link_documents(read_table(spark, base, "documents"))
