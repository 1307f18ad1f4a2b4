"""Near-duplicate embeddings by a forest of random-projection trees.

Every tree splits the vectors again and again by their projection on the line
between two random ones.  Vectors near a split go to both sides, so that close
pairs seldom part.  A split that would part the links of a large group is not
made; such a group stays whole, however large.  All pairs within a leaf are
compared exactly.  A pair that
meets in several leaves counts only in the first, so link counts need no list
of pairs, and each leaf passes on one edge per linked vector for the groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashcast.llm.components import components
from crashcast.llm.staging import Staging, prepare_workers
from crashcast.sources.tables import read_table

COSINE = 0.9
TREES = 6
#: Vectors that the trees are fitted on; all vectors are then sent down the trees.
SAMPLE = 20_000
#: Splitting stops at about so many vectors; a larger leaf is compared in blocks of this size.
LEAF = 2_000
#: Share of a node's vectors, around the split, that goes to both sides.
SPILL = 0.2
#: Fewest sampled vectors from which a split is fitted.
FEWEST = 32
#: Largest share of a node's sampled links that a split may part.
PARTED = 0.02
#: Directions tried for a split, and where along them it may lie, as shares of the node's vectors; even splits first.
DIRECTIONS, CUTS = 8, (0.5, 0.4, 0.6, 0.3, 0.7, 0.2, 0.8)
#: Links looked at for each sampled vector.
PARTNERS = 8


@dataclass
class Node:
    """A split (direction, and the two bounds between which vectors go to both sides), or a leaf."""

    leaf: int = -1
    direction: np.ndarray | None = None
    low: float = 0.0
    high: float = 0.0
    left: Node | None = None
    right: Node | None = None


def _sampled_links(sample: np.ndarray, cosine: float, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """A few random links of every vector of ``sample`` that has any."""
    found = [(np.zeros(0, np.int64),) * 2]
    for start in range(0, len(sample), 200):
        near = sample[start : start + 200] @ sample.T >= cosine
        near[np.arange(len(near)), np.arange(start, start + len(near))] = False
        a, b = np.nonzero(near)
        own, first, count = np.unique(a, return_index=True, return_counts=True)
        pick = first[:, None] + (rng.random((len(own), PARTNERS)) * count[:, None]).astype(np.int64)
        found.append((np.repeat(own + start, PARTNERS), b[pick.ravel()]))
    a, b = (np.concatenate(x) for x in zip(*found, strict=True))
    return a, b


def fit_forest(sample: np.ndarray, population: int, cosine: float = COSINE, trees: int = TREES, seed: int = 0) -> list[Node]:
    """Trees over unit vectors; leaf ids ascend and are unique in the forest."""
    rng, leaves = np.random.default_rng(seed), 0
    one, other = _sampled_links(sample, cosine, rng)
    place = np.zeros((len(sample), DIRECTIONS))

    def split(rows: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, float, float, np.ndarray] | None:
        """The most even split found that parts few links: direction, bounds, and the place of each sampled vector."""
        ends = np.array([rng.choice(rows, 2, replace=False) for _ in range(DIRECTIONS)])
        directions = sample[ends[:, 0]] - sample[ends[:, 1]]
        place[rows] = sample[rows] @ directions.T
        a, b = place[one[links]], place[other[links]]
        least, most = np.minimum(a, b), np.maximum(a, b)
        for cut in CUTS:
            low, high = np.quantile(place[rows], [cut - SPILL / 2, cut + SPILL / 2], axis=0)
            parted = ((least < low) & (most > high)).sum(0)
            useful = (place[rows] > high).any(0) & (place[rows] < low).any(0)
            k = np.argmin(np.where(useful, parted, len(links) + 1))
            if useful[k] and parted[k] <= PARTED * len(links):
                return directions[k], low[k], high[k], place[:, k].copy()
        return None

    def grow(rows: np.ndarray, links: np.ndarray) -> Node:
        nonlocal leaves
        if len(rows) * population > LEAF * len(sample) and len(rows) >= FEWEST:
            found = split(rows, links)
            if found:
                direction, low, high, at = found
                sides = []
                for inside in (at <= high, at >= low):
                    sides.append(grow(rows[inside[rows]], links[inside[one[links]] & inside[other[links]]]))
                return Node(-1, direction, low, high, *sides)
        leaves += 1
        return Node(leaves - 1)

    return [grow(np.arange(len(sample)), np.arange(len(one))) for _ in range(trees)]


def leaves_of(node: Node, vectors: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The leaves below ``node`` that ``rows`` of ``vectors`` fall into."""
    if node.direction is None:
        yield node.leaf, rows
    elif len(rows):
        at = vectors[rows] @ node.direction
        yield from leaves_of(node.left, vectors, rows[at <= node.high])
        yield from leaves_of(node.right, vectors, rows[at >= node.low])


def _unit(column: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(column), width))
    for i, v in enumerate(column):
        out[i, : len(v)] = v
    scale = np.abs(out).max(1, keepdims=True)  # keeps squares within range
    out /= np.where(scale > 0, scale, 1)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-300)


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest index that links ``a``-``b`` connect each of n items with."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def links_in_leaf(leaf: int, block: pd.DataFrame, other: pd.DataFrame | None, width: int, cosine: float) -> pd.DataFrame:
    """Linked vectors of one leaf (or of two blocks of it): links first met here, and a vector of the same group."""
    rows = block if other is None else pd.concat([block, other], ignore_index=True)
    unit, size = _unit(rows["embedding"], width), rows["embedding"].map(len).to_numpy()
    most = int(rows["leaves"].map(len).max())
    leaves = np.full((len(rows), most), -1)
    for i, own in enumerate(rows["leaves"]):
        leaves[i, : len(own)] = np.where(np.asarray(own) < leaf, own, -1)
    copies, count = rows["copies"].to_numpy(), np.zeros(len(rows), np.int64)
    split, found = len(block), []
    for start in range(0, split, 500):
        stop = min(start + 500, split)
        first = start if other is None else split
        a, b = np.nonzero(unit[start:stop] @ unit[first:].T >= cosine)
        a, b = a + start, b + first
        pair = (a < b) & (size[a] == size[b])
        a, b = a[pair], b[pair]
        members = np.unique(np.concatenate([a, b]))
        found.append((members, _roots(len(rows), a, b)[members]))  # as few links as join the same vectors
        for i in range(0, len(a), 100_000):
            x, y = a[i : i + 100_000], b[i : i + 100_000]
            met = np.zeros(len(x), bool)
            for k in range(most):
                own = leaves[x, k]
                met |= (own >= 0) & (leaves[y] == own[:, None]).any(1)
            np.add.at(count, x[~met], copies[y[~met]])
            np.add.at(count, y[~met], copies[x[~met]])
    a, b = (np.concatenate(x) for x in zip(*found, strict=True))
    root, linked = _roots(len(rows), a, b), np.unique(np.concatenate([a, b]))
    ids = rows["id"].to_numpy()
    return pd.DataFrame({"id": ids[linked], "links": count[linked], "near": ids[root[linked]]})


def link_embeddings(vectors: DataFrame, cosine: float = COSINE, trees: int = TREES) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for each row of ``vectors`` (vec_id, embedding).

    Vectors link when their cosine, in double precision, is at least
    ``cosine``; vectors of different length never do.  A vector that is null,
    empty or zero, or holds a null or non-finite number, has no links and is
    its own group.  Equal vectors are compared once and linked with each
    other.  vec_id must be unique; other columns are not read.
    """
    spark = vectors.sparkSession
    prepare_workers(spark)
    stage = Staging(spark, "forest")
    usable = F.coalesce(
        F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0),
        F.lit(False),
    )
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    distinct = stage.put(
        "distinct",
        rows.where(usable).groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")),
    )
    n, width = distinct.agg(F.count("*"), F.max(F.size("embedding"))).first()
    width = width or 0
    chosen = distinct.orderBy(F.xxhash64("id")).limit(SAMPLE).select("embedding").toPandas()
    forest = fit_forest(_unit(chosen["embedding"], width), n, cosine, trees) if n else []

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            unit, own = _unit(batch["embedding"], width), [[] for _ in range(len(batch))]
            for tree in forest:
                for leaf, members in leaves_of(tree, unit, np.arange(len(batch))):
                    for i in members:
                        own[i].append(leaf)
            yield batch.assign(leaves=own)

    placed = stage.put(
        "placed", distinct.mapInPandas(place, "embedding array<double>, id long, copies long, leaves array<int>")
    )
    # A leaf over the usual size is dealt into blocks, and each pair of blocks is one task's work.
    sizes = placed.select(F.explode("leaves").alias("leaf")).groupBy("leaf").agg(
        F.ceil(F.count("*") / (2 * LEAF)).cast("int").alias("blocks")
    )
    members = placed.withColumn("leaf", F.explode("leaves")).join(sizes, "leaf")
    members = members.withColumn("own", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    members = members.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    members = members.withColumns({"a": F.least("own", "with"), "b": F.greatest("own", "with")})

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        leaf, a, b = key
        rows = rows.sort_values("id", ignore_index=True)
        if a == b:
            return links_in_leaf(leaf, rows, None, width, cosine)
        first = rows["own"] == a
        return links_in_leaf(leaf, rows[first], rows[~first], width, cosine)

    near = members.drop("blocks", "with").groupBy("leaf", "a", "b").applyInPandas(compare, "id long, links long, near long")
    near = stage.put("near", near)
    groups = components(near.select(F.col("id").alias("a"), F.col("near").alias("b")), stage)
    links = near.groupBy("id").agg(F.sum("links").alias("links"))
    found = distinct.join(links, "id", "left").join(groups, "id", "left").select(
        F.col("embedding").alias("same"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
    )
    found = stage.put("found", found)
    own = F.when(usable, F.col("embedding"))
    return rows.select("vec_id", own.alias("embedding")).join(found, F.col("embedding") == F.col("same"), "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("vec_id"), F.lit(True)).alias("kept"),
    )


def run_link_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate groups among all stored embeddings."""
    return link_embeddings(read_table(spark, base, "embeddings"))
