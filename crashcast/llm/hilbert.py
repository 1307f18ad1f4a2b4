"""Shards whose files cover small boxes of several metadata columns at once.

Each column is quantised at its own quantiles, the cells of the resulting grid
are ordered along a Hilbert curve, and the documents, in that order, are cut
into runs of equal count.  Files written from such runs have narrow ranges in
every column, so a filter on any of them skips most files.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashcast.llm.staging import other_columns
from crashcast.sources.tables import read_table

DIMENSIONS = ("source", "lang", "n_chars", "doc_id")
#: Each dimension gets 2 ** BITS levels.
BITS = 4
#: Parts into which the rows of one cell are numbered, as a cell may hold a large share of all rows.
PARTS = 64


def _as_number(df: DataFrame, names: tuple[str, ...]) -> dict[str, Column]:
    """An order-preserving number per column; for text, of the seven bytes after the prefix that all values share."""
    kinds = dict(df.dtypes)
    text = [n for n in names if kinds[n] in ("string", "binary")]
    shared = dict.fromkeys(text, 0)
    if text:
        ends = df.agg(*[f(F.col(n).cast("binary")) for n in text for f in (F.min, F.max)]).first()
        for i, n in enumerate(text):
            low, high = (bytes(x or b"") for x in ends[2 * i : 2 * i + 2])
            shared[n] = len(os.path.commonprefix([low, high]))
    out = {}
    for n in names:
        if n in text:
            seven = F.hex(F.substring(F.col(n).cast("binary"), shared[n] + 1, 7))
            out[n] = F.conv(F.rpad(seven, 14, "0"), 16, 10).cast("double")
        else:
            out[n] = (F.unix_date(n) if kinds[n] == "date" else F.col(n)).cast("double")
    return out


def _levels(df: DataFrame, names: tuple[str, ...], bits: int) -> list[Column]:
    """Per column its quantile level, 0 to 2 ** bits - 1; null has level 0."""
    numbers = _as_number(df, names)
    at = [i / 2**bits for i in range(1, 2**bits)]
    cuts = df.agg(*[F.percentile_approx(numbers[n], at, 1000) for n in names]).first()
    return [
        F.coalesce(sum(((numbers[n] > c).cast("int") for c in sorted(set(cut or []))), F.lit(0)), F.lit(0))
        for n, cut in zip(names, cuts, strict=True)
    ]


def hilbert_index(df: DataFrame, axes: list[str], bits: int, name: str) -> DataFrame:
    """Adds the position of integer coordinates ``axes`` along the Hilbert curve.

    This is Skilling's transform of coordinates to the transposed index, by bit
    operations on columns, after which the bits are interleaved.
    """
    first = axes[0]
    for level in range(bits - 1, 0, -1):
        bit, below = 1 << level, (1 << level) - 1
        for axis in axes:
            swap = F.when(F.col(axis).bitwiseAND(bit) == 0, F.col(first).bitwiseXOR(F.col(axis)).bitwiseAND(below))
            changed = {first: F.col(first).bitwiseXOR(F.coalesce(swap, F.lit(below)))}
            if axis != first:
                changed[axis] = F.col(axis).bitwiseXOR(F.coalesce(swap, F.lit(0)))
            else:
                changed[first] = F.when(F.col(axis).bitwiseAND(bit) == 0, F.col(axis)).otherwise(changed[first])
            df = df.withColumns(changed)
    for before, axis in zip(axes, axes[1:], strict=False):
        df = df.withColumn(axis, F.col(axis).bitwiseXOR(F.col(before)))
    turn = F.lit(0)
    for level in range(bits - 1, 0, -1):
        turn = turn.bitwiseXOR(F.when(F.col(axes[-1]).bitwiseAND(1 << level) != 0, (1 << level) - 1).otherwise(0))
    df = df.withColumn("__turn", turn).withColumns({a: F.col(a).bitwiseXOR(F.col("__turn")) for a in axes})
    index = F.lit(0).cast("long")
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            index = index * 2 + F.shiftright(F.col(axis), level).bitwiseAND(1)
    return df.withColumn(name, index).drop("__turn")


def hilbert_shards(
    docs: DataFrame, shards: int = 8, dimensions: tuple[str, ...] = DIMENSIONS, bits: int = BITS
) -> DataFrame:
    """Adds ``shard`` (0 to shards - 1), ``slot`` (place in the shard, from 0) and ``hilbert_index``.

    Shard sizes differ by one row at most.  Nulls take the lowest level of
    their dimension; rows that tie in all dimensions are ordered by doc_id,
    and repeated rows take neighbouring slots in any order.  Columns that have
    one of the three names already are replaced.  An empty table stays empty.
    """
    axes = [f"__axis{i}" for i in range(len(dimensions))]
    levels = _levels(docs, dimensions, bits)
    cell = sum((level.cast("long") * 2 ** (bits * i) for i, level in enumerate(levels)), F.lit(0).cast("long"))
    part = F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).cast("int")

    counts = docs.select(cell.alias("__cell"), part.alias("__part")).groupBy("__cell", "__part").count()
    counts = counts.withColumn(
        "__before", F.sum("count").over(Window.partitionBy("__cell").orderBy("__part")) - F.col("count")
    )
    # A grid has a fixed number of cells, so this one ordered window stays small.
    cells = counts.groupBy("__cell").agg(F.sum("count").alias("__n"))
    unpacked = [F.shiftright("__cell", bits * i).bitwiseAND(2**bits - 1).cast("int") for i in range(len(axes))]
    cells = hilbert_index(cells.withColumns(dict(zip(axes, unpacked, strict=True))), axes, bits, "hilbert_index")
    along = Window.orderBy("hilbert_index")
    cells = cells.select(
        "__cell",
        "hilbert_index",
        (F.sum("__n").over(along) - F.col("__n")).alias("__start"),
        F.sum("__n").over(Window.partitionBy()).alias("__total"),
    )
    starts = counts.join(cells, "__cell").select(
        "__cell", "__part", "hilbert_index", "__total", (F.col("__start") + F.col("__before")).alias("__start")
    )

    kept = other_columns(docs, "shard", "slot", "hilbert_index")
    order = Window.partitionBy("__cell", "__part").orderBy("doc_id")
    return (
        docs.select(*kept, cell.alias("__cell"), part.alias("__part"))
        .withColumn("__row", F.row_number().over(order))
        .join(starts, ["__cell", "__part"])
        .withColumn("__rank", F.col("__start") + F.col("__row") - 1)
        .withColumn("shard", F.expr(f"(__rank * {shards}) div __total").cast("int"))
        .withColumn("slot", F.expr(f"__rank - (shard * __total + {shards - 1}) div {shards}"))
        .select(*kept, "shard", "slot", "hilbert_index")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Writes one folder of files per shard, each in curve order."""
    (
        sharded.repartition("shard", F.floor(F.col("slot") / 1_000_000))
        .sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard")
        .parquet(path)
    )


def run_hilbert_shards(spark: SparkSession, base: str, shards: int = 8) -> DataFrame:
    """Puts all stored documents into shards of equal row count along the curve."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, base, "documents").select(
        "doc_id",
        "source",
        "lang",
        "n_chars",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    return hilbert_shards(docs, shards).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "hilbert_index",
    )
