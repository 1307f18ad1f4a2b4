"""Mixing of text sources to flattened weights.

A source's weight is its share of all tokens raised to an exponent.  The
exponent is found by bisection: the flattest mixture that repeats no source
more often than allowed and is no more even than asked for.  Each source's
documents are dealt into hash blocks; every pass over a source goes through
its blocks in a new random order, and the last pass stops when the source's
token budget is met.  What is read of a source is laid evenly along the mixed
order: each of its blocks covers a stretch, over which its documents are strewn.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashcast.llm.staging import Staging, other_columns
from crashcast.sources.tables import read_table

#: How often a document of the rarest source may be read for one reading of the commonest.
REPETITION_LIMIT = 2.0
#: Blocks that a source is dealt into; the budget is met to within half a block.
SOURCE_BLOCKS = 256
#: Tokens in one block of the mixed order, the unit that is shuffled as a whole.
BLOCK_TOKENS = 1_000_000
#: Halvings of the exponent's range [0, MAX_EXPONENT] by one job, and the number of such jobs.
HALVINGS, JOBS, MAX_EXPONENT = 5, 6, 4.0


def temperature(totals: DataFrame, repetition_limit: float, target_entropy: float | None) -> float:
    """The smallest exponent within both limits, from ``totals`` (share of tokens per source, all positive).

    Each job evaluates all midpoints that the next few halvings can reach, so
    the sources are never brought to the driver.
    """
    low, high = 0.0, MAX_EXPONENT
    for _ in range(JOBS):
        n = 2**HALVINGS
        tried = [low + (high - low) * i / n for i in range(1, n)]
        sums = []
        for a in tried:
            weight, over = F.pow("share", F.lit(a)), F.pow("share", F.lit(a - 1))
            entropy = F.log(F.sum(weight)) - a * F.sum(weight * F.log("share")) / F.sum(weight)
            sums.append(F.struct((F.max(over) / F.min(over)).alias("repeated"), entropy.alias("entropy")))
        found = totals.agg(F.array(*sums)).first()[0]
        left, right = 0, n
        while right - left > 1:
            middle = (left + right) // 2
            x = found[middle - 1]
            fits = x["repeated"] is None or (
                # Above exponent 1 large sources repeat most; the limit binds below it only.
                (x["repeated"] <= repetition_limit or tried[middle - 1] >= 1)
                and (target_entropy is None or x["entropy"] <= target_entropy)
            )
            left, right = (left, middle) if fits else (middle, right)
        low, high = low + (high - low) * left / n, low + (high - low) * right / n
    return high


def mixture_plan(
    docs: DataFrame,
    stage: Staging,
    repetition_limit: float = REPETITION_LIMIT,
    target_entropy: float | None = None,
    budget: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """For each source and block, the passes that read it and the stretch of the mixed order that each covers.

    A stretch is given by its start and length (``first``, ``span``), counted in blocks of the mixed order.
    """
    blocks = docs.select(
        F.col("source").alias("__source"),
        _block().alias("__block"),
        (F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)) + 1).alias("tokens"),
    )
    blocks = stage.put("blocks", blocks.groupBy("__source", "__block").agg(F.sum("tokens").alias("tokens")))
    totals = blocks.groupBy("__source").agg(F.sum("tokens").alias("source_tokens"))
    total = totals.agg(F.sum("source_tokens")).first()[0] or 1
    shares = stage.put("shares", totals.withColumn("share", F.col("source_tokens") / total))
    exponent = temperature(shares, repetition_limit, target_entropy)

    weight = F.pow("share", F.lit(exponent))
    norm, least = shares.agg(F.sum(weight), F.min(weight / F.col("share"))).first()
    # Without a budget, take the smallest that reads every document at least once.
    budget = budget or total * (norm or 1.0) / (least or 1.0)
    shares = shares.withColumn("weight", weight / (norm or 1.0)).withColumn(
        "readings", F.greatest(F.lit(budget) * F.col("weight") / F.col("source_tokens"), F.lit(1e-9))
    )
    passes = F.sequence(F.lit(0), F.ceil(F.round("readings", 9)).cast("int") - 1)
    same = blocks["__source"].eqNullSafe(shares["__source"])
    turns = blocks.join(shares.drop("share"), same).select(
        blocks["__source"], "__block", "tokens", "source_tokens", "weight", "readings", F.explode(passes).alias("reading")
    )
    shuffled = Window.partitionBy("__source", "reading").orderBy(
        F.xxhash64("__source", "reading", "__block", F.lit(seed)), "__block"
    )
    start = F.col("reading") + (F.sum("tokens").over(shuffled) - F.col("tokens")) / F.col("source_tokens")
    size = F.col("tokens") / F.col("source_tokens")
    out_blocks = max(1, round(budget / BLOCK_TOKENS))
    # Stretches fill the order up to just before its end, whether the last pass stopped early or late.
    scale = F.lit(out_blocks * (1 - 1e-12)) / F.max(F.col("start") + size).over(Window.partitionBy("__source"))
    plan = (
        turns.withColumn("start", start)
        .where(F.col("start") + size / 2 <= F.col("readings") + 1e-9)
        .withColumn("scale", scale)
        .select(
            "__source", "__block", "weight", "reading", (F.col("start") * F.col("scale")).alias("first"), (size * F.col("scale")).alias("span")
        )
    )
    return stage.put("plan", plan.coalesce(1) if out_blocks * SOURCE_BLOCKS < 1_000_000 else plan)


def _block():
    return F.pmod(F.xxhash64("doc_id"), F.lit(SOURCE_BLOCKS)).cast("int")


def mix_sources(
    docs: DataFrame,
    repetition_limit: float = REPETITION_LIMIT,
    target_entropy: float | None = None,
    budget: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """The documents as the mixture reads them: one row per reading.

    Adds ``weight`` (the source's), ``reading`` (0 for the first pass),
    ``mix_block`` and ``mix_order``; sorted by the last two, the rows are in
    training order and every block holds the sources by weight.  Columns of
    these names are replaced.  Tokens are white-space words plus an end; a
    null text has only the end.  Rows without a source form a source of their
    own; repeated rows are read equally often.  ``budget`` is in tokens; by
    default it is the smallest that leaves no document out.  An empty table
    stays empty.
    """
    stage = Staging(docs.sparkSession, "mixture")
    plan = mixture_plan(docs, stage, repetition_limit, target_entropy, budget, seed)
    kept = other_columns(docs, "weight", "reading", "mix_block", "mix_order")
    rows = docs.select(*kept, F.col("source").alias("__own"), _block().alias("__own_block"))
    same = rows["__own"].eqNullSafe(plan["__source"]) & (rows["__own_block"] == plan["__block"])
    order = F.xxhash64("doc_id", "reading", F.lit(seed)).alias("mix_order")
    # Another hash than the order's, or sources would lie apart within a block.
    along = F.shiftrightunsigned(F.xxhash64("doc_id", "reading", F.lit(seed), F.lit("block")), 11) / F.lit(2.0**53)
    block = F.floor(F.col("first") + along * F.col("span")).cast("int").alias("mix_block")
    return rows.join(plan, same).select(*kept, "weight", "reading", block, order)


def in_mixed_order(mixed: DataFrame) -> DataFrame:
    """Brings the rows of a mixture into training order, block by block."""
    return mixed.repartition("mix_block").sortWithinPartitions("mix_block", "mix_order")


def run_mix_sources(spark: SparkSession, base: str) -> DataFrame:
    """The mixed reading order of all stored documents."""
    mixed = mix_sources(read_table(spark, base, "documents"))
    return mixed.select("doc_id", "source", "weight", "reading", "mix_block", "mix_order")
