"""Mixing sources to target weights by entropy balancing.

Every document gets a rate between 0 and ``MOST`` copies.  Among all rates with
which each source yields its target number of words, entropy balancing takes
those closest to one copy of everything: a document's odds are tilted
exponentially in its size.  One number per source, the dual variable, fixes the
tilt; it solves a convex problem and is found by Newton's method.

A rate depends on source and size alone, so the iterations run over counts of
equal sizes, not over documents, and sums are exact decimals: reruns agree.
Rates become whole copies by running totals over documents in order of size,
which keeps every source within one document of its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.llm.steps import saved

#: Copies of a document at most.
MOST = 2
_ITERATIONS = 60
_GROUP = 1024
_EXACT = "decimal(38,9)"


def words(text: Column) -> Column:
    """How many runs of characters other than ASCII white space a text has (null: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def water_fill(sources: DataFrame, share: float, weights: tuple[int, ...]) -> DataFrame:
    """Add ``target`` to one row per source with its ``source`` and ``total`` words.

    Sources in order of their names (by code point, null last) weigh ``weights``,
    repeating.  They share ``share`` times all words by weight; a target stops
    at ``MOST`` times its source's words, and what is left over is shared again.
    """
    everything = Window.partitionBy()
    number = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (number % len(weights) + 1).cast("int"))
    filled = sources.withColumn("weight", weight).withColumn("most", MOST * F.col("total"))
    # From the source that is full first to the one that is full last.
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").isNull(), "source")
    before = F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = (share * F.sum("total").over(everything) - before) / open_weight
    filled = filled.withColumn("level", level)
    reached = F.max(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))).over(everything)
    return filled.withColumn("reached", reached).select(
        "source", "total", F.least(F.col("most"), F.coalesce(F.col("reached") * F.col("weight"), F.col("most"))).cast("double").alias("target")
    )


def _rate(tilt: Column, size: Column) -> Column:
    """Copies of a document of this relative size: its odds are tilted exponentially."""
    return MOST / (1 + (MOST - 1) * F.exp(-F.greatest(F.lit(-700.0), F.least(F.lit(700.0), tilt * size))))


def _balance(sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """Solve the dual: a ``tilt`` for each row of ``sources``, whose yield meets ``target``.

    ``sizes`` has ``source_key, size, n``.  A Newton step that would leave the
    bracket known to hold the solution is replaced by halving the bracket.
    """
    relative = F.col("size") * F.col("n_all") / F.col("total")
    state = sources.withColumns(
        {"tilt": F.lit(0.0), "low": F.lit(-1e9), "high": F.lit(1e9), "off": F.lit(1e18)}
    )
    fixed = ["source_key", "source", "total", "n_all", "target"]
    for _ in range(_ITERATIONS):
        rate = _rate(F.col("tilt"), relative)
        words_taken = F.col("n") * F.col("size") * rate
        slope = words_taken * relative * (1 - rate / MOST)
        yields = (
            sizes.join(state.where("total > 0"), "source_key")
            .groupBy("source_key")
            .agg(F.sum(words_taken.cast(_EXACT)).cast("double").alias("taken"), F.sum(slope.cast(_EXACT)).cast("double").alias("slope"))
        )
        short = F.col("target") - F.col("taken")
        low = F.when(short > 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(short > 0, F.col("high")).otherwise(F.col("tilt"))
        step = F.col("tilt") + short / F.greatest(F.col("slope"), F.lit(1e-9))
        # Far out, double the distance instead of halving a bracket of any width.
        middle = F.when((low > -1e9) & (high < 1e9), (low + high) / 2).otherwise(
            F.col("tilt") + F.signum(short) * (F.abs("tilt") + 1)
        )
        state = (
            state.join(yields, "source_key", "left")
            .select(
                *fixed,
                F.when(F.abs(short) < 0.5, F.col("tilt")).when((step > low) & (step < high) & (F.abs(step - F.col("tilt")) < 2 * F.abs("tilt") + 2), step).otherwise(F.coalesce(middle, "tilt")).alias("tilt"),
                F.coalesce(low, "low").alias("low"),
                F.coalesce(high, "high").alias("high"),
                F.coalesce(F.abs(short), F.lit(0.0)).alias("off"),
            )
            .transform(saved)
        )
        # A full source would need an endless tilt; it is taken whole.
        open_sources = state.where("off >= 0.5 and target < total * 1.999999 and abs(tilt) < 1e6")
        if open_sources.isEmpty():
            break
    return state


def mix(docs: DataFrame, share: float = 1.5, weights: tuple[int, ...] = (3, 1, 2), whole: bool = False) -> DataFrame:
    """How often each document of ``docs (doc_id, text, source)`` enters the mix.

    Returns ``doc_id, source, size`` (words), ``source_size``, ``target`` (words
    wanted of its source), ``rate``, ``copies`` and ``taken`` (words that enter
    the mix, repeats counted).  ``taken`` is ``copies`` times the size, except for
    one document per source that is taken in part so that its source meets the
    target; with ``whole`` there is no such document.

    A null text has no words; documents without words keep a rate of one copy.
    A null source is a source of its own.  Repeated rows are separate
    documents.  An empty table gives no rows; other columns are ignored.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    sized = docs.select("doc_id", "source", key.alias("source_key"), words(F.col("text")).alias("size")).transform(saved)
    sizes = sized.groupBy("source_key", "size").agg(F.count("*").alias("n"), F.first("source").alias("source")).transform(saved)
    sources = sizes.groupBy("source_key").agg(
        F.first("source").alias("source"),
        F.sum(F.col("size") * F.col("n")).alias("total"),
        F.sum("n").alias("n_all"),
    )
    targets = water_fill(sources, share, weights)
    sources = sources.select("source_key", "source", "n_all").join(
        targets.select(F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("source_key"), "total", "target"),
        "source_key",
    )
    tilts = _balance(sizes, sources.transform(saved))
    relative = F.col("size") * F.col("n_all") / F.col("total")
    full = F.col("target") >= F.col("total") * (MOST - 1e-6)
    rate = F.when(F.col("size") == 0, 1.0).when(full, float(MOST)).otherwise(_rate(F.col("tilt"), relative))
    by_size = Window.partitionBy("source_key").orderBy("size").rowsBetween(Window.unboundedPreceding, -1)
    groups = (
        sizes.drop("source")
        .join(tilts.select("source_key", "total", "n_all", "target", "tilt"), "source_key")
        .withColumn("rate", rate)
        .withColumn("before", F.coalesce(F.sum(F.col("n") * F.col("rate")).over(by_size), F.lit(0.5)))
        .select("source_key", "size", "n", "rate", "before", F.col("total").alias("source_size"), "target")
    )
    draw = F.xxhash64("doc_id")
    # Documents of one source and size are alike; many of them are rounded in parts.
    parts = F.ceil(F.col("n") / _GROUP)
    alike = Window.partitionBy("source_key", "size", "part").orderBy(draw, "doc_id")
    start = F.when(parts == 1, F.col("before") % 1).otherwise(F.pmod(F.xxhash64("part", "size"), F.lit(1000)) / 1000)
    rounded = (
        sized.join(groups, ["source_key", "size"])
        .withColumn("part", F.pmod(draw, parts))
        .withColumn("start", start)
        .withColumn("place", F.row_number().over(alike))
        .withColumn(
            "copies",
            F.floor(F.col("start") + F.col("place") * F.col("rate"))
            - F.floor(F.col("start") + (F.col("place") - 1) * F.col("rate")),
        )
    )
    columns = ["doc_id", "source", "size", "source_size", "target", "rate", "copies"]
    taken = F.col("copies") * F.col("size")
    if whole:
        return rounded.select(*columns, taken.alias("taken"))
    rounded = rounded.transform(saved)
    last = F.struct("size", "doc_id", "place")
    closing = rounded.groupBy("source_key").agg(
        F.round(F.first("target") - F.sum(taken)).cast("long").alias("missing"),
        F.max(F.when(F.col("copies") == 1, last)).alias("last"),
    )
    added = F.when(last == F.col("last"), F.greatest(-F.col("size"), F.least(F.col("size"), F.col("missing")))).otherwise(0)
    return rounded.join(closing, "source_key").select(*columns, (taken + F.coalesce(added, F.lit(0))).alias("taken"))
