"""Near copies: a Jaccard join on sets of five-word shingles.

Equal sets form a class that takes part once.  Two classes are compared if they
begin with the same shingle in *each* of several random orders of all shingles.
Documents that merely quote the same passages rarely do.  A single such filter
would also miss many pairs that match, so there are as many, each with orders of
its own, as leave a matching pair out with a chance of ``missed`` only.  Pairs
that pass a filter are then compared by their whole sets.

Links matter only between documents not yet connected.  So a group of many near
copies is not compared pair by pair: first all candidates of a filter are
compared with one of them, and what is connected afterwards is left alone.  All
pairs that still are apart meet at the end.  There a short bitmap of each set
shows at once that most of them share too little: a bit that only one of two
sets has stands for a shingle that the other lacks.  Such a pair goes no further,
and as the bitmaps bound the similarity from above, none that matches is lost.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.llm.components import components
from logweave.llm.shingles import blocks, mix, shingle_sets
from logweave.llm.steps import any_repeated, in_batches, saved, sent_if_few

#: Orders in which a pair must begin alike at once.
ORDERS = 5
#: Chance that all filters miss a pair at the threshold; pairs above it are missed far more rarely.
MISSED = 1e-12
#: Rounds at most in which documents meet hubs only, and hubs that each is compared with in a round.
_ROUNDS = 3
_HUBS = 8
#: Shingles of all sets that every executor may hold at once (16 MB).  The driver holds them several times while it sends them.
_HELD = 2_000_000
#: Numbers of 64 bits in the bitmap of a set.  Sets of very many shingles fill it, and then it tells less; with more
#: numbers, the code that compares two bitmaps gets too large for the JVM to compile.
_MARKS = 28
#: Shingles that are ordered at a time, so that they stay in the processor's cache.
_TOGETHER = 1 << 16


def filters_needed(threshold: float, missed: float = MISSED) -> int:
    """So many filters miss a pair with a similarity of ``threshold`` with a chance of ``missed``."""
    alike = threshold**ORDERS
    return 1 if alike >= 1 else math.ceil(math.log(missed) / math.log1p(-alike))


def filter_keys(values: np.ndarray, bounds: np.ndarray, filters: int) -> np.ndarray:
    """One row for each set between ``bounds`` (none empty): a key for each filter, made of the first shingles in its orders."""
    keys = np.zeros((len(bounds) - 1, filters), np.uint64)
    factors = np.random.default_rng(8).integers(1 << 31, size=(filters, ORDERS), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    short = (values >> np.uint64(32)).astype(np.uint32)
    start = 0
    while start < len(bounds) - 1:
        end = max(start + 1, int(np.searchsorted(bounds, bounds[start] + _TOGETHER, side="right")) - 1)
        part, begins = short[bounds[start] : bounds[end]], bounds[start:end] - bounds[start]
        for i, own in enumerate(factors):
            key = np.full(end - start, i, np.uint64)
            for factor in own:
                order = part * factor
                order ^= order >> np.uint32(15)
                order *= np.uint32(0x2C1B3C6D)
                key = mix(key ^ np.minimum.reduceat(order, begins))
            keys[start:end, i] = key
        start = end
    return keys


def _sketches(docs: DataFrame, filters: int) -> DataFrame:
    """Per document the size and name of its shingle set, and its key in each filter."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, part in blocks(batch.column(1)):
                values, bounds = shingle_sets(part)
                names = [hashlib.blake2b(values[a:b].tobytes(), digest_size=16).digest() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                sizes = np.diff(bounds)
                keys = filter_keys(values, np.append(bounds[:-1][sizes > 0], len(values)), filters).view(np.int64)
                ends = np.concatenate([[0], np.cumsum(np.where(sizes > 0, filters, 0))])
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys.ravel()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(part)), pa.array(sizes, pa.int64()), pa.array(names, pa.binary()), lists],
                    names=["doc_id", "n", "set_name", "keys"],
                )

    return docs.transform(in_batches, run, "doc_id long, n long, set_name binary, keys array<long>")


def bitmaps(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of ``_MARKS`` numbers for each set between ``bounds``; every shingle sets the bit that its hash names."""
    bits = 64 * _MARKS
    out = np.zeros((len(bounds) - 1, _MARKS), np.int64)
    for start in range(0, len(out), 4096):
        own = bounds[start : start + 4097]
        marks = np.zeros((len(own) - 1, bits), bool)
        marks[np.repeat(np.arange(len(own) - 1), np.diff(own)), values[own[0] : own[-1]] % np.uint64(bits)] = True
        out[start : start + len(marks)] = np.packbits(marks, axis=1).view(np.int64)
    return out


def _whole_sets(docs: DataFrame) -> DataFrame:
    """All shingles of each document, and their bitmap."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, part in blocks(batch.column(1)):
                values, bounds = shingle_sets(part)
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values.view(np.int64)))
                ends = pa.array(np.arange(len(part) + 1) * _MARKS, pa.int32())
                marks = pa.ListArray.from_arrays(ends, pa.array(bitmaps(values, bounds).ravel()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(part)), lists, marks], names=["doc_id", "shingles", "marks"]
                )

    return docs.transform(in_batches, run, "doc_id long, shingles array<long>, marks array<long>")


def _shared_keys(sketches: DataFrame) -> DataFrame:
    """``key, doc_id, n`` for the keys that several documents have.

    Most keys have one document only, so they are shuffled once and left out
    there.  A document has one key in each filter: even a key that all documents
    have adds no more rows to a task than there are documents.
    """
    each = sketches.select(F.explode("keys").alias("key"), "doc_id", "n")
    often = F.count("*").over(Window.partitionBy("key"))
    return each.withColumn("often", often).where("often > 1").drop("often")


def _verified(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The rows of ``pairs (doc_id, other)`` that reach the threshold; only sets that they name move."""
    named = pairs.select("doc_id").union(pairs.select("other")).distinct().transform(saved)
    sets = sets.select("doc_id", "shingles").join(sent_if_few(named), "doc_id", "left_semi").transform(saved)
    if (sets.agg(F.sum(F.size("shingles"))).first()[0] or 0) <= _HELD:
        # Many pairs of few sets: the pairs stay where they are.
        sets = F.broadcast(sets)
    others = sets.withColumnsRenamed({"doc_id": "other", "shingles": "other_shingles"})
    shared = F.size(F.array_intersect("shingles", "other_shingles"))
    union = F.size("shingles") + F.size("other_shingles") - shared
    return (
        pairs.join(sets, "doc_id")
        .join(others, "other")
        .where(shared >= union * threshold - 1e-9)
        .select(F.col("doc_id").alias("a"), F.col("other").alias("b"))
    )


_MEMBER = ("doc_id", "n", "component")
# The parts of a bitmap as columns of their own, which a join compares much faster than an array.
_PARTS = [f"marks_{i}" for i in range(_MARKS)]


def _bits() -> Column:
    """How many bits of a bitmap are set."""
    return reduce(add, (F.bit_count(F.col(p)) for p in _PARTS))


def _may_match(threshold: float) -> Column:
    """Whether the bitmaps of two sets leave room for a similarity of ``threshold``.

    A bit of one set alone is a shingle that the other lacks; all others may be shared.
    """
    # One sum for both sets: Spark's code for a longer condition is too large to be compiled to machine code.
    common = reduce(add, (F.bit_count(F.col(p).bitwiseAND(F.col(f"other_{p}"))) for p in _PARTS))
    hidden = F.least(F.col("n") - F.col("bits"), F.col("other_n") - F.col("other_bits"))
    return common + hidden >= (F.col("n") + F.col("other_n")) * (threshold / (1 + threshold)) - 1e-6


def _meetings(own: DataFrame, sets: DataFrame, threshold: float, turn: int, everyone: bool) -> DataFrame:
    """Pairs ``doc_id < other`` of different components that share a key and have near sizes.

    Unless ``everyone`` meets, all documents with a key meet one of them, its hub
    in this turn, and each keeps the hubs it meets most often.  If everyone does,
    pairs part again where their bitmaps rule a link out.
    """
    apart = F.min("component") < F.max("component")
    hub = F.min(F.struct(F.xxhash64("doc_id", "key", F.lit(turn)), *_MEMBER)).alias("hub")
    # A key is settled once all it brings together is one component.
    groups = own.groupBy("key").agg(apart.alias("apart"), hub).where("apart")
    if not everyone:
        others = groups.select("key", *(F.col(f"hub.{c}").alias(f"other_{c}") for c in _MEMBER))
    else:
        marks = sets.select("doc_id", *(F.col("marks")[i].alias(p) for i, p in enumerate(_PARTS))).withColumn("bits", _bits())
        own = own.join(groups.select("key"), "key").join(F.broadcast(marks) if marks.count() * _MARKS <= _HELD else marks, "doc_id")
        others = own.select("key", *(F.col(c).alias(f"other_{c}") for c in (*_MEMBER, "bits", *_PARTS)))
    sizes = (F.col("n") >= F.col("other_n") * threshold) & (F.col("other_n") >= F.col("n") * threshold)
    met = own.join(others, "key").where(sizes & (F.col("component") != F.col("other_component")))
    if everyone:
        # Each pair once, in the order of its ids.
        met = met.where((F.col("doc_id") < F.col("other_doc_id")) & _may_match(threshold))
    if not everyone:
        met = met.groupBy("doc_id", "other_doc_id").agg(F.count("*").alias("common"))
        best = Window.partitionBy("doc_id").orderBy(F.desc("common"), "other_doc_id")
        met = met.withColumn("choice", F.row_number().over(best)).where(F.col("choice") <= _HUBS)
    return met.select(F.least("doc_id", "other_doc_id").alias("doc_id"), F.greatest("doc_id", "other_doc_id").alias("other")).distinct()


def _joined(names: DataFrame, links: DataFrame) -> DataFrame:
    """``names (doc_id, component)`` after adding ``links (a, b)``; only components are linked, not documents."""
    of = {c: names.select(F.col("doc_id").alias(c), F.col("component").alias(f"of_{c}")) for c in ("a", "b")}
    between = (
        links.join(of["a"], "a", "left")
        .join(of["b"], "b", "left")
        .select(F.coalesce("of_a", "a").alias("a"), F.coalesce("of_b", "b").alias("b"))
        .where("a <> b")
        .distinct()
    )
    merged = components(between).select(F.col("node").alias("component"), F.col("component").alias("merged"))
    new = links.select(F.explode(F.array("a", "b")).alias("doc_id")).withColumn("component", F.col("doc_id"))
    nodes = names.unionByName(new).groupBy("doc_id").agg(F.min("component").alias("component"))
    return nodes.join(merged, "component", "left").select("doc_id", F.coalesce("merged", "component").alias("component")).transform(saved)


def _connected(shared: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """``doc_id, component`` of all classes with a link, as the join of all pairs would give them."""
    spark = shared.sparkSession
    tried = spark.createDataFrame([], "doc_id long, other long")
    names = spark.createDataFrame([], "doc_id long, component long")
    turn, everyone = 0, False
    while True:
        own = shared.join(names, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
        pairs = _meetings(own, sets, threshold, turn, everyone).join(tried, ["doc_id", "other"], "left_anti").transform(saved)
        new = _verified(pairs, sets, threshold).transform(saved)
        tried = tried.unionByName(pairs)
        found = not new.isEmpty()
        if found:
            names = _joined(names, new)
        if everyone:
            return names
        # Once hubs connect nothing more, or after a few turns, all that is still apart meets in pairs.
        turn += 1
        everyone = not found or turn == _ROUNDS


def near_copies(docs: DataFrame, threshold: float = 0.75, missed: float = MISSED) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row of ``docs (doc_id, text)``.

    Two documents link if their sets of five-word shingles have a Jaccard
    similarity of ``threshold`` or more; ``component_id`` is the smallest
    ``doc_id`` that can be reached by links, the document itself included.
    ``missed`` bounds the chance that a pair at the threshold is overlooked.

    A text of fewer than five words has one shingle of all its words.  A text
    that is null or has no word has none and links with nothing.  Repeated rows
    stay; other columns are ignored; an empty table gives no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    sketches = _sketches(texts, filters_needed(threshold, missed)).transform(saved)
    own = sketches.select("doc_id", "n", "set_name")
    firsts = own.where("n > 0").groupBy("set_name").agg(F.min("doc_id").alias("first")).transform(saved)
    one_each = sent_if_few(firsts.select(F.col("first").alias("doc_id")))
    shared = _shared_keys(sketches.where("n > 0").join(one_each, "doc_id", "left_semi")).transform(saved)
    candidates = shared.select("doc_id").distinct().transform(saved)
    sets = _whole_sets(texts.join(sent_if_few(candidates), "doc_id", "left_semi"))
    if any_repeated(own.select("doc_id")):
        sets = sets.dropDuplicates(["doc_id"])
    sets = sets.transform(saved)
    names = _connected(shared, sets, threshold).withColumnRenamed("doc_id", "first")
    return (
        own.join(firsts, "set_name", "left")
        .join(names, "first", "left")
        .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "first", "doc_id").alias("component_id"))
    )
