"""Groups of nearly equal vectors, found with a forest of random-projection trees.

A tree splits all vectors again and again, each time by their position along a
random direction.  Vectors close to a split go to both sides.  Two near vectors
so end in a common leaf of most trees, and only vectors of one leaf are compared.
Leaves yield the links that hold their groups together, and the union of these
over all trees gives the groups.  Links are then counted within each group, which
holds all links of its members.

Equal vectors are compared once.  A leaf or group may still be large, so its
vectors are dealt to blocks, and each task compares two blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm.components import components
from logweave.llm.steps import in_batches, saved
from logweave.llm.vector_search import usable


@dataclass(frozen=True)
class ForestSettings:
    """Vectors per leaf and per block, the part of a direction's spread that goes to both sides, share of pairs to find.

    ``recall`` holds for pairs that are just near enough; nearer ones are found
    more often.  The number of trees follows from it and from the trees' depth.
    """

    leaf_rows: int = 2048
    block_rows: int = 2048
    spill: float = 0.16
    recall: float = 0.999


#: Directions to choose from at each level of a tree.
DIRECTIONS = 4


def _levels(rows: int, settings: ForestSettings) -> int:
    return max(0, math.ceil(math.log2(max(1, rows) / settings.leaf_rows)))


def _trees(levels: int, near: float, settings: ForestSettings) -> int:
    """Trees needed to find a pair with cosine ``near`` in a common leaf of one of them."""
    # Positions along a direction are about normal; the pair's differ by a normal amount.
    apart = math.sqrt(2 - 2 * near)
    z = 2 * settings.spill / apart
    tail = math.erfc(z / math.sqrt(2)) / 2
    over = 2 * apart * (math.exp(-z * z / 2) / math.sqrt(2 * math.pi) - z * tail)
    parted = over / math.sqrt(2 * math.pi)
    missed = 1 - (1 - parted) ** levels
    return 2 if missed < 1e-9 else max(2, math.ceil(math.log(1 - settings.recall) / math.log(missed)))


def _leaves(points: np.ndarray, tree: int, levels: int, spill: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``points`` and the leaves they reach in one tree; a row may reach several."""
    rows, nodes = np.arange(len(points)), np.ones(len(points), np.int64)
    width = points.shape[1]
    for level in range(levels):
        chance = np.random.default_rng([tree, level])
        along = points @ chance.normal(size=(width, DIRECTIONS))
        # Each node has its own direction and place of the split.
        mixed = (nodes * 0x9E3779B1 + chance.integers(1 << 30)) >> 7
        place = along[rows, mixed % DIRECTIONS] - ((mixed >> 8) % 17 - 8) / 40
        left, right = place < spill, place >= -spill
        rows = np.concatenate([rows[left], rows[right]])
        nodes = np.concatenate([2 * nodes[left], 2 * nodes[right] + 1])
    return rows, nodes


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors as rows of length one, in double precision."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    # Very large and very small vectors would leave the range of squares.
    flat = flat / np.abs(flat).max(1, keepdims=True)
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def _in_leaves(vectors: DataFrame, centre: np.ndarray, trees: int, levels: int, spill: float) -> DataFrame:
    """One row ``tree, leaf, node, embedding`` for each leaf that a vector reaches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            points = _matrix(batch.column(1)) - centre
            # Directions have unit spread where the vectors have.
            points *= math.sqrt(1 / max(1e-12, 1 - float(centre @ centre)))
            for tree in range(trees):
                rows, leaves = _leaves(points, tree, levels, spill)
                own = batch.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(rows), tree)), pa.array(leaves), *own.columns], names=["tree", "leaf", "node", "embedding"]
                )

    kind = vectors.schema["embedding"].dataType.simpleString()
    return in_batches(vectors.select("node", "embedding"), run, f"tree long, leaf long, node long, embedding {kind}")


def _in_blocks(rows: DataFrame, keys: list[str], block_rows: int) -> DataFrame:
    """Deal the rows of each group to blocks, and each row to all pairs of blocks that it is part of.

    Adds ``one`` and ``two``, the blocks to compare, and ``block``, the row's own.
    """
    blocks = rows.groupBy(*keys).agg(F.ceil(F.count("*") / block_rows).cast("int").alias("blocks")).where("blocks > 1")
    dealt = rows.join(blocks, keys, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return dealt.withColumn("one", F.least("block", "other")).withColumn("two", F.greatest("block", "other")).drop("blocks", "other")


def _pair(*keys: str) -> Column:
    """Names a pair of blocks as one value, so that the pairs of a large group are dealt to different tasks."""
    return F.struct(*keys, "one", "two").alias("pair")


def _near(one: np.ndarray, two: np.ndarray, near: float) -> np.ndarray:
    return one @ two.T >= near


def _sides(group: pa.Table) -> tuple[pa.Table, pa.Table]:
    block = group["block"].to_numpy()
    return group.filter(pa.array(block == group["one"][0].as_py())), group.filter(pa.array(block == group["two"][0].as_py()))


def _hold_together(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For a matrix of links between two sides, a number for the group of each row and column.

    Groups are numbered by their smallest row; a row or column without links gets a number of its own.
    """
    n, m = linked.shape
    rows, columns = np.arange(n), np.full(m, n)
    while True:
        columns = np.where(linked, rows[:, None], n).min(0, initial=n)
        new = np.minimum(rows, np.where(linked, columns, n).min(1, initial=n))
        new = new[new]
        if (new == rows).all():
            return rows, np.where(columns == n, n + np.arange(m), columns)
        rows = new


def _links(rows: DataFrame, near: float) -> DataFrame:
    """Pairs ``a, b`` of near vectors that hold the groups of each leaf together."""

    def run(group: pa.Table) -> pa.Table:
        one, two = _sides(group)
        linked = _near(_matrix(one["embedding"].combine_chunks()), _matrix(two["embedding"].combine_chunks()), near)
        some, any_ = linked.sum(1) > 0, linked.sum(0) > 0
        one, two, linked = one.filter(pa.array(some)), two.filter(pa.array(any_)), linked[some][:, any_]
        rows, columns = _hold_together(linked)
        ids = one["node"].to_numpy()
        a, b = np.concatenate([ids, two["node"].to_numpy()]), ids[np.concatenate([rows, columns])]
        return pa.table({"a": a[a != b], "b": b[a != b]})

    return rows.groupBy(_pair("tree", "leaf")).applyInArrow(run, "a long, b long")


def _counts(rows: DataFrame, near: float) -> DataFrame:
    """``node`` and ``n_links``: how many vectors of its group are near each vector, copies and itself included."""

    def run(group: pa.Table) -> pa.Table:
        one, two = _sides(group)
        linked = _near(_matrix(one["embedding"].combine_chunks()), _matrix(two["embedding"].combine_chunks()), near)
        nodes, counts = [one["node"].to_numpy()], [linked @ two["copies"].to_numpy()]
        if group["one"][0] != group["two"][0]:
            nodes.append(two["node"].to_numpy())
            counts.append(one["copies"].to_numpy() @ linked)
        return pa.table({"node": np.concatenate(nodes), "n_links": np.concatenate(counts).astype(np.int64)})

    counts = rows.groupBy(_pair("component")).applyInArrow(run, "node long, n_links long")
    return counts.groupBy("node").agg(F.sum("n_links").alias("n_links"))


def near_vectors(vectors: DataFrame, near: float = 0.95, settings: ForestSettings = ForestSettings()) -> DataFrame:
    """The group of near vectors that each vector belongs to.

    ``vectors`` has ``vec_id`` and ``embedding`` (an array of numbers, all of one
    length).  Two vectors are linked if their cosine, in double precision, is
    ``near`` or more.  Returns one row per vector: ``vec_id``; ``n_links``, the
    number of other vectors linked with it; and ``component_id``, the smallest
    ``vec_id`` that links lead to, its own included.

    Vectors that are null, zero or hold a null or non-finite component have no
    links.  Each row is a vector, repeated rows too; rows without a ``vec_id`` are
    left out.  An empty table gives no rows; other columns are ignored.
    """
    vectors = vectors.where("vec_id is not null").select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    # Zeros of either sign are equal.  Two hashes of 64 bits tell any number of vectors apart.
    same = F.transform("embedding", lambda x: x + F.lit(0).cast(vectors.schema["embedding"].dataType.elementType))
    hashed = vectors.withColumn("embedding", F.when(usable(F.col("embedding")), same))
    hashed = hashed.withColumn("h1", F.xxhash64("embedding")).withColumn("h2", F.xxhash64(F.lit(1), "embedding"))
    compared = hashed.where("embedding is not null")
    distinct = (
        compared.groupBy("h1", "h2")
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.first("embedding").alias("embedding"))
        .transform(saved)
    )
    total, width = distinct.agg(F.count("*"), F.max(F.size("embedding"))).first()
    if not total:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    levels = _levels(total, settings)
    trees = _trees(levels, near, settings)
    leaves = _in_leaves(distinct, _centre(distinct, width), trees, levels, settings.spill)
    links = _links(_in_blocks(leaves.transform(saved), ["tree", "leaf"], settings.block_rows), near)
    groups = components(links).transform(saved)
    members = distinct.join(groups, "node").select("component", "node", "copies", "embedding").transform(saved)
    counts = _counts(_in_blocks(members, ["component"], settings.block_rows), near)
    # Only vectors with copies or near ones; all others stand alone.
    known = (
        distinct.select("h1", "h2", "node", "copies")
        .join(groups, "node", "left")
        .where("copies > 1 or component is not null")
        .join(counts, "node", "left")
        .select("h1", "h2", F.coalesce("n_links", "copies").alias("found"), F.coalesce("component", "node").alias("component"))
    )
    rows = hashed.select("vec_id", F.when(F.col("embedding").isNotNull(), F.col("h1")).alias("h1"), "h2")
    return rows.join(known, ["h1", "h2"], "left").select(
        "vec_id",
        F.coalesce(F.col("found") - 1, F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
    )


def _centre(distinct: DataFrame, width: int) -> np.ndarray:
    """The mean direction of all vectors."""
    largest = F.array_max(F.transform("embedding", lambda x: F.abs(x.cast("double"))))
    scaled = distinct.select(F.transform("embedding", lambda x: x.cast("double") / largest).alias("v"))
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    unit = scaled.select("v", length.alias("length"))
    return np.array(unit.agg(*(F.avg(F.col("v")[i] / F.col("length")) for i in range(width))).first(), float)
