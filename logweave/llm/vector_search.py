"""Nearest neighbours by inner product with robustly pruned graphs.

Distinct vectors are dealt to shards of bounded size.  Each shard links its
vectors in a directed graph: a greedy search from the entry point proposes
neighbours for a new vector, and pruning keeps one only if it is clearly closer
to the vector than to any neighbour kept before, so that edges lead in
different directions.  A beam search finds each query's neighbours in every
shard, and the best over all shards are its answer.

An extra component makes all vectors equally long, so that the largest inner
product is the smallest distance.  Searches for many vectors run side by side
in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.llm.steps import in_batches, saved


@dataclass(frozen=True)
class GraphSettings:
    """Edges per vector, width of the beam, how much closer a neighbour must be, vectors per shard."""

    degree: int = 32
    beam: int = 80
    relax: float = 1.2
    shard_rows: int = 8192


def _greedy(points: np.ndarray, edges: np.ndarray, entry: int, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` points found nearest to each query, nearest first, and their squared distances."""
    n = len(queries)
    found = np.full((n, beam), -1, np.int64)
    far = np.full((n, beam), np.inf, np.float32)
    open_ = np.zeros((n, beam), bool)
    found[:, 0] = entry
    far[:, 0] = ((queries - points[entry]) ** 2).sum(1)
    open_[:, 0] = True
    seen = np.zeros((n, len(points)), bool)
    seen[:, entry] = True
    active = np.arange(n)
    while len(active):
        # Each search expands its nearest point not expanded yet.
        at = open_[active].argmax(1)
        here = found[active, at]
        open_[active, at] = False
        new = edges[here]
        fresh = (new >= 0) & ~seen[active[:, None], new]
        row, column = np.nonzero(fresh)
        who, what = active[row], new[row, column]
        seen[who, what] = True
        distance = np.full(new.shape, np.inf, np.float32)
        distance[row, column] = np.einsum("ij,ij->i", *(2 * [queries[who] - points[what]]))
        all_far = np.hstack([far[active], distance])
        best = np.argpartition(all_far, beam - 1, axis=1)[:, :beam]
        best = np.take_along_axis(best, np.argsort(np.take_along_axis(all_far, best, 1), axis=1, kind="stable"), 1)
        far[active] = np.take_along_axis(all_far, best, 1)
        found[active] = np.take_along_axis(np.hstack([found[active], new]), best, 1)
        open_[active] = np.take_along_axis(np.hstack([open_[active], fresh]), best, 1)
        active = active[open_[active].any(1)]
    found[np.isinf(far)] = -1
    return found, far


def _prune(points: np.ndarray, own: np.ndarray, near: np.ndarray, settings: GraphSettings) -> np.ndarray:
    """For each point of ``own`` the edges to keep among its candidates ``near`` (-1: none)."""
    near = np.where(near == own[:, None], -1, near)
    vectors = points[near]
    to_own = np.einsum("ijk,ijk->ij", *(2 * [vectors - points[own][:, None]]))
    to_own[near < 0] = np.inf
    order = np.argsort(to_own, axis=1, kind="stable")
    near, to_own = np.take_along_axis(near, order, 1), np.take_along_axis(to_own, order, 1)
    # A point listed twice stands next to itself.
    to_own[:, 1:][near[:, 1:] == near[:, :-1]] = np.inf
    vectors = np.take_along_axis(vectors, order[:, :, None], 1)
    kept = np.full((len(own), settings.degree), -1, np.int64)
    rows = np.arange(len(own))
    for i in range(settings.degree):
        pick = to_own.argmin(1)
        good = np.isfinite(to_own[rows, pick])
        if not good.any():
            break
        kept[good, i] = near[rows, pick][good]
        to_pick = np.einsum("ijk,ijk->ij", *(2 * [vectors - vectors[rows, pick][:, None]]))
        to_own[settings.relax**2 * to_pick <= to_own] = np.inf
        to_own[rows, pick] = np.inf
    return kept


def build_graph(points: np.ndarray, settings: GraphSettings) -> tuple[np.ndarray, int]:
    """Edges of each point (-1: none) and the point where searches begin."""
    entry = int(((points - points.mean(0)) ** 2).sum(1).argmin())
    edges = np.full((len(points), settings.degree), -1, np.int64)
    order = np.random.default_rng(0).permutation(len(points))
    order = np.concatenate([[entry], order[order != entry]])
    start, step = 1, 1
    while start < len(order):
        new = order[start : start + step]
        near, _ = _greedy(points, edges, entry, points[new], settings.beam)
        # Points that enter together also see each other.
        together = np.tile(new[:32], (len(new), 1)) if step <= 32 else np.full((len(new), 0), -1)
        edges[new] = _prune(points, new, np.hstack([near, together]), settings)
        _link_back(points, edges, new, settings)
        start += step
        step = min(2 * step, 512)
    return edges, entry


def _link_back(points: np.ndarray, edges: np.ndarray, new: np.ndarray, settings: GraphSettings) -> None:
    """Add the edges from the neighbours of ``new`` back to it, and prune where they are too many."""
    source = np.repeat(new, settings.degree)
    target = edges[new].ravel()
    source, target = source[target >= 0], target[target >= 0]
    order = np.argsort(target, kind="stable")
    source, target = source[order], target[order]
    own, first, count = np.unique(target, return_index=True, return_counts=True)
    place = np.arange(len(target)) - np.repeat(first, count)
    for low in range(0, int(count.max(initial=0)), settings.degree):
        inside = (place >= low) & (place < low + settings.degree)
        added = np.full((len(own), settings.degree), -1, np.int64)
        added[np.repeat(np.arange(len(own)), count)[inside], place[inside] - low] = source[inside]
        edges[own] = _prune(points, own, np.hstack([edges[own], added]), settings)


def usable(vector: Column) -> Column:
    """Whether a vector is not null, has only finite components and is not zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, settings: GraphSettings = GraphSettings()) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query.

    ``vectors`` has ``vec_id`` and ``embedding`` (an array of numbers, all of one
    length); ``is_query`` says which rows are queries.  Every usable row is a
    candidate, except for a query's own ``vec_id``.  Returns ``query_id, rank``
    (from 1), ``vec_id`` and ``score``, the inner product in double precision;
    ties go to the smaller ``vec_id``.

    Vectors that are null, zero or hold a null or non-finite component take no
    part.  Equal vectors are indexed once with their ``k + 1`` smallest ids, which
    is all that an answer can hold.  Fewer candidates give fewer ranks; an empty
    table gives no rows; other columns are ignored.
    """
    vectors = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"), is_query.alias("asks")
    ).where(usable(F.col("embedding")))
    # Zeros of either sign are equal.
    same = F.transform("embedding", lambda x: x + F.lit(0.0))
    by_id = Window.partitionBy("key", "embedding").orderBy("vec_id")
    ids = (
        vectors.select("vec_id", same.alias("embedding"))
        .withColumn("key", F.xxhash64("embedding"))
        .withColumn("place", F.row_number().over(by_id))
        .where(F.col("place") <= k + 1)
        .groupBy("key", "embedding")
        .agg(F.sort_array(F.collect_set("vec_id")).alias("ids"))
        .transform(saved)
    )
    n, longest = ids.agg(F.count("*"), F.max(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x))).first()
    shards = max(1, -(-n // settings.shard_rows))
    index = ids.select(F.pmod("key", F.lit(shards)).cast("int").alias("shard"), F.lit(-1).cast("long").alias("query_id"), "embedding", "ids")
    queries = vectors.where("asks").select(
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"),
        F.col("vec_id").alias("query_id"),
        "embedding",
        F.lit(None).cast("array<long>").alias("ids"),
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, parts, graph = None, [], None
        for batch in batches:
            for own in batch.column(0).unique().to_pylist():
                rows = pa.Table.from_batches([batch]).filter(pa.compute.equal(batch.column(0), own)).combine_chunks()
                if own != shard:
                    shard, parts, graph = own, [], None
                indexed = pa.compute.is_valid(rows["ids"])
                if (old := rows.filter(indexed)).num_rows:
                    parts.append(old)
                asked = rows.filter(pa.compute.invert(indexed))
                for low in range(0, asked.num_rows, 1024):
                    if graph is None:
                        graph = _Shard(pa.concat_tables(parts), longest, settings) if parts else None
                    if graph is not None:
                        yield graph.answer(asked.slice(low, 1024), k)

    # A shard's index rows come before its queries, which pass by in batches.
    found = (
        index.unionByName(queries)
        .repartition(shards, "shard")
        .sortWithinPartitions("shard", F.col("ids").isNull())
        .transform(in_batches, run, "query_id long, vec_id long, score double")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    lists = column.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


class _Shard:
    """The vectors of one shard, their ids and their graph."""

    def __init__(self, rows: pa.Table, longest: float, settings: GraphSettings):
        self.exact = _matrix(rows["embedding"])
        self.ids = rows["ids"].to_pylist()
        rest = np.sqrt(np.maximum(longest - (self.exact**2).sum(1), 0))
        scale = longest**0.5
        self.points = (np.hstack([self.exact, rest[:, None]]) / scale).astype(np.float32)
        self.settings = settings
        self.edges, self.entry = build_graph(self.points, settings)

    def answer(self, asked: pa.Table, k: int) -> pa.RecordBatch:
        exact = _matrix(asked["embedding"])
        # Only a query's direction matters.
        unit = exact / np.linalg.norm(exact, axis=1, keepdims=True)
        flat = np.hstack([unit, np.zeros((len(unit), 1))]).astype(np.float32)
        near, _ = _greedy(self.points, self.edges, self.entry, flat, max(self.settings.beam, 2 * k))
        score = np.einsum("ik,ijk->ij", exact, self.exact[near])
        score[near < 0] = -np.inf
        out: list[tuple[int, int, float]] = []
        for query, found, value in zip(asked["query_id"].to_pylist(), near, score, strict=True):
            answers = []
            for j in np.argsort(-value, kind="stable"):
                if found[j] < 0 or (len(answers) >= k and value[j] < answers[k - 1][0]):
                    break
                answers += [(value[j], i) for i in self.ids[found[j]] if i != query]
            answers.sort(key=lambda a: (-a[0], a[1]))
            out += [(query, i, s) for s, i in answers[:k]]
        columns = list(zip(*out, strict=True)) if out else [[]] * 3
        kinds = [pa.int64(), pa.int64(), pa.float64()]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names=["query_id", "vec_id", "score"]
        )
