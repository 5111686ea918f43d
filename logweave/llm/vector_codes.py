"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Components are turned into integers, so codebooks, codes and errors are exact
and the same on every run.  A codebook is refined by rounds: all parts choose
their nearest entries, and each entry moves to the mean of its parts.

The nearest entry is found through a grid.  The first part that falls into a
cell works out which entries can be nearest anywhere in it: those whose least
distance to the cell is no more than the smallest of all greatest distances.
Every later part in the cell is compared with these entries alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm.steps import in_batches, saved


@dataclass(frozen=True)
class CodeSettings:
    """Steps per unit of a component, parts of a vector, entries per codebook, rounds, edge of a grid cell in steps."""

    scale: int = 256
    parts: int = 16
    entries: int = 64
    rounds: int = 2
    cell: int = 16


#: Cells remembered for each part; beyond that the memory starts afresh, which changes no result.
MOST_CELLS = 1 << 14
#: Components as integers stay below this, so that squared distances fit 64 bits.
LARGEST = 1 << 28


def finite(vector: Column) -> Column:
    """Whether a vector is not null and has only finite components."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad, F.lit(False))


class _Grid:
    """Nearest entries of one codebook, by cells of the space."""

    def __init__(self, entries: np.ndarray, cell: int):
        self.entries = entries
        self.cell = cell
        self.known: dict[bytes, int] = {}
        self.near = np.zeros((0, len(entries)), bool)

    def _candidates(self, low: np.ndarray) -> np.ndarray:
        """Which entries can be nearest to some point of the cells that begin at ``low``."""
        high = low + self.cell - 1
        before, after = low[:, None] - self.entries, self.entries - high[:, None]
        least = np.maximum(np.maximum(before, after), 0)
        most = np.maximum(-before, -after)
        return (least**2).sum(2) <= (most**2).sum(2).min(1)[:, None]

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each point's nearest entry, the first of equals, and its squared distance."""
        cells, inverse = np.unique(points // self.cell, axis=0, return_inverse=True)
        keys = [cell.tobytes() for cell in cells]
        if len(self.known) + len(keys) > MOST_CELLS:
            self.known, self.near = {}, self.near[:0]
        new = [i for i, key in enumerate(keys) if key not in self.known]
        if new:
            self.known |= {keys[i]: len(self.near) + place for place, i in enumerate(new)}
            self.near = np.vstack([self.near, self._candidates(cells[new] * self.cell)])
        near = self.near[[self.known[key] for key in keys]][inverse.ravel()]
        # Compare each point with its first candidate, then with the second one where there is one, and so on.
        point, entry = np.nonzero(near)
        distance = ((points[point] - self.entries[entry]) ** 2).sum(1)
        first = np.cumsum(near.sum(1)) - near.sum(1)
        best = np.minimum.reduceat(distance, first)
        hit = np.flatnonzero(distance == best[point])
        return entry[hit[np.searchsorted(point[hit], np.arange(len(points)))]], best


def _steps(vectors: pa.Array, settings: CodeSettings) -> np.ndarray:
    """Vectors as integers: one row each, by part and position."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    whole = np.floor(flat * settings.scale)
    if len(whole) and np.abs(whole).max() >= LARGEST:
        raise ValueError(f"components must stay below {LARGEST // settings.scale} in size")
    return whole.astype(np.int64).reshape(len(vectors), settings.parts, -1)


def _grids(books: np.ndarray, settings: CodeSettings) -> list[_Grid]:
    return [_Grid(entries, settings.cell) for entries in books]


def fit(vectors: DataFrame, settings: CodeSettings = CodeSettings()) -> np.ndarray:
    """Codebooks for ``vectors (vec_id, embedding)``, by part, entry and position.

    A part's first entries are those of the vectors with the smallest ids.  Each
    round needs one pass over the vectors; tasks return a sum and a count for
    each number in the codebooks.  An entry becomes the mean of its parts,
    rounded down; one that no part chose stays.  Without vectors there are no
    entries.
    """
    vectors = vectors.where(finite(F.col("embedding"))).select("vec_id", "embedding")
    first = vectors.orderBy("vec_id", "embedding").limit(settings.entries).collect()
    if not first:
        return np.zeros((settings.parts, 0, 1), np.int64)
    kind = pa.list_(pa.float64())
    books = _steps(pa.array([r["embedding"] for r in first], kind), settings).transpose(1, 0, 2)
    for _ in range(settings.rounds):
        books = _moved(vectors, books, settings)
    return books


def _moved(vectors: DataFrame, books: np.ndarray, settings: CodeSettings) -> np.ndarray:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grids = _grids(books, settings)
        total, count = np.zeros_like(books), np.zeros(books.shape[:2], np.int64)
        for batch in batches:
            points = _steps(batch.column(0), settings)
            for part, grid in enumerate(grids if len(points) else []):
                entry, _ = grid.nearest(points[:, part])
                np.add.at(total[part], entry, points[:, part])
                count[part] += np.bincount(entry, minlength=len(count[part]))
        place = np.flatnonzero(np.repeat(count.ravel(), books.shape[2]))
        rows = [place, total.ravel()[place], np.repeat(count.ravel(), books.shape[2])[place]]
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in rows], names=["place", "total", "count"])

    sums = in_batches(vectors.select("embedding"), run, "place long, total long, count long")
    # As many rows as the codebooks have numbers.
    moved = books.copy().ravel()
    for row in sums.groupBy("place").agg(F.sum("total").alias("total"), F.sum("count").alias("count")).collect():
        moved[row["place"]] = row["total"] // row["count"]
    return moved.reshape(books.shape)


def encode(vectors: DataFrame, books: np.ndarray, *keep: str, settings: CodeSettings = CodeSettings()) -> DataFrame:
    """The columns ``keep`` of each vector, its ``code`` and the squared distance that the code loses.

    ``code`` is binary with one byte for each part, the number of the nearest
    entry, the first of equals; ``error`` is summed over the parts, in squared
    steps.  Vectors that are null or hold a null or non-finite component are left
    out; vectors of zeros take part.  All vectors have one length, a multiple of
    the number of parts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grids = _grids(books, settings)
        for batch in batches:
            if not batch.num_rows:
                continue
            points = _steps(batch.column(batch.num_columns - 1), settings)
            found = [grid.nearest(points[:, part]) for part, grid in enumerate(grids)]
            code = np.stack([entry for entry, _ in found], 1).astype(np.uint8)
            error = sum(distance for _, distance in found)
            columns = [*batch.columns[:-1], pa.array([row.tobytes() for row in code], pa.binary()), pa.array(error)]
            yield pa.RecordBatch.from_arrays(columns, names=[*keep, "code", "error"])

    rows = vectors.where(finite(F.col("embedding"))).select(*keep, "embedding")
    kinds = ", ".join(f"`{name}` {vectors.schema[name].dataType.simpleString()}" for name in keep)
    return in_batches(rows, run, f"{kinds}, code binary, error long")


def digest(books: np.ndarray) -> str:
    """A checksum of all codebooks, to tell whether two sets of codes go together."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def with_label_errors(codes: DataFrame) -> DataFrame:
    """Add ``label_error``, the sum of ``error`` over all rows of the same ``label`` (null is one of them)."""
    codes = codes.transform(saved)
    sums = codes.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return codes.join(sums, F.col("label").eqNullSafe(F.col("same"))).drop("same")
