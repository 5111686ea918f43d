"""Packing documents into training sequences under several limits at once.

A sequence may hold at most so many tokens, so many segments and so many
tokens that bear a loss.  Every document is a vector of these three needs;
the next piece goes to the open sequence whose remaining room points most in
the piece's direction (the largest dot product).  Documents may be cut, so a
piece that fits nowhere fills an open sequence up and the rest goes on.

Packing runs where the documents are read: no shuffle, a bounded number of
open sequences for each task, and the same result when a lost task runs again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.steps import in_batches
from logweave.llm.tokens import encode, encoder

PIECES = "doc_id long, start long, length long, ids binary, loss_tokens long, doc_tokens long, sequence_id long, offset long"
SEPARATOR = 0
_OPEN = 64
_ROWS = 4096


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 1024
    segments: int = 256
    loss_tokens: int = 1024


class _Packer:
    """The open sequences of one task; closed ones are written to ``rows``."""

    def __init__(self, limits: Limits, first: int):
        self.full = (limits.tokens, limits.segments, limits.loss_tokens)
        self.scale = 1 / np.square(self.full, dtype=float)
        self.next = first
        # Room left in each open sequence, one row each; a row without pieces is free.
        self.room = np.tile(np.array(self.full, float), (_OPEN, 1))
        self.pieces: list[list] = [[] for _ in range(_OPEN)]
        self.rows: list[tuple] = []

    def add(self, doc, ids: np.ndarray, loss_from: int) -> None:
        """Place all of ``ids``; those from position ``loss_from`` on bear a loss."""
        start, n = 0, len(ids)
        while start < n:
            end = start + self._fitting(self.full[0], self.full[2], start, n, loss_from)
            loss = max(0, end - max(start, loss_from))
            if end < n or end - start == self.full[0]:
                # A full sequence of its own.
                self._write([(doc, start, ids[start:end], loss, n)])
            else:
                slot = self._best((end - start, 1, loss))
                if slot is None:
                    # It fits nowhere: fill the fullest sequence up, the rest goes on.
                    slot = int(self.room[:, 0].argmin())
                    end = start + self._fitting(self.room[slot, 0], self.room[slot, 2], start, n, loss_from)
                    loss = max(0, end - max(start, loss_from))
                self.pieces[slot].append((doc, start, ids[start:end], loss, n))
                self.room[slot] -= (end - start, 1, loss)
                if self.room[slot].min() < 1:
                    self._write(self.pieces[slot])
                    self.pieces[slot] = []
                    self.room[slot] = self.full
            start = end

    def finish(self) -> None:
        """Join the sequences still open, and cut the last ones to powers of two."""
        left = [p for pieces in self.pieces for p in pieces]
        total = sum(len(p[2]) for p in left)
        current: list[tuple] = []
        room = [0, 0, 0]
        for doc, at, ids, loss, n in left:
            start, stop = at, at + len(ids)
            loss_from = stop - loss
            while start < stop:
                if not current:
                    room = list(self.full)
                    if total < room[0]:
                        room[0] = 1 << (total.bit_length() - 1)
                end = start + self._fitting(room[0], room[2], start, stop, loss_from)
                own_loss = max(0, end - max(start, loss_from))
                current.append((doc, start, ids[start - at : end - at], own_loss, n))
                room = [r - u for r, u in zip(room, (end - start, 1, own_loss), strict=True)]
                total -= end - start
                if min(room) < 1:
                    self._write(current)
                    current = []
                start = end
        if current:
            self._write(current)

    @staticmethod
    def _fitting(tokens: float, loss_tokens: float, start: int, end: int, loss_from: int) -> int:
        """How many ids from ``start`` on fit in room for so many tokens and loss tokens."""
        return int(min(end - start, tokens, max(0, loss_from - start) + loss_tokens))

    def _best(self, need: tuple[int, int, int]) -> int | None:
        """The sequence with room for ``need`` whose room points most in its direction."""
        # The last segment of a sequence has to fill it, else it would be padded.
        tokens, segments, loss = self.room.T
        fits = (tokens >= need[0]) & (loss >= need[2]) & ((segments > 1) | (tokens == need[0]))
        if not fits.any():
            return None
        return int(np.where(fits, self.room @ (self.scale * need), -1).argmax())

    def _write(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc, start, ids, loss, n in pieces:
            self.rows.append((doc, start, len(ids), ids.tobytes(), loss, n, self.next, offset))
            offset += len(ids)
        self.next += 1

    def take_rows(self, schema: pa.Schema) -> pa.RecordBatch:
        columns = zip(*self.rows, strict=True) if self.rows else [[] for _ in schema]
        out = pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)
        self.rows = []
        return out


def _loss_start(path: str, ids: np.ndarray, prompt: str) -> int:
    """The first id that begins at or after the end of ``prompt``."""
    if not prompt:
        return 0
    sizes = np.cumsum([len(b) for b in encoder(path).decode_tokens_bytes(ids.tolist())])
    return int(np.searchsorted(sizes, len(prompt.encode()), side="left")) + 1


def pack(docs: DataFrame, tokenizer: str, limits: Limits = Limits(), prompt_chars: str | None = None) -> DataFrame:
    """Pack the texts of ``docs (doc_id, text)`` into sequences; one row per piece.

    ``tokenizer`` is a byte-level BPE ``.json`` file.  Each document's ids are
    followed by id 0.  ``prompt_chars`` names a column with the number of
    leading characters that bear no loss (null or not given: none).  ``ids``
    holds the piece's ids as little-endian unsigned 32-bit integers.

    Every id lies in exactly one piece, and a sequence's pieces follow each
    other from offset 0 without gaps.  Each task leaves at most a few short
    sequences, whose lengths are powers of two unless another limit closes
    them.  A null text counts as empty (one id, the separator); repeated rows
    are packed once each; an empty table gives no rows; other columns are
    ignored.
    """
    schema = pa.schema(
        [(n, pa.binary() if n == "ids" else pa.int64()) for n in (c.split()[0] for c in PIECES.split(", "))]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = _Packer(limits, TaskContext.get().partitionId() << 40)
        for batch in batches:
            for doc, text, prompt in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                ids = encode(tokenizer, text)
                loss_from = min(_loss_start(tokenizer, ids, text[:prompt]), len(ids))
                packer.add(doc, np.append(ids, np.uint32(SEPARATOR)), loss_from)
                if len(packer.rows) >= _ROWS:
                    yield packer.take_rows(schema)
        packer.finish()
        yield packer.take_rows(schema)

    prompt = F.greatest(F.coalesce(F.col(prompt_chars).cast("int"), F.lit(0)), F.lit(0)) if prompt_chars else F.lit(0)
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), prompt.alias("prompt")
    )
    return rows.transform(in_batches, run, PIECES)
