"""Token counts that follow edits without encoding a document again.

A document is split into leaves of about ``LEAF`` characters at places where
the tokenizer always splits too (a space between two letters), and a segment
tree holds the sums of characters and tokens below each node.  An edit
encodes only the leaves it touches, with a neighbour where it comes near a
boundary, and updates the sums on the way up.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.steps import in_batches
from logweave.llm.tokens import encode

LEAF = 256
#: Characters on either side of a boundary that it depends on.
_NEAR = 2
_BOUNDARY = re.compile(r"(?<=[A-Za-z]) (?=[A-Za-z])")


class TokenTree:
    """The leaves of one text and the sums above them."""

    def __init__(self, text: str, tokenizer: str):
        self._tokenizer = tokenizer
        self.encoded = 0
        leaves, start = [], 0
        while start < len(text):
            found = _BOUNDARY.search(text, start + LEAF)
            end = found.start() if found else len(text)
            leaves.append(text[start:end])
            start = end
        self._leaves = leaves or [""]
        self._size = 1 << (len(self._leaves) - 1).bit_length()
        self._sums = np.zeros((2 * self._size, 2), np.int64)
        for i, leaf in enumerate(self._leaves):
            self._sums[self._size + i] = len(leaf), self._count(leaf)
        for node in range(self._size - 1, 0, -1):
            self._sums[node] = self._sums[2 * node] + self._sums[2 * node + 1]

    @property
    def tokens(self) -> int:
        return int(self._sums[1, 1])

    @property
    def chars(self) -> int:
        return int(self._sums[1, 0])

    def text(self) -> str:
        return "".join(self._leaves)

    def _count(self, text: str) -> int:
        self.encoded += len(text)
        return len(encode(self._tokenizer, text))

    def _find(self, at: int) -> tuple[int, int]:
        """The leaf that holds character ``at``, and where that leaf starts."""
        node, start = 1, 0
        while node < self._size:
            node *= 2
            if at - start >= self._sums[node, 0] and self._sums[node + 1, 0]:
                start += int(self._sums[node, 0])
                node += 1
        return node - self._size, start

    def _set(self, leaf: int, text: str) -> None:
        self._leaves[leaf] = text
        node = self._size + leaf
        self._sums[node] = len(text), self._count(text) if text else 0
        while node > 1:
            node //= 2
            self._sums[node] = self._sums[2 * node] + self._sums[2 * node + 1]

    def edit(self, start: int, removed: int, added: str) -> None:
        """Replace ``removed`` characters from ``start`` on by ``added``; both are kept within the text."""
        start = min(max(start, 0), self.chars)
        end = min(start + max(removed, 0), self.chars)
        first, begin = self._find(max(start - _NEAR, 0))
        last, _ = self._find(min(end + _NEAR, max(self.chars - 1, 0)))
        whole = "".join(self._leaves[first : last + 1])
        for leaf in range(first + 1, last + 1):
            if self._leaves[leaf]:
                self._set(leaf, "")
        self._set(first, whole[: start - begin] + added + whole[end - begin :])


def count_after_edits(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Token counts of ``docs (doc_id, text, edits)`` before and after their edits.

    ``edits`` is an array of structs ``(start int, removed int, added string)``
    applied one after the other, each to the text the one before has left.
    Returns ``doc_id, tokens, edited_tokens, edited_chars`` and ``encoded_chars``,
    the characters encoded for the edits alone.

    A null text counts as empty and null edits as none; a null within an edit
    counts as 0 or no text.  Positions outside the text are moved to its nearest
    end.  Repeated rows are counted once each; other columns are ignored.
    """
    names = ["doc_id", "tokens", "edited_tokens", "edited_chars", "encoded_chars"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, edits in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                tree = TokenTree(text, tokenizer)
                tokens, tree.encoded = tree.tokens, 0
                for e in edits:
                    if e is not None:
                        tree.edit(e["start"] or 0, e["removed"] or 0, e["added"] or "")
                rows.append((doc, tokens, tree.tokens, tree.chars, tree.encoded))
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)

    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce("edits", F.array().cast("array<struct<start:int,removed:int,added:string>>")).alias("edits"),
    )
    return rows.transform(in_batches, run, ", ".join(f"{n} long" for n in names))
