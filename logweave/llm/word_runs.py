"""Repeated passages inside a text: stretches of words that come four times or more in a row.

A run is a stretch of words with a period: each word equals the one a period
before it, and no neighbouring word continues this.  Runs are found with a
suffix automaton.  Its links form a tree in which every prefix of the text is a
path, and each node stands for strings that end at the same places.  The words
are appended one after the other; each recolours its path with its own position,
which a link-cut tree does path segment by path segment.  The old colour of a
segment is where its strings ended last.  If that lies no further back than the
strings are long, two copies stand side by side, and the longest string of the
segment says how far back the repetition goes.

Automata are costly, so most words never reach one: every five words of a run
come again one period away, and stretches where that fails can't hold a run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.steps import in_batches

#: A run has this many words at least, and this many times its period.
LEAST_WORDS = 6
LEAST_TIMES = 4
#: Words that must come again a period away.  Runs as long as stated above have room for two such windows.
WINDOW = 5
#: Rounds in which stretches without runs are cut away; stopping early only leaves more to the automaton.
ROUNDS = 12

Run = tuple[int, int, int]
RUN_TYPE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Each state's suffix link and longest string, and the state in which each prefix ends."""
    steps: list[dict[int, int]] = [{}]
    link, longest, ends, last = [-1], [0], [], 0
    for word in words:
        new = len(steps)
        steps.append({})
        longest.append(longest[last] + 1)
        link.append(0)
        state = last
        while state >= 0 and word not in steps[state]:
            steps[state][word] = new
            state = link[state]
        if state >= 0:
            after = steps[state][word]
            if longest[after] == longest[state] + 1:
                link[new] = after
            else:
                short = len(steps)
                steps.append(dict(steps[after]))
                longest.append(longest[state] + 1)
                link.append(link[after])
                while state >= 0 and steps[state].get(word) == after:
                    steps[state][word] = short
                    state = link[state]
                link[after] = link[new] = short
        ends.append(new)
        last = new
    return link, longest, ends


class _LastEnds:
    """Where the strings of each state ended last, kept for whole path segments of the link tree.

    Every segment is a splay tree ordered by depth; its root holds the segment's
    colour and, in ``up``, the state above the segment.
    """

    def __init__(self, link: list[int]):
        self.up = link
        self.left = [-1] * len(link)
        self.right = [-1] * len(link)
        self.colour = [0] * len(link)

    def _rotate(self, x: int) -> None:
        up, left, right = self.up, self.left, self.right
        parent = up[x]
        above = up[parent]
        if above >= 0 and left[above] == parent:
            left[above] = x
        elif above >= 0 and right[above] == parent:
            right[above] = x
        else:
            self.colour[x] = self.colour[parent]
        up[x], up[parent] = above, x
        if left[parent] == x:
            inner = left[parent] = right[x]
            right[x] = parent
        else:
            inner = right[parent] = left[x]
            left[x] = parent
        if inner >= 0:
            up[inner] = parent

    def _splay(self, x: int) -> None:
        up, left, right = self.up, self.left, self.right
        while (parent := up[x]) >= 0 and (left[parent] == x or right[parent] == x):
            above = up[parent]
            if above >= 0 and (left[above] == parent or right[above] == parent):
                self._rotate(parent if (left[above] == parent) == (left[parent] == x) else x)
            self._rotate(x)

    def access(self, state: int, colour: int) -> Iterator[tuple[int, int]]:
        """Give the path from the root to ``state`` one colour; yield each old colour and its deepest state."""
        below, x = -1, state
        while x >= 0:
            self._splay(x)
            if self.colour[x]:
                yield self.colour[x], x
            if self.right[x] >= 0:
                self.colour[self.right[x]] = self.colour[x]
            self.right[x] = below
            below, x = x, self.up[x]
        self._splay(state)
        self.colour[state] = colour


def runs(words: list[int]) -> list[Run]:
    """All runs of a list of word numbers as ``(start, length, smallest period)``."""
    link, longest, ends = _automaton(words)
    last_ends = _LastEnds(link)
    found = []
    for count, state in enumerate(ends, 1):
        for end, deepest in last_ends.access(state, count):
            period = count - end
            length = longest[deepest] + period
            if length < LEAST_TIMES * period or length < LEAST_WORDS:
                continue
            if count == len(words) or words[count] != words[count - period]:
                found.append((count - length, length, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def _stretches(words: np.ndarray, texts: np.ndarray) -> list[tuple[int, int]]:
    """Stretches ``(from, to)`` of ``words`` that may hold runs; ``texts`` numbers the text of each word."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return []
    mixed = np.zeros(n, np.uint64)
    for i in range(WINDOW):
        mixed = (mixed ^ words[i : i + n].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    at = np.flatnonzero(texts[:n] == texts[WINDOW - 1 :])
    part, first, size = texts[at], np.zeros(0, np.int64), np.zeros(0, np.int64)
    room = np.bincount(texts)
    for _ in range(ROUNDS):
        # Windows of one stretch with equal words stand side by side, in the order of the text.
        key = mixed[at] ^ (part.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD1B54A32D192ED03)
        order = np.argsort(key, kind="stable")
        gap = np.where(np.diff(key[order]) == 0, np.diff(at[order]), len(words))
        nearest = np.empty(len(at), np.int64)
        nearest[order] = np.minimum(np.append(gap, len(words)), np.insert(gap, 0, len(words)))
        kept = LEAST_TIMES * nearest <= room[part]
        unchanged, at = kept.all(), at[kept]
        if not len(at):
            return []
        starts = np.flatnonzero(np.diff(at, prepend=-2) != 1)
        size = np.diff(starts, append=len(at))
        first, part, room = at[starts], np.repeat(np.arange(len(starts)), size), size + WINDOW - 1
        if unchanged:
            break
    return [(a, a + s + WINDOW - 1) for a, s in zip(first.tolist(), size.tolist(), strict=True) if s + WINDOW > LEAST_WORDS]


def _collapse(texts: list[bytes | None]) -> tuple[list[list[Run]], list[bytes]]:
    """The runs of each text, and its words joined by spaces without the repetitions."""
    split = [text.split() if text else [] for text in texts]
    numbers: dict[bytes, int] = {}
    words = np.array([numbers.setdefault(word, len(numbers)) for own in split for word in own], np.int64)
    sizes = np.array([len(own) for own in split], np.int64)
    begins = np.cumsum(sizes) - sizes
    found: list[list[Run]] = [[] for _ in texts]
    of_word = np.repeat(np.arange(len(texts)), sizes)
    for low, high in _stretches(words, of_word):
        text = int(of_word[low])
        shift = low - int(begins[text])
        found[text] += [(start + shift, length, period) for start, length, period in runs(words[low:high].tolist())]
    for own, repeats in zip(split, found, strict=True):
        if repeats:
            repeats.sort(key=lambda run: (run[0], run[2]))
            kept = bytearray(b"\1") * len(own)
            for start, length, period in repeats:
                kept[start + period : start + length] = bytes(length - period)
            own[:] = [word for word, keep in zip(own, kept, strict=True) if keep]
    return found, [b" ".join(own) for own in split]


def collapse_repeats(docs: DataFrame) -> DataFrame:
    """Find the runs of every text and take their repetitions out.

    ``docs`` has ``doc_id`` and ``text``; words are what stands between ASCII
    white space.  Returns ``doc_id``; ``runs``, an array of structs of ``start``
    (word number from 0), ``length`` and smallest ``period`` in words, ordered by
    start and period; and ``collapsed``, the words joined by one space, where each
    run keeps only its first period.  A run has at least six words and four
    periods.

    A null or empty text has no runs and collapses to an empty one.  Each row
    stands for itself, repeated rows too; other columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, collapsed = _collapse(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found, pa.list_(RUN_TYPE)), pa.array(collapsed, pa.binary())],
                names=["doc_id", "runs", "collapsed"],
            )

    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    schema = f"doc_id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed binary"
    return in_batches(rows, run, schema).withColumn("collapsed", F.col("collapsed").cast("string"))
