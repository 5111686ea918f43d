"""Chat formatting: conversations written as one training text with a loss mask.

The template is ``<turn ROLE>TEXT</turn>``.  ``<``, ``>`` and the backslash
inside roles and texts are written as ``\\l``, ``\\g`` and ``\\\\``, so no text can
open or close a turn, and :func:`parse` gives every turn back unchanged.

A batch of turns is assembled as columns of bytes: the lengths of all headers,
texts and ends give the offset of each segment, and the segments are copied
into one buffer that becomes the Arrow column.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.shingles import text_bytes
from logweave.llm.steps import in_batches

ESCAPES = {"\\": "\\\\", "<": "\\l", ">": "\\g"}
_TURN = re.compile(r"<turn ([^<>]*)>([^<>]*)</turn>")
_ESCAPED = re.compile(r"\\(.)")
_PLAIN = {written[1]: plain for plain, written in ESCAPES.items()}


def _escape(texts: pa.Array) -> pa.Array:
    for plain, written in ESCAPES.items():
        texts = pc.replace_substring(texts, plain, written)
    return texts


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: _PLAIN[m[1]], text)


def _assemble(segments: list[pa.Array]) -> tuple[np.ndarray, np.ndarray]:
    """The segments of all rows one after the other, and where each segment starts."""
    parts = [text_bytes(s) for s in segments]
    lengths = np.stack([np.diff(offsets) for _, offsets in parts], 1)
    starts = np.concatenate([[0], np.cumsum(lengths.ravel())])
    out = np.empty(starts[-1], np.uint8)
    for i, (raw, offsets) in enumerate(parts):
        moved = starts[i : -1 : len(parts)] - offsets[:-1]
        out[np.repeat(moved, lengths[:, i]) + np.arange(len(raw))] = raw
    return out, starts


def _format(turns: pa.Table, learned: str) -> pa.RecordBatch:
    """One row per conversation of ``turns``, which are sorted and complete."""
    n = len(turns)
    role, text = (_escape(turns[c].combine_chunks().cast(pa.large_string())) for c in ("role", "text"))
    fixed = [pa.array([s] * n, pa.large_string()) for s in ("<turn ", ">", "</turn>")]
    raw, starts = _assemble([fixed[0], role, fixed[1], text, fixed[2]])
    first = np.flatnonzero(turns["first"].to_numpy())
    bounds = np.append(starts[first * 5], len(raw))
    formatted = pa.Array.from_buffers(pa.large_string(), len(first), [None, pa.py_buffer(bounds), pa.py_buffer(raw)])
    # Offsets inside the formatted text of the texts to learn.
    own = np.flatnonzero(pc.equal(turns["role"], learned).to_numpy())
    conversation = np.searchsorted(first, own, side="right") - 1
    begin, end = (starts[own * 5 + k] - bounds[conversation] for k in (3, 4))
    spans = np.append(np.searchsorted(conversation, np.arange(len(first))), len(own)).astype(np.int32)
    lists = [pa.ListArray.from_arrays(pa.array(spans), pa.array(x, pa.int64())) for x in (begin, end)]
    return pa.RecordBatch.from_arrays(
        [turns["conv_id"].combine_chunks().take(pa.array(first)), formatted.cast(pa.string()), *lists],
        names=["conv_id", "formatted", "loss_start", "loss_end"],
    )


def format_chats(turns: DataFrame, learned: str = "assistant") -> DataFrame:
    """One row per conversation of ``turns (conv_id, turn, role, text)``.

    ``formatted`` is the whole conversation; ``loss_start`` and ``loss_end``
    are byte offsets in its UTF-8 form that enclose each text of the role
    ``learned``, in order.

    Turns are ordered by ``turn`` (null first), then role and text, so repeated
    rows stay and reruns agree.  A null role or text counts as empty, a null
    ``conv_id`` is a conversation of its own; an empty table gives no rows and
    other columns are ignored.
    """
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last conversation of a batch waits for the next one.
        waiting: list[pa.RecordBatch] = []
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            ids = batch.column(0).fill_null(0).to_numpy()
            missing = batch.column(0).is_null().to_numpy(zero_copy_only=False)
            key = np.stack([ids, missing], 1)
            before = np.vstack([key[:1] if last is None else last, key[:-1]])
            first = (key != before).any(1)
            first[0] |= last is None
            last = key[-1:]
            batch = batch.append_column("first", pa.array(first))
            cut = np.flatnonzero(first)
            if len(cut) and (waiting or cut[-1] > 0):
                ready = pa.Table.from_batches([*waiting, batch.slice(0, cut[-1])])
                if len(ready):
                    yield _format(ready, learned)
                waiting = []
            waiting.append(batch.slice(cut[-1]) if len(cut) else batch)
        if waiting:
            yield _format(pa.Table.from_batches(waiting), learned)

    return (
        rows.repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .transform(in_batches, run, "conv_id long, formatted string, loss_start array<long>, loss_end array<long>")
    )


def parse(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) of each turn, as they were before formatting."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def learned_text(formatted: str, starts: list[int], ends: list[int]) -> str:
    """All text under the loss mask, unescaped."""
    raw = formatted.encode()
    return "".join(unescape(raw[a:b].decode()) for a, b in zip(starts, ends, strict=True))
