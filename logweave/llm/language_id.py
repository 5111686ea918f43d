"""Language identification by prediction with partial matching.

Each language has a tree of byte contexts, up to three bytes long, with counts
from sample texts.  A byte is predicted in its longest known context; where
that context has never been followed by the byte, an escape probability leads
to the next shorter one.  Counts are frozen after fitting, so the code length
of every byte in every context is fixed, and a text's score in a language is
the exact number of bits in which that language's tree would code the text.

Pairs of bytes that the samples hold are numbered, the rarest beyond
``max_pairs`` sharing one number, so that all code lengths fit in one table of
known size which is broadcast to the executors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm.samples import sample_per_label
from logweave.llm.shingles import blocks, text_bytes
from logweave.llm.steps import in_batches

UNKNOWN = "und"
#: Bytes of the broadcast table at most.
TABLE_BYTES = 24 << 20
_CONTEXT = 3
#: Code lengths are whole numbers of such parts of a bit, so they add up exactly in any order.
_UNITS = 2048
#: Bytes looked at together.
_STRETCH = 1 << 18


@dataclass(frozen=True)
class LanguageModel:
    """Frozen code lengths: ``bits[pair of older bytes, pair of newer bytes, language]``."""

    languages: list[str]
    pair_number: np.ndarray
    bits: np.ndarray


def _places(texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """For each byte the pair it ends, and the pair that ends two bytes before it.

    Every text is read with three spaces before it.  The bytes come in stretches
    of bounded length, however long a text is, each with the rows it covers and
    where these start in it; the spaces themselves have the pair 0 twice.
    """
    raw, offsets = text_bytes(pc.binary_join_element_wise(" " * _CONTEXT, texts, ""))
    for low in range(_CONTEXT, len(raw), _STRETCH):
        part = raw[low - _CONTEXT : low + _STRETCH]
        pairs = part[:-1].astype(np.uint16) << 8 | part[1:]
        new, old = pairs[2:], pairs[:-2].copy()
        rows = slice(np.searchsorted(offsets, low, side="right") - 1, np.searchsorted(offsets, low + len(new)))
        starts = offsets[rows] - low
        spaces = (starts[:, None] + np.arange(_CONTEXT)).ravel()
        spaces = spaces[(spaces >= 0) & (spaces < len(new))]
        new[spaces] = old[spaces] = 0
        yield rows, np.maximum(starts, 0), new, old


def _count_grams(rows: DataFrame) -> DataFrame:
    """Counts of four-byte runs in each language, as two numbered pairs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column(0)
            for lang in langs.unique().to_pylist():
                texts = batch.column(1).filter(pc.equal(langs, lang))
                for _, part in blocks(texts, _STRETCH):
                    for _, _, new, old in _places(pc.utf8_lower(part)):
                        gram, n = np.unique(old.astype(np.uint32) << 16 | new, return_counts=True)
                        gram, n = gram[gram > 0], n[gram > 0]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([lang] * len(gram), pa.string()), pa.array(gram, pa.int64()), pa.array(n, pa.int64())],
                            names=["lang", "gram", "n"],
                        )

    counted = rows.transform(in_batches, run, "lang string, gram long, n long")
    return counted.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def fit(labelled: DataFrame, rows_per_language: int = 600) -> LanguageModel:
    """Fit a model to ``labelled (lang, text)``.

    At most about ``rows_per_language`` texts of each language are used, whole.
    Rows without a language or a text are left out.  Without any row the model
    knows no language.
    """
    rows = labelled.select(F.col("lang").cast("string").alias("lang"), "text").where("lang is not null and text is not null")
    counts = _count_grams(sample_per_label(rows, "lang", "text", rows_per_language)).toPandas()
    languages = sorted(counts["lang"].unique())
    if not languages:
        return LanguageModel([], np.zeros(0, np.uint16), np.zeros((0, 0, 0), np.uint16))
    gram, n = counts["gram"].to_numpy(np.int64), counts["n"].to_numpy(np.int64)
    new, old = gram & 0xFFFF, gram >> 16
    weight = np.bincount(new, n, 1 << 16) + np.bincount(old, n, 1 << 16)
    most = min(2048, int((TABLE_BYTES / 2 / len(languages)) ** 0.5))
    known = np.argsort(-weight, kind="stable")[: most - 1]
    known = np.sort(known[weight[known] > 0])
    number = np.zeros(1 << 16, np.uint16)
    number[known] = np.arange(1, len(known) + 1)
    tables = [
        _code_lengths(number[old[own]], new[own], n[own], np.concatenate([[0], known]), number)
        for own in (counts["lang"].to_numpy() == lang for lang in languages)
    ]
    return LanguageModel(languages, number, np.stack(tables, -1))


def _code_lengths(old: np.ndarray, new: np.ndarray, n: np.ndarray, pairs: np.ndarray, number: np.ndarray) -> np.ndarray:
    """Bits of the newest byte for each (older pair, newer pair), blended over all context lengths.

    In a context seen ``total`` times with ``kinds`` different followers, a
    follower seen c times has the probability c / (total + kinds), and the
    escape to the shorter context has kinds / (total + kinds).
    """
    first, last = pairs >> 8, pairs & 0xFF

    def blend(shorter: np.ndarray, seen: np.ndarray, total: np.ndarray, kinds: np.ndarray) -> np.ndarray:
        whole = np.maximum(total + kinds, 1)
        return np.where(total > 0, (seen + kinds * shorter) / whole, shorter)

    byte = np.bincount(new & 0xFF, n, 256)
    p0 = blend(np.full(256, 1 / 256), byte, byte.sum(), (byte > 0).sum())
    pair = np.bincount(new, n, 1 << 16).reshape(256, 256)
    p1 = blend(p0[None, :], pair, pair.sum(1, keepdims=True), (pair > 0).sum(1, keepdims=True))
    size = len(pairs)
    # Two bytes of context: the last byte of the older pair, then the newer pair.
    numbered = number[new]
    two = np.zeros((256, size))
    np.add.at(two, (pairs[old] & 0xFF, numbered), n)
    # Followers of the same two bytes share the older byte and the newer pair's first.
    group = np.unique(first, return_inverse=True)[1]
    onehot = np.eye(group.max() + 1)[group]
    total, kinds = (two @ onehot)[:, group], ((two > 0) @ onehot)[:, group]
    p2 = blend(p1[first, last][None, :], two, total, kinds)
    three = np.zeros((size, size))
    np.add.at(three, (old, numbered), n)
    total, kinds = (three @ onehot)[:, group], ((three > 0) @ onehot)[:, group]
    lengths = -np.log2(blend(p2[pairs & 0xFF], three, total, kinds))
    return np.round(np.minimum(lengths * _UNITS, 65535)).astype(np.uint16)


def code_lengths(model: LanguageModel, texts: pa.Array) -> np.ndarray:
    """Total bits of each text in each language."""
    size = len(model.bits)
    table = model.bits.reshape(size * size, -1)
    out = np.zeros((len(texts), len(model.languages)), np.int64)
    for start, part in blocks(texts, _STRETCH):
        for rows, starts, new, old in _places(pc.utf8_lower(part)):
            bits = table[model.pair_number[old].astype(np.int32) * size + model.pair_number[new]]
            bits[(new == 0) & (old == 0)] = 0
            out[start:][rows] += np.add.reduceat(bits, starts, axis=0, dtype=np.int64)
    return out / _UNITS


def has_letter(text: Column) -> Column:
    """Whether a text holds a letter of any script (null: no)."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify(docs: DataFrame, model: LanguageModel, *keep: str) -> DataFrame:
    """``keep`` columns of ``docs`` with ``lang_pred``, ``score`` and ``bits_per_byte``.

    ``lang_pred`` is the language that codes the whole text in the fewest bits
    (ties: the first by name), ``score`` its share of the probability when all
    languages are equally likely before, and ``bits_per_byte`` its mean code
    length.  A text that is null or has no letter, and any text under a model
    without languages, is ``und`` with score 0 and no code length.  Repeated
    rows get equal answers; columns not named in ``keep`` are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = docs.select(*keep).schema.add("lang_pred", "string").add("score", "double").add("bits_per_byte", "double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            known = texts.is_valid().to_numpy(zero_copy_only=False) & bool(own.languages)
            names, score, rate = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts)), np.full(len(texts), np.nan)
            if known.any():
                bits = code_lengths(own, texts)[known]
                best = bits.argmin(1)
                least = bits[np.arange(len(best)), best]
                names[known] = np.array(own.languages, object)[best]
                score[known] = 1 / np.exp2(least[:, None] - bits).sum(1)
                rate[known] = least / np.maximum(pc.binary_length(texts).to_numpy(zero_copy_only=False)[known], 1)
            added = [pa.array(names, pa.string()), pa.array(score), pa.array(rate, from_pandas=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *added], names=schema.names)

    return docs.select(*keep, F.when(has_letter(F.col("text")), F.col("text")).alias("_judged")).transform(in_batches, run, schema)
