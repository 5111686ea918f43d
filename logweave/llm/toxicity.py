"""Toxicity scoring with a subsequence string kernel and a support vector machine.

Two words are alike if they share subsequences of three letters, even with
other letters between them; every extra letter spanned lowers the weight of a
match.  An insult with a changed ending, an inserted letter or a dropped one
therefore stays close to its plain form, and characters that are no letters
(``i.d-i.o.t``) are skipped.  Letters standing alone one after the other are
read as one word.

Landmarks are words chosen from labelled sentences.  A word is described by
its kernel values with the landmarks (the Nystroem map), on which a linear
machine is trained.  As a decision is then a weighted sum over the
subsequences of a word, the machine folds into one weight per subsequence, and
a sentence costs a few table lookups per byte.  A text is as toxic as its most
toxic word.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.samples import sample_per_label
from logweave.llm.shingles import blocks, text_bytes
from logweave.llm.steps import in_batches, saved

DECAY = 0.6
LANDMARKS = 256
ROUNDS = 2
_LETTERS = 32
#: Distances from the first to the second and to the third letter of a subsequence.
_GAPS = [(a, b) for a in range(1, 5) for b in range(a + 1, 6)]
_SKIP = 255


def _letter_table() -> np.ndarray:
    """Each byte's letter: 0 between words, 1 to 26 for a-z, 27 to 31 for bytes of other letters."""
    table = np.full(256, _SKIP, np.uint8)
    table[[0x20, *range(0x09, 0x0E)]] = 0
    for i in range(26):
        table[[ord("a") + i, ord("A") + i]] = i + 1
    # The second byte of a letter tells more than the first, which stands for a block.
    table[0x80:0xC0] = 27 + np.arange(64) % 32 % 5
    return table


_LETTER = _letter_table()


def words_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letters of all texts with a 0 before each word, the words' starts, and each row's first word."""
    raw, offsets = text_bytes(texts)
    letters = _LETTER[raw]
    # A row begins a word; the 0 for it takes the place of a byte put before the row.
    letters = np.insert(letters, offsets[:-1], 0)
    row_start = offsets[:-1] + np.arange(len(offsets) - 1)
    keep = letters != _SKIP
    row_start = np.cumsum(keep)[row_start] - 1
    letters = letters[keep]
    gap = letters == 0
    double = np.zeros_like(gap)
    double[:-1] = gap[:-1] & gap[1:]
    single = np.zeros_like(gap)
    single[1:-1] = gap[:-2] & ~gap[1:-1] & gap[2:]
    # A gap between two letters that stand alone doesn't part words.
    inner = np.zeros_like(gap)
    inner[1:-1] = gap[1:-1] & single[:-2] & single[2:]
    first = np.zeros_like(gap)
    first[row_start] = True
    keep = ~((double | inner) & ~first)
    row_start = np.cumsum(keep)[row_start] - 1
    letters = letters[keep]
    starts = np.flatnonzero(letters == 0)
    return letters, starts, np.searchsorted(starts, row_start)


def _each_subsequence(letters: np.ndarray) -> Iterator[tuple[float, np.ndarray, np.ndarray]]:
    """Weight, whether it lies within one word, and code of the subsequences from each position on.

    The gaps before and after a word count as its first and last letter.
    """
    wide = np.append(letters, 0).astype(np.int32)
    begins = np.cumsum(wide == 0, dtype=np.int32)
    ends = begins - (wide == 0)
    for a, b in _GAPS:
        if len(wide) > b:
            n = len(wide) - b
            inside = begins[:n] == ends[b:]
            code = (wide[:n] * _LETTERS + wide[a : a + n]) * _LETTERS + wide[b:]
            yield DECAY ** (b + 1), inside, code


def _least_norms(lengths: np.ndarray) -> np.ndarray:
    """Norms of words of these lengths in which no subsequence repeats; others have larger ones."""
    total = sum(DECAY ** (2 * (b + 1)) * np.maximum(lengths + 2 - b, 0) for _, b in _GAPS)
    return np.sqrt(np.maximum(total, DECAY**6))


def _norms(letters: np.ndarray) -> np.ndarray:
    """The norm of each word, its kernel value with itself as a root."""
    word = np.cumsum(letters == 0) - 1
    keys, weights = [], []
    for weight, inside, code in _each_subsequence(letters):
        at = np.flatnonzero(inside)
        keys.append(word[at] * _LETTERS**3 + code[at])
        weights.append(np.full(len(at), weight))
    key, where = np.unique(np.concatenate(keys or [np.zeros(0, int)]), return_inverse=True)
    total = np.bincount(where, np.concatenate(weights or [np.zeros(0)]), len(key)) ** 2
    return np.sqrt(np.maximum(np.bincount(key // _LETTERS**3, total, (letters == 0).sum()), DECAY**6))


def decisions(letters: np.ndarray, starts: np.ndarray, weights: np.ndarray, floor: float) -> np.ndarray:
    """For each word the sum of its subsequences' weights, over its norm.

    A norm that takes no repeats into account makes a positive value too large
    at most; words that stay below ``floor`` with it are not worth the exact one.
    """
    at = np.zeros(len(letters) + 1, np.float32)
    for weight, inside, code in _each_subsequence(letters):
        at[: len(code)] += np.float32(weight) * weights[code] * inside
    sizes = np.diff(np.append(starts, len(letters)))
    total = np.add.reduceat(at[:-1], starts, dtype=np.float64)
    value = total / _least_norms(sizes - 1)
    high = value > floor
    if high.any():
        value[high] = total[high] / _norms(letters[np.repeat(high, sizes)])
    return value


def features(words: list[str]) -> np.ndarray:
    """Normalised subsequence weights of single words, one row each."""
    out = np.zeros((len(words), _LETTERS**3), np.float32)
    letters, starts, first = words_of(pa.array(words, pa.string()))
    row = np.searchsorted(first, np.cumsum(letters == 0) - 1, side="right") - 1
    for weight, inside, code in _each_subsequence(letters):
        at = np.flatnonzero(inside)
        np.add.at(out, (row[at], code[at]), np.float32(weight))
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of subsequences, and the line that turns a decision into a score."""

    weights: np.ndarray
    slope: float
    middle: float
    floor: float = 0.0
    landmarks: tuple[str, ...] = ()


def _word_statistics(sentences: DataFrame) -> DataFrame:
    """For each word, in how many surroundings it occurs in toxic and in other sentences.

    Surroundings are the words before it, so that copies of a text count once.
    """
    words = F.split(F.lower("sentence"), r"[\s\p{P}\p{S}\p{N}]+")
    pairs = (
        sentences.select("toxic", F.explode(F.transform(F.arrays_zip(words.alias("w"), F.concat(F.array(F.lit("")), words).alias("b")), lambda x: F.struct(x["w"].alias("word"), x["b"].alias("before")))).alias("x"))
        .select("toxic", "x.word", "x.before")
        .where(F.length("word") > 2)
        .groupBy("word", "before")
        .agg(F.max("toxic").alias("toxic"), F.min("toxic").alias("clean"))
    )
    return pairs.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("clean")).alias("clean"))


def _solve(x: np.ndarray, y: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """A linear machine with squared hinge loss, by Newton's method; the last weight is the bias."""
    x = np.hstack([x, np.ones((len(x), 1))])
    keep = np.eye(x.shape[1]) * 1e-2
    keep[-1, -1] = 1e-6
    w = np.zeros(x.shape[1])
    for _ in range(30):
        short = y * (x @ w) < 1
        near = x[short] * cost[short, None]
        new = np.linalg.solve(keep + near.T @ x[short], near.T @ y[short])
        if np.abs(new - w).max() < 1e-6:
            break
        w = new
    return w


def _train(landmarks: list[str], toxic: list[str], clean: list[str]) -> tuple[np.ndarray, float]:
    """Weights of subsequences from words of toxic and of clean sentences."""
    marks = features(landmarks)
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(float))
    good = values > 1e-6 * values[-1]
    root = vectors[:, good] / np.sqrt(values[good])
    words = toxic + clean
    x = np.vstack([features(words[i : i + 200]) @ marks.T for i in range(0, len(words), 200)]) @ root
    y = np.repeat([1.0, -1.0], [len(toxic), len(clean)])
    cost = np.where(y > 0, len(words) / 2 / max(1, len(toxic)), len(words) / 2 / max(1, len(clean))) / len(words) * 1000
    w = _solve(x, y, cost)
    return (marks.T @ (root @ w[:-1])).astype(np.float32), float(w[-1])


#: Texts of each label that a model learns from, at most about so many.
ROWS_PER_LABEL = 6000


def labelled_texts(docs: DataFrame, labels: DataFrame, rows_per_label: int = ROWS_PER_LABEL) -> DataFrame:
    """``text, toxic`` for a sample of the ``labels (doc_id, toxic)``.

    Labels are sampled before any text is read, so only the chosen texts move.
    """
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1)")
    chosen = sample_per_label(known, "toxic", "doc_id", rows_per_label)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic").transform(saved)


def fit(labelled: DataFrame, rows_per_label: int = ROWS_PER_LABEL, landmarks: int = LANDMARKS) -> ToxicityModel:
    """Train on ``labelled (text, toxic)``, toxic being 0 or 1.

    At most about ``rows_per_label`` texts of each label are used, whole; rows
    with a null are left out.  If either label is missing the model calls
    nothing toxic.
    """
    rows = labelled.select("text", F.col("toxic").cast("int").alias("toxic")).where("text is not null and toxic in (0, 1)")
    sample = sample_per_label(rows, "toxic", "text", rows_per_label).transform(saved)
    sentences = sample.select("toxic", F.explode(F.split("text", r"[.!?]+\s+|\n+")).alias("sentence"))
    counts = _word_statistics(sentences).transform(saved)
    none = ToxicityModel(np.zeros(_LETTERS**3, np.float32), 8.0, 1.0)
    # A word is an insult if it keeps to toxic sentences in more surroundings
    # than any word of the sample would by chance.
    rate, words = counts.agg(F.sum("toxic") / F.sum(F.col("toxic") + F.col("clean")), F.count("*")).first()
    if not rate or rate == 1:
        return none
    least = max(3, math.ceil(math.log(0.01 / words) / math.log(rate)))
    insults = counts.where((F.col("toxic") >= least) & (F.col("clean") <= 0.02 * F.col("toxic")))
    bad = [r["word"] for r in insults.orderBy(F.desc("toxic"), "word").limit(landmarks).collect()]
    usual = [r["word"] for r in counts.where("clean > 0").orderBy(F.desc("clean"), "word").limit(4 * landmarks).collect()]
    if not bad or not usual:
        return none
    other = [
        r["word"]
        for r in counts.where("clean > 0").orderBy(F.xxhash64("word")).limit(8 * landmarks).collect()
    ]
    marks = bad + usual[: landmarks // 2]
    clean = sorted({*usual, *other})
    weights, bias = _train(marks, bad, clean)
    model = ToxicityModel(weights, 8.0, -bias, landmarks=tuple(marks))
    for _ in range(ROUNDS):
        # The words of clean sentences that come closest to an insult are the next examples.
        worst = (
            score(sample, model, "toxic", worst_word=True)
            .where("toxic = 0 and worst_word <> ''")
            .groupBy("worst_word")
            .agg(F.max("decision").alias("decision"))
            .orderBy(F.desc("decision"), "worst_word")
            .limit(8 * landmarks)
        )
        clean = sorted({*clean, *(r["worst_word"] for r in worst.collect())} - set(bad))
        weights, bias = _train(marks, bad, clean)
        model = replace(model, weights=weights, middle=-bias)
    return _calibrate(model, score(sample, model, "toxic").select("toxic", "decision").toPandas().to_numpy(float))


def _calibrate(model: ToxicityModel, known: np.ndarray) -> ToxicityModel:
    """Put the score 0.5 where the fewest labelled texts fall on the wrong side."""
    order = np.argsort(known[:, 1], kind="stable")
    label, value = known[order, 0], known[order, 1]
    # Each label weighs as often as it occurs among the sampled texts.
    wrong = np.concatenate([[0], np.cumsum(label)]) + np.concatenate([np.cumsum((1 - label)[::-1])[::-1], [0]])
    edges = np.concatenate([[value[0] - 1], (value[1:] + value[:-1]) / 2, [value[-1] + 1]])
    best = np.flatnonzero(wrong == wrong.min())
    widths = np.concatenate([[1.0], np.diff(value), [1.0]])
    at = best[np.argmax(widths[best])]
    return replace(model, middle=float(edges[at]), floor=float(edges[at]) / 2)


def score(docs: DataFrame, model: ToxicityModel, *keep: str, worst_word: bool = False) -> DataFrame:
    """``keep`` columns of ``docs`` with ``score``, ``decision`` and, if asked, ``worst_word``.

    Every word of the whole text is judged; ``score`` (0 to 1) is 0.5 where
    toxic and clean labelled texts part.  A text that is null or has no letter
    scores like the mildest possible one.  Repeated rows get equal scores;
    columns not named in ``keep`` are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = docs.select(*keep).schema.add("score", "double").add("decision", "double")
    if worst_word:
        schema = schema.add("worst_word", "string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            value, worst = np.zeros(len(texts)), []
            for start, part in blocks(texts, 1 << 18):
                letters, starts, first = words_of(part)
                each = decisions(letters, starts, own.weights, own.floor)
                value[start : start + len(part)] = np.maximum.reduceat(each, first)
                if worst_word:
                    worst += _spell(letters, starts, first, each)
            likely = 1 / (1 + np.exp(np.clip(own.slope * (own.middle - value), -500, 500)))
            added = [pa.array(likely), pa.array(value), *([pa.array(worst, pa.string())] if worst_word else [])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *added], names=schema.names)

    return docs.select(*keep, F.coalesce("text", F.lit("")).alias("_judged")).transform(in_batches, run, schema)


def _spell(letters: np.ndarray, starts: np.ndarray, first: np.ndarray, each: np.ndarray) -> list[str]:
    """The highest word of each row, bytes of other letters than a-z as ``ä`` to ``è``."""
    ends = np.append(starts[1:], len(letters))
    out = []
    for a, b in zip(first, np.append(first[1:], len(starts)), strict=True):
        w = a + int(np.argmax(each[a:b]))
        out.append("".join(_SPELL[x] for x in letters[starts[w] + 1 : ends[w]]))
    return out


_SPELL = ["", *"abcdefghijklmnopqrstuvwxyz"] + [
    next(chr(c) for c in range(0xC0, 0x100) if _LETTER[chr(c).encode()[1]] == x) for x in range(27, 32)
]
