"""Repeated passages, vector codes and near vectors against plain versions."""

from __future__ import annotations

import itertools

import numpy as np

from logweave.llm import near_vectors, vector_codes, word_runs


def _plain_runs(words):
    """All runs, by trying every period from every place."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            own = words[start : start + length]
            smallest = all(any(own[i] != own[i + p] for i in range(length - p)) for p in range(1, period))
            if end > start and length >= max(6, 4 * period) and smallest:
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def _texts(rng):
    for _ in range(400):
        words = rng.integers(0, rng.choice([1, 2, 3, 30]), rng.integers(0, 80)).tolist()
        for _ in range(rng.integers(0, 3)):
            period, start = rng.integers(1, 9), rng.integers(0, 60)
            for i in range(start + period, min(len(words), start + rng.integers(1, 60))):
                words[i] = words[i - period]
        yield words


def test_runs_equal_a_plain_search(spark):
    texts = list(_texts(np.random.default_rng(11)))
    spaces = itertools.cycle([" ", " \t", "\n\n"])
    rows = [(i, next(spaces).join(f"w{x}" for x in words), "x") for i, words in enumerate(texts)]
    # A no-break space is part of a word.
    rows += [(1000, None, "x"), (1001, "", "x"), (1002, " \n ", "x"), (1003, "a\u00a0b " * 9, "x"), (1003, "a\u00a0b " * 9, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = word_runs.collapse_repeats(docs).collect()
    assert len(got) == len(rows)
    by_id = {r["doc_id"]: r for r in got}
    for i, words in enumerate(texts):
        expected = _plain_runs(words)
        assert [tuple(r) for r in by_id[i]["runs"]] == expected
        dropped = {k for start, length, period in expected for k in range(start + period, start + length)}
        assert by_id[i]["collapsed"] == " ".join(f"w{x}" for k, x in enumerate(words) if k not in dropped)
    assert [(by_id[i]["runs"], by_id[i]["collapsed"]) for i in (1000, 1001, 1002)] == [([], "")] * 3
    assert [tuple(r) for r in by_id[1003]["runs"]] == [(0, 9, 1)] and by_id[1003]["collapsed"] == "a\u00a0b"
    assert word_runs.collapse_repeats(docs.limit(0)).count() == 0


def test_a_very_long_run_takes_no_square_of_its_length():
    assert word_runs.runs([i % 1500 for i in range(60_000)]) == [(0, 60_000, 1500)]
    assert word_runs.runs([7] * 60_000) == [(0, 60_000, 1)]


ODD_VECTORS = [(900, None), (901, [float("nan")] * 16), (902, [None] * 16), (903, [float("inf")] * 16)]


def _frame(spark, vectors):
    rows = [(i, v.tolist() if hasattr(v, "tolist") else v, [None, "a", "b"][i % 3], "x") for i, v in vectors]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string, error string")


def test_codes_equal_a_plain_search(spark):
    rng = np.random.default_rng(12)
    x = rng.normal(size=(300, 16)) * rng.choice([0.05, 0.5, 3], (300, 1))
    x[20:60], x[7] = x[20], 0
    settings = vector_codes.CodeSettings(parts=4, entries=24)
    frame = _frame(spark, [*enumerate(x), *ODD_VECTORS])
    books = vector_codes.fit(frame, settings)
    got = vector_codes.with_label_errors(vector_codes.encode(frame, books, "vec_id", "label", settings=settings)).collect()
    steps = np.floor(x * 256).astype(int).reshape(300, 4, 4)
    plain = steps[:24].transpose(1, 0, 2).copy()
    for _ in range(2):
        for part in range(4):
            own = ((steps[:, part, None] - plain[part]) ** 2).sum(2).argmin(1)
            for entry in np.unique(own):
                plain[part, entry] = steps[own == entry, part].sum(0) // (own == entry).sum()
    assert (books == plain).all()
    far = ((steps[:, :, None] - plain) ** 2).sum(3)
    error = far.min(2).sum(1)
    assert sorted((r["vec_id"], list(r["code"]), r["error"], r["label_error"]) for r in got) == [
        (i, far[i].argmin(1).tolist(), error[i], error[i % 3 :: 3].sum()) for i in range(300)
    ]
    nothing = frame.limit(0)
    none = vector_codes.fit(nothing, settings)
    assert none.size == 0 and vector_codes.encode(nothing, none, "vec_id", settings=settings).count() == 0


def test_near_vectors_equal_the_join_of_all_pairs(spark):
    rng = np.random.default_rng(13)
    base = rng.normal(size=(250, 16))
    near = [base[i] + rng.normal(size=16) * spread for i in range(30) for spread in (0.05, 0.1, 0.2, 0.3)]
    crowd = [base[40] + rng.normal(size=16) * 0.15 for _ in range(120)]
    x = np.vstack([base, near, crowd, np.tile(base[50], (40, 1)), 1e-30 * base[60:62], 1e200 * base[61:63]])
    frame = _frame(spark, [*((i + 1000, v) for i, v in enumerate(x)), *ODD_VECTORS, (904, np.zeros(16))])
    # Small leaves and blocks, so that trees are deep and groups are larger than a block.
    settings = near_vectors.ForestSettings(leaf_rows=32, block_rows=25)
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near_vectors.near_vectors(frame, settings=settings).collect()}
    unit = x / np.abs(x).max(1, keepdims=True)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    name = np.arange(len(x))
    for _ in range(len(x)):
        name = np.where(linked, name, len(x)).min(1)
    assert [got.pop(i + 1000) for i in range(len(x))] == [(n - 1, c + 1000) for n, c in zip(linked.sum(1).tolist(), name.tolist())]
    assert got == {i: (0, i) for i in range(900, 905)}
    assert near_vectors.near_vectors(frame.limit(0)).count() == 0
