"""Operators on whole tables: near copies, mixing, classifiers, fingerprints, vectors."""

from __future__ import annotations

import itertools

import numpy as np

import corpus_pipeline
from logweave.llm import language_id, shingle_join, source_mix, spot_signatures, toxicity, vector_search
from logweave.llm.steps import saved


def _words(rng, n):
    return [f"w{x}" for x in rng.integers(0, 100_000, n)]


def test_near_copies_equal_the_join_of_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = [_words(rng, n) for n in (30, 120, 400)]
    texts = ["", None, " \t", "one two", "One  two", "one two three four five"]
    for words in base:
        for share in (0.0, 0.0, 0.01, 0.02, 0.03, 0.04, 0.06, 0.1, 0.3):
            texts.append(" ".join(w if rng.random() >= share else "new" + w for w in words))
    _assert_groups_of_all_pairs(spark, texts)


def test_many_half_alike_documents_lose_no_link(spark):
    """Most of these share about half of their shingles; some match, and some match only through others."""
    rng = np.random.default_rng(7)
    base = _words(rng, 150)
    texts = []
    for share in np.repeat([0.003, 0.02, 0.03, 0.08, 0.12], 40):
        texts.append(" ".join(w if rng.random() >= share else f"new{rng.integers(1_000_000)}" for w in base))
    _assert_groups_of_all_pairs(spark, texts)


def test_bitmaps_never_hide_a_difference_that_is_not_there():
    rng = np.random.default_rng(8)
    sets = [np.unique(rng.integers(0, 3000, n, dtype=np.uint64)) for n in (1, 40, 900, 2900, 0, 5)]
    marks = shingle_join.bitmaps(np.concatenate(sets), np.cumsum([0, *map(len, sets)]))
    for (a, x), (b, y) in itertools.product(zip(sets, marks, strict=True), repeat=2):
        assert sum(int(v).bit_count() for v in (x & ~y).view(np.uint64)) <= len(np.setdiff1d(a, b))


def test_bitmaps_part_sets_that_share_two_thirds(spark):
    pool = np.random.default_rng(9).integers(0, 2**63, 480, dtype=np.uint64)
    sets = [np.sort(pool[:400]), np.sort(pool[80:]), np.sort(pool[40:440])]
    marks = shingle_join.bitmaps(np.concatenate(sets), np.arange(4) * 400)
    bits = [sum(int(v).bit_count() for v in m.view(np.uint64)) for m in marks]
    names = ["n", "bits", *shingle_join._PARTS]
    rows = [(400, b, *m.tolist()) for b, m in zip(bits, marks, strict=True)]
    # The first set with one of similarity 0.67, then with one of 0.82.
    pairs = spark.createDataFrame([rows[0] + other for other in rows[1:]], names + [f"other_{n}" for n in names])
    assert [r[0] for r in pairs.select(shingle_join._may_match(0.75)).collect()] == [False, True]


def _assert_groups_of_all_pairs(spark, texts):
    rows = list(enumerate(texts))
    got = {r["doc_id"]: r for r in shingle_join.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    name = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            old, new = max(name[a], name[b]), min(name[a], name[b])
            name = [new if x == old else x for x in name]
    assert [got[i]["n_shingles"] for i in range(len(sets))] == [len(s) for s in sets]
    assert [got[i]["component_id"] for i in range(len(sets))] == name


def test_near_copies_of_an_empty_table(spark):
    assert shingle_join.near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_sources_meet_their_targets(spark):
    rng = np.random.default_rng(4)
    rows = [(i, " ".join(["w"] * int(rng.integers(0, 90))), ["a", "b", "c", None][i % 4]) for i in range(400)] + [(999, None, "d")]
    got = source_mix.mix(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    taken, target, size = ({} for _ in range(3))
    for r in got:
        assert 0 <= r["taken"] <= 2 * r["size"]
        taken[r["source"]] = taken.get(r["source"], 0) + r["taken"]
        target[r["source"]], size[r["source"]] = r["target"], r["source_size"]
    assert len(got) == 401 and abs(sum(target.values()) - 1.5 * sum(size.values())) < 1e-6 * sum(size.values())
    for source, wanted in target.items():
        assert abs(taken[source] - wanted) <= 1 and wanted <= 2 * size[source] + 1e-6


def test_languages_are_told_apart(spark):
    rng = np.random.default_rng(5)
    parts = {"aa": ["ta", "ko", "mi"], "bb": ["sch", "ung", "er"]}
    def text(lang):
        return " ".join("".join(rng.choice(parts[lang], 3)) for _ in range(20))
    learned = spark.createDataFrame([(k, text(k)) for k in parts for _ in range(20)] + [(None, "x"), ("aa", None)], "lang string, text string")
    model = language_id.fit(learned)
    asked = [(0, text("aa")), (1, text("bb")), (2, None), (3, "12 + 3"), (4, ""), (5, text("aa") * 400)]
    docs = spark.createDataFrame(asked, "doc_id long, text string")
    got = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in language_id.identify(docs, model, "doc_id").collect()}
    assert [got[i][0] for i in range(6)] == ["aa", "bb", "und", "und", "und", "aa"]
    assert all(0 <= s <= 1 for _, s in got.values())
    nothing = language_id.identify(docs, language_id.fit(learned.limit(0)), "doc_id").collect()
    assert {r["lang_pred"] for r in nothing} == {"und"}


def test_toxic_words_are_found_in_changed_forms(spark):
    # Made-up words stand for insults.
    rng = np.random.default_rng(6)
    plain = ["".join(rng.choice(list("aeioulmnrst"), 6)) for _ in range(300)]
    def text(*added):
        return " ".join([*rng.choice(plain, 30), *added, *rng.choice(plain, 5)])
    rows = [(text("grubzak"), 1) if i % 5 == 0 else (text(), 0) for i in range(300)] + [(None, 1), ("x", None)]
    model = toxicity.fit(spark.createDataFrame(rows, "text string, toxic int"))
    asked = [text("grubzak"), text("GRUB-ZAK!"), text("grubxzak"), text("g r u b z a k"), text(), text(), "", None]
    docs = spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string")
    got = {r["doc_id"]: r["score"] for r in toxicity.score(docs, model, "doc_id").collect()}
    assert [got[i] >= 0.5 for i in range(8)] == [True] * 4 + [False] * 4
    none = toxicity.fit(spark.createDataFrame([("a b c", 0)], "text string, toxic int"))
    assert all(r["score"] < 0.5 for r in toxicity.score(docs, none, "doc_id").collect())


def test_fingerprints_follow_the_definition(spark):
    rng = np.random.default_rng(7)
    long = " ".join(w if i % 3 else "the" for i, w in enumerate(_words(rng, 300)))
    rows = [(1, long), (2, long + " tail of words"), (3, long), (4, None), (5, "of the"), (6, "other text of words here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = spot_signatures.alike_documents(docs).collect()
    assert {(r["first_id"], r["second_id"]) for r in got} == {(1, 2), (1, 3)}
    assert all(r["likeness"] > 0.9 for r in got)


def test_every_word_of_a_text_without_anchors_counts(spark):
    for words in (["w1", "w2", "w3", "w4"], [f"w{i}" for i in range(30)], ["the", *(f"w{i}" for i in range(30)), "of", "it"]):
        changed = [" ".join("new" if i == k else w for i, w in enumerate(words)) for k in range(len(words)) if words[k][0] == "w"]
        rows = spark.createDataFrame([(t,) for t in [" ".join(words), *changed]], "text string")
        sets = [tuple(r[0]) for r in rows.select(spot_signatures.signatures(rows["text"])).collect()]
        assert len(set(sets)) == len(sets)


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(900, 12)) * rng.uniform(0.5, 2, (900, 1))
    x[100:160] = x[100]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(1000, None), (1020, [0.0] * 12), (1040, [float("nan")] * 12), (1060, [None] * 12)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    settings = vector_search.GraphSettings(shard_rows=400)
    got = vector_search.nearest(frame, frame["vec_id"] % 20 == 0, settings=settings).collect()
    found = {}
    for r in sorted(got, key=lambda r: r["rank"]):
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    hits = 0
    for q in range(0, 900, 20):
        near = x @ x[q]
        near[q] = -np.inf
        hits += len(set(found[q]) & set(np.lexsort((np.arange(900), -near))[:20]))
    assert set(found) == set(range(0, 900, 20)) and hits >= 0.95 * 45 * 20
    assert vector_search.nearest(frame.limit(0), frame["vec_id"] % 20 == 0).count() == 0


def test_repeated_rows_stay_single_documents_in_the_pipeline(spark):
    rows = [(i % 10, f"text {i % 10} " + " ".join(f"w{i % 10}x{k}" for k in range(20)), "a") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert sorted(r["doc_id"] for r in corpus_pipeline.one_of_each(spark, docs, "").collect()) == list(range(10))
    # The mix has half as many words again as its input.
    assert abs(corpus_pipeline.mixed(spark, docs, "").count() - 90) <= 1


def test_every_stage_keeps_clean_documents_and_columns_of_any_name(spark, tmp_path):
    # Made-up words; "grubzak" stands for an insult.
    rng = np.random.default_rng(9)
    parts = {"aa": ["ta", "ko", "mi"], "bb": ["sch", "ung", "er"]}
    rows, labels = [], []
    for i in range(400):
        lang, toxic = ["aa", "bb"][i % 2], i % 8 == 3
        words = ["".join(rng.choice(parts[lang], 3)) for _ in range(40)]
        text = "12 34" if i % 50 == 10 else " ".join([*words, *["grubzak"] * toxic, *words[:3]])
        rows.append((i, text, lang, f"s{i % 2}", i, -i, f"r{i}", i / 2))
        labels.append((i, 1, int(toxic)))
    rows += [(1000 + i, *rows[i][1:]) for i in range(5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score long, size long, row string, bits_per_byte double")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    given, kept = {r[0]: tuple(r) for r in rows}, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).transform(saved)
        found = [tuple(r) for r in docs.collect()]
        assert all(r == given[r[0]] for r in found), name
        kept.append({r[0] for r in found})
    letters = {r[0] for r in rows if r[1] != "12 34"}
    clean = {i for i in letters if "grubzak" not in given[i][1]}
    assert kept[0] == letters and kept[1] == clean and kept[2] == {i for i in clean if i < 1000}
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r["doc_id"] for r in packed.select("doc_id").distinct().collect()} == kept[3]
