"""Ranked search, spelling variants and languages against brute force, on small made-up rows with odd ones among them."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tutorgrid.llm import language, spelling, treap_search

CAPITALS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms_of(text):
    return re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", (text or "").translate(CAPITALS))


def search(docs, items, top):
    """Score every document for every item."""
    counts = {i: Counter(terms_of(text)) for i, text in docs}
    n_docs, n_terms = sum(1 for c in counts.values() if c), sum(sum(c.values()) for c in counts.values())
    df, found = Counter(term for c in counts.values() for term in c), set()
    for item in {i for i, _ in items}:
        wanted, scores = {t for i, text in items if i == item for t in terms_of(text) if df[t]}, {}
        for doc, own in counts.items():
            length = 50 + 50 * sum(own.values()) * n_docs // n_terms
            scores[doc] = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                              * (10**9 * own[t] // (1000 * own[t] + 20 * length)) for t in wanted)
        best = sorted((-score, doc) for doc, score in scores.items() if score)[:top]
        found |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(best, 1)}
    return found


@pytest.mark.parametrize("block_bytes,terms_at_once", [(8 << 20, 500_000), (300, 20)])
def test_search_matches_brute_force(spark, monkeypatch, block_bytes, terms_at_once):
    monkeypatch.setattr(treap_search, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(treap_search, "TERMS_AT_ONCE", terms_at_once)
    rnd = random.Random(4)
    words = ["the", "The", "É", "é", "x1", "straße", "日本"] + [f"w{i}" for i in range(60)]
    docs = [(i, rnd.choice([" ", "-", "\n"]).join(rnd.choices(words, range(len(words), 0, -1), k=rnd.choice([1, 9, 80])))) for i in range(90)]
    docs += [(100, None), (101, ""), (102, " ., "), (103, "w1 " * 5000), *[(110 + i, "the same w59") for i in range(9)]]
    items = [(1, "the w59 w3"), (2, "É w7"), (2, "w8 w8"), (3, None), (4, "absent"), (5, " ".join(words)), (None, "w1")]
    got = treap_search.search_documents(
        spark.createDataFrame([(i, t, 1, "x") for i, t in docs], "doc_id bigint, text string, term int, df string").repartition(3),
        spark.createDataFrame([(i, t, 1) for i, t in items], "item_id int, text string, search int"), top=7)
    assert {tuple(r) for r in got.collect()} == search(docs, items, 7)


def test_treap_finds_the_best_columns():
    rnd = np.random.default_rng(1)
    grid = rnd.integers(0, 1000, (90, 700)) * (rnd.random((90, 700)) < 0.2)
    built = treap_search.ImpactTreap.of_grid(*np.nonzero(grid), grid[np.nonzero(grid)])
    treap = treap_search.ImpactTreap(built.depth, built.quarters, built.drops)
    rows, weights = np.array([0, 5, 44, 89]), np.array([3, 1, 8, 2])
    columns, scores = treap.best(rows, weights, 10)
    every = weights @ grid[rows]
    assert sorted(scores)[-10:] == sorted(every)[-10:] and (every[columns] == scores).all()


def test_variants_match_brute_force(spark):
    rnd = random.Random(8)
    bases = ["".join(rnd.choices("abcdeé", k=k)) for k in (4, 5, 5, 6, 7, 9, 12) for _ in range(4)] + ["aaaaaa", "aaaaaaa", "Éabcde", "éabcde"]
    counts = {}
    for base in bases:
        for _ in range(12):
            at, letter = rnd.randrange(len(base) + 1), rnd.choice("abcdeé")
            counts[rnd.choice([base[:at] + letter + base[at:], base[:at] + letter + base[at + 1:], base])] = rnd.randint(3, 60)

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))

    close = {a: [b for b in counts if near(a, b)] for a in counts}
    form = {a: min(bs, key=lambda b: (-counts[b], b)) for a, bs in close.items() if bs}
    form = {a: b for a, b in form.items() if counts[b] >= 2 * counts[a]}
    root = lambda a: root(form[a]) if a in form else a
    got = spelling.group_variants(spark.createDataFrame(list(counts.items()), "word string, n bigint"))
    assert {tuple(r) for r in got.collect()} == {
        (a, form.get(a), root(a), n, len(close[a]), counts[form[a]] if a in form else None) for a, n in counts.items()}
    assert len(form) > 50


def test_words_are_counted_after_some_lost_a_letter(spark):
    docs = [(i, "Hello ÉTAGE straße x×y don't " * 3) for i in range(400)] + [(500, None), (501, ""), (None, "Hello " * 3), (3, "z" * 70000)]
    want = Counter()
    for i, text in docs:
        for word in re.findall("[A-Za-zÀ-ÿ]+", (text or "").translate(CAPITALS)):
            mark = zlib.crc32(f"{'' if i is None else i}:{word}".encode())
            at = mark % len(word)
            want[word[:at] + word[at + 1:] if mark % 97 == 0 else word] += 1
    frame = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id bigint, text string, word string")
    got = {r["word"]: r["n"] for r in spelling.spelling_variants(frame).collect()}
    assert got == {word: n for word, n in want.items() if len(word) >= 5 and n >= 3}
    assert len(got) > 3


def test_languages_of_held_out_documents(spark, sf01):
    true = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang")
    rows = language.document_languages_job(spark, sf01).where("held_out").join(true, "doc_id").toPandas()
    assert len(rows) > 200 and (rows["lang"] == rows["lang_pred"]).mean() > 0.97


def test_languages_of_odd_rows(spark):
    # Made-up sentences.
    known = [("the cat and the dog", "en"), ("Der Hund und die Katze", "de"), (None, "en"), ("12", "xx"), ("le chat", None)] * 3
    labelled = spark.createDataFrame([(i, *row, 1) for i, row in enumerate(known)], "doc_id int, text string, lang string, share int")
    model = language.train_classifier(labelled)
    docs = spark.createDataFrame([(1, "the dog", 0.5), (1, "the dog", 0.5), (None, "die Katze " * 9000, 0.5), (2, None, 0.5), (3, "", 0.5),
                                  (4, "42 !", 0.5), (5, "Ж", 0.5)], "doc_id int, text string, score double")
    got = language.identify_languages(docs, model).collect()
    assert Counter((r["doc_id"], r["lang_pred"]) for r in got if r["doc_id"] != 5) == Counter(
        [(1, "en"), (1, "en"), (None, "de"), (2, "und"), (3, "und"), (4, "und")])
    assert all(0 <= r["score"] <= 1 for r in got) and {r["score"] for r in got if r["lang_pred"] == "und"} == {0.0}


def test_kernel_counts_shared_grams():
    grams = lambda text: {text[i:i + n] for n in language.SIZES for i in range(len(text) - n + 1)}
    texts = [b"banana", b"bandana", b"xyz", b"a"]
    sets = [language.distinct_grams(np.frombuffer(x, np.uint8), language._new_scratch()) for x in texts]
    found = language.KernelClassifier(sets).kernels(sets)
    want = [[len(grams(a) & grams(b)) / math.sqrt(len(grams(a)) * len(grams(b))) for b in texts] for a in texts]
    assert np.allclose(found, want)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string, lang string")
    items = spark.createDataFrame([(1, "word")], "item_id int, text string")
    assert treap_search.search_documents(docs, items).isEmpty()
    assert treap_search.search_documents(docs.withColumn("text", F.lit("word")), items.limit(0)).isEmpty()
    assert spelling.spelling_variants(docs).isEmpty()
    assert language.train_classifier(docs) is None
    assert language.identify_languages(docs, None).isEmpty()
