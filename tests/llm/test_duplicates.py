"""Exact and near duplicates against brute force, on small made-up rows with odd ones among them."""

import random

import pytest
from pyspark.sql import functions as F

from tutorgrid.llm.exact_dedup import exact_duplicates
from tutorgrid.llm.jaccard_join import _describe, deal_shingles, jaccard_groups, linked_sets

SCHEMA = "doc_id bigint, text string, component_id string, size int"


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "extra", 1) for i, t in rows], SCHEMA)


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def made_up_rows():
    rnd = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    rows = [(0, None), (1, ""), (2, " \n"), (3, "one two"), (4, "ONE  two"), (5, "one two three")]
    for base in range(6):
        text = rnd.choices(words, k=rnd.choice([12, 60, 150]))
        for _ in range(8):
            copy = list(text)
            for _ in range(rnd.randint(0, 3)):
                copy[rnd.randrange(len(copy))] = rnd.choice(words)
            rows.append((len(rows), " ".join(copy)))
    return rows


@pytest.mark.parametrize("node_size", [2000, 3])
def test_near_duplicates_match_brute_force(spark, node_size):
    rows = made_up_rows()
    sets, root = {i: shingles(t) for i, t in rows}, {i: i for i, _ in rows}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and sets[a] and 100 * both >= 80 * len(sets[a] | sets[b]):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {i: new if r == old else r for i, r in root.items()}
    found = {r[0]: (r[1], r[2]) for r in jaccard_groups(frame(spark, rows), node_size=node_size).collect()}
    assert found == {i: (len(sets[i]), root[i]) for i in sets}


def test_copies_of_a_text_are_dealt_out_once(spark):
    text = " ".join(f"word{i}" for i in range(54))
    docs = frame(spark, [(i, text) for i in range(600)] + [(600, text + " end")]).repartition(6)
    described = docs.mapInArrow(_describe(5), "doc_id bigint, n_shingles bigint, shingle_set bigint")
    dealt, _ = deal_shingles(docs, described, 5)
    assert dealt.agg(F.sum(F.length("tokens"))).first()[0] == 6 * (50 + 51)
    assert {r["component_id"] for r in jaccard_groups(docs).collect()} == {0}


def test_signature_trees_link_all_similar_sets():
    import numpy as np

    rnd = np.random.default_rng(5)
    base = rnd.integers(0, 1 << 50, 100)
    keys = [np.unique(np.where(rnd.random(100) < p, rnd.integers(0, 1 << 50, 100), base)) for p in np.linspace(0, 0.6, 40)]
    root = list(range(40))
    for a in range(40):
        for b in range(a):
            if 100 * len(np.intersect1d(keys[a], keys[b])) >= 80 * len(np.union1d(keys[a], keys[b])):
                root = [min(root[a], root[b]) if r in (root[a], root[b]) else r for r in root]
    found = list(range(40))
    for a, b in linked_sets(np.array([len(k) for k in keys]), keys, np.arange(40), 80):
        found = [min(found[a], found[b]) if r in (found[a], found[b]) else r for r in found]
    assert found == root


@pytest.mark.parametrize("primes", [(2147483647, 2147483629), (7, 11)])
def test_exact_duplicates_even_with_clashing_fingerprints(spark, primes):
    rows = [(1, None), (2, ""), (3, "a"), (4, "a"), (5, "é" * 50), (6, "é" * 50), (7, "é" * 49 + "è"), (None, "a"), (8, "z"), (8, "z")]
    got = exact_duplicates(frame(spark, rows), chunk_bytes=16, primes=primes).collect()
    kept = {(r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in got}
    assert len(got) == len(rows)
    assert kept == {(1, 2, 2, False), (2, 2, 2, True), (3, 4, 3, False), (4, 4, 3, True), (None, 4, 3, False), (5, 6, 2, False),
                    (6, 6, 2, True), (7, 7, 1, True), (8, 8, 2, True)}


def test_empty_tables(spark):
    assert jaccard_groups(frame(spark, [])).isEmpty()
    assert exact_duplicates(frame(spark, [])).isEmpty()
