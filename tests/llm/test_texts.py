"""Tokens, toxicity, fingerprints, page texts, likelihoods and the mix on small made-up inputs."""

import os
import random
import time

import numpy as np
import pytest

from tutorgrid.llm import bpe, imatch, mixing, pseudo_likelihood, text_density, tool_calls, toxicity, url_trust, word_hashes

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


@pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="TOKENIZER_DIR has no vocabulary")
def test_joined_parts_are_the_tokens_of_the_whole():
    from tokenizers import Tokenizer

    whole, encoding, rnd = Tokenizer.from_file(VOCABULARY), bpe.load_encoding(VOCABULARY), random.Random(2)
    pieces = ["a", "the", "'s", "'", " ", "  ", "\n", "é", "日本", "😀", "12", "!", "<|endoftext|>", "<|end"]
    for _ in range(300):
        text = "".join(rnd.choices(rnd.sample(pieces, 4), k=rnd.randint(1, 300)))
        parts = [bpe.encode(encoding, part) for part in bpe.halve(text, rnd.randint(3, 40))]
        assert bpe.join_parts(encoding, parts).tolist() == whole.encode(text, add_special_tokens=False).ids


@pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="TOKENIZER_DIR has no vocabulary")
def test_encoding_keeps_every_row(spark):
    docs = spark.createDataFrame([(1, None), (1, "x y"), (None, "long text " * 30)], "doc_id bigint, text string")
    sizes = sorted(r["n_tokens"] for r in bpe.digest_tokens(bpe.encode_texts(docs, VOCABULARY, 50), VOCABULARY).collect())
    assert sizes[:2] == [0, 2] and len(sizes) == 3


def test_use_of_an_insult_changes_its_weight():
    scorer = toxicity.ClauseScorer({"fool$": 2.0})
    plain, aimed, denied, told = (scorer.features(t)[0] for t in (
        "what a fool", "you fool", "not a fool", "somebody said what a fool"))  # made up for the test
    assert denied < told < plain < aimed
    assert scorer.features(None) == scorer.features("nothing here") == (0.0, 0.0, 0.0)


def test_toxicity_on_held_out_labels(spark, sf01):
    labels = spark.read.parquet(f"{sf01}/labels.parquet").select("doc_id", "toxic")
    rows = toxicity.document_toxicity_job(spark, sf01).where("held_out").join(labels, "doc_id").toPandas()
    assert ((rows["predicted"] == rows["toxic"]).mean()) > 0.9


def test_fingerprints(spark):
    rows = [(i, f"alpha beta{i % 7} gamma{i} delta{i % 3}") for i in range(40)] + [(50, "same text"), (60, "same text"), (70, None)]
    got = {r["doc_id"]: r for r in imatch.neighbour_fingerprints(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert len(got) == len(rows)
    assert got[50]["fingerprint"] == got[60]["fingerprint"] != got[0]["fingerprint"]
    assert got[50]["near_next"] == 1.0 and got[70]["n_chars"] == 0


def test_main_text_of_a_page():
    page = """<html><body><nav><a href="/x">Menu</a></nav><div class="cookie-notice">We use cookies</div><article><h1>A &amp; B</h1>
        <p>First <b>para</b>graph, long enough.<p>Second one.</article><div id="comments"><p>First!</p></div><footer>End</footer></body>"""
    assert text_density.main_text(page) == "A & B\nFirst paragraph, long enough.\nSecond one."
    assert text_density.main_text(None) == text_density.main_text("") == ""


def test_main_text_of_nested_pages():
    long, story = "Many words, " * 40, "".join(f"<p>{i} {'word ' * 100}</p>" for i in range(6))
    text = lambda page: [line[:5] for line in text_density.main_text(page).split("\n")]
    paragraphs = [f"{i} wor" for i in range(6)]
    assert text(f"<article><h1>Title</h1><div>{story}</div></article>") == ["Title", *paragraphs]
    assert text(f"<article><div><header><h1>Title</h1></header></div><section>{story}</section><section><p>Short</p><p>End</p></section>"
                "</article><div>Other</div>") == ["Title", *paragraphs, "Short", "End"]
    assert text(f"<main><h1>Title</h1><article><div>{story}</div></article></main><p>Other</p>") == ["Title", *paragraphs]
    assert text(f"<main><article>{story}</article><article><p>Other</p></article></main>") == paragraphs
    assert text(f"<div>Other</div><article>{long}</article>") == ["Many "]
    assert text(f"<div><h1>Title</h1><div>{story}</div><ul><li><a href='/'>Links</a></ul><p>End</div><div><p>Other</div>") == [
        "Title", *paragraphs, "End"]


def test_main_text_of_pages_without_article_tags():
    # Made-up pages: a side column and a copyright line that no name gives away.
    story = "".join(f"<p>{i} {'word ' * 30}</p>" for i in range(6))
    side = "<div><h3>About this site</h3><p>We write about words and more.</p></div>"
    text = lambda page: [line[:5].strip() for line in text_density.main_text(page).split("\n")]
    paragraphs = [f"{i} wor" for i in range(6)]
    for page in (f"<div><h1>Title</h1>{story}</div>{side}<div>Copyright 2024</div>",
                 f"<div><div><h1>Title</h1><div>{story}</div></div>{side}</div><p>Copyright 2024</p>",
                 f"{side}<h1>Title</h1><div>{story}</div>Copyright <b>2024</b>",
                 f"<table><tr><td>{side}<td><h1>Title</h1>{story}</table>",
                 f"<h1>Title</h1>{story}{side}"):
        assert text(page) == ["Title", *paragraphs], page
    assert text(f"<h1>Title</h1><div>{story}</div><div>{story}</div>{side}") == ["Title", *paragraphs, *paragraphs]
    assert text("One<br>two <b>three</b>") == ["One t"]


@pytest.mark.parametrize("piece", ["<div></b>", "<b><p>", "<div><td>", "<article>x", "<main><header>", "<a>x"])
def test_deep_pages_take_linear_time(piece):
    start = time.process_time()
    text_density.main_text(piece * 40_000 + "end")
    assert time.process_time() - start < 10


def test_names_of_wrappers_do_not_hide_the_article():
    # Made-up pages.
    story = "<p>" + "word " * 50 + "</p><p>End</p>"
    text = lambda page: text_density.main_text(page).split("\n")[1:]
    assert text(f'<article class="post social">{story}</article>') == ["End"]
    assert text(f'<div class="layout sidebar"><main id="related">{story}</main></div>') == ["End"]
    assert text(f'<div class="layout has-sidebar category-social">{story}</div>') == ["End"]
    assert text(f'<main><article>{story}</article><div class="comments"><article>First!</article></div></main>') == ["End"]
    assert text(f'<div>{story}<div class="share-buttons">Share</div></div>') == ["End"]


def test_rules_and_trust(spark):
    pages = spark.createDataFrame([
        (1, "http://A.Example.org/es/x", '<a href="http://far.net/">'), (2, "http://good.org/", ""), (3, "x", None), (4, None, None),
        (5, "http://bad.com/de/1", None), (6, "http://bad.com/en", None)], "page_id int, url string, html string")
    got = {r["page_id"]: (r["host"], r["rule"], r["verdict"]) for r in url_trust.judge_urls(pages).collect()}
    assert got == {1: ("a.example.org", "example.org/es/", "block"), 2: ("good.org", "org/", "allow"), 3: ("", None, "allow"),
                   4: ("", None, "allow"), 5: ("bad.com", "com/de/", "block"), 6: ("bad.com", None, "block")}


def test_trust_reaches_the_end_of_long_chains(spark):
    # Made-up hosts: each links to the next, the last page is blocked by a rule.
    pages = [(i, f"http://h{i}.net/", f'<a href="http://h{i + 1}.net/">') for i in range(13)]
    pages += [(13, "http://h13.net/", '<a href="http://bad.com/">'), (14, "http://bad.com/de/", ""), (15, "http://apart.net/", "")]
    got = {r["page_id"]: r["verdict"] for r in url_trust.judge_urls(spark.createDataFrame(pages, "page_id int, url string, html string")).collect()}
    assert got == {i: "allow" if i == 15 else "block" for i in range(16)}


def test_trust_equals_powers_of_the_link_matrix(spark):
    rnd = np.random.default_rng(2)
    weights = rnd.integers(0, 3, (9, 9)) * (1 - np.eye(9, dtype=int))
    seeds = np.array([2, 0, 0, 1, 0, 0, 0, 0, 0]), np.array([0, 1, 0, 0, 0, 0, 0, 0, 3])
    links = spark.createDataFrame([(f"h{a}", f"h{b}", int(weights[a, b])) for a, b in zip(*np.nonzero(weights))], "a string, b string, n long")
    rows = spark.createDataFrame([(f"h{i}", int(seeds[0][i]), int(seeds[1][i])) for i in range(9)], "host string, trust long, distrust long")
    got = {r["host"]: (r["trust"], r["distrust"]) for r in url_trust.spread(links, rows, tolerance=1e-6).collect()}
    for side, (seed, matrix) in enumerate(zip(seeds, (weights, weights.T))):
        step = matrix / np.maximum(matrix.sum(1, keepdims=True), 1)
        want = 0.15 * np.linalg.solve(np.eye(9) - 0.85 * step.T, seed / seed.sum())
        assert [got[f"h{i}"][side] for i in range(9)] == pytest.approx(want, abs=1e-5)


def test_flow_serves_overlapping_sources():
    taken = mixing.route_words({("a",): 100, ("a", "b"): 50, ("b",): 10}, {"a": 100, "b": 60}, 2)
    assert taken == {("a",): 100, ("a", "b"): 50, ("b",): 10}
    assert mixing.share_targets([10, 100], [3, 1], 100, 2) == [20, 80]


def test_mix_reaches_its_targets(spark):
    docs = spark.createDataFrame([(i, [None, "a", "b"][i % 3], "w " * (i % 17)) for i in range(600)], "doc_id int, source string, text string")
    first, again = (mixing.weighted_mix(docs).toPandas().sort_values("doc_id") for _ in range(2))
    assert first["taken"].tolist() == again["taken"].tolist()
    sums = first.groupby("source", dropna=False).agg({"taken": "sum", "target": "max"})
    assert (sums["taken"] - sums["target"]).abs().max() < 17


def test_mix_takes_a_small_part_of_a_large_source(spark):
    docs = spark.range(50000).selectExpr("id AS doc_id", "array('a') AS sources", "1 + id % 5 AS size")
    mixed = mixing.mix_documents(docs, lambda words: {"a": 0.3 * words["a"]})
    assert mixed.selectExpr("sum(copies * size)", "sum(size)", "count(*)").first() == (45000, 150000, 50000)


def test_network_learns_a_pattern():
    tokens = np.tile([0, 1, 2, 3], 4000)
    around = pseudo_likelihood.windows(tokens, np.array([len(tokens)]), 5)
    network = pseudo_likelihood.WindowNetwork(5)
    before = network.log_probabilities(around, tokens).mean()
    network.learn(around, tokens)
    assert network.log_probabilities(around, tokens).mean() > before / 4


def test_neighbours_of_rare_words_change_their_probability():
    # Groups 3 and 19 are of one class: the first follows token 0, the second token 1.
    groups = pseudo_likelihood.WordGroups(np.bincount([3, 19], minlength=256) * 4000.0)
    network = pseudo_likelihood.WindowNetwork(18, groups=groups)
    tokens, own = np.tile([0, 5, 1, 5], 4000), np.tile([-1, 3, -1, 19], 4000)
    around = pseudo_likelihood.windows(tokens, np.full(8000, 2), 18)
    network.learn(around, tokens, own)
    chance = lambda place, group: np.exp(network.log_probabilities(around[[place]], np.array([5]), np.array([group])))[0]
    assert chance(1, 3) > 5 * chance(1, 19) and chance(3, 19) > 5 * chance(3, 3)
    whole = np.exp(network.log_probabilities(around[[1]], np.array([5]), np.array([-1])))[0]
    assert sum(chance(1, 3 + 16 * k) for k in range(16)) == pytest.approx(whole, rel=1e-4)


def test_rare_words_skip_the_outputs_of_frequent_words():
    network = pseudo_likelihood.WindowNetwork(128, groups=pseudo_likelihood.WordGroups(np.ones(256)))
    outputs = np.arange(len(network.parts[4]))
    looked_at = [(len(np.arange(3)[rows]), len(outputs[columns])) for rows, columns, _ in network._choices(np.array([5, 112, 127]))]
    assert looked_at == [(3, 17), (1, 112)]


def test_a_word_has_one_hash_wherever_it_stands():
    # Made-up texts; the long word and the long gap exceed what is hashed at a time.
    texts = ["x" * 200000 + " Ab", "ab " + "x" * 200000, " " * 300000 + "ab"]
    data, ends = np.frombuffer("".join(texts).encode(), np.uint8), np.cumsum([0, *map(len, texts)])
    hashes, counts = word_hashes.hash_words(data, ends)
    assert counts.tolist() == [2, 2, 1] and hashes[0] == hashes[3] != hashes[1] == hashes[2] == hashes[4]


def test_likelihood_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, "a b a b"), (2, "")], "doc_id int, text string")
    rows = pseudo_likelihood.score_texts(docs, *pseudo_likelihood.train_network(docs)).orderBy("n_tokens").collect()
    assert [r["n_tokens"] for r in rows] == [0, 0, 4] and rows[0]["mean_log_likelihood"] is None and rows[2]["log_likelihood"] < 0


def test_every_word_has_its_own_probability(spark):
    # Made-up words: w0 to w299, of which the later ones are rarer, and a few that occur once.
    words = [f"w{i}" for i in range(300) for _ in range(1 + 600 // (i + 1))] + ["qzx", "vvk", "jjw"]
    random.Random(3).shuffle(words)
    docs = spark.createDataFrame([(i, " ".join(words[i::40])) for i in range(40)], "doc_id int, text string")
    model = pseudo_likelihood.train_network(docs)
    singles = spark.createDataFrame([(i, w) for i, w in enumerate(sorted(set(words)))], "doc_id int, text string")
    logs = {r["text"]: r["log_likelihood"] for r in pseudo_likelihood.score_texts(singles, *model).join(singles, "doc_id").collect()}
    assert sum(np.exp(x) for x in logs.values()) == pytest.approx(1, abs=1e-4)
    assert max(logs[w] for w in ("qzx", "vvk", "jjw")) < min(logs[f"w{i}"] for i in range(130, 190))


def test_tool_calls_are_linked_and_ordered(spark):
    # Made-up turns and calls.
    messages = spark.createDataFrame([(1, 0, "user", None)], "conv_id int, turn int, role string, text string")
    calls = spark.createDataFrame([
        (1, 0, "b", "t", '{"n": 1}', ["a"]), (1, 0, "a", "t", '{"n": "x"}', []), (1, 0, "c", "t", '{"n":2}', ["c"]),
        (1, 0, "d", "u", "{", [])], "conv_id int, turn int, call_id string, name string, arguments string, needs array<string>")
    results = spark.createDataFrame([("b", "done"), ("z", "lost")], "call_id string, content string")
    schemas = {"t": {"properties": {"n": {"type": "integer"}}, "required": ["n"]}}
    rows = tool_calls.format_tool_calls(messages, calls, results, schemas).collect()
    got = {(r["part"], r["call_id"]): (r["depth"], r["status"]) for r in rows}
    assert got == {("message", None): (-1, "ok"), ("call", "a"): (0, "n is not integer"), ("call", "b"): (1, "ok"),
                   ("call", "c"): (None, "no order"), ("call", "d"): (0, "unknown tool"), ("result", "b"): (1, "ok"),
                   ("result", "z"): (None, "no call")}
    assert any(r["json"] == '{"content":"done","role":"tool","tool_call_id":"b"}' for r in rows)


def test_order_of_calls_matches_brute_force(spark):
    # Made-up calls: a chain of 1,000, a random graph without cycles, a cycle, and calls that need unknown ones.
    rnd = random.Random(6)
    needs = {f"c{i:04d}": [f"c{i - 1:04d}"] if i else [] for i in range(1000)}
    needs |= {f"g{i:02d}": [f"g{k:02d}" for k in rnd.sample(range(i), min(i, rnd.randint(0, 3)))] for i in range(60)}
    needs |= {"x": ["y"], "y": ["x"], "z": ["y", "g00"], "u": ["nowhere"], "v": ["u"]}
    depth = {}
    while fresh := {c: 1 + max((depth[n] for n in own), default=-1) for c, own in needs.items() if c not in depth and all(n in depth for n in own)}:
        depth |= fresh
    got = tool_calls.order_calls(spark.createDataFrame(list(needs.items()), "call_id string, needs array<string>")).collect()
    assert len(got) == len(depth) and {r["call_id"]: r["depth"] for r in got} == depth


def test_odd_arguments_are_reported(spark):
    # Made-up arguments.
    schema = {"properties": {"a": {"type": ["string", "null"]}, "b": {"type": "date"}}, "additionalProperties": False}
    texts = {"deep": "[" * 100_000, "half": '{"a": "\\ud800"}', "name": '{"\\udfff": 1}', "list": '{"a": null}', "odd": '{"b": 1}', "none": None, "bad": '{"a": 1}'}
    calls = spark.createDataFrame([(1, 0, i, "t", text, [], 1) for i, text in texts.items()],
                                  "conv_id int, turn int, call_id string, name string, arguments string, needs array<string>, depth int")
    messages = spark.createDataFrame([], "conv_id int, turn int, role string, text string")
    results = spark.createDataFrame([], "call_id string, content string")
    got = {r["call_id"]: (r["status"], r["json"]) for r in tool_calls.format_tool_calls(messages, calls, results, {"t": schema}).collect()}
    assert {i: status for i, (status, _) in got.items()} == {
        "deep": "arguments are nested too deeply", "half": "no result", "name": "unexpected \\udfff", "list": "no result",
        "odd": "b has a type that the schema doesn't explain", "none": "arguments are not JSON", "bad": "a is not string or null"}
    assert '{"a":"\\ud800"}' in got["half"][1]
