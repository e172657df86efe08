"""Toxicity scores from a weighted finite-state grammar over clauses.

Words are first read as symbols: an insult (from a lexicon of word stems whose
weights are learned from labelled texts), a threat, a target, a negation, a word
of reported speech, or anything else.  Small transducers are then composed:
negation and reported speech weaken the insults and threats in their reach, a
target close by strengthens them.  A clause scores the weight of its matched
pattern, so a word counts by how it is used.  A logistic model turns the clause
scores of a text into a probability.
"""

from __future__ import annotations

import functools
import math
import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_TRAINING_TEXTS = 20_000
STEM_LENGTHS = (4, 5, 6)
THRESHOLD = 0.7

#: Words of the fixed symbols, in English, German, French and Spanish.
THREATS = "kill hurt beat stab shoot burn destroy töten schlagen verletzen tuer frapper brûler matar golpear quemar"
TARGETS = "you your yours they them he she him her du dich dein ihr euch tu toi ton vous tú tus usted ustedes"
NEGATIONS = "not never no nor isn't aren't don't kein keine niemals jamais aucun nunca jamás ningún"
REPORTS = "said says wrote writes quoted called claimed alleged sagte schrieb nannte dit écrit cité dijo escribió citó"

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT = range(6)
_SYMBOLS = {word: symbol for symbol, words in ((THREAT, THREATS), (TARGET, TARGETS), (NEGATION, NEGATIONS),
                                               (REPORT, REPORTS)) for word in words.split()}
_TOKENS = re.compile(r"[^\W_]+(?:'[^\W_]+)?|[.!?;:\n]")
_CLAUSE_ENDS = frozenset(".!?;:\n")
_THREAT_WEIGHT = 1.0
_KNOWN_WORDS = 500_000

#: A transducer maps (state, symbol) to the next state and the factor for what is matched there.
Transducer = Callable[[int, int], tuple[int, float]]


def within_reach(opens: int, reach: int | None, factor: float) -> Transducer:
    """After symbol ``opens``, insults and threats among the next ``reach`` words (None: all) get ``factor``."""
    def step(state: int, symbol: int) -> tuple[int, float]:
        if symbol == opens:
            return reach or 1, 1.0
        scale = factor if state and symbol in (INSULT, THREAT) else 1.0
        return (state if reach is None else max(0, state - 1)), scale
    return step


def compose(*parts: Transducer) -> Callable[[tuple[int, ...], int], tuple[tuple[int, ...], float]]:
    """Run transducers side by side: states pair up, factors multiply.  Visited transitions are kept."""
    @functools.cache
    def step(states: tuple[int, ...], symbol: int) -> tuple[tuple[int, ...], float]:
        moves = [part(state, symbol) for part, state in zip(parts, states, strict=True)]
        return tuple(state for state, _ in moves), math.prod(factor for _, factor in moves)
    return step


GRAMMAR = compose(within_reach(NEGATION, 2, 0.4), within_reach(REPORT, None, 0.5), within_reach(TARGET, 4, 1.5))
_START = (0, 0, 0)


def clause_weight(symbols: list[tuple[int, float]]) -> float:
    """Weight of one clause, given the symbol and lexicon weight of each word."""
    states, total = _START, 0.0
    for symbol, weight in symbols:
        states, factor = GRAMMAR(states, symbol)
        total += factor * weight
    return total


def stems(word: str) -> list[str]:
    """The word itself, marked as whole, and its beginnings."""
    return [f"{word}$", *[word[:n] for n in STEM_LENGTHS if len(word) > n]]


class ClauseScorer:
    """Clause scores of texts under one lexicon of stems."""

    def __init__(self, lexicon: dict[str, float]):
        self.lexicon, self._known = lexicon, {}

    def _read(self, word: str) -> tuple[int, float]:
        if word in _CLAUSE_ENDS:
            return -1, 0.0
        if symbol := _SYMBOLS.get(word):
            return symbol, _THREAT_WEIGHT * (symbol == THREAT)
        weight = max(self.lexicon.get(stem, 0.0) for stem in stems(word))
        return (INSULT, weight) if weight > 0 else (OTHER, 0.0)

    def features(self, text: str | None) -> tuple[float, float, float]:
        """Weight of the heaviest clause, of all clauses, and of all clauses for each word."""
        words = _TOKENS.findall((text or "").lower())
        if len(self._known) > _KNOWN_WORDS:
            self._known.clear()
        read = list(map(self._known.get, words))
        if None in read:
            for i, item in enumerate(read):
                if item is None:
                    read[i] = self._known[words[i]] = self._read(words[i])
        clauses, start = [], 0
        for i in [i for i, item in enumerate(read) if item[1] > 0]:
            if i < start:
                continue  # in a clause that is scored already
            first, last = i, i
            while first > 0 and read[first - 1][0] >= 0:
                first -= 1
            while last < len(read) and read[last][0] >= 0:
                last += 1
            clauses.append(clause_weight(read[first:last]))
            start = last
        total = sum(clauses)
        return max(clauses, default=0.0), total, total / math.sqrt(len(words) + 10)


def _count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = Counter(), Counter()
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
            words = set(_TOKENS.findall((text or "").lower())) - _CLAUSE_ENDS - _SYMBOLS.keys()
            counts[toxic].update({stem for word in words for stem in stems(word)})
        names = list(counts[1])  # a stem that no toxic text has can't get a weight
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array([counts[1][n] for n in names], pa.int64())],
                                         ["stem", "toxic"])


def _count_clean(wanted: set[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter()
            for text in batch.column("text").to_pylist():
                counts.update(wanted & {s for w in set(_TOKENS.findall((text or "").lower())) for s in stems(w)})
            yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())],
                                             ["stem", "clean"])
    return run


def learn_lexicon(texts: DataFrame) -> dict[str, float]:
    """Weights of stems that toxic texts have far more often than others.

    ``texts`` has ``text`` and ``toxic`` (0 or 1).  The weight is the log-odds
    ratio of a text having the stem, less one standard error.  Only stems in
    at least three toxic texts and in 0.4% of them count, so the number of stems
    is bounded by that of the training texts.
    """
    totals = {row["toxic"]: row["count"] for row in texts.groupBy("toxic").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    counted = (texts.where("toxic = 1").mapInArrow(_count_stems, "stem string, toxic bigint").groupBy("stem")
               .agg(F.sum("toxic").alias("toxic")).where(F.col("toxic") >= max(3, 0.004 * toxic)))
    found = {row["stem"]: row["toxic"] for row in counted.collect()}
    others = texts.where("toxic = 0").mapInArrow(_count_clean(set(found)), "stem string, clean bigint")
    elsewhere = {row["stem"]: row["n"] for row in others.groupBy("stem").agg(F.sum("clean").alias("n")).collect()}
    lexicon = {}
    for stem, a in found.items():
        b = elsewhere.get(stem, 0)
        odds = math.log((a + 0.5) / (toxic - a + 0.5)) - math.log((b + 0.5) / (clean - b + 0.5))
        weight = odds - math.sqrt(1 / (a + 0.5) + 1 / (b + 0.5))
        if weight > 1.0:
            lexicon[stem] = round(weight, 3)
    return lexicon


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """Weights and intercept of a logistic model, by Newton steps."""
    x = np.c_[np.log1p(features), np.ones(len(features))]
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        pull = ridge * w * [1, 1, 1, 0]
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(4) * (ridge + 1e-6), x.T @ (p - labels) + pull)
    return w


def _features(lexicon: dict[str, float]):
    scorer = []

    @F.pandas_udf("array<double>")
    def run(texts: pd.Series) -> pd.Series:
        if not scorer:
            scorer.append(ClauseScorer(lexicon))
        return pd.Series([scorer[0].features(text) for text in texts])

    return run


def train(docs: DataFrame, labels: DataFrame, learns: Column,
          max_texts: int = MAX_TRAINING_TEXTS) -> tuple[dict[str, float], np.ndarray]:
    """Learn the lexicon and the logistic model from labelled texts.

    Only labels whose row fulfils ``learns`` (on ``doc_id``) are used, at most
    ``max_texts`` of them, chosen by a hash of ``doc_id``; rows without ``toxic``
    are left out.  The model is fitted on texts that its own lexicon hasn't
    seen.  Without both classes no text scores above the prior.
    """
    chosen = (labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").where(learns)
              .select("doc_id", F.col("toxic").cast("int").alias("toxic"), F.xxhash64("doc_id").alias("h"))
              .distinct().orderBy("h", "doc_id", "toxic").limit(max_texts))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").persist()
    try:
        lexicon = learn_lexicon(texts)
        half = learn_lexicon(texts.where("h % 2 = 0"))
        rest = texts.where("h % 2 <> 0").select("toxic", _features(half)("text").alias("f")).toPandas()
    finally:
        texts.unpersist()
    if rest["toxic"].nunique() < 2:
        return lexicon, np.array([0.0, 1.0, 0.0, -2.0])
    return lexicon, fit_logistic(np.array(rest["f"].tolist()), rest["toxic"].to_numpy())


def score_column(spark: SparkSession, lexicon: dict[str, float], weights: np.ndarray) -> Callable[[str], Column]:
    """A column function: the probability that a text is toxic."""
    shared = spark.sparkContext.broadcast((lexicon, weights))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known, w = shared.value
        scorer = ClauseScorer(known)
        for texts in batches:
            x = np.log1p(np.array([scorer.features(text) for text in texts]).reshape(-1, 3))
            yield pd.Series(1 / (1 + np.exp(-np.clip(x @ w[:3] + w[3], -30, 30))))

    return score


def toxicity_scores(docs: DataFrame, lexicon: dict[str, float], weights: np.ndarray,
                    threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on), one row per row of ``docs``.

    A null, empty or wordless text gets the score of a text without matches.
    """
    score = score_column(docs.sparkSession, lexicon, weights)
    return docs.select("doc_id", score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))


def is_held_out(doc_id: Column) -> Column:
    """Rows kept for testing: a third of all, by the CRC-32 of ``doc_id`` as text."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_toxicity_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from the labelled rows that aren't held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    lexicon, weights = train(docs, labels, ~is_held_out(F.col("doc_id")))
    return toxicity_scores(docs, lexicon, weights).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
