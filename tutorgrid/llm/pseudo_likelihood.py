"""Language-model scores by masked pseudo-likelihood.

A small network sees the words on both sides of a position and predicts the word
between them.  A document's score is the sum of the log-probabilities of its
words, each given its neighbours.  The network is trained in rounds: every task
trains a copy on its share of the positions, and the copies are averaged by the
number of words they saw.  Over all rounds every word of the corpus is
predicted once.

The vocabulary is every word of the corpus.  The network first tells the classes
of rare words from each other and from the most frequent words.  It then predicts
a frequent word itself and the others digit by digit of their hash: each digit
starts from the counts of the words that share it, and the words around
shift it.  The number of digits grows with the number of distinct words, so a
group with the same digits stays small.  A word has its group's probability
times its share of the group's occurrences in all documents, so the
probabilities of all words add up to 1.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tutorgrid.llm.word_hashes import hash_words, text_slices
from tutorgrid.session import cut_lineage

FREQUENT_WORDS = 112
#: Values of a digit of a word's hash; the first digit is the word's class.
RARE_CLASSES = 16
#: Groups of words have at least this many words on average, and there are at most 16^5 groups (4 MB in each task).
GROUP_WORDS = 4
MOST_DIGITS = 5
#: As neighbours, words are told apart by this many digits.
SEEN_DIGITS = 2
#: The counts of fewer than this many words, the most common ones, are sent to every task; the others are joined.
COMMON_WORDS = 1 << 16
REACH = 2
WIDTH = 16
HIDDEN = 32
ROUNDS = 3
RATE = 0.05
_BATCH = 512


class WordGroups:
    """Occurrences of the words that share the last digits of their hash, for every number of digits."""

    def __init__(self, counts: np.ndarray):
        self.size, self.logs, self.next_digit = len(counts), np.log(np.maximum(counts, 1)), []
        while len(counts) > RARE_CLASSES:
            by_digit = counts.reshape(RARE_CLASSES, -1)
            self.next_digit.insert(0, np.log(np.maximum(by_digit.T, 1e-9)).astype(np.float32, order="C"))
            counts = by_digit.sum(0)

    def of(self, words: np.ndarray) -> np.ndarray:
        return (words % np.uint64(self.size)).astype(np.int64)


class WindowNetwork:
    """Predicts a token from the ``REACH`` tokens on each side; all parameters lie in one vector.

    With ``groups``, the last ``RARE_CLASSES`` tokens stand for classes of words
    and may have a group, whose further digits are predicted too; other tokens
    have the group -1.  There are ``seen`` different tokens on the sides, or as
    many as are predicted.
    """

    def __init__(self, vocabulary: int, parameters: np.ndarray | None = None, seed: int = 7,
                 groups: WordGroups | None = None, seen: int | None = None):
        self.next_digit = groups.next_digit if groups else []
        self.words = vocabulary - RARE_CLASSES if groups else vocabulary
        # With classes, one more output stands for all words together.
        outputs = vocabulary + 1 if groups else vocabulary
        shapes = [((seen or vocabulary) + 1, WIDTH), (2 * REACH * WIDTH, HIDDEN), (HIDDEN,), (HIDDEN, outputs), (outputs,)]
        sizes = [int(np.prod(shape)) for shape in shapes]
        if parameters is None:
            draw = np.random.default_rng(seed)
            parameters = np.concatenate([draw.normal(0, 1 / np.sqrt(shape[0]) if i else 0.3, size) * (len(shape) > 1)
                                         for i, (shape, size) in enumerate(zip(shapes, sizes, strict=True))]
                                        + [np.zeros(HIDDEN * RARE_CLASSES)] * len(self.next_digit))
        shapes.append((len(self.next_digit), HIDDEN, RARE_CLASSES))
        sizes.append(HIDDEN * RARE_CLASSES * len(self.next_digit))
        self.vocabulary, self.parameters = vocabulary, parameters.astype(np.float32)
        cuts = np.cumsum([0, *sizes])
        self.parts = [self.parameters[a:b].reshape(shape) for a, b, shape in zip(cuts, cuts[1:], shapes)]
        self.squares = np.full(len(self.parameters), 1e-3, np.float32)

    def _hidden(self, around: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        embed, inner, shift = self.parts[:3]
        x = embed.take(around, 0).reshape(len(around), -1)
        h = x @ inner
        h += shift
        return x, np.tanh(h, out=h)

    def _choices(self, tokens: np.ndarray) -> Iterator[tuple[slice | np.ndarray, slice, np.ndarray]]:
        """The choices that lead to the tokens: positions that make one, its outputs and the output that is right."""
        if self.words == self.vocabulary:
            yield slice(None), slice(None), tokens
            return
        yield slice(None), slice(self.words, None), np.where(tokens < self.words, RARE_CLASSES, tokens - self.words)
        whole = np.flatnonzero(tokens < self.words)
        yield whole, slice(self.words), tokens[whole]

    def _digits(self, h: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray, tuple[np.ndarray, ...]]:
        """Weights and their sums for the values of each further digit, and where those of the true values are."""
        z, true = np.matmul(h, self.parts[5]), []
        for k, counts in enumerate(self.next_digit):
            before = RARE_CLASSES ** (k + 1)
            z[k] += counts.take(groups % before, 0)
            true.append(groups // before % RARE_CLASSES)
        return *_weigh(z), (np.arange(len(z))[:, None], np.arange(len(h)), np.array(true))

    def log_probabilities(self, around: np.ndarray, tokens: np.ndarray, groups: np.ndarray | None = None) -> np.ndarray:
        """Log-probability of each token, and its group, given the tokens around it."""
        found, (outer, bias) = np.zeros(len(tokens), np.float32), self.parts[3:5]
        for at in range(0, len(tokens), _BATCH):
            logs = found[at:at + _BATCH]
            _, h = self._hidden(around[at:at + _BATCH])
            for rows, outputs, true in self._choices(tokens[at:at + _BATCH]):
                e, total = _weigh(h[rows] @ outer[:, outputs] + bias[outputs])
                logs[rows] += np.log(e[np.arange(len(e)), true]) - np.log(total)
            if self.next_digit:
                grouped = np.flatnonzero(groups[at:at + _BATCH] >= 0)
                e, total, true = self._digits(h[grouped], groups[at + grouped])
                logs[grouped] += (np.log(e[true]) - np.log(total)).sum(0)
        return found

    def learn(self, around: np.ndarray, tokens: np.ndarray, groups: np.ndarray | None = None) -> None:
        """One pass of adaptive gradient steps."""
        embed, inner, _, outer, bias, digits = self.parts
        for at in range(0, len(tokens), _BATCH):
            near, own = around[at:at + _BATCH], tokens[at:at + _BATCH]
            x, h = self._hidden(near)
            dh, outer_step, bias_step, digit_steps = np.zeros_like(h), np.empty_like(outer), np.empty_like(bias), digits
            for rows, outputs, true in self._choices(own):
                e, total = _weigh(h[rows] @ outer[:, outputs] + bias[outputs])
                e /= (total * len(own))[:, None]
                e[np.arange(len(e)), true] -= 1 / len(own)
                dh[rows] += e @ outer[:, outputs].T
                outer_step[:, outputs], bias_step[outputs] = h[rows].T @ e, e.sum(0)
            if self.next_digit:
                grouped = np.flatnonzero(groups[at:at + _BATCH] >= 0)
                e, total, true = self._digits(h[grouped], groups[at + grouped])
                e /= (total * len(own))[:, :, None]
                e[true] -= 1 / len(own)
                dh[grouped] += np.matmul(e, digits.transpose(0, 2, 1)).sum(0)
                digit_steps = np.matmul(h[grouped].T, e)
            dh *= 1 - h * h
            dx, near = (dh @ inner.T).reshape(-1, WIDTH), near.ravel()
            embed_step = np.stack([np.bincount(near, dx[:, k], len(embed)) for k in range(WIDTH)], 1)
            step = np.concatenate([part.ravel() for part in (
                embed_step, x.T @ dh, dh.sum(0), outer_step, bias_step, digit_steps)], dtype=np.float32, casting="same_kind")
            self.squares += step * step
            self.parameters -= RATE * step / np.sqrt(self.squares)


def _weigh(z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exponentials of ``z`` and their sums over the last axis; beyond 80 they would leave the range of 32 bits."""
    np.clip(z, -80, 80, out=z)
    np.exp(z, out=z)
    return z, z @ np.ones(z.shape[-1], z.dtype)


def token_ids(words: np.ndarray, frequent: np.ndarray, classes: int = RARE_CLASSES) -> np.ndarray:
    """Vocabulary ids of word hashes: the place in the sorted ``frequent`` hashes, or a class by the hash."""
    rare = len(frequent) + (words % np.uint64(classes)).astype(np.int64)
    if not len(frequent):
        return rare
    place = np.minimum(np.searchsorted(frequent, words), len(frequent) - 1)
    return np.where(frequent[place] == words, place, rare)


def windows(tokens: np.ndarray, counts: np.ndarray, blank: int) -> np.ndarray:
    """Tokens around each position; beyond a text's ends stands ``blank``."""
    owner = np.repeat(np.arange(len(counts)), counts)
    steps = [k for k in range(-REACH, REACH + 1) if k]
    around = np.full((len(tokens), len(steps)), blank, np.int64)
    for column, k in enumerate(steps):
        a, b = slice(max(0, -k), len(tokens) - max(0, k)), slice(max(0, k), len(tokens) + min(0, k))
        if a.start < a.stop:
            around[a, column] = np.where(owner[a] == owner[b], tokens[b], blank)
    return around


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for batch in batches:
        for first, last, data, offsets in text_slices(batch.column("text"), 1 << 20):
            yield batch.slice(first, last - first), *hash_words(data, offsets)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [words for _, words, _ in _texts(iter([batch]))]
        words, counts = np.unique(np.concatenate([*found, np.zeros(0, np.uint64)]), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts, pa.int64())], ["word", "n"])


def _network(frequent: np.ndarray, groups: WordGroups, parameters: np.ndarray | None = None) -> WindowNetwork:
    return WindowNetwork(len(frequent) + RARE_CLASSES, parameters, groups=groups, seen=len(frequent) + RARE_CLASSES ** SEEN_DIGITS)


def _positions(words: np.ndarray, counts: np.ndarray, frequent: np.ndarray,
               groups: WordGroups) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What stands around each word, the word's token and its group."""
    tokens, seen = token_ids(words, frequent), RARE_CLASSES ** SEEN_DIGITS
    beside = np.where(tokens < len(frequent), tokens, len(frequent) + (words % np.uint64(seen)).astype(np.int64))
    around = windows(beside, counts, len(frequent) + seen)
    return around, tokens, np.where(tokens >= len(frequent), groups.of(words), -1)


def _train_share(frequent: np.ndarray, groups: WordGroups, parameters: np.ndarray, round_: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, seen = _network(frequent, groups, parameters), 0
        for _, words, counts in _texts(batches):
            own = np.arange(round_, len(words), ROUNDS)
            network.learn(*[part[own] for part in _positions(words, counts, frequent, groups)])
            seen += len(own)
        if seen:
            total = network.parameters.astype(np.float64) * seen
            yield pa.RecordBatch.from_arrays([pa.array([seen], pa.int64()), pa.array([total.tobytes()], pa.binary())], ["seen", "total"])
    return run


def _add_up(table: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(x.as_py(), np.float64) for x in table.column("total"))
    return pa.table({"seen": [sum(table.column("seen").to_pylist())], "total": pa.array([total.tobytes()], pa.binary())})


def _group_words(counted: DataFrame, frequent: np.ndarray) -> WordGroups:
    """Counts of the other words by as many digits as their number allows."""
    digits, words = 1, counted.count()
    while digits < MOST_DIGITS and GROUP_WORDS * RARE_CLASSES ** (digits + 1) <= words:
        digits += 1
    counts = np.zeros(RARE_CLASSES ** digits)
    # The number of groups is a power of two, so signed and unsigned hashes fall into the same group.
    sums = counted.where(~F.col("word").isin(frequent.view(np.int64).tolist())).groupBy(
        F.pmod("word", F.lit(len(counts))).alias("place")).agg(F.sum("n").alias("n")).toArrow()
    counts[sums.column("place").to_numpy()] = sums.column("n").to_numpy()
    return WordGroups(counts)


def train_network(docs: DataFrame) -> tuple[np.ndarray, WordGroups, np.ndarray, DataFrame]:
    """The hashes of the frequent words, the groups of the others, the network's parameters and the count of every word.

    All are learned from all of ``text``.
    """
    texts = docs.select("text")
    counted = cut_lineage(texts.mapInArrow(_count_words, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n")))
    top = counted.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).collect()
    frequent = np.sort(np.array([row["word"] for row in top], np.int64).view(np.uint64))
    groups = _group_words(counted, frequent)
    parameters = _network(frequent, groups).parameters
    for round_ in range(ROUNDS):
        copies = texts.mapInArrow(_train_share(frequent, groups, parameters, round_), "seen bigint, total binary")
        # Copies meet in groups first, so neither one task nor the driver gets those of all tasks.
        sums = copies.groupBy(F.pmod(F.xxhash64("seen", "total"), F.lit(64)).alias("g")).applyInArrow(
            _add_up, "seen bigint, total binary").collect()
        if seen := sum(row["seen"] for row in sums):
            parameters = (sum(np.frombuffer(row["total"], np.float64) for row in sums) / seen).astype(np.float32)
    return frequent, groups, parameters, counted


def score_texts(docs: DataFrame, frequent: np.ndarray, groups: WordGroups, parameters: np.ndarray,
                counted: DataFrame) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``log_likelihood`` and its mean for each token, one row per row of ``docs``.

    ``counted`` has the count ``n`` of every ``word`` hash.  A word that it lacks
    is scored like one that occurred once.  A text without words has a
    log-likelihood of 0 and no mean.
    """
    last = counted.orderBy(F.desc("n")).select("n").limit(COMMON_WORDS).agg(F.min("n"), F.count("*")).first()
    bar = last[0] if last[1] == COMMON_WORDS else 0
    common = counted.where(F.col("n") > bar).toArrow()
    order = np.argsort(common.column("word").to_numpy().view(np.uint64))
    common_words = common.column("word").to_numpy().view(np.uint64)[order]
    common_logs = np.log(common.column("n").to_numpy()[order])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = _network(frequent, groups, parameters)
        for rows, words, counts in _texts(batches):
            around, tokens, own_groups = _positions(words, counts, frequent, groups)
            logs = network.log_probabilities(around, tokens, own_groups) - np.where(own_groups >= 0, groups.logs[own_groups], 0)
            classed = tokens >= len(frequent)
            place = np.searchsorted(common_words, words)
            known = np.append(common_words, np.uint64(0))[place] == words
            known &= place < len(common_words)
            logs += np.where(classed & known, np.append(common_logs, 0.0)[place], 0.0)
            rare = classed & ~known
            ends = np.append(0, np.cumsum(counts))
            sums, cuts = (np.append(0, np.cumsum(x))[ends] for x in (logs, rare))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(counts, pa.int64()), pa.array(np.diff(sums)),
                 pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(words[rare].view(np.int64)))],
                ["doc_id", "n_tokens", "log_likelihood", "rare"])

    scored = cut_lineage(docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {dict(docs.dtypes)['doc_id']}, n_tokens bigint, log_likelihood double, rare array<bigint>")
        .withColumn("_row", F.monotonically_increasing_id()))
    # The logarithm of a single occurrence is 0, so those words add nothing.
    rarer = counted.where((F.col("n") > 1) & (F.col("n") <= bar))
    more = scored.select("_row", F.explode("rare").alias("word")).join(rarer, "word").groupBy("_row").agg(
        F.sum(F.log("n")).alias("more"))
    return scored.join(more, "_row", "left").withColumn(
        "log_likelihood", F.col("log_likelihood") + F.coalesce("more", F.lit(0.0))).select(
        "doc_id", "n_tokens", "log_likelihood",
        F.when(F.col("n_tokens") > 0, F.col("log_likelihood") / F.col("n_tokens")).alias("mean_log_likelihood"))


def document_likelihood_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on all documents and score each of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return score_texts(docs, *train_network(docs))
