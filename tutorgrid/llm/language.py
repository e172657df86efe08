"""Language identification with a string kernel.

The kernel of two texts is the number of distinct byte n-grams of several lengths
that both have, divided by the geometric mean of the numbers each has.  A few texts
of every language serve as landmarks (Nyström's method): a text is described by its
kernels with them, which no longer depends on the number of texts learned from.
Kernel ridge regression then tells each language from all others.  Texts are scored
in batches: their kernels with the landmarks times the coefficients of the languages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tutorgrid.llm.word_hashes import text_slices
from tutorgrid.session import cut_lineage

UNKNOWN = "und"
SIZES = (1, 2, 3, 4)
#: Learned from so many texts of each language at most, of which some are landmarks.
TEXTS_PER_LANGUAGE = 500
LANDMARKS_PER_LANGUAGE = 24
RIDGE = 0.01
#: N-grams are told apart by a hash of so many bits.
GRAM_BITS = 20
_ODD = np.uint64(0x9E3779B97F4A7C15)
_GATHER = 1 << 15


def is_held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of what is learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def distinct_grams(text: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Distinct n-grams of a text's bytes, as numbers below ``2 ** GRAM_BITS``.

    ``last`` is scratch space with a place for each of them; its content doesn't matter.
    """
    gram, found = np.zeros(len(text), np.uint64), []
    for size in range(1, max(SIZES) + 1):
        gram = (gram[:len(text) - size + 1] << np.uint64(8)) | text[size - 1:]
        if size in SIZES:
            found.append(((gram + np.uint64(size << 40)) * _ODD) >> np.uint64(64 - GRAM_BITS))
        if len(gram) <= 1:
            break
    grams = np.concatenate(found).astype(np.int64)
    places = np.arange(len(grams), dtype=last.dtype)
    last[grams] = places
    return grams[last[grams] == places]


class KernelClassifier:
    """Landmarks, given by the distinct n-grams of each, and a column of coefficients for each language."""

    def __init__(self, landmarks: list[np.ndarray]):
        self.sizes = np.array([len(x) for x in landmarks])
        grams = np.unique(np.concatenate(landmarks))
        # Row 0 is for n-grams that no landmark has.
        self.row = np.zeros(1 << GRAM_BITS, np.int32)
        self.row[grams] = np.arange(1, len(grams) + 1)
        self.has = np.zeros((len(grams) + 1, len(landmarks)), np.float32)
        for i, own in enumerate(landmarks):
            self.has[self.row[own], i] = 1
        self.languages: list[str] = []
        self.coefficients = np.zeros((len(landmarks), 0))

    def kernels(self, texts: list[np.ndarray]) -> np.ndarray:
        """Kernels of texts, given by their distinct n-grams, with the landmarks."""
        shared = np.zeros((len(texts), len(self.sizes)), np.float32)
        for i, grams in enumerate(texts):
            rows = self.row[grams]
            rows = rows[rows > 0]
            for at in range(0, len(rows), _GATHER):
                part = self.has[rows[at:at + _GATHER]]
                shared[i] += np.ones(len(part), np.float32) @ part
        return shared / np.sqrt(np.outer([max(len(x), 1) for x in texts], self.sizes))

    def learn(self, kernels: np.ndarray, own: np.ndarray, languages: np.ndarray) -> None:
        """Ridge regression of each language against the rest; ``own`` are the kernels among the landmarks."""
        values, vectors = np.linalg.eigh(own.astype(np.float64))
        good = values > 1e-6 * values.max()
        project = vectors[:, good] / np.sqrt(values[good])
        points = kernels @ project
        self.languages = sorted(set(languages))
        # Languages with fewer texts weigh as much as others.
        sizes = {language: np.count_nonzero(languages == language) for language in self.languages}
        weights = np.array([1 / sizes[language] for language in languages])[:, None]
        wanted = np.array([[language == x for x in self.languages] for language in languages], float)
        solved = np.linalg.solve((points * weights).T @ points + RIDGE * np.eye(points.shape[1]), (points * weights).T @ wanted)
        self.coefficients = project @ solved

    def scores(self, texts: list[np.ndarray]) -> np.ndarray:
        """One row for each text, one column for each language."""
        return self.kernels(texts) @ self.coefficients


def _gram_sets(column: pa.Array, last: np.ndarray) -> Iterator[tuple[int, int, list[np.ndarray]]]:
    for first, end, data, offsets in text_slices(column, 1 << 20):
        yield first, end, [distinct_grams(data[a:b], last) if b > a else np.zeros(0, np.int64)
                           for a, b in zip(offsets[:-1], offsets[1:])]


def _new_scratch() -> np.ndarray:
    return np.zeros(1 << GRAM_BITS, np.int64)


def _lettered(docs: DataFrame) -> DataFrame:
    """Texts with A-Z and other capitals lower-cased, null where a text has no letter."""
    return docs.withColumn("text", F.when(F.col("text").rlike(r"\p{L}"), F.lower("text")))


def pick_examples(labelled: DataFrame, each: int = TEXTS_PER_LANGUAGE) -> DataFrame:
    """``text`` and ``lang`` of at most ``each`` distinct texts of every language, chosen by a hash of the text."""
    mark = F.xxhash64("text")
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
    # Only texts whose hash is low enough are compared; three times as many as needed, as some are copies.
    counts = labelled.groupBy("lang").count().withColumn("share", F.lit(3.0 * each) / F.col("count")).drop("count")
    # One row for each language: fewer than the landmarks, which every task holds anyway.
    low = labelled.join(F.broadcast(counts), "lang").where((mark / 2.0 ** 64 + 0.5) < F.col("share")).drop("share").distinct()
    order = Window.partitionBy("lang").orderBy(mark, "text")
    return low.withColumn("place", F.row_number().over(order)).where(F.col("place") <= each)


def train_classifier(labelled: DataFrame) -> KernelClassifier | None:
    """Learn from rows with ``text`` and ``lang``; without any there is nothing to learn."""
    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = _new_scratch()
        for batch in batches:
            for first, end, sets in _gram_sets(batch.column("text"), last):
                yield pa.RecordBatch.from_arrays([
                    batch.column("lang").slice(first, end - first), batch.column("place").slice(first, end - first),
                    pa.array([x.astype(np.int32).tobytes() for x in sets], pa.binary())], ["lang", "place", "grams"])

    examples = cut_lineage(pick_examples(_lettered(labelled.select("text", "lang"))).mapInArrow(grams, "lang string, place int, grams binary"))
    chosen = examples.where(F.col("place") <= LANDMARKS_PER_LANGUAGE).orderBy("lang", "place").collect()
    if not chosen:
        return None
    landmarks = [np.frombuffer(row["grams"], np.int32).astype(np.int64) for row in chosen]
    classifier = KernelClassifier(landmarks)

    def kernels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = classifier.kernels([np.frombuffer(x.as_py(), np.int32) for x in batch.column("grams")])
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array([x.tobytes() for x in found], pa.binary())],
                                             ["lang", "kernels"])

    rows = examples.mapInArrow(kernels, "lang string, kernels binary").collect()
    described = np.array([np.frombuffer(row["kernels"], np.float64) for row in rows])
    classifier.learn(described, classifier.kernels(landmarks), np.array([row["lang"] for row in rows]))
    return classifier


def identify_languages(docs: DataFrame, classifier: KernelClassifier | None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1), one row per row of ``docs`` (``doc_id``, ``text``).

    A text that is null or has no letter, and every text if nothing was learned, is
    ``und`` with a score of 0.  Of languages with equal scores the first by name is taken.
    """
    names = np.array([*(classifier.languages if classifier else []), UNKNOWN], object)

    @F.pandas_udf("struct<lang_pred: string, score: double>")
    def predict(texts: pd.Series) -> pd.DataFrame:
        best, score = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
        if classifier:
            known = texts.notna().to_numpy()
            for first, end, sets in _gram_sets(pa.array(texts, pa.string()), _new_scratch()):
                scores = classifier.scores(sets)
                best[first:end] = np.where(known[first:end], scores.argmax(1), len(names) - 1)
                score[first:end] = np.where(known[first:end], scores.max(1).clip(0, 1), 0)
        return pd.DataFrame({"lang_pred": names[best], "score": score})

    return _lettered(docs.select("doc_id", "text")).select("doc_id", predict("text").alias("found")).select("doc_id", "found.*")


def document_languages_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from those that aren't held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    classifier = train_classifier(docs.where(~is_held_out(F.col("doc_id"))))
    return identify_languages(docs, classifier).select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
