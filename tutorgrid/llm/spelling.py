"""Grouping of spelling variants by asymmetric chunks.

Two words that are one insertion, deletion or replacement apart share half of the
shorter one.  So the shorter word gives two disjoint chunks, its halves, and the
other word all grams of the same sizes that stand where a chunk can stand after one
edit, shifted by one place at most.  Where the edit leaves one half alone, it also
leaves half of the rest alone; a chunk is joined together with that piece, because
many words share a half, but few share three quarters.  Pairs that meet are
verified.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tutorgrid.session import cut_lineage

LEAST_LENGTH = 5
LEAST_COUNT = 3
#: A word is a variant of another that is at least so many times as frequent.
FORM_RATIO = 2
#: One of so many words of a document is misspelt.
MISSPELT_ONE_IN = 97
_RUNS = r"[A-Za-zÀ-ÿ]+"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def document_words(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` of every run of Latin letters; only A-Z are lower-cased.  A null text has none."""
    return docs.select("doc_id", F.explode(F.regexp_extract_all(
        F.translate("text", _CAPITALS, _CAPITALS.lower()), F.lit(_RUNS), F.lit(0))).alias("word"))


def misspell(words: DataFrame, one_in: int = MISSPELT_ONE_IN) -> DataFrame:
    """Delete one code point of some words, always the same one of the same word of a document."""
    mark = F.crc32(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), "word").cast("binary"))
    at = (F.col("mark") % F.length("word")).cast("int")
    shorter = F.concat(F.substring("word", F.lit(1), at), F.substring("word", at + 2, F.length("word")))
    return words.withColumn("mark", mark).select(
        "doc_id", F.when(F.col("mark") % one_in == 0, shorter).otherwise(F.col("word")).alias("word"))


def _without(word: Column, start: Column, end: Column) -> Column:
    """A key of what is left of ``word`` without the code points from ``start`` up to ``end``."""
    return F.xxhash64(F.substring(word, F.lit(1), start), F.substring(word, end + 1, F.length(word)))


def _chunk_keys(word: Column, size: Column, longer: int) -> Column:
    """The keys under which ``word`` meets words of ``size`` code points; it has ``longer`` more itself.

    For each half of the other word that may be left alone, and each half of the
    rest: the piece where the edit lies, and the text around it.
    """
    half = F.floor(size / 2).cast("int")
    cuts = [F.lit(0), F.floor(half / 2).cast("int"), half, (half + F.floor((size - half) / 2)).cast("int"), size]
    return F.array(*[F.struct(F.lit(i).alias("piece"), _without(word, start, end + longer).alias("around"))
                     for i, (start, end) in enumerate(zip(cuts, cuts[1:]))])


def near_words(words: DataFrame) -> DataFrame:
    """All pairs ``a``, ``b`` of distinct ``word`` values that are exactly one edit apart, each pair once in each order."""
    word, size = F.col("word"), F.length("word")
    chunks = words.select(word.alias("a"), size.alias("size"), F.inline(_chunk_keys(word, size, 0)))
    grams = words.select(word.alias("b"), size.alias("size"), F.inline(_chunk_keys(word, size, 0))).unionAll(
        words.select(word.alias("b"), (size - 1).alias("size"), F.inline(_chunk_keys(word, size - 1, 1))))
    met = chunks.join(grams, ["size", "piece", "around"]).where(
        ((F.length("b") > F.length("a")) | (F.col("a") < F.col("b"))) & (F.levenshtein("a", "b", 1) == 1))
    pairs = cut_lineage(met.select("a", "b").distinct())
    return pairs.unionAll(pairs.select("b", "a"))


def group_variants(counted: DataFrame, ratio: int = FORM_RATIO) -> DataFrame:
    """Forms and roots of words (``word``, ``n``), each word given once.

    A word's ``form`` is its most frequent near word (of equals the first in
    code-point order) if that is at least ``ratio`` times as frequent, else null.
    ``root`` is where following the forms ends.  ``n_near`` counts all near words.
    """
    known = counted.select(F.col("word").alias("b"), F.col("n").alias("n_b"))
    best = near_words(counted).join(known, "b").groupBy(F.col("a").alias("word")).agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("n_b")).alias("less"), F.col("b").alias("word"))).alias("best"))
    forms = counted.join(best, "word", "left")
    is_form = -F.col("best.less") >= ratio * F.col("n")
    linked = cut_lineage(forms.select(
        "word", F.when(is_form, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(is_form, -F.col("best.less")).alias("form_n")))
    # A form is more frequent than its word, so chains end; each round doubles the steps taken.
    roots = linked.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = cut_lineage(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        if roots.where("next IS NOT NULL").isEmpty():
            break
        roots = roots.drop("next")
    return linked.join(roots.select("word", "root"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Variants among the words of all texts (``doc_id``, ``text``), after some have been misspelt.

    Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for words of at
    least ``LEAST_LENGTH`` code points that occur at least ``LEAST_COUNT`` times.  A null
    ``doc_id`` counts as an empty one; rows that are repeated count each time.
    """
    counted = misspell(document_words(docs)).where(F.length("word") >= LEAST_LENGTH).groupBy("word").agg(F.count("*").alias("n"))
    return group_variants(cut_lineage(counted.where(F.col("n") >= LEAST_COUNT)))


def spelling_variants_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Spelling variants in all documents."""
    return spelling_variants(spark.read.parquet(f"{sf_dir}/documents.parquet"))
