"""Exact de-duplication by composable polynomial fingerprints.

A text's fingerprint is the value of its bytes, read as the digits of a
polynomial, modulo two primes.  A chunk's value times the base to the power of
the bytes after it is its share of the whole, so the chunks of a huge text are
hashed in parallel and their shares simply add up.  Texts with equal
fingerprints are then compared chunk by chunk; should different texts ever
share a fingerprint, they are told apart.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tutorgrid.session import cut_lineage

CHUNK_BYTES = 1 << 20
PRIMES = (2147483647, 2147483629)
_BASE = 1_000_003
_STEP = 1 << 14
#: The rows of one group of copies meet their group's row in so many tasks.
SALTS = 16


def _chunk_share(primes: tuple[int, int]):
    """A column function: a chunk's shares of its text's fingerprint, given the number of bytes after it."""
    powers = []
    for prime in primes:
        row = [1]
        while len(row) < _STEP:
            row.append(row[-1] * _BASE % prime)
        powers.append(np.array(row[::-1], np.uint64))

    def share(chunk: bytes, after: int) -> list[int]:
        digits, values = np.frombuffer(chunk, np.uint8), []
        for prime, table in zip(primes, powers, strict=True):
            value = 0
            for at in range(0, len(digits), _STEP):
                part = digits[at:at + _STEP].astype(np.uint64) + np.uint64(1)
                value = (value * pow(_BASE, len(part), prime) + int(part @ table[-len(part):])) % prime
            values.append(value * pow(_BASE, after, prime) % prime)
        return values

    @F.pandas_udf("struct<a: bigint, b: bigint>")
    def run(chunks: pd.Series, after: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([share(*x) for x in zip(chunks, after, strict=True)], columns=["a", "b"], dtype="int64")

    return run


def _explode_chunks(data: Column, chunk_bytes: int) -> Column:
    starts = F.sequence(F.lit(1), F.greatest(F.octet_length(data), F.lit(1)), F.lit(chunk_bytes))
    return F.explode(F.transform(starts, lambda at: F.struct(
        at.alias("start"), F.substring(data, at, F.lit(chunk_bytes)).alias("bytes"))))


def text_fingerprints(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES,
                      primes: tuple[int, int] = PRIMES) -> DataFrame:
    """``doc_id``, ``text_sha256``, ``n_bytes`` and the fingerprint ``a``, ``b`` of every row's text."""
    share = _chunk_share(primes)
    texts = docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("data")).select(
        "doc_id", F.sha2("data", 256).alias("text_sha256"), F.octet_length("data").alias("n_bytes"), "data")
    short = texts.where(F.col("n_bytes") <= chunk_bytes).withColumn("share", share("data", F.lit(0)))
    chunks = (texts.where(F.col("n_bytes") > chunk_bytes).withColumn("row", F.monotonically_increasing_id())
              .withColumn("chunk", _explode_chunks(F.col("data"), chunk_bytes)).drop("data"))
    spread = chunks.repartition("row", "chunk.start").withColumn(
        "share", share("chunk.bytes", F.col("n_bytes") - F.col("chunk.start") + 1 - F.octet_length("chunk.bytes")))
    long = spread.groupBy("row", "doc_id", "text_sha256", "n_bytes").agg(
        *[F.pmod(F.sum(f"share.{x}"), F.lit(p)).alias(x) for x, p in zip("ab", primes, strict=True)]).drop("row")
    return short.select("doc_id", "text_sha256", "n_bytes", "share.*").unionByName(long)


def _for_each_salt(groups: DataFrame) -> DataFrame:
    return groups.withColumn("salt", F.explode(F.array(*[F.lit(k).cast("bigint") for k in range(SALTS)])))


def exact_duplicates(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES,
                     primes: tuple[int, int] = PRIMES) -> DataFrame:
    """Groups of equal texts, one row per row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``keep_id`` (the largest ``doc_id`` of the group),
    ``group_size``, ``kept`` and ``text_sha256``.  A null text counts as empty.
    Rows that repeat both text and ``doc_id`` are one document given twice: each
    counts in ``group_size`` and all get the same verdict.  A null ``doc_id`` is
    kept only where the whole group has no other.
    """
    key = ["a", "b", "n_bytes"]
    salted = [*key, "salt"]
    prints = cut_lineage(text_fingerprints(docs, chunk_bytes, primes)).withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)))
    repeated = prints.join(_for_each_salt(prints.groupBy(key).count().where("count > 1").drop("count")), salted)
    texts = docs.select(F.col("doc_id").alias("id"), F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("data"))
    again = repeated.select("doc_id", "text_sha256", *key).distinct()
    chunks = texts.join(again, F.col("id").eqNullSafe(F.col("doc_id")) & (F.sha2("data", 256) == F.col("text_sha256")))
    different = (chunks.select(*key, _explode_chunks(F.col("data"), chunk_bytes).alias("chunk"))
                 .groupBy(*key, "chunk.start").agg(F.min("chunk.bytes").alias("least"), F.max("chunk.bytes").alias("most"))
                 .where("least <> most").select(key).distinct().withColumn("clash", F.lit(True)))
    told = cut_lineage(prints.join(_for_each_salt(different), salted, "left").withColumn(
        "apart", F.when(F.col("clash"), F.col("text_sha256")).otherwise("")).drop("clash"))
    groups = told.groupBy(*key, "apart").agg(F.max("doc_id").alias("keep"), F.count("*").alias("size")).where("size > 1")
    return told.join(_for_each_salt(groups), [*salted, "apart"], "left").select(
        "doc_id", F.coalesce("keep", "doc_id").alias("keep_id"), F.coalesce("size", F.lit(1)).alias("group_size"),
        F.col("doc_id").eqNullSafe(F.coalesce("keep", "doc_id")).alias("kept"), "text_sha256")


def exact_duplicates_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of equal texts over all documents."""
    return exact_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
