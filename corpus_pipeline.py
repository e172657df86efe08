"""A training corpus from raw documents: filter, de-duplicate, mix and tokenise.

Each stage gets the documents that the one before kept, written as Parquet and
read again, so a stage that fails can be repeated from its input.  What a stage
writes on its way is deleted when its result is written.

Documents have ``doc_id``, ``text`` and ``source``, and may have any other columns.
A null text counts as empty and stays, once.  Rows that share a ``doc_id`` are
documents of their own: stages that compare documents number the rows first.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tutorgrid.llm import bpe, exact_dedup, jaccard_join, mixing, toxicity
from tutorgrid.session import cut_lineage, cut_to_result


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out texts that are predicted toxic by a model of the labelled documents."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    source = spark.read.parquet(f"{sf_dir}/documents.parquet")
    lexicon, weights = toxicity.train(source, labels, ~toxicity.is_held_out(F.col("doc_id")))
    return docs.where(toxicity.score_column(spark, lexicon, weights)("text") < toxicity.THRESHOLD)


def _numbered(docs: DataFrame) -> DataFrame:
    """Every document as one ``row``, with an ``id`` of its own that is ordered like ``doc_id``.

    The ids hold for one reading; write the rows before they are read again.
    """
    own = F.struct("doc_id", F.monotonically_increasing_id().alias("place"))
    return docs.select(own.alias("id"), F.struct("*").alias("row"))


def _comparable(rows: DataFrame, *more: str) -> DataFrame:
    return rows.select(F.col("id").alias("doc_id"), "row.text", "row.source", *more)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of equal texts, the one with the largest ``doc_id``."""
    rows = cut_lineage(_numbered(docs))
    kept = exact_dedup.exact_duplicates(_comparable(rows)).where("kept").select(F.col("doc_id").alias("id"))
    return rows.join(kept, "id", "left_semi").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest ``doc_id``."""
    rows = cut_lineage(_numbered(docs))
    kept = jaccard_join.jaccard_groups(_comparable(rows)).where("doc_id = component_id").select(F.col("doc_id").alias("id"))
    return rows.join(kept, "id", "left_semi").select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights."""
    mixed = mixing.weighted_mix(_comparable(_numbered(docs), "row"), keep=["row"]).where("copies > 0")
    copies = F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))
    return mixed.select("row", copies.alias("copy")).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document of the mix."""
    return bpe.encode_texts(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("mixing sources", mix_sources),
    ("BPE encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = cut_to_result(partial(stage, spark, docs, sf_dir))
    return docs
