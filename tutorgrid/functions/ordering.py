"""Ordering helpers: the curated content order and distributed ordinals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Curated order puts an unset (zero) sort order after every explicit one.
UNSET_SORT_ORDER = 999999


def curated_sort_key(sort_order: Column) -> Column:
    """Zero becomes 999999; NULL stays NULL and is sorted last by the caller."""
    return F.when(sort_order == 0, F.lit(UNSET_SORT_ORDER)).otherwise(sort_order)


def per_key_position(keys: list[str], order: list[Column]) -> Column:
    """1.. within each key, in the given order (a sort-based window per key)."""
    return F.row_number().over(Window.partitionBy(*keys).orderBy(*order))


def with_ordinal(df: DataFrame, order: list[Column], name: str = "pos", partitions: int | None = None,
                 dtype: str = "int") -> DataFrame:
    """Add a global 1..n position in ``order``.

    The rows are never gathered in one task.  They are range-partitioned and sorted on the order keys; each row gets
    ``monotonically_increasing_id`` (partition index in the high bits, row index
    in the low bits) and the numbered rows are checkpointed; the per-partition
    row counts (one small row per partition) are turned into start offsets,
    and each row adds its partition's offset.  ``order`` must be a total order (end with a unique
    key) so the result is deterministic.
    """
    from tutorgrid.session import cut_lineage
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The numbered rows are written once: the counts and the rows must see the same
    # ids, which a recomputation under adaptive execution could assign differently.
    ordered = cut_lineage(df.repartitionByRange(n, *order).sortWithinPartitions(*order)
                          .withColumn("_mid", F.monotonically_increasing_id()))
    ordered = ordered.withColumn("_part", F.shiftright(F.col("_mid"), 33))
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"))
    # One row per partition: the broadcast side is bounded by the partition count.
    return (ordered.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.coalesce(F.col("_off"), F.lit(0))
                               + (F.col("_mid") - F.shiftleft(F.col("_part"), 33)) + 1).cast(dtype))
            .drop("_mid", "_part", "_off"))


def position_among(keys: list[str], member: Column, order: list[Column]) -> Column:
    """1.. among the rows of each key for which ``member`` holds, in ``order``; NULL for the others.

    Members sort before non-members inside the window, so non-members never
    take a number from a member.
    """
    flag = F.coalesce(member, F.lit(False))
    ranked = F.row_number().over(Window.partitionBy(*keys).orderBy((~flag).asc(), *order))
    return F.when(flag, ranked)


def mark_first(df: DataFrame, keys: list[str], member: Column, name: str,
               order: tuple[str, str] = ("ts", "request_id")) -> DataFrame:
    """Add boolean ``name``: the row is the first member of its key in ``order``.

    The first row per key is found with a ``min`` over ``struct(order)``, which
    combines partially before the shuffle, and is joined back on the unique
    ``request_id``; a key holding a large share of the rows never lands in one
    task.
    """
    firsts = (df.filter(F.coalesce(member, F.lit(False))).groupBy(*keys)
              .agg(F.min(F.struct(*order)).alias("_first"))
              .select(F.col(f"_first.{order[1]}").alias(order[1]), F.lit(True).alias(name)))
    return (df.join(firsts, order[1], "left")
            .withColumn(name, F.coalesce(F.col(name), F.lit(False))))


def with_position_per_key(df: DataFrame, keys: list[str], order: list[Column], name: str = "pos",
                          partitions: int | None = None) -> DataFrame:
    """Add a 1.. position within each key in ``order`` (``order`` must end with a unique column).

    A key may hold a large share of all rows, so the rows are range-partitioned
    on ``keys + order`` (a hot key then spans several partitions), numbered
    inside each partition, and each (partition, key) adds the row count of the
    same key in earlier partitions.
    """
    from tutorgrid.session import cut_lineage
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    key_order = [F.col(k) for k in keys] + list(order)
    numbered = cut_lineage(df.repartitionByRange(n, *key_order).sortWithinPartitions(*key_order)
                           .withColumn("_mid", F.monotonically_increasing_id()))
    numbered = numbered.withColumn("_part", F.shiftright(F.col("_mid"), 33))
    first = (numbered.groupBy("_part", *keys)
             .agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")))
    offsets = first.select(F.col("_part").alias("_p"), *[F.col(k).alias(f"_k_{k}") for k in keys], "_first",
                           F.coalesce(F.sum("_n").over(
                               Window.partitionBy(*keys).orderBy("_part")
                               .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    cond = F.col("_part") == F.col("_p")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_k_{k}"))
    return (numbered.join(offsets, cond)
            .withColumn(name, (F.col("_off") + F.col("_mid") - F.col("_first") + 1).cast("int"))
            .drop("_mid", "_part", "_p", "_first", "_off", *[f"_k_{k}" for k in keys]))
