"""Mixing overlapping sources to target weights by min-cost flow.

Documents are aggregated by membership pattern, the set of sources they belong
to.  Each pattern offers its words once, then again at a higher price for every
repetition, and a min-cost flow routes them to the sources' quotas.  Within a
pattern all documents are repeated equally often; those that make up the last
part of a repetition are drawn in a seeded order.  Only the pattern totals are
gathered: their number depends on the sources, not on the documents.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tutorgrid.session import cut_lineage

SEED = 17
_SPOT_BITS = 12
_FILLS = 4


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; null: 0."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def share_targets(sizes: Sequence[int], weights: Sequence[float], total: float, most: float) -> list[float]:
    """Share ``total`` by weight, no share above ``most`` times the size; the excess is shared again."""
    targets, open_ = [0.0] * len(sizes), {i for i, w in enumerate(weights) if w > 0}
    while open_:
        rest = total - sum(targets[i] for i in range(len(sizes)) if i not in open_)
        unit = rest / sum(weights[i] for i in open_)
        full = {i for i in open_ if unit * weights[i] > most * sizes[i]}
        for i in full or open_:
            targets[i] = most * sizes[i] if full else unit * weights[i]
        if not full:
            break
        open_ -= full
    return targets


def route_words(patterns: dict[tuple, int], quotas: dict, repeats: int) -> dict[tuple, int]:
    """Words to take of each pattern so that the quotas are met at the least cost of repetition.

    ``patterns`` maps a tuple of sources to its words.  The k-th repetition of a
    pattern costs 2k - 1 a word.  Successive cheapest paths, found by relaxing
    all edges, fill the quotas as far as the patterns reach.
    """
    edges = []  # from, to, free capacity, cost; the reverse of edge i is i ^ 1
    def add(a, b, capacity, cost):
        edges.extend([[a, b, capacity, cost], [b, a, 0, -cost]])
    for pattern, words in patterns.items():
        for k in range(1, repeats + 1):
            add("start", ("pattern", pattern), words, 2 * k - 1)
        for source in pattern:
            add(("pattern", pattern), ("source", source), repeats * words, 0)
    for source, quota in quotas.items():
        add(("source", source), "end", quota, 0)
    while True:
        cost, via, changed = {"start": 0}, {}, True
        while changed:
            changed = False
            for i, (a, b, capacity, price) in enumerate(edges):
                if capacity > 0 and a in cost and cost[a] + price < cost.get(b, float("inf")):
                    cost[b], via[b], changed = cost[a] + price, i, True
        if "end" not in cost:
            break
        path, node = [], "end"
        while node != "start":
            path.append(via[node])
            node = edges[via[node]][0]
        amount = min(edges[i][2] for i in path)
        for i in path:
            edges[i][2] -= amount
            edges[i ^ 1][2] += amount
    taken = dict.fromkeys(patterns, 0)
    for i in range(0, len(edges), 2):
        if edges[i][0] == "start":
            taken[edges[i][1][1]] += edges[i ^ 1][2]
    return taken


def mix_documents(docs: DataFrame, targets: Callable[[dict], dict], repeats: int = 2, seed: int = SEED) -> DataFrame:
    """How often each document enters the mix: ``docs`` plus ``copies``.

    ``docs`` has ``doc_id``, ``sources`` (an array; null is a source of its own
    where it stands in the array) and ``size`` in words.  ``targets`` gets the
    words of each source and returns each source's quota.  ``copies`` is at most
    ``repeats``.  Documents without words are taken as often as the whole
    repetitions of their pattern.  The same rows and seed give the same mix;
    repeated rows are documents of their own, drawn together where they are the
    last ones of a pattern.
    """
    spark = docs.sparkSession
    order = F.xxhash64(F.lit(seed), "doc_id")
    sized = docs.withColumn("_pattern", F.to_json(F.struct(F.array_sort(F.array_distinct("sources")).alias("p")))).withColumn(
        "_draw", F.struct(order.alias("h"), F.col("doc_id").alias("d"), F.col("size").alias("s"))).withColumn(
        "_spot", F.shiftrightunsigned(order, 64 - _SPOT_BITS))
    totals = sized.groupBy("_pattern").agg(F.first("sources").alias("sources"), F.sum("size").alias("n")).collect()
    patterns = {row["_pattern"]: (tuple(dict.fromkeys(row["sources"] or [])), row["n"]) for row in totals}
    words: dict = {}
    for sources, n in patterns.values():
        for source in sources:
            words[source] = words.get(source, 0) + n
    taken = route_words(dict(patterns.values()), {s: round(q) for s, q in targets(words).items()}, repeats)
    plan = {key: divmod(taken[sources], n) if n else (0, 0) for key, (sources, n) in patterns.items()}

    def with_plan(frame: DataFrame, rows: list[tuple], schema: str) -> DataFrame:
        return frame.join(F.broadcast(spark.createDataFrame(rows, f"_pattern string, {schema}")), "_pattern", "left")

    # The part of a repetition is drawn in the order of a hash: first the bucket where it ends, then the place in it.
    parts = with_plan(sized, [(k, r) for k, (_, r) in plan.items()], "_rest long").where("_rest > 0")
    spots = parts.groupBy("_pattern", "_rest", "_spot").agg(F.sum("size").alias("n"))
    before = F.sum("n").over(Window.partitionBy("_pattern").orderBy("_spot")) - F.col("n")
    cross = spots.withColumn("before", before).where("before <= _rest").groupBy("_pattern").agg(
        F.max(F.struct("_spot", "before")).alias("x")).select("_pattern", "x.*").collect()
    last = with_plan(parts, [tuple(row) for row in cross], "_end int, _before long").where("_spot = _end")
    running = F.sum("size").over(Window.partitionBy("_pattern").orderBy("_draw").rowsBetween(Window.unboundedPreceding, 0))
    drawn = last.withColumn("_sum", F.col("_before") + running).where("_sum <= _rest").groupBy("_pattern").agg(
        F.max("_draw").alias("x"), F.max("_sum").alias("n")).collect()
    ends = {row["_pattern"]: row for row in drawn}
    draw_type = sized.schema["_draw"].dataType.simpleString()
    rows = []
    for row in cross:
        end = ends.get(row["_pattern"])
        gap = plan[row["_pattern"]][1] - (end["n"] if end else row["before"])
        rows.append((row["_pattern"], plan[row["_pattern"]][0], row["_spot"], end["x"] if end else None, gap))
    rows += [(k, q, None, None, 0) for k, (q, r) in plan.items() if not r]
    chosen = with_plan(sized, rows, f"_times long, _end int, _last {draw_type}, _gap long").withColumn(
        "_in", F.coalesce((F.col("_spot") < F.col("_end")) | ((F.col("_spot") == F.col("_end")) & (F.col("_draw") <= F.col("_last"))),
                          F.lit(False)))
    # Fill what is still missing with the largest documents that fit, a few for each pattern.
    gaps = {row[0]: row[4] for row in rows}
    more: dict[str, list] = {key: [] for key in gaps}
    for _ in range(_FILLS):
        left = with_plan(chosen.where(~F.col("_in")), [(k, g, more[k]) for k, g in gaps.items() if g > 0],
                         f"_left long, _more array<{draw_type}>")
        found = left.where("size > 0 AND size <= _left AND NOT array_contains(_more, _draw)").groupBy("_pattern").agg(
            F.max(F.struct("size", "_draw")).alias("x")).select("_pattern", "x.*").collect()
        for row in found:
            gaps[row["_pattern"]] -= row["size"]
            more[row["_pattern"]].append(row["_draw"])
        if not found:
            break
    filled = with_plan(chosen, list(more.items()), f"_more array<{draw_type}>")
    extra = F.col("_in") | F.coalesce(F.array_contains("_more", F.col("_draw")), F.lit(False))
    return filled.withColumn("copies", F.coalesce("_times", F.lit(0)) + extra.cast("long")).select(*docs.columns, "copies")


def weighted_mix(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, repeats: int = 2,
                 keep: Sequence[str] = ()) -> DataFrame:
    """Mix documents of one source each: ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``copies``, ``taken``.

    Sources in the order of their code points, null last, get the weights in
    turn and share ``share`` times all words; a target stops at ``repeats``
    times its source's words.  ``taken`` counts words, repetitions included.
    The columns of ``docs`` named in ``keep`` follow; they are never shuffled.
    """
    sized = cut_lineage(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), *keep))
    quotas, sizes = {}, {}

    def targets(words: dict) -> dict:
        names = sorted(words, key=lambda name: (name is None, name or ""))
        shares = share_targets([words[n] for n in names], [weights[i % len(weights)] for i in range(len(names))],
                               share * sum(words.values()), repeats)
        quotas.update(zip(names, shares, strict=True))
        sizes.update(words)
        return quotas

    mixed = mix_documents(sized.withColumn("sources", F.array("source")), targets, repeats).drop("sources")
    known = docs.sparkSession.createDataFrame([(n, sizes[n], float(quotas[n])) for n in quotas],
                                              "name string, source_size long, target double")
    return mixed.join(F.broadcast(known), F.col("source").eqNullSafe(F.col("name")), "left").select(
        "doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"), *keep)


def source_mix_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mix all documents: sources weigh 3, 1, 2 in turn and share one and a half times all words."""
    return weighted_mix(spark.read.parquet(f"{sf_dir}/documents.parquet")).drop("source", "copies")
