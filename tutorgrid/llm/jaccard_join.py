"""Exact similarity self-join on word shingles with signature trees.

Two texts link when the Jaccard similarity of their shingle sets reaches the
threshold.  The join is exact and never lists the pairs of a group:

1. Equal shingle sets collapse to one set.
2. Shingles are dealt out by hash range and counted.  A shingle that only one
   set has can't be shared, so only the others are kept for each set.  Any two
   similar sets share one of their rarest shingles (prefix filter), which
   gathers sets that may link into clusters.
3. Each cluster is compared with one of its sets.  Where some sets don't link
   to it, the cluster is cut into nodes of bounded size and pairs of nodes are
   joined by a dual traversal of their signature trees: nodes hold OR-combined
   bitmaps and size ranges, and a pair of nodes is left out when its largest
   possible overlap is too small or all its texts are connected already.

Shingles are compared by 56-bit hashes: two different shingles of a pair of
texts with 1,000 shingles each coincide with probability below 1e-10.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tutorgrid.functions.components import connected_components
from tutorgrid.llm.word_hashes import distinct_shingles, hash_words, mix, text_slices
from tutorgrid.session import cut_lineage

_TOKEN_BITS = 56
_LOW_BITS = 48
_BITMAP_BYTES = 512
#: A set with so many texts is dealt out from one of them.
_MANY_COPIES = 100
#: Shingles of all texts for each hash range.
_RANGE_SHINGLES = 1 << 20
#: Ranges are counted in so many turns, so the disk holds only a part of all shingles at a time.
_TURNS = 2


def _sets(batch: pa.RecordBatch, words: int) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Shingles, their number for each text and a fingerprint of each set, for slices of a batch."""
    for first, last, data, offsets in text_slices(batch.column("text")):
        tokens, sizes = distinct_shingles(*hash_words(data, offsets), words)
        sums = np.append(np.uint64(0), np.cumsum(mix(tokens + np.uint64(0x51ED27))))
        ends = np.cumsum(sizes)
        prints = mix((sums[ends] - sums[ends - sizes]) ^ sizes.astype(np.uint64)).view(np.int64)
        yield slice(first, last), tokens >> np.uint64(64 - _TOKEN_BITS), sizes, prints


def _describe(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, _, sizes, prints in _sets(batch, words):
                ids = batch.column("doc_id")[rows.start:rows.stop]
                yield pa.RecordBatch.from_arrays([ids, pa.array(sizes, pa.int64()), pa.array(prints)],
                                                 ["doc_id", "n_shingles", "shingle_set"])
    return run


def _deal(words: int, range_bits: int, copied: np.ndarray, dealers: np.ndarray):
    """Rows of (range, shingles of the range, sets they belong to, sizes of these sets, shingles from each).

    Of the sets in ``copied``, sorted, only the texts with the ``id_hash`` in ``dealers`` are dealt out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, tokens, sizes, prints in _sets(batch, words):
                chosen = np.arange(len(sizes))
                if len(copied):
                    place = np.minimum(np.searchsorted(copied, prints), len(copied) - 1)
                    ids = batch.column("id_hash").to_numpy()[rows]
                    chosen = np.flatnonzero((copied[place] != prints) | (dealers[place] == ids))
                dealt = np.zeros(len(sizes), bool)
                dealt[chosen[np.unique(prints[chosen], return_index=True)[1]]] = True
                owner = np.repeat(np.arange(len(sizes)), sizes)
                tokens, owner = tokens[dealt[owner]], owner[dealt[owner]]
                range_of = (tokens >> np.uint64(_TOKEN_BITS - range_bits)).astype(np.int64)
                order = np.argsort(range_of, kind="stable")
                cuts = np.searchsorted(range_of[order], np.arange((1 << range_of.dtype.type(range_bits)) + 1))
                rows = []
                for r in np.flatnonzero(np.diff(cuts)):
                    own = order[cuts[r]:cuts[r + 1]]
                    low = np.ascontiguousarray(tokens[own]).view(np.uint8).reshape(-1, 8)[:, :_LOW_BITS // 8]
                    heads = np.flatnonzero(np.diff(owner[own], prepend=-1))
                    sets = owner[own][heads]
                    rows.append((int(r), low.tobytes(), prints[sets].tobytes(), sizes[sets].astype(np.int32).tobytes(),
                                 np.diff(np.append(heads, len(own))).astype(np.int32).tobytes()))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                    list(zip(*rows)) or [()] * 5, [pa.int32(), *[pa.binary()] * 4], strict=True)],
                    ["token_range", "tokens", "sets", "sizes", "runs"])
    return run


def _shared(range_bits: int):
    """The shingles of one range that two sets or more have, with a rarity level above the hash."""
    def run(table: pa.Table) -> pa.Table:
        columns = {c: b"".join(table.column(c).to_pylist()) for c in ("tokens", "sets", "sizes", "runs")}
        low = np.frombuffer(columns["tokens"], np.uint8).reshape(-1, _LOW_BITS // 8)
        tokens = np.zeros((len(low), 8), np.uint8)
        tokens[:, :_LOW_BITS // 8] = low
        tokens = tokens.view(np.int64)[:, 0] & ((1 << _LOW_BITS) - 1)
        tokens |= (table.column("token_range")[0].as_py() << (_TOKEN_BITS - range_bits))
        runs = np.frombuffer(columns["runs"], np.int32)
        sets = np.repeat(np.frombuffer(columns["sets"], np.int64), runs)
        sizes = np.repeat(np.frombuffer(columns["sizes"], np.int32), runs)
        order = np.lexsort((sets, tokens))
        tokens, sets, sizes = tokens[order], sets[order], sizes[order]
        fresh = np.ones(len(tokens), bool)
        fresh[1:] = (tokens[1:] != tokens[:-1]) | (sets[1:] != sets[:-1])
        tokens, sets, sizes = tokens[fresh], sets[fresh], sizes[fresh]
        heads = np.flatnonzero(np.diff(tokens, prepend=-1))
        count = np.repeat(counts := np.diff(np.append(heads, len(tokens))), counts)
        kept = count > 1
        keys = tokens[kept] | (np.log2(count[kept]).astype(np.int64) << _TOKEN_BITS)
        sets, sizes = sets[kept], sizes[kept]
        order = np.argsort(sets, kind="stable")
        keys, sets, sizes = keys[order], sets[order], sizes[order]
        heads = np.flatnonzero(np.diff(sets, prepend=sets[0] - 1)) if len(sets) else np.zeros(0, int)
        return pa.table({"shingle_set": sets[heads], "size": sizes[heads].astype(np.int64),
                         "keys": pa.ListArray.from_arrays(pa.array(np.append(heads, len(keys)), pa.int32()), pa.array(keys))})
    return run


class SignatureTree:
    """A binary tree over sets: a node has the OR of its sets' bitmaps and the range of their sizes."""

    def __init__(self, sizes: np.ndarray, keys: list[np.ndarray]):
        bitmaps = np.zeros((len(keys), _BITMAP_BYTES * 8), bool)
        for row, own in zip(bitmaps, keys, strict=True):
            row[mix(own.astype(np.uint64)) % np.uint64(_BITMAP_BYTES * 8)] = True
        slack = np.array([len(own) for own in keys]) - bitmaps.sum(1)
        level = [np.packbits(bitmaps, axis=1).view(np.uint64), sizes, sizes, slack]
        self.levels = [level]
        while len(level[0]) > 1:
            left, right = [x[0::2] for x in level], [x[1::2] for x in level]
            level = [x[:len(y)].copy() for x, y in zip(left, left, strict=True)]
            k = len(right[0])
            for i, join in enumerate((np.bitwise_or, np.minimum, np.maximum, np.maximum)):
                level[i][:k] = join(left[i][:k], right[i])
            self.levels.append(level)

    def may_link(self, level: int, a: int, b: int, percent: int) -> bool:
        """Whether some set below node a and some set below node b can be similar enough."""
        bits, least, most, slack = self.levels[level]
        if 100 * min(most[a], most[b]) < percent * max(least[a], least[b]):
            return False
        overlap = int(np.bitwise_count(bits[a] & bits[b]).sum()) + min(slack[a], slack[b])
        return (100 + percent) * min(overlap, most[a], most[b]) >= percent * (least[a] + least[b])


def linked_sets(sizes: np.ndarray, keys: list[np.ndarray], labels: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join the components of similar sets, found by a dual traversal of their signature tree.

    ``labels`` gives sets that are connected already the same number.  A link
    between two connected sets is left out.
    """
    order = np.lexsort((sizes, [own[0] if len(own) else -1 for own in keys], labels))
    sizes, keys, labels = sizes[order], [keys[i] for i in order], labels[order].copy()
    tree, found = SignatureTree(sizes, keys), []
    todo = [(len(tree.levels) - 1, 0, 0)]
    while todo:
        level, a, b = todo.pop()
        own = labels[a << level:(a + 1) << level]
        other = own if a == b else labels[b << level:(b + 1) << level]
        if (own == other[0]).all() and (other == other[0]).all():
            continue
        if a != b and not tree.may_link(level, a, b, percent):
            continue
        if level:
            width = len(tree.levels[level - 1][0])
            below = [(2 * a, 2 * b), (2 * a, 2 * b + 1), (2 * a + 1, 2 * b + 1)] + [(2 * a + 1, 2 * b)] * (a != b)
            todo += [(level - 1, x, y) for x, y in below if x < width and y < width and x != y]
            todo += [(level - 1, x, y) for x, y in below if x == y and x < width]
            continue
        shared = len(np.intersect1d(keys[a], keys[b], assume_unique=True))
        if 100 * shared >= percent * (sizes[a] + sizes[b] - shared):
            found.append((order[a], order[b]))
            labels[labels == labels[b]] = labels[a]
    return found


def _join_nodes(percent: int):
    def run(table: pa.Table) -> pa.Table:
        names = table.column("shingle_set").to_numpy()
        keys = table.column("keys").combine_chunks()
        offsets, values = keys.offsets.to_numpy(), keys.values.to_numpy()
        linked = table.column("linked").to_numpy(zero_copy_only=False)
        labels = np.where(linked, -1, np.arange(len(names)))
        found = linked_sets(table.column("size").to_numpy(), [values[i:j] for i, j in zip(offsets, offsets[1:])],
                            labels, percent)
        ends = np.array(found, np.int64).reshape(-1, 2)
        return pa.table({"a": names[ends[:, 0]], "b": names[ends[:, 1]]})
    return run


def deal_shingles(texts: DataFrame, described: DataFrame, words: int) -> tuple[DataFrame, int]:
    """The shingles of all sets by hash range, and the bits of a range's number.

    Ranges follow the number of shingles, and a text with many copies is dealt
    out once, so no range grows with the input or with a group of copies.
    """
    id_hash = F.xxhash64("doc_id")
    copied = described.where("n_shingles > 0").groupBy("shingle_set").agg(
        F.count("*").alias("n"), F.min(id_hash).alias("id_hash")).where(F.col("n") >= _MANY_COPIES).toArrow().sort_by("shingle_set")
    total = described.agg(F.sum("n_shingles")).first()[0] or 0
    range_bits = min(20, max(_TOKEN_BITS - _LOW_BITS, (total // _RANGE_SHINGLES).bit_length()))
    deal = _deal(words, range_bits, copied.column("shingle_set").to_numpy(), copied.column("id_hash").to_numpy())
    return texts.select("text", id_hash.alias("id_hash")).mapInArrow(
        deal, "token_range int, tokens binary, sets binary, sizes binary, runs binary"), range_bits


def jaccard_groups(docs: DataFrame, words: int = 5, percent: int = 80, node_size: int = 2000) -> DataFrame:
    """Groups of texts that are connected by links of similar shingle sets.

    ``docs`` needs ``doc_id`` and ``text``.  Returns one row per row of
    ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    ``doc_id`` that the text reaches by links.  Null, empty and blank texts
    have no shingles and link with nothing, nor with each other.  Repeated rows
    are texts of their own and link, as their texts are equal.  A null
    ``doc_id`` is never the smallest of a group that has another.
    """
    texts = docs.select("doc_id", "text")
    described = cut_lineage(texts.mapInArrow(
        _describe(words), f"doc_id {dict(texts.dtypes)['doc_id']}, n_shingles bigint, shingle_set bigint"))

    dealt, range_bits = deal_shingles(texts, described, words)
    shared = reduce(DataFrame.unionAll, [
        cut_lineage(dealt.where(F.col("token_range") % _TURNS == turn).groupBy("token_range").applyInArrow(
            _shared(range_bits), "shingle_set bigint, size bigint, keys array<bigint>")) for turn in range(_TURNS)])
    # Two similar sets of size n share one of the rarest n - ceil(n * percent / 100) + 1 shingles of each.
    may_differ = F.col("size") - F.ceil(F.col("size") * percent / 100) + 1
    sets = cut_lineage(
        shared.groupBy("shingle_set").agg(F.first("size").alias("size"),
                                          F.array_sort(F.flatten(F.collect_list("keys"))).alias("keys"))
        .withColumn("rare", (may_differ - F.col("size") + F.size("keys")).cast("int")).where("rare > 0"))

    rare = sets.select("shingle_set", F.explode(F.slice("keys", F.lit(1), F.col("rare"))).alias("key"))
    first = rare.groupBy("key").agg(F.min("shingle_set").alias("b"), F.count("*").alias("n")).where("n > 1")
    clusters = connected_components(
        rare.join(first, "key").where("shingle_set <> b").select(F.col("shingle_set").alias("a"), "b"))
    members = sets.drop("rare").join(clusters.withColumnRenamed("node", "shingle_set"), "shingle_set")
    pivots = sets.select(F.col("shingle_set").alias("root"), F.col("size").alias("pivot_size"),
                         F.col("keys").alias("pivot_keys"))
    overlap = F.size(F.array_intersect("keys", "pivot_keys"))
    compared = cut_lineage(
        members.join(pivots, "root").withColumn("overlap", overlap)
        .withColumn("linked", F.expr(f"100 * overlap >= {percent} * (size + pivot_size - overlap)"))
        .select("root", "shingle_set", "size", "keys", "linked"))

    counts = compared.groupBy("root", "linked").count().withColumn("nodes", F.ceil(F.col("count") / node_size))
    nodes = counts.select("root", "linked", F.explode(F.sequence(F.lit(0), F.col("nodes") - 1)).alias("node"))
    left = nodes.where("NOT linked").select("root", F.col("node").alias("u"))
    pairs = left.join(nodes, "root").where("linked OR node >= u").select(
        "root", "u", F.col("linked").alias("v_linked"), F.col("node").alias("v"))
    placed = compared.join(counts.drop("count"), ["root", "linked"]).withColumn(
        "node", F.pmod(F.xxhash64("shingle_set"), "nodes"))
    ends = pairs.select("*", F.explode(F.array_distinct(F.array(
        F.struct(F.lit(False).alias("linked"), F.col("u").alias("node")),
        F.struct(F.col("v_linked").alias("linked"), F.col("v").alias("node"))))).alias("end")).select(
        "root", "u", "v_linked", "v", "end.*")
    found = placed.join(ends, ["root", "linked", "node"]).select(
        "root", "u", "v_linked", "v", "shingle_set", "size", "keys", "linked").groupBy(
        "root", "u", "v_linked", "v").applyInArrow(_join_nodes(percent), "a bigint, b bigint")
    links = compared.where("linked").select(F.col("shingle_set").alias("a"), F.col("root").alias("b")).unionAll(found)

    groups = connected_components(links).select(F.col("node").alias("shingle_set"), "root")
    smallest = described.where("n_shingles > 0").groupBy("shingle_set").agg(F.min("doc_id").alias("least"))
    named = smallest.join(groups, "shingle_set", "left").withColumn("root", F.coalesce("root", "shingle_set"))
    least = named.groupBy("root").agg(F.min("least").alias("component_id"))
    members = named.join(least, "root").select("shingle_set", "component_id")
    return (described.where("n_shingles > 0").join(members, "shingle_set")
            .select("doc_id", "n_shingles", "component_id")
            .unionAll(described.where("n_shingles = 0").select("doc_id", "n_shingles", "doc_id")))


def near_duplicate_groups_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: five-word shingles, similarity of 0.8 or more."""
    return jaccard_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
