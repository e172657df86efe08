"""Ranked lexical search over K2-treaps of term impacts.

A block of documents is a grid: its terms are the rows, its documents the columns,
and a cell holds the term's impact on the document.  A K2-treap stores the grid as a
quadtree without its empty quarters, in which each cell knows the highest impact
below it.  A search follows the rows of all its terms down the tree together.  The
terms' highest impacts in a range of documents bound what a document there can
score, so the most promising ranges are halved first, and ranges that can't reach
the best scores found so far are never opened.

Terms are maximal runs of ASCII letters, digits and characters beyond ASCII; only
A-Z are lower-cased.  Terms are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tutorgrid.llm.word_hashes import hash_words, text_slices
from tutorgrid.session import cut_lineage

TOP = 50
#: Text bytes of a block; a longer text is a block of its own.
BLOCK_BYTES = 8 << 20
#: Searches are sent to the tasks in groups of about so many terms, whatever their number.
TERMS_AT_ONCE = 500_000
#: Share of a document's length in its terms' saturation, in percent, and the saturation itself.
LENGTH_SHARE, SATURATION = 50, 20
_OPENED_AT_ONCE = 256
_BETWEEN = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])
_POPCOUNT = np.array([bin(b).count("1") for b in range(16)], np.uint8)


def _spread(x: np.ndarray) -> np.ndarray:
    """Put a zero before each of the lower 32 bits."""
    x = x.astype(np.uint64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
                        (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = (x | (x << np.uint64(shift))) & np.uint64(mask)
    return x


class ImpactTreap:
    """The quadtree of one grid.

    Cells lie level by level from the root, those of a level in the order of their
    place.  ``quarters`` has a bit for each quarter of a cell that isn't empty;
    ``drops`` tells by how much the highest impact is below that of the cell above.
    """

    def __init__(self, depth: int, quarters: np.ndarray, drops: np.ndarray):
        self.depth, self.quarters, self.drops = depth, quarters, drops
        below = _POPCOUNT[quarters]
        self.first = np.cumsum(below, dtype=np.int64) - below + 1
        self.highest = drops.astype(np.int64)
        start, end = 0, min(1, len(drops))
        while end < len(drops):
            above = np.repeat(self.highest[start:end], below[start:end])
            start, end = end, end + len(above)
            self.highest[start:end] = above - drops[start:end]

    @classmethod
    def of_grid(cls, rows: np.ndarray, columns: np.ndarray, impacts: np.ndarray) -> ImpactTreap:
        """A treap of the cells ``(row, column)``, each given once."""
        depth = max(1, int(max(rows.max(initial=0), columns.max(initial=0))).bit_length())
        places = (_spread(rows) << np.uint64(1)) | _spread(columns)
        order = np.argsort(places)
        places, highest = places[order], impacts[order].astype(np.int64)
        quarters, drops = [np.zeros(len(places), np.uint8)], []
        for _ in range(depth):
            above = places >> np.uint64(2)
            heads = np.flatnonzero(np.append(True, above[1:] != above[:-1]))
            bits = np.left_shift(1, (places & np.uint64(3)).astype(np.int64)).astype(np.uint8)
            top = np.maximum.reduceat(highest, heads)
            drops.append(np.repeat(top, np.diff(np.append(heads, len(places)))) - highest)
            quarters.append(np.bitwise_or.reduceat(bits, heads))
            places, highest = above[heads], top
        drops.append(highest)
        return cls(depth, np.concatenate(quarters[::-1]), np.concatenate(drops[::-1]).astype(np.int32))

    def best(self, rows: np.ndarray, weights: np.ndarray, top: int, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """Columns with their sums of ``weights`` times impacts over ``rows``, best first.

        All columns that are among the ``top`` and reach ``least`` are returned,
        with them perhaps others that don't.
        """
        columns, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        cells = np.zeros((1, len(rows)), np.int64)
        starts, levels = np.zeros(1, np.int64), np.zeros(1, np.int64)
        bounds = self.highest[cells] @ weights
        while True:
            open_ = bounds >= least
            if not open_.all():
                cells, starts, levels, bounds = cells[open_], starts[open_], levels[open_], bounds[open_]
            if not len(bounds):
                return columns, scores
            next_ = (np.argpartition(bounds, -_OPENED_AT_ONCE)[-_OPENED_AT_ONCE:] if len(bounds) > _OPENED_AT_ONCE
                     else np.arange(len(bounds)))
            rest = np.ones(len(bounds), bool)
            rest[next_] = False
            half_cells, half_starts, half_levels = self._halve(rows, cells[next_], starts[next_], levels[next_])
            half_bounds = np.where(half_cells < 0, 0, self.highest[half_cells]) @ weights
            single = (half_levels == self.depth) & (half_bounds >= least)
            if single.any():
                columns = np.append(columns, half_starts[single])
                scores = np.append(scores, half_bounds[single])
                if len(scores) >= top:
                    least = max(least, int(np.partition(scores, -top)[-top]))
                    good = scores >= least
                    columns, scores = columns[good], scores[good]
            go_on = (half_levels < self.depth) & (half_bounds >= least)
            cells, starts, levels, bounds = (np.concatenate([old[rest], new[go_on]]) for old, new in (
                (cells, half_cells), (starts, half_starts), (levels, half_levels), (bounds, half_bounds)))

    def _halve(self, rows: np.ndarray, cells: np.ndarray, starts: np.ndarray,
               levels: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Both halves of ranges of columns, with each row's cell there, -1 for an empty one."""
        step = self.depth - 1 - levels
        lower = (rows[None, :] >> step[:, None]) & 1
        quarters = np.where(cells < 0, 0, self.quarters[cells])
        halves = []
        for right in (0, 1):
            quarter = 2 * lower + right
            before = _POPCOUNT[quarters & ((1 << quarter) - 1)]
            halves.append(np.where((quarters >> quarter) & 1, self.first[cells] + before, -1))
        return np.concatenate(halves), np.concatenate([starts, starts + (1 << step)]), np.tile(levels + 1, 2)


def _term_counts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Sorted distinct terms; then the term's place, the text and the occurrences of each pair of both; and the texts' lengths."""
    words, lengths = hash_words(data, offsets, _BETWEEN)
    seen, terms = pd.factorize(words)
    order = np.argsort(terms)
    terms, place = terms[order], np.argsort(order)[seen]
    texts = max(len(lengths), 1)
    pairs, times = np.unique(place * texts + np.repeat(np.arange(len(lengths)), lengths), return_counts=True)
    return terms, pairs // texts, pairs % texts, times, lengths


def _count_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, _, data, offsets in text_slices(batch.column("text"), BLOCK_BYTES):
            terms, place, _, _, lengths = _term_counts(data, offsets)
            # The row without a term counts the texts that have any, and all their terms.
            yield pa.RecordBatch.from_arrays([
                pa.array([None, *terms.view(np.int64).tolist()], pa.int64()),
                pa.array(np.append(np.count_nonzero(lengths), np.bincount(place, minlength=len(terms))), pa.int64()),
                pa.array(np.append(lengths.sum(), np.zeros(len(terms), np.int64)), pa.int64())], ["term", "df", "n_terms"])


def count_terms(docs: DataFrame) -> tuple[int, int, DataFrame]:
    """The number of texts with terms, that of their terms with repeats, and ``df`` of every ``term`` hash."""
    counted = cut_lineage(docs.select("text").mapInArrow(_count_block, "term bigint, df bigint, n_terms bigint")
                          .groupBy("term").agg(F.sum("df").alias("df"), F.sum("n_terms").alias("n_terms")))
    whole = counted.where("term IS NULL").first()
    n_docs, n_terms = (whole["df"], whole["n_terms"]) if whole else (0, 0)
    return n_docs, n_terms, counted.where("term IS NOT NULL").select("term", "df")


def build_index(docs: DataFrame, n_docs: int, n_terms: int) -> DataFrame:
    """One row for each block of documents: its ids, its terms with their rows, and its treap.

    Frequent terms come first, equally frequent ones by the first document that has
    them, so neighbouring rows fill the same columns.  ``n_docs`` and ``n_terms`` are
    those of ``count_terms``.
    """
    doc_type = dict(docs.dtypes)["doc_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_slices(batch.column("text"), BLOCK_BYTES):
                terms, place, texts, times, lengths = _term_counts(data, offsets)
                if not len(terms):
                    continue
                heads = np.searchsorted(place, np.arange(len(terms)))
                row = np.empty(len(terms), np.int64)
                row[np.lexsort((texts[heads], -np.bincount(place)))] = np.arange(len(terms))
                length = 100 - LENGTH_SHARE + (LENGTH_SHARE * lengths * n_docs) // n_terms
                impacts = 1_000_000_000 * times // (1000 * times + SATURATION * length[texts])
                treap = ImpactTreap.of_grid(row[place], texts, impacts)
                ids = batch.column("doc_id").slice(first, last - first)
                yield pa.RecordBatch.from_arrays([
                    pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids), pa.array([terms.tobytes()]),
                    pa.array([row.astype(np.int32).tobytes()]), pa.array([treap.depth], pa.int32()),
                    pa.array([treap.quarters.tobytes()]), pa.array([treap.drops.tobytes()])],
                    ["doc_ids", "terms", "term_rows", "depth", "quarters", "drops"])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_ids array<{doc_type}>, terms binary, term_rows binary, depth int, quarters binary, drops binary")


def _search_blocks(searches: list[tuple[np.ndarray, np.ndarray]], top: int):
    """Best documents of each search over all blocks of a task; a search is known by its place in the list."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [(np.zeros(0, np.int64), np.zeros(0, object)) for _ in searches]
        id_type = None
        for batch in batches:
            id_type = batch.schema.field("doc_ids").type.value_type
            for i in range(batch.num_rows):
                block = {name: batch.column(name)[i] for name in batch.schema.names}
                read = lambda name, kind: np.frombuffer(block[name].as_buffer(), kind)
                terms, rows, ids = read("terms", np.uint64), read("term_rows", np.int32), block["doc_ids"].values
                treap = ImpactTreap(block["depth"].as_py(), read("quarters", np.uint8), read("drops", np.int32))
                for at, (wanted, weights) in enumerate(searches):
                    place = np.minimum(np.searchsorted(terms, wanted), len(terms) - 1)
                    here = terms[place] == wanted
                    if not here.any():
                        continue
                    scores, docs = found[at]
                    least = int(scores[-1]) if len(scores) == top else 1
                    columns, fresh = treap.best(rows[place[here]].astype(np.int64), weights[here], top, least)
                    if len(columns):
                        scores = np.append(scores, fresh)
                        docs = np.append(docs, np.array(ids.take(pa.array(columns)).to_pylist(), object))
                        # Ties go to the smaller id; a missing id comes before all others, as in Spark.
                        best = sorted(range(len(scores)), key=lambda k: (-scores[k], docs[k] is not None, docs[k]))[:top]
                        found[at] = scores[best], docs[best]
        sizes = [len(scores) for scores, _ in found]
        if sum(sizes):
            yield pa.RecordBatch.from_arrays([
                pa.array(np.repeat(np.arange(len(found)), sizes), pa.int32()),
                pa.array([doc for _, docs in found for doc in docs], id_type),
                pa.array(np.concatenate([scores for scores, _ in found]), pa.int64())], ["search", "doc_id", "score"])
    return run


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, data, offsets in text_slices(batch.column("text")):
            terms, place, texts, _, _ = _term_counts(data, offsets)
            yield pa.RecordBatch.from_arrays([batch.column("item_id").slice(first, last - first).take(pa.array(texts)),
                                              pa.array(terms.view(np.int64)[place])], ["item_id", "term"])


def _term_weight(df: Column, n_docs: int) -> Column:
    return F.floor(1000 * F.log((2.0 * n_docs + 2) / (2.0 * df + 1)))


def search_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents (``doc_id``, ``text``) for each item (``item_id``, ``text``), all documents searched.

    Returns ``item_id``, ``rank``, ``doc_id`` and ``score``.  Equal scores are ranked
    by ``doc_id``.  Rows of ``items`` with the same ``item_id`` are one item with the
    terms of all of them.  A null text has no terms; an item without a term that
    occurs in ``docs`` has no rows.  Rows of ``docs`` with the same id are documents of
    their own.
    """
    n_docs, n_terms, frequency = count_terms(docs)
    item_type = dict(items.dtypes)["item_id"]
    wanted = cut_lineage(items.select("item_id", "text").mapInArrow(_item_terms, f"item_id {item_type}, term bigint").distinct()
                         .join(frequency, "term").withColumn("weight", _term_weight(F.col("df"), n_docs)).where("weight > 0"))
    groups = wanted.count() // TERMS_AT_ONCE + 1
    index = build_index(docs, n_docs, n_terms)
    if groups > 1:
        index = cut_lineage(index)
    found = None
    for group in range(groups):
        searches = (wanted.where(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == group).groupBy("item_id")
                    .agg(F.collect_list("term").alias("terms"), F.collect_list("weight").alias("weights")).collect())
        packed = [(np.array(row["terms"], np.int64).view(np.uint64), np.array(row["weights"], np.int64)) for row in searches]
        names = docs.sparkSession.createDataFrame([(i, row["item_id"]) for i, row in enumerate(searches)],
                                                  f"search int, item_id {item_type}")
        part = index.mapInArrow(_search_blocks(packed, top), f"search int, doc_id {dict(docs.dtypes)['doc_id']}, score bigint")
        part = part.join(F.broadcast(names), "search").select("item_id", "doc_id", "score")
        found = part if found is None else found.unionAll(part)
    ranked = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", ranked).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def item_search_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The best documents for every benchmark item."""
    return search_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
