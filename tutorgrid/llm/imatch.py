"""Document fingerprints by I-Match over randomised lexicon subsets.

The lexicon holds the terms whose inverse document frequency lies in a band:
very common terms say nothing about a text, very rare ones are often accidents.
A text's distinct lexicon terms are sorted and hashed, once over the whole
lexicon and once over each of several random subsets of it, from a quarter down
to a 256th of the terms.  An edit only changes the hashes of the subsets that
hold one of the changed terms, so the share of equal hashes tells how alike two
texts are.

Document frequencies are counted for every term.  The band has a lower bound on the
share of texts that have a term, so the lexicon doesn't grow with the corpus: it
has at most 1,100 times as many terms as a mean text.  It is kept as a bitmap of
fixed size, in which about one foreign term in fifty passes for one of the
lexicon.  All work is done by built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LEXICON_BITS = 1 << 24
IDF_BAND = (1.5, 7.0)
DRAWS = 16
LEVELS = 4


def term_hashes(text: Column) -> Column:
    """Distinct hashes of the lower-case words of a text."""
    words = F.array_distinct(F.split(F.lower(text), r"[\s\p{Punct}]+"))
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def build_lexicon(texts: DataFrame, band: tuple[float, float] = IDF_BAND) -> DataFrame:
    """One row with ``bits``, the bitmap of the terms of ``text`` whose idf lies in the band."""
    total = F.lit(max(texts.count(), 1))
    idf = F.log(total / F.col("count"))
    terms = texts.select(F.explode(term_hashes(F.col("text"))).alias("term")).groupBy("term").count().where(
        idf.between(*band) & (F.col("count") > 1))
    place = F.pmod("term", F.lit(LEXICON_BITS))
    set_bits = terms.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("id")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(place & 63 as int))")).alias("bits"))
    every = texts.sparkSession.range(LEXICON_BITS // 64).join(set_bits, "id", "left")
    return every.agg(F.transform(F.array_sort(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0)).alias("bits")))),
                                 lambda x: x["bits"]).alias("bits"))


def lexicon_terms(terms: Column, bits: Column) -> Column:
    """Sorted terms of a text that the lexicon has."""
    place = lambda t: F.pmod(t, F.lit(LEXICON_BITS))
    word = lambda t: F.element_at(bits, (F.shiftright(place(t), 6) + 1).cast("int"))
    bit = lambda t: F.call_function("shiftleft", F.lit(1).cast("long"), place(t).bitwiseAND(F.lit(63)).cast("int"))
    return F.array_sort(F.filter(terms, lambda t: word(t).bitwiseAND(bit(t)) != 0))


def subset_hashes(terms: Column) -> Column:
    """Hashes of sorted terms, over the whole lexicon and each random subset; 0 where a subset has none.

    Every draw keeps a quarter of the terms, then a quarter of these, and so on.
    Which ones is decided by pairs of bits of the term's hash.
    """
    def digest(own: Column) -> Column:
        return F.when(F.size(own) > 0, F.xxhash64(own)).otherwise(F.lit(0).cast("long"))

    def quarters(own: Column, draw: int, level: int) -> Column:
        pair = (draw * (2 * level + 1) + 7 * level) % 31
        kept = F.filter(own, lambda t: t.bitwiseAND(F.lit(3 << (2 * pair))) == 0)
        # The array of one element names the kept terms, so they are found once.
        return F.flatten(F.transform(F.array(kept), lambda x: F.concat(F.array(digest(x)), quarters(x, draw, level + 1))
                                     if level + 1 < LEVELS else F.array(digest(x))))

    return F.flatten(F.transform(F.array(F.transform(terms, lambda t: F.xxhash64(t))), lambda own: F.concat(
        F.array(digest(own)), *[quarters(own, draw, 0) for draw in range(DRAWS)])))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal hashes among the subsets that have a term of either text; 1 for two texts without words."""
    used = F.size(F.filter(F.zip_with(a, b, lambda x, y: (x != 0) | (y != 0)), lambda x: x))
    same = F.size(F.filter(F.zip_with(a, b, lambda x, y: (x == y) & (x != 0)), lambda x: x))
    return F.when(used > 0, same / used).otherwise(F.lit(1.0))


def as_text(hashes: Column) -> Column:
    """Subset hashes as one string of hexadecimal digits, eight for each."""
    return F.array_join(F.transform(hashes, lambda x: F.lower(F.lpad(F.hex(F.shiftrightunsigned(x, 32)), 8, "0"))), "")


def neighbour_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text, of an edited text and of the next document.

    ``docs`` has ``doc_id`` (a number) and ``text``; null texts count as empty.
    The next document follows by ``doc_id``, the first one follows the last;
    null ids come first, repeated ones in the order of a hash of their texts.
    The edited text has its last half replaced by as much of the next one's
    beginning.  Returns ``doc_id``, ``n_chars``, ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next``.

    Rows are dealt out by ranges of ``doc_id``; each range also gets the first
    document of the next one, so every row finds its neighbour in its range.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("place"))
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = sorted(set(texts.approxQuantile("place", [i / parts for i in range(1, parts)], 0.1 / parts)))
    cuts = F.array(*[F.lit(int(b)) for b in bounds]) if bounds else F.array().cast("array<bigint>")
    ranged = texts.withColumn("range", F.size(F.filter(cuts, lambda b: b <= F.col("place"))))
    firsts = sorted(tuple(r) for r in ranged.groupBy("range").agg(F.min("place")).collect())
    before = [(firsts[i][1], firsts[i - 1][0]) for i in range(len(firsts))]
    follow = F.broadcast(spark.createDataFrame(before, "place long, range int"))  # one row for each range
    rows = ranged.withColumn("extra", F.lit(False)).unionByName(
        texts.join(follow, "place").withColumn("extra", F.lit(True)))

    by_place = Window.partitionBy("range").orderBy("extra", "place", F.xxhash64("text"))
    half = F.expr("n_chars div 2").cast("int")
    edited = (rows.withColumn("next", F.lead("text").over(by_place)).withColumn("at", F.row_number().over(by_place))
              .withColumn("n_chars", F.char_length("text").cast("long"))
              .withColumn("edited", F.when(~F.col("extra"), F.concat(
                  F.substring("text", F.lit(1), (F.col("n_chars") - half).cast("int")), F.substring("next", F.lit(1), half)))))
    sides = {"own": "text", "changed": "edited"}
    hashed = edited.withColumn("bits", build_lexicon(texts).scalar()).withColumn(
        "edited_sha256", F.sha2(F.col("edited").cast("binary"), 256))
    for name, text in sides.items():
        hashed = hashed.withColumn(name, term_hashes(F.col(text)))
    for name in sides:
        hashed = hashed.withColumn(f"{name}_known", lexicon_terms(F.col(name), F.col("bits")))
    # A text without any lexicon term is told by all its terms.
    hashed = hashed.select("range", "at", "extra", "doc_id", "n_chars", "edited_sha256", *[
        F.when(F.size(f"{name}_known") > 0, F.col(f"{name}_known")).otherwise(F.array_sort(name)).alias(name) for name in sides])
    hashed = hashed.select("range", "at", "extra", "doc_id", "n_chars", "edited_sha256",
                           *[subset_hashes(F.col(name)).alias(name) for name in sides])
    following = hashed.withColumn("next", F.lead("own").over(Window.partitionBy("range").orderBy("at")))
    return following.where("NOT extra").select(
        "doc_id", "n_chars", "edited_sha256", as_text(F.col("own")).alias("fingerprint"),
        as_text(F.col("changed")).alias("edited_fingerprint"), likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        likeness(F.col("own"), F.col("next")).alias("near_next"))


def document_fingerprints_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of all documents and their neighbours."""
    return neighbour_fingerprints(spark.read.parquet(f"{sf_dir}/documents.parquet"))
