"""URL filter: rules by host and path, and trust spread over the link graph.

A URL with a fitting rule gets the longest rule's verdict.  For all others the
host decides: personalised PageRank spreads trust from hosts with allowed pages
along the links, and distrust from hosts with blocked pages against them.  A
host whose distrust outweighs its trust is blocked.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tutorgrid.session import cut_lineage

RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
DAMPING = 0.85
#: Trust is spread until less than this share of it is still on its way.
TOLERANCE = 1e-3
HOPS_AT_ONCE = 6
BLOCK_SHARE = 0.5


def _host(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    found = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(found, string.ascii_uppercase, string.ascii_lowercase)


def _path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest fitting rule as a struct with ``rule`` and ``verdict``, or null.

    A rule fits its host and the subdomains where the path begins with the rule's.
    """
    fitting = []
    for rule, verdict in rules.items():
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        fitting.append(F.when(fits, F.struct(F.lit(len(rule)).alias("length"), F.lit(rule).alias("rule"),
                                             F.lit(verdict).alias("verdict"))))
    return F.array_max(F.array(*fitting))


def host_links(pages: DataFrame) -> DataFrame:
    """Links between different hosts (``a`` to ``b``) with their number ``n``.

    Besides the absolute links of the pages, a host and the domain it belongs to
    link to each other, as one owner runs both.
    """
    targets = F.regexp_extract_all("html", F.lit(r"""(?i)<a\s[^>]*?href\s*=\s*["']?(https?://[^"'\s>]+)"""), F.lit(1))
    linked = pages.select(F.col("host").alias("a"), F.explode(targets).alias("url")).select("a", _host(F.col("url")).alias("b"))
    domains = (pages.select("host").distinct().where(F.size(F.split("host", r"\.")) > 2)
               .select(F.col("host").alias("a"), F.regexp_extract("host", r"^[^.]*\.(.*)$", 1).alias("b")))
    both = domains.unionAll(domains.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return linked.unionAll(both).where("a <> b AND a <> '' AND b <> ''").groupBy("a", "b").agg(F.count("*").alias("n"))


def spread(links: DataFrame, seeds: DataFrame, tolerance: float = TOLERANCE, damping: float = DAMPING) -> DataFrame:
    """Personalised PageRank: ``host``, ``trust`` and ``distrust``.

    ``seeds`` has the same columns; each kind of seed is scaled to a sum of 1.
    Trust follows the links, distrust runs against them.  A host's rank is the
    sum of what arrives over paths of every length; longer paths are followed
    until what is left is below ``tolerance`` and reaches no new host.
    """
    forward = links.select(F.lit("trust").alias("kind"), "a", "b", "n")
    edges = forward.unionAll(links.select(F.lit("distrust"), F.col("b"), F.col("a"), "n"))
    out = edges.groupBy("kind", "a").agg(F.sum("n").alias("total"))
    edges = cut_lineage(edges.join(out, ["kind", "a"]).select("kind", "a", "b", (F.col("n") / F.col("total")).alias("w")))
    start = seeds.select("host", F.explode(F.create_map(F.lit("trust"), "trust", F.lit("distrust"), "distrust")).alias("kind", "v"))
    sums = start.groupBy("kind").agg(F.sum("v").alias("all"))
    start = cut_lineage(start.where("v > 0").join(F.broadcast(sums), "kind").select("kind", "host", (F.col("v") / F.col("all")).alias("v")))
    # A link of every host to itself carries along what has arrived there.
    ends = [edges.select("kind", "a"), edges.select("kind", "b"), start.select("kind", "host")]
    stay = reduce(DataFrame.unionAll, ends).distinct().select("kind", "a", F.col("a").alias("b"), F.lit(0.0).alias("w"), F.lit(1.0).alias("stay"))
    hops = cut_lineage(edges.withColumn("stay", F.lit(0.0)).unionByName(stay).withColumnRenamed("a", "host"))
    state, hosts = start.withColumn("arrived", F.col("v")), 0
    while True:
        for _ in range(HOPS_AT_ONCE):
            moved = F.sum(damping * F.col("v") * F.col("w"))
            state = state.join(hops, ["kind", "host"]).groupBy("kind", F.col("b").alias("host")).agg(
                moved.alias("v"), (moved + F.sum(F.col("arrived") * F.col("stay"))).alias("arrived"))
        state = cut_lineage(state.where("arrived > 0"))
        before, (left, hosts) = hosts, state.agg(F.sum("v"), F.count("*")).first()
        if (left or 0.0) < tolerance and hosts == before:
            break
    rank = state.withColumn("v", (1 - damping) * F.col("arrived"))
    value = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("v"))), F.lit(0.0)).alias(kind)
    return rank.groupBy("host").agg(value("trust"), value("distrust"))


def judge_urls(pages: DataFrame, rules: dict[str, str] = RULES, block_share: float = BLOCK_SHARE) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust``, one row per row of ``pages``.

    ``pages`` has ``page_id``, ``url`` and ``html``.  A null URL or one without
    ``://`` has an empty host and path; like every host that neither trust nor
    distrust reaches, it is allowed.
    """
    parsed = pages.select("page_id", _host(F.col("url")).alias("host"), _path(F.col("url")).alias("path"), "html")
    fitting = longest_rule(F.col("host"), F.col("path"), rules)
    judged = parsed.withColumn("fitting", fitting)
    count = lambda verdict: F.sum(F.when(F.col("fitting.verdict") == verdict, 1).otherwise(0)).alias(
        {"allow": "trust", "block": "distrust"}[verdict])
    seeds = judged.where("host <> ''").groupBy("host").agg(count("allow"), count("block"))
    scores = spread(cut_lineage(host_links(parsed)), seeds)
    blocked = F.coalesce(F.col("distrust") > block_share * (F.col("trust") + F.col("distrust")), F.lit(False))
    return judged.drop("html").join(scores, "host", "left").select(
        "page_id", "host", "path", F.col("fitting.rule").alias("rule"),
        F.coalesce("fitting.verdict", F.when(blocked, "block").otherwise("allow")).alias("verdict"), "trust", "distrust")


def url_verdicts_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdicts on the URLs of all pages."""
    return judge_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"))
