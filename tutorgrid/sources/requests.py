"""The HTTP access log as data: deduplicated requests, query maps and command bodies.

The raw log may deliver a line twice (exact copies share ``request_id``) and
carries query strings and JSON bodies as text.  Everything here is a column
expression or a key-based deduplication, so it runs where the rows are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tutorgrid.functions.ordering import with_ordinal
from tutorgrid.functions.text import quote_numbers

# camelCase aliases that clients send for snake_case keys; the snake_case key wins.
KEY_ALIASES = {"slotId": "slot_id", "courseId": "course_id", "subtopicId": "subtopic_id",
               "topicId": "topic_id"}


def distinct_requests(api: DataFrame) -> DataFrame:
    """One row per ``request_id``; repeated deliveries are exact copies."""
    return api.dropDuplicates(["request_id"])


def route_requests(api: DataFrame, method: str, path: str) -> DataFrame:
    """Distinct requests of one route; the filter reaches the Parquet scan."""
    return distinct_requests(api.filter((F.col("method") == method) & (F.col("path") == path)))


def query_params(query: Column) -> Column:
    """Decode a raw query string into ``map<string,string>``.

    Pairs split at the first ``=``; keys and values are URL-decoded (``+`` is a
    space); a pair without ``=``, with an empty key, or that fails to decode is
    skipped; when a key repeats the last pair wins.  NULL gives an empty map.
    """
    pairs = F.split(F.coalesce(query, F.lit("")), "&")
    kv = F.transform(
        F.filter(pairs, lambda p: p.contains("=") & ~p.startswith("=")),
        lambda p: F.struct(
            F.try_url_decode(F.substring_index(p, "=", 1)).alias("k"),
            F.try_url_decode(F.substring(p, F.instr(p, "=") + 1, 1 << 30)).alias("v")))
    decoded = F.filter(kv, lambda e: e["k"].isNotNull() & e["v"].isNotNull())
    last_wins = F.filter(
        decoded,
        lambda e, i: ~F.exists(F.slice(decoded, i + 2, F.size(decoded)), lambda x: x["k"] == e["k"]))
    return F.map_from_entries(last_wins)


def body_fields(body: Column, aliases: bool = True) -> Column:
    """Top-level keys of a JSON object body as text, or NULL when unusable.

    Strings come unquoted, numbers as written, booleans as text, arrays and objects as
    compact JSON in their written key order, JSON null as NULL.  A body that is
    not a JSON object (bad text, truncated, an array or scalar) or that repeats
    a key gives NULL (checked with ``try_parse_json``, which refuses all of
    these).  camelCase aliases are renamed only when the snake_case key is
    absent, and not at all without ``aliases``.
    """
    usable = F.try_parse_json(body).try_cast("map<string,string>").isNotNull()
    read = F.from_json(body, "map<string,string>")
    # Reading a number as text rewrites some (1e2, 0.10), so bodies that may have such a number are read with it in quotes.
    written = F.from_json(quote_numbers(body), "map<string,string>")
    exact = F.transform_values(read, lambda k, v: F.when(v.startswith("{") | v.startswith("["), v).otherwise(written[k]))
    parsed = F.when(usable, F.when(body.rlike(r"[0-9][.eE]"), exact).otherwise(read))
    return _rename_aliases(parsed) if aliases else parsed


def body_flags(body: Column) -> Column:
    """Top-level keys of a JSON object body whose value is a JSON boolean."""
    values = F.try_parse_json(body).try_cast("map<string,variant>")
    flags = F.map_filter(values, lambda _, v: F.schema_of_variant(v) == "BOOLEAN")
    return _rename_aliases(F.transform_values(flags, lambda _, v: v.try_cast("boolean")))


def _rename_aliases(parsed: Column) -> Column:
    def rename(k: Column, _v: Column) -> Column:
        out = k
        for alias, name in KEY_ALIASES.items():
            out = F.when((k == alias) & ~F.map_contains_key(parsed, F.lit(name)), F.lit(name)).otherwise(out)
        return out

    return F.transform_keys(parsed, rename)


def commands(api: DataFrame, method: str, path: str, aliases: bool = True) -> DataFrame:
    """Command requests of one route with parsed ``fields`` and ``ok``.

    Columns: request_id, ts, user_id, query, fields, flags (JSON booleans), ok.  Commands apply one at
    a time in (ts, request_id) order.
    """
    return (route_requests(api, method, path)
            .select("request_id", "ts", "user_id", "query",
                    body_fields(F.col("body"), aliases).alias("fields"), body_flags(F.col("body")).alias("flags"))
            .withColumn("ok", F.col("fields").isNotNull()))


def command_ingest(api: DataFrame) -> DataFrame:
    """Every command body as typed rows: request_id, seq, route, user_id, fields, ok.

    ``seq`` numbers all distinct requests by (ts, request_id) from 1; it is
    computed as a distributed ordinal, never in a single task.
    """
    reqs = distinct_requests(api).select("request_id", "ts", "method", "path", "user_id", "body")
    numbered = with_ordinal(reqs, [F.col("ts"), F.col("request_id")], name="seq", dtype="bigint")
    return (numbered.filter(F.col("body").isNotNull())
            .select("request_id", "seq",
                    F.concat_ws(" ", "method", "path").alias("route"),
                    "user_id", body_fields(F.col("body")).alias("fields"))
            .withColumn("ok", F.col("fields").isNotNull()))
