"""Learning content: categories, topics, subtopics and resources in curated order, and
batches of content changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tutorgrid.functions import fields as fld
from tutorgrid.functions.ordering import curated_sort_key, with_position_per_key
from tutorgrid.operators.validate import first_failed, content_rules
from tutorgrid.session import cut_lineage
from tutorgrid.sources.requests import body_fields, distinct_requests, query_params
from tutorgrid.sources.tables import read_table

# Columns a full-row update of each entity replaces.
CONTENT_COLUMNS = {
    "topic": {"name": "string", "category_id": "bigint", "sort_order": "int", "is_interview": "boolean"},
    "subtopic": {"name": "string", "topic_id": "bigint", "sort_order": "int"},
    "resource": {"title": "string", "url": "string", "type": "string", "topic_id": "bigint",
                 "subtopic_id": "bigint", "is_interview": "boolean", "sort_order": "int",
                 "solution_code": "string", "solution_github_url": "string"},
}


def _curated(df: DataFrame, parent: str, name: str = "rank") -> DataFrame:
    """Curated position within each parent: explicit sort order, then unset (0), then NULL; then id."""
    return with_position_per_key(df, [parent], [curated_sort_key(F.col("sort_order")).asc_nulls_last(),
                                                F.col("id")], name)


def category_list(categories: DataFrame) -> DataFrame:
    return categories.select("id", "category_name")


def topic_names(topics: DataFrame) -> DataFrame:
    return topics.select("name")


def topics_by_category(topics: DataFrame) -> DataFrame:
    """Topics of each category in curated order: explicit sort order, then unset, then NULL."""
    ranked = _curated(topics, "category_id")
    return ranked.select("category_id", "rank", "id", "name",
                         F.coalesce("sort_order", F.lit(0)).alias("sort_order"), "is_interview")


def subtopics_by_topic(subtopics: DataFrame) -> DataFrame:
    s = subtopics.filter(F.col("topic_id").isNotNull())
    return _curated(s, "topic_id").select("topic_id", "rank", "id", "name",
                                          F.coalesce("sort_order", F.lit(0)).alias("sort_order"))


def resources_by_parent(resources: DataFrame) -> DataFrame:
    """Resources listed under each topic (all of them) and each subtopic, in curated order."""
    parts = []
    for kind, parent in (("topic", "topic_id"), ("subtopic", "subtopic_id")):
        r = _curated(resources.filter(F.col(parent).isNotNull()), parent)
        parts.append(r.select(F.lit(kind).alias("parent_kind"), F.col(parent).alias("parent_id"), "rank", "id",
                              F.coalesce("title", F.lit("")).alias("title"),
                              F.coalesce("url", F.lit("")).alias("url"),
                              F.coalesce("type", F.lit("")).alias("type")))
    return parts[0].unionByName(parts[1])


def _typed(column: str, names: dict[str, str]) -> Column:
    """A command's value of one content column; a resource's name is its ``title``."""
    if column == "name":
        return F.when(F.col("kind") == "resource", fld.raw("title")).otherwise(fld.raw("name"))
    value = {"bigint": fld.long, "int": fld.integer, "boolean": fld.is_true}.get(names[column], fld.raw)(column)
    return F.when(value != 0, value) if column == "subtopic_id" else value


def apply_content_changes(content: DataFrame, cmds: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(content, outcomes)`` after inserts, full updates and deletes of topics, subtopics and resources.

    ``cmds``: request_id, ts, ok, ``kind``, op (``insert``, ``update`` or ``delete``) and
    ``fields``.  Inserts and updates must pass the kind's required-field check.
    All kinds take their ids from one sequence, in (ts, request_id) order.  A row
    can be changed from its insert on, so an id that a client names too early
    changes nothing, like any unknown id.  A valid delete removes the row for
    good; else the last valid update replaces the columns of its kind.
    """
    from tutorgrid.operators.users import next_ids
    kinds = {kind: {"name" if c == "title" else c: t for c, t in columns.items()} for kind, columns in CONTENT_COLUMNS.items()}
    types = {c: t for columns in kinds.values() for c, t in columns.items()}
    reason = F.lit("bad_op")
    for kind in kinds:
        reason = F.when(F.col("kind") == kind, first_failed(content_rules(kind))).otherwise(reason)
    reason = F.when(F.col("op") == "delete", first_failed([("bad_json", ~F.col("ok")), ("id", fld.long("id").isNull())])).when(
        F.col("op").isin("insert", "update"), reason).otherwise(F.lit("bad_op"))
    checked = cut_lineage(cmds.withColumn("reason", reason))
    outcomes = checked.select("request_id", F.col("reason").isNull().alias("accepted"), "reason")
    # Columns of other kinds stay empty.
    own = {c: F.when(F.col("kind").isin(*[kind for kind in kinds if c in kinds[kind]]), _typed(c, types)).cast(t).alias(c)
           for c, t in types.items()}
    valid = checked.filter(F.col("reason").isNull()).select("request_id", "ts", "op", "kind", fld.long("id").alias("id"), *own.values())
    added = cut_lineage(next_ids(content.sparkSession, content, valid.filter(F.col("op") == "insert").drop("id"),
                                 [F.col("ts"), F.col("request_id")], name="id"))
    born = added.select("kind", "id", F.struct("ts", "request_id").alias("born"))
    changes = valid.filter(F.col("op") != "insert").join(born, ["kind", "id"], "left").filter(
        F.col("born").isNull() | (F.struct("ts", "request_id") > F.col("born")))
    last = changes.groupBy("kind", "id").agg(
        F.max(F.struct((F.col("op") == "delete").alias("gone"), "ts", "request_id", *types)).alias("c"))
    rows = content.select("kind", "id", *types).unionByName(added.select("kind", "id", *types)).join(last, ["kind", "id"], "left")
    return rows.filter(~F.coalesce("c.gone", F.lit(False))).select(
        "kind", "id", *[F.when(F.col("c").isNull(), F.col(c)).otherwise(F.col(f"c.{c}")).alias(c) for c in types]), outcomes


def content_writes(log: DataFrame) -> DataFrame:
    """Logged inserts (POST), full updates (PUT) and deletes (DELETE) of topics, subtopics and resources.

    Updates and deletes name their row in the query string; deletes need no body.
    """
    op = F.when(F.col("method") == "POST", "insert").when(F.col("method") == "PUT", "update").otherwise("delete")
    target = F.map_filter(query_params(F.col("query")), lambda key, _: key == "id")
    body = F.map_filter(body_fields(F.col("body")), lambda key, _: key != "id")
    fields = F.when(F.col("op") == "insert", body).when(F.col("op") == "update", F.map_concat(body, target)).otherwise(target)
    routes = F.col("method").isin("POST", "PUT", "DELETE") & F.col("path").isin(*[f"/{kind}s" for kind in CONTENT_COLUMNS])
    return (distinct_requests(log.filter(routes)).withColumn("op", op)
            .select("request_id", "ts", "op", F.regexp_extract("path", "^/(.*)s$", 1).alias("kind"), fields.alias("fields"))
            .withColumn("ok", F.col("fields").isNotNull()))


def catalogue(content: DataFrame, entity: str) -> DataFrame:
    """The rows of one entity of the content table, with the entity's own columns."""
    named = content.filter(F.col("kind") == entity).withColumn("title", F.col("name"))
    return named.select("id", *CONTENT_COLUMNS[entity])


# -- jobs over a snapshot folder ------------------------------------------------------------

def apply_content_changes_job(spark: SparkSession, root: str) -> DataFrame:
    """Topics, subtopics and resources after all logged content writes, keyed by kind and id."""
    changed, _ = apply_content_changes(read_table(spark, root, "content"), content_writes(read_table(spark, root, "write_requests")))
    return changed.filter(F.col("kind") != "category")
