"""The learning assistant: message counts, daily quotas, chat threads, token usage,
explanation triage, prompt datasets, response parsing, the explanation cache and
its backfill.

Prompt wording is ours.  Requests follow the public ``generateContent``
request shape: ``system_instruction`` plus a list of ``contents`` turns.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.fs as pyfs
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tutorgrid import SNAPSHOT_AS_OF
from tutorgrid.functions import fields as fld
from tutorgrid.functions.folds import fold_sorted_groups
from tutorgrid.functions.text import as_int, is_blank, utc_date, utc_hour
from tutorgrid.operators.content import catalogue
from tutorgrid.operators.users import setting_changes
from tutorgrid.operators.validate import first_failed
from tutorgrid.session import cut_lineage, new_work_dir
from tutorgrid.sources.requests import commands
from tutorgrid.sources.tables import read_table, read_tables, write_table

RESOURCE_TYPES = ["solution", "topic", "subtopic"]
DEFAULT_DAILY_LIMIT = 10
DAILY_LIMIT_SETTING = "daily_message_limit"
#: So many model calls are stored together.
CALLS_AT_ONCE = 50

# Prompt templates (our own wording).
SOLUTION_PROMPT = ("Explain the following solution to a student preparing for programming contests. "
                   "Describe the idea, why it is correct and its time complexity.\n\nProblem: %s\n\nCode:\n%s")
TOPIC_PROMPT = ("Give a student a clear introduction to the topic '%s' within '%s': the key ideas, when to "
                "use them and a small worked example.")
DEFAULT_CONTEXT = "competitive programming"
FOLLOWUP_SYSTEM = ("You are a patient tutor. Answer follow-up questions about this explanation, "
                   "which the student has already read:\n\n%s")
FOLLOWUP_SUFFIX = "\n\n(Answer briefly, in a few sentences.)"


def daily_message_counts(messages: DataFrame) -> DataFrame:
    """Stored questions (role exactly ``user``) per user and UTC day."""
    q = messages.filter((F.col("role") == "user") & F.col("user_id").isNotNull())
    return (q.groupBy("user_id", utc_date(F.col("created_at")).alias("day"))
            .agg(F.count(F.lit(1)).alias("sent")))


def followup_rules() -> list[tuple[str, Column]]:
    type_raw = fld.raw("type")
    rid = fld.long("id")
    return [("bad_json", ~F.col("ok")), ("unauthenticated", F.col("user_id").isNull()),
            ("missing", is_blank(type_raw) | is_blank(fld.raw("message")) | rid.isNull() | (rid == 0)),
            ("bad_type", ~type_raw.isin(*RESOURCE_TYPES))]


def limit_in_force(attempts: DataFrame, changes: DataFrame, default: int = DEFAULT_DAILY_LIMIT) -> DataFrame:
    """Add ``limit``, the daily limit when each attempt was made, and ``limit_since``, when it was set.

    ``changes`` (``ts``, ``request_id``, ``value``) are the writes of the setting;
    a value that isn't a whole number means ``default``, which also holds before
    the first write.  Only the writes of an attempt's own day are looked through:
    the last one of the days before is carried over, one row for each day.
    """
    own = changes.select(utc_date(F.col("ts")).alias("day"), F.struct(
        "ts", "request_id", F.coalesce(as_int(F.col("value")), F.lit(default)).alias("limit")).alias("change"))
    per_day = own.groupBy("day").agg(F.sort_array(F.collect_list("change")).alias("writes"))
    days = attempts.select(utc_date(F.col("ts")).alias("day")).unionAll(own.select("day")).distinct()
    # This window has one row for each day of the log.
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.join(per_day, "day", "left").withColumn("carried", F.last(F.get("writes", F.size("writes") - 1), True).over(before))
    earlier = F.filter("writes", lambda w: F.struct(w["ts"], w["request_id"]) < F.struct("ts", "request_id"))
    latest = F.coalesce(F.get(earlier, F.size(earlier) - 1), F.col("carried"))
    return (attempts.withColumn("day", utc_date(F.col("ts"))).join(carried, "day", "left").withColumn("_latest", latest)
            .withColumn("limit", F.coalesce("_latest.limit", F.lit(default))).withColumn("limit_since", F.col("_latest.ts"))
            .drop("day", "writes", "carried", "_latest"))


def stored_before(attempts: DataFrame, messages: DataFrame) -> DataFrame:
    """``request_id`` and ``used``: the user's stored questions of the day that are older than each attempt.

    The count is split by hour so that a busy user's day is spread over up to 24
    tasks: turns of the earlier hours of the day come from a small per-hour
    aggregate (a prefix sum over at most 24 rows per user and day), and turns
    earlier in the same hour from a running sum over the union of turns and
    attempts of that hour, ordered by time with attempts before turns of the
    same instant.  No attempt is paired with the turns of its day.
    """
    checked = attempts.select("request_id", F.col("ts").alias("t"), "user_id", F.lit(0).alias("is_turn"))
    turns = messages.filter((F.col("role") == "user") & F.col("user_id").isNotNull()).select(
        F.lit(None).cast("bigint").alias("request_id"), F.col("created_at").alias("t"), "user_id",
        F.lit(1).alias("is_turn"))
    both = (checked.unionByName(turns).withColumn("day", utc_date(F.col("t")))
            .withColumn("hour", utc_hour(F.col("t"))))
    per_hour = (turns.select("user_id", utc_date(F.col("t")).alias("day"), utc_hour(F.col("t")).alias("h"))
                .groupBy("user_id", "day", "h").agg(F.count(F.lit(1)).alias("n")))
    # Each hour's count is added to every later hour of the same day (at most 23 rows each).
    earlier = (per_hour.select("user_id", "day", "n",
                               F.explode(F.sequence(F.col("h") + 1, F.greatest(F.col("h") + 1, F.lit(23))))
                               .alias("hour"))
               .filter(F.col("hour") <= 23)
               .groupBy("user_id", "day", "hour").agg(F.sum("n").alias("earlier_hours")))
    w = (Window.partitionBy("user_id", "day", "hour").orderBy("t", "is_turn", "request_id")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    in_hour = both.withColumn("same_hour", F.sum("is_turn").over(w)).filter(F.col("is_turn") == 0)
    return (in_hour.join(earlier, ["user_id", "day", "hour"], "left")
            .select("request_id", (F.col("same_hour") + F.coalesce("earlier_hours", F.lit(0)))
                    .cast("bigint").alias("used")))


def daily_quota(attempts: DataFrame, messages: DataFrame, limit: int = DEFAULT_DAILY_LIMIT,
                changes: DataFrame | None = None) -> DataFrame:
    """Whether each logged follow-up is admitted under the user's daily limit.

    Only stored questions count: for each attempt, the user's stored ``user``
    turns of that UTC day created strictly before the attempt.  With ``changes``
    (see ``limit_in_force``) the limit is the one in force at the attempt, and
    ``limit`` the default.
    """
    a = attempts.select("request_id", "ts", "user_id", first_failed(followup_rules()).alias("early"))
    a = a.withColumn("limit", F.lit(limit)) if changes is None else limit_in_force(a, changes, limit)
    out = a.join(stored_before(a.filter(F.col("early").isNull()), messages), "request_id", "left")
    reason = F.coalesce(F.col("early"), F.when(F.col("used") >= F.col("limit"), F.lit("quota")))
    return out.select("request_id", "user_id", reason.isNull().alias("admitted"), reason.alias("reason"), "used")


def _store_until_limit(day: pd.DataFrame) -> pd.DataFrame:
    """Store one user's questions of a day in turn while fewer than the limit are stored."""
    stored, kept = 0, []
    for request_id, used, limit in zip(day["request_id"], day["used"], day["limit"], strict=True):
        if used + stored < limit:
            stored += 1
            kept.append(request_id)
    return pd.DataFrame({"request_id": pd.Series(kept, dtype="int64")})


def answer_followups(questions: DataFrame, answers: DataFrame, cache: DataFrame, messages: DataFrame,
                     limit: int = DEFAULT_DAILY_LIMIT, changes: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """``(outcomes, exchanges)`` of all logged follow-ups, as if handled one at a time.

    A question that gets stored uses up the user's quota, so it can refuse later ones.
    It is stored when the quota admits it, an explanation is cached and the
    model answered well.  ``answers`` are raw responses (``response_id``,
    ``status``, ``body``, ``request_id``, ``received_at``); the first good one of
    a question counts.  ``outcomes`` has ``request_id``, ``user_id``, ``stored``
    and ``reason``: those of ``daily_quota``, then ``not_cached``, then ``no_answer``.

    Among questions that would be stored with quota to spare, none beyond the
    first ``limit`` under one setting can be stored, so only those are gone
    through in turn, however many a user sends.
    """
    q = questions.select("request_id", "ts", "user_id", fld.raw("type").alias("resource_type"), fld.long("id").alias("resource_id"),
                         fld.raw("message").alias("question"), first_failed(followup_rules()).alias("early"))
    q = (q.withColumns({"limit": F.lit(limit), "limit_since": F.lit(None).cast("timestamp")}) if changes is None
         else limit_in_force(q, changes, limit))
    good = extract_responses(answers.filter(F.col("request_id").isNotNull()), "request_id", "received_at").filter(
        F.col("reason").isNull())
    first = good.groupBy("request_id").agg(F.min(F.struct("received_at", "response_id", "text")).alias("a")).select(
        "request_id", F.col("a.text").alias("answer"))
    cached = cache.select("resource_type", "resource_id").distinct().withColumn("cached", F.lit(True))
    q = (q.join(stored_before(q.filter(F.col("early").isNull()), messages), "request_id", "left")
         .join(first, "request_id", "left").join(cached, ["resource_type", "resource_id"], "left")
         .withColumn("day", utc_date(F.col("ts"))))
    q = cut_lineage(q.withColumn("eligible", F.col("early").isNull() & F.col("cached").isNotNull() & F.col("answer").isNotNull()))
    place = F.row_number().over(Window.partitionBy("user_id", "day", "limit_since").orderBy("ts", "request_id"))
    candidates = q.filter("eligible").select("request_id", "ts", "user_id", "day", "limit_since", "used", "limit").withColumn(
        "place", place).filter(F.col("place") <= F.col("limit")).withColumn("user_day", F.concat_ws(" ", "user_id", "day"))
    stored = fold_sorted_groups(candidates.select("user_day", "ts", "request_id", "used", "limit"), "user_day",
                                ["ts", "request_id"], _store_until_limit, "request_id bigint").withColumn("stored", F.lit(True))
    done = cut_lineage(q.join(stored, "request_id", "left").withColumn("stored", F.coalesce("stored", F.lit(False))))
    earlier = Window.partitionBy("user_id", "day").orderBy("ts", "request_id").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.coalesce(F.sum(F.col("stored").cast("int")).over(earlier), F.lit(0))
    reason = first_failed([("quota", F.col("used") + F.col("fresh") >= F.col("limit")), ("not_cached", F.col("cached").isNull()),
                           ("no_answer", F.col("answer").isNull())])
    valid = done.filter(F.col("early").isNull()).withColumn("fresh", fresh).select("request_id", "user_id", "stored", reason.alias("reason"))
    outcomes = valid.unionByName(done.filter(F.col("early").isNotNull()).select(
        "request_id", "user_id", "stored", F.col("early").alias("reason")))
    return outcomes, done.filter("stored").select(
        "request_id", "ts", "user_id", "resource_type", "resource_id", "question", "answer")


def chat_history(messages: DataFrame) -> DataFrame:
    """Every thread ``(user_id, resource_type, resource_id)`` with its turns in id order."""
    return (messages.groupBy("user_id", "resource_type", "resource_id")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.sort_array(F.collect_list(F.struct("id", "role", "content", "created_at"))).alias("turns")))


def token_usage_total(usage: DataFrame) -> DataFrame:
    agg = usage.agg(F.sum("total_tokens").alias("t"), F.sum("thoughts_tokens").alias("h"))
    return agg.select(F.coalesce("t", F.lit(0)).cast("bigint").alias("total_tokens"),
                      F.coalesce("h", F.lit(0)).cast("bigint").alias("thoughts_tokens"))


def token_usage_by_user(users: DataFrame, usage: DataFrame) -> DataFrame:
    """Every user with their token sums (0 when none), largest first.

    Usage is aggregated per user before the join (anonymous calls dropped
    first), so the join sees one row per user.
    """
    from tutorgrid.functions.ordering import with_ordinal
    per = (usage.filter(F.col("user_id").isNotNull()).groupBy("user_id")
           .agg(F.sum("total_tokens").alias("t"), F.sum("thoughts_tokens").alias("h")))
    rows = (users.select("id", "email", "name").join(per, users["id"] == per["user_id"], "left")
            .select("id", "email", "name", F.coalesce("t", F.lit(0)).cast("bigint").alias("total_tokens"),
                    F.coalesce("h", F.lit(0)).cast("bigint").alias("thoughts_tokens")))
    return with_ordinal(rows, [F.col("total_tokens").desc(), F.col("id").desc()], name="pos")


def explanation_triage(requests: DataFrame, cache: DataFrame, users: DataFrame) -> DataFrame:
    """Decide per logged explanation request: hit, generate, or a refusal."""
    admins = users.filter(F.lower(F.col("role")) == "admin").select(F.col("id").alias("_admin"))
    r = requests.select("request_id", "user_id", "ok", fld.raw("type").alias("resource_type"),
                        fld.long("id").alias("resource_id"), fld.json_true("regenerate").alias("regen"))
    keys = cache.select("resource_type", "resource_id").distinct().withColumn("cached", F.lit(True))
    r = (r.join(keys, ["resource_type", "resource_id"], "left")
         .join(admins, r["user_id"] == admins["_admin"], "left"))
    cached = F.coalesce(F.col("cached"), F.lit(False))
    decision = first_failed([
        ("bad_request", ~F.col("ok") | ~F.coalesce("resource_type", F.lit("")).isin(*RESOURCE_TYPES)
         | F.col("resource_id").isNull() | (F.col("resource_id") <= 0)),
        ("hit", cached & ~F.col("regen")),
        ("unauthorized", F.col("user_id").isNull() & ((F.col("resource_type") == "solution") | cached)),
        ("forbidden", cached & F.col("_admin").isNull()),
    ])
    return r.select("request_id", "resource_type", "resource_id",
                    F.coalesce(decision, F.lit("generate")).alias("decision"))


def explanation_context(resources: DataFrame, topics: DataFrame, subtopics: DataFrame,
                        categories: DataFrame) -> DataFrame:
    """One row per solution, topic and subtopic: its name and context.

    Solutions carry title and code (refused when the code is blank); topics
    their category name; subtopics their topic name.  A missing parent leaves
    the context NULL.
    """
    sol = resources.select(F.lit("solution").alias("resource_type"), F.col("id").alias("resource_id"),
                           F.col("title").alias("name"), F.lit(None).cast("string").alias("context"),
                           F.col("solution_code").alias("code"),
                           F.when(is_blank(F.col("solution_code")), F.lit("no_code")).alias("reason"))
    cats = categories.select(F.col("id").alias("category_id"), F.col("category_name").alias("context"))
    top = topics.join(cats, "category_id", "left").select(
        F.lit("topic").alias("resource_type"), F.col("id").alias("resource_id"), "name", "context",
        F.lit(None).cast("string").alias("code"), F.lit(None).cast("string").alias("reason"))
    tops = topics.select(F.col("id").alias("topic_id"), F.col("name").alias("context"))
    sub = subtopics.join(tops, "topic_id", "left").select(
        F.lit("subtopic").alias("resource_type"), F.col("id").alias("resource_id"), "name", "context",
        F.lit(None).cast("string").alias("code"), F.lit(None).cast("string").alias("reason"))
    return sol.unionByName(top).unionByName(sub)


def _user_turn(text: Column) -> Column:
    return F.struct(F.lit("user").alias("role"), F.array(F.struct(text.alias("text"))).alias("parts"))


def explanation_prompts(context: DataFrame) -> DataFrame:
    """A model request per explainable item (refused items are left out)."""
    ok = context.filter(F.col("reason").isNull())
    text = F.when(F.col("resource_type") == "solution",
                  F.format_string(SOLUTION_PROMPT, F.col("name"), F.col("code"))).otherwise(
        F.format_string(TOPIC_PROMPT, F.col("name"), F.coalesce(F.col("context"), F.lit(DEFAULT_CONTEXT))))
    request = F.to_json(F.struct(F.array(_user_turn(text)).alias("contents")))
    return ok.select("resource_type", "resource_id", request.alias("request_json"))


def followup_prompts(questions: DataFrame, quota: DataFrame, cache: DataFrame, messages: DataFrame
                     ) -> DataFrame:
    """The model request for each follow-up, or the reason it is refused.

    Refusals: the quota reasons, then ``not_cached`` when no explanation is
    cached.  The cached explanation becomes the system text; the thread's
    stored turns follow in id order with ``model``/``assistant`` (any case)
    mapped to ``model`` and all other roles to ``user``; the new question goes
    last with a brevity suffix.
    """
    q = questions.select("request_id", "user_id", fld.raw("type").alias("resource_type"),
                         fld.long("id").alias("resource_id"), fld.raw("message").alias("message"))
    q = q.join(quota.select("request_id", F.col("reason").alias("quota_reason")), "request_id")
    c = cache.select("resource_type", "resource_id", F.col("content").alias("explanation"))
    hist = chat_history(messages).select("user_id", "resource_type", "resource_id", "turns")
    j = (q.join(c, ["resource_type", "resource_id"], "left")
         .join(hist, ["user_id", "resource_type", "resource_id"], "left"))
    reason = F.coalesce(F.col("quota_reason"), F.when(F.col("explanation").isNull(), F.lit("not_cached")))
    mapped = F.transform(F.coalesce(F.col("turns"), F.array()), lambda t: F.struct(
        F.when(F.lower(t["role"]).isin("model", "assistant"), F.lit("model")).otherwise(F.lit("user")).alias("role"),
        F.array(F.struct(t["content"].alias("text"))).alias("parts")))
    contents = F.array_append(mapped, _user_turn(F.concat(F.col("message"), F.lit(FOLLOWUP_SUFFIX))))
    request = F.to_json(F.struct(
        F.struct(F.array(F.struct(F.format_string(FOLLOWUP_SYSTEM, F.col("explanation")).alias("text")))
                 .alias("parts")).alias("system_instruction"),
        contents.alias("contents")))
    return j.select("request_id", "user_id", "resource_type", "resource_id",
                    F.when(reason.isNull(), request).alias("request_json"), reason.alias("reason"))


RESPONSE_SCHEMA = ("struct<candidates:array<struct<content:struct<parts:array<struct<text:string>>>>>,"
                   "usageMetadata:struct<totalTokenCount:bigint,thoughtsTokenCount:bigint>>")


def extract_responses(responses: DataFrame, *keep: str) -> DataFrame:
    """Answer text and token counts from raw responses ``(response_id, status, body)``, with the columns to ``keep``.

    The answer is the first part of the first candidate; token counts default
    to 0.  A non-200 status, unparseable body or a response without parts is
    refused (``reason``) and logs no usage.
    """
    parsed = responses.withColumn("r", F.from_json("body", RESPONSE_SCHEMA))
    text = F.get(F.get(F.col("r.candidates"), 0)["content"]["parts"], 0)["text"]
    reason = first_failed([("http_status", F.col("status") != 200), ("bad_body", F.try_parse_json(F.col("body")).isNull()),
                           ("no_parts", text.isNull())])
    return parsed.select(
        "response_id", *keep, reason.alias("reason"), F.when(reason.isNull(), text).alias("text"),
        F.when(reason.isNull(), F.coalesce(F.col("r.usageMetadata.totalTokenCount"), F.lit(0)))
        .cast("int").alias("total_tokens"),
        F.when(reason.isNull(), F.coalesce(F.col("r.usageMetadata.thoughtsTokenCount"), F.lit(0)))
        .cast("int").alias("thoughts_tokens"))


def upsert_explanations(cache: DataFrame, new: DataFrame) -> DataFrame:
    """Upsert ``(resource_type, resource_id, content, updated_at)``; the latest write of a key wins."""
    latest = (new.groupBy("resource_type", "resource_id")
              .agg(F.max(F.struct("updated_at", "content")).alias("w"))
              .select("resource_type", "resource_id", F.col("w.content").alias("content"),
                      F.col("w.updated_at").alias("updated_at")))
    kept = cache.join(latest, ["resource_type", "resource_id"], "left_anti")
    return kept.unionByName(latest)


def append_chat_turns(messages: DataFrame, exchanges: DataFrame) -> DataFrame:
    """Append each exchange ``(request_id, ts, user_id, resource_type, resource_id, question, answer)``
    as a ``user`` row then a ``model`` row with ids above every stored id, in (ts, request_id) order."""
    from tutorgrid.functions.ordering import with_ordinal
    top = messages.agg(F.max("id").alias("m")).first()["m"] or 0
    numbered = with_ordinal(exchanges, [F.col("ts"), F.col("request_id")], name="_k", dtype="bigint")
    rows = numbered.select(
        "user_id", "resource_type", "resource_id", F.col("ts").alias("created_at"),
        F.posexplode(F.array(F.struct(F.lit("user").alias("role"), F.col("question").alias("content")),
                             F.struct(F.lit("model").alias("role"), F.col("answer").alias("content")))),
        "_k")
    # Two rows per exchange: a stride of 2 above the previous maximum keeps ids increasing.
    new = rows.select(((F.col("_k") - 1) * 2 + F.lit(int(top)) + 1 + F.col("pos"))
                      .alias("id"), "user_id", "resource_type", "resource_id", F.col("col.role").alias("role"),
                      F.col("col.content").alias("content"), "created_at")
    return messages.unionByName(new)


def call_once(requests: DataFrame, generate: Callable[[pd.DataFrame], pd.DataFrame], ledger: str,
              partitions: int | None = None) -> DataFrame:
    """Raw responses (``status``, ``body``) to ``requests``, each of which is answered once.

    ``generate`` gets some rows of ``requests`` and returns a ``status`` and a
    ``body`` for each.  The answers of every ``CALLS_AT_ONCE`` calls are stored
    in the folder ``ledger`` before the next calls are made, under a name that
    follows from their keys.  A retried task finds them there, and a repeated
    run asks only for what the ledger lacks.  ``ledger`` must be reachable from
    all executors and serve one set of requests.  Only calls that were under
    way when a task was lost are made again.
    """
    spark, keys = requests.sparkSession, ["resource_type", "resource_id"]
    columns = f"resource_type string, resource_id {dict(requests.dtypes)['resource_id']}, status int, body string"

    def answered() -> DataFrame:
        # An ignored folder that doesn't exist yet reads as an empty ledger.
        return spark.read.schema(columns).option("ignoreMissingFiles", "true").parquet(ledger)

    pyfs.FileSystem.from_uri(ledger)[0].create_dir(pyfs.FileSystem.from_uri(ledger)[1], recursive=True)
    open_ = requests.dropDuplicates(keys).join(answered(), keys, "left_anti")
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, folder = pyfs.FileSystem.from_uri(ledger)
        for batch in batches:
            for at in range(0, len(batch), CALLS_AT_ONCE):
                own = batch.iloc[at:at + CALLS_AT_ONCE].reset_index(drop=True)
                name = hashlib.sha256(own[keys].to_json().encode()).hexdigest()
                target = f"{folder}/{name}.parquet"
                if files.get_file_info(target).type == pyfs.FileType.NotFound:
                    out = own[keys].assign(status=0, body=None)
                    out[["status", "body"]] = generate(own)[["status", "body"]].to_numpy()
                    table = pa.Table.from_pandas(out, pa.schema([
                        ("resource_type", pa.string()), ("resource_id", pa.int64()), ("status", pa.int32()), ("body", pa.string())]),
                        preserve_index=False)
                    # Written under a hidden name first, so a reader never sees half a file.
                    hidden = f"{folder}/.{name}-{uuid.uuid4().hex}"
                    pq.write_table(table, hidden, filesystem=files)
                    files.move(hidden, target)
                yield pd.DataFrame({"n": [len(own)]})

    open_.repartition(n, *keys).sortWithinPartitions(*keys).mapInPandas(call, "n int").agg(F.sum("n")).collect()
    return answered().join(requests.select(*keys).distinct(), keys, "left_semi")


def explanation_backfill(prompts: DataFrame, cache: DataFrame, generate: Callable[[pd.DataFrame], pd.DataFrame],
                         as_of, ledger: str | None = None, regenerate: bool = False, partitions: int | None = None
                         ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(cache, usage, rejects)`` after generating explanations for every cache miss.

    Misses are prompts without a cached explanation (every prompt when
    ``regenerate``).  ``generate`` answers them as described in ``call_once``; give
    the same ``ledger`` again to repeat a run that failed.
    """
    ledger = ledger or new_work_dir(prompts.sparkSession, "explanation_calls")
    misses = prompts if regenerate else prompts.join(cache, ["resource_type", "resource_id"], "left_anti")
    raw = call_once(misses, generate, ledger, partitions)
    parsed = cut_lineage(extract_responses(raw.withColumn("response_id", F.lit(None).cast("bigint")), "resource_type", "resource_id"))
    good = parsed.filter(F.col("reason").isNull())
    new = good.select("resource_type", "resource_id", F.col("text").alias("content"),
                      F.lit(as_of).cast("timestamp").alias("updated_at"))
    usage = good.select(F.lit(None).cast("bigint").alias("user_id"), "resource_type", "resource_id",
                        "total_tokens", "thoughts_tokens", F.lit(as_of).cast("timestamp").alias("ts"))
    rejects = parsed.filter(F.col("reason").isNotNull()).select("resource_type", "resource_id", "reason")
    return upsert_explanations(cache, new), usage, rejects


def cached_explanations(texts: DataFrame) -> DataFrame:
    """The cache of generated explanations among the stored model texts."""
    return texts.filter(F.col("kind") == "explanation").select(
        "resource_type", "resource_id", F.col("body").alias("content"), "updated_at")


def raw_responses(texts: DataFrame) -> DataFrame:
    """The raw answers of the model service among the stored model texts."""
    return texts.filter(F.col("kind") == "response").select(
        F.col("id").alias("response_id"), "request_id", "resource_type", "resource_id", F.col("status_code").alias("status"), "body",
        F.col("updated_at").alias("received_at"))


# -- jobs over a snapshot folder ------------------------------------------------------------

def daily_message_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_message_counts(read_table(spark, root, "ai_followup_messages"))


def daily_quota_job(spark: SparkSession, root: str, limit: int = DEFAULT_DAILY_LIMIT) -> DataFrame:
    t = read_tables(spark, root, "api_requests", "ai_followup_messages")
    return daily_quota(commands(t["api_requests"], "POST", "/ai/followup"), t["ai_followup_messages"], limit)


def chat_history_job(spark: SparkSession, root: str) -> DataFrame:
    return chat_history(read_table(spark, root, "ai_followup_messages"))


def explanation_context_job(spark: SparkSession, root: str) -> DataFrame:
    content = read_table(spark, root, "content")
    categories = content.filter(F.col("kind") == "category").select("id", F.col("name").alias("category_name"))
    return explanation_context(catalogue(content, "resource"), catalogue(content, "topic"),
                               catalogue(content, "subtopic"), categories)


def explanation_prompts_job(spark: SparkSession, root: str) -> DataFrame:
    return explanation_prompts(explanation_context_job(spark, root))


def followup_prompts_job(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, "api_requests", "ai_followup_messages", "ai_texts")
    questions = commands(t["api_requests"], "POST", "/ai/followup")
    return followup_prompts(questions, daily_quota(questions, t["ai_followup_messages"]), cached_explanations(t["ai_texts"]),
                            t["ai_followup_messages"])


def extract_responses_job(spark: SparkSession, root: str) -> DataFrame:
    return extract_responses(raw_responses(read_table(spark, root, "ai_texts")))


def upsert_explanations_job(spark: SparkSession, root: str) -> DataFrame:
    """The cache after every good explanation that was received for an item, not for a question."""
    texts = read_table(spark, root, "ai_texts")
    answers = extract_responses(raw_responses(texts).filter(F.col("request_id").isNull()), "resource_type", "resource_id", "received_at")
    return upsert_explanations(cached_explanations(texts), answers.filter(F.col("reason").isNull()).select(
        "resource_type", "resource_id", F.col("text").alias("content"), F.col("received_at").alias("updated_at")))


def recorded_answers(calls: pd.DataFrame) -> pd.DataFrame:
    """A generator that replays answers given with the calls; a call without one finds the service unavailable."""
    return pd.DataFrame({"status": calls["status"].fillna(503).astype("int32"), "body": calls["body"]})


def explanation_backfill_job(spark: SparkSession, root: str) -> DataFrame:
    """Fill the cache for the whole catalogue from the model's recorded answers; an item's first answer is replayed."""
    texts = read_table(spark, root, "ai_texts")
    first = (raw_responses(texts).filter(F.col("request_id").isNull()).groupBy("resource_type", "resource_id")
             .agg(F.min(F.struct("received_at", "response_id", "status", "body")).alias("a"))
             .select("resource_type", "resource_id", "a.status", "a.body"))
    prompts = explanation_prompts_job(spark, root).join(first, ["resource_type", "resource_id"], "left")
    out = new_work_dir(spark, "explanation_backfill")
    cache, usage, rejects = explanation_backfill(prompts, cached_explanations(texts), recorded_answers, SNAPSHOT_AS_OF, f"{out}/ledger")
    write_table(cache, out, "ai_explanations")
    write_table(usage, out, "ai_usage_log")
    write_table(rejects, out, "rejects")
    return spark.read.parquet(f"{out}/ai_explanations.parquet")


def append_chat_turns_job(spark: SparkSession, root: str) -> DataFrame:
    """All chat turns after the logged follow-ups, under the daily limits that admins set meanwhile."""
    t = read_tables(spark, root, "api_requests", "users", "ai_followup_messages", "ai_texts")
    changes = setting_changes(commands(t["api_requests"], "PUT", "/admin/ai/settings", aliases=False), t["users"], DAILY_LIMIT_SETTING)
    outcomes, exchanges = answer_followups(
        commands(t["api_requests"], "POST", "/ai/followup"), raw_responses(t["ai_texts"]), cached_explanations(t["ai_texts"]),
        t["ai_followup_messages"], changes=changes)
    out = new_work_dir(spark, "append_chat_turns")
    write_table(outcomes, out, "outcomes")
    write_table(append_chat_turns(t["ai_followup_messages"], exchanges), out, "ai_followup_messages")
    return spark.read.parquet(f"{out}/ai_followup_messages.parquet")
