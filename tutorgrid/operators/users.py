"""Users: profile decoding, sign-up import, profile patches, login sessions and request
attribution, resource suggestions and their moderation."""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tutorgrid.functions import fields as fld
from tutorgrid.functions.ordering import mark_first, with_ordinal
from tutorgrid.functions.text import is_blank, jtrim, quote_numbers
from tutorgrid.operators.validate import first_failed, validate_content
from tutorgrid.session import cut_lineage, new_work_dir
from tutorgrid.sources.requests import body_fields, commands, distinct_requests, route_requests
from tutorgrid.sources.tables import read_table, read_tables, write_table

PROGRESS_LISTS = ["completed_topics", "completed_subtopics", "solved_resources"]
SESSION_DAYS = 7


def decode_list(text: Column) -> Column:
    """A JSON list kept as text: [] when NULL or blank, its elements as text, NULL when not a list."""
    usable = F.try_parse_json(text).try_cast("array<string>").isNotNull()
    parsed = F.when(usable, F.from_json(quote_numbers(text), "array<string>"))
    return F.when(is_blank(text), F.array().cast("array<string>")).otherwise(parsed)


def user_progress(users: DataFrame) -> DataFrame:
    return users.select(
        "id", F.coalesce("name", F.lit("")).alias("name"), F.coalesce("institute", F.lit("")).alias("institute"),
        F.coalesce("solutions_contributed", F.lit(0)).cast("int").alias("solutions_contributed"),
        *[decode_list(F.col(c)).alias(c) for c in PROGRESS_LISTS])


def learning_progress(users: DataFrame, content: DataFrame) -> DataFrame:
    """Topics completed and resources solved per user and category, of those on offer.

    An entry of a progress list counts when it is the id of an existing item in
    an existing category, once per user.  Resources belong to the category of
    their topic.
    """
    def of_kind(kind: str) -> DataFrame:
        return content.filter(F.col("kind") == kind)

    categories = of_kind("category").select(F.col("id").alias("category_id"), F.col("name").alias("category_name"))
    topics = of_kind("topic").select(F.col("id").alias("topic_id"), "category_id").join(
        categories.select("category_id"), "category_id")
    items = topics.select("category_id", F.lit("topic").alias("kind"), F.col("topic_id").alias("item")).unionByName(
        of_kind("resource").select("topic_id", F.col("id").alias("item")).join(topics, "topic_id")
        .select("category_id", F.lit("resource").alias("kind"), "item"))
    n_topics, n_resources = F.count_if(F.col("kind") == "topic"), F.count_if(F.col("kind") == "resource")
    offered = items.groupBy("category_id").agg(n_topics.alias("topics_total"), n_resources.alias("resources_total"))

    def listed(kind: str, column: str) -> DataFrame:
        entries = F.array_distinct(decode_list(F.col(column)))
        return users.select(F.col("id").alias("user_id"), F.lit(kind).alias("kind"), F.explode(entries).alias("entry"))

    done = (listed("topic", "completed_topics").unionByName(listed("resource", "solved_resources"))
            .join(items.withColumn("entry", F.col("item").cast("string")), ["kind", "entry"])
            .groupBy("user_id", "category_id").agg(n_topics.alias("topics_done"), n_resources.alias("resources_done")))
    return done.join(offered, "category_id").join(categories, "category_id").select(
        "user_id", "category_id", "category_name", "topics_done", "topics_total", "resources_done", "resources_total")


def _order():
    return [F.col("ts"), F.col("request_id")]


def next_ids(spark: SparkSession, table: DataFrame, rows: DataFrame, order: list[Column], name: str = "new_id",
             id_col: str = "id", position: str | None = None) -> DataFrame:
    """Give ``rows`` ids above every id of ``table``, increasing in ``order``.

    The current maximum is one aggregate value read by the driver; the
    per-row numbering is a distributed ordinal.
    """
    top = table.agg(F.max(id_col).alias("m")).first()["m"] or 0
    numbered = with_ordinal(rows, order, name="_n", dtype="bigint")
    out = numbered.withColumn(name, F.col("_n") + F.lit(int(top)))
    return out.withColumnRenamed("_n", position) if position else out.drop("_n")


def import_users(signups: DataFrame, users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(outcomes, new_users)`` for logged sign-ups; the first sign-up of an email wins."""
    spark = signups.sparkSession
    s = signups.select("request_id", "ts", "ok", fld.raw("email").alias("email"), fld.raw("name").alias("name"))
    taken = users.select(F.col("email").alias("_taken")).filter(F.col("_taken").isNotNull()).distinct()
    s = s.join(taken, s["email"] == taken["_taken"], "left")
    s = mark_first(s, ["email"], F.col("ok") & ~is_blank(F.col("email")) & F.col("_taken").isNull(), "_first")
    reason = first_failed([("bad_json", ~F.col("ok")), ("email_blank", is_blank(F.col("email"))),
                           ("email_taken", F.col("_taken").isNotNull() | ~F.col("_first"))])
    outcomes = s.select("request_id", "ts", "email", "name", reason.alias("reason")).withColumn(
        "accepted", F.col("reason").isNull())
    accepted = outcomes.filter("accepted").select("request_id", "ts", "email", "name")
    added = next_ids(spark, users, accepted, _order(), name="id").select(
        "id", "email", F.lit("user").alias("role"), "name")
    new_users = users.unionByName(added, allowMissingColumns=True)
    return outcomes.select("request_id", "email", "accepted", "reason"), new_users


def patch_profiles(patches: DataFrame, users: DataFrame) -> DataFrame:
    """Final profile of every user with an accepted patch; only present keys overwrite."""
    known = users.select(F.col("id").alias("user_id"))
    accepted = patches.filter(F.col("ok") & F.col("user_id").isNotNull()).join(known, "user_id", "left_semi")
    fields = ["name", "institute", "solutions_contributed", *PROGRESS_LISTS]
    last = []
    for f in fields:
        value = fld.raw(f)
        if f == "solutions_contributed":
            value = fld.integer(f).cast("string")
        # Latest present value per field: max over (ts, request_id) of present rows only.
        last.append(F.max(F.when(fld.present(f), F.struct(F.col("ts"), F.col("request_id"),
                                                           value.alias("v")))).alias(f))
    per_user = accepted.groupBy("user_id").agg(*last)
    joined = users.join(per_user, users["id"] == per_user["user_id"])
    renamed = joined.select("id", *[per_user[f].alias(f"_{f}") for f in fields], *[users[f] for f in fields])
    cols = [F.col("id")]
    for f in fields:
        patched = F.col(f"_{f}")
        value = F.when(patched.isNotNull(), patched["v"]).otherwise(F.col(f).cast("string"))
        if f == "solutions_contributed":
            value = value.cast("int")
        cols.append(value.alias(f))
    return renamed.select(*cols)


def session_cookie(header: Column) -> Column:
    """The first ``session_token`` of a raw Cookie header, or NULL."""
    pairs = F.transform(F.split(header, ";"), jtrim)
    own = F.get(F.filter(pairs, lambda pair: pair.startswith("session_token=")), F.lit(0))
    return F.substr(own, F.lit(len("session_token=") + 1))


def session_table(sessions: DataFrame, logins: DataFrame, logouts: DataFrame, users: DataFrame) -> DataFrame:
    """The session table after later logins and logouts; expired rows stay.

    A successful login adds its issued token for seven days.  A logout deletes
    the token in its cookie; tokens are never issued again.
    """
    opened = (logins.filter(F.col("issued_token").isNotNull())
              .select("ts", F.col("issued_token").alias("token"), body_fields(F.col("body"))["email"].alias("email"))
              .join(users.select("email", F.col("id").alias("user_id"), "role"), "email")
              .select("token", "user_id", "role",
                      (F.col("ts") + F.expr(f"INTERVAL {SESSION_DAYS} DAYS")).alias("expires_at")))
    closed = logouts.select(session_cookie(F.col("cookie")).alias("token")).filter(F.col("token").isNotNull())
    return (sessions.select("token", "user_id", "role", "expires_at").unionByName(opened)
            .join(closed, "token", "left_anti"))


def session_attribution(requests: DataFrame, cookies: DataFrame, sessions: DataFrame, mentors: DataFrame) -> DataFrame:
    """Attribute each request to the session named by its cookie.

    A session counts up to and including its expiry time.  Requests without a
    cookie, or with an unknown or expired token, are anonymous.  Only requests
    with a token meet the sessions, so anonymous ones never share a join key.
    """
    callers = (sessions.select("token", "user_id", "role", "expires_at")
               .join(mentors.select("user_id", F.col("id").alias("mentor_id"), F.col("status").alias("_ms")),
                     "user_id", "left"))
    named = (cookies.select("request_id", session_cookie(F.col("cookie")).alias("token"))
             .filter(F.col("token").isNotNull()).join(callers, "token"))
    valid = (requests.select("request_id", "ts").join(named, "request_id")
             .filter(F.col("ts") <= F.col("expires_at")).drop("ts"))
    return requests.select("request_id", "ts").join(valid, "request_id", "left").select(
        "request_id", "ts", F.col("token").alias("session_token"), "user_id", "role",
        F.coalesce(F.lower("role") == "admin", F.lit(False)).alias("is_admin"),
        "mentor_id", F.coalesce(F.col("_ms") == "approved", F.lit(False)).alias("is_approved_mentor"))


def suggestions_from_requests(posts: DataFrame) -> DataFrame:
    """Suggestions created by valid ``POST /user-suggestions`` requests (pending, id = request id)."""
    valid = validate_content(posts, "suggestion").filter(F.col("reason").isNull())
    return (posts.join(valid.select("request_id"), "request_id", "left_semi")
            .select(F.col("request_id").alias("id"), "user_id", fld.raw("type").alias("type"),
                    fld.raw("title").alias("title"), fld.raw("url").alias("url"),
                    fld.long("topic_id").alias("topic_id"), F.lit("pending").alias("status"),
                    F.col("ts").alias("created_at")))


def suggestion_feed(suggestions: DataFrame, users: DataFrame) -> DataFrame:
    u = users.select(F.col("id").alias("_uid"), F.col("email").alias("user_email"),
                     F.col("name").alias("user_name"))
    rows = suggestions.join(u, suggestions["user_id"] == u["_uid"], "left").drop("_uid")
    return with_ordinal(rows, [F.col("created_at").desc(), F.col("id").desc()], name="pos")


def is_admin_caller(cmds: DataFrame, users: DataFrame) -> DataFrame:
    """Adds ``is_admin``: the caller's role equals ``admin`` ignoring case."""
    admins = users.filter(F.lower(F.col("role")) == "admin").select(F.col("id").alias("_admin"))
    return (cmds.join(admins, cmds["user_id"] == admins["_admin"], "left")
            .withColumn("is_admin", F.col("_admin").isNotNull()).drop("_admin"))


def moderate_suggestions(cmds: DataFrame, suggestions: DataFrame, users: DataFrame
                         ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(outcomes, suggestions, users)`` after admin approvals and rejections.

    Only approval is final: per suggestion, valid commands up to and including
    the first approval are accepted and later ones are ``already_approved``.
    Each approved suggestion credits its author once.
    """
    c = is_admin_caller(cmds, users)
    status = F.lower(jtrim(fld.raw("status")))
    sid = fld.long("id")
    c = c.select("request_id", "ts", "ok", "is_admin", sid.alias("sid"), status.alias("st"),
                 is_blank(fld.raw("status")).alias("st_blank"))
    known = suggestions.select(F.col("id").alias("sid"), F.lit(True).alias("_known"))
    c = c.join(known, "sid", "left")
    static = first_failed([("bad_json", ~F.col("ok")), ("forbidden", ~F.col("is_admin")),
                           ("missing", F.col("sid").isNull() | (F.col("sid") == 0) | F.col("st_blank")),
                           ("bad_status", ~F.col("st").isin("approved", "rejected")),
                           ("not_found", F.col("_known").isNull())])
    c = cut_lineage(c.withColumn("_static", static))
    valid = c.filter(F.col("_static").isNull())
    first_approval = (valid.filter(F.col("st") == "approved").groupBy("sid")
                      .agg(F.min(F.struct("ts", "request_id")).alias("_fa")))
    c = c.join(first_approval, "sid", "left")
    after = F.struct("ts", "request_id") > F.col("_fa")
    reason = F.when(F.col("_static").isNotNull(), F.col("_static")).when(
        F.col("_fa").isNotNull() & after, F.lit("already_approved"))
    outcomes = c.select("request_id", "sid", "ts", "st", reason.alias("reason")).withColumn(
        "accepted", F.col("reason").isNull())
    final = (outcomes.filter("accepted").groupBy("sid")
             .agg(F.max(F.struct(F.col("st") == "approved", "ts", "request_id", "st")).alias("_last")))
    new_suggestions = (suggestions.join(final, suggestions["id"] == final["sid"], "left")
                       .withColumn("status", F.coalesce(F.col("_last.st"), F.col("status")))
                       .drop("sid", "_last"))
    credits = (suggestions.join(first_approval, suggestions["id"] == first_approval["sid"])
               .groupBy("user_id").agg(F.count(F.lit(1)).alias("_credit")))
    new_users = (users.join(credits, users["id"] == credits["user_id"], "left").drop(credits["user_id"])
                 .withColumn("solutions_contributed",
                             F.when(F.col("_credit").isNull(), F.col("solutions_contributed"))
                             .otherwise((F.coalesce("solutions_contributed", F.lit(0)) + F.col("_credit"))
                                        .cast("int")))
                 .drop("_credit"))
    return outcomes.select("request_id", "accepted", "reason"), new_suggestions, new_users


def upsert_settings(cmds: DataFrame, users: DataFrame, settings: DataFrame | None = None) -> DataFrame:
    """Key-value settings after admin writes; the last accepted write of a key wins."""
    c = is_admin_caller(cmds, users).filter(F.col("ok") & F.col("is_admin"))
    writes = c.select("ts", "request_id", F.explode("fields").alias("key", "value"))
    latest = writes.groupBy("key").agg(F.max(F.struct("ts", "request_id", "value")).alias("w"))
    new = latest.select("key", F.col("w.value").alias("value"))
    if settings is None:
        return new
    return settings.join(new, "key", "left_anti").unionByName(new)


def setting_changes(cmds: DataFrame, users: DataFrame, key: str) -> DataFrame:
    """Every accepted write of one setting: ``ts``, ``request_id`` and the ``value`` as text."""
    c = is_admin_caller(cmds, users).filter(F.col("ok") & F.col("is_admin") & F.map_contains_key("fields", F.lit(key)))
    return c.select("ts", "request_id", F.col("fields")[key].alias("value"))


# -- jobs over a snapshot folder ------------------------------------------------------------

def user_progress_job(spark: SparkSession, root: str) -> DataFrame:
    return user_progress(read_table(spark, root, "users"))


def import_users_job(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, "api_requests", "users")
    outcomes, new_users = import_users(commands(t["api_requests"], "POST", "/register"), t["users"])
    out = new_work_dir(spark, "import_users")
    write_table(new_users, out, "users")
    write_table(outcomes, out, "outcomes")
    return spark.read.parquet(f"{out}/outcomes.parquet")


def patch_profiles_job(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, "api_requests", "users")
    patched = patch_profiles(commands(t["api_requests"], "PUT", "/user-profile"), t["users"])
    out = new_work_dir(spark, "patch_profiles")
    # Columns that a patch can't name keep their stored values.
    others = t["users"].select("id", *[c for c in t["users"].columns if c not in patched.columns])
    new_users = t["users"].join(patched.select("id"), "id", "left_anti").unionByName(patched.join(others, "id"))
    write_table(new_users, out, "users")
    return patched


def session_table_job(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, "session_data", "write_requests", "users")
    later = t["write_requests"]
    return session_table(t["session_data"].filter(F.col("kind") == "session"), route_requests(later, "POST", "/login"),
                         route_requests(later, "POST", "/logout"), t["users"])


def session_attribution_job(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, "api_requests", "session_data", "mentors")
    data = t["session_data"]
    return session_attribution(distinct_requests(t["api_requests"]), data.filter(F.col("kind") == "cookie"),
                               data.filter(F.col("kind") == "session"), t["mentors"])


def suggestion_feed_job(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, "api_requests", "users")
    return suggestion_feed(suggestions_from_requests(commands(t["api_requests"], "POST", "/user-suggestions")),
                           t["users"])


def moderate_suggestions_job(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, "api_requests", "users")
    api = t["api_requests"]
    suggestions = suggestions_from_requests(commands(api, "POST", "/user-suggestions"))
    outcomes, new_suggestions, new_users = moderate_suggestions(
        commands(api, "PUT", "/user-suggestions"), suggestions, t["users"])
    out = new_work_dir(spark, "moderate_suggestions")
    write_table(new_suggestions, out, "user_suggestions")
    write_table(new_users, out, "users")
    write_table(outcomes, out, "outcomes")
    return spark.read.parquet(f"{out}/outcomes.parquet")


def upsert_settings_job(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, "api_requests", "users")
    settings = upsert_settings(commands(t["api_requests"], "PUT", "/admin/ai/settings", aliases=False), t["users"])
    out = new_work_dir(spark, "upsert_settings")
    write_table(settings, out, "ai_settings")
    return spark.read.parquet(f"{out}/ai_settings.parquet")


def learning_progress_job(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, "users", "content")
    return learning_progress(t["users"], t["content"])
