"""Cascading deletes along the declared references of the marketplace tables.

Deleting a user removes their mentor profile and enrollments; a mentor, their
tags, slots and courses; a course, its syllabus and enrollments; a purchase,
its payments; a booking, its feedback.  Bookings are never removed through a
user, mentor or slot, and ``payments.verified_by`` is never cleared, so a
delete that would leave such a reference dangling is blocked as a whole.

A blocked delete can succeed later, once the row in its way is gone.  So what
spreads along the references isn't only whether a row is deleted but when: a row
goes with the first request that removes it or a row it belongs to, and a
request succeeds if it comes after the last row in its way has gone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tutorgrid.functions.text import as_long
from tutorgrid.session import cut_lineage, new_work_dir
from tutorgrid.sources.requests import distinct_requests, query_params
from tutorgrid.sources.tables import SNAPSHOT_TABLES, read_tables, write_table

#: Tables that requests delete from, by path.
PATHS = {"/users": "users", "/mentors": "mentors", "/courses": "courses", "/bookings": "bookings", "/enrollments": "enrollments"}


def delete_requests(log: DataFrame) -> DataFrame:
    """``request_id``, ``ts``, ``kind`` (the table) and ``id`` of every logged delete of a marketplace row."""
    kind = reduce(lambda rest, path: F.when(F.col("path") == path, F.lit(PATHS[path])).otherwise(rest), PATHS, F.lit(None))
    return distinct_requests(log.filter((F.col("method") == "DELETE") & F.col("path").isin(*PATHS))).select(
        "request_id", "ts", kind.alias("kind"), as_long(query_params(F.col("query"))["id"]).alias("id"))


def _last(gone: Column) -> Column:
    """When the last of some rows has gone; a null stands for a row that stays, so for a time after all requests."""
    never = F.struct(F.lit("9999-12-31").cast("timestamp").alias("ts"), F.lit(1 << 62).alias("request_id"))
    return F.when(F.count(gone) < F.count(F.lit(1)), never).otherwise(F.max(gone))


def _with(df: DataFrame, times: DataFrame, key: str, name: str) -> DataFrame:
    """Add as ``name`` the time that ``times`` (``id``, ``at``) has for ``key``."""
    return df.join(times.select(F.col("id").alias(key), F.col("at").alias(name)), key, "left")


def _earliest(*names: str) -> Column:
    return F.least(*names) if len(names) > 1 else F.col(names[0])


def cascade_delete(t: dict[str, DataFrame], requests: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """``(tables, report)`` after deleting rows one request at a time, in (``ts``, ``request_id``) order.

    ``requests`` has ``request_id``, ``ts``, ``kind`` (``users``, ``mentors``, ``courses``,
    ``bookings`` or ``enrollments``) and ``id``.  The report adds an ``outcome``:
    ``deleted``, ``blocked_booking`` (a remaining booking would point at a deleted
    row), ``blocked_verifier`` (a remaining payment names the user as verifier) or
    ``not_found``.
    """
    asked = cut_lineage(requests.select("request_id", "kind", "id", F.struct("ts", "request_id").alias("at")))
    own = {kind: asked.filter((F.col("kind") == kind) & F.col("id").isNotNull()) for kind in PATHS.values()}
    first = {kind: own[kind].groupBy("id").agg(F.min("at").alias("at")) for kind in ("courses", "bookings", "enrollments")}

    # Bookings are only deleted by name, so it is known at once until when they are in the way of their student and mentor.
    bookings = _with(t["bookings"].select("id", "slot_id", "mentor_id", "student_id"), first["bookings"], "id", "gone")
    slots = t["mentor_slots"].select(F.col("id").alias("slot_id"), F.col("mentor_id").alias("slot_mentor"))
    by_mentor = (bookings.select("mentor_id", "gone").unionAll(bookings.join(slots, "slot_id").select("slot_mentor", "gone"))
                 .groupBy(F.col("mentor_id").alias("id")).agg(_last(F.col("gone")).alias("at")))
    mentor_asked = cut_lineage(_with(own["mentors"], by_mentor, "id", "booked"))
    free = F.col("booked").isNull() | (F.col("at") > F.col("booked"))
    first["mentors"] = mentor_asked.filter(free).groupBy("id").agg(F.min("at").alias("at"))
    profiles = t["mentors"].select(F.col("id").alias("mentor_id"), F.col("user_id").alias("mentor_user"))
    by_user = (bookings.groupBy(F.col("student_id").alias("id")).agg(_last(F.col("gone")).alias("at"))
               .unionAll(by_mentor.withColumnRenamed("id", "mentor_id").join(profiles, "mentor_id").select("mentor_user", "at"))
               .groupBy("id").agg(F.max("at").alias("at")))
    user_asked = cut_lineage(_with(own["users"], by_user, "id", "booked"))
    able = user_asked.filter(free)

    # A verified payment goes with its purchase, and that perhaps with another user.
    paid = t["payments"].select("booking_id", "enrollment_id", F.col("verified_by").alias("id")).join(able.select("id").distinct(), "id", "left_semi")
    taken = t["enrollments"].select(F.col("id").alias("enrollment_id"), "course_id", "student_id")
    taught = t["courses"].select(F.col("id").alias("course_id"), "mentor_id").join(profiles, "mentor_id", "left")
    chain = paid.join(taken, "enrollment_id", "left").join(taught, "course_id", "left")
    for key, kind in (("booking_id", "bookings"), ("enrollment_id", "enrollments"), ("course_id", "courses"), ("mentor_id", "mentors")):
        chain = _with(chain, first[kind], key, f"by_{kind}")
    mine = F.coalesce(F.col("student_id") == F.col("id"), F.lit(False)) | F.coalesce(F.col("mentor_user") == F.col("id"), F.lit(False))
    held = cut_lineage(chain.filter(~mine).select(
        "id", "student_id", "mentor_user", _earliest("by_bookings", "by_enrollments", "by_courses", "by_mentors").alias("gone")))
    gone_users, known = able.select("id", "at").limit(0), -1
    while True:
        # Each round lets users go whose payments went with users of the round before.
        rest = _with(_with(held, gone_users, "student_id", "by_student"), gone_users, "mentor_user", "by_teacher")
        verified = rest.withColumn("gone", _earliest("gone", "by_student", "by_teacher")).groupBy("id").agg(_last(F.col("gone")).alias("at"))
        going = _with(able, verified, "id", "verified").filter(F.col("verified").isNull() | (F.col("at") > F.col("verified")))
        gone_users = cut_lineage(going.groupBy("id").agg(F.min("at").alias("at")))
        # A later round only finds more users or earlier times, so the summed times tell whether anything changed.
        before, known = known, gone_users.agg(F.count("*"), F.sum(F.xxhash64("id", "at").cast("decimal(38,0)"))).first()
        if before == known:
            break

    times = {"users": gone_users, "bookings": first["bookings"]}
    parents = {"mentors": {"user_id": "users"}, "courses": {"mentor_id": "mentors"}, "enrollments": {"course_id": "courses", "student_id": "users"}}
    for kind, links in parents.items():
        rows = _with(t[kind].select("id", *links), first[kind], "id", "by_name")
        for key, parent in links.items():
            rows = _with(rows, times[parent], key, f"by_{key}")
        times[kind] = cut_lineage(rows.select("id", _earliest("by_name", *[f"by_{key}" for key in links]).alias("at")).filter("at IS NOT NULL"))
    owners = {"mentor_stacks": {"mentor_id": "mentors"}, "mentor_slots": {"mentor_id": "mentors"}, "course_syllabus": {"course_id": "courses"},
              "payments": {"booking_id": "bookings", "enrollment_id": "enrollments"}, "interview_feedback": {"booking_id": "bookings"}}
    tables = {}
    for name in SNAPSHOT_TABLES:
        tables[name] = t[name]
        for key, parent in owners.get(name, {"id": name}).items():
            tables[name] = tables[name].join(times[parent].select(F.col("id").alias(key)), key, "left_anti").select(*t[name].columns)

    reports = []
    for kind in PATHS.values():
        mine = {"users": user_asked, "mentors": mentor_asked}.get(kind, own[kind].withColumn("booked", F.lit(None).cast("struct<ts:timestamp,request_id:bigint>")))
        there = t[kind].select("id").distinct().withColumn("there", F.lit(True))
        reports.append(_with(mine.join(there, "id", "left"), times[kind], "id", "gone").select(
            "request_id", "kind", "id", F.when(F.col("there").isNull() | (F.col("gone") < F.col("at")), "not_found")
            .when(F.col("gone") == F.col("at"), "deleted").when(F.col("at") < F.col("booked"), "blocked_booking")
            .otherwise("blocked_verifier").alias("outcome")))
    nameless = asked.filter("id IS NULL").select("request_id", "kind", "id", F.lit("not_found").alias("outcome"))
    return tables, reduce(DataFrame.unionByName, reports, nameless)


def cascade_delete_job(spark: SparkSession, root: str) -> DataFrame:
    """Apply every logged delete of users, mentors, courses, bookings and enrollments."""
    t = read_tables(spark, root, *SNAPSHOT_TABLES, "write_requests")
    tables, report = cascade_delete(t, delete_requests(t["write_requests"]))
    out = new_work_dir(spark, "cascade_delete")
    for name, df in tables.items():
        write_table(df, out, name)
    write_table(report, out, "report")
    return spark.read.parquet(f"{out}/report.parquet")
