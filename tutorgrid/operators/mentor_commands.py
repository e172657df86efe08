"""Batch commands of mentors and admins on mentors, slots, bookings and feedback.

As in ``purchases``, a batch equals its commands applied one at a time in
(ts, request_id) order: static guards are column expressions and the
order-dependent ones are resolved per key.
"""

from __future__ import annotations

from datetime import datetime, timedelta

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tutorgrid import SNAPSHOT_AS_OF
from tutorgrid.functions import fields as fld
from tutorgrid.functions.folds import fold_sorted_groups
from tutorgrid.functions.ordering import mark_first
from tutorgrid.functions.text import blank_to_null, is_https, jtrim
from tutorgrid.operators.merge import insert_if_absent
from tutorgrid.operators.mentors import mentor_ratings
from tutorgrid.operators.purchases import command_order
from tutorgrid.operators.sweep import sweep_all
from tutorgrid.operators.users import is_admin_caller, next_ids
from tutorgrid.operators.validate import first_failed, mentor_rules, clean_stacks
from tutorgrid.plans.snapshots import write_outputs
from tutorgrid.session import cut_lineage
from tutorgrid.sources.requests import commands, route_requests
from tutorgrid.sources.tables import read_tables

SLOT_MINUTES = 30
MENTOR_STATUSES = ["pending", "approved", "rejected", "suspended"]
VERDICTS = ["hire", "lean_hire", "no_hire"]
# Starter slots: (days after the as_of date, hour of day UTC).
SLOT_TEMPLATE = [(1, 14), (2, 15), (3, 16)]
ISO_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:[0-9]{2})$"


def _caller_mentor(cmds: DataFrame, mentors: DataFrame) -> DataFrame:
    m = mentors.select(F.col("user_id"), F.col("id").alias("mentor_id"), F.col("status").alias("mentor_status"))
    return cmds.join(m, "user_id", "left")


def _slot_minutes() -> Column:
    return F.expr(f"INTERVAL {SLOT_MINUTES} MINUTES")


def _buckets(start: Column, end: Column) -> Column:
    """Half-hour buckets touched by ``[start, end)``."""
    width = SLOT_MINUTES * 60
    first = F.floor(F.unix_seconds(start) / width)
    last = F.floor((F.unix_micros(end) - 1) / F.lit(width * 1_000_000))
    return F.sequence(first, F.greatest(first, last))


def stored_conflicts(proposals: DataFrame, slots: DataFrame) -> DataFrame:
    """``request_id`` of proposals ``[start, start+30m)`` overlapping a stored non-cancelled slot
    of the same mentor (touching slots do not overlap).

    Slots and proposals are listed under the half-hour buckets they touch and
    joined on ``(mentor_id, bucket)``, so only nearby pairs are compared.
    """
    live = slots.filter(F.col("status") != "cancelled").select(
        "mentor_id", F.col("start_at").alias("o_start"), F.col("end_at").alias("o_end"),
        F.explode(_buckets(F.col("start_at"), F.col("end_at"))).alias("bucket"))
    p = proposals.select("request_id", "mentor_id", "start",
                         F.explode(_buckets(F.col("start"), F.col("start") + _slot_minutes())).alias("bucket"))
    hits = p.join(live, ["mentor_id", "bucket"]).filter(
        (F.col("o_start") < F.col("start") + _slot_minutes()) & (F.col("o_end") > F.col("start")))
    return hits.select("request_id").distinct()


def overlap_runs(proposals: DataFrame) -> DataFrame:
    """``(mentor_id, bucket, run)``: the run of mutually reachable overlaps each half-hour bucket belongs to.

    Proposals last 30 minutes, so two can conflict only when their starts are
    less than 30 minutes apart, and all starts inside one half-hour bucket
    belong to one run.  A bucket starts a new run when the previous bucket is
    empty or its latest start is at least 30 minutes before this bucket's
    earliest start.  The run of a bucket is the latest run start at or before
    it.  Everything is computed on per-(mentor, bucket) aggregates, whose
    size is bounded by the time span, not by the number of proposals, so a
    mentor with many proposals does not load one task.
    """
    width = SLOT_MINUTES * 60
    with_bucket = proposals.withColumn("bucket", F.floor(F.unix_seconds("start") / width))
    b = with_bucket.groupBy("mentor_id", "bucket").agg(F.min("start").alias("first"), F.max("start").alias("last"))
    prev = b.select("mentor_id", (F.col("bucket") + 1).alias("bucket"), F.col("last").alias("prev_last"))
    starts = (b.join(prev, ["mentor_id", "bucket"], "left")
              .withColumn("_start", F.when(F.col("prev_last").isNull()
                                           | (F.col("first") - F.col("prev_last") >= _slot_minutes()),
                                           F.col("bucket"))))
    w = Window.partitionBy("mentor_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    return starts.select("mentor_id", "bucket", F.max("_start").over(w).alias("run"))


def _fold_run(pdf: pd.DataFrame) -> pd.DataFrame:
    """Accept proposals of one run in command order unless they overlap an accepted one."""
    pdf = pdf.sort_values(["ts", "request_id"])
    accepted: list[pd.Timestamp] = []
    width = pd.Timedelta(minutes=SLOT_MINUTES)
    reasons = []
    for start, dup in zip(pdf["start"], pdf["dup"]):
        if any(abs(start - a) < width for a in accepted):
            reasons.append("overlap")
        elif dup:
            reasons.append("duplicate")
        else:
            reasons.append(None)
            accepted.append(start)
    return pd.DataFrame({"request_id": pdf["request_id"].values, "reason": reasons})


def publish_slots(cmds: DataFrame, mentors: DataFrame, slots: DataFrame, as_of: datetime = SNAPSHOT_AS_OF
                  ) -> tuple[dict[str, DataFrame], DataFrame]:
    """Mentors propose 30-minute slots; overlaps with stored slots and with slots
    accepted earlier in the batch are refused.

    Proposals that can only conflict with each other form *runs* (see
    ``overlap_runs``).  Each run is folded in command order in pandas
    (``fold_sorted_groups``); runs are independent, so a busy mentor's
    proposals spread over many groups.
    """
    spark = cmds.sparkSession
    raw_start = fld.text("start_at")
    c = cmds.select("request_id", "ts", "user_id", "ok", raw_start.alias("start_text"),
                    fld.text("meeting_link").alias("link"))
    c = c.withColumn("start", F.when(F.coalesce(F.col("start_text").rlike(ISO_INSTANT), F.lit(False)),
                                     F.try_to_timestamp(F.col("start_text"))))
    c = _caller_mentor(c, mentors)
    early = first_failed([
        ("bad_json", ~F.col("ok")), ("unauthenticated", F.col("user_id").isNull()),
        ("bad_time", F.col("start").isNull()), ("past", F.col("start") < F.lit(as_of)),
        ("bad_link", F.col("link").isNotNull() & ~is_https(F.col("link"))),
        ("not_approved", F.coalesce(F.col("mentor_status"), F.lit("")) != "approved")])
    c = c.withColumn("early", early)
    checked = c.filter(F.col("early").isNull()).withColumn(
        "bucket", F.floor(F.unix_seconds("start") / (SLOT_MINUTES * 60)))
    conflicts = stored_conflicts(checked, slots).withColumn("_stored_overlap", F.lit(True))
    dups = (slots.select("mentor_id", F.col("start_at").alias("start")).distinct()
            .withColumn("dup", F.lit(True)))
    checked = (checked.join(conflicts, "request_id", "left").join(dups, ["mentor_id", "start"], "left")
               .withColumn("dup", F.coalesce("dup", F.lit(False))))
    stored_overlap = checked.filter(F.col("_stored_overlap").isNotNull()).select(
        "request_id", F.lit("overlap").alias("reason"))
    free = checked.filter(F.col("_stored_overlap").isNull())
    runs = free.join(overlap_runs(free), ["mentor_id", "bucket"])
    folded = fold_sorted_groups(
        runs.select(F.concat_ws(":", F.col("mentor_id").cast("string"), F.col("run").cast("string")).alias("grp"),
                    "request_id", "ts", "start", "dup"),
        "grp", ["ts", "request_id"], _fold_run, "request_id bigint, reason string")
    decided = stored_overlap.unionByName(folded)
    outcomes = (c.join(decided, "request_id", "left")
                .select("request_id", F.coalesce("early", "reason").alias("reason"), "start", "mentor_id", "link", "ts"))
    outcomes = cut_lineage(outcomes.withColumn("accepted", F.col("reason").isNull()))
    accepted = outcomes.filter("accepted")
    new = next_ids(spark, slots, accepted, command_order(), name="id").select(
        "id", "mentor_id", F.col("start").alias("start_at"), (F.col("start") + _slot_minutes()).alias("end_at"),
        F.lit("open").alias("status"), F.col("link").alias("meeting_link"),
        F.lit(as_of).cast("timestamp").alias("created_at"))
    return ({"mentor_slots": slots.unionByName(new)},
            outcomes.select("request_id", "accepted", "reason", F.col("start").alias("start_at")))


def withdraw_slots(cmds: DataFrame, mentors: DataFrame, slots: DataFrame, bookings: DataFrame,
                   as_of: datetime = SNAPSHOT_AS_OF) -> tuple[dict[str, DataFrame], DataFrame]:
    """Mentors withdraw their own open slots after the sweep; the first valid withdrawal wins."""
    t = sweep_all({"mentor_slots": slots, "bookings": bookings}, as_of)
    raw_id = F.col("params")["id"]
    c = cmds.select("request_id", "ts", "user_id", F.col("params"),
                    fld.long("id", "params").alias("slot_id"))
    s = t["mentor_slots"].select(F.col("id").alias("slot_id"), "mentor_id", F.col("status").alias("slot_status"))
    owners = mentors.select(F.col("id").alias("mentor_id"), F.col("user_id").alias("owner"))
    c = c.join(s, "slot_id", "left").join(owners, "mentor_id", "left")
    owned = F.col("slot_status").isNotNull() & (F.col("owner") == F.col("user_id"))
    c = mark_first(c, ["slot_id"], owned & F.col("user_id").isNotNull() & F.col("slot_id").isNotNull(), "_first")
    reason = first_failed([("unauthenticated", F.col("user_id").isNull()),
                           ("bad_id", raw_id.isNull() | F.col("slot_id").isNull()),
                           ("not_found", ~F.coalesce(owned, F.lit(False)) | ~F.col("_first")
                            | (F.col("slot_status") != "open"))])
    c = cut_lineage(c.withColumn("reason", reason))
    done = c.filter(F.col("reason").isNull()).select(F.col("slot_id").alias("_w"))
    sj = t["mentor_slots"].join(done, t["mentor_slots"]["id"] == done["_w"], "left")
    new_s = sj.withColumn("status", F.when(F.col("_w").isNotNull(), F.lit("cancelled"))
                          .otherwise(F.col("status"))).drop("_w")
    return {"mentor_slots": new_s}, c.select("request_id", F.col("reason").isNull().alias("accepted"), "reason")


def _booking_mentor(c: DataFrame, bookings: DataFrame, mentors: DataFrame) -> DataFrame:
    b = bookings.select(F.col("id").alias("booking_id"), F.col("mentor_id"), F.col("student_id"),
                        F.col("status").alias("b_status"))
    owners = mentors.select(F.col("id").alias("mentor_id"), F.col("user_id").alias("owner"))
    return c.join(b, "booking_id", "left").join(owners, "mentor_id", "left")


def set_meeting_links(cmds: DataFrame, mentors: DataFrame, bookings: DataFrame
                      ) -> tuple[dict[str, DataFrame], DataFrame]:
    c = cmds.select("request_id", "ts", "user_id", "ok", fld.long("booking_id").alias("booking_id"),
                    fld.text("meeting_link").alias("link"))
    c = _booking_mentor(c, bookings, mentors)
    reason = first_failed([
        ("bad_json", ~F.col("ok")), ("unauthenticated", F.col("user_id").isNull()),
        ("bad_link", F.col("link").isNull() | ~is_https(F.col("link"))),
        ("not_found", F.col("b_status").isNull() | (F.coalesce(F.col("owner"), F.lit(-1)) != F.col("user_id"))
         | ~F.col("b_status").isin("confirmed", "completed"))])
    c = c.withColumn("reason", reason)
    last = (c.filter(F.col("reason").isNull()).groupBy(F.col("booking_id").alias("_b"))
            .agg(F.max(F.struct("ts", "request_id", "link")).alias("_l")))
    bj = bookings.join(last, bookings["id"] == last["_b"], "left")
    new_b = bj.withColumn("meeting_link", F.when(F.col("_l").isNotNull(), F.col("_l.link"))
                          .otherwise(F.col("meeting_link"))).drop("_b", "_l")
    return {"bookings": new_b}, c.select("request_id", F.col("reason").isNull().alias("accepted"), "reason")


def _upsert_feedback(spark: SparkSession, feedback: DataFrame, changes: DataFrame, set_cols: list[str],
                     as_of: datetime) -> DataFrame:
    """Set ``set_cols`` on each booking's feedback row from ``changes`` (one row per booking),
    creating rows that do not exist yet."""
    ch = changes.select(F.col("booking_id").alias("_b"), *[F.col(c).alias(f"_{c}") for c in set_cols], "ts",
                        "request_id")
    j = feedback.join(ch, feedback["booking_id"] == ch["_b"], "left")
    updated = j.select(*[F.when(F.col("_b").isNotNull(), F.col(f"_{c}")).otherwise(F.col(c)).alias(c)
                         if c in set_cols else F.col(c) for c in feedback.columns])
    missing = ch.join(feedback.select(F.col("booking_id").alias("_b")), "_b", "left_anti")
    created = next_ids(spark, feedback, missing, command_order(), name="id")
    none_i = F.lit(None).cast("int")
    none_s = F.lit(None).cast("string")
    defaults = {"student_rating": none_i, "student_comment": none_s, "mentor_verdict": none_s,
                "mentor_notes": none_s}
    new_rows = created.select("id", F.col("_b").alias("booking_id"),
                              *[(F.col(f"_{c}") if c in set_cols else defaults[c]).alias(c) for c in defaults],
                              F.lit(as_of).cast("timestamp").alias("created_at"))
    return updated.unionByName(new_rows.select(*feedback.columns))


def complete_sessions(cmds: DataFrame, mentors: DataFrame, bookings: DataFrame, feedback: DataFrame,
                      as_of: datetime = SNAPSHOT_AS_OF) -> tuple[dict[str, DataFrame], DataFrame]:
    """Mentors close confirmed sessions as completed (with a verdict) or no-show."""
    spark = cmds.sparkSession
    verdict = F.lower(F.coalesce(jtrim(fld.raw("verdict")), F.lit("")))
    c = cmds.select("request_id", "ts", "user_id", "ok", fld.long("booking_id").alias("booking_id"),
                    verdict.alias("verdict"), blank_to_null(fld.raw("notes")).alias("notes"),
                    fld.json_true("no_show").alias("no_show"))
    c = _booking_mentor(c, bookings, mentors)
    static = first_failed([
        ("bad_json", ~F.col("ok")), ("unauthenticated", F.col("user_id").isNull()),
        ("bad_verdict", ~F.col("no_show") & ~F.col("verdict").isin("", *VERDICTS)),
        ("not_found", F.col("b_status").isNull() | (F.coalesce(F.col("owner"), F.lit(-1)) != F.col("user_id")))])
    c = c.withColumn("_static", static)
    c = mark_first(c, ["booking_id"], F.col("_static").isNull(), "_first")
    c = c.withColumn("reason", F.coalesce(F.col("_static"), F.when(
        ~F.col("_first") | (F.col("b_status") != "confirmed"), F.lit("not_confirmed"))))
    c = cut_lineage(c.withColumn("new_status", F.when(F.col("reason").isNull(), F.when(
        F.col("no_show"), F.lit("no_show")).otherwise(F.lit("completed")))))
    done = c.filter(F.col("reason").isNull())
    status = done.select(F.col("booking_id").alias("_b"), F.col("new_status").alias("_s"))
    bj = bookings.join(status, bookings["id"] == status["_b"], "left")
    new_b = bj.withColumn("status", F.coalesce("_s", "status")).drop("_b", "_s")
    completed = done.filter(F.col("new_status") == "completed").select(
        "booking_id", F.when(F.col("verdict") == "", F.lit(None).cast("string")).otherwise(F.col("verdict"))
        .alias("mentor_verdict"), F.col("notes").alias("mentor_notes"), "ts", "request_id", "mentor_id")
    new_f = _upsert_feedback(spark, feedback, completed, ["mentor_verdict", "mentor_notes"], as_of)
    plus = completed.groupBy(F.col("mentor_id").alias("_m")).agg(F.count(F.lit(1)).alias("_plus"))
    mj = mentors.join(plus, mentors["id"] == plus["_m"], "left")
    new_m = mj.withColumn("sessions_completed", (F.col("sessions_completed") + F.coalesce("_plus", F.lit(0)))
                          .cast("int")).drop("_m", "_plus")
    return ({"bookings": new_b, "interview_feedback": new_f, "mentors": new_m},
            c.select("request_id", F.col("reason").isNull().alias("accepted"), "reason", "new_status"))


def record_ratings(cmds: DataFrame, bookings: DataFrame, feedback: DataFrame, mentors: DataFrame,
                   as_of: datetime = SNAPSHOT_AS_OF) -> tuple[dict[str, DataFrame], DataFrame]:
    """Students rate completed sessions; the last rating of a booking wins; rated
    mentors' counters are recomputed from the new feedback."""
    spark = cmds.sparkSession
    rating = fld.long("rating")
    c = cmds.select("request_id", "ts", "user_id", "ok", fld.long("booking_id").alias("booking_id"),
                    rating.alias("rating"), blank_to_null(fld.raw("comment")).alias("comment"))
    b = bookings.select(F.col("id").alias("booking_id"), "mentor_id", "student_id", F.col("status").alias("b_status"))
    c = c.join(b, "booking_id", "left")
    reason = first_failed([
        ("bad_json", ~F.col("ok")), ("unauthenticated", F.col("user_id").isNull()),
        ("bad_rating", F.col("rating").isNull() | (F.col("rating") < 1) | (F.col("rating") > 5)),
        ("not_found", F.col("b_status").isNull() | ~F.col("student_id").eqNullSafe(F.col("user_id"))),
        ("not_completed", F.col("b_status") != "completed")])
    c = cut_lineage(c.withColumn("reason", reason))
    last = (c.filter(F.col("reason").isNull()).groupBy("booking_id")
            .agg(F.max(F.struct("ts", "request_id", "rating", "comment", "mentor_id")).alias("l"))
            .select("booking_id", F.col("l.rating").cast("int").alias("student_rating"),
                    F.col("l.comment").alias("student_comment"), F.col("l.ts").alias("ts"),
                    F.col("l.request_id").alias("request_id"), F.col("l.mentor_id").alias("mentor_id")))
    new_f = _upsert_feedback(spark, feedback, last, ["student_rating", "student_comment"], as_of)
    touched = last.select(F.col("mentor_id").alias("_m")).distinct()
    fresh = mentor_ratings(mentors.join(touched, mentors["id"] == touched["_m"], "left_semi"), bookings, new_f)
    mj = mentors.join(fresh, mentors["id"] == fresh["mentor_id"], "left")
    new_m = mj.select(*[F.coalesce(fresh["rating_avg"], mentors["rating_avg"]).alias("rating_avg")
                        if col == "rating_avg" else
                        F.coalesce(fresh["rating_count"].cast("int"), mentors["rating_count"]).alias("rating_count")
                        if col == "rating_count" else mentors[col] for col in mentors.columns])
    outcomes = c.join(fresh.select(F.col("mentor_id"), F.col("rating_avg").alias("_avg")), "mentor_id", "left")
    return ({"interview_feedback": new_f, "mentors": new_m},
            outcomes.select("request_id", F.col("reason").isNull().alias("accepted"), "reason",
                            F.when(F.col("reason").isNull(), F.col("_avg")).alias("new_rating_avg")))


PROFILE_FIELDS = ["display_name", "headline", "bio", "company", "photo_url"]


def upsert_mentors(cmds: DataFrame, mentors: DataFrame, stacks: DataFrame, as_of: datetime = SNAPSHOT_AS_OF
                   ) -> tuple[dict[str, DataFrame], DataFrame]:
    """Mentor applications: create pending profiles or edit existing ones; tags are replaced."""
    spark = cmds.sparkSession
    reason = first_failed([("unauthenticated", F.col("user_id").isNull())] + mentor_rules())
    c = cmds.select("request_id", "ts", "user_id", "ok", reason.alias("reason"),
                    *[fld.text(f).alias(f) for f in PROFILE_FIELDS],
                    F.coalesce(fld.long("years_experience"), F.lit(0)).try_cast("int").alias("years_experience"),
                    F.coalesce(fld.long("hourly_rate_bdt"), F.lit(500)).alias("hourly_rate_bdt"),
                    F.when(F.col("ok"), clean_stacks()).alias("stacks"))
    existing = mentors.select("user_id", F.col("id").alias("_mid"))
    c = cut_lineage(c.join(existing, "user_id", "left"))
    acc = c.filter(F.col("reason").isNull())
    c = mark_first(c, ["user_id"], F.col("reason").isNull(), "_first")
    created_flag = F.when(F.col("reason").isNull(), F.col("_first") & F.col("_mid").isNull())
    outcomes = c.select("request_id", F.col("reason").isNull().alias("accepted"), "reason",
                        created_flag.alias("created"))
    last = (acc.groupBy("user_id")
            .agg(F.max(F.struct("ts", "request_id", *PROFILE_FIELDS, "years_experience", "hourly_rate_bdt",
                                "stacks")).alias("l"), F.min(F.struct("ts", "request_id")).alias("f"),
                 F.first("_mid", ignorenulls=True).alias("_mid")))
    profile = [F.col(f"l.{f}").alias(f) for f in PROFILE_FIELDS + ["years_experience", "hourly_rate_bdt"]]
    # New mentors: ids in the order of their first accepted application.
    newcomers = last.filter(F.col("_mid").isNull()).select(
        "user_id", F.col("f.ts").alias("ts"), F.col("f.request_id").alias("request_id"), *profile, "l")
    created = next_ids(spark, mentors, newcomers, command_order(), name="id")
    at = F.lit(as_of).cast("timestamp")
    new_rows = created.select(
        "id", "user_id", *PROFILE_FIELDS[:4], "years_experience", "hourly_rate_bdt", "photo_url",
        F.lit("pending").alias("status"), F.lit(0).cast("decimal(3,2)").alias("rating_avg"),
        F.lit(0).alias("rating_count"), F.lit(0).alias("sessions_completed"), at.alias("created_at"))
    edits = last.filter(F.col("_mid").isNotNull()).select(F.col("_mid").alias("_e"), *profile)
    ej = mentors.join(edits, mentors["id"] == edits["_e"], "left")
    edited = ej.select(*[F.when(F.col("_e").isNotNull(), edits[col]).otherwise(mentors[col]).alias(col)
                         if col in PROFILE_FIELDS + ["years_experience", "hourly_rate_bdt"] else mentors[col]
                         for col in mentors.columns])
    new_mentors = edited.unionByName(new_rows.select(*mentors.columns))
    tag_sets = (last.select("user_id", F.col("l.stacks").alias("stacks"), "_mid")
                .join(created.select("user_id", F.col("id").alias("_new")), "user_id", "left")
                .select(F.coalesce("_mid", "_new").alias("mentor_id"), "stacks"))
    kept = stacks.join(tag_sets.select("mentor_id"), "mentor_id", "left_anti")
    fresh = tag_sets.select("mentor_id", F.posexplode("stacks").alias("pos", "stack"))
    fresh = next_ids(spark, stacks, fresh.withColumn("ts", F.col("mentor_id")).withColumn("request_id", F.col("pos")),
                     command_order(), name="id").select("id", "mentor_id", "stack")
    return {"mentors": new_mentors, "mentor_stacks": kept.unionByName(fresh)}, outcomes


def moderate_mentors(cmds: DataFrame, users: DataFrame, mentors: DataFrame, slots: DataFrame,
                     as_of: datetime = SNAPSHOT_AS_OF) -> tuple[dict[str, DataFrame], DataFrame]:
    """Admins set mentor status; suspending or rejecting cancels open future slots."""
    c = is_admin_caller(cmds, users).select(
        "request_id", "ts", "user_id", "ok", "is_admin", fld.long("mentor_id").alias("mentor_id"),
        F.lower(jtrim(fld.raw("status"))).alias("status"))
    known = mentors.select(F.col("id").alias("mentor_id"), F.lit(True).alias("_known"))
    c = c.join(known, "mentor_id", "left")
    reason = first_failed([("bad_json", ~F.col("ok")), ("forbidden", ~F.col("is_admin")),
                           ("bad_status", ~F.coalesce(F.col("status"), F.lit("")).isin(*MENTOR_STATUSES)),
                           ("not_found", F.col("_known").isNull())])
    c = cut_lineage(c.withColumn("reason", reason))
    acc = c.filter(F.col("reason").isNull())
    final = acc.groupBy(F.col("mentor_id").alias("_m")).agg(
        F.max(F.struct("ts", "request_id", "status")).alias("_l"),
        F.max(F.col("status").isin("suspended", "rejected")).alias("_cancel"))
    mj = mentors.join(final, mentors["id"] == final["_m"], "left")
    new_m = mj.withColumn("status", F.coalesce(F.col("_l.status"), F.col("status"))).drop("_m", "_l", "_cancel")
    cancel = final.filter("_cancel").select(F.col("_m").alias("_c"))
    sj = slots.join(cancel, slots["mentor_id"] == cancel["_c"], "left")
    new_s = sj.withColumn("status", F.when(F.col("_c").isNotNull() & (F.col("status") == "open")
                                           & (F.col("start_at") > F.lit(as_of)), F.lit("cancelled"))
                          .otherwise(F.col("status"))).drop("_c")
    return ({"mentors": new_m, "mentor_slots": new_s},
            c.select("request_id", F.col("reason").isNull().alias("accepted"), "reason"))


def seed_slot_templates(mentors: DataFrame, slots: DataFrame, as_of: datetime = SNAPSHOT_AS_OF) -> DataFrame:
    """Starter slots for approved mentors at the template times, skipping taken starts."""
    day = datetime(as_of.year, as_of.month, as_of.day, tzinfo=as_of.tzinfo)
    starts = [day + timedelta(days=d, hours=h) for d, h in SLOT_TEMPLATE]
    proposed = (mentors.filter(F.col("status") == "approved")
                .select(F.col("id").alias("mentor_id"),
                        F.explode(F.array(*[F.lit(s).cast("timestamp") for s in starts])).alias("start_at")))
    taken = slots.select("mentor_id", "start_at")
    new = proposed.join(taken, ["mentor_id", "start_at"], "left_anti")
    return new.select("mentor_id", "start_at", (F.col("start_at") + _slot_minutes()).alias("end_at"),
                      F.lit("open").alias("status"))


# -- jobs over a snapshot folder ------------------------------------------------------------

def publish_slots_job(spark: SparkSession, root: str, as_of: datetime = SNAPSHOT_AS_OF) -> DataFrame:
    t = read_tables(spark, root, "api_requests", "mentors", "mentor_slots")
    tables, outcomes = publish_slots(commands(t["api_requests"], "POST", "/mentor/slots"), t["mentors"],
                                     t["mentor_slots"], as_of)
    return write_outputs(spark, "publish_slots", tables, outcomes)


def withdraw_slots_job(spark: SparkSession, root: str, as_of: datetime = SNAPSHOT_AS_OF) -> DataFrame:
    from tutorgrid.sources.requests import query_params
    t = read_tables(spark, root, "api_requests", "mentors", "mentor_slots", "bookings")
    cmds = route_requests(t["api_requests"], "DELETE", "/mentor/slots").withColumn(
        "params", query_params(F.col("query")))
    tables, outcomes = withdraw_slots(cmds, t["mentors"], t["mentor_slots"], t["bookings"], as_of)
    return write_outputs(spark, "withdraw_slots", tables, outcomes)


def set_meeting_links_job(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, "api_requests", "mentors", "bookings")
    tables, outcomes = set_meeting_links(commands(t["api_requests"], "PUT", "/mentor/bookings"), t["mentors"],
                                         t["bookings"])
    return write_outputs(spark, "set_meeting_links", tables, outcomes)


def complete_sessions_job(spark: SparkSession, root: str, as_of: datetime = SNAPSHOT_AS_OF) -> DataFrame:
    t = read_tables(spark, root, "api_requests", "mentors", "bookings", "interview_feedback")
    tables, outcomes = complete_sessions(commands(t["api_requests"], "POST", "/mentor/complete"), t["mentors"],
                                         t["bookings"], t["interview_feedback"], as_of)
    return write_outputs(spark, "complete_sessions", tables, outcomes)


def record_ratings_job(spark: SparkSession, root: str, as_of: datetime = SNAPSHOT_AS_OF) -> DataFrame:
    t = read_tables(spark, root, "api_requests", "bookings", "interview_feedback", "mentors")
    tables, outcomes = record_ratings(commands(t["api_requests"], "POST", "/feedback"), t["bookings"],
                                      t["interview_feedback"], t["mentors"], as_of)
    return write_outputs(spark, "record_ratings", tables, outcomes)


def upsert_mentors_job(spark: SparkSession, root: str, as_of: datetime = SNAPSHOT_AS_OF) -> DataFrame:
    t = read_tables(spark, root, "api_requests", "mentors", "mentor_stacks")
    tables, outcomes = upsert_mentors(commands(t["api_requests"], "POST", "/mentor/apply"), t["mentors"],
                                      t["mentor_stacks"], as_of)
    return write_outputs(spark, "upsert_mentors", tables, outcomes)


def moderate_mentors_job(spark: SparkSession, root: str, as_of: datetime = SNAPSHOT_AS_OF) -> DataFrame:
    t = read_tables(spark, root, "api_requests", "users", "mentors", "mentor_slots")
    tables, outcomes = moderate_mentors(commands(t["api_requests"], "PUT", "/admin/mentors"), t["users"],
                                        t["mentors"], t["mentor_slots"], as_of)
    return write_outputs(spark, "moderate_mentors", tables, outcomes)


def seed_slot_templates_job(spark: SparkSession, root: str, as_of: datetime = SNAPSHOT_AS_OF) -> DataFrame:
    from tutorgrid.session import new_work_dir
    from tutorgrid.sources.tables import write_table
    t = read_tables(spark, root, "mentors", "mentor_slots")
    new = seed_slot_templates(t["mentors"], t["mentor_slots"], as_of)
    out = new_work_dir(spark, "seed_slot_templates")
    write_table(new, out, "new_slots")
    new = spark.read.parquet(f"{out}/new_slots.parquet")
    rows = next_ids(spark, t["mentor_slots"], new.withColumn("ts", F.col("start_at")).withColumn(
        "request_id", F.col("mentor_id")), command_order(), name="id")
    appended = insert_if_absent(t["mentor_slots"], rows.select(
        "id", "mentor_id", "start_at", "end_at", "status", F.lit(None).cast("string").alias("meeting_link"),
        F.lit(as_of).cast("timestamp").alias("created_at")), ["mentor_id", "start_at"])
    write_table(appended, out, "mentor_slots")
    return new
