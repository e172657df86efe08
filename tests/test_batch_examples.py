"""Batch commands must equal their commands applied one at a time; these cases
exercise the order-dependent rules with small made-up snapshots."""

import pytest
from pyspark.sql import functions as F

from tests.builders import at, cmds, outcomes, table
from tutorgrid.operators import mentor_commands, users


def _mentor(i, user, status="approved", rate=1000):
    return {"id": i, "user_id": user, "display_name": f"M{i}", "hourly_rate_bdt": rate, "status": status,
            "rating_count": 0, "sessions_completed": 0, "created_at": at(days=-100)}


def test_slot_proposals_refuse_overlaps_within_the_batch(spark):
    mentors = table(spark, "mentors", [_mentor(1, 100)])
    slots = table(spark, "mentor_slots", [
        {"id": 1, "mentor_id": 1, "start_at": at(days=5), "end_at": at(days=5, minutes=30),
         "status": "cancelled", "created_at": at(days=-1)}])
    base = at(days=2)
    starts = [base, base.replace(minute=20), base.replace(minute=40), base.replace(hour=1, minute=10),
              at(days=5), at(days=-1)]
    c = cmds(spark, "/mentor/slots", [{"user_id": 100, "body": {"start_at": s.strftime("%Y-%m-%dT%H:%M:%SZ")}}
                                      for s in starts] +
             [{"user_id": 100, "body": {"start_at": "2025-06-09T10:00:00"}}])
    tables, out = mentor_commands.publish_slots(c, mentors, slots)
    got = outcomes(out)
    assert [got[i]["reason"] for i in range(1, 8)] == [None, "overlap", None, None, "duplicate", "past",
                                                       "bad_time"]


def test_only_the_first_approval_counts(spark):
    u = table(spark, "users", [{"id": 1, "email": "a@x.test", "role": "ADMIN"},
                               {"id": 2, "email": "b@x.test", "role": "user", "solutions_contributed": None}])
    posts = cmds(spark, "/user-suggestions", [{"request_id": 77, "user_id": 2,
                                               "body": {"type": "video", "title": "T", "url": "https://x.test"}}])
    suggestions = users.suggestions_from_requests(posts)
    c = cmds(spark, "/user-suggestions", [{"user_id": 1, "body": {"id": 77, "status": s}}
                                          for s in ("rejected", "Approved", "approved")] +
             [{"user_id": 2, "body": {"id": 77, "status": "approved"}}], method="PUT")
    out, new_s, new_u = users.moderate_suggestions(c, suggestions, u)
    got = outcomes(out)
    assert [got[i]["reason"] for i in range(1, 5)] == [None, None, "already_approved", "forbidden"]
    assert new_s.first()["status"] == "approved"
    assert {r["id"]: r["solutions_contributed"] for r in new_u.collect()}[2] == 1


def test_seeding_twice_adds_nothing(spark):
    from tutorgrid.operators.merge import insert_if_absent
    mentors = table(spark, "mentors", [_mentor(1, 100), _mentor(2, 200, status="pending")])
    slots = table(spark, "mentor_slots", [{"id": 5, "mentor_id": 1, "start_at": at(days=2, minutes=15 * 60),
                                           "end_at": at(days=2, minutes=15 * 60 + 30), "status": "cancelled",
                                           "created_at": at(days=-1)}])
    new = mentor_commands.seed_slot_templates(mentors, slots)
    assert sorted(r["start_at"].hour for r in new.collect()) == [14, 16]
    grown = insert_if_absent(slots, new.withColumn("id", F.lit(None).cast("bigint")), ["mentor_id", "start_at"])
    assert mentor_commands.seed_slot_templates(mentors, grown).count() == 0


def test_overlap_runs_follow_chains_across_buckets(spark):
    from datetime import timedelta
    base = at(days=1)
    offsets = [0, 29, 58, 87, 116, 146, 300, 301, 331]
    rows = [(1, base + timedelta(minutes=m)) for m in offsets] + [(2, base)]
    df = spark.createDataFrame(rows, "mentor_id bigint, start timestamp")
    runs = {(r["mentor_id"], r["bucket"]): r["run"] for r in mentor_commands.overlap_runs(df).collect()}
    bucket = {m: int((base + timedelta(minutes=m)).timestamp()) // 1800 for m in offsets}
    run_of = [runs[(1, bucket[m])] for m in offsets]
    assert len(set(run_of[:5])) == 1
    assert run_of[5] != run_of[4]
    assert run_of[6] == run_of[7] and run_of[6] != run_of[5]
    assert run_of[8] != run_of[7]
