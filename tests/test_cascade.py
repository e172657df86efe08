"""Deletes applied as one batch equal deleting one row at a time."""

import random
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from tutorgrid.plans.cascade import PATHS, cascade_delete, delete_requests
from tutorgrid.sources.tables import SNAPSHOT_TABLES, read_tables, schema

#: Table, column and parent table of references along which deletes spread, and of those that block them.
FOLLOW = [("mentors", "user_id", "users"), ("mentor_stacks", "mentor_id", "mentors"), ("mentor_slots", "mentor_id", "mentors"),
          ("courses", "mentor_id", "mentors"), ("course_syllabus", "course_id", "courses"), ("enrollments", "course_id", "courses"),
          ("enrollments", "student_id", "users"), ("payments", "booking_id", "bookings"), ("payments", "enrollment_id", "enrollments"),
          ("interview_feedback", "booking_id", "bookings")]
BLOCK = [("bookings", "student_id", "users", "blocked_booking"), ("bookings", "mentor_id", "mentors", "blocked_booking"),
         ("bookings", "slot_id", "mentor_slots", "blocked_booking"), ("payments", "verified_by", "users", "blocked_verifier")]


def serial(tables, requests):
    outcomes, index = {}, {}
    for table, column, _ in [*FOLLOW, *[b[:3] for b in BLOCK]]:
        for row in tables[table].values():
            index.setdefault((table, column, row[column]), set()).add(row["id"])
    for _, rid, kind, root in sorted(requests):
        if root not in tables[kind]:
            outcomes[rid] = "not_found"
            continue
        going, todo = {(kind, root)}, [(kind, root)]
        while todo:
            name, key = todo.pop()
            for table, column, parent in FOLLOW:
                if parent == name:
                    new = {(table, i) for i in index.get((table, column, key), ()) if i in tables[table]} - going
                    going |= new
                    todo += new
        blocks = {why for name, key in going for table, column, parent, why in BLOCK if parent == name
                  for i in index.get((table, column, key), ()) if i in tables[table] and (table, i) not in going}
        outcomes[rid] = min(blocks) if blocks else "deleted"
        if not blocks:
            for name, key in going:
                del tables[name][key]
    return outcomes


def check(t, requests):
    rows = {name: {r["id"]: r.asDict() for r in t[name].collect()} for name in SNAPSHOT_TABLES}
    want = serial(rows, [(r["ts"], r["request_id"], r["kind"], r["id"]) for r in requests.collect()])
    tables, report = cascade_delete(t, requests)
    assert {r["request_id"]: r["outcome"] for r in report.collect()} == want
    for name in SNAPSHOT_TABLES:
        assert {r["id"] for r in tables[name].select("id").collect()} == set(rows[name]), name
    return set(want.values())


def test_logged_deletes_match_a_serial_loop(spark, sf01):
    t = read_tables(spark, sf01, *SNAPSHOT_TABLES, "write_requests")
    requests = delete_requests(t["write_requests"])
    assert {r["kind"] for r in requests.select("kind").distinct().collect()} == set(PATHS.values())
    assert {"deleted", "not_found", "blocked_booking"} <= check(t, requests)


def test_deletes_become_possible_once_others_are_gone(spark):
    # Made-up rows: few bookings, and payments that other users have verified, so users wait for each other.
    rnd = random.Random(12)
    some = lambda n: rnd.randint(1, n)
    rows = {name: [] for name in SNAPSHOT_TABLES}
    rows["users"] = [{"id": i} for i in range(1, 31)]
    rows["mentors"] = [{"id": i, "user_id": i * 2} for i in range(1, 11)]
    rows["mentor_slots"] = [{"id": i, "mentor_id": some(10)} for i in range(1, 15)]
    rows["courses"] = [{"id": i, "mentor_id": some(10)} for i in range(1, 15)]
    rows["course_syllabus"] = [{"id": i, "course_id": some(14)} for i in range(1, 20)]
    rows["bookings"] = [{"id": i, "slot_id": some(14), "mentor_id": some(10), "student_id": some(30)} for i in range(1, 7)]
    rows["enrollments"] = [{"id": i, "course_id": some(14), "student_id": some(30)} for i in range(1, 31)]
    rows["payments"] = ([{"id": i, "enrollment_id": i, "verified_by": some(30)} for i in range(1, 31)]
                        + [{"id": 40 + i, "booking_id": i, "verified_by": rnd.choice([None, some(30)])} for i in range(1, 7)])
    t = {name: spark.createDataFrame([tuple(r.get(c) for c in schema(name).names) for r in rows[name]], schema(name)) for name in rows}
    start, kinds = datetime(2025, 6, 1, tzinfo=timezone.utc), ["users"] * 12 + list(PATHS.values())
    asked = [(i, start + timedelta(minutes=rnd.randint(0, 300)), rnd.choice(kinds), rnd.choice([None] + list(range(1, 32)) * 3)) for i in range(220)]
    requests = spark.createDataFrame(asked, "request_id bigint, ts timestamp, kind string, id bigint")
    assert check(t, requests) == {"deleted", "not_found", "blocked_booking", "blocked_verifier"}
    assert cascade_delete(t, requests.filter(F.lit(False)))[1].isEmpty()
