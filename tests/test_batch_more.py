"""More batch commands on small made-up snapshots."""

from datetime import timedelta

from tests.builders import at, cmds, outcomes, table
from tutorgrid.operators import mentor_commands, sweep
from tutorgrid.plans import cascade, snapshots
from tutorgrid.sources.tables import SNAPSHOT_TABLES


def _mentor(i, user, status="approved"):
    return {"id": i, "user_id": user, "display_name": f"M{i}", "hourly_rate_bdt": 1000, "status": status,
            "rating_avg": None, "rating_count": 0, "sessions_completed": 0, "created_at": at(days=-100)}


def _booking(i, status, student=9, mentor=1, slot=None):
    return {"id": i, "slot_id": slot or i, "mentor_id": mentor, "student_id": student, "stack": "Go",
            "amount_bdt": 1000, "platform_fee_bdt": 200, "status": status, "created_at": at(days=-3)}


def test_ratings_refresh_the_mentor_counters(spark):
    bookings = table(spark, "bookings", [_booking(1, "completed"), _booking(2, "completed"),
                                         _booking(3, "confirmed")])
    feedback = table(spark, "interview_feedback", [{"id": 1, "booking_id": 2, "student_rating": 4,
                                                    "mentor_verdict": "hire", "created_at": at(days=-1)}])
    mentors = table(spark, "mentors", [_mentor(1, 100)])
    c = cmds(spark, "/feedback", [{"user_id": 9, "body": {"booking_id": 1, "rating": "5", "comment": " great "}},
                                  {"user_id": 9, "body": {"booking_id": 2, "rating": 3, "comment": "  "}},
                                  {"user_id": 9, "body": {"booking_id": 3, "rating": 5}},
                                  {"user_id": 9, "body": {"booking_id": 1, "rating": 6}},
                                  {"user_id": 8, "body": {"booking_id": 1, "rating": 2}}])
    tables, out = mentor_commands.record_ratings(c, bookings, feedback, mentors)
    got = outcomes(out)
    assert [got[i]["reason"] for i in range(1, 6)] == [None, None, "not_completed", "bad_rating", "not_found"]
    assert str(got[1]["new_rating_avg"]) == "4.00"
    fb = {r["booking_id"]: r for r in tables["interview_feedback"].collect()}
    assert (fb[1]["student_rating"], fb[1]["student_comment"]) == (5, "great")
    assert (fb[2]["student_rating"], fb[2]["student_comment"], fb[2]["mentor_verdict"]) == (3, None, "hire")
    m = tables["mentors"].first()
    assert (str(m["rating_avg"]), m["rating_count"]) == ("4.00", 2)


def test_completion_writes_the_mentor_half_once(spark):
    bookings = table(spark, "bookings", [_booking(1, "confirmed"), _booking(2, "confirmed"), _booking(3, "paid")])
    feedback = table(spark, "interview_feedback", [{"id": 7, "booking_id": 1, "student_rating": 5,
                                                    "created_at": at(days=-1)}])
    mentors = table(spark, "mentors", [_mentor(1, 100)])
    c = cmds(spark, "/mentor/complete", [
        {"user_id": 100, "body": {"booking_id": 1, "verdict": " Lean_Hire ", "notes": "ok"}},
        {"user_id": 100, "body": {"booking_id": 1, "verdict": "hire"}},
        {"user_id": 100, "body": {"booking_id": 2, "verdict": "maybe", "no_show": True}},
        {"user_id": 100, "body": {"booking_id": 3, "verdict": "maybe"}},
        {"user_id": 101, "body": {"booking_id": 2}}])
    tables, out = mentor_commands.complete_sessions(c, mentors, bookings, feedback)
    got = outcomes(out)
    assert [(got[i]["reason"], got[i]["new_status"]) for i in range(1, 6)] == [
        (None, "completed"), ("not_confirmed", None), (None, "no_show"), ("bad_verdict", None), ("not_found", None)]
    fb = {r["booking_id"]: r for r in tables["interview_feedback"].collect()}
    assert set(fb) == {1} and (fb[1]["mentor_verdict"], fb[1]["student_rating"]) == ("lean_hire", 5)
    assert tables["mentors"].first()["sessions_completed"] == 1


def test_applications_create_once_and_replace_tags(spark):
    mentors = table(spark, "mentors", [_mentor(1, 100)])
    stacks = table(spark, "mentor_stacks", [{"id": 1, "mentor_id": 1, "stack": "Old"}])
    c = cmds(spark, "/mentor/apply", [
        {"user_id": 200, "body": {"display_name": "New", "stacks": ["Go"]}},
        {"user_id": 200, "body": {"display_name": "Newer", "hourly_rate_bdt": "700", "stacks": ["Rust", "Go"]}},
        {"user_id": 100, "body": {"display_name": "Edit", "stacks": ["Java", "java"]}},
        {"user_id": None, "body": {"display_name": "X", "stacks": ["Go"]}}])
    tables, out = mentor_commands.upsert_mentors(c, mentors, stacks)
    got = outcomes(out)
    assert [(got[i]["reason"], got[i]["created"]) for i in range(1, 5)] == [
        (None, True), (None, False), (None, False), ("unauthenticated", None)]
    m = {r["user_id"]: r for r in tables["mentors"].collect()}
    assert (m[200]["display_name"], m[200]["hourly_rate_bdt"], m[200]["status"]) == ("Newer", 700, "pending")
    assert (m[100]["display_name"], m[100]["status"]) == ("Edit", "approved")
    tags = {}
    for r in tables["mentor_stacks"].collect():
        tags.setdefault(r["mentor_id"], []).append(r["stack"])
    assert sorted(tags[1]) == ["Java", "java"] and sorted(tags[m[200]["id"]]) == ["Go", "Rust"]


def test_suspension_cancels_open_future_slots_only(spark):
    users = table(spark, "users", [{"id": 1, "role": "admin"}])
    mentors = table(spark, "mentors", [_mentor(1, 100)])
    slots = table(spark, "mentor_slots", [
        {"id": i, "mentor_id": 1, "start_at": s, "end_at": s + timedelta(minutes=30), "status": st,
         "created_at": at(days=-9)}
        for i, s, st in ((1, at(days=1), "open"), (2, at(days=-1), "open"), (3, at(days=2), "held"))])
    c = cmds(spark, "/admin/mentors", [{"user_id": 1, "body": {"mentor_id": 1, "status": " SUSPENDED "}},
                                       {"user_id": 1, "body": {"mentor_id": 1, "status": "approved"}},
                                       {"user_id": 1, "body": {"mentor_id": 2, "status": "approved"}},
                                       {"user_id": 1, "body": {"mentor_id": 1, "status": "gone"}}], method="PUT")
    tables, out = mentor_commands.moderate_mentors(c, users, mentors, slots)
    got = outcomes(out)
    assert [got[i]["reason"] for i in range(1, 5)] == [None, None, "not_found", "bad_status"]
    assert tables["mentors"].first()["status"] == "approved"
    assert {r["id"]: r["status"] for r in tables["mentor_slots"].collect()} == {1: "cancelled", 2: "open", 3: "held"}


def test_hold_sweeps_are_idempotent(spark):
    bookings = table(spark, "bookings", [{**_booking(1, "pending_payment"), "hold_expires_at": at(minutes=-1)},
                                         {**_booking(2, "pending_payment"), "hold_expires_at": at()},
                                         _booking(3, "expired")])
    slots = table(spark, "mentor_slots", [{"id": i, "mentor_id": 1, "start_at": at(days=-2), "end_at": at(days=-2),
                                           "status": "held", "created_at": at(days=-5)} for i in (1, 2, 3)])
    payments = table(spark, "payments", [{"id": 10 + i, "booking_id": i, "provider": "manual", "amount_bdt": 1,
                                          "status": "initiated", "created_at": at(), "updated_at": at()}
                                         for i in (1, 2, 3)])
    tables, changes = sweep.expire_booking_holds(bookings, slots, payments, at())
    assert sorted((r["entity"], r["id"], r["new_status"]) for r in changes.collect()) == [
        ("booking", 1, "expired"), ("payment", 11, "failed"), ("payment", 13, "failed"), ("slot", 1, "open")]
    _, again = sweep.expire_booking_holds(tables["bookings"], tables["mentor_slots"], tables["payments"], at())
    assert again.count() == 0


def _snapshot(spark, bad_rating=False):
    t = {name: table(spark, name, []) for name in SNAPSHOT_TABLES}
    t["users"] = table(spark, "users", [{"id": 1}, {"id": 9}])
    t["mentors"] = table(spark, "mentors", [_mentor(1, 1), _mentor(2, 9, status="rejected")])
    t["mentor_slots"] = table(spark, "mentor_slots", [{"id": 5, "mentor_id": 2, "start_at": at(), "end_at": at(),
                                                       "status": "booked", "created_at": at()}])
    t["bookings"] = table(spark, "bookings", [_booking(3, "completed", mentor=2, slot=5)])
    t["interview_feedback"] = table(spark, "interview_feedback", [
        {"id": 1, "booking_id": 3, "student_rating": 7 if bad_rating else 4, "created_at": at()}])
    return t


def test_publish_switches_only_after_a_clean_audit(spark, tmp_path):
    store = str(tmp_path / "store")
    first = snapshots.publish_snapshot(spark, _snapshot(spark), store)
    assert all(r["published"] for r in first.collect())
    version = snapshots.read_pointer(spark, store)["version"]
    bad = snapshots.publish_snapshot(spark, _snapshot(spark, bad_rating=True), store)
    assert not any(r["published"] for r in bad.collect())
    assert snapshots.read_pointer(spark, store)["version"] == version
    assert snapshots.current_tables(spark, store, ["users"])["users"].count() == 2


def test_cascade_blocks_when_a_booking_would_dangle(spark):
    t = _snapshot(spark)
    ask = lambda *rows: spark.createDataFrame([(i, at(), *row) for i, row in enumerate(rows)], "request_id bigint, ts timestamp, kind string, id bigint")
    tables, report = cascade.cascade_delete(t, ask(("mentors", 1), ("mentors", 2), ("mentors", 99)))
    got = {r["id"]: r["outcome"] for r in report.collect()}
    assert got == {1: "deleted", 2: "blocked_booking", 99: "not_found"}
    assert sorted(r["id"] for r in tables["mentors"].collect()) == [2]
    tables, report = cascade.cascade_delete(t, ask(("bookings", 3)))
    assert [r["outcome"] for r in report.collect()] == ["deleted"]
    assert tables["interview_feedback"].count() == 0 and tables["bookings"].count() == 0


def test_every_audit_rule_fires(spark):
    from tutorgrid.operators.audit import constraint_audit
    t = _snapshot(spark)
    t["users"] = table(spark, "users", [{"id": 1}, {"id": 9}, {"id": 9}, {"id": None}])
    t["mentors"] = table(spark, "mentors", [_mentor(1, 1), _mentor(2, 1), _mentor(3, 77)])
    t["mentor_stacks"] = table(spark, "mentor_stacks", [{"id": 1, "mentor_id": 1, "stack": "Go"},
                                                        {"id": 2, "mentor_id": 1, "stack": "Go"}])
    t["mentor_slots"] = table(spark, "mentor_slots", [
        {"id": 5, "mentor_id": 2, "start_at": at(), "end_at": at(), "status": "open", "created_at": at()},
        {"id": 6, "mentor_id": 2, "start_at": at(), "end_at": at(), "status": "open", "created_at": at()}])
    t["bookings"] = table(spark, "bookings", [_booking(3, "completed", slot=5), _booking(4, "confirmed", slot=5)])
    t["interview_feedback"] = table(spark, "interview_feedback", [
        {"id": 1, "booking_id": 3, "student_rating": 7, "created_at": at()},
        {"id": 2, "booking_id": 3, "created_at": at()}])
    t["courses"] = table(spark, "courses", [{"id": 7, "mentor_id": 1, "title": "C", "stack": "Go", "level": "x",
                                            "price_bdt": 1, "duration_weeks": 1, "seat_limit": 1,
                                            "enrolled_count": 2, "status": "draft", "created_at": at(),
                                            "updated_at": at()}])
    t["course_syllabus"] = table(spark, "course_syllabus", [{"id": 1, "course_id": 7, "position": 1, "title": "A"},
                                                            {"id": 2, "course_id": 7, "position": 1, "title": "B"}])
    t["enrollments"] = table(spark, "enrollments", [
        {"id": e, "course_id": 7, "student_id": 9, "amount_bdt": 1, "platform_fee_bdt": 0, "status": "active",
         "created_at": at()} for e in (1, 2)])
    t["payments"] = table(spark, "payments", [
        {"id": 1, "booking_id": 3, "enrollment_id": 1, "provider": "manual", "amount_bdt": 1, "status": "paid",
         "provider_txn_id": "ab12cd34", "idempotency_key": "k", "created_at": at(), "updated_at": at()},
        {"id": 2, "booking_id": 99, "provider": "manual", "amount_bdt": 1, "status": "paid",
         "provider_txn_id": "AB12CD34", "idempotency_key": "k", "created_at": at(), "updated_at": at()}])
    rules = {(r["tbl"], r["rule"]) for r in constraint_audit(t).collect()}
    assert rules == {
        ("users", "pk"), ("mentors", "fk_user_id"), ("mentors", "uq_mentors"), ("mentor_stacks", "uq_stack"),
        ("mentor_slots", "uq_slot"), ("bookings", "uq_live_booking"), ("payments", "fk_booking_id"),
        ("payments", "uq_idem"), ("payments", "uq_txn"), ("payments", "target"),
        ("interview_feedback", "uq_feedback"), ("interview_feedback", "rating"), ("courses", "seats"),
        ("course_syllabus", "uq_syllabus"), ("enrollments", "uq_live_enrollment")}
