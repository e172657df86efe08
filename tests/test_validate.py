"""Validators: the first failed rule in order, at the boundaries.  Bodies are made up."""

from tests.builders import cmds, outcomes
from tutorgrid.operators import validate


def _reasons(df):
    got = outcomes(df)
    return [got[i]["reason"] for i in sorted(got)]


def test_course_rules_in_order(spark):
    ok = {"title": "T", "stack": "Go", "price_bdt": 100}
    bodies = [ok, {**ok, "title": "  "}, {**ok, "stack": None}, {**ok, "price_bdt": 99},
              {**ok, "price_bdt": "100000"}, {**ok, "price_bdt": 100001}, {**ok, "price_bdt": 150.5},
              {**ok, "duration_weeks": 0}, {**ok, "duration_weeks": "104"}, {**ok, "seat_limit": 1001},
              {**ok, "level": " Advanced "}, {**ok, "level": "expert"}, {**ok, "meeting_link": "http://x"},
              {**ok, "start_date": "2025-02-30"}, {**ok, "start_date": "2025-02-28"}]
    c = cmds(spark, "/mentor/courses", [{"user_id": 1, "body": b} for b in bodies] +
             [{"user_id": 1, "body": "not json"}])
    out = validate.validate_courses(c)
    assert _reasons(out) == [None, "title", "stack", "price", None, "price", "price", "weeks", None, "seats",
                             None, "level", "link", "start_date", None, "bad_json"]
    levels = {r["request_id"]: r["level_out"] for r in out.collect()}
    assert levels[1] == "beginner" and levels[11] == "advanced" and levels[12] is None


def test_mentor_rules_and_clean_tags(spark):
    ok = {"display_name": "D", "stacks": [" Go ", "go", "", "Go", "Rust"]}
    bodies = [ok, {**ok, "display_name": " "}, {**ok, "hourly_rate_bdt": 99}, {**ok, "hourly_rate_bdt": "abc"},
              {**ok, "hourly_rate_bdt": None}, {**ok, "years_experience": 61}, {**ok, "stacks": [" ", ""]},
              {**ok, "stacks": "Go"}]
    out = validate.validate_mentors(cmds(spark, "/mentor/apply", [{"user_id": 1, "body": b} for b in bodies]))
    assert _reasons(out) == [None, "display_name", "rate", "rate", None, "years", "stacks", "stacks"]
    assert outcomes(out)[1]["stacks_clean"] == ["Go", "go", "Rust"]


def test_submission_formats(spark):
    ok = {"booking_id": 1, "trx_id": "ABCD1234"}
    bodies = [ok, {"trx_id": "ABCD1234"}, {**ok, "enrollment_id": 2}, {**ok, "booking_id": 0, "enrollment_id": 3},
              {**ok, "trx_id": " "}, {**ok, "trx_id": "ABC1234"}, {**ok, "trx_id": "A" * 20},
              {**ok, "trx_id": "A" * 21}, {**ok, "trx_id": "ABCD-1234"}, {**ok, "payer_msisdn": "01712345678"},
              {**ok, "payer_msisdn": "+8801712345678"}, {**ok, "payer_msisdn": "01212345678"}]
    out = validate.validate_submissions(cmds(spark, "/payments/submit", [{"user_id": 1, "body": b} for b in bodies]))
    assert _reasons(out) == [None, "target", "target", None, "trx_missing", "trx_format", None, "trx_format",
                             "trx_format", None, "msisdn_format", "msisdn_format"]
    assert outcomes(out)[1]["trx_upper"] == "ABCD1234"


def test_content_fields_are_not_trimmed(spark):
    ok = {"type": "video", "title": "T", "url": "u"}
    bodies = [ok, {**ok, "type": None}, {"title": "T", "url": "u"}, {**ok, "title": ""}, {**ok, "title": "  "},
              {**ok, "url": ""}]
    out = validate.validate_content(cmds(spark, "/user-suggestions", [{"user_id": 1, "body": b} for b in bodies]))
    assert _reasons(out) == [None, "type", "type", "title", None, "url"]
