"""Users and assistant jobs on made-up rows and against brute-force counts."""

import json

import pandas as pd
from pyspark.sql import functions as F

from tests.builders import at, cmds, outcomes, table
from tests.compare import assert_same
from tutorgrid.operators import assist, users
from tutorgrid.sources.requests import commands
from tutorgrid.sources.tables import read_table


def test_progress_lists_decode_with_defaults(spark):
    rows = [{"id": 1, "completed_topics": "[3,17]", "completed_subtopics": ' ["a", "b"] ',
             "solved_resources": None},
            {"id": 2, "name": "N", "completed_topics": "  ", "completed_subtopics": "{}",
             "solved_resources": "[1,"}]
    got = {r["id"]: r for r in users.user_progress(table(spark, "users", rows)).collect()}
    assert got[1]["completed_topics"] == ["3", "17"] and got[1]["completed_subtopics"] == ["a", "b"]
    assert got[1]["solved_resources"] == [] and got[1]["name"] == "" and got[1]["solutions_contributed"] == 0
    assert got[2]["completed_topics"] == [] and got[2]["completed_subtopics"] is None
    assert got[2]["solved_resources"] is None


def test_signups_first_wins_and_ids_follow_order(spark):
    u = table(spark, "users", [{"id": 40, "email": "Taken@x.test"}])
    c = cmds(spark, "/register", [{"body": {"email": "Taken@x.test"}}, {"body": {"email": "taken@x.test", "name": "A"}},
                                  {"body": {"email": "taken@x.test"}}, {"body": {"email": "   "}},
                                  {"body": {"name": "no email"}}, {"body": "[]"}, {"body": {"email": "z@x.test"}}])
    out, new_users = users.import_users(c, u)
    got = outcomes(out)
    assert [got[i]["reason"] for i in range(1, 8)] == ["email_taken", None, "email_taken", "email_blank",
                                                       "email_blank", "bad_json", None]
    added = {r["email"]: r["id"] for r in new_users.filter("id > 40").collect()}
    assert added == {"taken@x.test": 41, "z@x.test": 42}


def test_profile_patch_overwrites_present_fields_only(spark):
    u = table(spark, "users", [{"id": 1, "name": "Old", "institute": "I", "solutions_contributed": 3,
                                "completed_topics": "[1]", "solved_resources": "[9]"}])
    c = cmds(spark, "/user-profile", [{"user_id": 1, "body": {"name": "New", "completed_topics": ["3", "17"]}},
                                      {"user_id": 1, "body": {"institute": None, "solved_resources": []}},
                                      {"user_id": 2, "body": {"name": "Nobody"}}], method="PUT")
    got = users.patch_profiles(c, u).collect()
    assert len(got) == 1
    r = got[0]
    assert (r["name"], r["institute"], r["solutions_contributed"]) == ("New", None, 3)
    assert json.loads(r["completed_topics"]) == ["3", "17"] and r["solved_resources"] == "[]"


def test_settings_last_admin_write_wins(spark):
    u = table(spark, "users", [{"id": 1, "role": "Admin"}, {"id": 2, "role": "user"}])
    c = cmds(spark, "/admin/ai/settings", [{"user_id": 1, "body": {"daily_message_limit": 5, "model": "m1"}},
                                           {"user_id": 2, "body": {"model": "hack"}},
                                           {"user_id": 1, "body": {"model": "m2"}}], method="PUT")
    got = {r["key"]: r["value"] for r in users.upsert_settings(c, u).collect()}
    assert got == {"daily_message_limit": "5", "model": "m2"}


def test_daily_quota_counts_only_earlier_stored_questions(spark, sf01):
    api = read_table(spark, sf01, "api_requests")
    msgs = read_table(spark, sf01, "ai_followup_messages")
    got = {r["request_id"]: (r["reason"], r["used"])
           for r in assist.daily_quota(commands(api, "POST", "/ai/followup"), msgs, limit=2).collect()}
    m = msgs.filter((F.col("role") == "user") & F.col("user_id").isNotNull()).select(
        "user_id", "created_at").toPandas()
    m["created_at"] = pd.to_datetime(m["created_at"], utc=True)
    attempts = api.filter("method = 'POST' AND path = '/ai/followup'").dropDuplicates(["request_id"]).toPandas()
    for _, a in attempts.iterrows():
        reason, used = got[a["request_id"]]
        if reason in ("bad_json", "unauthenticated", "missing", "bad_type"):
            assert used is None
            continue
        ts = pd.Timestamp(a["ts"]).tz_localize("UTC") if pd.Timestamp(a["ts"]).tzinfo is None else pd.Timestamp(a["ts"])
        day = ts.normalize()
        same = m[(m["user_id"] == a["user_id"]) & (m["created_at"] >= day) & (m["created_at"] < ts)]
        assert used == len(same)
        assert reason == ("quota" if len(same) >= 2 else None)


def test_chat_threads_in_id_order(spark, sf01):
    sql = ("SELECT user_id, resource_type, resource_id, count(*)::BIGINT AS n, "
           "list({'id': id, 'role': role, 'content': content, 'created_at': created_at} ORDER BY id) AS turns "
           "FROM ai_followup_messages GROUP BY ALL")
    assert_same(assist.chat_history_job(spark, sf01), sf01, sql)
    sql2 = ("SELECT user_id, created_at::DATE AS day, count(*)::BIGINT AS sent FROM ai_followup_messages "
            "WHERE role = 'user' AND user_id IS NOT NULL GROUP BY ALL")
    assert_same(assist.daily_message_counts_job(spark, sf01), sf01, sql2)


def test_triage_decisions(spark):
    u = table(spark, "users", [{"id": 1, "role": "ADMIN"}, {"id": 2, "role": "user"}])
    cache = spark.createDataFrame([("topic", 5)], "resource_type string, resource_id bigint")
    c = cmds(spark, "/ai/explanation", [
        {"user_id": None, "body": {"type": "topic", "id": 5}},
        {"user_id": None, "body": {"type": "topic", "id": 5, "regenerate": True}},
        {"user_id": 2, "body": {"type": "topic", "id": 5, "regenerate": True}},
        {"user_id": 1, "body": {"type": "topic", "id": 5, "regenerate": True}},
        {"user_id": None, "body": {"type": "solution", "id": 6}},
        {"user_id": None, "body": {"type": "topic", "id": 6}},
        {"user_id": 2, "body": {"type": "Topic", "id": 6}},
        {"user_id": 2, "body": {"type": "topic", "id": "0"}}])
    got = outcomes(assist.explanation_triage(c, cache, u))
    assert [got[i]["decision"] for i in range(1, 9)] == ["hit", "unauthorized", "forbidden", "generate",
                                                         "unauthorized", "generate", "bad_request", "bad_request"]


def test_responses_refused_when_failed_or_empty(spark):
    good = json.dumps({"candidates": [{"content": {"parts": [{"text": "hi"}]}}],
                       "usageMetadata": {"totalTokenCount": 7}})
    rows = [(1, 200, good), (2, 500, good), (3, 200, '{"candidates": []}'), (4, 200, "oops")]
    df = spark.createDataFrame(rows, "response_id bigint, status int, body string")
    got = {r["response_id"]: r for r in assist.extract_responses(df).collect()}
    assert (got[1]["text"], got[1]["total_tokens"], got[1]["thoughts_tokens"]) == ("hi", 7, 0)
    assert [got[i]["reason"] for i in (2, 3, 4)] == ["http_status", "no_parts", "bad_body"]


def _echo(calls):
    bodies = [json.dumps({"candidates": [{"content": {"parts": [{"text": f"len {len(r)}"}]}}],
                          "usageMetadata": {"totalTokenCount": 3}}) for r in calls["request_json"]]
    return pd.DataFrame({"status": [200] * len(bodies), "body": bodies})


def test_second_backfill_generates_nothing(spark):
    ctx = spark.createDataFrame([("topic", 1, "Graphs", None, None, None), ("topic", 2, "Trees", "DSA", None, None),
                                 ("solution", 3, "Two sum", None, " ", "no_code")],
                                "resource_type string, resource_id bigint, name string, context string, "
                                "code string, reason string")
    prompts = assist.explanation_prompts(ctx)
    empty = spark.createDataFrame([], "resource_type string, resource_id bigint, content string, "
                                      "updated_at timestamp")
    cache, usage, rejects = assist.explanation_backfill(prompts, empty, _echo, at())
    cache = spark.createDataFrame(cache.collect(), cache.schema)
    assert sorted(r["resource_id"] for r in cache.collect()) == [1, 2]
    assert usage.count() == 2 and rejects.count() == 0
    _, usage2, _ = assist.explanation_backfill(prompts, cache, _echo, at())
    assert usage2.count() == 0
