"""Follow-up questions stored under changing daily limits, and model calls that survive a failed run."""

import os
from collections import Counter
from datetime import datetime, timedelta, timezone

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tutorgrid.operators import assist
from tutorgrid.session import new_work_dir
from tutorgrid.sources.requests import commands
from tutorgrid.sources.tables import read_table

DAY = datetime(2025, 5, 3, tzinfo=timezone.utc)


def serial(questions, stored_turns, changes, cached, answers):
    """Handle the questions one at a time."""
    counts, out = Counter(), {}
    for rid, ts, user, key in sorted(questions, key=lambda q: (q[1], q[0])):
        limit = 10
        for when, writer, value in sorted(changes):
            if (when, writer) < (ts, rid):
                limit = int(value) if value.isdigit() else 10
        used = sum(1 for u, t in stored_turns if u == user and t.date() == ts.date() and t < ts) + counts[user, ts.date()]
        reason = "quota" if used >= limit else "not_cached" if key not in cached else "no_answer" if rid not in answers else None
        out[rid] = reason
        counts[user, ts.date()] += reason is None
    return out


def test_stored_questions_use_up_the_quota(spark):
    # Made-up questions of three users over two days; every fifth has no explanation, every seventh no good answer.
    at = lambda minute: DAY + timedelta(minutes=minute * 7 % 2880)
    questions = [(i, at(i * 31), i % 3 + 1, ("topic", i % 5 + 1)) for i in range(1, 260)]
    turns = [(1, DAY + timedelta(hours=h)) for h in (1, 2, 30)] + [(2, DAY + timedelta(hours=9))]
    changes = [(DAY + timedelta(hours=h), 10_000 + h, v) for h, v in ((3, "5"), (8, "14"), (15, "abc"), (20, "0"), (40, "25"))]
    cached, answers = {("topic", k) for k in range(1, 5)}, {i for i, *_ in questions if i % 7}
    log = spark.createDataFrame(
        [(i, t, u, "POST", "/ai/followup", '{"type": "%s", "id": %d, "message": "why?"}' % key) for i, t, u, key in questions],
        "request_id bigint, ts timestamp, user_id bigint, method string, path string, body string").withColumn("query", F.lit(None).cast("string"))
    good = '{"candidates": [{"content": {"parts": [{"text": "because %d"}]}}]}'
    responses = spark.createDataFrame(
        [(i, i, 200 if i % 7 else 503, good % i, at(i)) for i, *_ in questions] + [(1000 + i, i, 200, good % 0, at(i) + timedelta(1)) for i in answers],
        "response_id bigint, request_id bigint, status int, body string, received_at timestamp")
    messages = spark.createDataFrame([(i, u, "topic", 1, "user", "q", t) for i, (u, t) in enumerate(turns)],
                                     "id bigint, user_id bigint, resource_type string, resource_id bigint, role string, content string, created_at timestamp")
    outcomes, exchanges = assist.answer_followups(
        commands(log, "POST", "/ai/followup"), responses, spark.createDataFrame(list(cached), "resource_type string, resource_id bigint"),
        messages, changes=spark.createDataFrame(changes, "ts timestamp, request_id bigint, value string"))
    want = serial(questions, turns, changes, cached, answers)
    assert {r["request_id"]: r["reason"] for r in outcomes.collect()} == want
    assert Counter(want.values()).keys() == {None, "quota", "not_cached", "no_answer"}
    rows = exchanges.collect()
    assert {r["request_id"]: r["answer"] for r in rows} == {i: f"because {i}" for i, reason in want.items() if reason is None}
    after = assist.append_chat_turns(messages, exchanges).orderBy("id").collect()
    assert [r["id"] for r in after] == list(range(len(turns) + 2 * len(rows))) and {r["role"] for r in after} == {"user", "model"}


def test_logged_followups_match_a_serial_loop(spark, sf01):
    api, texts = read_table(spark, sf01, "api_requests"), read_table(spark, sf01, "ai_texts")
    questions = commands(api, "POST", "/ai/followup").withColumn("early", assist.first_failed(assist.followup_rules()))
    valid = questions.where("early IS NULL").select("request_id", "ts", "user_id", "fields").collect()
    messages = read_table(spark, sf01, "ai_followup_messages")
    turns = [(r["user_id"], r["created_at"]) for r in messages.where("role = 'user'").collect()]
    cached = {tuple(r) for r in assist.cached_explanations(texts).select("resource_type", "resource_id").collect()}
    good = {r["request_id"] for r in assist.extract_responses(assist.raw_responses(texts), "request_id").where("reason IS NULL").collect()}
    changes = assist.setting_changes(commands(api, "PUT", "/admin/ai/settings"), read_table(spark, sf01, "users"), "daily_message_limit")
    want = serial([(r["request_id"], r["ts"], r["user_id"], (r["fields"]["type"], int(r["fields"]["id"]))) for r in valid], turns,
                  [tuple(r) for r in changes.collect()], cached, good)
    outcomes, _ = assist.answer_followups(questions, assist.raw_responses(texts), assist.cached_explanations(texts), messages, changes=changes)
    assert {r["request_id"]: r["reason"] for r in outcomes.collect() if r["request_id"] in want} == want
    assert None in want.values()


def test_a_failed_and_repeated_run_calls_once_per_item(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(assist, "CALLS_AT_ONCE", 3)
    calls, broken = str(tmp_path / "calls"), str(tmp_path / "broken")
    open(broken, "w").close()

    def generate(rows: pd.DataFrame) -> pd.DataFrame:
        if os.path.exists(broken) and (rows["resource_id"] == 17).any():
            raise RuntimeError("the service went away (made up for the test)")
        with open(calls, "a") as log:
            log.writelines(f"{i}\n" for i in rows["resource_id"])
        return pd.DataFrame({"status": 200, "body": [f'{{"candidates": [{{"content": {{"parts": [{{"text": "{i}"}}]}}}}]}}' for i in rows["resource_id"]]})

    prompts = spark.range(40).selectExpr("'topic' AS resource_type", "id AS resource_id", "'{}' AS request_json")
    cache = spark.createDataFrame([("topic", 5, "old", DAY)], "resource_type string, resource_id bigint, content string, updated_at timestamp")
    ledger = new_work_dir(spark, "calls")
    with pytest.raises(Exception, match="went away"):
        assist.explanation_backfill(prompts, cache, generate, DAY, ledger, partitions=2)
    before = len(open(calls).readlines())
    os.remove(broken)
    filled, usage, rejects = assist.explanation_backfill(prompts, cache, generate, DAY, ledger, partitions=2)
    assert 0 < before < 39 and sorted(int(x) for x in open(calls)) == [i for i in range(40) if i != 5]
    assert {r["resource_id"]: r["content"] for r in filled.collect()} == {i: "old" if i == 5 else str(i) for i in range(40)}
    assert usage.count() == 39 and rejects.isEmpty()
