"""Sessions after logins and logouts, and request attribution.  Emails and tokens are made up."""

from tests.builders import at, requests, table
from tutorgrid.operators import users


def _later(spark, rows):
    return table(spark, "write_requests", [{"method": "POST", **row} for row in rows])


def test_logins_add_and_logouts_delete_sessions(spark):
    people = table(spark, "users", [{"id": 1, "email": "a@x.test", "role": "Admin"},
                                    {"id": 2, "email": "b@x.test", "role": "user"}])
    before = table(spark, "session_data", [
        {"id": 1, "kind": "session", "token": "old", "user_id": 1, "role": "Admin", "expires_at": at(days=-5)},
        {"id": 2, "kind": "session", "token": "left", "user_id": 2, "role": "user", "expires_at": at(days=5)}])
    logins = _later(spark, [{"request_id": 1, "ts": at(), "body": '{"email": "b@x.test"}', "issued_token": "new"},
                            {"request_id": 2, "ts": at(), "body": '{"email": "a@x.test"}'}])
    logouts = _later(spark, [{"request_id": 3, "ts": at(5), "cookie": "theme=dark; session_token=left"},
                             {"request_id": 4, "ts": at(5), "cookie": "old_session_token=new"},
                             {"request_id": 5, "ts": at(5)}])
    got = users.session_table(before, logins, logouts, people).selectExpr(
        "token", "user_id", "role", f"timestampdiff(HOUR, timestamp'{at():%Y-%m-%d %H:%M:%S}', expires_at) AS hours")
    assert sorted(map(tuple, got.collect())) == [("new", 2, "user", 7 * 24), ("old", 1, "Admin", -5 * 24)]


def test_requests_belong_to_the_session_of_their_cookie(spark):
    mentors = table(spark, "mentors", [{"id": 5, "user_id": 2, "status": "approved"}])
    sessions = table(spark, "session_data", [
        {"id": 1, "kind": "session", "token": "t=1", "user_id": 1, "role": "Admin", "expires_at": at()},
        {"id": 2, "kind": "session", "token": "t2", "user_id": 2, "role": "user", "expires_at": at()}])
    cases = {  # request id: (minutes after the expiry time, Cookie header, expected user)
        10: (-5, "session_token=t=1", 1), 11: (0, "lang=en;session_token=t2 ;", 2), 12: (1, "session_token=t2", None),
        13: (-5, "session_token=t2; session_token=t=1", 2), 14: (-5, "old_session_token=t2", None), 15: (-5, None, None),
        16: (-5, "session_token=unknown", None), 17: (-5, "", None), 18: (-5, "session_token=", None)}
    log = requests(spark, [{"request_id": k, "path": "/me", "ts": at(m)} for k, (m, _, _) in cases.items()])
    cookies = table(spark, "session_data", [{"id": k, "kind": "cookie", "request_id": k, "cookie": c}
                                            for k, (_, c, _) in cases.items()])
    got = {r["request_id"]: r for r in users.session_attribution(log, cookies, sessions, mentors).collect()}
    assert {k: r["user_id"] for k, r in got.items()} == {k: user for k, (_, _, user) in cases.items()}
    assert got[10]["is_admin"] and not got[11]["is_admin"]
    assert got[11]["is_approved_mentor"] and got[11]["mentor_id"] == 5 and not got[15]["is_approved_mentor"]
