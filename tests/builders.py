"""Small hand-made inputs for tests: snapshot rows and logged command requests.

All names, ids, emails and bodies here are made up for the tests.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

from tutorgrid.sources.requests import commands
from tutorgrid.sources.tables import schema

AS_OF = datetime(2025, 6, 1, tzinfo=timezone.utc)


def at(minutes: float = 0, days: float = 0) -> datetime:
    return AS_OF + timedelta(minutes=minutes, days=days)


def table(spark, name: str, rows: list[dict]):
    s = schema(name)
    return spark.createDataFrame([tuple(r.get(f.name) for f in s.fields) for r in rows], s)


def requests(spark, rows: list[dict]):
    """Access-log rows; ``body`` may be a dict (encoded to JSON) or raw text."""
    out = []
    for i, r in enumerate(rows, start=1):
        body = r.get("body")
        if isinstance(body, dict):
            body = json.dumps(body)
        out.append({"request_id": r.get("request_id", i), "ts": r.get("ts", at(minutes=-100 + i)),
                    "method": r.get("method", "POST"), "path": r["path"], "query": r.get("query"),
                    "user_id": r.get("user_id"), "body": body, "duration_ms": r.get("duration_ms")})
    return table(spark, "api_requests", out)


def cmds(spark, path: str, rows: list[dict], method: str = "POST"):
    return commands(requests(spark, [{**r, "path": path, "method": method} for r in rows]), method, path)


def outcomes(df, key: str = "request_id") -> dict:
    return {r[key]: r.asDict() for r in df.collect()}
