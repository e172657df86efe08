"""Each batch job must give the outcomes of applying its logged commands one at a time."""

import os
from datetime import timezone

import pytest

from tests import serial
from tests.builders import AS_OF
from tutorgrid.operators import mentor_commands
from tutorgrid.sources.requests import commands, route_requests
from tutorgrid.sources.tables import read_table


def _rows(df, key="id"):
    out = {}
    for r in df.collect():
        d = r.asDict()
        for k, v in d.items():
            if hasattr(v, "tzinfo") and v is not None and v.tzinfo is None and hasattr(v, "hour"):
                d[k] = v.replace(tzinfo=timezone.utc)
        out[d[key]] = d
    return out


def _reqs(spark, root, method, path):
    return list(_rows(route_requests(read_table(spark, root, "api_requests"), method, path), "request_id").values())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_slot_proposals_match_serial(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    t = {n: read_table(spark, root, n) for n in ("api_requests", "mentors", "mentor_slots")}
    _, out = mentor_commands.publish_slots(commands(t["api_requests"], "POST", "/mentor/slots"), t["mentors"],
                                           t["mentor_slots"], AS_OF)
    got = {r["request_id"]: r["reason"] for r in out.collect()}
    by_user = {m["user_id"]: m for m in _rows(t["mentors"]).values()}
    want = serial.publish_slots(_reqs(spark, root, "POST", "/mentor/slots"), by_user, _rows(t["mentor_slots"]),
                                AS_OF)
    assert got == want
