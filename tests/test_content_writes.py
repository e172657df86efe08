"""Content writes from the log equal applying them one at a time.  All requests are made up."""

import json
import random

from tests.builders import at, table
from tutorgrid.operators.content import apply_content_changes, content_writes
from tutorgrid.sources.tables import read_table

NEEDED = {"topic": ("name", "category_id"), "subtopic": ("name", "topic_id"), "resource": ("title", "topic_id")}


def test_writes_equal_one_at_a_time(spark):
    rng = random.Random(3)
    kinds = ["topic", "subtopic", "resource"]
    rows = [{"id": n, "kind": kinds[n % 3], "name": f"Row {n}", "topic_id": 1 if n % 3 else None, "sort_order": n} for n in range(1, 9)]
    rows.append({"id": 20, "kind": "category", "name": "Last"})
    log, want, top = [], {r["id"]: (r["kind"], r["name"], r.get("topic_id")) for r in rows}, 20
    for n in range(1, 301):
        method, kind = rng.choice(["POST", "PUT", "PUT", "DELETE"]), rng.choice(kinds)
        # Updates and deletes may name rows that an earlier or a later insert of the batch creates.
        target, name = rng.choice([rng.randrange(1, 11), rng.randrange(18, 70)]), rng.choice([f"Name {n}", f"Name {n}", ""])
        title, parent = NEEDED[kind]
        log.append({"request_id": n, "ts": at(n), "method": method, "path": f"/{kind}s",
                    "query": None if method == "POST" else f"id={target}",
                    "body": None if method == "DELETE" else json.dumps({"id": 3, title: name, parent: 2, "type": "video", "url": "u"})})
        if method == "DELETE":
            if target in want and want[target][0] == kind:
                del want[target]
        elif name and method == "PUT" and target in want and want[target][0] == kind:
            want[target] = (kind, name, None if kind == "topic" else 2)
        elif name and method == "POST":
            top += 1
            want[top] = (kind, name, None if kind == "topic" else 2)
    changed, _ = apply_content_changes(table(spark, "content", rows), content_writes(table(spark, "write_requests", log)))
    got = {r["id"]: (r["kind"], r["name"], r["topic_id"]) for r in changed.collect()}
    assert got == want


def test_ids_of_logged_writes_are_unique(spark, sf01):
    content = read_table(spark, sf01, "content")
    changed, _ = apply_content_changes(content, content_writes(read_table(spark, sf01, "write_requests")))
    new = changed.join(content.select("id"), "id", "left_anti")
    assert changed.count() == changed.select("id").distinct().count() and new.count() > 50
