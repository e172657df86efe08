"""Brute-force references for batch commands: apply logged commands one at a time
in (ts, request_id) order over plain Python dicts."""

from __future__ import annotations

import json
import re
from datetime import timedelta

ALIASES = {"slotId": "slot_id", "courseId": "course_id", "subtopicId": "subtopic_id", "topicId": "topic_id"}
_EDGE = re.compile(r"^[\x00-\x20]+|[\x00-\x20]+$")


def parse(body):
    """A JSON object body as a dict, or None when unusable (bad text, not an object, repeated key)."""
    if body is None:
        return None

    def pairs(items):
        keys = [k for k, _ in items]
        if len(keys) != len(set(keys)):
            raise ValueError("repeated key")
        return dict(items)
    try:
        obj = json.loads(body, object_pairs_hook=pairs)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    for alias, name in ALIASES.items():
        if alias in obj and name not in obj:
            obj[name] = obj.pop(alias)
    return obj


def trim(s):
    return None if s is None else _EDGE.sub("", s)


def text(obj, key):
    v = obj.get(key)
    if v is None:
        return None
    if isinstance(v, bool):
        v = "true" if v else "false"
    v = trim(str(v))
    return v or None


def long(obj, key):
    v = obj.get(key)
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, str) and re.fullmatch(r"[+-]?[0-9]+", trim(v) or ""):
        return int(trim(v))
    return None


def ordered(reqs):
    seen = {}
    for r in reqs:
        seen.setdefault(r["request_id"], r)
    return sorted(seen.values(), key=lambda r: (r["ts"], r["request_id"]))


def allocate_seats(reqs, courses, mentors, enrollments, as_of):
    live = {"pending_payment", "payment_review", "active", "completed"}
    count = {c["id"]: c["enrolled_count"] for c in courses.values()}
    for e in enrollments:
        if e["status"] == "pending_payment" and e["hold_expires_at"] is not None and e["hold_expires_at"] < as_of:
            e["status"] = "expired"
            count[e["course_id"]] = max(count[e["course_id"]] - 1, 0)
    holding = {(e["course_id"], e["student_id"]) for e in enrollments if e["status"] in live}
    out = {}
    for r in ordered(reqs):
        obj = parse(r["body"])
        cid = long(obj, "course_id") if obj is not None else None
        c = courses.get(cid)
        m = mentors.get(c["mentor_id"]) if c else None
        if obj is None:
            reason = "bad_json"
        elif r["user_id"] is None:
            reason = "unauthenticated"
        elif cid is None:
            reason = "missing"
        elif c is None:
            reason = "course_not_found"
        elif c["status"] != "published":
            reason = "not_published"
        elif m is None or m["status"] != "approved":
            reason = "mentor_not_approved"
        elif m["user_id"] == r["user_id"]:
            reason = "own_course"
        elif (cid, r["user_id"]) in holding:
            reason = "already_enrolled"
        elif count[cid] >= c["seat_limit"]:
            reason = "full"
        else:
            reason = None
            count[cid] += 1
            holding.add((cid, r["user_id"]))
        out[r["request_id"]] = reason
    return out


def allocate_slots(reqs, slots, mentors, bookings, as_of):
    status = {s["id"]: s["status"] for s in slots.values()}
    for b in bookings:
        if b["status"] == "pending_payment" and b["hold_expires_at"] is not None and b["hold_expires_at"] < as_of:
            if status.get(b["slot_id"]) == "held":
                status[b["slot_id"]] = "open"
    out = {}
    for r in ordered(reqs):
        obj = parse(r["body"])
        sid = long(obj, "slot_id") if obj is not None else None
        s = slots.get(sid)
        m = mentors.get(s["mentor_id"]) if s else None
        if obj is None:
            reason = "bad_json"
        elif r["user_id"] is None:
            reason = "unauthenticated"
        elif sid is None or text(obj, "stack") is None:
            reason = "missing"
        elif s is None:
            reason = "slot_not_found"
        elif m is None or m["status"] != "approved":
            reason = "mentor_not_approved"
        elif s["start_at"] < as_of:
            reason = "slot_past"
        elif m["user_id"] == r["user_id"]:
            reason = "own_slot"
        elif status[sid] != "open":
            reason = "slot_taken"
        else:
            reason = None
            status[sid] = "held"
        out[r["request_id"]] = reason
    return out


def publish_slots(reqs, mentors_by_user, slots, as_of):
    width = timedelta(minutes=30)
    live = [(s["mentor_id"], s["start_at"], s["end_at"]) for s in slots.values() if s["status"] != "cancelled"]
    starts = {(s["mentor_id"], s["start_at"]) for s in slots.values()}
    iso = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:[0-9]{2})$")
    from datetime import datetime
    out = {}
    for r in ordered(reqs):
        obj = parse(r["body"])
        m = mentors_by_user.get(r["user_id"])
        raw = text(obj, "start_at") if obj is not None else None
        start = None
        if raw and iso.match(raw):
            try:
                start = datetime.fromisoformat(raw.replace("Z", "+00:00"))
            except ValueError:
                start = None
        link = text(obj, "meeting_link") if obj is not None else None
        if obj is None:
            reason = "bad_json"
        elif r["user_id"] is None:
            reason = "unauthenticated"
        elif start is None:
            reason = "bad_time"
        elif start < as_of:
            reason = "past"
        elif link is not None and not link.startswith("https://"):
            reason = "bad_link"
        elif m is None or m["status"] != "approved":
            reason = "not_approved"
        elif any(mid == m["id"] and s < start + width and e > start for mid, s, e in live):
            reason = "overlap"
        elif (m["id"], start) in starts:
            reason = "duplicate"
        else:
            reason = None
            live.append((m["id"], start, start + width))
            starts.add((m["id"], start))
        out[r["request_id"]] = reason
    return out
