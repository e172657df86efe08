"""Chat formatting: link tool calls with their results and write canonical JSON.

Calls and results meet in a hash join on the call's identifier.  A call may need
other calls; calls are ordered topologically.  Arguments are checked against the tool's
schema.  Every call, result and message becomes one line of canonical JSON (keys
sorted, no spaces), so a conversation of any length is never gathered: its lines
are in order by ``conv_id``, ``turn``, ``depth``, ``call_id`` and ``part``.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tutorgrid.functions.components import connected_components
from tutorgrid.functions.folds import fold_sorted_groups
from tutorgrid.session import cut_lineage

_TYPES = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list, "object": dict, "null": type(None)}
ROUNDS = 2


def canonical_json(value) -> str:
    """JSON text with sorted keys, no spaces and characters as they are; half a surrogate pair, which no text can hold, as an escape."""
    return _writable(json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False))


def _writable(text: str) -> str:
    return re.sub("[\ud800-\udfff]", lambda half: f"\\u{ord(half[0]):04x}", text)


def _has_type(value, expected: str) -> bool:
    return isinstance(value, _TYPES[expected]) and not (isinstance(value, bool) and expected in ("integer", "number"))


def argument_problem(text: str | None, schema: dict | None) -> str | None:
    """Why arguments don't fit a schema with ``properties``, ``required`` and ``additionalProperties``, or None.

    A property's ``type`` is one type's name or a list of them.
    """
    if schema is None:
        return "unknown tool"
    try:
        value = json.loads(text or "")
    except ValueError:
        return "arguments are not JSON"
    except RecursionError:
        return "arguments are nested too deeply"
    if not isinstance(value, dict):
        return "arguments are not an object"
    known = schema.get("properties", {})
    for name in schema.get("required", []):
        if name not in value:
            return f"missing {name}"
    for name in sorted(value):
        if name not in known:
            if schema.get("additionalProperties") is False:
                return _writable(f"unexpected {name}")
            continue
        expected = known[name].get("type", [])
        types = [expected] if isinstance(expected, str) else expected
        if not all(kind in _TYPES for kind in types):
            return f"{name} has a type that the schema doesn't explain"
        if types and not any(_has_type(value[name], kind) for kind in types):
            return f"{name} is not {' or '.join(types)}"
        if "enum" in known[name] and value[name] not in known[name]["enum"]:
            return f"{name} has no allowed value"
    return None


def _order_chain(waits: pd.DataFrame) -> pd.DataFrame:
    """Depths of connected calls: a call is placed once all that it needs is."""
    waiting, needed_by, depth, deepest = Counter(waits["call_id"]), {}, {}, {}
    for call, need, known in zip(waits["call_id"], waits["need"], waits["known"], strict=True):
        needed_by.setdefault(need, []).append(call)
        if known >= 0:
            depth[need] = known
    todo, found = list(depth), []
    while todo:
        need = todo.pop()
        for call in needed_by.get(need, ()):
            deepest[call] = max(deepest.get(call, 0), depth[need] + 1)
            waiting[call] -= 1
            if not waiting[call]:
                depth[call] = deepest[call]
                found.append((call, depth[call]))
                todo.append(call)
    return pd.DataFrame(found, columns=["call_id", "depth"]).astype({"depth": "int32"})


def order_calls(calls: DataFrame) -> DataFrame:
    """``call_id`` and ``depth``: 0 for calls that need no other, else one more than the deepest call needed.

    ``calls`` has ``call_id`` and ``needs`` (an array of identifiers).  Calls on
    a cycle, or that need one of these or an unknown call, have no row.  The
    first ``ROUNDS`` depths, which hold most calls, are placed in a round each.
    What remains are chains, each of which is gone through once, however long it is.
    """
    ids = calls.select("call_id", "needs").where("call_id IS NOT NULL")
    newest = cut_lineage(ids.where(F.coalesce(F.size("needs"), F.lit(0)) <= 0).select("call_id", F.lit(0).alias("depth")).distinct())
    waits = cut_lineage(ids.where(F.size("needs") > 0).select("call_id", F.explode(F.array_distinct("needs")).alias("need")).distinct())
    done = [newest]
    met = lambda: waits.join(newest.select(F.col("call_id").alias("need"), F.col("depth").alias("known")), "need", "left")
    for depth in range(1, ROUNDS + 1):
        state = cut_lineage(met())
        open_ = state.where("known IS NULL").select("call_id").distinct()
        ready = state.where("known IS NOT NULL").select("call_id").distinct().join(open_, "call_id", "left_anti")
        newest = cut_lineage(ready.select("call_id", F.lit(depth).alias("depth")))
        done.append(newest)
        waits = state.where("known IS NULL").select("call_id", "need")
    if not waits.isEmpty():
        rest = cut_lineage(met().select("call_id", "need", F.coalesce("known", F.lit(-1)).alias("known")))
        chains = connected_components(rest.select(F.col("call_id").alias("a"), F.col("need").alias("b")))
        grouped = rest.join(chains.withColumnRenamed("node", "call_id"), "call_id")
        done.append(fold_sorted_groups(grouped, "root", ["call_id"], _order_chain, "call_id string, depth int"))
    return reduce(DataFrame.unionAll, done)


def format_tool_calls(messages: DataFrame, calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row of canonical JSON for each message, call and result.

    ``messages``: ``conv_id``, ``turn``, ``role``, ``text``; ``calls``: ``conv_id``,
    ``turn``, ``call_id``, ``name``, ``arguments`` (JSON text), ``needs``; ``results``:
    ``call_id``, ``content``.  Returns ``conv_id``, ``turn``, ``depth``, ``call_id``,
    ``part`` (message, call or result), ``status`` and ``json``.

    ``status`` is ``ok``, the problem of the arguments, ``no order`` for a call on a
    cycle or in need of an unknown call, ``no result`` for a call without one, and
    ``no call`` for a result whose call doesn't exist; such a result has no
    conversation.  Arguments that can't be read, or nest too deeply, are written as text.  Rows repeated in full count once for calls and results.  A
    null text or content is written as JSON null, a null identifier links with nothing.
    """
    def check(names: pd.Series, arguments: pd.Series) -> pd.Series:
        return pd.Series([argument_problem(a, schemas.get(n)) for n, a in zip(names, arguments, strict=True)], dtype="object")

    def write_call(ids: pd.Series, names: pd.Series, arguments: pd.Series) -> pd.Series:
        def line(i, n, a):
            try:
                a = json.loads(a or "")
            except (ValueError, RecursionError):
                pass  # kept as text; the status tells
            return canonical_json({"role": "assistant", "tool_calls": [{"id": i, "name": n, "arguments": a}]})
        return pd.Series([line(*x) for x in zip(ids, names, arguments, strict=True)], dtype="object")

    def write_text(roles: pd.Series, texts: pd.Series, ids: pd.Series) -> pd.Series:
        return pd.Series([canonical_json({"role": r, "content": t} | ({} if i is None else {"tool_call_id": i}))
                          for r, t, i in zip(roles, texts, ids, strict=True)], dtype="object")

    problem, as_call, as_text = (F.pandas_udf(f, "string") for f in (check, write_call, write_text))
    own = calls.select("conv_id", "turn", "call_id", "name", "arguments", "needs").distinct().withColumn("called", F.lit(True))
    answers = results.select(F.col("call_id").alias("answers"), "content").distinct().withColumn("answered", F.lit(True))
    ordered = own.join(order_calls(own), "call_id", "left")
    linked = cut_lineage(ordered.join(answers, F.col("call_id") == F.col("answers"), "full_outer"))
    known = linked.where("called")
    status = F.coalesce(problem("name", "arguments"), F.when(F.col("depth").isNull(), "no order"),
                        F.when(F.col("answered").isNull(), "no result"), F.lit("ok"))
    lines = ["conv_id", "turn", "depth", "call_id", "part", "status", "json"]
    call_rows = known.dropDuplicates(["conv_id", "turn", "call_id", "name", "arguments"]).withColumn("part", F.lit("call")).withColumn("status", status).withColumn(
        "json", as_call("call_id", "name", "arguments")).select(lines)
    result_rows = linked.where("answered").withColumn("part", F.lit("result")).withColumn(
        "status", F.when(F.col("called").isNull(), "no call").otherwise("ok")).withColumn(
        "json", as_text(F.lit("tool"), "content", "answers")).withColumn("call_id", F.col("answers")).select(lines)
    message_rows = messages.select("conv_id", "turn", F.lit(-1).alias("depth"), F.lit(None).cast("string").alias("call_id"),
                                   F.lit("message").alias("part"), F.lit("ok").alias("status"),
                                   as_text("role", "text", F.lit(None).cast("string")).alias("json"))
    return message_rows.unionByName(call_rows).unionByName(result_rows)
