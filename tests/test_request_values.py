"""Values of request bodies that must keep their JSON type, and writes that must leave the rest of a table alone."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from tests.builders import table
from tutorgrid.operators import users
from tutorgrid.operators.content import apply_content_changes
from tutorgrid.sources.requests import body_fields, body_flags
from tutorgrid.sources.tables import read_table


def test_flags_are_json_booleans_only(spark):
    # Made-up bodies: the same word as a boolean, as text and in an unusable body.
    df = spark.createDataFrame([('{"a": true, "b": "true", "c": false}',), ("{",), (None,)], "body string")
    assert [r[0] for r in df.select(body_flags(F.col("body"))).collect()] == [{"a": True, "c": False}, None, None]


def test_setting_keys_keep_their_spelling(spark):
    df = spark.createDataFrame([('{"topicId": 1}',)], "body string")
    assert df.select(body_fields(F.col("body"), aliases=False)).first()[0] == {"topicId": "1"}


def test_progress_numbers_stay_as_written(spark):
    df = spark.createDataFrame([("[3.0, 1e2]",)], "t string")
    assert df.select(users.decode_list(F.col("t"))).first()[0] == ["3.0", "1e2"]


def _newest(spark, job: str, table: str):
    root = spark.conf.get("spark.checkpoint.dir")
    return spark.read.parquet(max(glob.glob(f"{root}/tutorgrid/{job}/*/{table}.parquet"), key=os.path.getmtime))


def test_patched_users_keep_other_columns(spark, sf01):
    users.patch_profiles_job(spark, sf01).count()
    old, new = read_table(spark, sf01, "users"), _newest(spark, "patch_profiles", "users")
    kept = ["id", "email", "role"]
    assert new.count() == old.count()
    assert old.select(kept).exceptAll(new.select(kept)).isEmpty()


def test_deleted_content_stays_deleted(spark):
    content = table(spark, "content", [{"id": 1, "kind": "topic", "name": "old", "category_id": 1, "sort_order": 0}])
    fields = {"id": "1", "name": "new", "category_id": "1"}
    cmds = spark.createDataFrame([(1, 1, True, "topic", "delete", fields), (2, 2, True, "topic", "update", fields)],
                                 "request_id bigint, ts bigint, ok boolean, kind string, op string, fields map<string,string>")
    assert apply_content_changes(content, cmds)[0].isEmpty()


def test_numbers_stay_as_written(spark):
    body = r'{"a": 1e2, "b": 0.10, "c": "x 1.50 \" 2", "d": [1.50], "e": null, "f": -3, "g": "[0.10", "h": "\\"}'
    got = spark.createDataFrame([(body,)], "b string").select(body_fields(F.col("b"))).first()[0]
    assert got == {"a": "1e2", "b": "0.10", "c": 'x 1.50 " 2', "d": "[1.5]", "e": None, "f": "-3", "g": "[0.10", "h": "\\"}
    texts = [(1, r'["a", 1e2, "3.0 \"x\" 1", 0.10]'), (2, "[1, 2.50]"), (3, "[1.0"), (4, " ")]
    lists = {r[0]: r[1] for r in spark.createDataFrame(texts, "i int, t string").select("i", users.decode_list(F.col("t"))).collect()}
    assert lists == {1: ["a", "1e2", '3.0 "x" 1', "0.10"], 2: ["1", "2.50"], 3: None, 4: []}
