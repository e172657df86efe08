from pyspark.sql import functions as F
from tutorgrid.sources.requests import body_fields, command_ingest, query_params
from tutorgrid.sources.tables import read_table


def test_query_params_decode_split_and_last_wins(spark):
    df = spark.createDataFrame([("a=1&b=2&a=3",), ("=x&y&z=%2&q=hello+w%C3%A9&&k=",), (None,),
                                ("stack=Go&stack=&q=%25",), ("Key=A+B&key=c",)], "query string")
    got = [dict(r["m"]) for r in df.select(query_params(F.col("query")).alias("m")).collect()]
    assert got == [{"a": "3", "b": "2"}, {"q": "hello wé", "k": ""}, {}, {"stack": "", "q": "%"},
                   {"Key": "A B", "key": "c"}]


def test_body_fields_objects_only_and_aliases(spark):
    bodies = ['{"slotId": "12", "x": 1.50, "n": null, "l": [1, "a"], "o": {"k": true}}',
              '{"slotId": 3, "slot_id": 4}', '[1]', '"text"', '{"a": 1, "a": 2}', '{"a": ', '{}']
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    got = [r["f"] for r in df.select(body_fields(F.col("body")).alias("f")).collect()]
    assert got[0] == {"slot_id": "12", "x": "1.50", "n": None, "l": '[1,"a"]', "o": '{"k":true}'}
    assert got[1] == {"slotId": "3", "slot_id": "4"}
    assert got[2:6] == [None, None, None, None]
    assert got[6] == {}


def test_command_seq_ranks_all_distinct_requests(spark, sf01):
    api = read_table(spark, sf01, "api_requests")
    got = {r["request_id"]: r["seq"] for r in command_ingest(api).collect()}
    pdf = api.select("request_id", "ts", "body").toPandas().drop_duplicates("request_id")
    pdf = pdf.sort_values(["ts", "request_id"]).reset_index(drop=True)
    pdf["seq"] = range(1, len(pdf) + 1)
    want = dict(zip(pdf.loc[pdf["body"].notna(), "request_id"], pdf.loc[pdf["body"].notna(), "seq"]))
    assert got == want


def test_positions_per_key_split_a_hot_key(spark):
    from pyspark.sql import Window

    from tutorgrid.functions.ordering import with_position_per_key
    rows = [(1 if i % 3 else 2, i, (i * 7919) % 1000) for i in range(3000)]
    df = spark.createDataFrame(rows, "k int, id int, v int")
    order = [F.col("v"), F.col("id")]
    split = with_position_per_key(df, ["k"], order, partitions=7)
    want = df.withColumn("pos", F.row_number().over(Window.partitionBy("k").orderBy(*order)))
    assert sorted(map(tuple, split.collect())) == sorted(map(tuple, want.collect()))


def test_sorted_folds_carry_groups_across_batches(spark):
    import pandas as pd

    from tutorgrid.functions.folds import fold_sorted_groups

    def running(pdf):
        pdf = pdf.sort_values(["ts", "request_id"])
        return pd.DataFrame({"request_id": pdf["request_id"].values, "n": range(1, len(pdf) + 1)})

    rows = [(f"k{i % 7}", i, 100 - i) for i in range(60)]
    df = spark.createDataFrame(rows, "grp string, request_id long, ts long")
    previous = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
    try:
        got = {r["request_id"]: r["n"] for r in fold_sorted_groups(
            df, "grp", ["ts", "request_id"], running, "request_id long, n long").collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", previous)
    want = {r["request_id"]: r["n"] for r in df.groupBy("grp").applyInPandas(
        running, "request_id long, n long").collect()}
    assert got == want and len(got) == 60


def test_utc_parts_ignore_the_session_time_zone(spark):
    import datetime as dt

    from tutorgrid.functions.text import iso_instant, utc_date, utc_hour
    ts = dt.datetime(2025, 5, 31, 23, 30, 5, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,), (None,)], "ts timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Dhaka")
    try:
        rows = df.select(utc_date(F.col("ts")).alias("d"), utc_hour(F.col("ts")).alias("h"),
                         iso_instant(F.col("ts")).alias("s")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert (rows[0]["d"], rows[0]["h"], rows[0]["s"]) == (dt.date(2025, 5, 31), 23, "2025-05-31T23:30:05Z")
    assert (rows[1]["d"], rows[1]["h"], rows[1]["s"]) == (None, None, None)


def test_command_fields_equal_a_json_reading(spark, sf01):
    import json

    from tests import serial

    def text(v):
        if v is None:
            return None
        if isinstance(v, bool):
            return "true" if v else "false"
        if isinstance(v, (dict, list)):
            return json.dumps(v, separators=(",", ":"), ensure_ascii=False)
        return str(v)

    api = read_table(spark, sf01, "api_requests")
    got = {r["request_id"]: (r["ok"], None if r["fields"] is None else dict(r["fields"]))
           for r in command_ingest(api).collect()}
    want = {}
    for r in api.filter("body IS NOT NULL").select("request_id", "body").collect():
        obj = serial.parse(r["body"])
        want[r["request_id"]] = (obj is not None, None if obj is None else {k: text(v) for k, v in obj.items()})
    assert got == want
