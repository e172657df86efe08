"""Streaming payment checks: hold expiry in event time and first-claim transaction ids.

Both keep keyed state, so a micro-batch only touches the transaction ids and the
blocks of purchases that it names.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tutorgrid.functions import fields as fld
from tutorgrid.operators.validate import first_failed, submission_rules
from tutorgrid.sources.requests import body_fields
from tutorgrid.streaming.common import changelog_writer, read_changelog

LATENESS = "4 days"
#: Purchases whose ids differ only in so many low bits share one state: 1,024 at most.
_BLOCK_BITS = 10
#: Stands for a missing purchase id in the state.
_NO_ID = -(1 << 63)


def valid_submissions(requests: DataFrame) -> DataFrame:
    """Well-formed payment submissions from a stream of access-log rows; a line delivered twice comes twice."""
    subs = (requests.filter((F.col("method") == "POST") & (F.col("path") == "/payments/submit"))
            .withColumn("fields", body_fields(F.col("body"))).withColumn("ok", F.col("fields").isNotNull()))
    booking = fld.long("booking_id")
    enrollment = fld.long("enrollment_id")
    return (subs.filter(first_failed(submission_rules()).isNull())
            .select("request_id", "ts", "user_id",
                    F.when(booking.isNotNull() & (booking != 0), F.lit("booking")).otherwise(F.lit("enrollment"))
                    .alias("kind"),
                    F.coalesce(F.when(booking != 0, booking), F.when(enrollment != 0, enrollment)).alias("pid"),
                    F.upper(fld.text("trx_id")).alias("trx_upper")))


def _decide_holds(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Keep the holds of a block of purchases until a submission falls into them or event time passes their end.

    State: purchase, student, start and end of the open holds, and purchase,
    user and time of the submissions that came before the hold did.
    """
    kept = [pd.Series(values, dtype="int64") for values in (state.get if state.exists else [[]] * 7)]
    holds = pd.DataFrame(dict(zip(("id", "student", "start", "end"), kept[:4], strict=True)))
    claims = pd.DataFrame(dict(zip(("id", "user_id", "at_us"), kept[4:], strict=True)))
    if not state.hasTimedOut:
        rows = pd.concat(batches)
        is_hold = rows["until_us"] >= 0
        new = rows[is_hold].rename(columns={"user_id": "student", "at_us": "start", "until_us": "end"})
        holds = pd.concat([holds, new[holds.columns]]).drop_duplicates("id", keep="last")
        claims = pd.concat([claims, rows.loc[~is_hold, claims.columns]])
    met = claims.merge(holds, on="id")
    met = met[(met["user_id"] == met["student"]) & met["at_us"].between(met["start"], met["end"])]
    submitted = holds["id"].isin(met["id"])
    # Rows older than the watermark no longer arrive, neither submissions nor holds.
    passed = state.getCurrentWatermarkMs() * 1000
    expired = ~submitted & (holds["end"] < passed)
    claims = claims[~claims["id"].isin(holds["id"]) & (claims["at_us"] >= passed)]
    for outcome, decided in (("submitted", holds[submitted]), ("expired", holds[expired])):
        yield pd.DataFrame({"kind": key[0], "id": decided["id"], "outcome": outcome})
    holds = holds[~submitted & ~expired]
    if holds.empty and claims.empty:
        state.remove()
        return
    state.update(tuple(table[column].tolist() for table in (holds, claims) for column in table))
    wake = int(pd.concat([holds["end"], claims["at_us"]]).min()) // 1000 + 1
    state.setTimeoutTimestamp(max(wake, state.getCurrentWatermarkMs() + 1))


def hold_expiry_stream(holds: DataFrame, requests: DataFrame, sink: str, checkpoint: str, lateness: str = LATENESS):
    """For each hold ``(kind, id, student_id, created_at, hold_expires_at)``: ``submitted`` when
    a valid submission by its student arrives within ``[created_at, hold_expires_at]``,
    else ``expired``, emitted once event time passes the hold end.

    Purchases with neighbouring ids share one state, whose timer is set to the
    first end of their open holds, so a hold may last however long.  A purchase
    has one hold.  Event time advances with holds and well-formed submissions,
    whichever of both is behind.
    """
    micros = lambda column: F.unix_micros(F.col(column))
    h = holds.withWatermark("created_at", lateness).select(
        "kind", "id", F.col("created_at").alias("at"), F.coalesce("student_id", F.lit(-1)).alias("user_id"),
        micros("created_at").alias("at_us"), micros("hold_expires_at").alias("until_us"))
    s = valid_submissions(requests).withWatermark("ts", lateness).filter(F.col("user_id").isNotNull()).select(
        "kind", F.col("pid").alias("id"), F.col("ts").alias("at"), "user_id", micros("ts").alias("at_us"),
        F.lit(-1).cast("bigint").alias("until_us"))
    rows = (h.unionByName(s).withColumn("id", F.coalesce("id", F.lit(_NO_ID)))
            .withColumn("block", F.shiftright("id", _BLOCK_BITS)))
    state = ", ".join(f"{name} array<bigint>" for name in ("holds", "students", "starts", "ends", "claims", "users", "times"))
    out = rows.groupBy("kind", "block").applyInPandasWithState(
        _decide_holds, "kind string, id bigint, outcome string", state, "append", GroupStateTimeout.EventTimeTimeout
    ).withColumn("id", F.nullif("id", F.lit(_NO_ID)))
    return (out.writeStream.outputMode("append").foreachBatch(changelog_writer(sink))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_hold_outcomes(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(sink).select("kind", "id", "outcome")


def txn_dedup_stream(requests: DataFrame, stored: DataFrame, latest_providers: DataFrame, sink: str, checkpoint: str):
    """Accept each ``(provider, transaction id)`` only the first time it is ever claimed.

    ``stored`` is a stream of payments, whose transaction ids are taken.
    ``latest_providers``: ``kind, pid, provider`` of each purchase's latest
    payment (a static table joined to the stream).  The earliest claim of every
    transaction id, in order of time and request, is kept as state for ever, and
    a submission counts however late it comes: read the decisions with ``read_claims``.

    One aggregation keeps both the earliest claim of each id, without a
    ``request_id``, and the submissions to decide, each with its own.
    """
    claim = lambda at_us, request: F.struct(at_us.alias("at_us"), request.alias("request"))
    subs = valid_submissions(requests).join(latest_providers, ["kind", "pid"]).select(
        "provider", "trx_upper", F.explode(F.array(F.lit(None), "request_id")).alias("request_id"),
        claim(F.unix_micros("ts"), F.col("request_id")).alias("claim"))
    # A stored payment has no request and is never beaten.
    none = F.lit(None).cast("bigint")
    taken = stored.filter(F.col("provider_txn_id").isNotNull()).select(
        "provider", F.upper("provider_txn_id").alias("trx_upper"), none.alias("request_id"),
        claim(F.lit(-(1 << 62)), none).alias("claim"))
    out = subs.unionByName(taken).groupBy("provider", "trx_upper", "request_id").agg(F.min("claim").alias("first"))
    return (out.writeStream.outputMode("update").foreachBatch(changelog_writer(sink))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_claims(spark: SparkSession, sink: str) -> DataFrame:
    """``request_id``, ``provider``, ``trx_upper`` and ``claimed`` as decided by the latest micro-batch that knew better."""
    log = read_changelog(spark, sink, ["request_id", "provider", "trx_upper"])
    subs = log.filter(F.col("request_id").isNotNull()).drop("first")
    first = log.filter(F.col("request_id").isNull()).select(
        F.col("provider").alias("_provider"), F.col("trx_upper").alias("_trx"), F.col("first.request").alias("_request"))
    same_id = F.col("provider").eqNullSafe(F.col("_provider")) & F.col("trx_upper").eqNullSafe(F.col("_trx"))
    return subs.join(first, same_id).select(
        "request_id", "provider", "trx_upper", F.col("request_id").eqNullSafe(F.col("_request")).alias("claimed"))
