"""Payment and booking reports: latest payments, paid flags, review queue, statements,
pricing, revenue, the admin ledger and the student and mentor booking lists.

Payments name exactly one purchase, so the other key is NULL for a large share
of rows.  Every per-purchase aggregate first drops the NULL keys, so no task
receives the NULL group.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tutorgrid import SNAPSHOT_AS_OF
from tutorgrid.functions import fields as fld
from tutorgrid.functions.ordering import with_ordinal, with_position_per_key
from tutorgrid.functions.text import iso_instant
from tutorgrid.operators.sweep import sweep_all, sweep_booking_payments, sweep_bookings
from tutorgrid.sources.requests import commands
from tutorgrid.session import cut_lineage
from tutorgrid.sources.tables import read_tables

PLATFORM_FEE_PERCENT = 20
HOLD_MINUTES = 30
# Payment reference prefixes for the two products (our own wording).
BOOKING_REFERENCE_PREFIX = "MOCK-"
ENROLLMENT_REFERENCE_PREFIX = "CLASS-"
DEFAULT_MERCHANT_NUMBER = "01700000000"
DEFAULT_PAYMENT_NOTE = ("Send the exact amount to the merchant number, write the reference in the "
                        "payment note, then submit the transaction id before the hold ends.")


def latest_payment_by(payments: DataFrame, key: str) -> DataFrame:
    """Latest payment (highest id) per purchase key, NULL keys left out.

    ``max`` over a struct led by the payment id combines partially before the
    shuffle, so a purchase with many payments does not load one task.
    """
    best = (payments.filter(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.max(F.struct(F.col("id"), F.col("provider"), F.col("status"), F.col("provider_txn_id"),
                                F.col("amount_bdt"))).alias("p")))
    return best.select(key, F.col("p.id").alias("payment_id"), F.col("p.provider").alias("provider"),
                       F.col("p.status").alias("payment_status"),
                       F.col("p.provider_txn_id").alias("provider_txn_id"),
                       F.col("p.amount_bdt").alias("amount_bdt"))


def latest_payment(bookings: DataFrame, enrollments: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per booking and enrollment with its latest payment, if any."""
    parts = []
    for kind, table, key in (("booking", bookings, "booking_id"), ("enrollment", enrollments, "enrollment_id")):
        latest = latest_payment_by(payments, key)
        parts.append(table.select(F.col("id").alias(key))
                     .join(latest, key, "left")
                     .select(F.lit(kind).alias("kind"), F.col(key).alias("purchase_id"), "payment_id", "provider",
                             "payment_status", "provider_txn_id", "amount_bdt"))
    return parts[0].unionByName(parts[1])


def purchase_paid_flags(bookings: DataFrame, enrollments: DataFrame, payments: DataFrame) -> DataFrame:
    parts = []
    for kind, table, key in (("booking", bookings, "booking_id"), ("enrollment", enrollments, "enrollment_id")):
        paid = payments.filter((F.col("status") == "paid") & F.col(key).isNotNull()).select(
            F.col(key).alias("_pid")).distinct()
        parts.append(table.join(paid, table["id"] == paid["_pid"], "left")
                     .select(F.lit(kind).alias("kind"), "id", "status",
                             F.col("_pid").isNotNull().alias("paid")))
    return parts[0].unionByName(parts[1])


def payment_queue(payments: DataFrame, bookings: DataFrame, slots: DataFrame, enrollments: DataFrame,
                  courses: DataFrame, mentors: DataFrame, users: DataFrame, status: str = "submitted") -> DataFrame:
    """Submitted payments of both products with item, time, purchase status and people.

    Each product is joined on its own branch and the branches are unioned, so
    the NULL purchase key of the other product is never shuffled.
    """
    queue = payments.filter(F.col("status") == status)
    m = mentors.select(F.col("id").alias("_mid"), F.col("display_name").alias("mentor_name"))
    u = users.select(F.col("id").alias("_uid"), F.col("name").alias("student_name"),
                     F.col("email").alias("student_email"))
    base = ["id", "amount_bdt", "provider_txn_id", "payer_msisdn", "created_at"]
    b = bookings.select(F.col("id").alias("booking_id"), F.col("stack").alias("_stack"),
                        F.col("status").alias("purchase_status"), F.col("slot_id").alias("_slot"),
                        F.col("mentor_id").alias("_bm"), F.col("student_id").alias("_bs"))
    s = slots.select(F.col("id").alias("_slot"), "start_at")
    booking_rows = (queue.filter(F.col("booking_id").isNotNull())
                    .join(b, "booking_id", "left").join(s, "_slot", "left")
                    .join(m, F.col("_bm") == F.col("_mid"), "left").join(u, F.col("_bs") == F.col("_uid"), "left")
                    .select(*base, F.lit("booking").alias("kind"), F.col("_stack").alias("item"),
                            F.col("_stack").alias("stack"), iso_instant(F.col("start_at")).alias("when_text"),
                            "purchase_status", "mentor_name", "student_name", "student_email"))
    e = enrollments.select(F.col("id").alias("enrollment_id"), F.col("course_id").alias("_course"),
                           F.col("status").alias("purchase_status"), F.col("student_id").alias("_es"))
    c = courses.select(F.col("id").alias("_course"), F.col("title").alias("_title"), F.col("stack").alias("_cstack"),
                       "start_date", F.col("mentor_id").alias("_cm"))
    enrollment_rows = (queue.filter(F.col("booking_id").isNull())
                       .join(e, "enrollment_id", "left").join(c, "_course", "left")
                       .join(m, F.col("_cm") == F.col("_mid"), "left").join(u, F.col("_es") == F.col("_uid"), "left")
                       .select(*base, F.lit("enrollment").alias("kind"), F.col("_title").alias("item"),
                               F.col("_cstack").alias("stack"),
                               F.date_format("start_date", "yyyy-MM-dd").alias("when_text"),
                               "purchase_status", "mentor_name", "student_name", "student_email"))
    rows = booking_rows.unionByName(enrollment_rows).select(
        "id", "kind", "amount_bdt", "provider_txn_id", "payer_msisdn", "created_at", "item", "stack", "when_text",
        "purchase_status", "mentor_name", "student_name", "student_email")
    return with_ordinal(rows, [F.col("created_at"), F.col("id")], name="pos")


def payment_instructions(bookings: DataFrame, enrollments: DataFrame, payments: DataFrame,
                         as_of: datetime = SNAPSHOT_AS_OF, merchant_number: str = DEFAULT_MERCHANT_NUMBER,
                         note: str = DEFAULT_PAYMENT_NOTE) -> DataFrame:
    """A manual-transfer statement per purchase after both hold sweeps."""
    t = sweep_all({"bookings": bookings, "enrollments": enrollments, "payments": payments}, as_of)
    parts = []
    for kind, table, key, prefix in (("booking", t["bookings"], "booking_id", BOOKING_REFERENCE_PREFIX),
                                     ("enrollment", t["enrollments"], "enrollment_id", ENROLLMENT_REFERENCE_PREFIX)):
        latest = latest_payment_by(t["payments"], key).select(F.col(key).alias("_pid"), "payment_status")
        parts.append(table.join(latest, table["id"] == latest["_pid"], "left").select(
            F.lit(kind).alias("kind"), "id", F.col("status").alias("purchase_status"), "payment_status",
            "hold_expires_at", "amount_bdt",
            F.concat(F.lit(prefix), F.col("id").cast("string")).alias("reference")))
    rows = parts[0].unionByName(parts[1]).withColumn("provider", F.lit("manual"))
    instructions = F.create_map(
        F.lit("provider"), F.col("provider"),
        F.lit("merchant_number"), F.lit(merchant_number),
        F.lit("amount_bdt"), F.col("amount_bdt").cast("string"),
        F.lit("reference"), F.col("reference"),
        F.lit("hold_expires_at"), F.coalesce(iso_instant(F.col("hold_expires_at")), F.lit("")),
        F.lit("note"), F.lit(note))
    return rows.withColumn("instructions", instructions)


def fee_of(amount: Column, percent: int = PLATFORM_FEE_PERCENT) -> Column:
    """Platform fee: ``amount * percent div 100`` (integer division) with the percent clamped to 0..100."""
    p = max(0, min(100, int(percent)))
    # Exact decimal division; the cast to bigint truncates like integer division.
    return ((amount * F.lit(p)).cast("decimal(38,0)") / F.lit(100)).cast("bigint")


def price_purchases(slot_claims: DataFrame, seat_claims: DataFrame, slots: DataFrame, mentors: DataFrame,
                    courses: DataFrame, fee_percent: int = PLATFORM_FEE_PERCENT,
                    hold_minutes: int = HOLD_MINUTES) -> DataFrame:
    """Price each slot or seat claim: amount, fee, payout, hold end, idempotency key."""
    rate = (slots.select(F.col("id").alias("target_id"), "mentor_id")
            .join(mentors.select(F.col("id").alias("mentor_id"), F.col("hourly_rate_bdt").alias("amount_bdt")),
                  "mentor_id"))
    price = courses.select(F.col("id").alias("target_id"), F.col("price_bdt").alias("amount_bdt"))
    b = (slot_claims.filter("ok").select("request_id", "ts", fld.long("slot_id").alias("target_id"))
         .join(rate, "target_id").select("request_id", "ts", "target_id", "amount_bdt",
                                         F.lit("booking").alias("kind")))
    e = (seat_claims.filter("ok").select("request_id", "ts", fld.long("course_id").alias("target_id"))
         .join(price, "target_id").select("request_id", "ts", "target_id", "amount_bdt",
                                          F.lit("enrollment").alias("kind")))
    rows = b.unionByName(e)
    fee = fee_of(F.col("amount_bdt"), fee_percent)
    return rows.select(
        "request_id", "kind", "target_id", "amount_bdt", fee.alias("fee_bdt"),
        (F.col("amount_bdt") - fee).alias("payout_bdt"),
        (F.col("ts") + F.expr(f"INTERVAL {int(hold_minutes)} MINUTES")).alias("hold_expires_at"),
        F.concat(F.lit("manual:"), F.col("kind"), F.lit(":"), F.col("target_id").cast("string"),
                 F.lit(":1")).alias("idempotency_key"))


def revenue_totals(bookings: DataFrame) -> DataFrame:
    done = bookings.filter(F.col("status") == "completed")
    agg = done.agg(F.count(F.lit(1)).alias("completed_sessions"), F.sum("amount_bdt").alias("g"),
                   F.sum("platform_fee_bdt").alias("p"),
                   F.sum(F.col("amount_bdt") - F.col("platform_fee_bdt")).alias("m"))
    return agg.select(F.col("completed_sessions").cast("bigint"),
                      F.coalesce("g", F.lit(0)).cast("bigint").alias("gross_bdt"),
                      F.coalesce("p", F.lit(0)).cast("bigint").alias("platform_revenue_bdt"),
                      F.coalesce("m", F.lit(0)).cast("bigint").alias("mentor_payouts_bdt"))


def booking_ledger(bookings: DataFrame, slots: DataFrame, mentors: DataFrame, users: DataFrame,
                   payments: DataFrame, as_of: datetime = SNAPSHOT_AS_OF, k: int = 500) -> DataFrame:
    """The ``k`` newest bookings after the sweep, with names, payout and latest payment.

    The top-k is taken first (a distributed take-ordered), then the few rows
    it names are looked up; the looked-up sides are cut down by a broadcast
    semi-join against the k ids, whose size is bounded by ``k``.
    """
    swept = sweep_bookings(bookings, as_of)
    order = [F.col("created_at").desc(), F.col("id").desc()]
    top = swept.orderBy(*order).limit(k)
    # k rows at most: numbering them in one partition is bounded by k.  They are
    # materialized once, since four lookups below use them.
    top = cut_lineage(top.withColumn("pos", F.row_number().over(Window.orderBy(*order))))
    ids = F.broadcast(top.select(F.col("id").alias("_bid"), "slot_id", "mentor_id", "student_id"))
    s = slots.join(ids.select(F.col("slot_id").alias("id")), "id", "left_semi").select(
        F.col("id").alias("slot_id"), "start_at")
    m = mentors.join(ids.select(F.col("mentor_id").alias("id")), "id", "left_semi").select(
        F.col("id").alias("mentor_id"), F.col("display_name").alias("mentor_name"))
    u = users.join(ids.select(F.col("student_id").alias("id")), "id", "left_semi").select(
        F.col("id").alias("student_id"), F.col("name").alias("student_name"))
    pays = sweep_booking_payments(
        payments.join(ids.select(F.col("_bid").alias("booking_id")), "booking_id", "left_semi"), top)
    latest = latest_payment_by(pays, "booking_id").select(
        F.col("booking_id").alias("_bid"), "payment_id", "payment_status", "provider_txn_id")
    out = (top.join(s, "slot_id", "left").join(m, "mentor_id", "left").join(u, "student_id", "left")
           .join(latest, top["id"] == latest["_bid"], "left"))
    return out.select("id", "status", "created_at", "start_at", "mentor_id", "mentor_name", "student_id",
                      "student_name", "amount_bdt", "platform_fee_bdt",
                      (F.col("amount_bdt") - F.col("platform_fee_bdt")).alias("mentor_payout_bdt"),
                      "payment_id", "payment_status", "provider_txn_id", F.col("pos").cast("int").alias("pos"))


def student_bookings(bookings: DataFrame, slots: DataFrame, mentors: DataFrame, payments: DataFrame,
                     feedback: DataFrame, as_of: datetime = SNAPSHOT_AS_OF) -> DataFrame:
    swept = sweep_bookings(bookings, as_of)
    pays = sweep_booking_payments(payments.filter(F.col("booking_id").isNotNull()), swept)
    latest = latest_payment_by(pays, "booking_id").select(
        F.col("booking_id").alias("_bid"), "payment_id", "payment_status")
    s = slots.select(F.col("id").alias("slot_id"), "start_at", "end_at")
    m = mentors.select(F.col("id").alias("mentor_id"), F.col("display_name").alias("mentor_name"))
    f = feedback.select(F.col("booking_id").alias("_fb"), "student_rating", "mentor_verdict")
    out = (swept.join(s, "slot_id").join(m, "mentor_id")
           .join(latest, swept["id"] == latest["_bid"], "left")
           .join(f, swept["id"] == f["_fb"], "left"))
    rows = out.select(
        "id", "student_id", "status", "stack", "amount_bdt", "hold_expires_at", "created_at", "start_at", "end_at",
        "mentor_id", "mentor_name", "payment_id", "payment_status", "student_rating", "mentor_verdict",
        F.when(F.col("status").isin("confirmed", "completed"), F.col("meeting_link")).alias("meeting_link"))
    return with_position_per_key(rows, ["student_id"], [F.col("start_at").desc(), F.col("id").desc()], "pos")


def mentor_bookings(bookings: DataFrame, slots: DataFrame, users: DataFrame, feedback: DataFrame) -> DataFrame:
    held = bookings.filter(F.col("status").isin("confirmed", "completed", "no_show"))
    s = slots.select(F.col("id").alias("slot_id"), "start_at", "end_at")
    u = users.select(F.col("id").alias("student_id"), F.col("name").alias("student_name"),
                     F.col("email").alias("student_email"))
    f = feedback.select(F.col("booking_id").alias("_fb"), "student_rating", "student_comment", "mentor_verdict",
                        "mentor_notes")
    out = (held.join(s, "slot_id", "left").join(u, "student_id", "left")
           .join(f, held["id"] == f["_fb"], "left"))
    rows = out.select(
        "id", "mentor_id", "status", "stack", "notes", "start_at", "end_at", "student_id", "student_name",
        "student_email", "meeting_link", "student_rating", "student_comment", "mentor_verdict", "mentor_notes",
        (F.col("amount_bdt") - F.col("platform_fee_bdt")).alias("payout_bdt"))
    return with_position_per_key(rows, ["mentor_id"], [F.col("start_at").desc(), F.col("id").desc()], "pos")


# -- jobs over a snapshot folder ------------------------------------------------------------

def latest_payment_job(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, "bookings", "enrollments", "payments")
    return latest_payment(t["bookings"], t["enrollments"], t["payments"])


def purchase_paid_flags_job(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, "bookings", "enrollments", "payments")
    return purchase_paid_flags(t["bookings"], t["enrollments"], t["payments"])


def payment_queue_job(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, "payments", "bookings", "mentor_slots", "enrollments", "courses", "mentors",
                    "users")
    return payment_queue(t["payments"], t["bookings"], t["mentor_slots"], t["enrollments"], t["courses"],
                         t["mentors"], t["users"])


def payment_instructions_job(spark: SparkSession, root: str, as_of: datetime = SNAPSHOT_AS_OF) -> DataFrame:
    t = read_tables(spark, root, "bookings", "enrollments", "payments")
    return payment_instructions(t["bookings"], t["enrollments"], t["payments"], as_of)


def price_purchases_job(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, "api_requests", "mentor_slots", "mentors", "courses")
    api = t["api_requests"]
    return price_purchases(commands(api, "POST", "/bookings"), commands(api, "POST", "/enrollments"),
                           t["mentor_slots"], t["mentors"], t["courses"])


def revenue_totals_job(spark: SparkSession, root: str) -> DataFrame:
    return revenue_totals(read_tables(spark, root, "bookings")["bookings"])


def booking_ledger_job(spark: SparkSession, root: str, as_of: datetime = SNAPSHOT_AS_OF) -> DataFrame:
    t = read_tables(spark, root, "bookings", "mentor_slots", "mentors", "users", "payments")
    return booking_ledger(t["bookings"], t["mentor_slots"], t["mentors"], t["users"], t["payments"], as_of)


def student_bookings_job(spark: SparkSession, root: str, as_of: datetime = SNAPSHOT_AS_OF) -> DataFrame:
    t = read_tables(spark, root, "bookings", "mentor_slots", "mentors", "payments", "interview_feedback")
    return student_bookings(t["bookings"], t["mentor_slots"], t["mentors"], t["payments"],
                            t["interview_feedback"], as_of)


def mentor_bookings_job(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, "bookings", "mentor_slots", "users", "interview_feedback")
    return mentor_bookings(t["bookings"], t["mentor_slots"], t["users"], t["interview_feedback"])
