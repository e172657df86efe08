"""Finance reports over both products: contradictions between purchases, payments, slots
and seat counters, and the monthly settlement of what each mentor is owed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tutorgrid.functions.text import utc_date
from tutorgrid.operators.payments import latest_payment_by
from tutorgrid.sources.tables import read_tables

# Payment statuses that agree with each purchase status.
AGREEING_PAYMENTS = {
    "pending_payment": ["initiated"], "payment_review": ["submitted"],
    "confirmed": ["paid"], "completed": ["paid"], "no_show": ["paid"], "active": ["paid"],
    "expired": ["failed"], "cancelled": ["failed", "refund_pending", "refunded"],
}
HOLDING_BOOKING = ["pending_payment", "payment_review"]
TAKEN_BOOKING = ["confirmed", "completed", "no_show"]
SEATED_ENROLLMENT = ["pending_payment", "payment_review", "active", "completed"]
EARNED_ENROLLMENT = ["active", "completed"]


def _problem(name: str, holds: Column, expected: Column, found: Column) -> Column:
    return F.when(F.coalesce(holds, F.lit(False)), F.struct(
        F.lit(name).alias("problem"), expected.cast("string").alias("expected"), found.cast("string").alias("found")))


def _purchase_problems(kind: str, purchases: DataFrame, payments: DataFrame, key: str) -> DataFrame:
    paid = latest_payment_by(payments, key).select(
        F.col(key).alias("id"), "payment_id", "payment_status", F.col("amount_bdt").alias("paid_bdt"))
    agrees = F.lit(False)
    for status, allowed in AGREEING_PAYMENTS.items():
        agrees = agrees | ((F.col("status") == status) & F.col("payment_status").isin(allowed))
    nothing = F.lit(None).cast("string")
    exists = F.col("payment_id").isNotNull()
    problems = F.array_compact(F.array(
        _problem("no_payment", ~exists, nothing, nothing),
        _problem("payment_status", exists & ~agrees, F.col("status"), F.col("payment_status")),
        _problem("amount", exists & (F.col("amount_bdt") != F.col("paid_bdt")), F.col("amount_bdt"),
                 F.col("paid_bdt"))))
    return (purchases.select("id", "status", "amount_bdt").join(paid, "id", "left")
            .select(F.lit(kind).alias("kind"), "id", F.inline(problems)))


def reconcile_purchases(bookings: DataFrame, enrollments: DataFrame, payments: DataFrame, slots: DataFrame,
                        courses: DataFrame) -> DataFrame:
    """One row per contradiction: kind, id, problem, expected, found.

    Purchases are held against their latest payment, slots against the bookings
    that hold or take them, and courses against their occupied seats.  Nothing
    is swept first: the finance team sees the tables as they are stored.
    """
    holds = F.max(F.col("status").isin(HOLDING_BOOKING))
    wanted = (bookings.filter(F.col("status").isin(HOLDING_BOOKING + TAKEN_BOOKING))
              .groupBy(F.col("slot_id").alias("id"))
              .agg(F.when(holds, "held").otherwise("booked").alias("expected")))
    slot_rows = (slots.select("id", F.col("status").alias("found")).join(wanted, "id", "left")
                 .withColumn("expected", F.coalesce("expected", F.lit("free")))
                 .filter(F.when(F.col("expected") == "free", ~F.col("found").isin("open", "cancelled"))
                         .otherwise(F.col("found") != F.col("expected")))
                 .select(F.lit("slot").alias("kind"), "id", F.lit("slot_status").alias("problem"), "expected",
                         "found"))
    seats = (enrollments.filter(F.col("status").isin(SEATED_ENROLLMENT))
             .groupBy(F.col("course_id").alias("id")).agg(F.count(F.lit(1)).alias("seats")))
    course_rows = (courses.select("id", "enrolled_count").join(seats, "id", "left")
                   .withColumn("seats", F.coalesce("seats", F.lit(0)))
                   .filter(F.col("enrolled_count") != F.col("seats"))
                   .select(F.lit("course").alias("kind"), "id", F.lit("seats").alias("problem"),
                           F.col("seats").cast("string").alias("expected"),
                           F.col("enrolled_count").cast("string").alias("found")))
    return (_purchase_problems("booking", bookings, payments, "booking_id")
            .unionByName(_purchase_problems("enrollment", enrollments, payments, "enrollment_id"))
            .unionByName(slot_rows).unionByName(course_rows))


def monthly_settlement(bookings: DataFrame, slots: DataFrame, enrollments: DataFrame, courses: DataFrame
                       ) -> DataFrame:
    """Earned amounts per mentor and UTC month, with the running total of payouts.

    Interviews count in the month they took place, course seats in the month
    they were bought.  Amounts are those frozen at purchase.  The running total
    is taken after aggregation, so its window holds one row per month.
    """
    held = slots.select(F.col("id").alias("slot_id"), F.col("start_at").alias("at"))
    taught = courses.select(F.col("id").alias("course_id"), "mentor_id")
    sessions = (bookings.filter(F.col("status") == "completed")
                .select("slot_id", "mentor_id", "amount_bdt", "platform_fee_bdt").join(held, "slot_id")
                .withColumn("is_seat", F.lit(0)))
    seats = (enrollments.filter(F.col("status").isin(EARNED_ENROLLMENT))
             .select("course_id", F.col("created_at").alias("at"), "amount_bdt", "platform_fee_bdt")
             .join(taught, "course_id").withColumn("is_seat", F.lit(1)))
    columns = ["mentor_id", "at", "amount_bdt", "platform_fee_bdt", "is_seat"]
    months = (sessions.select(*columns).unionByName(seats.select(*columns))
              .groupBy("mentor_id", F.trunc(utc_date(F.col("at")), "month").alias("month"))
              .agg(F.sum(1 - F.col("is_seat")).alias("sessions"), F.sum("is_seat").alias("seats"),
                   F.sum("amount_bdt").alias("gross_bdt"), F.sum("platform_fee_bdt").alias("fee_bdt"))
              .withColumn("payout_bdt", F.col("gross_bdt") - F.col("fee_bdt")))
    so_far = Window.partitionBy("mentor_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return months.withColumn("to_date_bdt", F.sum("payout_bdt").over(so_far))


# -- jobs over a snapshot folder ------------------------------------------------------------

def reconcile_purchases_job(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, "bookings", "enrollments", "payments", "mentor_slots", "courses")
    return reconcile_purchases(t["bookings"], t["enrollments"], t["payments"], t["mentor_slots"], t["courses"])


def monthly_settlement_job(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, "bookings", "mentor_slots", "enrollments", "courses")
    return monthly_settlement(t["bookings"], t["mentor_slots"], t["enrollments"], t["courses"])
