"""Hold sweeps: overdue unpaid purchases expire and give back their slot or seat.

The application runs these lazily before reads; here they are plain
transformations that a report composes into its own plan, or that a job
writes out as new snapshots.  A hold ending exactly at ``as_of`` is still valid.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _overdue(as_of: datetime):
    return (F.col("status") == "pending_payment") & (F.col("hold_expires_at") < F.lit(as_of))


def sweep_bookings(bookings: DataFrame, as_of: datetime) -> DataFrame:
    """Bookings with overdue holds marked ``expired`` (the hold time is kept)."""
    return bookings.withColumn("status", F.when(_overdue(as_of), F.lit("expired")).otherwise(F.col("status")))


def freed_slot_ids(bookings: DataFrame, as_of: datetime) -> DataFrame:
    """Distinct slot ids whose booking hold is overdue."""
    return bookings.filter(_overdue(as_of)).select(F.col("slot_id").alias("_freed_slot")).distinct()


def sweep_slots(slots: DataFrame, bookings: DataFrame, as_of: datetime) -> DataFrame:
    """Held slots of overdue bookings become ``open`` again, past ones included."""
    freed = freed_slot_ids(bookings, as_of)
    joined = slots.join(freed, slots["id"] == freed["_freed_slot"], "left")
    return (joined.withColumn("status", F.when((F.col("status") == "held") & F.col("_freed_slot").isNotNull(),
                                               F.lit("open")).otherwise(F.col("status")))
            .drop("_freed_slot"))


def _fail_initiated(payments: DataFrame, expired_keys: DataFrame, key: str) -> DataFrame:
    joined = payments.join(expired_keys, payments[key] == expired_keys["_expired_id"], "left")
    return (joined.withColumn("status", F.when((F.col("status") == "initiated") & F.col("_expired_id").isNotNull(),
                                               F.lit("failed")).otherwise(F.col("status")))
            .drop("_expired_id"))


def sweep_booking_payments(payments: DataFrame, swept_bookings: DataFrame) -> DataFrame:
    """Initiated payments of every expired booking (earlier ones too) become ``failed``."""
    expired = swept_bookings.filter(F.col("status") == "expired").select(F.col("id").alias("_expired_id"))
    return _fail_initiated(payments, expired, "booking_id")


def sweep_enrollments(enrollments: DataFrame, as_of: datetime) -> DataFrame:
    return enrollments.withColumn("status", F.when(_overdue(as_of), F.lit("expired")).otherwise(F.col("status")))


def sweep_courses(courses: DataFrame, enrollments: DataFrame, as_of: datetime) -> DataFrame:
    """``enrolled_count`` lowered by the course's overdue holds, floored at 0."""
    overdue = (enrollments.filter(_overdue(as_of)).groupBy("course_id")
               .agg(F.count(F.lit(1)).alias("_overdue")))
    joined = courses.join(overdue, courses["id"] == overdue["course_id"], "left").drop(overdue["course_id"])
    return (joined.withColumn("enrolled_count",
                              F.when(F.col("_overdue").isNull(), F.col("enrolled_count"))
                              .otherwise(F.greatest(F.col("enrolled_count") - F.col("_overdue"), F.lit(0))
                                         .cast("int")))
            .drop("_overdue"))


def sweep_enrollment_payments(payments: DataFrame, swept_enrollments: DataFrame) -> DataFrame:
    expired = swept_enrollments.filter(F.col("status") == "expired").select(F.col("id").alias("_expired_id"))
    return _fail_initiated(payments, expired, "enrollment_id")


def sweep_all(t: dict[str, DataFrame], as_of: datetime) -> dict[str, DataFrame]:
    """Both sweeps over a snapshot dict; only the tables present are swept."""
    out = dict(t)
    if "bookings" in t:
        out["bookings"] = sweep_bookings(t["bookings"], as_of)
        if "mentor_slots" in t:
            out["mentor_slots"] = sweep_slots(t["mentor_slots"], t["bookings"], as_of)
    if "enrollments" in t:
        out["enrollments"] = sweep_enrollments(t["enrollments"], as_of)
        if "courses" in t:
            out["courses"] = sweep_courses(t["courses"], t["enrollments"], as_of)
    if "payments" in t:
        pay = t["payments"]
        if "bookings" in t:
            pay = sweep_booking_payments(pay, out["bookings"])
        if "enrollments" in t:
            pay = sweep_enrollment_payments(pay, out["enrollments"])
        out["payments"] = pay
    return out


def _changes(entity: str, old: DataFrame, new: DataFrame, col: str = "status") -> DataFrame:
    o = old.select("id", F.col(col).alias("_old"))
    n = new.select("id", F.col(col).alias("_new"))
    return (o.join(n, "id").filter(~F.col("_old").eqNullSafe(F.col("_new")))
            .select(F.lit(entity).alias("entity"), "id", F.col("_old").alias("old"), F.col("_new").alias("new")))


def expire_booking_holds(bookings: DataFrame, slots: DataFrame, payments: DataFrame, as_of: datetime
                         ) -> tuple[dict[str, DataFrame], DataFrame]:
    """``(tables, changes)``: the swept bookings, slots and payments and one row per changed row."""
    new_b = sweep_bookings(bookings, as_of)
    new_s = sweep_slots(slots, bookings, as_of)
    new_p = sweep_booking_payments(payments, new_b)
    changes = (_changes("booking", bookings, new_b).unionByName(_changes("slot", slots, new_s))
               .unionByName(_changes("payment", payments, new_p))
               .select("entity", "id", F.col("old").alias("old_status"), F.col("new").alias("new_status")))
    return {"bookings": new_b, "mentor_slots": new_s, "payments": new_p}, changes


def expire_enrollment_holds(courses: DataFrame, enrollments: DataFrame, payments: DataFrame, as_of: datetime
                            ) -> tuple[dict[str, DataFrame], DataFrame]:
    new_e = sweep_enrollments(enrollments, as_of)
    new_c = sweep_courses(courses, enrollments, as_of)
    new_p = sweep_enrollment_payments(payments, new_e)
    none_s = F.lit(None).cast("string")
    none_i = F.lit(None).cast("int")
    status_changes = (_changes("enrollment", enrollments, new_e).unionByName(_changes("payment", payments, new_p))
                      .select("entity", "id", F.col("old").alias("old_status"), F.col("new").alias("new_status"),
                              none_i.alias("old_count"), none_i.alias("new_count")))
    count_changes = _changes("course", courses, new_c, "enrolled_count").select(
        "entity", "id", none_s.alias("old_status"), none_s.alias("new_status"),
        F.col("old").cast("int").alias("old_count"), F.col("new").cast("int").alias("new_count"))
    return ({"courses": new_c, "enrollments": new_e, "payments": new_p},
            status_changes.unionByName(count_changes))


def expire_booking_holds_job(spark, root: str, as_of: datetime | None = None) -> DataFrame:
    from tutorgrid import SNAPSHOT_AS_OF
    from tutorgrid.plans.snapshots import write_outputs
    from tutorgrid.sources.tables import read_tables
    t = read_tables(spark, root, "bookings", "mentor_slots", "payments")
    tables, changes = expire_booking_holds(t["bookings"], t["mentor_slots"], t["payments"], as_of or SNAPSHOT_AS_OF)
    return write_outputs(spark, "expire_booking_holds", tables, changes)


def expire_enrollment_holds_job(spark, root: str, as_of: datetime | None = None) -> DataFrame:
    from tutorgrid import SNAPSHOT_AS_OF
    from tutorgrid.plans.snapshots import write_outputs
    from tutorgrid.sources.tables import read_tables
    t = read_tables(spark, root, "courses", "enrollments", "payments")
    tables, changes = expire_enrollment_holds(t["courses"], t["enrollments"], t["payments"], as_of or SNAPSHOT_AS_OF)
    return write_outputs(spark, "expire_enrollment_holds", tables, changes)
