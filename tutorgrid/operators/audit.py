"""Integrity audit of a marketplace snapshot.

Parquet files enforce no keys or checks, so every declared rule is checked
here.  Each table is read once: a row gives one key for every rule that it falls
under, and all keys are counted in one aggregation, which combines before the
shuffle.  A repeated key has a count above 1, a dangling reference a parent
count of 0, and a failed row check any count.  A clean snapshot gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tutorgrid.sources.tables import SNAPSHOT_TABLES, read_tables

# Declared references: (table, column, parent table).
FOREIGN_KEYS = [
    ("mentors", "user_id", "users"), ("mentor_stacks", "mentor_id", "mentors"),
    ("mentor_slots", "mentor_id", "mentors"), ("bookings", "slot_id", "mentor_slots"),
    ("bookings", "mentor_id", "mentors"), ("bookings", "student_id", "users"),
    ("payments", "booking_id", "bookings"), ("payments", "enrollment_id", "enrollments"),
    ("interview_feedback", "booking_id", "bookings"), ("courses", "mentor_id", "mentors"),
    ("course_syllabus", "course_id", "courses"), ("enrollments", "course_id", "courses"),
    ("enrollments", "student_id", "users"),
]
LIVE_BOOKING = ["pending_payment", "payment_review", "confirmed", "completed"]
LIVE_ENROLLMENT = ["pending_payment", "payment_review", "active", "completed"]


@dataclass(frozen=True)
class Rule:
    """A declared rule: which rows of ``table`` give which key, and when a key breaks the rule.

    Keys are counted in the rule's ``space``.  A primary key and all references
    to it share one, so that a reference finds its parent's count beside its own.
    """

    table: str
    name: str
    columns: tuple[str | Column, ...]
    where: Column | None = None
    space: str = ""
    broken: Callable[[Column, Column], Column] = lambda n, parents: n > 1


def _key_text(cols: tuple[str | Column, ...]) -> Column:
    return F.concat_ws(",", *[F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit("NULL")) for c in cols])


def _rules() -> list[Rule]:
    c = F.col
    keys = [Rule(table, "pk", ("id",), space=table) for table in SNAPSHOT_TABLES]
    references = [Rule(table, f"fk_{column}", (column,), c(column).isNotNull(), parent, lambda n, parents: (n > 0) & (parents == 0))
                  for table, column, parent in FOREIGN_KEYS]
    unique = [
        Rule("mentors", "uq_mentors", ("user_id",)),
        Rule("mentor_stacks", "uq_stack", ("mentor_id", "stack")),
        Rule("mentor_slots", "uq_slot", ("mentor_id", "start_at")),
        Rule("course_syllabus", "uq_syllabus", ("course_id", "position")),
        Rule("interview_feedback", "uq_feedback", ("booking_id",)),
        Rule("payments", "uq_idem", ("idempotency_key",), c("idempotency_key").isNotNull()),
        Rule("payments", "uq_txn", ("provider", F.upper("provider_txn_id")), c("provider_txn_id").isNotNull()),
        Rule("bookings", "uq_live_booking", ("slot_id",), c("status").isin(LIVE_BOOKING)),
        Rule("enrollments", "uq_live_enrollment", ("course_id", "student_id"), c("status").isin(LIVE_ENROLLMENT)),
    ]
    failed_rows = [Rule(table, name, ("id",), failed, broken=lambda n, parents: n > 0) for table, name, failed in [
        ("interview_feedback", "rating", (c("student_rating") < 1) | (c("student_rating") > 5)),
        ("courses", "seats", (c("enrolled_count") < 0) | (c("enrolled_count") > c("seat_limit"))),
        ("payments", "target", c("booking_id").isNull() == c("enrollment_id").isNull()),
    ]]
    return keys + references + unique + failed_rows


def constraint_audit(t: dict[str, DataFrame]) -> DataFrame:
    """One row per violating key: ``tbl, rule, key, n``.

    A NULL id breaks the primary key even if it occurs once; NULL references are allowed.
    """
    spaces: dict[str, list[Rule]] = {}
    for rule in _rules():
        spaces.setdefault(rule.space or f"{rule.table}.{rule.name}", []).append(rule)
    places = {(rule.table, rule.name): (number, place) for number, rules in enumerate(spaces.values())
              for place, rule in enumerate(rules)}
    found = []
    for table in SNAPSHOT_TABLES:
        keys = [F.when(F.lit(True) if rule.where is None else rule.where, F.struct(
            *[F.lit(x).alias(name) for name, x in zip(("space", "place"), places[table, rule.name])],
            _key_text(rule.columns).alias("key"))) for rules in spaces.values() for rule in rules if rule.table == table]
        found.append(t[table].select(F.inline(F.array_compact(F.array(*keys)))))
    width = max(map(len, spaces.values()))
    counts = reduce(DataFrame.unionByName, found).groupBy("space", "key").agg(
        *[F.count_if(F.col("place") == place).alias(f"n{place}") for place in range(width)])
    broken = []
    for number, rules in enumerate(spaces.values()):
        for place, rule in enumerate(rules):
            n = F.col(f"n{place}")
            wrong = rule.broken(n, F.col("n0"))
            if rule.name == "pk":
                wrong |= (n > 0) & (F.col("key") == "NULL")
            broken.append(F.when((F.col("space") == number) & wrong, F.struct(
                F.lit(rule.table).alias("tbl"), F.lit(rule.name).alias("rule"), "key", n.cast("bigint").alias("n"))))
    return counts.select(F.inline(F.array_compact(F.array(*broken))))


def constraint_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return constraint_audit(read_tables(spark, root, *SNAPSHOT_TABLES))
