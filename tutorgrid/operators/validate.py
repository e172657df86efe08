"""Validators for logged command bodies.

Each returns the request with ``reason``: the first failed rule in the
application's order, or NULL.  Rules are one ordered ``when`` chain of
built-in expressions, evaluated where the rows are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tutorgrid.functions import fields as fld
from tutorgrid.functions.text import full_match, is_https, jtrim
from tutorgrid.sources.requests import commands
from tutorgrid.sources.tables import read_table

LEVELS = ["beginner", "intermediate", "advanced"]
TXN_ID_PATTERN = "[A-Za-z0-9]{8,20}"
MSISDN_PATTERN = "01[3-9][0-9]{8}"


def first_failed(rules: list[tuple[str, Column]]) -> Column:
    """The name of the first rule whose condition holds, or NULL."""
    out = F.lit(None).cast("string")
    for name, failed in reversed(rules):
        out = F.when(F.coalesce(failed, F.lit(False)), F.lit(name)).otherwise(out)
    return out


def _real_date(text: Column) -> Column:
    return text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & F.try_to_date(text, "yyyy-MM-dd").isNotNull()


def course_rules() -> list[tuple[str, Column]]:
    price = fld.long("price_bdt")
    weeks = F.coalesce(fld.long("duration_weeks"), F.lit(4))
    seats = F.coalesce(fld.long("seat_limit"), F.lit(20))
    level = F.lower(F.coalesce(fld.text("level"), F.lit("")))
    link = fld.text("meeting_link")
    start = fld.text("start_date")
    return [
        ("bad_json", ~F.col("ok")),
        ("title", fld.text("title").isNull()),
        ("stack", fld.text("stack").isNull()),
        ("price", price.isNull() | (price < 100) | (price > 100000)),
        ("weeks", (weeks < 1) | (weeks > 104)),
        ("seats", (seats < 1) | (seats > 1000)),
        ("level", ~level.isin("", *LEVELS)),
        ("link", link.isNotNull() & ~is_https(link)),
        ("start_date", start.isNotNull() & ~_real_date(start)),
    ]


def normalised_level() -> Column:
    level = F.lower(F.coalesce(fld.text("level"), F.lit("")))
    return F.when(level == "", F.lit("beginner")).otherwise(level)


def validate_courses(cmds: DataFrame) -> DataFrame:
    reason = first_failed(course_rules())
    return cmds.select("request_id", reason.alias("reason"),
                       F.when(reason.isNull(), normalised_level()).alias("level_out"))


def clean_stacks() -> Column:
    """The ``stacks`` array trimmed, blanks dropped, exact duplicates removed in order."""
    arr = F.try_parse_json(fld.raw("stacks")).try_cast("array<string>")
    cleaned = F.filter(F.transform(arr, lambda s: jtrim(s)), lambda s: s.isNotNull() & (s != ""))
    return F.coalesce(F.array_distinct(cleaned), F.array().cast("array<string>"))


def mentor_rules() -> list[tuple[str, Column]]:
    rate_raw = fld.raw("hourly_rate_bdt")
    rate = fld.long("hourly_rate_bdt")
    years = F.coalesce(fld.long("years_experience"), F.lit(0))
    return [
        ("bad_json", ~F.col("ok")),
        ("display_name", fld.text("display_name").isNull()),
        ("rate", rate_raw.isNotNull() & (rate.isNull() | (rate < 100) | (rate > 20000))),
        ("years", (years < 0) | (years > 60)),
        ("stacks", F.size(clean_stacks()) == 0),
    ]


def validate_mentors(cmds: DataFrame) -> DataFrame:
    reason = first_failed(mentor_rules())
    return cmds.select("request_id", reason.alias("reason"),
                       F.when(F.col("ok"), clean_stacks()).alias("stacks_clean"))


def submission_rules() -> list[tuple[str, Column]]:
    booking = fld.long("booking_id")
    enrollment = fld.long("enrollment_id")
    n_targets = (F.when(booking.isNotNull() & (booking != 0), 1).otherwise(0)
                 + F.when(enrollment.isNotNull() & (enrollment != 0), 1).otherwise(0))
    trx = fld.text("trx_id")
    phone = fld.text("payer_msisdn")
    return [
        ("bad_json", ~F.col("ok")),
        ("target", n_targets != 1),
        ("trx_missing", trx.isNull()),
        ("trx_format", ~full_match(trx, TXN_ID_PATTERN)),
        ("msisdn_format", phone.isNotNull() & ~full_match(phone, MSISDN_PATTERN)),
    ]


def validate_submissions(cmds: DataFrame) -> DataFrame:
    reason = first_failed(submission_rules())
    return cmds.select("request_id", reason.alias("reason"),
                       F.when(reason.isNull(), F.upper(fld.text("trx_id"))).alias("trx_upper"))


# Required fields of content writes, per entity, in the order they are checked.
CONTENT_REQUIRED = {
    "suggestion": ["type", "title", "url"],
    "topic": ["name", "category_id"],
    "subtopic": ["name", "topic_id"],
    "resource": ["title", "url", "type", "topic_id"],
}


def content_rules(entity: str) -> list[tuple[str, Column]]:
    rules = [("bad_json", ~F.col("ok"))]
    for name in CONTENT_REQUIRED[entity]:
        value = fld.raw(name)
        missing = value.isNull() | (value == "")
        if name.endswith("_id"):
            missing = missing | (fld.long(name) == 0)
        rules.append((name, missing))
    return rules


def validate_content(cmds: DataFrame, entity: str = "suggestion") -> DataFrame:
    return cmds.select("request_id", first_failed(content_rules(entity)).alias("reason"))


# -- jobs over a snapshot folder ------------------------------------------------------------

def course_commands(api: DataFrame) -> DataFrame:
    """Course create bodies and full-edit bodies (PUT with a ``title`` key)."""
    create = commands(api, "POST", "/mentor/courses").withColumn("is_edit", F.lit(False))
    edit = (commands(api, "PUT", "/mentor/courses").filter(F.coalesce(fld.present("title"), F.lit(False)))
            .withColumn("is_edit", F.lit(True)))
    return create.unionByName(edit)


def validate_courses_job(spark: SparkSession, root: str) -> DataFrame:
    return validate_courses(course_commands(read_table(spark, root, "api_requests")))


def validate_mentors_job(spark: SparkSession, root: str) -> DataFrame:
    return validate_mentors(commands(read_table(spark, root, "api_requests"), "POST", "/mentor/apply"))


def validate_submissions_job(spark: SparkSession, root: str) -> DataFrame:
    return validate_submissions(commands(read_table(spark, root, "api_requests"), "POST", "/payments/submit"))


def validate_content_job(spark: SparkSession, root: str) -> DataFrame:
    return validate_content(commands(read_table(spark, root, "api_requests"), "POST", "/user-suggestions"))
