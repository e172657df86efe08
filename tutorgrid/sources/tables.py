"""Declared schemas of the marketplace tables and their typed scan.

Schemas are declared, never inferred, so a scan reads only the columns a job
selects (column pruning) and pushes its filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS: dict[str, str] = {
    "users": "id bigint, email string, role string, name string, institute string, "
             "solutions_contributed int, completed_topics string, completed_subtopics string, "
             "solved_resources string",
    "mentors": "id bigint, user_id bigint, display_name string, headline string, bio string, "
               "company string, years_experience int, hourly_rate_bdt bigint, photo_url string, "
               "status string, rating_avg decimal(3,2), rating_count int, sessions_completed int, "
               "created_at timestamp",
    "mentor_stacks": "id bigint, mentor_id bigint, stack string",
    "mentor_slots": "id bigint, mentor_id bigint, start_at timestamp, end_at timestamp, status string, "
                    "meeting_link string, created_at timestamp",
    "bookings": "id bigint, slot_id bigint, mentor_id bigint, student_id bigint, stack string, "
                "notes string, amount_bdt bigint, platform_fee_bdt bigint, status string, "
                "meeting_link string, hold_expires_at timestamp, created_at timestamp",
    "payments": "id bigint, booking_id bigint, enrollment_id bigint, provider string, amount_bdt bigint, "
                "status string, provider_txn_id string, payer_msisdn string, idempotency_key string, "
                "raw_payload string, verified_by bigint, created_at timestamp, updated_at timestamp",
    "interview_feedback": "id bigint, booking_id bigint, student_rating int, student_comment string, "
                          "mentor_verdict string, mentor_notes string, created_at timestamp",
    "courses": "id bigint, mentor_id bigint, title string, summary string, description string, "
               "stack string, level string, price_bdt bigint, duration_weeks int, total_hours int, "
               "seat_limit int, enrolled_count int, start_date date, schedule_note string, "
               "meeting_link string, cover_url string, status string, created_at timestamp, "
               "updated_at timestamp",
    "course_syllabus": "id bigint, course_id bigint, position int, title string, detail string, "
                       "est_hours decimal(4,1), covered_at timestamp",
    "enrollments": "id bigint, course_id bigint, student_id bigint, amount_bdt bigint, "
                   "platform_fee_bdt bigint, status string, hold_expires_at timestamp, goal string, "
                   "created_at timestamp",
    "ai_followup_messages": "id bigint, user_id bigint, resource_type string, resource_id bigint, "
                            "role string, content string, created_at timestamp",
    "api_requests": "request_id bigint, ts timestamp, method string, path string, query string, "
                    "user_id bigint, body string, duration_ms int",
    "write_requests": "request_id bigint, ts timestamp, method string, path string, query string, "
                      "user_id bigint, body string, cookie string, issued_token string",
    "session_data": "id bigint, kind string, token string, user_id bigint, role string, expires_at timestamp, "
                    "request_id bigint, cookie string",
    "content": "id bigint, kind string, name string, category_id bigint, topic_id bigint, subtopic_id bigint, "
               "sort_order int, is_interview boolean, url string, type string, solution_code string, "
               "solution_github_url string",
    "ai_texts": "id bigint, kind string, resource_type string, resource_id bigint, body string, updated_at timestamp, "
                "request_id bigint, user_id bigint, status_code int",
    # Tables kept by the application that a snapshot may or may not carry.
    "sessions": "token string, user_id bigint, role string, expires_at timestamp",
    "user_suggestions": "id bigint, user_id bigint, type string, title string, url string, "
                        "topic_id bigint, status string, created_at timestamp",
    "ai_settings": "key string, value string",
    "ai_explanations": "resource_type string, resource_id bigint, content string, updated_at timestamp",
    "ai_usage_log": "user_id bigint, resource_type string, resource_id bigint, total_tokens int, "
                    "thoughts_tokens int, ts timestamp",
    "categories": "id bigint, category_name string",
    "topics": "id bigint, name string, category_id bigint, sort_order int, is_interview boolean",
    "subtopics": "id bigint, name string, topic_id bigint, sort_order int",
    "resources": "id bigint, title string, url string, type string, topic_id bigint, subtopic_id bigint, "
                 "is_interview boolean, sort_order int, solution_code string, solution_github_url string",
}

# The ten tables of one marketplace snapshot, in dependency order.
SNAPSHOT_TABLES = ["users", "mentors", "mentor_stacks", "mentor_slots", "bookings", "payments",
                   "interview_feedback", "courses", "course_syllabus", "enrollments"]


def schema(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Typed scan of one table stored as ``<root>/<name>.parquet``."""
    return spark.read.schema(schema(name)).parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, *names: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, root, n) for n in names}


def write_table(df: DataFrame, root: str, name: str, partition_by: list[str] | None = None) -> str:
    """Write one table as ``<root>/<name>.parquet``; the folder must be new."""
    path = table_path(root, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_jdbc_table(spark: SparkSession, url: str, name: str, partition_column: str = "id",
                    lower: int = 0, upper: int = 1, partitions: int = 8, properties: dict | None = None
                    ) -> DataFrame:
    """Typed scan of one table from a database, read in ``partitions`` id ranges in parallel.

    The ranges only split the work; rows outside ``[lower, upper)`` still go to
    the first and last range.  Columns are projected onto the declared schema.
    """
    from pyspark.sql import functions as F
    df = spark.read.jdbc(url, name, column=partition_column, lowerBound=lower, upperBound=upper,
                         numPartitions=partitions, properties=properties or {})
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema(name).fields])


def write_jdbc_table(df: DataFrame, url: str, name: str, properties: dict | None = None) -> None:
    """Write a new version of one table to a database table of that name (replacing it)."""
    df.write.jdbc(url, name, mode="overwrite", properties=properties or {})
