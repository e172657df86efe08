"""Text expressions with the marketplace's rules for trimming, blanks and links."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's String.trim strips every character up to U+0020; Spark's trim only spaces.
_EDGE_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+$"


def jtrim(c: Column) -> Column:
    """Strip leading and trailing characters in U+0000..U+0020."""
    return F.regexp_replace(c, _EDGE_CONTROL, "")


def blank_to_null(c: Column) -> Column:
    """Trimmed text, or NULL when nothing is left."""
    t = jtrim(c)
    return F.when(t == "", F.lit(None).cast("string")).otherwise(t)


def is_blank(c: Column) -> Column:
    """True when the text is NULL or only characters up to U+0020."""
    return c.isNull() | (jtrim(c) == "")


def is_https(c: Column) -> Column:
    return c.startswith("https://")


def cut_code_points(c: Column, n: int) -> Column:
    """The first ``n`` code points (Spark's substring counts code points)."""
    return F.substring(c, 1, n)


def as_long(text: Column) -> Column:
    """Whole-number text (``12``, ``" 12 "``, ``"-3"``) as bigint; anything else NULL."""
    t = jtrim(text)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("bigint"))


def as_int(text: Column) -> Column:
    t = jtrim(text)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("int"))


def full_match(text: Column, pattern: str) -> Column:
    """Whole-string regex match; ``\\z`` refuses a trailing newline that ``$`` accepts."""
    return text.rlike(r"\A(?:" + pattern + r")\z")


def like_contains_pattern(q: Column) -> Column:
    """``%q%`` with backslashes escaped, so only ``%`` and ``_`` act as wildcards."""
    escaped = F.regexp_replace(q, r"\\", r"\\\\")
    return F.concat(F.lit("%"), escaped, F.lit("%"))


_DAY_MICROS = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_DAY_MICROS)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """The UTC hour (0..23) of an instant, whatever the session time zone."""
    return (F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)) % 24).cast("int")


def iso_instant(ts: Column) -> Column:
    """An ISO-8601 UTC instant such as ``2025-06-01T00:00:00Z``, whatever the session time zone."""
    seconds = F.floor(F.unix_micros(ts) / F.lit(1_000_000))
    of_day = seconds - F.floor(seconds / 86400) * 86400

    def two(c: Column) -> Column:
        return F.lpad(c.cast("int").cast("string"), 2, "0")
    return F.when(ts.isNotNull(), F.concat(
        F.date_format(utc_date(ts), "yyyy-MM-dd"), F.lit("T"), two(F.floor(of_day / 3600)), F.lit(":"),
        two(F.floor(of_day / 60) % 60), F.lit(":"), two(of_day % 60), F.lit("Z")))


def quote_numbers(json: Column) -> Column:
    """JSON text with every number outside strings put in quotes, so that it can be read as it was written.

    Quotes and backslashes within strings stand aside meanwhile as control
    characters, which JSON text can't hold.
    """
    plain = F.replace(F.replace(json, F.lit("\\\\"), F.lit("\x02")), F.lit('\\"'), F.lit("\x03"))
    # A string is kept and followed by two marks, a number is put between two.
    marked = F.regexp_replace(plain, '("[^"]*+")|(-?[0-9][0-9.eE+-]*+)', "$1\x01$2\x01")
    quoted = F.replace(F.replace(marked, F.lit("\x01\x01"), F.lit("")), F.lit("\x01"), F.lit('"'))
    return F.replace(F.replace(quoted, F.lit("\x03"), F.lit('\\"')), F.lit("\x02"), F.lit("\\\\"))
