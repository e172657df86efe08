"""Typed access to parsed command bodies.

A command body is parsed once into ``fields: map<string,string>`` (see
``sources.requests``).  These helpers read one key with the application's
coercions: numeric strings count as numbers, blank text counts as absent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tutorgrid.functions import text as T


def raw(name: str, fields: str = "fields") -> Column:
    """The key's text as sent (NULL when absent or JSON null)."""
    return F.col(fields).getItem(name)


def present(name: str, fields: str = "fields") -> Column:
    """True when the key exists, even with a JSON null value."""
    return F.map_contains_key(F.col(fields), F.lit(name))


def text(name: str, fields: str = "fields") -> Column:
    """Trimmed text; blank means NULL."""
    return T.blank_to_null(raw(name, fields))


def long(name: str, fields: str = "fields") -> Column:
    return T.as_long(raw(name, fields))


def integer(name: str, fields: str = "fields") -> Column:
    return T.as_int(raw(name, fields))


def is_true(name: str, fields: str = "fields") -> Column:
    """True where the value reads ``true``, as a JSON value or as text."""
    return F.coalesce(raw(name, fields) == "true", F.lit(False))


def json_true(name: str) -> Column:
    """True only where the request sent the JSON value ``true``, not the text "true"."""
    return F.coalesce(F.col("flags").getItem(name), F.lit(False))


def json_false(name: str) -> Column:
    """True only where the request sent the JSON value ``false``."""
    return F.coalesce(~F.col("flags").getItem(name), F.lit(False))
