"""JSON lines export of report rows for serving."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def json_documents(df: DataFrame, key: str) -> DataFrame:
    """``key, doc``: each row as one JSON object with every column, NULLs written as null."""
    cols = [c for c in df.columns]
    doc = F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
    return df.select(F.col(key), doc.alias("doc"))


def write_json_lines(docs: DataFrame, path: str) -> str:
    """Write the ``doc`` column as text, one JSON document per line."""
    docs.select("doc").write.mode("errorifexists").text(path)
    return path
