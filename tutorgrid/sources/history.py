"""Reading table history written under more than one schema version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tutorgrid.sources.tables import schema


def read_evolved(spark: SparkSession, paths: list[str], table: str) -> DataFrame:
    """Read file sets of one table written before and after columns were added.

    Parquet schema merging unions the file schemas; columns absent from older
    files read as NULL.  The result is projected onto the table's declared
    schema, so types and column order are those of the current version.
    """
    merged = spark.read.option("mergeSchema", "true").parquet(*paths)
    target = schema(table)
    have = set(merged.columns)
    return merged.select(*[(F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
                           for f in target.fields])
