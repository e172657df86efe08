"""Key-based merges of new rows into a table snapshot."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def insert_if_absent(table: DataFrame, rows: DataFrame, key: list[str], order: list[Column] | None = None
                     ) -> DataFrame:
    """Add the rows whose key is not in ``table``; existing rows win.

    Among new rows sharing a key the first in ``order`` is kept (any one when
    no order is given).  Running it again with the same rows changes nothing.
    """
    if order:
        cols = rows.columns
        first = (rows.groupBy(*key).agg(F.min(F.struct(*order, *[F.col(c) for c in cols if c not in key]))
                                        .alias("_r")))
        rows = first.select(*key, *[F.col(f"_r.{c}").alias(c) for c in cols if c not in key]).select(*cols)
    else:
        rows = rows.dropDuplicates(key)
    new = rows.join(table.select(*key), key, "left_anti")
    return table.unionByName(new, allowMissingColumns=True)
