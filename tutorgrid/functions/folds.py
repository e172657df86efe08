"""Ordered per-key folds in pandas with one Python call per Arrow batch.

``groupBy().applyInPandas`` pays a fixed cost per group (one Arrow batch and
one pandas frame each), which dominates when there are many small groups.
Here rows are hash-partitioned by the key and sorted by key and order inside
each partition, and ``mapInPandas`` walks the sorted batches: complete groups
are folded as they appear, and the rows of a group that continues into the
next batch are carried over.  A group still has to fit in one task's memory,
as with ``applyInPandas``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame


def fold_sorted_groups(df: DataFrame, key: str, order: list[str], fold: Callable[[pd.DataFrame], pd.DataFrame],
                       schema: str) -> DataFrame:
    """Apply ``fold`` to every group of non-NULL ``key``, rows sorted by ``order``."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carry = None
        for batch in batches:
            if carry is not None and not carry.empty:
                batch = pd.concat([carry, batch], ignore_index=True)
            if batch.empty:
                continue
            last = batch[key].iloc[-1]
            tail = batch[key] == last
            carry, done = batch[tail], batch[~tail]
            if not done.empty:
                yield pd.concat([fold(g) for _, g in done.groupby(key, sort=False)], ignore_index=True)
        if carry is not None and not carry.empty:
            yield fold(carry)

    return df.repartition(key).sortWithinPartitions(key, *order).mapInPandas(run, schema)
