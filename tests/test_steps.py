"""Disk space of jobs that write their steps."""

import os
import time

from pyspark.sql import functions as F

from tutorgrid.session import checkpoint_root, cut_lineage, cut_to_result


def _files(folder, ending):
    return {os.path.join(path, name) for path, _, names in os.walk(folder) for name in names if name.endswith(ending)}


def test_only_the_result_of_written_steps_stays(spark):
    folder = checkpoint_root(spark).removeprefix("file:")
    before = _files(folder, ".parquet")

    def make():
        first = cut_lineage(spark.range(100))
        inner = cut_to_result(lambda: cut_lineage(first.where("id < 50")).where("id < 40"))
        return inner.join(first, "id")

    result = cut_to_result(make)
    assert result.count() == 40
    left = _files(folder, ".parquet") - before
    assert left == {name.removeprefix("file://") for name in result.inputFiles()}


def test_shuffle_files_of_a_written_step_are_dropped(spark):
    local = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    before = set().union(*[_files(folder, ".data") for folder in local])
    step = cut_lineage(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count())
    for _ in range(50):
        if not (left := set().union(*[_files(folder, ".data") for folder in local]) - before):
            break
        time.sleep(0.1)
    assert not left and step.count() == 7
