"""Session helpers: building a local session and locating shared work space."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}
_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: For each running call of ``cut_to_result``, the folders written since it began.
_written: list[list[str]] = []


def build_session(master: str = "local[*]", app: str = "tutorgrid", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """A session with the settings every job assumes (UTC clock, adaptive execution)."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in {**_DEFAULTS, "spark.sql.shuffle.partitions": str(shuffle_partitions),
                       **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    configure(spark)
    return spark


def configure(spark: SparkSession) -> None:
    """Apply the settings the jobs rely on to an existing session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    directory = checkpoint_root(spark, required=False)
    if directory and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(directory)


def checkpoint_root(spark: SparkSession, required: bool = True) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables and checkpoints only below this folder, so
    that every executor can read them back after a loss.
    """
    directory = spark.conf.get("spark.checkpoint.dir", None)
    if not directory:
        directory = spark.sparkContext.getCheckpointDir()
    if not directory and required:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for this job")
    return directory


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder below the checkpoint root for one run of one job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/tutorgrid/{label}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point the context's checkpoint folder at ``spark.checkpoint.dir`` if it has none."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


def cut_lineage(df):
    """Write ``df`` once to a new folder below the shared checkpoint root and continue from it.

    Used where one decided table feeds several outputs, so the decision is
    computed once and a lost executor re-reads files instead of recomputing.
    (A ``checkpoint()`` of an unpersisted Dataset computes its plan twice: once
    for the action and once to write the checkpoint.)  Nothing reads the shuffle
    files of a written step again, so they are dropped at once and the disk holds
    those of one step only.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, "stage")
    before = spark.conf.get(_DROP_SHUFFLES)
    spark.conf.set(_DROP_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_DROP_SHUFFLES, before)
    for folders in _written[-1:]:
        folders.append(path)
    return spark.read.parquet(path)


def cut_to_result(make: Callable[[], DataFrame]) -> DataFrame:
    """``cut_lineage`` of the table that ``make`` returns, without the steps that ``make`` wrote on its way.

    Their folders are deleted once the result is written, so nothing else may
    read tables that ``make`` cut.
    """
    _written.append([])
    try:
        result = cut_lineage(make())
    finally:
        *steps, last = _written.pop() or [None]
    jvm, hadoop = result.sparkSession._jvm, result.sparkSession.sparkContext._jsc.hadoopConfiguration()
    for step in steps:
        path = jvm.org.apache.hadoop.fs.Path(step)
        path.getFileSystem(hadoop).delete(path, True)
    for folders in _written[-1:]:
        folders.append(last)
    return result
