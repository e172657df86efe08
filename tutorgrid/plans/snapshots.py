"""Writing job outputs and publishing consistent snapshot versions.

A batch update produces several new tables at once.  They are written under
one new folder; a reader switches to it only through a small pointer file
that is created last, after every table and the integrity audit succeeded.
The version being read is never overwritten, and a run that stops part way
leaves only an unreferenced folder behind.  Pointer files are numbered and
never changed; the highest number names the current version.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from tutorgrid.session import new_work_dir
from tutorgrid.sources.tables import write_table


def write_outputs(spark: SparkSession, label: str, tables: dict[str, DataFrame], outcomes: DataFrame,
                  out_dir: str | None = None) -> DataFrame:
    """Write the new tables and the outcomes under a new folder; return the outcomes read back.

    Reading the written outcomes back cuts the lineage, so the caller's later
    actions do not recompute the update.
    """
    out = out_dir or new_work_dir(spark, label)
    for name, df in tables.items():
        write_table(df, out, name)
    write_table(outcomes, out, "outcomes")
    return spark.read.parquet(f"{out}/outcomes.parquet")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _pointer_numbers(spark: SparkSession, root: str) -> list[int]:
    fs, p = _fs(spark, f"{root.rstrip('/')}/pointers")
    if not fs.exists(p):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(p)]
    return sorted(int(n[:-5]) for n in names if n.endswith(".json") and n[:-5].isdigit())


def read_pointer(spark: SparkSession, root: str) -> dict | None:
    """The current version record of a published store (the highest pointer file), or None."""
    numbers = _pointer_numbers(spark, root)
    if not numbers:
        return None
    fs, p = _fs(spark, f"{root.rstrip('/')}/pointers/{numbers[-1]:020d}.json")
    stream = fs.open(p)
    try:
        data = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return json.loads(data)


def write_pointer(spark: SparkSession, root: str, record: dict) -> None:
    """Publish ``record`` as the next pointer file.

    Pointer files are never changed: a new version gets the next number and
    is created with ``overwrite = false``, so the switch is one atomic file
    creation and a concurrent publisher fails instead of overwriting.
    """
    numbers = _pointer_numbers(spark, root)
    nxt = (numbers[-1] + 1) if numbers else 1
    fs, p = _fs(spark, f"{root.rstrip('/')}/pointers/{nxt:020d}.json")
    out = fs.create(p, False)
    try:
        out.write(bytearray(json.dumps(record).encode("utf-8")))
    finally:
        out.close()


def new_version_dir(root: str) -> str:
    return f"{root.rstrip('/')}/versions/{uuid.uuid4().hex}"


def publish_snapshot(spark: SparkSession, tables: dict[str, DataFrame], store: str) -> DataFrame:
    """Write every table under a new version of ``store`` and switch to it only if the
    integrity audit of the written copies is clean.

    Returns ``table, rows, published`` per table.  A failed audit, or a stop
    before the pointer file is created, leaves the current version as it was.
    """
    from pyspark.sql import functions as F

    from tutorgrid.operators.audit import constraint_audit
    from tutorgrid.sources.tables import read_table

    version = new_version_dir(store)
    for name, df in tables.items():
        write_table(df, version, name)
    written = {name: read_table(spark, version, name) for name in tables}
    counts = {name: written[name].count() for name in tables}
    clean = constraint_audit(written).isEmpty()
    if clean:
        write_pointer(spark, store, {"version": version, "rows": counts})
    rows = [(name, counts[name], clean) for name in tables]
    return spark.createDataFrame(rows, "table string, rows bigint, published boolean").select(
        "table", "rows", F.col("published"))


def current_tables(spark: SparkSession, store: str, names: list[str]) -> dict[str, DataFrame] | None:
    """The tables of the published version of ``store``, or None before the first publish."""
    from tutorgrid.sources.tables import read_table
    record = read_pointer(spark, store)
    if record is None:
        return None
    return {name: read_table(spark, record["version"], name) for name in names}


def snapshot_publish_job(spark: SparkSession, root: str) -> DataFrame:
    from tutorgrid.sources.tables import SNAPSHOT_TABLES, read_tables
    return publish_snapshot(spark, read_tables(spark, root, *SNAPSHOT_TABLES), new_work_dir(spark, "snapshot_store"))
