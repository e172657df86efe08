"""Structured Streaming jobs that keep counters and decisions current as events arrive.

Each job reads a file source (one folder of Parquet files, read in file
order), keeps its progress in a checkpoint folder, and writes through
``foreachBatch`` into a changelog table partitioned by batch id.  Rewriting a
batch's partition is idempotent, so a retried micro-batch or a restart from
the checkpoint never counts twice; readers take the latest row per key.
"""
