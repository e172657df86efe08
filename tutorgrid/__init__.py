"""tutorgrid: Spark jobs for an online mentoring and course marketplace.

Every job is a function from DataFrames to DataFrames built on public
DataFrame, SQL and Structured Streaming APIs.  Sub-packages:

* ``sources``   typed table scans, the request log, command bodies, exports
* ``functions`` reusable column expressions (text, JSON fields, ordering)
* ``operators`` reports, validators, audits and batch table updates
* ``plans``     multi-step jobs (versioned snapshot publish, purchase flow)
* ``streaming`` Structured Streaming jobs that keep counters current
"""

from datetime import datetime, timezone

# Time at which the operational snapshot is read; jobs take it as ``as_of``.
SNAPSHOT_AS_OF = datetime(2025, 6, 1, tzinfo=timezone.utc)

__all__ = ["SNAPSHOT_AS_OF"]
