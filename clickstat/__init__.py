"""Click-through measurement for ad campaigns on Apache Spark.

Impressions and clicks arrive as event tables or as raw topic records. Clicks are
attributed to impressions with an event-time interval join, distinct impressions and
clicks are counted per campaign and time window, and the results are written to
partitioned files that Spark can read back. The same DataFrame functions serve batch
backfills and Structured Streaming.
"""

from clickstat.config import CtrSettings

__all__ = ["CtrSettings"]
