"""fieldline: sensor-channel time-series analytics on Spark.

Channels are devices with up to eight positional numeric fields. The library
ingests their JSON feed documents, keeps typed readings, maintains hourly,
daily and weekly rollups, scores data quality, detects anomalies and trends,
and reports on the health of a whole fleet, as DataFrame functions that Spark
plans and runs across a cluster.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
