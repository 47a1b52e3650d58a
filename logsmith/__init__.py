"""logsmith: web access-log analytics on Spark.

The package turns raw web-server access-log lines into a typed,
deduplicated log table, keeps malformed lines aside with a reason, stores
the table in Parquet or a JDBC database, and computes traffic, error,
client, session and parameter reports over it.  Every step is a Spark
DataFrame transformation, so the same code runs in local mode and on a
cluster.
"""

from logsmith.schema import LOG_COLUMNS, LOG_SCHEMA, RAW_SCHEMA, REJECT_SCHEMA

__all__ = ["LOG_COLUMNS", "LOG_SCHEMA", "RAW_SCHEMA", "REJECT_SCHEMA"]
