"""Schemas of the tables the jobs read and write."""

from pyspark.sql import types as T

# The stored log table: seven nullable columns, in this order and with these
# names, so that existing stores can be read and appended to unchanged.
LOG_SCHEMA = T.StructType(
    [
        T.StructField("IPAddress", T.StringType(), True),
        T.StructField("Timestamp", T.TimestampType(), True),
        T.StructField("RequestMethod", T.StringType(), True),
        T.StructField("URL", T.StringType(), True),
        T.StructField("StatusCode", T.IntegerType(), True),
        T.StructField("ResponseSize", T.LongType(), True),
        T.StructField("QueryParams", T.StringType(), True),
    ]
)

LOG_COLUMNS = [f.name for f in LOG_SCHEMA.fields]

# Raw input: one row per text line, exactly what spark.read.text yields.
RAW_SCHEMA = T.StructType([T.StructField("value", T.StringType(), True)])

# Quarantined lines: the trimmed text and the first reason it was refused.
REJECT_SCHEMA = T.StructType(
    [
        T.StructField("line", T.StringType(), True),
        T.StructField("reason", T.StringType(), True),
    ]
)

# Rejection reasons, in the order they are tested.
REASONS = ("no_match", "bad_timestamp", "bad_request", "bad_status")

# Partition column of the Parquet store: the UTC date of Timestamp.
PARTITION_COLUMN = "log_date"
