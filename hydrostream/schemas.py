"""Record shapes: the log envelope and the typed documents."""

from pyspark.sql.types import (
    IntegerType, LongType, StringType, StructField, StructType, TimestampType,
)

# Every source yields this envelope, whatever the transport.
ENVELOPE = StructType([
    StructField("key", StringType()),
    StructField("value", StringType()),
    StructField("partition", IntegerType()),
    StructField("seq", LongType()),
    StructField("arrival", TimestampType()),
])

ENVELOPE_COLUMNS = [f.name for f in ENVELOPE.fields]

# A station balance as published on the balance log.
BALANCE = StructType([
    StructField("code", StringType()),
    StructField("count", LongType()),
    StructField("measuring", LongType()),
    StructField("date_measuring", StringType()),
])

LOCATION = StructType([
    StructField("lat", StringType()),
    StructField("lon", StringType()),
])

# A geolocated balance: the balance fields and the nested location.
GEO_BALANCE = StructType(BALANCE.fields + [StructField("location", LOCATION)])

CONSUMER_COMMITS = StructType([
    StructField("group_id", StringType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("committed_offset", LongType()),
    StructField("commit_time", TimestampType()),
    StructField("metadata", StringType()),
])
