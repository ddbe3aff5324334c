"""Declared schemas. Nothing is ever inferred."""

from __future__ import annotations

from pyspark.sql import types as T

IMPRESSION = T.StructType(
    [
        T.StructField("impr_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("campaign_id", T.StringType()),
        T.StructField("ts", T.LongType()),
    ]
)

CLICK = T.StructType(
    [
        T.StructField("click_id", T.StringType()),
        T.StructField("impr_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("ts", T.LongType()),
    ]
)

CAMPAIGN = T.StructType(
    [
        T.StructField("campaign_id", T.StringType()),
        T.StructField("campaign_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

# One record of a message topic as a consumer receives it.
MESSAGE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

# Click-through rate per campaign and window.
CTR = T.StructType(
    [
        T.StructField("campaign_id", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("impressions", T.LongType()),
        T.StructField("clicks", T.LongType()),
        T.StructField("ctr", T.DoubleType()),
    ]
)

CTR_COLUMNS = [f.name for f in CTR.fields]

# What a result file holds: the campaign lives only in the directory name.
CTR_FILE = T.StructType([f for f in CTR.fields if f.name != "campaign_id"])

# Typed rows landed from both topics.
LANDED_EVENT = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("event_id", T.StringType()),
        T.StructField("impr_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("campaign_id", T.StringType()),
        T.StructField("ts", T.LongType()),
    ]
)

TABLE_SCHEMAS = {
    "impressions": IMPRESSION,
    "ad_clicks": CLICK,
    "campaigns": CAMPAIGN,
    "impression_messages": MESSAGE,
    "click_messages": MESSAGE,
}

# Payload fields of each topic, in the order the producer writes them.
PAYLOAD = {"impressions": IMPRESSION, "clicks": CLICK}
