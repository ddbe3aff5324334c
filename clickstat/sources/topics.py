"""Message topics read from a Kafka cluster.

The Kafka connector must be on the class path (``spark-sql-kafka-0-10``). Its records
have the same columns as the message tables, so everything downstream of the scan is
shared with file-based replays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickstat import schemas


def topic_options(bootstrap_servers: str, topic: str, group_prefix: str = "clickstat") -> dict[str, str]:
    """Options for a scan of ``topic`` that replays all retained records on first start.

    Each scan gets its own consumer group prefix, since two sources sharing one group
    would take partitions from each other.
    """
    return {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "groupIdPrefix": f"{group_prefix}-{topic}",
        "failOnDataLoss": "true",
    }


def read_topic(spark: SparkSession, bootstrap_servers: str, topic: str, streaming: bool = True) -> DataFrame:
    """Records of ``topic`` with the message columns, as a stream or as a bounded batch."""
    reader = spark.readStream if streaming else spark.read
    df = reader.format("kafka").options(**topic_options(bootstrap_servers, topic)).load()
    return df.select(*(df[f.name].cast(f.dataType).alias(f.name) for f in schemas.MESSAGE.fields))
