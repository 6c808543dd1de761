"""Kafka source and sink for the alarm logs. Requires ``spark-sql-kafka`` on the classpath."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Default topic names: the three input topics mapped to their sources, and the output topic.
INPUT_TOPICS = {
    "registered-alarms": "registered",
    "active-alarms": "active",
    "overridden-alarms": "overridden",
}
STATE_TOPIC = "alarm-state"

# Assumed message size for converting byte limits, as the connector limits batches by message count.
_MESSAGE_BYTES = 128


def stream_topics(
    spark: SparkSession,
    servers: str,
    max_batch_bytes: int | None = None,
    topics: Mapping[str, str] = INPUT_TOPICS,
) -> DataFrame:
    """Stream the input topics from their earliest offsets as ``wire_records``."""
    options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": ",".join(topics),
        "startingOffsets": "earliest",
    }
    if max_batch_bytes:
        options["maxOffsetsPerTrigger"] = str(max(1, max_batch_bytes // _MESSAGE_BYTES))
    return to_wire_records(
        spark.readStream.format("kafka").options(**options).load(), topics
    )


def to_wire_records(
    kafka_df: DataFrame, topics: Mapping[str, str] = INPUT_TOPICS
) -> DataFrame:
    """Convert rows from Spark's Kafka source to the ``wire_records`` schema."""
    source_by_topic = F.create_map(
        *(F.lit(name) for pair in topics.items() for name in pair)
    )
    return kafka_df.select(
        F.col("offset").alias("log_offset"),
        F.expr(
            "TIMESTAMP_NTZ '1970-01-01' + INTERVAL '0.001' SECOND * unix_millis(timestamp) AS ts"
        ),
        F.try_element_at(source_by_topic, "topic").alias("source"),
        F.col("partition").alias("shard"),
        F.col("key").alias("key_bytes"),
        F.col("value").alias("value_bytes"),
    )


def read_state_topic(
    spark: SparkSession, servers: str, topic: str = STATE_TOPIC
) -> DataFrame:
    """Batch-read an entire topic as binary ``key`` and ``value``, with the offset as ``seq``."""
    options = {"kafka.bootstrap.servers": servers, "subscribe": topic}
    kafka_df = spark.read.format("kafka").options(**options).load()
    return kafka_df.select(F.col("offset").alias("seq"), "key", "value")


def publish(records: DataFrame, servers: str, topic: str = STATE_TOPIC) -> None:
    """Write binary ``key`` and ``value`` columns to a topic with at-least-once delivery.

    Kafka preserves a key's ``step`` order only if a single producer sends all of its records.
    """
    sorted_df = records.repartition("key").sortWithinPartitions("step")
    writer = sorted_df.select("key", "value").write.format("kafka")
    writer.options(**{"kafka.bootstrap.servers": servers, "topic": topic}).save()
