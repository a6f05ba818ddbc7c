"""Topics: Kafka for production, and a folder-per-topic transport with the same shape.

A record is ``key string, value string`` plus any extra columns.  The folder
transport appends Parquet files, and a streaming reader takes them in arrival
order; Structured Streaming's file sink commits each micro-batch through its
metadata log, so readers of a sink folder see every committed record once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter


def read_kafka(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "latest",
               max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Consume string messages of one Kafka topic as a stream: key, value, partition, offset."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().select(F.col("key").cast("string"), F.col("value").cast("string"),
                                "partition", "offset")


def kafka_writer(records: DataFrame, servers: str, checkpoint: str,
                 topic: str | None = None) -> DataStreamWriter:
    """Stream ``key, value`` records to Kafka; with no ``topic`` each row's ``topic`` column decides.

    Kafka delivery is at-least-once: the key is the stable record id readers
    de-duplicate on.
    """
    w = (records.writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
         .option("checkpointLocation", checkpoint))
    return w.option("topic", topic) if topic else w


def append_to_topic(records: DataFrame, topic_dir: str) -> None:
    """Append a batch of records to a folder topic (a producer)."""
    records.write.mode("append").parquet(topic_dir)


def read_topic_stream(spark: SparkSession, topic_dir: str, schema: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder topic as a stream, oldest files first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(topic_dir)


def file_sink(df: DataFrame, out_dir: str, checkpoint: str,
              partition_by: tuple[str, ...] = ()) -> DataStreamWriter:
    """An exactly-once Parquet sink (commits through ``out_dir/_spark_metadata``)."""
    w = df.writeStream.format("parquet").option("path", out_dir).option("checkpointLocation", checkpoint)
    return w.partitionBy(*partition_by) if partition_by else w
