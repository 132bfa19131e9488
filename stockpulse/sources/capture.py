"""Reading the source database and the change topics directly, where the cluster has the connectors.

``snapshot_from_jdbc`` takes the initial capture of a table as snapshot change
records (op ``r``), reading it in parallel ranges of its id. ``read_topic_kafka``
reads one change topic from a Kafka cluster and decodes its framed Avro values
with the catalog's layouts. Both need connector jars that are not part of every
Spark install.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from stockpulse.operators import wire as W
from stockpulse.sources.schemas import ROW_COLUMNS, SCHEMAS


def snapshot_offset() -> Column:
    """An offset for a snapshot row: distinct for each id, and below every topic offset."""
    return F.col("id").cast("long") - F.lit(1 << 62)


def snapshot_from_jdbc(spark: SparkSession, url: str, source_table: str, change_table: str, snapshot_ms: int,
                       num_partitions: int, properties: dict | None = None) -> DataFrame:
    """Initial capture of one table as flat snapshot changes, read in ``num_partitions`` id ranges.

    The id bounds come from one small query; rows outside them cannot exist,
    so every row is read exactly once. A snapshot has no topic position; its rows get
    distinct offsets far below zero, so they sort before every later change.
    """
    props = dict(properties or {})
    bounds = (spark.read.jdbc(url, f"(SELECT min(id) AS lo, max(id) AS hi FROM {source_table}) b", properties=props)
              .first())
    columns = [c for c, _ in ROW_COLUMNS[change_table]]
    if bounds is None or bounds["lo"] is None:
        return spark.createDataFrame([], SCHEMAS[change_table])
    rows = spark.read.jdbc(url, source_table, column="id", lowerBound=int(bounds["lo"]),
                           upperBound=int(bounds["hi"]) + 1, numPartitions=num_partitions, properties=props)
    typed = [F.col(c).cast(SCHEMAS[change_table][c].dataType).alias(c) for c in columns]
    return rows.select(*typed, F.lit("false").alias("__deleted"), F.lit("r").alias("__op"),
                       F.lit(snapshot_ms).cast("long").alias("__source_ts_ms"),
                       snapshot_offset().alias("_offset"))


def read_topic_kafka(spark: SparkSession, bootstrap_servers: str, topic: str, starting_offsets: str = "earliest",
                     streaming: bool = True, options: dict | None = None) -> DataFrame:
    """Raw records of one topic in the layout of ``wire_records`` (value bytes, no base64 text)."""
    reader = spark.readStream if streaming else spark.read
    reader = (reader.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic).option("startingOffsets", starting_offsets))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    raw = reader.load()
    return raw.select("topic", F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
                      F.col("timestamp").alias("record_ts"), F.col("key").alias("key_bytes"),
                      F.col("value").alias("value_bytes"), F.lit(None).cast("string").alias("value_b64"))


def decode_topic_changes(records: DataFrame, registry: DataFrame, table: str, schema_ids: list[int],
                         change_table: str) -> DataFrame:
    """Decoded flat change records of one topic.

    ``_offset`` is the partition number in the high bits and the Kafka offset in
    the low 40 bits: unique within the topic, and increasing for the changes of
    one key, because a key's changes all go to one partition.
    """
    columns = [c for c, _ in ROW_COLUMNS[change_table]] + ["__deleted", "__op", "__source_ts_ms"]
    times = [c for c, t in ROW_COLUMNS[change_table] if t.typeName() == "timestamp"]
    decoded = W.accepted(W.decode_topic(records, registry, table, schema_ids, columns, times))
    offset = F.shiftleft(F.col("kafka_partition").cast("long"), 40) + F.col("kafka_offset")
    return decoded.select(*columns, offset.alias("_offset"))
