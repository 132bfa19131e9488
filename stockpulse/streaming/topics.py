"""The four change topics read as one stream with a shared column layout, and the change store."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from stockpulse.functions.changes import ms_to_timestamp, op_code
from stockpulse.sources.schemas import CHANGE_META, CHANGE_TABLES, REQUIRED_COLUMNS, ROW_COLUMNS, SCHEMAS
from stockpulse.sources.tables import stream_table, topic_path

# Every row column of the four tables, first seen first; a topic fills the ones it has.
ALL_COLUMNS: list[tuple[str, object]] = []
for _cols in ROW_COLUMNS.values():
    for _name, _type in _cols:
        if _name not in [n for n, _ in ALL_COLUMNS]:
            ALL_COLUMNS.append((_name, _type))
META_COLUMNS = [n for n, _ in CHANGE_META]


def to_shared_layout(changes: DataFrame, table: str) -> DataFrame:
    """One topic's rows in the shared layout: source_table, every row column, then the metadata."""
    present = set(changes.columns)
    cols = [F.lit(table).alias("source_table")]
    cols += [F.col(n) if n in present else F.lit(None).cast(t).alias(n) for n, t in ALL_COLUMNS]
    cols += [F.col(n) for n in META_COLUMNS]
    return changes.select(*cols)


def read_topics(spark: SparkSession, folder: str, tables=CHANGE_TABLES, max_files_per_trigger: int | None = None,
                per_table_folders: bool = False) -> DataFrame:
    """Stream the change topics with declared schemas and union them in the shared layout.

    With ``per_table_folders`` each topic is a folder ``<folder>/<table>/`` of
    Parquet files; otherwise ``<table>.parquet`` in ``folder``, a file or a folder of files.
    """
    return reduce(DataFrame.unionByName, [
        to_shared_layout(stream_table(spark, topic_path(folder, table, per_table_folders), table, max_files_per_trigger), table)
        for table in tables])


def missing_required(table_col: str = "source_table") -> Column:
    """True when a required column of the row's own table is null."""
    expr = F.lit(False)
    for table, cols in REQUIRED_COLUMNS.items():
        anynull = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
        expr = F.when(F.col(table_col) == table, anynull).otherwise(expr)
    return expr


def validate(rows: DataFrame) -> DataFrame:
    """Add op, accepted and reason: unknown operations first, then missing required columns."""
    op = op_code()
    reason = (F.when(op == "unknown", F.lit("unknown_op"))
              .when((op != "d") & missing_required(), F.lit("missing_column")))
    return rows.withColumn("op", op).withColumn("reason", reason).withColumn("accepted", reason.isNull())


def stored_schema() -> T.StructType:
    """Layout of the change store's files, with its two folder columns."""
    fields = [T.StructField(n, t, True) for n, t in ALL_COLUMNS]
    fields += [T.StructField(n, SCHEMAS["movement_changes"][n].dataType, True) for n in META_COLUMNS]
    fields += [T.StructField("op", T.StringType(), True), T.StructField("reason", T.StringType(), True),
               T.StructField("accepted", T.BooleanType(), True),
               T.StructField("batch", T.IntegerType(), True), T.StructField("source_table", T.StringType(), True)]
    return T.StructType(fields)


def ingest_report(validated: DataFrame) -> DataFrame:
    return validated.select("source_table", "_offset", "id", "op", ms_to_timestamp("__source_ts_ms").alias("source_ts"),
                            "accepted", "reason")


class ChangeStore:
    """Append-only store of distinct change records, per batch, validation result and table.

    Accepted records are the ``accepted=true`` partitions of the store; rejected
    ones, whole and with their reason, are the ``accepted=false`` partitions
    (the quarantine). A record read again (same table and offset) is kept only
    the first time. Batch N writes one ``batch=N`` folder in overwrite mode, so
    a replayed batch leaves the same files.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.records = f"{self.root}/store"

    def all_records(self, before_batch: int | None = None) -> DataFrame | None:
        """Accepted and quarantined records of the batches before ``before_batch`` (all when None)."""
        from stockpulse.sinks.versioned import child_numbers
        batches = child_numbers(self.spark, self.records, "batch=")
        if before_batch is not None:
            batches = [b for b in batches if b < before_batch]
        if not batches:
            return None
        return (self.spark.read.schema(stored_schema()).option("basePath", self.records)
                .parquet(*[f"{self.records}/batch={b}" for b in batches]))

    def stored(self, before_batch: int | None = None) -> DataFrame | None:
        """Accepted records only."""
        df = self.all_records(before_batch)
        return None if df is None else df.filter(F.col("accepted"))

    def rejected(self, before_batch: int | None = None) -> DataFrame | None:
        """The quarantine: rejected records with their reason."""
        df = self.all_records(before_batch)
        return None if df is None else df.filter(~F.col("accepted"))

    def append(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Store the batch's new distinct records and return all of them, accepted or not, as stored."""
        rows = batch.dropDuplicates(["source_table", "_offset"])
        earlier = self.all_records(before_batch=batch_id)
        if earlier is not None:
            # Offsets grow per topic and repeated reads arrive close to the original, so
            # only stored offsets at or above the batch's lowest one per topic can
            # collide; Parquet statistics skip the older files. At most four rows come back.
            lowest = rows.groupBy("source_table").agg(F.min("_offset").alias("lo")).collect()
            if lowest:
                window = reduce(lambda a, b: a | b, [(F.col("source_table") == r["source_table"])
                                                     & (F.col("_offset") >= r["lo"]) for r in lowest])
                seen = earlier.filter(window).select("source_table", "_offset")
                rows = rows.join(seen, ["source_table", "_offset"], "left_anti")
        path = f"{self.records}/batch={batch_id}"
        validate(rows).write.mode("overwrite").partitionBy("accepted", "source_table").parquet(path)
        return (self.spark.read.schema(stored_schema()).option("basePath", self.records).parquet(path))
