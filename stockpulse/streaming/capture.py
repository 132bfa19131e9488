"""Capture of whole tables: a snapshot of each, then every change after it, with nothing lost or doubled.

Before a table is read, the position of its change topic is recorded; the stream takes over from
there. A change made while the snapshot runs is then in both, and the later one stands. A run that
stops goes on where it was: finished snapshots are kept, an unfinished one is taken again, and the
stream resumes from its checkpoint.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from stockpulse.functions.changes import is_delete
from stockpulse.operators.changes import OFFSET_BUCKET, snapshot_changes
from stockpulse.operators.running import adjacent_rows
from stockpulse.sinks.versioned import child_numbers, touch
from stockpulse.sources.schemas import CHANGE_TABLES, ROW_COLUMNS
from stockpulse.streaming.topics import ALL_COLUMNS, META_COLUMNS, ChangeStore, read_topics, to_shared_layout


class TableCapture:
    """Snapshots and later changes of several tables, kept under ``root``."""

    def __init__(self, spark: SparkSession, root: str, tables=CHANGE_TABLES):
        self.spark, self.root, self.tables = spark, root.rstrip("/"), tuple(tables)
        self.store = ChangeStore(spark, self.root)

    def start_of(self, table: str) -> int | None:
        """The topic position from which changes follow the table's snapshot; None until that is written."""
        starts = child_numbers(self.spark, f"{self.root}/starts/{table}")
        return starts[0] if starts else None

    def snapshot(self, table: str, rows: DataFrame, start_offset: int, taken_ms: int | None = None) -> None:
        """Write one snapshot change per row of the source table, all columns included.

        ``start_offset`` is the topic's next position, read before ``rows`` are. A table that has its
        snapshot is left alone.
        """
        if self.start_of(table) is not None:
            return
        columns = [c for c, _ in ROW_COLUMNS[table]]
        changes = snapshot_changes(rows, columns, taken_ms).withColumn("_offset", F.lit(None).cast("long"))
        to_shared_layout(changes, table).write.mode("overwrite").parquet(f"{self.root}/snapshots/{table}")
        touch(self.spark, f"{self.root}/starts/{table}/{start_offset}")

    def follow(self, folder: str, per_table_folders: bool = False, max_files_per_trigger: int | None = None) -> None:
        """Append every later change of the topics in ``folder`` until caught up; a later call resumes."""
        starts = {t: self.start_of(t) for t in self.tables}
        if missing := [t for t, start in starts.items() if start is None]:
            raise RuntimeError(f"no snapshot yet of {', '.join(missing)}")
        after = reduce(lambda a, b: a | b, [(F.col("source_table") == t) & (F.col("_offset") >= start) for t, start in starts.items()])
        changes = read_topics(self.spark, folder, self.tables, max_files_per_trigger, per_table_folders).where(after)
        (changes.writeStream.foreachBatch(lambda rows, batch: self.store.append(rows, batch))
         .option("checkpointLocation", f"{self.root}/checkpoint").trigger(availableNow=True).start().awaitTermination())

    def changes(self) -> DataFrame:
        """Every change written, whole, with ``is_current`` true for those that make up the tables as they stand."""
        columns = ["source_table", *[c for c, _ in ALL_COLUMNS], *META_COLUMNS]
        rows = self.spark.read.parquet(*[f"{self.root}/snapshots/{t}" for t in self.tables]).select(*columns)
        later = self.store.all_records()
        if later is not None:
            rows = rows.unionByName(later.select(*columns))
        placed = rows.withColumn("_place", F.coalesce("_offset", F.lit(-1)))
        with_next = adjacent_rows(placed, ["source_table", "id"], "_place", F.floor(F.col("_place") / OFFSET_BUCKET), [], "next", "next_")
        return with_next.select(*columns, (~F.col("next_exists") & ~is_delete()).alias("is_current"))

    def current(self, table: str) -> DataFrame:
        """One table as it stands."""
        return self.changes().where((F.col("source_table") == table) & F.col("is_current")).select(*[c for c, _ in ROW_COLUMNS[table]])


def capture_report(changes: DataFrame) -> DataFrame:
    """Which changes were written: table, id, operation, topic position and whether it is current."""
    return changes.select("source_table", "id", F.col("__op").alias("op"), F.col("_offset").alias("source_offset"), "is_current")
