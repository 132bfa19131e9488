"""Jobs that write tables: restated inventory tables, compacted change snapshots, ingest and snapshots."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from stockpulse.functions.time import utc_date_of_millis
from stockpulse.operators import changes as C
from stockpulse.operators import delivery as D
from stockpulse.operators import stock as S
from stockpulse.operators import timeline as TL
from stockpulse.session import materialize, new_work_dir
from stockpulse.sinks.daily import DailyLedger
from stockpulse.sinks.versioned import Versions
from stockpulse.sources.capture import snapshot_offset
from stockpulse.sources.schemas import ROW_COLUMNS
from stockpulse.sources.tables import ChangeLogs, read_table
from stockpulse.streaming.topics import ChangeStore, ingest_report, read_topics

OUTPUT_BUCKETS = 6


def rebuild_tables(logs: ChangeLogs, versions: Versions) -> DataFrame:
    """Write on_hand and low_stock as a new committed version and return the alerts written.

    Both tables are spread over 6 buckets by site code and SKU. Readers take the
    newest committed version, so the replacement is atomic; a rerun on the same
    input writes the same rows.
    """
    done = versions.committed()
    batch = (done[-1] + 1) if done else 0
    on_hand = versions.write("on_hand", batch, S.on_hand(logs), OUTPUT_BUCKETS, ["warehouse_code", "sku"])
    alerts = versions.write("low_stock", batch, S.low_stock_alerts(on_hand), OUTPUT_BUCKETS, ["warehouse_code", "sku"])
    versions.commit(batch)
    return alerts


def rebuild_inventory_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch restatement of on-hand and low-stock from the four change logs; returns the alerts."""
    versions = Versions(spark, new_work_dir(spark, "inventory-tables"))
    return rebuild_tables(ChangeLogs.load(spark, base_dir), versions).select(*S.ALERT_COLUMNS)


def compact_change_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest change per table and key with delete markers, written as one snapshot per table."""
    logs = ChangeLogs.load(spark, base_dir)
    # The snapshots hold whole rows, so current tables can be rebuilt from them alone.
    compacted = {name: materialize(C.latest_per_key(changes), f"compacted-changes/{name}")
                 for name, changes in logs.by_table().items()}
    return C.compact_change_store(compacted)


def alert_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """One JSON POST per alert upsert of the daily alert changelog."""
    return D.alert_requests(TL.alert_changelog(ChangeLogs.load(spark, base_dir)))


def snapshot_current_tables(spark: SparkSession, base_dir: str, snapshot_ms: int = 1768435200000) -> DataFrame:
    """Initial capture of the current product table: one snapshot change per row, written before it is returned."""
    logs = ChangeLogs.load(spark, base_dir)
    cols = [c for c, _ in ROW_COLUMNS["product_changes"]]
    snapshot = C.snapshot_changes(C.current_rows(logs.products), cols, snapshot_ms)
    return materialize(snapshot.withColumn("_offset", snapshot_offset()), "snapshots/product_changes").drop("_offset")


def ingest(spark: SparkSession, source_folder: str, state_root: str, per_table_folders: bool = False,
           max_files_per_trigger: int | None = None) -> ChangeStore:
    """Stream the four topics into the change store until caught up; resumes from its checkpoint."""
    store = ChangeStore(spark, state_root)
    stream = read_topics(spark, source_folder, per_table_folders=per_table_folders,
                         max_files_per_trigger=max_files_per_trigger)
    query = (stream.writeStream.foreachBatch(lambda df, batch_id: store.append(df, batch_id))
             .option("checkpointLocation", f"{state_root}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return store


def ingest_change_topics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct change record with its validation result, as appended to the change store."""
    store = ingest(spark, base_dir, new_work_dir(spark, "change-store"))
    return ingest_report(store.all_records())


def alert_delivery_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day, how many alerts were posted, retried, delivered, failed and are pending."""
    return D.delivery_report(read_table(spark, base_dir, "alert_posts"), read_table(spark, base_dir, "delivery_attempts"))


def load_partitioned_ledger(spark: SparkSession, base_dir: str, ledger_path: str | None = None) -> DataFrame:
    """Captured movements loaded month by month into a ledger split by day; returns what each load changed per day.

    Changes without a capture time come with the first month.
    """
    changes = read_table(spark, base_dir, "movement_changes")
    month = F.trunc(utc_date_of_millis("__source_ts_ms"), "month")
    months = sorted((r[0] for r in changes.select(month).distinct().collect()), key=lambda m: (m is not None, m))
    dated = [m for m in months if m is not None]
    ledger = DailyLedger(spark, ledger_path or new_work_dir(spark, "daily-ledger"))
    reports = [ledger.load(changes.where(F.coalesce(month, F.lit(dated[0])) == F.lit(m))).select(F.lit(m).alias("load_month"), "*")
               for m in dated]
    return reduce(DataFrame.unionByName, reports) if reports else spark.createDataFrame(
        [], "load_month date, movement_day date, added long, removed long, changed long, rows_after long")
