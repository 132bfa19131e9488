"""Change-log operators: compaction to current state, labels, counts and histories."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import BinaryType, StringType

from stockpulse.functions.changes import is_delete, ms_to_timestamp, op_code, op_label
from stockpulse.operators.running import adjacent_rows, running_aggregate
from stockpulse.sources.schemas import ROW_COLUMNS

META = ("__deleted", "__op", "__source_ts_ms", "_offset")


# Changes that one task takes where the number of tasks follows the log.
CHANGES_PER_TASK = 200_000


def tasks_for(changes: DataFrame) -> int:
    """How many tasks should share a change log, so that a task's part stays the same while the log grows."""
    return max(changes.count() // CHANGES_PER_TASK, changes.sparkSession.sparkContext.defaultParallelism)


def latest_per_key(df: DataFrame, keys: Sequence[str] = ("id",), order: str = "_offset") -> DataFrame:
    """The row with the greatest ``order`` per key, all columns kept.

    Written as an aggregate rather than a window so partial aggregation folds
    repeated copies of a hot key before the shuffle. Rows that tie on
    ``order`` are copies of one record, so any of them may win.

    Columns of fixed width are taken one by one, which Spark aggregates in a hash table. Text
    would make it sort, so a row with text is packed and taken whole.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    if not any(isinstance(df.schema[c].dataType, (StringType, BinaryType)) for c in rest):
        return df.groupBy(*keys).agg(*[F.max_by(c, order).alias(c) for c in rest])
    packed = F.max_by(F.struct(*rest), F.col(order)).alias("_latest")
    return df.groupBy(*keys).agg(packed).select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in rest])


def current_rows(changes: DataFrame, columns: Sequence[str] | None = None,
                 keep_offset: bool = False) -> DataFrame:
    """The table as it stands: latest change per id, deleted ids removed.

    ``columns`` limits the row columns carried (so the scan reads only those);
    the result has ``id`` first, then the columns, then ``_offset`` if asked.
    """
    wanted = [c for c in (columns or [c for c in changes.columns if c not in META]) if c != "id"]
    trimmed = changes.select("id", *wanted, is_delete().alias("_gone"), "_offset")
    latest = latest_per_key(trimmed, ["id"], "_offset")
    return latest.filter(~F.col("_gone")).select("id", *wanted, *(["_offset"] if keep_offset else []))


def distinct_changes(changes: DataFrame) -> DataFrame:
    """One row per ``_offset``: rows sharing an offset are copies of one record."""
    return changes.dropDuplicates(["_offset"])


def compact_change_store(logs: dict[str, DataFrame]) -> DataFrame:
    """Latest change per table and id, delete markers kept, as topic compaction leaves it."""
    parts = []
    for table, changes in logs.items():
        latest = latest_per_key(changes.select("id", "__op", "__deleted", "_offset"), ["id"], "_offset")
        parts.append(latest.select(
            F.lit(table).alias("source_table"), "id", "_offset",
            op_code().alias("op"), is_delete().alias("deleted")))
    return reduce(DataFrame.unionByName, parts)


def change_counts(logs: dict[str, DataFrame]) -> DataFrame:
    """Change records per table and operation: distinct offsets and raw rows."""
    parts = [changes.select(F.lit(table).alias("table_name"), op_code().alias("op"), "_offset")
             for table, changes in logs.items()]
    return (reduce(DataFrame.unionByName, parts)
            .groupBy("table_name", "op")
            .agg(F.count_distinct("_offset").alias("changes"), F.count(F.lit(1)).alias("rows")))


def label_change_ops(logs: dict[str, DataFrame]) -> DataFrame:
    """Every distinct change record with its operation in words and delete flag."""
    parts = [distinct_changes(changes.select("id", "__op", "__deleted", "__source_ts_ms", "_offset"))
             .select(F.lit(table).alias("table_name"), "_offset", "id",
                     op_label().alias("op_label"), is_delete().alias("is_delete"),
                     ms_to_timestamp("__source_ts_ms").alias("source_ts"))
             for table, changes in logs.items()]
    return reduce(DataFrame.unionByName, parts)


# Width of the offset ranges that split one id's changes across tasks.
OFFSET_BUCKET = 1 << 18


def _offset_bucket() -> Column:
    return F.floor(F.col("_offset") / OFFSET_BUCKET)


def product_history(product_changes: DataFrame) -> DataFrame:
    """Every product version with the interval it was in force, by commit time."""
    cols = [c for c, _ in ROW_COLUMNS["product_changes"] if c not in ("created_at", "updated_at")]
    rows = distinct_changes(product_changes.select(*cols, "__op", "__deleted", "__source_ts_ms", "_offset"))
    with_next = adjacent_rows(rows, ["id"], "_offset", _offset_bucket(), ["__source_ts_ms"], "next", "next_")
    return (with_next.filter(~is_delete())
            .select("id", "_offset", "sku", "name", "unit", "barcode", "min_stock",
                    ms_to_timestamp("__source_ts_ms").alias("valid_from"),
                    ms_to_timestamp("next___source_ts_ms").alias("valid_to"),
                    (~F.col("next_exists")).alias("is_current")))


def _live_versions(changes: DataFrame, columns: Sequence[str]) -> DataFrame:
    return distinct_changes(changes.select("id", *columns, "__op", "__deleted", "__source_ts_ms", "_offset")) \
        .filter(~is_delete())


def bin_site_moves(bin_changes: DataFrame) -> DataFrame:
    """Bins whose site changed between consecutive live versions."""
    versions = adjacent_rows(_live_versions(bin_changes, ["code", "warehouse_id"]), ["id"], "_offset",
                             _offset_bucket(), ["warehouse_id"])
    return (versions.filter(F.col("prev_exists") & ~F.col("warehouse_id").eqNullSafe(F.col("prev_warehouse_id")))
            .select("id", "code", F.col("prev_warehouse_id").alias("from_warehouse_id"),
                    F.col("warehouse_id").alias("to_warehouse_id"),
                    ms_to_timestamp("__source_ts_ms").alias("moved_at"), "_offset"))


def min_stock_changes(product_changes: DataFrame) -> DataFrame:
    """Reorder point changes between consecutive live product versions, null-safe."""
    versions = adjacent_rows(_live_versions(product_changes, ["sku", "min_stock"]), ["id"], "_offset",
                             _offset_bucket(), ["min_stock"])
    return (versions.filter(F.col("prev_exists") & ~F.col("min_stock").eqNullSafe(F.col("prev_min_stock")))
            .select("id", "sku", F.col("prev_min_stock").alias("old_min_stock"),
                    F.col("min_stock").alias("new_min_stock"),
                    ms_to_timestamp("__source_ts_ms").alias("changed_at"), "_offset"))


def duplicate_deliveries(movement_changes: DataFrame) -> DataFrame:
    """Movement changes republished under more than one offset with identical content."""
    content = [c for c, _ in ROW_COLUMNS["movement_changes"] if c != "id"]
    # Grouping treats nulls as equal, as the comparison requires.
    return (movement_changes.groupBy("id", "__op", *content)
            .agg(F.count_distinct("_offset").alias("copies"),
                 F.min("_offset").alias("first_offset"), F.max("_offset").alias("last_offset"))
            .filter(F.col("copies") >= 2)
            .select("id", F.col("__op").alias("op"), "first_offset", "last_offset", "copies"))


def late_movements(movement_changes: DataFrame, allowed_delay_us: int = 10 * 60 * 1_000_000,
                   offset_bucket: int = 1 << 18) -> DataFrame:
    """Inserts whose event time is more than the allowed delay behind the stream's progress.

    Progress is the greatest event time at any smaller offset: a running
    maximum over the whole log, computed in offset buckets so no single task
    holds the log.
    """
    rows = distinct_changes(movement_changes.select("id", "__op", "created_at", "_offset"))
    with_prior = running_aggregate(
        rows, keys=[], order_by=["_offset"], bucket=F.floor(F.col("_offset") / offset_bucket),
        aggregates={"prior_max": ("max", "created_at")}, include_current=False)
    lateness = F.unix_micros("prior_max") - F.unix_micros("created_at")
    return (with_prior.filter(F.col("__op").isin("c", "r") & F.col("created_at").isNotNull()
                              & (lateness > allowed_delay_us))
            .select("id", "_offset", "created_at", "prior_max", lateness.alias("lateness_us")))


def unwrap_envelopes(envelopes: DataFrame, row_columns: Sequence[str]) -> DataFrame:
    """Flatten before/after/source/op envelopes into flat change rows.

    The image is ``after``, or ``before`` for a delete; envelopes with neither
    image give no row, so no tombstone is emitted.
    """
    image = F.coalesce(F.col("after"), F.col("before"))
    return (envelopes.filter(image.isNotNull())
            .select(*[image.getField(c).alias(c) for c in row_columns],
                    F.when(F.col("op") == "d", F.lit("true")).otherwise(F.lit("false")).alias("__deleted"),
                    F.col("op").alias("__op"), F.col("source.ts_ms").alias("__source_ts_ms"),
                    *([F.col("_offset")] if "_offset" in envelopes.columns else [])))


def snapshot_changes(table: DataFrame, row_columns: Sequence[str], snapshot_ms: int | None) -> DataFrame:
    """One snapshot change ('r') per row of a table, as a connector's initial capture."""
    return table.select(*row_columns, F.lit("false").alias("__deleted"), F.lit("r").alias("__op"),
                        F.lit(snapshot_ms).cast("long").alias("__source_ts_ms"))
