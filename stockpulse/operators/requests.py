"""Proposed movement lines: resolve business keys to ledger rows, report the rest,
and dry-run their effect on alerts without storing anything."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from stockpulse.functions import stock as S
from stockpulse.operators.changes import current_rows
from stockpulse.operators.stock import (ON_HAND_KEY, bin_balance, current_movements, low_stock_alerts,
                                        on_hand_from_balance, place)
from stockpulse.sources.schemas import SCHEMAS
from stockpulse.sources.tables import ChangeLogs

RESOLVED_COLUMNS = ["request_id", "product_id", "location_id", "type", "qty", "reference_no", "user_id", "created_at"]


def _sku_ids(logs: ChangeLogs) -> DataFrame:
    """One product id per exact SKU: the lowest when several share it."""
    return current_rows(logs.products, ["sku"]).groupBy("sku").agg(F.min("id").alias("product_id"))


def _site_bins(logs: ChangeLogs) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Site id per exact code, bin id per (site, exact code), and each site's lowest bin id.

    Where a code is shared the lowest id is taken, so a line never resolves twice.
    """
    sites = (current_rows(logs.sites, ["code"]).groupBy(F.col("code").alias("site_code"))
             .agg(F.min("id").alias("warehouse_id")))
    bins = (current_rows(logs.bins, ["warehouse_id", "code"])
            .groupBy("warehouse_id", F.col("code").alias("bin_code")).agg(F.min("id").alias("bin_id")))
    first_bin = bins.groupBy("warehouse_id").agg(F.min("bin_id").alias("default_bin_id"))
    return sites, bins, first_bin


def _classify(lines: DataFrame, logs: ChangeLogs) -> DataFrame:
    """Attach product, site and bin resolution and the first failing reason to every line."""
    skus = _sku_ids(logs)
    sites, bins, first_bin = _site_bins(logs)
    named = bins.select(F.col("warehouse_id").alias("_bin_site"), F.col("bin_code").alias("_bin_code"),
                        F.col("bin_id").alias("named_bin_id"))
    joined = (lines.join(skus, "sku", "left")
              .join(sites, "site_code", "left")
              .join(first_bin, "warehouse_id", "left"))
    joined = (joined.join(named, (joined["warehouse_id"] == named["_bin_site"])
                          & (joined["bin_code"] == named["_bin_code"]), "left")
              .drop("_bin_site", "_bin_code"))
    location = F.when(F.col("bin_code").isNotNull(), F.col("named_bin_id")).otherwise(F.col("default_bin_id"))
    reason = (F.when(F.col("product_id").isNull(), F.lit("unknown_sku"))
              .when(F.col("warehouse_id").isNull(), F.lit("unknown_site"))
              .when(F.col("bin_code").isNotNull() & F.col("named_bin_id").isNull(), F.lit("unknown_bin"))
              .when(F.col("bin_code").isNull() & F.col("default_bin_id").isNull(), F.lit("no_bin")))
    return joined.withColumn("location_id", location).withColumn("reason", reason)


def resolve_movements(lines: DataFrame, logs: ChangeLogs) -> DataFrame:
    """Ledger rows for the lines whose SKU, site and bin resolve; one row per line."""
    return (_classify(lines, logs).filter(F.col("reason").isNull())
            .select("request_id", "product_id", "location_id", "type", "qty", "reference_no",
                    F.col("requested_by").alias("user_id"), F.col("requested_at").alias("created_at")))


def booked_changes(resolved: DataFrame) -> DataFrame:
    """Resolved lines as inserts of the movement ledger.

    The source numbers its movements and offsets upward from zero; a booked line takes the negative
    of its request's number for both. So lines never clash with captured rows, and a line that is
    booked twice is the same change read twice.
    """
    number = -1 - F.col("request_id")
    filled = {"id": number, "_offset": number, "__op": F.lit("c"), "__deleted": F.lit("false"),
              "__source_ts_ms": F.unix_millis("created_at")}
    return resolved.select(*[
        filled.get(f.name, F.col(f.name) if f.name in RESOLVED_COLUMNS else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in SCHEMAS["movement_changes"]])


def append_to_ledger(resolved: DataFrame, ledger_path: str) -> None:
    """Append resolved lines as new ledger rows; existing rows are never rewritten."""
    booked_changes(resolved).write.mode("append").parquet(ledger_path)


def book_once(resolved: DataFrame, ledger_path: str) -> None:
    """Append the resolved lines that the ledger doesn't hold yet; a line's first booking stands."""
    spark = resolved.sparkSession
    lines = booked_changes(resolved)
    # An empty append makes the folder, so that a new ledger reads like any other.
    lines.limit(0).write.mode("append").parquet(ledger_path)
    booked = spark.read.schema(SCHEMAS["movement_changes"]).parquet(ledger_path).select("id")
    lines.join(booked, "id", "left_anti").write.mode("append").parquet(ledger_path)


def on_hand_with_bookings(logs: ChangeLogs, ledger_path: str) -> DataFrame:
    """On-hand over the captured movements and those booked in a ledger folder, with how many of a row are booked."""
    moves = current_movements(logs.with_booked(ledger_path), ["product_id", "location_id", "qty", "created_at"])
    booked = (moves.where(F.col("id") < 0).groupBy("location_id", "product_id").agg(F.count(F.lit(1)).alias("booked")))
    per_row = place(booked, logs, site_columns=("warehouse_code", "warehouse_name")).groupBy(*[F.col(c).alias(f"_{c}") for c in ON_HAND_KEY]).agg(
        F.sum("booked").alias("booked_lines"))
    stock = on_hand_from_balance(bin_balance(moves), logs)
    same = [stock[c].eqNullSafe(per_row[f"_{c}"]) for c in ON_HAND_KEY]
    return stock.join(per_row, same, "left").select(*stock.columns, F.coalesce("booked_lines", F.lit(0)).alias("booked_lines"))


def unresolved_requests(lines: DataFrame, logs: ChangeLogs) -> DataFrame:
    """Lines that cannot be placed, with the first failing reason."""
    return (_classify(lines, logs).filter(F.col("reason").isNotNull())
            .select("request_id", "batch_ref", "sku", "site_code", "bin_code", "reason"))


def _on_hand_with(logs: ChangeLogs, extra: DataFrame | None) -> DataFrame:
    moves = current_movements(logs, ["product_id", "location_id", "qty", "created_at"]).drop("id")
    if extra is not None:
        moves = moves.unionByName(extra.select("product_id", "location_id", "qty", "created_at"))
    return on_hand_from_balance(bin_balance(moves), logs)


def what_if_alerts(lines: DataFrame, logs: ChangeLogs, batch_ref: str) -> DataFrame:
    """Alerts as they would stand if one batch of lines were booked; nothing is written."""
    resolved = resolve_movements(lines.filter(F.col("batch_ref") == F.lit(batch_ref)), logs)
    return low_stock_alerts(_on_hand_with(logs, resolved))


def what_if_alert_diff(lines: DataFrame, logs: ChangeLogs) -> DataFrame:
    """Per batch of lines, the alerts it would raise, clear or change, each batch alone.

    Only keys a batch touches can change, so the current ledger is summed once
    per (bin, product); each batch's lines are summed per (bin, product) and
    added to those balances for the keys they touch. The work grows with the
    lines, not with lines times ledger.
    """
    resolved = resolve_movements(lines, logs).join(lines.select("request_id", "batch_ref"), "request_id")
    moves = current_movements(logs, ["product_id", "location_id", "qty", "created_at"])
    base = bin_balance(moves)
    before = on_hand_from_balance(base, logs)

    delta = (resolved.groupBy("batch_ref", "location_id", "product_id")
             .agg(F.sum(S.signed_qty()).alias("d_qty"), F.count(F.lit(1)).alias("d_count"),
                  F.max("created_at").alias("d_last")))
    keyed_delta = place(delta, logs, site_columns=("warehouse_code", "warehouse_name"))
    touched = keyed_delta.select("batch_ref", *ON_HAND_KEY).distinct()
    # Every (bin, product) of the touched keys, from the current balances and from the batch.
    base_placed = place(base, logs, site_columns=("warehouse_code", "warehouse_name"))
    base_rows = (touched.join(base_placed, ON_HAND_KEY, "inner")
                 .select("batch_ref", *ON_HAND_KEY, "min_stock", F.col("qty"), F.col("last_movement_at")))
    batch_rows = keyed_delta.select("batch_ref", *ON_HAND_KEY, "min_stock", F.col("d_qty").alias("qty"),
                                    F.col("d_last").alias("last_movement_at"))
    after = (base_rows.unionByName(batch_rows).groupBy("batch_ref", *ON_HAND_KEY)
             .agg(F.max(F.coalesce(F.col("min_stock"), F.lit(0))).cast("int").alias("min_stock"),
                  F.sum("qty").cast("long").alias("on_hand")))
    before_touched = touched.join(before.select(*ON_HAND_KEY, F.col("on_hand").alias("on_hand_before"),
                                                F.col("min_stock").alias("min_before")), ON_HAND_KEY, "left")
    both = before_touched.join(after.select("batch_ref", *ON_HAND_KEY, F.col("on_hand").alias("on_hand_after"),
                                            F.col("min_stock").alias("min_after")), ["batch_ref", *ON_HAND_KEY], "left")
    sev_before = F.when(S.is_low("on_hand_before", "min_before"), S.severity("on_hand_before", "min_before"))
    sev_after = F.when(S.is_low("on_hand_after", "min_after"), S.severity("on_hand_after", "min_after"))
    graded = both.withColumn("severity_before", sev_before).withColumn("severity_after", sev_after)
    change = (F.when(F.col("severity_before").isNull(), F.lit("raised"))
              .when(F.col("severity_after").isNull(), F.lit("cleared"))
              .otherwise(F.lit("changed")))
    differs = (~F.col("on_hand_before").eqNullSafe(F.col("on_hand_after"))
               | ~F.col("severity_before").eqNullSafe(F.col("severity_after")))
    return (graded.filter((F.col("severity_before").isNotNull() | F.col("severity_after").isNotNull()) & differs)
            .select("batch_ref", *ON_HAND_KEY, change.alias("change"), "on_hand_before", "on_hand_after",
                    "severity_before", "severity_after"))
