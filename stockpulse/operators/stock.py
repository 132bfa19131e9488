"""Stock operators: current ledger joined to bins, sites and products, and the
balances, alerts and movement views built on it.

Aggregations run below the dimension joins: movements are first summed per
(bin, product) (plus any time bucket), which folds a hot product or bin into one
row per map task before anything is shuffled, and only those partial rows meet
the dimension tables. Catalyst would not move the aggregate below the joins by
itself. Join strategy is left to the optimizer: a dimension side is broadcast
only when its measured size is under the broadcast threshold (adaptive
execution re-checks this at run time), otherwise the join shuffles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from stockpulse.functions import stock as S
from stockpulse.functions.time import utc_date, utc_instant, utc_month
from stockpulse.operators.changes import current_rows
from stockpulse.sources.tables import ChangeLogs

ON_HAND_KEY = ["warehouse_code", "sku", "warehouse_name", "product_name", "unit"]
ON_HAND_COLUMNS = [*ON_HAND_KEY, "min_stock", "on_hand", "last_movement_at"]
ALERT_COLUMNS = [*ON_HAND_KEY, "on_hand", "min_stock", "shortfall", "severity", "detected_at"]


def bin_sites(logs: ChangeLogs) -> DataFrame:
    """Current bins with their current site: location_id, warehouse_id, code and name."""
    bins = current_rows(logs.bins, ["warehouse_id"]).withColumnRenamed("id", "location_id")
    sites = current_rows(logs.sites, ["code", "name"]).select(
        F.col("id").alias("warehouse_id"), F.col("code").alias("warehouse_code"),
        F.col("name").alias("warehouse_name"))
    return bins.join(sites, "warehouse_id", "inner")


def products(logs: ChangeLogs, columns: Sequence[str] = ("sku", "name", "unit", "min_stock")) -> DataFrame:
    """Current products keyed by product_id, name exposed as product_name."""
    cur = current_rows(logs.products, list(columns)).withColumnRenamed("id", "product_id")
    return cur.withColumnRenamed("name", "product_name") if "name" in columns else cur


def current_movements(logs: ChangeLogs, columns: Sequence[str]) -> DataFrame:
    return current_rows(logs.movements, list(columns))


def place(rows: DataFrame, logs: ChangeLogs, product_columns: Sequence[str] = ("sku", "name", "unit", "min_stock"),
          site_columns: Sequence[str] = ("warehouse_id", "warehouse_code", "warehouse_name")) -> DataFrame:
    """Inner-join rows carrying location_id and product_id to current bin, site and product."""
    sites = bin_sites(logs).select("location_id", *site_columns)
    return rows.join(sites, "location_id", "inner").join(products(logs, product_columns), "product_id", "inner")


def bin_balance(movements: DataFrame) -> DataFrame:
    """Stock, movement count and latest movement time per (bin, product) of current movements."""
    return (movements.filter(F.col("location_id").isNotNull() & F.col("product_id").isNotNull())
            .groupBy("location_id", "product_id")
            .agg(F.sum(S.signed_qty()).alias("qty"), F.count(F.lit(1)).alias("movement_count"),
                 F.max("created_at").alias("last_movement_at")))


def on_hand_from_balance(balance: DataFrame, logs: ChangeLogs) -> DataFrame:
    """Roll (bin, product) balances up to site and SKU with names, unit and reorder point."""
    placed = place(balance, logs, site_columns=("warehouse_code", "warehouse_name"))
    return (placed.groupBy("warehouse_code", "sku", "warehouse_name", "product_name", "unit")
            .agg(F.max(F.coalesce(F.col("min_stock"), F.lit(0))).cast("int").alias("min_stock"),
                 F.sum("qty").cast("long").alias("on_hand"),
                 S.trunc_millis(F.max("last_movement_at")).alias("last_movement_at"))
            .select(*ON_HAND_COLUMNS))


def on_hand(logs: ChangeLogs) -> DataFrame:
    """Running stock per site and SKU from the current ledger."""
    moves = current_movements(logs, ["product_id", "location_id", "qty", "created_at"])
    return on_hand_from_balance(bin_balance(moves), logs)


def low_stock_alerts(on_hand_rows: DataFrame) -> DataFrame:
    """Rows at or below a positive reorder point, graded, with shortfall."""
    return (on_hand_rows.filter(S.is_low())
            .select(*ON_HAND_KEY, "on_hand", "min_stock", S.shortfall().alias("shortfall"),
                    S.severity().alias("severity"), F.col("last_movement_at").alias("detected_at")))


def enriched_movements(logs: ChangeLogs) -> DataFrame:
    """Current movements with their bin's site and their product's attributes."""
    cols = ["product_id", "location_id", "type", "qty", "reference_no", "note", "user_id", "created_at"]
    moves = current_movements(logs, cols)
    placed = place(moves, logs)
    return placed.select("id", "product_id", "location_id", "warehouse_id", "warehouse_code",
                         "warehouse_name", "sku", "product_name", "unit", "min_stock", "type", "qty",
                         "reference_no", "note", "user_id", "created_at")


def latest_movements(logs: ChangeLogs, n: int = 20) -> DataFrame:
    """The n newest current movements; ties by larger id, unknown times last."""
    cols = ["product_id", "location_id", "type", "qty", "reference_no", "created_at"]
    return (current_movements(logs, cols)
            .orderBy(F.col("created_at").desc_nulls_last(), F.col("id").desc()).limit(n)
            .select("id", *cols))


# Time columns a velocity can be windowed on: event time, last update, or capture (commit) time.
TIME_COLUMNS = ("created_at", "updated_at", "captured_at")


def _outbound(logs: ChangeLogs, extra: dict[str, Column], time_col: str = "created_at") -> DataFrame:
    """Outbound movements summed per extra buckets, bin and product, then per site and SKU.

    ``time_col`` picks the time the buckets use; ``captured_at`` is the commit
    time of the movement's current version. Movements without that time are
    left out.
    """
    if time_col not in TIME_COLUMNS:
        raise ValueError(f"time_col must be one of {TIME_COLUMNS}")
    source = "__source_ts_ms" if time_col == "captured_at" else time_col
    moves = current_movements(logs, ["product_id", "location_id", "type", "qty", *dict.fromkeys(["created_at", source])])
    if time_col == "captured_at":
        moves = moves.withColumn("created_at", F.timestamp_millis("__source_ts_ms"))
    elif time_col != "created_at":
        moves = moves.withColumn("created_at", F.col(time_col))
    outs = moves.filter((F.col("type") == "out") & F.col("created_at").isNotNull())
    partial = (outs.groupBy(*[v.alias(k) for k, v in extra.items()], "location_id", "product_id")
               .agg(F.sum(S.shipped_qty()).alias("qty_shipped"), F.count(F.lit(1)).alias("movement_count")))
    placed = place(partial, logs, product_columns=("sku",), site_columns=("warehouse_code",))
    return (placed.groupBy(*extra.keys(), "warehouse_code", "sku")
            .agg(F.sum("qty_shipped").cast("long").alias("qty_shipped"),
                 F.sum("movement_count").cast("long").alias("movement_count")))


def outbound_velocity(logs: ChangeLogs, size: str = "1 hour", time_col: str = "created_at") -> DataFrame:
    """Units shipped and shipment count per tumbling window, site and SKU.

    Windows are half-open and aligned to the epoch. They use the movement's
    event time by default; ``time_col="captured_at"`` windows on the time the
    change was captured instead.
    """
    rows = _outbound(logs, {"window": F.window("created_at", size)}, time_col)
    return rows.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                       "warehouse_code", "sku", "qty_shipped", "movement_count")


def daily_outbound(logs: ChangeLogs) -> DataFrame:
    """Units shipped and shipment count per UTC day, site and SKU."""
    rows = _outbound(logs, {"day": utc_date("created_at")})
    return rows.select("day", "warehouse_code", "sku", "qty_shipped", "movement_count")


def adjustment_watch(logs: ChangeLogs, min_abs_qty: int = 10) -> DataFrame:
    """Every current stock-count correction of at least min_abs_qty units either way."""
    cols = ["product_id", "location_id", "type", "qty", "reference_no", "note", "created_at"]
    moves = current_movements(logs, cols)
    big = moves.filter((F.col("type") == "adjust") & (F.abs(F.col("qty").cast("long")) >= min_abs_qty))
    placed = place(big, logs, product_columns=("sku", "name"), site_columns=("warehouse_code",))
    return placed.select(F.col("id").alias("movement_id"), "warehouse_code", "sku", "product_name",
                         F.col("qty").alias("adjustment_qty"), F.col("reference_no").alias("opname_ref"),
                         F.col("note").alias("reason"), F.col("created_at").alias("adjusted_at"))


def sku_stock_lookup(on_hand_rows: DataFrame, sku: str) -> DataFrame:
    """On-hand rows of one SKU, matched exactly."""
    return on_hand_rows.filter(F.col("sku") == F.lit(sku))


def negative_balances(on_hand_rows: DataFrame) -> DataFrame:
    return on_hand_rows.filter(F.col("on_hand") < 0)


def site_stock_summary(on_hand_rows: DataFrame) -> DataFrame:
    """Per site: on-hand rows, units and alerts of each grade."""
    sev = F.when(S.is_low(), S.severity())

    def count_of(grade: str) -> Column:
        return F.count(F.when(sev == grade, F.lit(1))).cast("long")

    return (on_hand_rows.groupBy("warehouse_code")
            .agg(F.count(F.lit(1)).alias("sku_rows"), F.sum("on_hand").cast("long").alias("total_on_hand"),
                 count_of(S.STOCKOUT).alias("stockouts"), count_of(S.CRITICAL).alias("criticals"),
                 count_of(S.WARNING).alias("warnings")))


def top_outbound_skus(logs: ChangeLogs, k: int = 10) -> DataFrame:
    """The k SKUs shipping most units per site over the whole ledger.

    The rank filter lets Spark keep only k rows per site in each map task
    before the shuffle, so a site holding most SKUs is not gathered whole.
    """
    moves = current_movements(logs, ["product_id", "location_id", "type", "qty"])
    outs = moves.filter(F.col("type") == "out")
    partial = (outs.groupBy("location_id", "product_id")
               .agg(F.sum(S.shipped_qty()).alias("qty_shipped"), F.count(F.lit(1)).alias("movement_count")))
    placed = place(partial, logs, product_columns=("sku",), site_columns=("warehouse_code",))
    per_sku = (placed.groupBy("warehouse_code", "sku")
               .agg(F.sum("qty_shipped").cast("long").alias("qty_shipped"),
                    F.sum("movement_count").cast("long").alias("movement_count")))
    w = Window.partitionBy("warehouse_code").orderBy(F.col("qty_shipped").desc(), F.col("sku").asc())
    return (per_sku.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("warehouse_code", F.col("rank").cast("int").alias("rank"), "sku", "qty_shipped",
                    "movement_count"))


def days_of_cover(logs: ChangeLogs, window_start: str = "2026-06-03 00:00:00",
                  window_end: str = "2026-07-01 00:00:00", days: int = 28) -> DataFrame:
    """Days current stock lasts at the average daily shipping rate of a recent window."""
    moves = current_movements(logs, ["product_id", "location_id", "type", "qty", "created_at"])
    in_window = ((F.col("type") == "out") & (F.col("created_at") >= utc_instant(window_start))
                 & (F.col("created_at") < utc_instant(window_end)))
    partial = (moves.groupBy("location_id", "product_id")
               .agg(F.sum(S.signed_qty()).alias("qty"),
                    F.sum(F.when(in_window, S.shipped_qty()).otherwise(F.lit(0))).alias("shipped")))
    placed = place(partial, logs, product_columns=("sku",), site_columns=("warehouse_code",))
    per_sku = (placed.groupBy("warehouse_code", "sku")
               .agg(F.sum("qty").cast("long").alias("on_hand"), F.coalesce(F.sum("shipped"), F.lit(0)).cast("long").alias("shipped_28d")))
    avg = (F.col("shipped_28d") / F.lit(float(days))).alias("avg_daily_shipped")
    return (per_sku.select("warehouse_code", "sku", "on_hand", "shipped_28d", avg)
            .withColumn("days_of_cover", F.when(F.col("avg_daily_shipped") > 0,
                                                F.col("on_hand") / F.col("avg_daily_shipped"))))


def adjustment_summary(logs: ChangeLogs, large_abs_qty: int = 10) -> DataFrame:
    """Stock-count corrections per site and calendar month."""
    moves = current_movements(logs, ["product_id", "location_id", "type", "qty", "created_at"])
    adj = moves.filter((F.col("type") == "adjust") & F.col("created_at").isNotNull())
    absq = F.abs(S.signed_qty())
    partial = (adj.groupBy(utc_month("created_at").alias("month"), "location_id", "product_id")
               .agg(F.count(F.lit(1)).alias("n"), F.sum(S.signed_qty()).alias("net"), F.sum(absq).alias("gross"),
                    F.count(F.when(absq >= large_abs_qty, F.lit(1))).alias("large")))
    placed = place(partial, logs, product_columns=("sku",), site_columns=("warehouse_code",))
    return (placed.groupBy("warehouse_code", "month")
            .agg(F.sum("n").cast("long").alias("adjustments"), F.sum("net").cast("long").alias("net_qty"),
                 F.sum("gross").cast("long").alias("gross_qty"),
                 F.sum("large").cast("long").alias("large_adjustments")))


def sign_mismatches(logs: ChangeLogs) -> DataFrame:
    """Current movements with a zero quantity or a sign contradicting their type."""
    moves = current_movements(logs, ["product_id", "location_id", "type", "qty", "created_at"])
    issue = (F.when(F.col("qty") == 0, F.lit("zero_qty"))
             .when((F.col("type") == "in") & (F.col("qty") < 0), F.lit("negative_in"))
             .when((F.col("type") == "out") & (F.col("qty") > 0), F.lit("positive_out")))
    return (moves.withColumn("issue", issue).filter(F.col("issue").isNotNull())
            .select("id", "product_id", "location_id", "type", "qty", "created_at", "issue"))


def unplaced_movements(logs: ChangeLogs) -> DataFrame:
    """Current movements that cannot reach on-hand, with the first missing link."""
    moves = current_movements(logs, ["product_id", "location_id", "type", "qty", "created_at"])
    prods = current_rows(logs.products, []).select(F.col("id").alias("product_id"), F.lit(True).alias("_has_product"))
    bins = current_rows(logs.bins, ["warehouse_id"]).select(F.col("id").alias("location_id"), "warehouse_id")
    sites = current_rows(logs.sites, []).select(F.col("id").alias("warehouse_id"), F.lit(True).alias("_has_site"))
    placed_bins = bins.join(sites, "warehouse_id", "left")
    joined = (moves.join(prods, "product_id", "left")
              .join(placed_bins.withColumn("_has_bin", F.lit(True)), "location_id", "left"))
    reason = (F.when(F.col("_has_product").isNull(), F.lit("no_product"))
              .when(F.col("_has_bin").isNull(), F.lit("no_bin"))
              .when(F.col("_has_site").isNull(), F.lit("no_site")))
    return (joined.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select("id", "product_id", "location_id", "type", "qty", "created_at", "reason"))


def dead_stock(logs: ChangeLogs, as_of: str = "2026-07-01 00:00:00", days: int = 30) -> DataFrame:
    """Site and SKU pairs holding stock that shipped nothing in the ``days`` before ``as_of``."""
    moves = current_movements(logs, ["product_id", "location_id", "type", "qty", "created_at"])
    end = utc_instant(as_of)
    outs = F.col("type") == "out"
    recent = outs & (F.col("created_at") >= end - F.expr(f"INTERVAL {days} DAYS")) & (F.col("created_at") < end)
    partial = (moves.groupBy("location_id", "product_id")
               .agg(F.sum(S.signed_qty()).alias("qty"),
                    F.max(F.when(outs & (F.col("created_at") < end), F.col("created_at"))).alias("last_out"),
                    F.count(F.when(recent, F.lit(1))).alias("recent_outs")))
    placed = place(partial, logs, product_columns=("sku",), site_columns=("warehouse_code",))
    per_sku = (placed.groupBy("warehouse_code", "sku")
               .agg(F.sum("qty").cast("long").alias("on_hand"), F.max("last_out").alias("last_outbound_at"),
                    F.sum("recent_outs").alias("recent_outs")))
    since = F.floor((F.unix_micros(end) - F.unix_micros("last_outbound_at")) / F.lit(86_400_000_000)).cast("int")
    return (per_sku.filter((F.col("on_hand") > 0) & (F.col("recent_outs") == 0))
            .select("warehouse_code", "sku", "on_hand", "last_outbound_at", since.alias("days_since_outbound")))


def transfer_candidates(on_hand_rows: DataFrame) -> DataFrame:
    """For alerting sites, stock of the same SKU to move from sites that can spare it.

    A donor keeps more than its reorder point. The neediest site is served first (then by site code)
    from the largest surplus, each with just enough to end its alert, until no donor has anything left.
    A site may draw on several donors, with a row for each; no unit is promised twice.
    """
    per_site = (on_hand_rows.filter(F.col("sku").isNotNull()).groupBy("warehouse_code", "sku")
                .agg(F.sum("on_hand").alias("on_hand"), F.max("min_stock").alias("min_stock")))
    site = F.col("warehouse_code")
    alerts = per_site.filter(S.is_low()).select("sku", site, S.shortfall().alias("amount"), (S.shortfall() + 1).alias("units"))
    spare = F.col("on_hand") - F.col("min_stock") - 1
    surplus = per_site.filter(spare > 0).select("sku", site, spare.alias("amount"), spare.alias("units"))

    def laid_out(rows: DataFrame, name: str, *order) -> DataFrame:
        """Each site's units as a stretch of one line per SKU, from ``at`` to ``end``."""
        so_far = Window.partitionBy("sku").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        end = F.sum("units").over(so_far)
        return rows.select("sku", (end - F.col("units")).alias("at"), F.struct(site, "amount", end.alias("end")).alias(name))

    needs = laid_out(alerts, "need", F.desc("amount"), site)
    donors = laid_out(surplus, "donor", F.desc("amount"), F.desc("warehouse_code"))
    # Where a stretch starts, the latest need and donor overlap up to the nearer of their ends.
    until = Window.partitionBy("sku").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (needs.unionByName(donors, allowMissingColumns=True)
            .select("sku", "at", *[F.last(c, ignorenulls=True).over(until).alias(c) for c in ("need", "donor")])
            .filter(F.col("need").isNotNull() & F.col("donor").isNotNull())
            .withColumn("transfer_qty", F.least("need.end", "donor.end") - F.col("at")).filter(F.col("transfer_qty") > 0)
            .select("sku", F.col("need.warehouse_code").alias("to_warehouse_code"), F.col("need.amount").alias("shortfall"),
                    F.col("donor.warehouse_code").alias("from_warehouse_code"), F.col("donor.amount").alias("surplus"), "transfer_qty"))


def operator_activity(logs: ChangeLogs) -> DataFrame:
    """Movements, units received and shipped, and corrections per operator and UTC day."""
    moves = current_movements(logs, ["type", "qty", "user_id", "created_at"])
    q = S.signed_qty()
    return (moves.filter(F.col("created_at").isNotNull())
            .groupBy("user_id", utc_date("created_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("movements"),
                 F.coalesce(F.sum(F.when(F.col("type") == "in", q)), F.lit(0)).cast("long").alias("received_units"),
                 F.coalesce(F.sum(F.when(F.col("type") == "out", -q)), F.lit(0)).cast("long").alias("shipped_units"),
                 F.count(F.when(F.col("type") == "adjust", F.lit(1))).alias("adjustments"),
                 F.coalesce(F.sum(F.when(F.col("type") == "adjust", F.abs(q))), F.lit(0)).cast("long")
                 .alias("adjusted_units")))


def on_hand_report(on_hand_rows: DataFrame) -> DataFrame:
    """On-hand rows in report order: site, then SKU."""
    return on_hand_rows.orderBy("warehouse_code", "sku")


def alert_report(alerts: DataFrame) -> DataFrame:
    """Alerts in report order: grade name (alphabetical, so CRITICAL, STOCKOUT, WARNING), then site."""
    return alerts.orderBy("severity", "warehouse_code", "sku")
