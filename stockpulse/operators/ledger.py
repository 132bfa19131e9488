"""Ledger operators: age of stock, month ends restated, statements, closed periods and suspect quantities."""

from __future__ import annotations

import datetime
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from stockpulse.functions import stock as S
from stockpulse.functions.changes import is_delete
from stockpulse.functions.time import utc_date, utc_instant
from stockpulse.operators.changes import current_rows, latest_per_key, tasks_for
from stockpulse.operators.running import numbered, running_aggregate
from stockpulse.operators.stock import current_movements, place
from stockpulse.sources.schemas import MOVEMENT_COLUMNS
from stockpulse.sources.tables import ChangeLogs

PAIR = ["warehouse_code", "sku"]


def _utc_month_start(ts: str) -> Column:
    return F.trunc(utc_date(ts), "month")


def _placed_pairs(rows: DataFrame, logs: ChangeLogs) -> DataFrame:
    return place(rows, logs, product_columns=("sku",), site_columns=("warehouse_code",))


def stock_age(logs: ChangeLogs) -> DataFrame:
    """Units on hand per site, SKU and month of receipt, oldest goods leaving first.

    What is on hand comes from the newest receipts, so a month keeps what newer months don't account
    for, at most what it received. Whole months suffice for that: a pair has one row per month when
    its receipts are put in order, however many movements it has.
    """
    moves = current_movements(logs, ["product_id", "location_id", "qty", "created_at"])
    qty = S.signed_qty()
    monthly = moves.groupBy("location_id", "product_id", _utc_month_start("created_at").alias("received_month")).agg(
        F.sum(qty).alias("net"), F.sum(F.greatest(qty, F.lit(0))).alias("received"))
    pairs = _placed_pairs(monthly, logs).groupBy(*PAIR, "received_month").agg(
        F.sum("net").alias("net"), F.sum("received").alias("received"))
    newer = Window.partitionBy(*PAIR).orderBy(F.col("received_month").desc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("net").over(Window.partitionBy(*PAIR)) - F.coalesce(F.sum("received").over(newer), F.lit(0))
    return (pairs.withColumn("units", F.least(left, F.col("received")).cast("long")).where(F.col("units") > 0)
            .select(*PAIR, "received_month", "units"))


@dataclass(frozen=True)
class ClosedLedger:
    """A ledger whose closed period is replaced by opening balances, with the replaced movements kept."""

    spark: SparkSession
    root: str

    def ledger(self) -> DataFrame:
        """Opening balances and kept movements; ``kind`` tells which, ``movement_count`` what a row stands for."""
        kept = self._movements("open")
        return self.spark.read.parquet(f"{self.root}/openings").unionByName(
            kept.withColumns({"kind": F.lit("movement"), "movement_count": F.lit(1).cast("long")}), allowMissingColumns=True)

    def archive(self) -> DataFrame:
        """The replaced movements, whole."""
        return self._movements("closed")

    def _movements(self, period: str) -> DataFrame:
        columns = ", ".join(f"{c} {t.simpleString()}" for c, t in MOVEMENT_COLUMNS)
        rows = self.spark.read.schema(f"{columns}, period string").parquet(f"{self.root}/movements")
        return rows.where(F.col("period") == period).drop("period")


def close_period(movement_changes: DataFrame, cutoff: str, root: str) -> ClosedLedger:
    """Replace current movements before ``cutoff`` (UTC) by one opening balance per bin and product.

    ``root`` must be a new folder. Movements are written once, split into the open period and the
    closed one, which is the archive that the balances are summed from. Unknown and missing bins and
    products have balances too. A movement without a time stays.
    """
    spark = movement_changes.sparkSession
    period = F.when(F.col("created_at") < utc_instant(cutoff), "closed").otherwise("open")
    current_rows(movement_changes).withColumn("period", period).write.partitionBy("period").parquet(f"{root}/movements")
    book = ClosedLedger(spark, root)
    openings = book.archive().groupBy("location_id", "product_id").agg(
        F.coalesce(F.sum(S.signed_qty()), F.lit(0)).alias("qty"), F.max("created_at").alias("created_at"), F.count(F.lit(1)).alias("movement_count"))
    openings.select(F.lit("opening").alias("kind"), F.lit(None).cast("long").alias("id"), "*").write.parquet(f"{root}/openings")
    return book


def _ends_passed(ts: Column, ends: Sequence[Column]) -> Column:
    """How many of the ordered moments lie at or before ``ts``; all of them if it is null."""
    return F.when(ts.isNull(), F.lit(len(ends))).otherwise(reduce(lambda a, b: a + b, [(ts >= end).cast("int") for end in ends]))


def month_end_restatement(logs: ChangeLogs, month_ends: Sequence[datetime.date]) -> DataFrame:
    """Month-end stock as reported then and as known now, where the two differ.

    One pass serves all month ends. Of each movement, the newest version captured between two month
    ends is kept; a version was in force at the month ends from its capture up to the next newer one.
    Stock is then summed for all month ends side by side, below the joins.
    """
    ends = [utc_instant(f"{day} 00:00:00") for day in month_ends]
    n = len(ends)
    columns = ["location_id", "product_id", "qty", "counts_from", "_gone", "_offset"]
    # Sums for all month ends are wide, so each task takes a fixed part of the ledger, and rows move before they are summed.
    tasks = tasks_for(logs.movements)
    versions = latest_per_key(logs.movements.repartition(tasks, "id").select(
        "id", "location_id", "product_id", "qty", _ends_passed(F.col("created_at"), ends).alias("counts_from"),
        is_delete().alias("_gone"), "_offset", _ends_passed(F.timestamp_millis("__source_ts_ms"), ends).alias("known_from")),
        ["id", "known_from"])
    by_capture = Window.partitionBy("id").orderBy("known_from")
    so_far = by_capture.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    in_force = versions.select(
        F.max_by(F.struct(*columns), "_offset").over(so_far).alias("v"), "known_from",
        F.lead("known_from").over(by_capture).alias("known_to")).select("v.*", "known_from", "known_to").where(~F.col("_gone"))

    def total(k: int, known: Column) -> Column:
        return F.sum(F.when(known & (F.col("counts_from") <= k), S.signed_qty()).otherwise(F.lit(0)))

    sums = {f"{side}_{k}": total(k, known) for k in range(n) for side, known in (
        ("reported", (F.col("known_from") <= k) & (F.coalesce("known_to", F.lit(n + 1)) > k)),
        ("restated", F.col("known_to").isNull()))}
    balances = (in_force.repartition(tasks, "location_id", "product_id").groupBy("location_id", "product_id")
                .agg(*[v.alias(name) for name, v in sums.items()]))
    pairs = _placed_pairs(balances, logs).groupBy(*PAIR).agg(*[F.sum(name).cast("long").alias(name) for name in sums])
    rows = F.array(*[F.struct(F.lit(day).alias("month_end"), F.col(f"reported_{k}").alias("reported_on_hand"),
                              F.col(f"restated_{k}").alias("restated_on_hand")) for k, day in enumerate(month_ends)])
    return (pairs.select(*PAIR, F.inline(rows)).where(F.col("reported_on_hand") != F.col("restated_on_hand"))
            .select("month_end", *PAIR, "reported_on_hand", "restated_on_hand",
                    (F.col("restated_on_hand") - F.col("reported_on_hand")).alias("difference")))


def promise_stock(lines: DataFrame, logs: ChangeLogs) -> DataFrame:
    """Stock promised to each requested shipment, first come first served.

    A line gets what the earlier lines of its site and SKU leave. Their sum runs in hours, so that a
    SKU everybody asks for is spread over tasks.
    """
    moves = current_movements(logs, ["product_id", "location_id", "qty"])
    balances = moves.groupBy("location_id", "product_id").agg(F.sum(S.signed_qty()).alias("qty"))
    stock = _placed_pairs(balances, logs).groupBy(F.col("warehouse_code").alias("site_code"), "sku").agg(F.sum("qty").alias("stock"))
    wanted = lines.where((F.col("type") == "out") & (F.col("qty") < 0)).select(
        "request_id", "site_code", "sku", "requested_at", (-F.col("qty").cast("long")).alias("requested_qty"))
    queued = running_aggregate(wanted, ["site_code", "sku"], ["requested_at", "request_id"], F.date_trunc("hour", "requested_at"),
                               {"earlier": ("sum", "requested_qty")}, include_current=False)
    left = F.greatest(F.coalesce("stock", F.lit(0)) - F.col("earlier"), F.lit(0))
    return (queued.join(stock, ["site_code", "sku"], "left")
            .withColumn("promised_qty", F.least(left, F.col("requested_qty")).cast("long"))
            .select("request_id", "site_code", "sku", "requested_qty", "promised_qty",
                    (F.col("requested_qty") - F.col("promised_qty")).alias("short_qty")))


def stock_statements(logs: ChangeLogs, months: Sequence[datetime.date]) -> DataFrame:
    """Opening, received, shipped, corrected and closing stock per month, site and SKU.

    ``months`` are the first days of consecutive months. Movements before them, or without a time,
    are in the first opening; later ones are left out.
    """
    moves = current_movements(logs, ["product_id", "location_id", "type", "qty", "created_at"])
    first, last = months[0], months[-1]
    month = _utc_month_start("created_at")
    dated = moves.withColumn("month", F.when(month >= F.lit(first), month)).where(month.isNull() | (month <= F.lit(last)))
    kinds = {"received": "in", "shipped": "out", "corrected": "adjust"}
    balances = dated.groupBy("location_id", "product_id", "month").agg(
        F.sum(S.signed_qty()).alias("net"),
        *[F.sum(F.when(F.col("type") == kind, S.signed_qty()).otherwise(F.lit(0))).alias(name) for name, kind in kinds.items()])
    # Rows meet their site and SKU one by one; its months are then summed side by side, so those without movements count too.
    placed = _placed_pairs(balances, logs).repartition(*PAIR)

    def total(name: str, of: Column) -> Column:
        return F.coalesce(F.sum(F.when(of, F.col(name))), F.lit(0)).cast("long")

    pairs = placed.groupBy(*PAIR).agg(
        total("net", F.col("month").isNull()).alias("before"),
        *[total(c, F.col("month") == F.lit(m)).alias(f"{c}_{k}") for k, m in enumerate(months) for c in ("net", *kinds)])
    lines, opening = [], F.col("before")
    for k, m in enumerate(months):
        net, received, shipped, corrected = (F.col(f"{c}_{k}") for c in ("net", *kinds))
        lines.append(F.struct(
            F.lit(m).alias("month"), opening.alias("opening"), received.alias("received"), (-shipped).alias("shipped"),
            corrected.alias("corrected"), (net - received - shipped - corrected).alias("other"), (opening + net).alias("closing")))
        opening = opening + net
    return numbered(pairs, "warehouse_code", "sku", "line_no").select(*PAIR, "line_no", F.inline(F.array(*lines))).select(
        "month", *PAIR, "line_no", "opening", "received", "shipped", "corrected", "other", "closing")


def suggest_reorder_points(logs: ChangeLogs, first: datetime.date, last: datetime.date, days: int = 7, percent: int = 95) -> DataFrame:
    """A reorder point per SKU that covers ``percent`` of all runs of ``days`` days at its busiest site."""
    day = utc_date("created_at")
    moves = current_movements(logs, ["product_id", "location_id", "type", "qty", "created_at"])
    outs = moves.where((F.col("type") == "out") & day.between(F.lit(first), F.lit(last)))
    balances = outs.groupBy("location_id", "product_id", F.datediff(day, F.lit(first)).alias("day")).agg(F.sum(S.shipped_qty()).alias("units"))
    runs = (last - first).days + 2 - days
    rank = -(-runs * percent // 100)

    @F.pandas_udf("long")
    def need(day: pd.Series, units: pd.Series) -> pd.Series:
        """What covers enough runs of each pair; a day counts in each run that holds it, and runs without a shipment are zero."""
        shipped = np.zeros((len(day), runs + days), np.int64)
        np.add.at(shipped, (np.repeat(np.arange(len(day)), day.map(len)), np.concatenate(day.to_list()) + 1), np.concatenate(units.to_list()))
        so_far = shipped.cumsum(axis=1)
        return pd.Series(np.partition(so_far[:, days:] - so_far[:, :-days], rank - 1, axis=1)[:, rank - 1])

    # A pair's days are kept in one row, and its runs exist only while that row is worked on.
    needs = _placed_pairs(balances, logs).repartition(*PAIR).groupBy(*PAIR).agg(
        F.collect_list("day").alias("day"), F.collect_list(F.coalesce("units", F.lit(0))).alias("units")).select("sku", need("day", "units").alias("need"))
    suggested = needs.groupBy("sku").agg(F.greatest(F.max("need"), F.lit(0)).cast("long").alias("suggested_min_stock"))
    now = current_rows(logs.products, ["sku", "min_stock"]).groupBy("sku").agg(F.max(F.coalesce("min_stock", F.lit(0))).cast("int").alias("min_stock"))
    return suggested.join(now, "sku").select("sku", "min_stock", "suggested_min_stock")


def placed_quantities(logs: ChangeLogs) -> DataFrame:
    """Current movements with a site and a product: what :func:`suspect_quantities` judges."""
    return _placed_pairs(current_movements(logs, ["product_id", "location_id", "type", "qty"]), logs)


def suspect_quantities(placed: DataFrame, times: int = 100) -> DataFrame:
    """Movements of more than ``times`` the product's usual quantity, and stock with and without them.

    The usual quantity is the median of all movements of the product and type. It is taken from
    counts per quantity, so a product with very many movements fits one task.
    """
    size = F.abs(F.col("qty").cast("long"))
    counts = placed.where(F.col("qty") != 0).groupBy("product_id", "type", size.alias("size")).agg(F.count(F.lit(1)).alias("n"))
    usual = counts.groupBy(F.col("product_id").alias("_product"), F.col("type").alias("_type")).agg(
        F.percentile("size", 0.5, F.col("n")).alias("usual_qty"))
    suspects = placed.join(usual, (F.col("product_id") == F.col("_product")) & F.col("type").eqNullSafe(F.col("_type"))).where(
        size > times * F.col("usual_qty"))
    stock = placed.groupBy(*PAIR).agg(F.sum(S.signed_qty()).cast("long").alias("on_hand"))
    apart = suspects.groupBy(*PAIR).agg(F.sum(S.signed_qty()).alias("apart"))
    return suspects.join(stock.join(apart, PAIR), PAIR).select(
        "id", *PAIR, "type", "qty", "usual_qty", "on_hand", (F.col("on_hand") - F.col("apart")).cast("long").alias("on_hand_without"))
