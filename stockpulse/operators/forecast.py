"""Demand forecast: an exponentially weighted level per SKU, its memory fitted by backtest."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from stockpulse.functions import stock as S
from stockpulse.functions.time import utc_date
from stockpulse.operators.stock import current_movements, products
from stockpulse.sources.tables import ChangeLogs

# How much less each older month weighs; 1 is the plain mean.
MEMORIES = (1.0, 0.85, 0.7, 0.5, 0.25)
# A month above this many times the SKU's median month counts as that much, so a typing error can't set the level.
MOST_TIMES_MEDIAN = 3.0
# Months of evidence that the average over all SKUs counts for when a SKU's memory is chosen.
SHARED_EVIDENCE = 12.0


def monthly_shipments(logs: ChangeLogs, first: datetime.date, last: datetime.date) -> DataFrame:
    """Per SKU: ``months``, the units shipped in each month from ``first`` to ``last``, and whether any came before ``last``."""
    moves = current_movements(logs, ["product_id", "type", "qty", "created_at"])
    day = utc_date("created_at")
    count = (last.year - first.year) * 12 + last.month - first.month + 1
    month = (F.year(day) - first.year) * 12 + F.month(day) - first.month
    outs = moves.where((F.col("type") == "out") & F.col("created_at").isNotNull()).withColumn("month", month)
    sums = {f"m{i}": F.coalesce(F.sum(F.when(F.col("month") == i, S.shipped_qty())), F.lit(0)) for i in range(count)}
    partial = outs.groupBy("product_id").agg(*[v.alias(k) for k, v in sums.items()], F.min("month").alias("first_month"))
    per_sku = partial.join(products(logs, ["sku"]), "product_id").groupBy("sku").agg(
        *[F.sum(k).cast("long").alias(k) for k in sums], F.min("first_month").alias("first_month"))
    return per_sku.select("sku", F.array(*sums).alias("months"), (F.col("first_month") < count - 1).alias("has_history"))


def _level(months: Sequence[Column], memory: float) -> Column:
    weights = [memory ** age for age in range(len(months))][::-1]
    return sum((m * w for m, w in zip(months[1:], weights[1:])), months[0] * weights[0]) / sum(weights)


def forecast_next(series: DataFrame, history: int) -> DataFrame:
    """Add ``forecast_qty``, the units expected in the month after the first ``history`` entries of ``months``.

    Each memory forecasts the later half of the history from what came before. A SKU takes the one
    with the least error, its own months weighed together with the average SKU's, since a few months
    of one SKU say little. Later entries of ``months`` are not read.
    """
    past = F.transform(F.slice("months", 1, history), lambda m: F.greatest(m.cast("double"), F.lit(0.0)))
    median = F.element_at(F.sort_array(past), history // 2 + 1)
    capped = series.withColumn("_cap", F.greatest(median * MOST_TIMES_MEDIAN, F.lit(1.0))).withColumn(
        "_past", F.transform(past, lambda m: F.least(m, F.col("_cap"))))
    months = [F.col("_past")[i] for i in range(history)]
    tested = range(history - history // 2, history)
    scale = F.greatest(sum(months[1:], months[0]) / history, F.lit(1.0))
    errors = [sum((F.abs(_level(months[:i], w) - months[i]) for i in tested), F.lit(0.0)) / scale for w in MEMORIES]
    fitted = capped.withColumn("_errors", F.array(*errors))
    # One row of averages, whatever the number of SKUs.
    shared = fitted.agg(*[F.avg(F.col("_errors")[i]) for i in range(len(MEMORIES))]).first()
    choices = F.array(*[F.struct((F.col("_errors")[i] + F.lit((shared[i] or 0.0) * SHARED_EVIDENCE / max(len(tested), 1))).alias("error"),
                                 F.lit(i).alias("place"), _level(months, w).alias("level")) for i, w in enumerate(MEMORIES)])
    return fitted.withColumn("forecast_qty", F.array_min(choices)["level"]).drop("_cap", "_past", "_errors")


def demand_forecast(logs: ChangeLogs, first: datetime.date, month: datetime.date) -> DataFrame:
    """Units each SKU is expected to ship in ``month``, beside the month before and what was shipped.

    The forecast learns from the months since ``first``; both are first days of months.
    """
    series = monthly_shipments(logs, first, month).where("has_history")
    history = (month.year - first.year) * 12 + month.month - first.month
    return forecast_next(series, history).select(
        "sku", "forecast_qty", F.col("months")[history - 1].alias("may_qty"), F.col("months")[history].alias("actual_qty"))
