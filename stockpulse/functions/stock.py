"""Expressions for stock figures and alert grading."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Alert grades, most urgent first.
STOCKOUT, CRITICAL, WARNING = "STOCKOUT", "CRITICAL", "WARNING"
SEVERITIES = (STOCKOUT, CRITICAL, WARNING)


def signed_qty(qty: str = "qty") -> Column:
    """The signed quantity widened to bigint before any arithmetic."""
    return F.col(qty).cast("long")


def shipped_qty(qty: str = "qty") -> Column:
    """Units shipped by an outbound row: the negated quantity, so a positive row lowers it."""
    return -F.col(qty).cast("long")


def trunc_millis(ts: str | Column) -> Column:
    """A timestamp cut down to whole milliseconds."""
    return F.date_trunc("millisecond", F.col(ts) if isinstance(ts, str) else ts)


def is_low(on_hand: str = "on_hand", min_stock: str = "min_stock") -> Column:
    """At or below a positive reorder point."""
    return (F.col(min_stock) > 0) & (F.col(on_hand) <= F.col(min_stock))


def severity(on_hand: str = "on_hand", min_stock: str = "min_stock") -> Column:
    """First matching grade: stock out, at most half the reorder point, else warning."""
    oh = F.col(on_hand).cast("long")
    return (F.when(oh <= 0, F.lit(STOCKOUT))
            .when(oh * 2 <= F.col(min_stock).cast("long"), F.lit(CRITICAL))
            .otherwise(F.lit(WARNING)))


def shortfall(on_hand: str = "on_hand", min_stock: str = "min_stock") -> Column:
    return F.col(min_stock).cast("long") - F.col(on_hand).cast("long")
