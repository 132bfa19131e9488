"""Expressions over change-record metadata."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

KNOWN_OPS = ("r", "c", "u", "d")

# Operation codes of a flat change record and their names.
OP_LABELS = {"r": "snapshot", "c": "insert", "u": "update", "d": "delete"}


def is_delete(op: str = "__op", deleted: str = "__deleted") -> Column:
    """True when the change removes its key: op 'd' or delete flag exactly 'true'; never null."""
    return F.col(op).eqNullSafe("d") | F.col(deleted).eqNullSafe("true")


def op_code(op: str = "__op") -> Column:
    """The operation code when it is one of r, c, u, d; otherwise 'unknown' (null included)."""
    return F.when(F.col(op).isin(*KNOWN_OPS), F.col(op)).otherwise(F.lit("unknown"))


def op_label(op: str = "__op") -> Column:
    """The operation in words, case-sensitive; anything else is 'unknown'."""
    expr = F.lit("unknown")
    for code, label in reversed(list(OP_LABELS.items())):
        expr = F.when(F.col(op).eqNullSafe(code), F.lit(label)).otherwise(expr)
    return expr


def ms_to_timestamp(col: str | Column) -> Column:
    """Epoch milliseconds to a timestamp, null kept."""
    return F.timestamp_millis(F.col(col) if isinstance(col, str) else col)
