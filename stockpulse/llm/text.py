"""Column expressions shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of anything but the space and the control characters tab to carriage return.
SPACES = "\t\n\x0b\x0c\r "
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty(col: Column | str) -> Column:
    return F.coalesce(F.col(col) if isinstance(col, str) else col, F.lit(""))


def lower_ascii(col: Column) -> Column:
    """Lower-case A-Z only. Pure ASCII text takes the fast built-in path; other letters never change."""
    return F.when(F.octet_length(col) == F.length(col), F.lower(col)).otherwise(
        F.translate(col, string.ascii_uppercase, string.ascii_lowercase))


def words(col: Column) -> Column:
    """The words of a text, in order. Splitting at one character is several times as fast as at a pattern."""
    for space in SPACES[:-1]:
        col = F.replace(col, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(col, " "), "")


def word_count(col: Column) -> Column:
    return F.regexp_count(col, F.lit(WORD)).cast("long")
