"""Exact deduplication by content hash, with the bytes of each group compared."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpulse.llm.text import lower_ascii, text_or_empty
from stockpulse.session import materialize


def content_hash(text: Column) -> Column:
    """128-bit hash of a text's UTF-8 bytes, as 16 bytes."""
    return F.unhex(F.md5(text.cast("binary")))


def exact_duplicates(docs: DataFrame, *, keep: str = "last", hash_of=content_hash,
                     digest_of=lambda text: F.sha2(text.cast("binary"), 256)) -> DataFrame:
    """Which document stays of every group of equal texts.

    Texts are equal when they are identical after lower-casing A-Z; a null text counts as empty.
    Of each group the row with the largest ``doc_id`` stays (``keep="first"``: the smallest).

    Documents are grouped by a 128-bit hash of the text (and its digest, which the result reports).
    Map tasks fold copies before the shuffle: a group travels as one row per task, whatever its
    size. The least and greatest text of a group are carried along, so a group is known to hold one
    text only if both are the same bytes. A group in which two texts collided is not a group of
    copies: each of its rows stays.

    Returns a row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.
    Rows that repeat the kept ``doc_id`` within a group are all marked as kept (see
    :func:`drop_exact_duplicates` for one row per group). A null ``doc_id`` stays only if its group
    has no other id. Empty input gives an empty result; other columns are ignored.
    """
    text = lower_ascii(text_or_empty("text"))
    keyed = docs.select("doc_id", text.alias("text")).select(
        "doc_id", hash_of(F.col("text")).alias("hash"), digest_of(F.col("text")).alias("text_sha256"), "text")
    chosen = F.max("doc_id") if keep == "last" else F.min("doc_id")
    # Written once, so that the join deals out both sides anew and can split a hot group's rows.
    groups = materialize(keyed.groupBy("hash", "text_sha256")
              .agg(chosen.alias("keep_id"), F.count(F.lit(1)).alias("n"),
                   F.min("text").alias("least"), F.max("text").alias("greatest"))
              .select("hash", "text_sha256", "keep_id", "n", (F.col("least") == F.col("greatest")).alias("same")), "exact-dedup")
    return keyed.drop("text").join(groups, ["hash", "text_sha256"]).select(
        "doc_id",
        F.when(F.col("same"), F.col("keep_id")).otherwise(F.col("doc_id")).alias("keep_id"),
        F.when(F.col("same"), F.col("n")).otherwise(F.lit(1)).cast("long").alias("group_size"),
        (~F.col("same") | F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        "text_sha256")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The documents without exact copies: one row for each distinct text, with the input's columns.

    Equality is that of :func:`exact_duplicates`, and of equal texts the row with the largest
    ``doc_id`` stays. Where that id is repeated, the row that is greatest by its other columns
    stays, so reruns agree. The group's key holds the whole text, so its bytes are compared.
    """
    names = docs.columns
    text = lower_ascii(text_or_empty("text"))
    row = F.struct(*[F.col(f"`{c}`") for c in ["doc_id", *[c for c in names if c != "doc_id"]]])
    return (docs.select(content_hash(text).alias("_hash"), text.alias("_text"), row.alias("_row"))
            .groupBy("_hash", "_text").agg(F.max("_row").alias("_row"))
            .select(*[F.col(f"_row.`{c}`").alias(c) for c in names]))
