"""Mixing sources to target weights: whole copies of documents chosen by pivotal rounding."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.llm.text import text_or_empty, word_count
from stockpulse.session import materialize

WEIGHTS = (3, 1, 2)
# All targets together, and the most a source may be stretched, as multiples of what is there.
TOTAL_SHARE = 1.5
MAX_STRETCH = 2.0
# Units that one step of the reduction tree folds into one residual, on average.
FAN_IN = 32


def source_targets(sized: DataFrame, weights=WEIGHTS, total_share: float = TOTAL_SHARE,
                   max_stretch: float = MAX_STRETCH) -> DataFrame:
    """``source``, ``source_size`` and ``target`` of each source in ``sized`` (``source``, ``size``).

    Sources in code-point order, null last, take ``weights`` in turn and share ``total_share`` times
    all sizes by them. A target stops at ``max_stretch`` times its source's size; the excess is
    shared again by weight. All that resharing ends where every target is the lesser of its limit
    and weight times one common level, so the level is computed directly: fill sources in the order
    in which they reach their limits, and take the highest level that any step asks for.
    Works on one row per source.
    """
    sources = sized.groupBy("source").agg(F.sum("size").cast("long").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    every = F.array(*[F.lit(float(w)) for w in weights])
    limits = (sources.withColumn("weight", F.get(every, (F.row_number().over(order) - 1) % len(weights)))
              .withColumn("limit", F.col("source_size") * max_stretch))
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = Window.partitionBy()
    asked = ((F.sum("source_size").over(whole) * total_share - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
             / F.sum("weight").over(after))
    return (limits.withColumn("asked", asked).withColumn("level", F.max("asked").over(whole))
            .select("source", "source_size", F.least("limit", F.col("level") * F.col("weight")).alias("target")))


# Units a and b hold chances p of one more copy and weigh w. Mass moves between them so that
# a.w * a.p + b.w * b.p stays the same and each keeps its p on average, until one is certain.
# `u` is the pair's random number, derived from the units' keys so that reruns agree.
_FOLD = """
aggregate(units, struct(cast(null AS {unit}) AS rest, cast(array() AS array<{done}>) AS done),
  (s, b) -> CASE WHEN s.rest IS NULL THEN struct(b AS rest, s.done AS done) ELSE
    transform(array(struct(
        least((1 - s.rest.p) * s.rest.w, b.p * b.w) AS up,
        least(s.rest.p * s.rest.w, (1 - b.p) * b.w) AS down,
        pmod(xxhash64({seed}, s.rest.h, b.h), 1000000007L) / 1000000007D AS u)), m ->
      transform(array(CASE WHEN m.u * (m.up + m.down) < m.down
        THEN struct(
          CASE WHEN (1 - s.rest.p) * s.rest.w <= b.p * b.w THEN 1D ELSE s.rest.p + m.up / s.rest.w END AS pa,
          CASE WHEN b.p * b.w <= (1 - s.rest.p) * s.rest.w THEN 0D ELSE b.p - m.up / b.w END AS pb)
        ELSE struct(
          CASE WHEN s.rest.p * s.rest.w <= (1 - b.p) * b.w THEN 0D ELSE s.rest.p - m.down / s.rest.w END AS pa,
          CASE WHEN (1 - b.p) * b.w <= s.rest.p * s.rest.w THEN 1D ELSE b.p + m.down / b.w END AS pb)
        END), q -> struct(
          CASE WHEN q.pa > 0 AND q.pa < 1 THEN struct(s.rest.h AS h, s.rest.key AS key, s.rest.w AS w, q.pa AS p)
               WHEN q.pb > 0 AND q.pb < 1 THEN struct(b.h AS h, b.key AS key, b.w AS w, q.pb AS p) END AS rest,
          concat(s.done,
            CASE WHEN q.pa > 0 AND q.pa < 1 THEN array() ELSE array(struct(s.rest.key AS key, q.pa AS up)) END,
            CASE WHEN q.pb > 0 AND q.pb < 1 THEN array() ELSE array(struct(b.key AS key, q.pb AS up)) END) AS done))[0])[0]
  END)"""


def pivotal_rounding(units: DataFrame, seed: int = 0) -> DataFrame:
    """Round chances to 0 or 1 so that each group's weighted sum stays within one unit's weight.

    ``units``: ``group``, ``key`` (distinct within the group), ``w`` > 0 and ``p``. Returns
    ``group``, ``key``, ``up`` (0 or 1), a row per unit.

    Units are dealt by hash into small blocks of their group, so a group of any size spreads over
    many tasks. A block is folded: pairs exchange mass until one of them is certain, and the other
    goes on. What is left of each block, one unit at most, goes to the next level of the tree,
    where :data:`FAN_IN` blocks meet. The last unit of a group is drawn by its chance.
    """
    p = F.col("p")
    certain = units.where((p <= 0) | (p >= 1)).select("group", "key", (p >= 1).cast("int").alias("up"))
    open_units = units.where((p > 0) & (p < 1))
    key_type = units.schema["key"].dataType.simpleString()
    unit = f"struct<h:bigint,key:{key_type},w:double,p:double>"
    fold = F.expr(_FOLD.format(unit=unit, done=f"struct<key:{key_type},up:double>", seed=seed))

    blocks_in = open_units.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / FAN_IN).alias("blocks"))
    most = blocks_in.agg(F.max("blocks")).first()[0]
    if most is None:
        return certain
    h = F.xxhash64(F.lit(seed), "key")
    sizes = blocks_in.withColumnRenamed("group", "_group")
    level = (open_units.join(sizes, open_units["group"].eqNullSafe(sizes["_group"]))
             .select("group", F.pmod(F.xxhash64(h), F.col("blocks")).alias("block"),
                     F.struct(h.alias("h"), "key", F.col("w").cast("double").alias("w"), p.cast("double").alias("p")).alias("unit")))
    decided = [certain]
    while True:
        folded = materialize(
            level.groupBy("group", "block").agg(F.sort_array(F.collect_list("unit")).alias("units"))
            .select("group", "block", fold.alias("s")).select("group", "block", "s.rest", "s.done"), "mixing")
        decided.append(folded.select("group", F.explode("done").alias("d"))
                       .select("group", "d.key", F.col("d.up").cast("int").alias("up")))
        rest = folded.where(F.col("rest").isNotNull())
        if most <= 1:
            u = F.pmod(F.xxhash64(F.lit(seed), "rest.h", F.lit("last")), F.lit(1_000_000_007)) / 1_000_000_007
            decided.append(rest.select("group", "rest.key", (u < F.col("rest.p")).cast("int").alias("up")))
            break
        level = rest.select("group", F.floor(F.col("block") / FAN_IN).alias("block"), F.col("rest").alias("unit"))
        most = math.ceil(most / FAN_IN)
    out = decided[0]
    for part in decided[1:]:
        out = out.unionByName(part)
    return out


def copies_to_take(docs: DataFrame, *, weights=WEIGHTS, total_share: float = TOTAL_SHARE,
                   max_stretch: float = MAX_STRETCH, seed: int = 0) -> DataFrame:
    """How many copies of each document the mix takes, so that sources come near their targets.

    Returns ``doc_id``, ``source``, ``size`` (words), ``rows`` (input rows that agree in these
    three; they share one decision), ``source_size``, ``target`` and ``copies`` (0 up to
    ``max_stretch``, rounded up). A document is expected to be taken ``target / source_size`` times: the whole
    part is certain, the fraction is rounded by :func:`pivotal_rounding` with the words as weight.
    Documents without words are taken once and change no total. The result is empty for empty input.
    """
    size = word_count(text_or_empty("text"))
    sized = materialize(docs.select("doc_id", "source", size.alias("size"))
                        .groupBy("doc_id", "source", "size").agg(F.count(F.lit(1)).alias("rows")), "mixing-sizes")
    targets = source_targets(sized.select("source", (F.col("size") * F.col("rows")).alias("size")),
                             weights, total_share, max_stretch).withColumnRenamed("source", "_source")
    expected = F.least(F.col("target") / F.col("source_size"), F.lit(max_stretch))
    planned = materialize(
        sized.join(targets, sized["source"].eqNullSafe(targets["_source"]))
        .withColumn("expected", F.when(F.col("size") > 0, expected).otherwise(F.lit(1.0)))
        .select("doc_id", "source", "size", "rows", "source_size", "target",
                F.floor("expected").alias("whole"), (F.col("expected") - F.floor("expected")).alias("p")), "mixing-plan")
    units = planned.select(F.col("source").alias("group"), F.struct("doc_id", "size").alias("key"),
                           (F.col("size") * F.col("rows")).alias("w"), "p")
    rounded = pivotal_rounding(units, seed).select(
        F.col("group").alias("_source"), F.col("key.doc_id").alias("_doc_id"), F.col("key.size").alias("_size"), "up")
    same = (planned["doc_id"].eqNullSafe(rounded["_doc_id"]) & (planned["size"] == rounded["_size"])
            & planned["source"].eqNullSafe(rounded["_source"]))
    return planned.join(rounded, same).select(
        "doc_id", "source", "size", "rows", "source_size", "target", (F.col("whole") + F.col("up")).alias("copies"))


def mix_report(docs: DataFrame, **options) -> DataFrame:
    """``doc_id``, ``size``, ``source_size``, ``target`` and ``taken`` words, a row per document."""
    plan = copies_to_take(docs, **options)
    return plan.withColumn("_n", F.explode(F.sequence(F.lit(1), F.col("rows")))).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each document as many times as it is taken, with the input's columns."""
    plan = copies_to_take(docs, **options).where(F.col("copies") > 0).select(
        F.struct("doc_id", "source", "size").alias("_key"), "copies")
    key = F.struct("doc_id", "source", word_count(text_or_empty("text")).alias("size"))
    row = docs.select(key.alias("_of"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"))
    taken = row.join(plan, F.col("_of").eqNullSafe(F.col("_key"))).select(
        "_row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("_copy"))
    return taken.select(*[F.col(f"_row.`{c}`").alias(c) for c in docs.columns])
