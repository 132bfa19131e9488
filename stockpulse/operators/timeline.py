"""Alert state per day of captured changes, as a stream with one micro-batch per day would show it.

Recomputing alerts once per day would cost days x ledger. Instead every table
is turned into version intervals over days (the version in force after each
day's changes, until the id's next change day). Movement versions are summed
per (bin, product, interval) first, then joined to bin, site and product
intervals where they overlap; each overlap is a piece of one site-and-SKU key
valid over a day range. On-hand and movement counts follow from +/- deltas at
the ends of the pieces; the latest movement time and reorder point (maxima,
which cannot be subtracted) are running maxima over pieces grouped by their end
day. The state of a key is computed only on days where one of its pieces
starts or ends, so the work grows with changes, not with keys times days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from stockpulse.functions import stock as S
from stockpulse.functions.time import utc_date_of_millis
from stockpulse.operators.audits import versions_in_force
from stockpulse.operators.changes import tasks_for
from stockpulse.operators.stock import ON_HAND_KEY
from stockpulse.sources.tables import ChangeLogs

def _far() -> Column:
    """Stands for an open end of a validity range."""
    return F.lit("9999-12-31").cast("date")


def first_capture_day(logs: ChangeLogs) -> DataFrame:
    """One-row frame holding the earliest commit day over the four tables."""
    days = [df.select(F.min("__source_ts_ms").alias("m")) for df in logs.by_table().values()]
    u = days[0]
    for d in days[1:]:
        u = u.unionByName(d)
    return u.agg(utc_date_of_millis(F.min("m")).alias("first_day"))


def capture_day(first_day: Column) -> Column:
    """UTC day of a change's commit time; changes without one belong to the first day."""
    return F.coalesce(utc_date_of_millis("__source_ts_ms"), first_day)


def _day_versions(changes: DataFrame, columns: list[str], first_day) -> DataFrame:
    # Day versions: one row per id and captured day, so a per-id window stays small.
    return versions_in_force(changes, columns, capture_day(F.lit(first_day)))


def _overlap(left: DataFrame, right: DataFrame, left_key: str, prefix: str) -> DataFrame:
    r = right.select(*[F.col(c).alias(f"{prefix}{c}") for c in right.columns])
    lf, lt = left["valid_from"], F.coalesce(left["valid_to"], _far())
    rf, rt = r[f"{prefix}valid_from"], F.coalesce(r[f"{prefix}valid_to"], _far())
    joined = left.join(r, (left[left_key] == r[f"{prefix}id"]) & (rf < lt) & (lf < rt), "inner")
    start = F.greatest(F.col("valid_from"), F.col(f"{prefix}valid_from"))
    end = F.least(F.coalesce(F.col("valid_to"), _far()), F.coalesce(F.col(f"{prefix}valid_to"), _far()))
    return (joined.withColumn("valid_from", start)
            .withColumn("valid_to", F.when(end < _far(), end))
            .drop(f"{prefix}valid_from", f"{prefix}valid_to", f"{prefix}id"))


def key_pieces(logs: ChangeLogs, first_day) -> DataFrame:
    """Site-and-SKU contributions valid over day ranges: key, valid_from, valid_to, sums and maxima."""
    moves = _day_versions(logs.movements, ["location_id", "product_id", "qty", "created_at"], first_day)
    folded = (moves.groupBy("location_id", "product_id", "valid_from", "valid_to")
              .agg(F.sum(S.signed_qty()).alias("qty"), F.count(F.lit(1)).alias("n"),
                   F.max("created_at").alias("last_at")))
    bins = _day_versions(logs.bins, ["warehouse_id"], first_day)
    sites = _day_versions(logs.sites, ["code", "name"], first_day)
    prods = _day_versions(logs.products, ["sku", "name", "unit", "min_stock"], first_day)
    j = _overlap(folded, bins, "location_id", "b_")
    j = _overlap(j, sites, "b_warehouse_id", "s_")
    j = _overlap(j, prods, "product_id", "p_")
    named = j.select(F.col("s_code").alias("warehouse_code"), F.col("p_sku").alias("sku"),
                     F.col("s_name").alias("warehouse_name"), F.col("p_name").alias("product_name"),
                     F.col("p_unit").alias("unit"), "valid_from", "valid_to", "qty", "n", "last_at", "p_min_stock")
    # Every later step works within a key, so this is the last time that rows move between tasks. Their
    # number follows the ledger, since a key's days take far more memory than the rows sent here.
    return (named.repartition(tasks_for(logs.movements), *ON_HAND_KEY).groupBy(*ON_HAND_KEY, "valid_from", "valid_to")
            .agg(F.sum("qty").alias("qty"), F.sum("n").alias("n"), F.max("last_at").alias("last_at"),
                 F.max(F.coalesce(F.col("p_min_stock"), F.lit(0))).alias("min_stock")))


def key_states(pieces: DataFrame) -> DataFrame:
    """On-hand state of each key on every day one of its pieces starts or ends.

    Returns key, day, on_hand, movement count, min_stock and last_movement_at;
    a count of 0 means the key has no on-hand row from that day on.

    Sums come from +/- deltas at piece ends, accumulated along the key's event
    days. Maxima of open-ended pieces (most of them) are running maxima along
    the same window. A piece that ends gives its maxima to each of the key's
    event days inside its range; a key has at most one event day per captured day.
    """
    ends_at = F.col("valid_to")
    key = Window.partitionBy(*ON_HAND_KEY)
    dated = pieces.withColumn("days", F.array_union(F.collect_set("valid_from").over(key), F.collect_set("valid_to").over(key)))

    def event(day: Column, **values: Column) -> Column:
        kinds = {"qty": "long", "n": "long", "open_last": "timestamp", "open_min": "int", "closed_last": "timestamp", "closed_min": "int"}
        return F.struct(day.alias("day"), *[values.get(c, F.lit(None)).cast(kind).alias(c) for c, kind in kinds.items()])

    last_at, min_stock, qty, n = (F.col(c) for c in ("last_at", "min_stock", "qty", "n"))
    still_open = F.array(event(F.col("valid_from"), qty=qty, n=n, open_last=last_at, open_min=min_stock))
    inside = F.filter("days", lambda d: (d >= F.col("valid_from")) & (d < ends_at))
    closed = F.concat(F.array(event(F.col("valid_from"), qty=qty, n=n), event(ends_at, qty=-qty, n=-n)),
                      F.transform(inside, lambda d: event(d, closed_last=last_at, closed_min=min_stock)))
    events = (dated.select(*ON_HAND_KEY, F.inline(F.when(ends_at.isNull(), still_open).otherwise(closed)))
              .groupBy(*ON_HAND_KEY, "day")
              .agg(F.sum("qty").alias("dq"), F.sum("n").alias("dn"),
                   *[F.max(c).alias(c) for c in ("open_last", "open_min", "closed_last", "closed_min")]))
    so_far = key.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    open_last, open_min = F.max("open_last").over(so_far), F.max("open_min").over(so_far)
    return events.select(
        *ON_HAND_KEY, "day", F.sum("dq").over(so_far).cast("long").alias("on_hand"), F.sum("dn").over(so_far).alias("movement_count"),
        F.coalesce(F.greatest(open_min, "closed_min"), F.lit(0)).cast("int").alias("min_stock"),
        S.trunc_millis(F.greatest(open_last, "closed_last")).alias("last_movement_at"))


def alert_states(states: DataFrame) -> DataFrame:
    """Alert row (or null when none) of each key on each of its event days."""
    live = (F.col("movement_count") > 0) & S.is_low()
    return states.select(
        *ON_HAND_KEY, "day", live.alias("alerting"), "on_hand", "min_stock",
        S.shortfall().alias("shortfall"), S.severity().alias("severity"),
        F.col("last_movement_at").alias("detected_at"))


def daily_alert_states(logs: ChangeLogs) -> DataFrame:
    """Alert state of every key on each of its event days, with all days of a key in one task."""
    first_day = first_capture_day(logs).first()["first_day"]
    return alert_states(key_states(key_pieces(logs, first_day)))


def alert_changelog(logs: ChangeLogs) -> DataFrame:
    """Alert upserts and deletes per day of captured changes."""
    states = daily_alert_states(logs)
    w = Window.partitionBy(*ON_HAND_KEY).orderBy("day")
    values = ["on_hand", "min_stock", "shortfall", "severity", "detected_at"]
    prev = states
    for c in ["alerting", *values]:
        prev = prev.withColumn(f"prev_{c}", F.lag(c).over(w))
    was = F.coalesce(F.col("prev_alerting"), F.lit(False))
    same = F.lit(True)
    for c in values:
        same = same & F.col(c).eqNullSafe(F.col(f"prev_{c}"))
    upsert = F.col("alerting") & (~was | ~same)
    delete = ~F.col("alerting") & was
    change = F.when(upsert, F.lit("upsert")).when(delete, F.lit("delete"))
    rows = prev.withColumn("change", change).filter(F.col("change").isNotNull())
    keep = F.col("change") == "upsert"
    return rows.select(F.col("day").alias("batch_date"), "change", *ON_HAND_KEY,
                       *[F.when(keep, F.col(c)).alias(c) for c in values])


def alert_history_daily(logs: ChangeLogs) -> DataFrame:
    """Alerts in force at the end of each captured day, per grade."""
    first_day = first_capture_day(logs).first()["first_day"]
    states = daily_alert_states(logs)
    w = Window.partitionBy(*ON_HAND_KEY).orderBy("day")
    graded = states.withColumn("grade", F.when(F.col("alerting"), F.col("severity")))
    spans = graded.withColumn("until", F.lead("day").over(w)).filter(F.col("grade").isNotNull())
    steps = F.array(F.struct("day", F.lit(1).alias("d")), F.struct(F.col("until").alias("day"), F.lit(-1).alias("d")))
    deltas = spans.select("grade", F.inline(steps)).groupBy("day", "grade").agg(F.sum("d").alias("d"))
    days = None
    for df in logs.by_table().values():
        d = df.select(capture_day(F.lit(first_day)).alias("day")).distinct()
        days = d if days is None else days.unionByName(d)
    grid = (days.distinct()
            .select("day", F.explode(F.array(*[F.lit(s) for s in S.SEVERITIES])).alias("grade")))
    per_day = grid.join(deltas, ["day", "grade"], "left")
    # One row per captured day and grade, so this window holds a few hundred rows per grade.
    cum = Window.partitionBy("grade").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.select("day", F.col("grade").alias("severity"),
                          F.sum(F.coalesce(F.col("d"), F.lit(0))).over(cum).cast("long").alias("alerts"))
