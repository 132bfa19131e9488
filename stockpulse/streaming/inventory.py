"""Maintain on-hand stock and graded alerts as upsert tables while all four topics change.

One streaming query reads the four change topics; ``foreachBatch`` does:

1. store the batch's distinct records (``ChangeStore``), dropping repeated reads;
2. fold dimension changes into versioned current-state tables that keep
   delete markers, so an older change replayed later cannot bring a row back;
3. for movements changed in the batch, look up their previous current version
   in the store, and turn old and new versions into deltas of the
   (bin, product) balance: quantity and count add up; the latest movement
   time is raised by additions and recomputed from the store only for pairs
   where a removed version held the maximum;
4. find the site-and-SKU keys the batch can change: the old and new keys of
   every (bin, product) pair whose balance changed or whose bin, site or
   product changed. Only those keys are recomputed, from the balances of the
   pairs that map to them under the current dimensions, so renamed, moved or
   late-arriving dimension rows restate balances and a movement waiting for
   its product counts once the product arrives;
5. diff the recomputed keys against the previous committed version into
   upsert and delete changelogs; write on-hand and alerts (the previous rows
   of untouched keys plus the recomputed ones, spread over 6 buckets by key)
   and the changelogs under the batch id, then commit.

Balances are keyed by ids and only touched keys are recomputed, so the joins
and aggregations of a batch grow with the batch; the snapshots are copied
forward.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from stockpulse.functions.changes import is_delete
from stockpulse.functions import stock as Q
from stockpulse.operators import stock as S
from stockpulse.operators.changes import current_rows, latest_per_key
from stockpulse.sinks.versioned import Versions, child_numbers
from stockpulse.sources.schemas import ROW_COLUMNS
from stockpulse.sources.tables import ChangeLogs
from stockpulse.streaming.topics import META_COLUMNS, ChangeStore

DIM_TABLES = ("warehouse_changes", "bin_changes", "product_changes")
MOVE_COLUMNS = ["product_id", "location_id", "qty", "created_at"]
PAIR = ["location_id", "product_id"]
OUTPUT_BUCKETS = 6


def diff_keyed(old: DataFrame | None, new: DataFrame, key: list[str], values: list[str]) -> DataFrame:
    """Upserts (new or changed rows) and deletes (vanished keys, key columns only)."""
    if old is None:
        return new.select(F.lit("upsert").alias("change"), *key, *values)
    o = old.select(*key, *[F.col(v).alias(f"_old_{v}") for v in values], F.lit(True).alias("_had"))
    n = new.select(*key, *values, F.lit(True).alias("_has"))
    both = o.join(n, key, "full_outer")
    same = F.lit(True)
    for v in values:
        same = same & F.col(v).eqNullSafe(F.col(f"_old_{v}"))
    change = (F.when(F.col("_has").isNotNull() & (F.col("_had").isNull() | ~same), F.lit("upsert"))
              .when(F.col("_has").isNull() & F.col("_had").isNotNull(), F.lit("delete")))
    rows = both.withColumn("change", change).filter(F.col("change").isNotNull())
    return rows.select("change", *key, *[F.when(F.col("change") == "upsert", F.col(v)).alias(v) for v in values])


@dataclass
class InventoryStateJob:
    """The per-batch logic of the on-hand and alert stream, over a state folder."""

    spark: SparkSession
    root: str

    def __post_init__(self):
        self.store = ChangeStore(self.spark, self.root)
        self.versions = Versions(self.spark, self.root)
        self._kept: list[DataFrame] = []
        self._changed_pairs = None

    def _keep(self, df: DataFrame) -> DataFrame:
        """Keep a small per-batch intermediate for reuse within the batch.

        Its lineage reaches back only to written tables, so a lost executor
        recomputes it; it is released when the batch ends.
        """
        df = df.persist()
        self._kept.append(df)
        return df

    def _release(self) -> None:
        for df in self._kept:
            df.unpersist()
        self._kept = []

    # -- dimensions ---------------------------------------------------------
    def _dims(self, stored: DataFrame, batch_id: int, prev: int | None, counts: dict[str, int]) -> dict[str, DataFrame]:
        """Current dimension tables with delete markers; only tables the batch touched get a new version."""
        out = {}
        for table in DIM_TABLES:
            cols = ["id", *[c for c, _ in ROW_COLUMNS[table] if c != "id"], *META_COLUMNS]
            old = self.versions.read_as_of(table, prev)
            if not counts.get(table) and old is not None:
                out[table] = old
                continue
            fresh = stored.filter(F.col("source_table") == table).select(*cols)
            merged = fresh if old is None else old.select(*cols).unionByName(fresh)
            out[table] = self.versions.write(table, batch_id, latest_per_key(merged, ["id"], "_offset"))
        return out

    # -- balances -------------------------------------------------------------
    def _movement_rows(self, df: DataFrame) -> DataFrame:
        return df.select("id", *MOVE_COLUMNS, "__op", "__deleted", "_offset")

    def _balances(self, stored: DataFrame, batch_id: int, prev: int | None) -> DataFrame:
        fresh = self._movement_rows(stored.filter(F.col("source_table") == "movement_changes"))
        earlier = self.store.all_records(before_batch=batch_id)
        touched = fresh.select("id").distinct()
        if earlier is not None:
            history = self._movement_rows(earlier.filter(F.col("source_table") == "movement_changes")
                                          .join(touched, "id", "left_semi"))
        else:
            history = fresh.limit(0)
        old = latest_per_key(history, ["id"], "_offset")
        new = latest_per_key(history.unionByName(fresh), ["id"], "_offset")
        o = old.select("id", *[F.col(c).alias(f"o_{c}") for c in [*MOVE_COLUMNS, "_offset"]],
                       (~is_delete()).alias("o_live"))
        n = new.select("id", *[F.col(c).alias(f"n_{c}") for c in [*MOVE_COLUMNS, "_offset"]],
                       (~is_delete()).alias("n_live"))
        moved = (o.join(n, "id", "full_outer")
                 .filter(~F.col("o__offset").eqNullSafe(F.col("n__offset"))))
        removed = moved.filter(F.col("o_live")).select(
            F.col("o_location_id").alias("location_id"), F.col("o_product_id").alias("product_id"),
            (-Q.signed_qty("o_qty")).alias("dq"), F.lit(-1).alias("dc"),
            F.when(F.col("o_qty").isNotNull(), F.lit(-1)).otherwise(F.lit(0)).alias("dn"),
            F.lit(None).cast("timestamp").alias("added_at"), F.col("o_created_at").alias("removed_at"))
        added = moved.filter(F.col("n_live")).select(
            F.col("n_location_id").alias("location_id"), F.col("n_product_id").alias("product_id"),
            Q.signed_qty("n_qty").alias("dq"), F.lit(1).alias("dc"),
            F.when(F.col("n_qty").isNotNull(), F.lit(1)).otherwise(F.lit(0)).alias("dn"),
            F.col("n_created_at").alias("added_at"), F.lit(None).cast("timestamp").alias("removed_at"))
        deltas = (removed.unionByName(added)
                  .filter(F.col("location_id").isNotNull() & F.col("product_id").isNotNull())
                  .groupBy(*PAIR).agg(F.sum("dq").alias("dq"), F.sum("dc").alias("dc"), F.sum("dn").alias("dn"),
                                      F.max("added_at").alias("added_at"), F.max("removed_at").alias("removed_at")))
        deltas = self._keep(deltas)
        self._changed_pairs = deltas
        changed = deltas.select(*PAIR)
        base = self.versions.read_as_of("balance", prev)
        if base is None:
            base = deltas.select(*PAIR, F.lit(0).cast("long").alias("qty"), F.lit(0).cast("long").alias("movement_count"),
                                 F.lit(0).cast("long").alias("qty_count"),
                                 F.lit(None).cast("timestamp").alias("last_movement_at")).limit(0)
        # Only changed pairs are merged; the other balances are copied forward unchanged.
        before = base.join(changed, PAIR, "left_semi")
        merged = before.join(deltas, PAIR, "full_outer").select(
            *PAIR,
            (F.coalesce("qty", F.lit(0)) + F.coalesce("dq", F.lit(0))).cast("long").alias("qty"),
            (F.coalesce("movement_count", F.lit(0)) + F.coalesce("dc", F.lit(0))).cast("long").alias("movement_count"),
            (F.coalesce("qty_count", F.lit(0)) + F.coalesce("dn", F.lit(0))).cast("long").alias("qty_count"),
            F.greatest("last_movement_at", "added_at").alias("last_movement_at"),
            (F.col("removed_at").isNotNull() & F.col("last_movement_at").isNotNull()
             & (F.col("removed_at") >= F.col("last_movement_at"))).alias("_recheck"))
        merged = self._keep(merged.filter(F.col("movement_count") > 0))
        kept = base.join(changed, PAIR, "left_anti")
        recheck = merged.filter(F.col("_recheck")).select(*PAIR)
        if recheck.isEmpty():
            return self.versions.write("balance", batch_id, kept.unionByName(merged.drop("_recheck")))
        everything = self.store.all_records(before_batch=batch_id + 1)
        at_pairs = (everything.filter(F.col("source_table") == "movement_changes")
                    .join(recheck, PAIR, "left_semi").select("id").distinct())
        all_versions = self._movement_rows(everything.filter(F.col("source_table") == "movement_changes")
                                           .join(at_pairs, "id", "left_semi"))
        current = latest_per_key(all_versions, ["id"], "_offset").filter(~is_delete())
        fixed = (current.join(recheck, PAIR, "left_semi").groupBy(*PAIR)
                 .agg(F.max("created_at").alias("_fixed_at")))
        result = (merged.join(fixed, PAIR, "left")
                  .select(*PAIR, "qty", "movement_count", "qty_count",
                          F.when(F.col("_recheck"), F.col("_fixed_at")).otherwise(F.col("last_movement_at"))
                          .alias("last_movement_at")))
        return self.versions.write("balance", batch_id, kept.unionByName(result))

    # -- on-hand and alerts ------------------------------------------------
    @staticmethod
    def _logs(dims: dict[str, DataFrame]) -> ChangeLogs:
        return ChangeLogs(sites=dims["warehouse_changes"], bins=dims["bin_changes"],
                          products=dims["product_changes"], movements=None)

    @staticmethod
    def _known(balance: DataFrame) -> DataFrame:
        # A pair whose movements all lack a quantity has an unknown (null) balance, as a plain sum gives.
        return balance.withColumn("qty", F.when(F.col("qty_count") > 0, F.col("qty")))

    def _affected_keys(self, stored: DataFrame, batch_id: int, prev: int, counts: dict[str, int],
                       old_dims: dict[str, DataFrame], dims: dict[str, DataFrame], balance: DataFrame) -> DataFrame:
        """Site-and-SKU keys whose row may change: old and new keys of every pair the batch touched.

        A pair is touched when its balance changed, or when its bin, its bin's
        site or its product changed. Keys outside this set keep their rows.
        """
        touched = []
        if counts.get("movement_changes"):
            touched.append(self._changed_pairs.select(*PAIR))
        ids = {t: stored.filter(F.col("source_table") == t).select("id").distinct()
               for t in DIM_TABLES if counts.get(t)}
        if "bin_changes" in ids:
            touched.append(balance.join(ids["bin_changes"].withColumnRenamed("id", "location_id"),
                                        "location_id", "left_semi").select(*PAIR))
        if "product_changes" in ids:
            touched.append(balance.join(ids["product_changes"].withColumnRenamed("id", "product_id"),
                                        "product_id", "left_semi").select(*PAIR))
        if "warehouse_changes" in ids:
            site_ids = ids["warehouse_changes"].withColumnRenamed("id", "warehouse_id")
            bins_at = []
            for d in (old_dims, dims):
                bins_at.append(current_rows(d["bin_changes"], ["warehouse_id"])
                               .join(site_ids, "warehouse_id", "left_semi")
                               .select(F.col("id").alias("location_id")))
            touched.append(balance.join(bins_at[0].unionByName(bins_at[1]), "location_id", "left_semi")
                           .select(*PAIR))
        pairs = reduce(DataFrame.unionByName, touched).distinct()
        keys = []
        for d in (old_dims, dims):
            placed = S.place(pairs, self._logs(d), product_columns=("sku", "name", "unit"),
                             site_columns=("warehouse_code", "warehouse_name"))
            keys.append(placed.select(*S.ON_HAND_KEY))
        return self._keep(keys[0].unionByName(keys[1]).distinct())

    def _refresh(self, keys: DataFrame, dims: dict[str, DataFrame], balance: DataFrame) -> DataFrame:
        """On-hand rows of the given keys, from the balances of the pairs that map to them."""
        sites = (current_rows(dims["warehouse_changes"], ["code", "name"])
                 .join(keys.select(F.col("warehouse_code").alias("code"), F.col("warehouse_name").alias("name"))
                       .distinct(), ["code", "name"], "left_semi").select(F.col("id").alias("warehouse_id")))
        bins = (current_rows(dims["bin_changes"], ["warehouse_id"]).join(sites, "warehouse_id", "left_semi")
                .select(F.col("id").alias("location_id")))
        products = (current_rows(dims["product_changes"], ["sku", "name", "unit"])
                    .join(keys.select("sku", F.col("product_name").alias("name"), "unit").distinct(),
                          ["sku", "name", "unit"], "left_semi").select(F.col("id").alias("product_id")))
        pairs = balance.join(bins, "location_id", "left_semi").join(products, "product_id", "left_semi")
        rows = S.on_hand_from_balance(self._known(pairs), self._logs(dims))
        return rows.join(keys, S.ON_HAND_KEY, "left_semi")

    def _write_tables(self, batch_id: int, on_hand: DataFrame, alerts: DataFrame,
                      on_hand_changes: DataFrame, alert_changes: DataFrame) -> None:
        stamp = F.lit(batch_id).cast("long").alias("batch_id")
        self.versions.write("on_hand", batch_id, on_hand, OUTPUT_BUCKETS, ["warehouse_code", "sku"])
        self.versions.write("low_stock", batch_id, alerts, OUTPUT_BUCKETS, ["warehouse_code", "sku"])
        self.versions.write("on_hand_changes", batch_id, on_hand_changes.select("*", stamp))
        self.versions.write("low_stock_changes", batch_id, alert_changes.select("*", stamp))

    # -- one micro-batch ----------------------------------------------------
    def process(self, batch: DataFrame, batch_id: int) -> None:
        prev = self.versions.last_before(batch_id)
        stored = self.store.append(batch, batch_id)
        # Rows per topic in this batch: at most four rows reach the driver.
        counts = {r["source_table"]: r["n"] for r in
                  stored.groupBy("source_table").agg(F.count(F.lit(1)).alias("n")).collect()}
        if not counts and prev is not None:
            self.versions.commit(batch_id)
            return
        try:
            self._process(stored, counts, batch_id, prev)
        finally:
            self._release()

    def _process(self, stored: DataFrame, counts: dict[str, int], batch_id: int, prev: int | None) -> None:
        old_dims = {t: self.versions.read_as_of(t, prev) for t in DIM_TABLES}
        dims = self._dims(stored, batch_id, prev, counts)
        if counts.get("movement_changes") or prev is None:
            balance = self._balances(stored, batch_id, prev)
        else:
            balance = self.versions.read_as_of("balance", prev)
        on_hand_values = [c for c in S.ON_HAND_COLUMNS if c not in S.ON_HAND_KEY]
        alert_values = [c for c in S.ALERT_COLUMNS if c not in S.ON_HAND_KEY]
        old_on_hand = self.versions.read_as_of("on_hand", prev)
        if old_on_hand is None or any(v is None for v in old_dims.values()):
            on_hand = S.on_hand_from_balance(self._known(balance), self._logs(dims))
            alerts = S.low_stock_alerts(on_hand)
            self._write_tables(batch_id, on_hand, alerts,
                               diff_keyed(old_on_hand, on_hand, S.ON_HAND_KEY, on_hand_values),
                               diff_keyed(self.versions.read_as_of("low_stock", prev), alerts, S.ON_HAND_KEY,
                                          alert_values))
            self.versions.commit(batch_id)
            return
        keys = self._affected_keys(stored, batch_id, prev, counts, old_dims, dims, balance)
        fresh = self._keep(self._refresh(keys, dims, balance))
        fresh_alerts = S.low_stock_alerts(fresh)
        old_alerts = self.versions.read_as_of("low_stock", prev)
        on_hand = old_on_hand.join(keys, S.ON_HAND_KEY, "left_anti").unionByName(fresh)
        alerts = old_alerts.join(keys, S.ON_HAND_KEY, "left_anti").unionByName(fresh_alerts)
        self._write_tables(
            batch_id, on_hand, alerts,
            diff_keyed(old_on_hand.join(keys, S.ON_HAND_KEY, "left_semi"), fresh, S.ON_HAND_KEY, on_hand_values),
            diff_keyed(old_alerts.join(keys, S.ON_HAND_KEY, "left_semi"), fresh_alerts, S.ON_HAND_KEY, alert_values))
        self.versions.commit(batch_id)

    # -- reading results ----------------------------------------------------
    def current(self, table: str) -> DataFrame:
        df = self.versions.read_latest(table)
        if df is None:
            raise RuntimeError("no committed batch yet")
        return df

    def changelog(self, table: str) -> DataFrame:
        """Every committed batch's changes of ``on_hand`` or ``low_stock``."""
        done = set(self.versions.committed())
        written = child_numbers(self.spark, f"{self.root}/{table}_changes", "v=")
        paths = [self.versions.path(f"{table}_changes", b) for b in written if b in done]
        return self.spark.read.parquet(*paths)


def run_inventory_stream(spark: SparkSession, source_folder: str, state_root: str, per_table_folders: bool = False,
                         max_files_per_trigger: int | None = None, available_now: bool = True,
                         processing_time: str | None = None) -> InventoryStateJob:
    """Run the on-hand and alert stream over the topics in ``source_folder``.

    With ``available_now`` it processes what is there and stops; a later run
    with the same ``state_root`` resumes from the checkpoint.
    """
    from stockpulse.streaming.topics import read_topics
    job = InventoryStateJob(spark, state_root)
    stream = read_topics(spark, source_folder, max_files_per_trigger=max_files_per_trigger,
                         per_table_folders=per_table_folders)
    writer = (stream.writeStream.foreachBatch(job.process)
              .option("checkpointLocation", f"{state_root}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "30 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return job
