"""A movement ledger split by movement day, of which a load rewrites only the days it touches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from stockpulse.functions.changes import is_delete
from stockpulse.functions.time import utc_date
from stockpulse.operators.changes import latest_per_key
from stockpulse.session import materialize
from stockpulse.sources.schemas import MOVEMENT_COLUMNS

DAY = "movement_day"
ROW = [c for c, _ in MOVEMENT_COLUMNS]
COUNTS = ("added", "removed", "changed", "rows_after")
# ``was_there``, ``was_day`` and ``differs`` compare a row with the ledger before its day was last rewritten.
STORED = T.StructType([*[T.StructField(c, t) for c, t in MOVEMENT_COLUMNS], T.StructField("_offset", T.LongType()),
                       T.StructField("deleted", T.BooleanType()), T.StructField("was_there", T.BooleanType()),
                       T.StructField("was_day", T.DateType()), T.StructField("differs", T.BooleanType()), T.StructField(DAY, T.DateType())])
VERSION = [*ROW, "_offset", "deleted", DAY]


def _on(days: list) -> Column:
    """Whether a row lies under one of the days, of which one may be null."""
    dated = F.coalesce(F.col(DAY).isin([d for d in days if d is not None]), F.lit(False))
    return dated | F.col(DAY).isNull() if None in days else dated


class DailyLedger:
    """One row per movement under ``root``, in a folder per UTC day of its ``created_at``.

    Deleted movements stay as markers, so that an older version loaded later doesn't bring them back.
    A day that a load empties keeps a row without an id, because overwriting leaves the folders alone
    that get no rows. A load that was cut short can be run again.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._write(spark.createDataFrame([], STORED))

    def _write(self, rows: DataFrame) -> None:
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(DAY).parquet(self.root))

    def _stored(self) -> DataFrame:
        return self.spark.read.schema(STORED).parquet(self.root)

    def rows(self) -> DataFrame:
        """The ledger as it stands."""
        return self._stored().where(F.col("id").isNotNull() & ~F.col("deleted")).select(*ROW, DAY)

    def load(self, changes: DataFrame) -> DataFrame:
        """Bring in movement changes; returns per day what was added, removed and changed, and the rows it has now.

        Whole rows move between tasks once, by id: old and new versions of a movement meet there, and
        what became of it is stored with it, so that the report needs only the days just written.
        """
        incoming = changes.select(*ROW, "_offset", is_delete().alias("deleted"), utc_date("created_at").alias(DAY))
        # Only three narrow columns of the whole ledger are read to find earlier versions.
        known = self._stored().select("id", F.col("_offset").alias("_known"), F.col(DAY).alias("_known_day"))
        found = latest_per_key(incoming.select("id", "_offset", DAY)).join(known, "id", "left")
        both = F.when(F.col("_known").isNull(), F.array(DAY)).otherwise(F.array(DAY, "_known_day"))
        newer = F.coalesce(F.col("_offset") >= F.col("_known"), F.lit(True))
        # At most two rows per calendar day.
        days = found.select(F.explode(both).alias(DAY), newer.alias("newer")).distinct().collect()
        touched = list({r[0] for r in days if r["newer"]})
        # A day that only holds newer versions than those loaded is read, so that they win, but not rewritten.
        before = self._stored().where(_on(list({r[0] for r in days})) & F.col("id").isNotNull())
        versions = before.select(*VERSION, F.lit(True).alias("stored")).unionByName(incoming.withColumn("stored", F.lit(False)))
        # Neighbouring ids mostly share their days, so a task writes to few of them.
        merged = versions.repartitionByRange("id").groupBy("id").agg(
            F.max_by(F.struct(*VERSION), "_offset").alias("new"), F.max(F.when(F.col("stored"), F.struct(*VERSION))).alias("old"))
        after = merged.select("new.*", F.coalesce(~F.col("old.deleted"), F.lit(False)).alias("was_there"), F.col("old")[DAY].alias("was_day"),
                              (~F.struct(*[F.col("new")[c] for c in ROW]).eqNullSafe(F.struct(*[F.col("old")[c] for c in ROW]))).alias("differs"))
        blanks = self.spark.createDataFrame([(d,) for d in touched], f"{DAY} date").coalesce(1)
        self._write(after.where(_on(touched)).unionByName(blanks, allowMissingColumns=True).select(*STORED.names))
        return materialize(_report(self._stored().where(_on(touched) & F.col("id").isNotNull())), "ledger-report")


def _report(rewritten: DataFrame) -> DataFrame:
    """Per day, the movements that came, went or changed when it was last rewritten, for days where any did."""
    there, was = ~F.col("deleted"), F.col("was_there")
    stayed = there & was & F.col(DAY).eqNullSafe(F.col("was_day"))

    def counted(day: str, **what: Column):
        return F.struct(F.col(day).alias("day"), *[what.get(c, F.lit(False)).cast("long").alias(c) for c in COUNTS])

    now = counted(DAY, added=there & ~stayed, changed=stayed & F.col("differs"), rows_after=there)
    then = counted("was_day", removed=was & ~stayed)
    return (rewritten.select(F.inline(F.array(now, then))).groupBy(F.col("day").alias(DAY)).agg(*[F.sum(c).alias(c) for c in COUNTS])
            .where("added + removed + changed > 0"))
