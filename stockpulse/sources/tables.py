"""Readers for the captured tables under a base folder, with declared schemas."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from stockpulse.sources.schemas import SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Batch read of one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def stream_table(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one change topic: the Parquet files that ``path`` names, schema declared."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def topic_path(folder: str, name: str, per_table_folders: bool = False) -> str:
    """Where :func:`stream_table` finds a topic: ``<folder>/<name>/``, or else ``<folder>/<name>.parquet``.

    The latter may be one file or a folder of files. A stream takes a single file only from a
    pattern, so the path is written as one that nothing else matches.
    """
    return f"{folder}/{name}" if per_table_folders else table_path(folder, f"{{{name}}}")


@dataclass(frozen=True)
class ChangeLogs:
    """The four captured change logs of the inventory database."""

    sites: DataFrame
    bins: DataFrame
    products: DataFrame
    movements: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, base_dir: str) -> "ChangeLogs":
        return cls(
            sites=read_table(spark, base_dir, "warehouse_changes"),
            bins=read_table(spark, base_dir, "bin_changes"),
            products=read_table(spark, base_dir, "product_changes"),
            movements=read_table(spark, base_dir, "movement_changes"),
        )

    def with_booked(self, ledger_path: str) -> "ChangeLogs":
        """The same logs, with the movements booked in a ledger folder among the captured ones."""
        booked = self.movements.sparkSession.read.schema(SCHEMAS["movement_changes"]).parquet(ledger_path)
        return replace(self, movements=self.movements.unionByName(booked))

    def by_table(self) -> dict[str, DataFrame]:
        return {
            "warehouse_changes": self.sites,
            "bin_changes": self.bins,
            "product_changes": self.products,
            "movement_changes": self.movements,
        }
