"""Delivery of a stream's committed alert changes, separate from the stream itself.

Each run takes every committed batch of the alert changelog not yet delivered,
builds one POST per upsert and sends them in one distributed job, one key's
alerts in batch order. Outcomes are written under the last batch taken, then a
commit marker; a run that stops half-way is repeated from the same batches,
so delivery is at least once, and the idempotency key (alert key and batch)
lets the receiver drop repeats. A slow endpoint never holds up the stock stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from stockpulse.operators.delivery import Sender, alert_requests, deliver
from stockpulse.sinks.versioned import Versions, child_numbers


class AlertDeliveryJob:
    def __init__(self, spark: SparkSession, inventory_root: str, root: str, sender: Sender, parallelism: int = 8):
        self.spark = spark
        self.source = Versions(spark, inventory_root)
        self.inventory_root = inventory_root.rstrip("/")
        self.versions = Versions(spark, root)
        self.sender = sender
        self.parallelism = parallelism

    def pending(self) -> list[int]:
        """Committed stream batches with alert changes not yet covered by a committed delivery."""
        delivered = self.versions.committed()
        after = delivered[-1] if delivered else -1
        done = set(self.source.committed())
        written = child_numbers(self.spark, f"{self.inventory_root}/low_stock_changes", "v=")
        return [b for b in written if b in done and b > after]

    def run(self) -> DataFrame | None:
        """Deliver every pending batch; returns this run's outcomes, or None when nothing was pending."""
        batches = self.pending()
        if not batches:
            return None
        changes = self.spark.read.parquet(*[self.source.path("low_stock_changes", b) for b in batches])
        requests = alert_requests(changes, batch_col="batch_id")
        outcomes = deliver(requests, self.sender, self.parallelism, batch_col="batch_id")
        last = batches[-1]
        written = self.versions.write("outcomes", last, outcomes)
        self.versions.commit(last)
        return written

    def outcomes(self) -> DataFrame:
        paths = [self.versions.path("outcomes", b) for b in self.versions.committed()]
        return self.spark.read.parquet(*paths)

    def failures(self) -> DataFrame:
        """Requests that were not delivered, with the error, kept for follow-up."""
        return self.outcomes().filter(~F.col("delivered"))
