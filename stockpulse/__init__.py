"""Inventory analytics on Spark.

Maintains on-hand stock per site and SKU from a signed stock ledger and changing
site, bin and product tables captured as change logs; grades reorder alerts,
measures outbound velocity, audits the change data and its wire encoding, and
delivers alerts. Operators take and return DataFrames so batch jobs and
Structured Streaming share them.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming", "sinks"]
