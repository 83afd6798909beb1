"""Retail point-of-sale analytics on Spark.

The package cleans raw till exports (bill lines typed in at shop counters) and
builds sales reports from them: price bands per product, brand and category,
day against night trade, top customers, bill totals, chain-wide rollups,
catalogue checks, payment reconciliation, basket analysis, customer analytics,
streaming ingestion and a few learned models.

Layout:

* ``functions``  column expressions (parsing, category rules, bands, keys)
* ``sources``    reading raw exports and writing report tables
* ``operators``  reusable DataFrame building blocks (sums, dominant band, top-k)
* ``plans``      cleaning, the reports and the batch jobs built from them
* ``streaming``  Structured Streaming versions of ingestion and live reports
"""

from tillsight.settings import DEFAULT_CASHIER, DEFAULT_ZONE

__all__ = ["DEFAULT_CASHIER", "DEFAULT_ZONE"]
