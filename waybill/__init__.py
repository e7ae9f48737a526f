"""Trip logbook analytics on Spark.

Turns raw trip records into a curated table with one row per day: trip counts
by category and purpose, and the longest, shortest and mean distance. Every
step is a DataFrame operator built from Spark SQL built-ins, so Catalyst can
prune, push down and plan the whole job as one scan and one shuffle.

Layout:

* ``waybill.functions`` - column expressions (hour padding, day and distance
  parsing, label trimming, checked casts, per-day measures).
* ``waybill.operators`` - DataFrame -> DataFrame steps (clean, summarize,
  conform, reports, upload parsing, merges).
* ``waybill.sources`` - reading landed trips and uploads, and the catalog
  tables the jobs publish to (layers, typed DDL, atomic replace).
* ``waybill.plans`` - the batch jobs (refresh, strict refresh, merge,
  incremental refresh, upload landing) and their table-level entry points.
* ``waybill.streaming`` - Structured Streaming versions of the landing and
  of the daily summary.
"""

from waybill.operators.clean import clean_trips, scan_trips
from waybill.operators.conform import conform_types
from waybill.operators.summary import daily_summary, summarize_days

__all__ = ["clean_trips", "conform_types", "daily_summary", "scan_trips", "summarize_days"]
