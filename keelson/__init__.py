"""keelson: keep a taxi-trip star schema up to date on Spark, and check it.

The package unions raw trip feeds, deduplicates them on the trip key, upserts
dimensions and the trip fact so that only changed rows are replaced, writes
each load to production or to an isolated data branch, validates tables
against declarative check suites, logs verdicts and publishes snapshots for
SQL users.  Reports over the stored star and Structured Streaming variants of
the loads sit on the same operators.

Layout:
    keelson.specs      the star schema: keys, tracked columns, feed schema
    keelson.sources    reading tables and feeds, versioned writes, branches,
                       catalog registration and snapshots
    keelson.functions  column expressions shared by the operators
    keelson.operators  DataFrame -> DataFrame building blocks (union, dedup,
                       upsert, key matching, checks)
    keelson.plans      jobs over whole tables: loads, audits, reports
    keelson.streaming  micro-batch versions of the loads and monitors
"""

__version__ = "0.1.0"
