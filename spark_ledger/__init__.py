"""Spark Ledger: audited analytical tables from wide public-budget spending extracts.

The package turns a wide, all-text budget execution extract into cleaned, long and star-schema
tables, and reconciles row counts and money between the layers. Every operator is a plain
``DataFrame -> DataFrame`` function built from Spark SQL expressions, so Catalyst can prune,
push down and fuse the whole pipeline.

Layout:

- ``functions``: column expressions (text cleaning, amount parsing, row keys, JSON payloads).
- ``operators``: reusable table operators (schema, cleaning, reshaping, profiling, star schema,
  audits, catalogue replies, data dictionaries, approximate statistics).
- ``sources``: readers and writers (CSV, Parquet layouts, typed tables, JDBC, JSON manifests).
- ``plans``: end-to-end jobs that read the raw tables from a folder and return result frames.
- ``streaming``: Structured Streaming versions of the bronze load, fact load and landing audit.
"""

from spark_ledger.spec import LedgerSpec

__all__ = ["LedgerSpec"]
