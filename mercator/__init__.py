"""mercator: Spark-native analytics over monthly merchandise-trade data.

The package turns a log of landed monthly JSON files and their decoded records
into a typed, year-partitioned trade fact table, builds monthly chapter- and
heading-level summary tables from it, and answers dashboard questions (totals,
trends, rankings, concentration risk, province-by-partner dependency, trade
flows and data-coverage audits) as lazy ``DataFrame -> DataFrame`` operators.

Layout:

* ``mercator.sources``   - fixed-schema readers, landing validation, the store.
* ``mercator.functions`` - Column expressions (parsing, labels, rounding, text).
* ``mercator.operators`` - table-level operators (ingest, summaries, rankings...).
* ``mercator.plans``     - bundles, summary routing, incremental refresh, jobs.
* ``mercator.streaming`` - Structured Streaming ingest and running totals.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
