"""Spark jobs for provincial gross-income tax administration.

The library turns a tax administration's batch work into Spark DataFrame jobs:
multi-jurisdiction return headers and lines, their raw filing records and load
queue, the tax ledger, payment plans and heavy-freight inspections.

Layout:

* ``sources``   declared table schemas, table reading, versioned snapshot writes.
* ``functions`` column expressions (periods, signed amounts, rounding, names).
* ``operators`` reusable DataFrame operators (latest version, as-of lookups,
  guarded lookups, keyed updates, reject handling, connected components).
* ``plans``     the business jobs, each a function from DataFrames to DataFrames.
* ``streaming`` Structured Streaming runners of the incremental jobs.
* ``jobs``      one ``(spark, tables_dir)`` entry point per report or job.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
