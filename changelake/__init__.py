"""changelake: change-data lakehouse jobs on Apache Spark.

The library turns database change events (JSON envelopes with ``op``, ``before``,
``after`` and ``source``) into checked bronze, silver and gold tables, keeps type 2
history, serves policy-filtered views, and computes daily and event-time windowed
totals.  Every job is a DataFrame plan: Catalyst prunes columns, pushes filters into
the Parquet scan and picks join strategies; nothing is collected to the driver.

Packages:

* ``functions``  column expressions (JSON maps, time parsing, calendar fields, formats)
* ``sources``    table, CSV, landing-file and topic readers
* ``sinks``      Parquet/JSON/text/JDBC writers and table publishing
* ``operators``  reusable DataFrame -> DataFrame operators (expectations, skew-safe
                 sequence windows, upsert, SCD2, change feed, access policies, watermarks)
* ``plans``      the crypto ledger pipeline and its reports, one function per report
* ``streaming``  Structured Streaming versions of the live jobs
"""

__version__ = "0.1.0"
