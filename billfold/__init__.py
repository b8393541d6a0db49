"""billfold: invoice statements as Spark jobs.

The library turns wide billing extracts (invoice totals, usage and non-usage
charges) into ordered, multi-section statements, for any number of invoices
in one distributed job. It also loads raw CSV deliveries, audits the extracts
and keeps statements current from streams of delivery files.

Layers:

* ``sources``   - typed readers for the stored extracts and the raw-line parser
* ``functions`` - column expressions (number text, CSV fields, validation)
* ``operators`` - reusable DataFrame operators (first/last choice, reshaping,
                  per-invoice gathering, blocked prefix scans)
* ``plans``     - the report, audit, analysis and ingest plans
* ``sinks``     - file outputs with refuse-existing and atomic publish
* ``streaming`` - Structured Streaming versions of the keyed jobs
* ``jobs``      - one function per job, taking ``(spark, tables_dir)``
"""

__version__ = "0.1.0"
