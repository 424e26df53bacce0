"""faregrid: Spark jobs that turn monthly taxi trip and fare feeds into an analysis-ready table.

The package is a set of ``DataFrame -> DataFrame`` functions built from Spark's own
expressions, plus a few jobs that read and write month-partitioned Parquet.  ``month`` is an
ordinary column, so one plan covers any number of months on a laptop or on a cluster.

Layout:

* ``feeds``       - the two feed specifications (schemas, kept and required columns, join keys)
* ``sources``     - typed CSV scans, month discovery, month-partitioned Parquet I/O, audit sink
* ``functions``   - column expressions: pickup slot label, hour truncation, CSV field checks
* ``operators``   - cleaning, audit counts, the trip-to-fare merge, profiling and reports
* ``plans``       - whole jobs: the monthly run on typed tables and the CSV feed run
* ``streaming``   - Structured Streaming versions of ingest, merge, audit and counts
* ``models``      - Spark ML models trained on the merged table
* ``queries``     - named queries of ``(spark, tables_dir) -> DataFrame`` over the stored tables
"""

__version__ = "0.1.0"
