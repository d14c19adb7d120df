"""Storage-format benchmarking on Spark.

The library extracts a table, writes it as Parquet, ORC, Avro and CSV, runs the
same counts, filters, aggregations and top-k queries on every copy, and joins
the measurements with file listings, batch-job history, resource telemetry and
billing lines into comparison reports.

Layout:

* ``sources``    readers and writers: data tables, encoded copies, metric stores
* ``functions``  column expressions shared by several operators
* ``operators``  DataFrame-to-DataFrame building blocks
* ``plans``      end-to-end jobs over a folder of tables, one per report
* ``streaming``  Structured Streaming versions of the incremental reports
"""

__version__ = "0.1.0"
