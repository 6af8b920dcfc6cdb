"""shoplens: marketplace analytics on Spark.

Orders, catalog, stock, UI-action logs, webhook clickstream and purchase-queue
messages of a multi-shop marketplace go in; staged tables, processed marts,
dashboard reports, a price monitor and loyalty coupons come out.  Every
transform is a ``DataFrame -> DataFrame`` function built from Spark's own
operators, shared by batch jobs and Structured Streaming jobs.

Sub-packages:

* ``functions``  column expressions (time buckets, strict parsing, JSON typing)
* ``sources``    table readers, log-line and JSON decoders, sinks, JDBC
* ``operators``  dimensions, marts, reports, price monitor, coupon rule
* ``plans``      whole jobs over a table folder: what a scheduler runs
* ``streaming``  the incremental versions of ingest, marts and metrics
"""

__version__ = "0.1.0"
