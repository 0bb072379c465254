"""tidewater: record ETL, warehouse models, data-quality checks and log analytics on Spark.

Every operator is a function from DataFrame to DataFrame built from Spark's own
column expressions, so Catalyst can push filters into the scans, prune columns
and fuse narrow steps into whole-stage code.  Subpackages:

* ``functions`` - column expressions (Python-compatible number and ISO time
  parsing, JSON field access, log label helpers).
* ``sources``   - readers: declared-schema tables, JSON and CSV objects,
  object inventories, JDBC, HTTP fetches, source dispatch, SQL queries.
* ``operators`` - record transforms, warehouse models, reports, quality checks,
  log analytics, envelope unwrapping.
* ``sinks``     - table, file, object and multi-destination writers.
* ``plans``     - end-to-end jobs that chain the above.
* ``streaming`` - Structured Streaming versions of the ingest and metric jobs.
"""

import sys

from pyspark import cloudpickle

# Ship the library's own functions to Python workers by value, so tasks that run
# Python (object I/O, HTTP calls, codec decoding) work on executors where the
# package is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["session"]
