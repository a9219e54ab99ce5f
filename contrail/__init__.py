"""Flight-delay and market-feed analytics on PySpark.

The package is organised by role:

* ``contrail.functions`` – column expressions (strict integer parsing, CSV field
  access, cancellation flags, JSON message checks);
* ``contrail.sources`` – readers and writers for tables, landed CSV/TSV/JSON
  files and the SQL catalog;
* ``contrail.operators`` – ``DataFrame -> DataFrame`` building blocks;
* ``contrail.plans`` – whole reports and the jobs that read and write them;
* ``contrail.streaming`` – Structured Streaming jobs over the order feed.
"""

__version__ = "0.1.0"
