"""tidemark: user-event analytics and data-lifecycle jobs on Apache Spark.

The package is a set of DataFrame-to-DataFrame functions with the I/O at the
edges:

* ``tidemark.functions``  column expressions (dates, epochs, JSON codecs, ...)
* ``tidemark.operators``  relational building blocks (rollups, retention,
  audit, archival, outbox relay, object versions, expiry)
* ``tidemark.sources``    readers and writers for tables, documents,
  message topics, CSV exports and versioned table folders
* ``tidemark.streaming``  Structured Streaming jobs that reuse the batch
  operators through ``foreachBatch`` or exactly-once file sinks
* ``tidemark.plans``      end-to-end jobs over a folder of input tables
"""

__version__ = "0.1.0"
