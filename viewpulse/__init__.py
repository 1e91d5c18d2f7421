"""viewpulse: Spark jobs for a programme-guide analytics service.

The package turns raw collected lines (page-view logs, partner exports,
audience lists and programme synopses) into typed tables, reports, pair
counts, word statistics, streams, sketches and models.  Everything is a
DataFrame function built from Spark's own expressions, so Catalyst plans
the work and it scales with the cluster.

Layout:
  functions/   column expressions (field splitting, strict integers, buckets)
  operators/   DataFrame -> DataFrame building blocks
  sources/     reading tables and text, text sinks, dataset copies, run folders
  plans/       end-to-end jobs, one function per job taking (spark, tables_dir)
  streaming/   Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
