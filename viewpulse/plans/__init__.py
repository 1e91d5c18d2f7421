"""End-to-end jobs.  Each job is a function of ``(spark, tables_dir)`` that
reads the raw tables it needs from ``tables_dir`` (``<name>.parquet``) and
returns its result as a DataFrame; jobs that write files take their output
folder from ``viewpulse.sources.new_run_dir`` unless one is passed in."""
