"""End-to-end jobs.  Each public job takes ``(spark, folder)``, where ``folder`` holds the input
tables as ``<name>.parquet``, and returns a DataFrame; sinks are separate functions."""
