"""Runnable jobs.  Each takes a SparkSession and the folder holding the input
tables (one ``<name>.parquet`` per table), writes what the job must persist
below the session's checkpoint folder, and returns its result DataFrame."""
