"""Runnable jobs.  Each takes a SparkSession and the folder holding the tables
and returns the job's result as a DataFrame; jobs with side effects (files,
tables, streams) write under the session's shared checkpoint folder."""
