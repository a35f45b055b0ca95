"""Runnable jobs. Each takes a SparkSession and the folder holding the
tables, applies the operators with the site's parameters, and returns the
result DataFrame (writing its outputs first when the job has any)."""
