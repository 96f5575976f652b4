"""End-to-end jobs.

Each job takes a session and the folder holding the stored tables (one Parquet
dataset per table name) and returns its result as a DataFrame.  Jobs that must
write tables put them in a fresh folder under ``spark.checkpoint.dir``.
"""
