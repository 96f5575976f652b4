"""takt: production-planning and shop-floor analytics on Apache Spark.

The package turns a factory's order, scan, activity, staff and line data into
planning loads, operator logins, start/finish records and data-quality reports.
Every job is a DataFrame plan: it reads tables, lets Catalyst push filters and
prune columns, and returns a DataFrame without collecting fact rows.

Subpackages
-----------
sources    readers and writers: Parquet snapshots, CSV, JSON Lines, JDBC
functions  column expressions: calendars, Easter, week numbering, code parsing
operators  DataFrame transformations: planning, scan replay, integrity checks
plans      end-to-end jobs that read a folder of tables and return a result
streaming  the continuous scan job on Structured Streaming
"""

__version__ = "0.1.0"
