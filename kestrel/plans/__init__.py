"""End-to-end jobs over a folder of tables.

Each job takes ``(spark, root)`` where ``root`` holds ``<table>.parquet`` datasets, and
returns a DataFrame. Run arguments (a user, an item, a search source) are keyword
parameters with defaults. Jobs that produce a table as their output write it under
the session's checkpoint folder and return the table as read back.

Modules with a ``*_SQL`` constant state the same result as DuckDB SQL over views named
after the tables; tests compare the two.
"""
