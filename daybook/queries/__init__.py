"""Entry points that expose every job and report as a function of ``(spark, data_dir)``.

``data_dir`` is read-only and holds one ``<name>.parquet`` per table in ``schemas.INPUT_TABLES``.
Queries that write data use a new directory under ``spark.checkpoint.dir``. Their run dates are
fixed in ``calendar``; the jobs in ``plans`` and ``streaming`` accept any date.

Each module has a companion ``<module>_sql`` with equivalent DuckDB SQL. The tests compare the
query results against this reference SQL.
"""
