"""Daybook: PySpark jobs for a daily customer load, with rollback and monitoring.

``functions``  column expressions
``operators``  DataFrame transformations
``sources``    readers for tables, HTTP, JDBC and delivered files
``storage``    data lake zones, CSV exports and atomically published tables
``plans``      batch ETL jobs
``streaming``  Structured Streaming jobs
``queries``    every job and report, ready to run on a directory of input tables
"""

__version__ = "0.1.0"
