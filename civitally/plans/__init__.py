"""Batch jobs and queries.

Each takes a Spark session, a source (see ``Records``) and optional ``Rules``. Jobs that write data
also take an ``output`` directory, which defaults to a new directory under
``spark.checkpoint.dir``. The ``sql`` directory contains the equivalent plain SQL queries.
"""
