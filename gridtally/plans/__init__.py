"""Batch jobs, grouped by subject.

Each module defines DataFrame transformations, followed by the jobs that run them. Jobs take
``(spark, data_dir)``, plus ``output`` if they write data. A ``.sql`` file named after a job
contains the equivalent DuckDB query, and the tests compare the two results.
"""
