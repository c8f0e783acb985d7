"""Entry points that expose each job and report as a ``(spark, data_dir)`` function over exported tables.

The exports are read-only: jobs that write use a new scratch warehouse, and their results are read back
from it. Each query module has a companion ``_sql`` module with an independent reference implementation
in DuckDB SQL; the tests compare the two.
"""
