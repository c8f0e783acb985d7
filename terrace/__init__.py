"""Terrace: a medallion (bronze, silver, gold) warehouse for taxi trips, built on plain Spark and Parquet."""

__version__ = "0.1.0"
