"""Marts, audits and monitors over trips and table metadata. Reports take DataFrames and write no tables."""
