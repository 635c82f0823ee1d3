"""Shelfmark loads, cleans, audits and summarises large collections of publication records on Spark."""

__version__ = "0.1.0"
