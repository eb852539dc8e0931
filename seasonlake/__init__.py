"""Spark jobs that load landed seasonal anime listings into a catalog and report on it."""

__version__ = "0.1.0"
