"""Spark jobs for inventory and supply analytics in battery storage manufacturing."""

__version__ = "0.1.0"
